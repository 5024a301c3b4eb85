"""Identifier handling, deny-list projection, union checks and type passthrough."""

from __future__ import annotations

import datetime as dt
import decimal
import warnings

import pytest
from pyspark.sql import functions as F

from branchmart.functions.columns import ColumnResolutionError, exact_col, star_except, tag
from branchmart.operators.stage import consolidate, stage_branch
from branchmart.operators.union import UnionSchemaError, union_all

LOADER = "_airbyte_raw_id string, _airbyte_extracted_at timestamp_ntz, _airbyte_meta string, _airbyte_generation_id bigint"


def branch(spark, payload_schema, rows, loader=LOADER):
    return spark.createDataFrame(rows, f"{loader}, {payload_schema}")


def test_missing_row_number_column_is_fine(spark):
    df = branch(spark, "K string, v int", [("i", None, "{}", 1, "a", 1)])
    assert stage_branch(df, "A1", key="K").columns == ["K", "v", "kantor_id"]


def test_other_loader_like_columns_stay(spark):
    df = branch(spark, "No_ bigint, _airbyte_other string, K string", [("i", None, "{}", 1, 1, "x", "a")])
    assert stage_branch(df, "A1", key="K").columns == ["_airbyte_other", "K", "kantor_id"]


def test_deny_list_ignores_case(spark):
    df = branch(spark, "NO_ bigint, K string", [("i", None, "{}", 1, 1, "a")],
                loader="_AIRBYTE_RAW_ID string, _airbyte_extracted_at timestamp_ntz, _Airbyte_Meta string, _airbyte_generation_id bigint")
    assert star_except(df).columns == ["K"]


def test_existing_tag_column_is_an_error(spark):
    df = branch(spark, "K string, Kantor_ID string", [("i", None, "{}", 1, "a", "x")])
    with pytest.raises(ColumnResolutionError, match="Kantor_ID"):
        stage_branch(df, "A1", key="K")
    with pytest.raises(ColumnResolutionError):
        tag(df, "A1")


def test_key_must_match_exactly(spark):
    lower = branch(spark, "k string", [("i", None, "{}", 1, "a")])
    with pytest.raises(ColumnResolutionError, match="near misses"):
        stage_branch(lower, "A1", key="K")
    with pytest.raises(ColumnResolutionError):
        exact_col(spark.createDataFrame([(1, 2)], "K int, k int"), "K")


def test_dotted_and_spaced_names_pass_unchanged(spark):
    df = branch(spark, "K string, `a.b` int, `x y` string", [("i", None, "{}", 1, "a", 1, "z")])
    out = stage_branch(df, "A1", key="K")
    assert out.columns == ["K", "a.b", "x y", "kantor_id"]
    assert out.collect()[0]["a.b"] == 1


def test_union_with_extra_column_names_the_branch(spark):
    a = spark.createDataFrame([("a", 1)], "K string, v int")
    b = spark.createDataFrame([("b", 1, "x")], "K string, v int, notes string")
    with pytest.raises(UnionSchemaError, match="B2"):
        union_all([("A1", a), ("B2", b)])


def test_swapped_string_columns_warn_positionally_and_align_by_name(spark):
    a = spark.createDataFrame([("k1", "islam", "farmer")], "K string, religion string, occupation string")
    c2 = spark.createDataFrame([("k2", "teacher", "hindu")], "K string, occupation string, religion string")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        positional = union_all([("A1", a), ("C2", c2)])
    assert any("C2" in str(w.message) for w in caught)
    assert positional.where("K = 'k2'").collect()[0]["religion"] == "teacher"
    aligned = union_all([("A1", a), ("C2", c2)], by_name=True)
    assert aligned.where("K = 'k2'").collect()[0]["religion"] == "hindu"


def test_text_against_number_is_rejected_before_running(spark):
    a = spark.createDataFrame([("007",)], "K string")
    b = spark.createDataFrame([(7,)], "K bigint")
    with pytest.raises(UnionSchemaError, match="incompatible"):
        union_all([("A1", a), ("A2", b)])


def test_integers_widen(spark):
    a = spark.createDataFrame([(1,)], "n int")
    b = spark.createDataFrame([(2**40,)], "n bigint")
    out = union_all([("A1", a), ("A2", b)])
    assert dict(out.dtypes)["n"] == "bigint"
    assert sorted(r["n"] for r in out.collect()) == [1, 2**40]


def test_decimal_widening_that_cuts_the_scale_is_reported(spark):
    a = spark.createDataFrame([], "amount decimal(38,18)")
    b = spark.createDataFrame([], "amount decimal(38,0)")
    small = spark.createDataFrame([], "amount decimal(10,2)")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        union_all([("A1", a), ("A2", b)])
        union_all([("A1", small), ("A3", small)])
    messages = [str(w.message) for w in caught]
    assert any("A2" in m and "cuts the scale" in m for m in messages)
    assert not any("A3" in m for m in messages)


def test_rich_payload_types_pass_through(spark):
    schema = (
        "office string, _airbyte_raw_id string, _airbyte_extracted_at timestamp_ntz, _airbyte_meta string, "
        "_airbyte_generation_id bigint, k string, amount decimal(20,4), seen timestamp_ntz, tags array<string>, "
        "attrs map<string,int>, loc struct<lat:double,lon:double>, blob binary"
    )
    row = ("A1", "i", None, "{}", 1, "a", decimal.Decimal("12.3456"), dt.datetime(2025, 1, 2, 3, 4, 5),
           ["x", None], {"m": 1}, (1.5, -2.5), bytearray(b"\x00\x01"))
    raw = spark.createDataFrame([row], schema)
    out = consolidate(raw)
    assert out.dtypes == [
        ("k", "string"), ("amount", "decimal(20,4)"), ("seen", "timestamp_ntz"), ("tags", "array<string>"),
        ("attrs", "map<string,int>"), ("loc", "struct<lat:double,lon:double>"), ("blob", "binary"),
        ("kantor_id", "string"),
    ]
    got = out.collect()[0]
    assert got["amount"] == decimal.Decimal("12.3456") and got["tags"] == ["x", None]
    assert got["attrs"] == {"m": 1} and bytes(got["blob"]) == b"\x00\x01"


def test_unicode_and_whitespace_values_are_kept_exactly(spark):
    # Made-up names with odd spacing, accents and emoji, as typed into a sheet.
    names = ["  Siti  Aminah ", "José Ramos", "Budi 🙂", "line\nbreak"]
    rows = [("A1", f"i{n}", None, "{}", 1, f"k{n}", name) for n, name in enumerate(names)]
    raw = spark.createDataFrame(rows, "office string, _airbyte_raw_id string, _airbyte_extracted_at timestamp_ntz, _airbyte_meta string, _airbyte_generation_id bigint, k string, full_name string")
    assert sorted(r["full_name"] for r in consolidate(raw).collect()) == sorted(names)
    assert consolidate(raw).where(F.col("full_name") == names[1]).count() == 1
