"""Checks of the offices' column listings, on small hand-built listings."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from branchmart.operators.stage import consolidate_branches
from branchmart.plans.branch_schema import (
    BranchSchemaError,
    mart_schema,
    require_valid_branches,
    resolve_key_column,
    staged_columns,
    validate_branch_schemas,
)
from branchmart.plans.views import Branch, publish_views
from branchmart.sources.catalog import register_external_table
from branchmart.sources.schemas import BRANCH_COLUMNS
from row_bags import bag

BASE = [
    ("_airbyte_raw_id", "character varying"),
    ("_airbyte_extracted_at", "timestamp with time zone"),
    ("_airbyte_meta", "jsonb"),
    ("_airbyte_generation_id", "bigint"),
    ("No_", "bigint"),
    ("K", "text"),
    ("full_name", "text"),
    ("religion", "text"),
    ("occupation", "text"),
    ("household_size", "integer"),
    ("geo", "jsonb"),
]


def variant(office, columns):
    return [(office, i + 1, name, dtype, True) for i, (name, dtype) in enumerate(columns)]


def swap(columns, a, b):
    out = list(columns)
    i, j = [n for n, _ in out].index(a), [n for n, _ in out].index(b)
    out[i], out[j] = out[j], out[i]
    return out


def listing(spark):
    rows = []
    rows += variant("A1", BASE)
    rows += variant("A2", [c for c in BASE if c[0] != "No_"])
    rows += variant("B1", BASE + [("_airbyte_loaded_at", "timestamp")])
    rows += variant("B5", [(n, "bigint" if n == "household_size" else t) for n, t in BASE])
    rows += variant("C1", [(n + " " if n == "full_name" else n, t) for n, t in BASE])
    rows += variant("C2", swap(BASE, "religion", "occupation"))
    rows += variant("C3", [(n, "bigint" if n == "K" else t) for n, t in BASE])
    rows += variant("C7", [("k" if n == "K" else n, t) for n, t in BASE])
    rows += variant("D2", BASE + [("Kantor_ID", "text")])
    rows += variant("D3", [(n, "smallint" if n == "household_size" else t) for n, t in BASE])
    rows += variant("D4", [("_AIRBYTE_META" if n == "_airbyte_meta" else n, t) for n, t in BASE])
    return spark.createDataFrame(rows, BRANCH_COLUMNS)


def test_statuses(spark):
    got = {r["office"]: r["status"] for r in validate_branch_schemas(listing(spark)).collect()}
    assert got == {
        "A1": "ok",
        "A2": "ok",
        "B1": "error",
        "B5": "ok",
        "C1": "warning",
        "C2": "warning",
        "C3": "error",
        "C7": "error",
        "D2": "error",
        "D3": "ok",
        "D4": "ok",
    }


def test_reasons_name_a_column(spark):
    reasons = {r["office"]: r["reason"] for r in validate_branch_schemas(listing(spark)).collect()}
    assert "'K'" in reasons["C3"] and "'K'" in reasons["C7"]
    assert "Kantor_ID" in reasons["D2"]
    assert "full_name " in reasons["C1"]
    assert "occupation" in reasons["C2"] or "religion" in reasons["C2"]


def test_staged_columns_drop_only_the_five_names(spark):
    staged = staged_columns(listing(spark))
    b1 = [r["column_name"] for r in staged.where("office = 'B1'").orderBy("position").collect()]
    assert b1 == ["K", "full_name", "religion", "occupation", "household_size", "geo", "_airbyte_loaded_at", "kantor_id"]
    d4 = [r["column_name"] for r in staged.where("office = 'D4'").orderBy("position").collect()]
    assert d4[0] == "K" and "_AIRBYTE_META" not in d4
    positions = [r["position"] for r in staged.where("office = 'A2'").orderBy("position").collect()]
    assert positions == list(range(1, 8))


def test_mart_schema_widens_integers_over_passing_offices(spark):
    got = [tuple(r) for r in mart_schema(listing(spark)).orderBy("position").collect()]
    assert got == [
        (1, "K", "text"),
        (2, "full_name", "text"),
        (3, "religion", "text"),
        (4, "occupation", "text"),
        (5, "household_size", "bigint"),
        (6, "geo", "jsonb"),
        (7, "kantor_id", "text"),
    ]


def test_key_column_and_near_misses(spark):
    rows = variant("A1", BASE) + variant("C7", [("k" if n == "K" else n, t) for n, t in BASE])
    rows += variant("E1", BASE[:5] + [(" K ", "text"), ("k", "text")] + BASE[6:])
    got = {r["office"]: (r["key_found"], list(r["near_names"])) for r in resolve_key_column(spark.createDataFrame(rows, BRANCH_COLUMNS)).collect()}
    assert got == {"A1": (True, []), "C7": (False, ["k"]), "E1": (False, [" K ", "k"])}


def test_an_error_stops_the_run_before_any_job(spark):
    report = validate_branch_schemas(listing(spark))
    with pytest.raises(BranchSchemaError, match="C3"):
        require_valid_branches(report)
    require_valid_branches(report.where(F.col("office").isin("A1", "C1")))


def test_per_office_mart_checks_the_listing_first(spark):
    schema = "_airbyte_raw_id string, _airbyte_extracted_at timestamp, _airbyte_meta string, _airbyte_generation_id bigint, No_ bigint, K string, full_name string"
    a1 = spark.createDataFrame([("r1", None, "{}", 1, 1, "a", "x")], schema)
    c3 = spark.createDataFrame([("r2", None, "{}", 1, 1, "b", "y")], schema)
    with pytest.raises(BranchSchemaError, match="C3"):
        consolidate_branches([("A1", a1), ("C3", c3)], key="K", listing=listing(spark))
    with pytest.raises(BranchSchemaError, match="Z9"):
        consolidate_branches([("A1", a1), ("Z9", c3)], key="K", listing=listing(spark))
    out = consolidate_branches([("A1", a1), ("A2", c3)], key="K", listing=listing(spark))
    assert bag(out.collect()) == bag([("a", "x", "A1"), ("b", "y", "A2")])


def test_mart_schema_over_a_parquet_listing_keeps_the_tag(spark, scratch):
    listing(spark).write.parquet(f"{scratch}/listing")
    stored = spark.read.schema(BRANCH_COLUMNS).parquet(f"{scratch}/listing")
    got = [tuple(r) for r in mart_schema(stored).orderBy("position").collect()]
    assert got[-1] == (7, "kantor_id", "text") and len(got) == 7


def test_publishing_checks_the_listing_before_replacing_views(spark, scratch):
    schema = "office string, _airbyte_raw_id string, _airbyte_extracted_at timestamp, _airbyte_meta string, _airbyte_generation_id bigint, No_ bigint, K string, full_name string"
    rows = spark.createDataFrame([("A1", "r1", None, "{}", 1, 1, "a", "x"), ("C3", "r2", None, "{}", 1, 1, "b", "y")], schema)
    rows.write.parquet(f"{scratch}/raw")
    ns = f"listing_{uuid.uuid4().hex[:8]}"
    table = register_external_table(spark, f"{ns}.raw", f"{scratch}/raw", rows.schema)
    branches = [Branch("A1", table, "office"), Branch("C3", table, "office")]
    with pytest.raises(BranchSchemaError, match="C3"):
        publish_views(spark, branches, namespace=ns, key="K", listing=listing(spark))
    assert not spark.catalog.tableExists(f"{ns}.mart_capil")
    mart = publish_views(spark, branches[:1], namespace=ns, key="K", listing=listing(spark))
    assert bag(spark.table(mart).collect()) == bag([("a", "x", "A1")])
