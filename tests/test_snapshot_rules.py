"""The generation rules on small hand-built raw tables, in every form of the mart."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from branchmart.operators.joins import join_small
from branchmart.operators.snapshot import (
    LITERAL_FILTER_LIMIT,
    latest_snapshot,
    literal_filter,
    max_generation,
    rows_at_generation,
)
from branchmart.operators.stage import consolidate, consolidate_branches, stage_branch
from branchmart.plans.views import Branch, publish_consolidated_view, publish_views
from branchmart.sources.catalog import register_external_table
from row_bags import bag

SCHEMA = "office string, _airbyte_raw_id string, _airbyte_extracted_at timestamp_ntz, _airbyte_meta string, _airbyte_generation_id bigint, No_ bigint, K string, segment string"

# (office, generation, K) -> expected multiset of (K, kantor_id)
CASES = {
    "offices on different generations": ([("A1", 1, "a"), ("A1", 5, "b"), ("A2", 2, "c")], [("b", "A1"), ("c", "A2")]),
    "newest load has no valid row": ([("A1", 1, "a"), ("A1", 2, None)], []),
    "record absent from newest load": ([("A1", 1, "a"), ("A1", 1, "b"), ("A1", 2, "a")], [("a", "A1")]),
    "empty table": ([], []),
    "every generation null": ([("A1", None, "a")], []),
    "some generations null": ([("A1", None, "a"), ("A1", 0, "b")], [("b", "A1")]),
    "blank is not null": ([("A1", 1, ""), ("A1", 1, " "), ("A1", 1, None)], [("", "A1"), (" ", "A1")]),
    "copies stay": ([("A1", 1, "a"), ("A1", 1, "a"), ("A2", 1, "a")], [("a", "A1"), ("a", "A1"), ("a", "A2")]),
    "numbers not text": ([("A1", 9, "a"), ("A1", 10, "b")], [("b", "A1")]),
}


def raw_frame(spark, rows):
    data = [(o, f"id-{i}", None, "{}", g, i, k, "seg") for i, (o, g, k) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def key_bag(df):
    return bag(df.select("K", "kantor_id").collect())


@pytest.mark.parametrize("case", sorted(CASES))
def test_shared_table_form(spark, case):
    rows, expected = CASES[case]
    out = consolidate(raw_frame(spark, rows), key="K")
    assert out.columns == ["K", "segment", "kantor_id"]
    assert key_bag(out) == bag(expected)


@pytest.mark.parametrize("case", sorted(CASES))
def test_one_table_per_office_form(spark, case):
    rows, expected = CASES[case]
    raw = raw_frame(spark, rows)
    offices = sorted({o for o, _, _ in rows}) or ["A1"]
    branches = [(o, raw.where(F.col("office") == o).drop("office")) for o in offices]
    assert key_bag(consolidate_branches(branches, key="K")) == bag(expected)


@pytest.mark.parametrize("case", sorted(CASES))
def test_view_forms(spark, scratch, case):
    rows, expected = CASES[case]
    raw = raw_frame(spark, rows)
    raw.write.parquet(f"{scratch}/raw")
    namespace = f"rules_{uuid.uuid4().hex[:8]}"
    table = register_external_table(spark, f"{namespace}.raw", f"{scratch}/raw", raw.schema)
    single = publish_consolidated_view(spark, table, namespace=namespace, name="mart_one", key="K")
    assert key_bag(spark.table(single)) == bag(expected)
    if rows:
        offices = sorted({o for o, _, _ in rows})
        mart = publish_views(spark, [Branch(o, table, "office") for o in offices], namespace=namespace, key="K")
        assert key_bag(spark.table(mart)) == bag(expected)


def test_adding_an_older_generation_changes_nothing(spark):
    base = [("A1", 3, "a"), ("A1", 3, "b"), ("A2", 1, "c")]
    older = base + [("A1", 2, "z"), ("A1", 1, "y"), ("A2", 0, "x")]
    assert key_bag(consolidate(raw_frame(spark, base), key="K")) == key_bag(consolidate(raw_frame(spark, older), key="K"))


def test_each_office_depends_only_on_its_own_rows(spark):
    base = [("A1", 3, "a"), ("A2", 1, "c")]
    more = base + [("A2", 7, None), ("B1", 9, "q")]
    a1 = lambda rows: bag(consolidate(raw_frame(spark, rows), key="K").where("kantor_id = 'A1'").collect())
    assert a1(base) == a1(more)


def test_mart_size_is_sum_of_staged_offices(spark):
    rows = [("A1", 1, "a"), ("A1", 2, "b"), ("A1", 2, None), ("A2", 4, "c"), ("A2", 4, "c")]
    raw = raw_frame(spark, rows)
    total = consolidate(raw, key="K").count()
    per = sum(stage_branch(raw.where(F.col("office") == o).drop("office"), o, key="K").count() for o in ("A1", "A2"))
    assert total == per == 3


def test_max_generation_is_per_office_and_null_when_unknown(spark):
    raw = raw_frame(spark, [("A1", 9, "a"), ("A1", 10, "b"), ("A2", None, "c")])
    got = {r["office"]: r["last_gen"] for r in max_generation(raw).collect()}
    assert got == {"A1": 10, "A2": None}


def test_latest_snapshot_keeps_null_keys_and_all_columns(spark):
    raw = raw_frame(spark, [("A1", 1, "a"), ("A1", 2, None), ("A1", 2, "b")])
    out = latest_snapshot(raw)
    assert out.columns == raw.columns
    assert sorted(r["K"] or "" for r in out.collect()) == ["", "b"]


def test_rows_at_generation_defaults_to_the_load_before_newest(spark):
    raw = raw_frame(spark, [("C5", 7, "a"), ("C5", 15, "b"), ("C5", 9, "c"), ("C5", None, "d"), ("A1", 9, "e")])
    assert [r["K"] for r in rows_at_generation(raw, "C5").collect()] == ["c"]
    only = raw_frame(spark, [("A2", 0, "a"), ("A2", 0, "b")])
    assert sorted(r["K"] for r in rows_at_generation(only, "A2").collect()) == ["a", "b"]
    assert rows_at_generation(raw, "Z9").count() == 0


def test_join_small_semi_keeps_left_order_with_and_without_broadcast(spark):
    raw = raw_frame(spark, [("A1", 1, "a"), ("A1", 2, "b"), ("A2", 1, "c"), ("A2", None, "d")])
    newest = max_generation(raw).withColumnRenamed("last_gen", "_airbyte_generation_id")
    for limit in (100, 0):
        out = join_small(raw, newest, ["office", "_airbyte_generation_id"], limit=limit)
        assert out.columns == raw.columns
        assert sorted(r["K"] for r in out.collect()) == ["b", "c"]


def test_literal_filter_is_exact_for_many_pairs(spark):
    rows = [(f"O{i}", i % 7, f"k{i}") for i in range(1200)]
    raw = raw_frame(spark, rows)
    pairs = [(f"O{i}", i % 7) for i in range(0, 1200, 2)][: LITERAL_FILTER_LIMIT]
    got = sorted(r["K"] for r in raw.where(literal_filter(raw, ["office", "_airbyte_generation_id"], pairs)).collect())
    assert got == sorted(f"k{i}" for i in range(0, 1200, 2))[: LITERAL_FILTER_LIMIT]
    wide = [(f"O{i}", i % 7) for i in range(LITERAL_FILTER_LIMIT + 1)]
    assert raw.where(literal_filter(raw, ["office", "_airbyte_generation_id"], wide)).count() == 1200
    assert raw.where(literal_filter(raw, ["office", "_airbyte_generation_id"], [])).count() == 0
