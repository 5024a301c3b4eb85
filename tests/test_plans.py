"""Physical plans: what must hold for the jobs to scale, read from ``explain()``."""

from __future__ import annotations

import contextlib
import io
import os
import re
import uuid

import pytest

from branchmart.jobs.common import read
from branchmart.operators import profile
from branchmart.operators.residents import resident_history
from branchmart.operators.snapshot import max_generation
from branchmart.operators.stage import consolidate
from branchmart.plans.views import Branch, publish_consolidated_view, publish_staging_view
from branchmart.sources.catalog import register_external_table
from branchmart.sources.landing import create_raw_table
from branchmart.sources.schemas import REGISTRY_RAW
from row_bags import bag


def plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def no_python(text):
    return not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", text)


def test_mart_moves_no_payload_row(spark, tables_dir):
    text = plan(consolidate(read(spark, tables_dir, "registry_raw")))
    assert no_python(text)
    assert "BroadcastHashJoin LeftSemi" in text
    assert "SortMergeJoin" not in text
    # The only exchange is a broadcast of the per-office table: no hash exchange at all
    # once the newest pairs are pinned.
    assert "Exchange hashpartitioning" not in text
    scan = text.split("(1) Scan parquet")[1].split("\n\n")[0]
    assert "IsNotNull(k)" in scan
    assert re.search(r"EqualTo\(office,[A-Z][0-9]\)", scan)
    assert re.search(r"EqualTo\(_airbyte_generation_id,[0-9]+\)", scan)


def test_newest_generation_reads_two_columns(spark, tables_dir):
    text = plan(max_generation(read(spark, tables_dir, "registry_raw")))
    assert "ReadSchema: struct<office:string,_airbyte_generation_id:bigint>" in text
    assert "partial_max" in text


def test_staging_view_reads_only_its_office(spark, tables_dir):
    table = f"plans_{uuid.uuid4().hex[:8]}.raw"
    register_external_table(spark, table, f"{tables_dir}/registry_raw.parquet", REGISTRY_RAW)
    view = publish_staging_view(spark, Branch("A1", table, "office"), namespace=table.split(".")[0])
    text = plan(spark.table(view))
    assert no_python(text)
    assert text.count("EqualTo(office,A1)") >= 2
    assert "Subquery" in text


def files_read(df):
    """Files that the wide scans of an executed plan have read."""

    def walk(node):
        name = node.nodeName()
        if "AdaptiveSparkPlan" in name:
            return walk(node.executedPlan())
        if "QueryStage" in name:
            return walk(node.plan())
        own = node.metrics().apply("numFiles").value() if "Scan parquet" in name and node.output().size() > 2 else 0
        return own + sum(walk(node.children().apply(i)) for i in range(node.children().size()))

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("limit", [100_000, 1])
def test_live_view_reads_only_the_newest_load_of_each_office(spark, tables_dir, scratch, limit):
    ns = f"plans_{uuid.uuid4().hex[:8]}"
    table = create_raw_table(spark, f"{ns}.raw", f"{scratch}/raw", initial=read(spark, tables_dir, "registry_raw"))
    view = publish_consolidated_view(spark, table, namespace=ns, broadcast_limit=limit)
    offices = spark.table(table).where("_airbyte_generation_id IS NOT NULL").select("office").distinct().count()
    assert files_read(spark.table(view)) == offices
    assert bag(spark.table(view).collect()) == bag(consolidate(read(spark, tables_dir, "registry_raw")).collect())


def test_live_view_stops_broadcasting_when_offices_grow_past_the_limit(spark, tables_dir, scratch):
    ns = f"plans_{uuid.uuid4().hex[:8]}"
    raw = read(spark, tables_dir, "registry_raw")
    table = create_raw_table(spark, f"{ns}.raw", f"{scratch}/raw", initial=raw.where("office IN ('A1', 'A2')"))
    view = publish_consolidated_view(spark, table, namespace=ns, broadcast_limit=2)

    def executed():
        """The view's rows, and the plan as it ran."""
        df = spark.table(view)
        rows = bag(df.collect())
        return rows, df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # leaves the broadcasts that the view asks for
    try:
        rows, text = executed()
        assert rows == bag(consolidate(raw.where("office IN ('A1', 'A2')")).collect()) and "BroadcastHashJoin" in text
        raw.where("office NOT IN ('A1', 'A2')").select(*spark.table(table).columns).write.insertInto(table)
        rows, text = executed()
        assert rows == bag(consolidate(raw).collect())
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_copy_search_shuffles_only_candidates(spark, tables_dir):
    mart = consolidate(read(spark, tables_dir, "registry_raw"))
    text = plan(profile.repeated_rows(mart), "simple")
    # Below the single exchange of full rows sits the semi join against the repeated hashes.
    below = text.split("Exchange hashpartitioning")[1]
    assert "BroadcastHashJoin [_row_hash" in below and "LeftSemi" in below
    assert no_python(text)


def test_history_shuffles_rows_once_however_large_it_is(spark, tables_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table was estimated to be too large
    try:
        text = plan(resident_history(read(spark, tables_dir, "registry_raw")), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in text
    assert len(re.findall(r"Exchange hashpartitioning\(.*full_name", text)) == 1
