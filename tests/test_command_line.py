"""The command-line runner: a job's result written as Parquet, never over an existing path."""

from __future__ import annotations

import os
import uuid

import pytest

from branchmart.__main__ import JOBS, run
from branchmart.jobs import mart
from branchmart.jobs.common import read
from branchmart.plans.branch_schema import BranchSchemaError
from branchmart.sources.landing import create_raw_table
from row_bags import bag


def test_writes_the_job_result(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "mart")
    run(spark, ["consolidate_frame", "--tables", tables, "--output", out])
    assert bag(spark.read.parquet(out).collect()) == bag(mart.consolidate_frame(spark, tables).collect())
    with pytest.raises(Exception, match="already exists"):
        run(spark, ["consolidate_frame", "--tables", tables, "--output", out])


def test_shows_rows_and_knows_every_job(spark, data_root, capsys):
    run(spark, ["max_generation", "--tables", os.path.join(data_root, "sf0.001"), "--show", "3"])
    assert "last_gen" in capsys.readouterr().out
    assert {"consolidate", "land_generation", "top_keys_in_mart"} <= set(JOBS)


def test_job_parameters_are_typed_like_the_defaults(spark, data_root, capsys):
    tables = os.path.join(data_root, "sf0.001")
    result = run(spark, ["top_keys_in_mart", "--tables", tables, "--param", "n=3", "--show", "5"])
    assert result.count() == 3
    office = run(spark, ["max_generation", "--tables", tables, "--param", "office=C5"])
    assert [r["office"] for r in office.collect()] == ["C5"]
    with pytest.raises(SystemExit, match="unknown parameter"):
        run(spark, ["top_keys_in_mart", "--tables", tables, "--param", "limit=3"])


def test_landing_and_refresh_work_on_existing_tables(spark, data_root, scratch, capsys):
    tables, name = os.path.join(data_root, "sf0.001"), f"t_{uuid.uuid4().hex[:8]}"
    table = create_raw_table(spark, f"{name}.raw", f"{scratch}/raw", initial=read(spark, tables, "registry_raw"))
    before = spark.table(table).where("office = 'A1'").select("_airbyte_generation_id").distinct().count()
    for batch in ("one", "two"):
        run(spark, ["land_generation", "--tables", tables, "--param", f"batch_id={batch}", "--param", f"raw_table={table}"])
    after = spark.table(table).where("office = 'A1'").select("_airbyte_generation_id").distinct().count()
    assert after == before + 2
    export = mart.export_mart(spark, tables, f"{scratch}/export", f"{name}.mart")
    again = mart.export_mart(spark, tables, f"{scratch}/export", f"{name}.mart")
    assert export.count() == again.count()
    run(spark, ["refresh_export", "--tables", tables, "--param", f"table={name}.mart", "--param", "offices=A1,B4"])
    assert bag(spark.table(f"{name}.mart").collect()) == bag(mart.consolidate_frame(spark, tables).select(*again.columns).collect())


def test_the_regular_run_holds_offices_back_and_repeats_safely(spark, data_root, scratch):
    tables, name = os.path.join(data_root, "sf0.001"), f"t_{uuid.uuid4().hex[:8]}"
    table = create_raw_table(spark, f"{name}.raw", f"{scratch}/raw", initial=read(spark, tables, "registry_raw"))
    export = f"{name}.mart"
    before = bag(mart.export_mart(spark, tables, f"{scratch}/export", export).collect())
    rows = spark.table(table).count()
    with pytest.raises(BranchSchemaError, match="C3: column 'K'"):
        mart.load_and_refresh(spark, tables, table, export, required=("A1", "C3"))
    assert spark.table(table).count() == rows and bag(spark.table(export).collect()) == before
    first = bag(mart.load_and_refresh(spark, tables, table, export).collect())
    landed = spark.table(table).count()
    assert landed > rows and first != before
    assert bag(mart.load_and_refresh(spark, tables, table, export).collect()) == first
    assert spark.table(table).count() == landed
    held = ("B1", "B2", "C3")
    assert sum(n for r, n in first.items() if r[-1] in held) == sum(n for r, n in before.items() if r[-1] in held)


def test_a_view_keeps_its_folder_when_jobs_run_on_another(spark, data_root):
    small, large = (os.path.join(data_root, d) for d in ("sf0.001", "sf0.01"))
    view = mart.consolidate(spark, small)
    rows = view.count()
    mart.stage_branch(spark, large)
    assert mart.consolidate(spark, large).count() > rows == mart.consolidate(spark, small).count()


def test_publishing_stops_on_a_bad_column_listing(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    with pytest.raises(BranchSchemaError, match="B1: column '_airbyte_loaded_at' is extra.*B2: column 'notes' is extra"):
        run(spark, ["publish_mart_view", "--tables", tables, "--param", "check_columns=1"])
