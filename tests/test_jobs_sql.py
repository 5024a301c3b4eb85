"""Every job that has a SQL statement, compared with DuckDB running that statement.

Both read the same Parquet files: the sf0.01 tables and, when present, the small
copy with nulls, repeated rows and repeated keys (``odd``).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import duckdb
import pytest

from branchmart.jobs import mart, reports, residents, schema, snapshots
from branchmart.jobs.common import read
from branchmart.sources.landing import create_raw_table
from row_bags import bag

TABLES = ["registry_raw", "registry_landing", "office_directory", "load_log", "branch_columns"]

CASES = {
    "consolidate": (mart.consolidate, mart.CONSOLIDATED_MART_SQL),
    "consolidate_frame": (mart.consolidate_frame, mart.CONSOLIDATED_MART_SQL),
    "stage_branch": (mart.stage_branch, mart.A1_STAGING_SQL),
    "consolidate_as_of": (mart.consolidate_as_of, mart.MART_AS_OF_2026_SQL),
    "publish_mart_view": (mart.publish_mart_view, mart.CONSOLIDATED_MART_SQL),
    "export_mart": (mart.export_mart, mart.CONSOLIDATED_MART_SQL),
    "population_profile": (residents.population_profile, residents.POPULATION_PROFILE_SQL),
    "resident_map_tiles": (residents.resident_map_tiles, residents.RESIDENT_MAP_TILES_SQL),
    "population_movements": (residents.population_movements, residents.POPULATION_MOVEMENTS_SQL),
    "recover_identity_numbers": (residents.recover_identity_numbers, residents.RECOVERED_IDENTITY_NUMBERS_SQL),
    "resident_history": (residents.resident_history, residents.RESIDENT_HISTORY_SQL),
    "source_scan": (snapshots.source_scan, snapshots.RAW_ROWS_SQL),
    "max_generation": (snapshots.max_generation, snapshots.NEWEST_GENERATION_PER_OFFICE_SQL),
    "latest_snapshot": (snapshots.latest_snapshot, snapshots.NEWEST_GENERATION_ROWS_SQL),
    "rows_at_generation": (snapshots.rows_at_generation, snapshots.ROWS_AT_GENERATION_C5_SQL),
    "require_not_null": (snapshots.require_not_null, snapshots.ROWS_WITH_KEY_SQL),
    "star_except": (snapshots.star_except, snapshots.RAW_WITHOUT_LOADER_COLUMNS_SQL),
    "tag_branch": (snapshots.tag_branch, snapshots.B3_ROWS_TAGGED_SQL),
    "dropped_null_key_rows": (snapshots.dropped_null_key_rows, snapshots.NEWEST_ROWS_WITHOUT_KEY_SQL),
    "late_rows": (snapshots.late_rows, snapshots.LATE_REDELIVERIES_SQL),
    "generation_history": (snapshots.generation_history, snapshots.LOADS_PER_GENERATION_SQL),
    "generation_changes": (snapshots.generation_changes, snapshots.KEYS_ADDED_REMOVED_KEPT_SQL),
    "newest_load_accounting": (snapshots.newest_load_accounting, snapshots.NEWEST_LOAD_ACCOUNTING_SQL),
    "landing_changes": (snapshots.landing_changes, snapshots.LANDING_CHANGES_SQL),
    "staged_columns": (schema.staged_columns, schema.STAGED_COLUMNS_SQL),
    "resolve_key_column": (schema.resolve_key_column, schema.KEY_COLUMN_MATCHES_SQL),
    "landing_quality_report": (reports.landing_quality_report, reports.LANDING_KEY_QUALITY_SQL),
    "mart_rows_per_office": (reports.mart_rows_per_office, reports.ROWS_AND_BLANK_KEYS_PER_OFFICE_SQL),
    "office_freshness": (reports.office_freshness, reports.OFFICE_FRESHNESS_SQL),
    "empty_offices": (reports.empty_offices, reports.OFFICES_WITHOUT_MART_ROWS_SQL),
    "repeated_mart_rows": (reports.repeated_mart_rows, reports.REPEATED_MART_ROWS_SQL),
    "repeated_keys_per_office": (reports.repeated_keys_per_office, reports.REPEATED_KEYS_PER_OFFICE_SQL),
    "keys_in_several_offices": (reports.keys_in_several_offices, reports.KEYS_IN_SEVERAL_OFFICES_SQL),
    "top_keys_in_mart": (reports.top_keys_in_mart, reports.TOP_10_KEYS_SQL),
    "load_audit": (reports.load_audit, reports.LOAD_AUDIT_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables in {path}")
    return path


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def plain(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, duck, tables_dir, name):
    job, sql = CASES[name]
    df = job(spark, tables_dir)
    rel = duck.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    got = bag(df.collect())
    want = bag(tuple(plain(v) for v in row) for row in rel.fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, f"{sum(missing.values())} missing, {sum(extra.values())} extra"


def test_onboarding_lands_in_the_existing_raw_table(spark, duck, tables_dir, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    table = create_raw_table(spark, f"{name}.raw", f"{scratch}/raw", initial=read(spark, tables_dir, "registry_raw"))
    rows = spark.table(table).count()
    got = bag(mart.add_branch(spark, tables_dir, table, namespace=name).collect())
    assert got == bag(tuple(plain(v) for v in row) for row in duck.sql(mart.MART_WITH_C7_SQL).fetchall())
    assert spark.table(table).where("office != 'C7'").count() == rows
    with pytest.raises(ValueError, match="already loaded"):
        mart.add_branch(spark, tables_dir, table, office="A1", namespace=name)
    assert spark.table(table).where("office != 'C7'").count() == rows


@pytest.mark.parametrize("stop", ["land_batch", "add_to_views", "record"])
def test_a_stopped_onboarding_is_finished_by_the_next_run(spark, tables_dir, scratch, monkeypatch, stop):
    name = f"t_{uuid.uuid4().hex[:8]}"
    table = create_raw_table(spark, f"{name}.raw", f"{scratch}/raw", initial=read(spark, tables_dir, "registry_raw"))
    done = getattr(mart, stop)

    def stopped(*args, **options):  # made up: the run ends right after this step has begun or finished
        if stop == "land_batch":
            done(*args, **options)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(mart, stop, stopped)
        with pytest.raises(KeyboardInterrupt):
            mart.add_branch(spark, tables_dir, table, namespace=name)
    rows = mart.add_branch(spark, tables_dir, table, namespace=name).where("kantor_id = 'C7'").count()
    landed = spark.table(table).where("office = 'C7'")
    assert rows == landed.where("k IS NOT NULL").count() and landed.select("_airbyte_generation_id").distinct().count() == 1
    with pytest.raises(ValueError, match="already loaded"):
        mart.add_branch(spark, tables_dir, table, namespace=name)
