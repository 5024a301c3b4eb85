"""Jobs that build, publish, load and export the consolidated mart.

The mart holds every office's current valid rows: the newest generation per
office (taken before the key filter), rows whose ``k`` is present, loader
columns and the sheet row number removed, and ``kantor_id`` = office code as
the last column. Jobs that load or refresh work on existing tables, by name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.functions.columns import GENERATION
from branchmart.jobs.common import folder_namespace, office_codes, read, tables
from branchmart.operators.stage import consolidate as consolidate_rows
from branchmart.operators.stage import consolidate_as_of as consolidate_rows_as_of
from branchmart.plans.branch_schema import BranchSchemaError, require_valid_branches, validate_branch_schemas
from branchmart.plans.views import (
    Branch,
    add_branch as add_to_views,
    publish_consolidated_view,
    publish_staging_view,
    publish_views,
    read_model,
)
from branchmart.session import run_folder
from branchmart.sources.catalog import table_location
from branchmart.sources.export import export_snapshot, refresh_branches, refresh_changed_offices
from branchmart.sources.landing import land_generation as land_batch
from branchmart.sources.landing import read_ledger, read_raw, record

log = logging.getLogger(__name__)

RAW = "registry_raw"
LANDING = "registry_landing"

CONSOLIDATED_MART_SQL = """
WITH newest AS (
  SELECT office, max(_airbyte_generation_id) AS last_gen FROM registry_raw GROUP BY office
)
SELECT r.k, r.full_name, r.sex, r.date_of_birth, r.rt_rw, r.family_card, r.address, r.village,
       r.religion, r.marital_status, r.occupation, r.household_size, r.monthly_income,
       r.verified_at, r.phones, r.geo, r.office AS kantor_id
FROM registry_raw r
JOIN newest n ON r.office = n.office AND r._airbyte_generation_id = n.last_gen
WHERE r.k IS NOT NULL
"""

A1_STAGING_SQL = f"SELECT * FROM ({CONSOLIDATED_MART_SQL}) m WHERE kantor_id = 'A1'"

MART_AS_OF_2026_SQL = """
WITH seen AS (
  SELECT * FROM registry_raw WHERE _airbyte_extracted_at < TIMESTAMP '2026-01-01 00:00:00'
), newest AS (
  SELECT office, max(_airbyte_generation_id) AS last_gen FROM seen GROUP BY office
)
SELECT r.k, r.full_name, r.sex, r.date_of_birth, r.rt_rw, r.family_card, r.address, r.village,
       r.religion, r.marital_status, r.occupation, r.household_size, r.monthly_income,
       r.verified_at, r.phones, r.geo, r.office AS kantor_id
FROM seen r
JOIN newest n ON r.office = n.office AND r._airbyte_generation_id = n.last_gen
WHERE r.k IS NOT NULL
"""

MART_WITH_C7_SQL = f"""
{CONSOLIDATED_MART_SQL}
UNION ALL
SELECT k, full_name, sex, date_of_birth, rt_rw, family_card, address, village, religion,
       marital_status, occupation, household_size, monthly_income, verified_at, phones, geo,
       office AS kantor_id
FROM registry_landing WHERE office = 'C7' AND k IS NOT NULL
"""


def _raw_table(spark: SparkSession, tables_dir: str) -> str:
    """The registry's raw table exposed in the catalog, in a namespace of its folder."""
    return tables(tables_dir).register(spark, RAW, namespace=folder_namespace("raw", tables_dir))


def consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated mart, published as a live view and read back by name.

    The view is one statement: a grouped maximum per office and a broadcast
    semi join, so a read moves no payload
    row between executors; a newer load shows on the next read.
    """
    view = publish_consolidated_view(spark, _raw_table(spark, tables_dir), namespace=folder_namespace("analytics", tables_dir), name="mart")
    return read_model(spark, view)


def consolidate_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consolidated mart as a DataFrame (newest generations resolved now).

    The newest generation numbers become a Parquet filter, so files and row
    groups of older loads are skipped; used by the reports over the mart.
    """
    return consolidate_rows(read(spark, tables_dir, RAW))


def stage_branch(spark: SparkSession, tables_dir: str, office: str = "A1") -> DataFrame:
    """One office's staging view, published and read back by name."""
    view = publish_staging_view(spark, Branch(office, _raw_table(spark, tables_dir), "office"), namespace=folder_namespace("analytics", tables_dir))
    return read_model(spark, view)


def consolidate_as_of(spark: SparkSession, tables_dir: str, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """The mart as a reader saw it at ``cutoff`` (rows extracted before it only)."""
    return consolidate_rows_as_of(read(spark, tables_dir, RAW), cutoff)


def publish_mart_view(spark: SparkSession, tables_dir: str, check_columns: bool = False) -> DataFrame:
    """Publish one staging view per office and the mart view over them; read the mart.

    Offices are those present in the raw table, in code order. With
    ``check_columns`` the offices' column listings are checked first, and the
    job stops before it reads any row if one of them cannot join the mart.
    """
    if check_columns:
        require_valid_branches(validate_branch_schemas(read(spark, tables_dir, "branch_columns")))
    table = _raw_table(spark, tables_dir)
    codes = office_codes(spark.table(table))
    mart = publish_views(spark, [Branch(c, table, "office") for c in codes], namespace=folder_namespace("analytics", tables_dir))
    return read_model(spark, mart)


def export_mart(
    spark: SparkSession, tables_dir: str, location: str | None = None, table: str | None = None
) -> DataFrame:
    """Materialize the mart as a table partitioned by ``kantor_id`` and read it back.

    A second export to the same location replaces the first. The table's name
    follows from the location unless one is given; without a location, every
    run writes a new export.

    The export records which load of each office it holds, so later refreshes
    can rewrite only the offices whose newest load changed.
    """
    target = location or f"{run_folder(spark, 'export')}/mart"
    name = table or f"{folder_namespace('export', target)}.mart"
    return spark.table(export_snapshot(spark, read(spark, tables_dir, RAW), name, target))


def refresh_export(spark: SparkSession, tables_dir: str, table: str, offices: tuple[str, ...] = ()) -> DataFrame:
    """Refresh an existing export, by name, from the current raw rows; return the export.

    Only the given offices are rewritten or, without any, those whose newest
    load differs from the one the export holds.
    """
    raw = read(spark, tables_dir, RAW)
    if offices:
        refresh_branches(spark, table, consolidate_rows(raw.where(F.col("office").isin(list(offices)))), offices)
    else:
        refresh_changed_offices(spark, raw, table)
    return spark.table(table)


def _ledger(spark: SparkSession, raw_table: str) -> str:
    """The record of landed batches, kept beside the raw table's folder."""
    return f"{table_location(spark, raw_table).rstrip('/')}-ledger"


def land_generation(spark: SparkSession, tables_dir: str, raw_table: str, batch_id: str | None = None) -> DataFrame:
    """Land every office's next sheet extract in ``raw_table`` as one new generation; return its rows.

    An extract that an office has landed last is not landed again. With a
    ``batch_id``, whatever has that name lands once, whatever it holds.
    """
    return land_batch(spark, raw_table, read(spark, tables_dir, LANDING), batch_id, _ledger(spark, raw_table))


def add_branch(spark: SparkSession, tables_dir: str, raw_table: str, office: str = "C7", namespace: str = "analytics") -> DataFrame:
    """Onboard an office: land its first extract in ``raw_table``, republish the mart with it.

    The ledger says how far an onboarding has come. A run that was stopped is taken
    up where it stopped; an office that is published, or was loaded in another
    way, is refused before anything is written. The views of ``namespace`` are
    replaced only after the union check.
    """
    ledger, batch = _ledger(spark, raw_table), f"onboard-{office}"
    states = {r["state"] for r in read_ledger(spark, ledger).where(F.col("batch_id") == batch).select("state").distinct().collect()}
    codes = office_codes(read_raw(spark, raw_table))
    if "published" in states or (office in codes and not states):
        raise ValueError(f"office {office!r} is already loaded")
    extract = read(spark, tables_dir, LANDING).where(F.col("office") == office)
    landed = land_batch(spark, raw_table, extract, batch, ledger)
    others = [Branch(c, raw_table, "office") for c in codes if c != office]
    add_to_views(spark, others, Branch(office, raw_table, "office"), namespace=namespace)
    newest = landed.agg(F.max(GENERATION)).first()[0]
    record(spark, ledger, [(batch, office, newest, "published", None)])
    return spark.table(f"{namespace}.mart_capil")


def held_back_offices(extract: DataFrame, listing: DataFrame) -> DataFrame:
    """Offices of the next extracts that must not load, with the reason."""
    report = validate_branch_schemas(listing)
    reason = F.when(F.col("status").isNull(), "no column listing").when(F.col("status") == "error", F.col("reason"))
    offices = extract.select("office").distinct().join(report, "office", "left")
    return offices.select("office", reason.alias("reason")).where("reason IS NOT NULL")


def load_and_refresh(
    spark: SparkSession, tables_dir: str, raw_table: str, export: str, batch_id: str | None = None, required: tuple[str, ...] = ()
) -> DataFrame:
    """The regular run: check column listings, land the next extracts, refresh their offices in the export.

    Offices whose listing cannot join the mart, or that have none, are held back
    and logged with the reason; if one of them is ``required``, the run stops
    before it writes anything. A run repeated with the same extracts loads nothing twice.
    """
    extract = read(spark, tables_dir, LANDING)
    held = {r["office"]: r["reason"] for r in held_back_offices(extract, read(spark, tables_dir, "branch_columns")).collect()}
    for office, reason in sorted(held.items()):
        log.warning("office %s is held back: %s", office, reason)
    if stopped := sorted(set(required) & set(held)):
        raise BranchSchemaError("; ".join(f"{office}: {held[office]}" for office in stopped))
    offices = [office for office in office_codes(extract) if office not in held]
    land_batch(spark, raw_table, extract.where(F.col("office").isin(offices)), batch_id, _ledger(spark, raw_table))
    raw = read_raw(spark, raw_table).where(F.col("office").isin(offices))
    refresh_branches(spark, export, consolidate_rows(raw), offices)
    return spark.table(export)


def live_mart_after_load(spark: SparkSession, raw_table: str, extract: DataFrame, namespace: str, ledger: str) -> DataFrame:
    """Publish the views over ``raw_table``, land ``extract``, then read the mart view.

    The views are not published again between the load and the read: the
    new generation shows because views re-plan on every read.
    """
    codes = office_codes(read_raw(spark, raw_table))
    mart = publish_views(spark, [Branch(c, raw_table, "office") for c in codes], namespace=namespace)
    land_batch(spark, raw_table, extract, "live-check", ledger)
    return spark.table(mart)
