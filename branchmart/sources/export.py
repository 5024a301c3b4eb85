"""Sinks: the mart materialized as a table partitioned by office code.

BI tools read the export by one name, which is a view over the newest *version* of
the export. A version is a table whose partitions, one for each office, say in
which folder the office's rows lie. Every export and every refresh writes its rows
to a new folder, defines a new version over it, and then replaces the view in one
step. So a reader sees the whole export before the step or the whole one after
it, also while a run is going on or after one that was stopped.

A full export writes all offices. A refresh writes only the selected ones; the new
version takes the others' partitions from the version before, without copying a
row. An export made by :func:`export_snapshot` records which load of each office
it holds, so :func:`refresh_changed_offices` can select by itself the offices
whose newest load has changed since.

The write does not repartition by office: each task writes the partitions
its rows belong to, so one large office is spread over many tasks and files.

Folders that no version uses any more are left to the storage's own clean-up;
readers that began before the last step may still be reading them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchmart.functions.columns import GENERATION, TAG, exact_col, quote
from branchmart.operators.joins import BROADCAST_ROW_LIMIT, pin_small
from branchmart.operators.snapshot import OFFICE, max_generation, rows_at_newest
from branchmart.operators.stage import consolidate
from branchmart.sources.catalog import holds_files, register_external_table

#: Properties of the export's view: its folder, its version and the version before.
ROOT, VERSION, BEFORE = "branchmart.root", "branchmart.version", "branchmart.before"

#: What a version holds: a row per office with its folder, if it has rows, and the load it was made from, if known.
CONTENTS = "office string, folder string, generation bigint, rows bigint"
PARTITIONS_AT_ONCE = 500


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    """The view's properties; none if there is no export yet."""
    if not spark.catalog.tableExists(table):
        return {}
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if VERSION not in found:
        raise RuntimeError(f"{table} exists and is not an export")
    return found


def _contents(spark: SparkSession, export: dict[str, str]) -> DataFrame:
    """Offices of the export's current version."""
    return spark.read.schema(CONTENTS).parquet(f"{export[ROOT]}/contents/{export[VERSION]}")


def _new_version() -> str:
    return uuid.uuid4().hex[:12]


def _write_rows(spark: SparkSession, rows: DataFrame, root: str, version: str, tag: str) -> DataFrame:
    """Write ``rows`` to the version's own folder; return the offices that have any, with their folders."""
    folder = f"{root}/rows/{version}"
    rows.write.partitionBy(tag).parquet(folder)
    # Only partition names are read back.
    held = spark.read.schema(T.StructType([*rows.schema.fields])).parquet(folder).select(F.col(quote(tag)).alias("office")).distinct()
    return held.select("office", F.concat(F.lit(f"{folder}/{tag}="), "office").alias("folder"))


def _publish(
    spark: SparkSession, table: str, root: str, version: str, schema: T.StructType, contents: DataFrame, tag: str, limit: int
) -> str:
    """Define the version's table over its offices' folders, then let the view show it."""
    before = _properties(spark, table)
    contents.select("office", "folder", "generation", "rows").coalesce(1).write.parquet(f"{root}/contents/{version}")
    offices = pin_small(spark.read.schema(CONTENTS).parquet(f"{root}/contents/{version}").where("folder IS NOT NULL").select("office", "folder"), limit).collect()
    _check_codes([r["office"] for r in offices])
    stored = T.StructType([f for f in schema.fields if f.name != tag] + [T.StructField(tag, T.StringType())])
    target = register_external_table(spark, f"{table}_{version}", f"{root}/rows/{version}", stored, partitioned_by=(tag,))
    specs = [f"PARTITION ({quote(tag)} = '{r['office']}') LOCATION '{r['folder']}'" for r in offices]
    for first in range(0, len(specs), PARTITIONS_AT_ONCE):
        spark.sql(f"ALTER TABLE {target} ADD {' '.join(specs[first : first + PARTITIONS_AT_ONCE])}")
    properties = {ROOT: root, VERSION: version, BEFORE: before.get(VERSION, "")}
    listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    columns = ", ".join(quote(f.name) for f in schema.fields)
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ({listed}) AS SELECT {columns} FROM {target}")
    if before.get(BEFORE):  # two steps old; its folders stay
        spark.sql(f"DROP TABLE IF EXISTS {table}_{before[BEFORE]}")
    return table


def export_mart(
    spark: SparkSession,
    mart: DataFrame,
    table: str,
    location: str,
    tag: str = TAG,
    loads: DataFrame | None = None,
    limit: int = BROADCAST_ROW_LIMIT,
) -> str:
    """Write ``mart`` as the new version of the export ``table``, partitioned by the office tag.

    ``location`` is the folder under which a first export and all that follow keep
    their rows; one that holds other files is refused. ``loads`` (office,
    generation and rows) says which loads the mart was made from.
    """
    known = _properties(spark, table)
    if not known and holds_files(spark, location):
        raise RuntimeError(f"{location} already holds files that no export of {table} wrote; choose an empty location")
    root, version = location.rstrip("/"), _new_version()
    namespace = table.rpartition(".")[0]
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}")
    written = _write_rows(spark, mart, root, version, tag)
    contents = _with_loads(written, loads)
    return _publish(spark, table, root, version, mart.schema, contents, tag, limit)


def _with_loads(written: DataFrame, loads: DataFrame | None) -> DataFrame:
    """Offices with folder, generation and rows; offices of ``loads`` without a row in the mart have no folder."""
    if loads is None:
        return written.select("office", "folder", F.lit(None).cast("long").alias("generation"), F.lit(None).cast("long").alias("rows"))
    return written.join(loads, ["office"], "full")


def _check_codes(codes: Sequence[str]) -> None:
    for code in codes:
        if not code.replace("_", "").isalnum():
            raise ValueError(f"office code {code!r} must be letters, digits or _")


def refresh_branches(
    spark: SparkSession,
    table: str,
    mart: DataFrame,
    offices: Sequence[str],
    tag: str = TAG,
    loads: DataFrame | None = None,
    limit: int = BROADCAST_ROW_LIMIT,
) -> str:
    """Replace the rows of ``offices`` in the export by those of ``mart``; others stay as they are.

    ``mart`` is the current mart (or any superset of the selected offices' rows).
    Columns the mart has and the export lacks are added, so a column added to the
    raw rows appears with the refresh (NULL in offices not refreshed). A selected
    office without any row leaves the export.

    All selected offices change together, when the refresh has succeeded.
    """
    export = _properties(spark, table)
    if not export:
        raise ValueError(f"there is no export {table}")
    codes = list(dict.fromkeys(offices))
    _check_codes(codes)
    held = [f for f in spark.table(table).schema.fields if f.name != tag]
    have = {f.name for f in held}
    new = [f for f in mart.schema.fields if f.name not in {*have, tag}]
    columns = [
        mart[quote(f.name)] if f.name in mart.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in [*held, *new]
    ]
    selected = mart.where(F.col(quote(tag)).isin(codes)).select(*columns, F.col(quote(tag)))
    version = _new_version()
    contents = _with_loads(_write_rows(spark, selected, export[ROOT], version, tag), loads)
    others = _contents(spark, export).where(~F.col("office").isin(codes))
    return _publish(spark, table, export[ROOT], version, selected.schema, others.unionByName(contents), tag, limit)


def newest_loads(
    raw: DataFrame, office: str = OFFICE, generation: str = GENERATION, limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """One row per office with a non-null generation: ``office``, generation, ``rows`` of that load.

    Computed once and held locally (one row per office, size-checked). The
    row count reads only the office and generation columns of each office's
    newest load, so a late re-delivery into that load also counts as a change.
    """
    maxima = max_generation(raw, (office,), generation)
    pairs = pin_small(maxima.where(F.col("last_gen").isNotNull()).withColumnRenamed("last_gen", generation), limit)
    current = rows_at_newest(raw, pairs, (office,), generation, limit)
    counts = current.groupBy(exact_col(current, office).alias(office)).agg(F.count(F.lit(1)).alias("rows"))
    loads = pairs.join(counts, [office], "left").select(office, generation, F.coalesce("rows", F.lit(0)).alias("rows"))
    return pin_small(loads, limit)


def recorded_loads(spark: SparkSession, table: str) -> dict[str, tuple[int | None, int | None]]:
    """The loads an export holds: office -> (generation, rows), or (None, None) where it doesn't know."""
    return {r["office"]: (r["generation"], r["rows"]) for r in _contents(spark, _properties(spark, table)).collect()}


def _named(loads: DataFrame, office: str, generation: str) -> DataFrame:
    return loads.select(F.col(office).alias("office"), F.col(generation).alias("generation"), "rows")


def export_snapshot(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    location: str,
    office: str = OFFICE,
    generation: str = GENERATION,
) -> str:
    """Export the mart of ``raw`` and record which load of each office it holds.

    The mart is built from the same pinned (office, generation) pairs that are
    recorded, so a load that lands while the export runs cannot slip in
    unrecorded.
    """
    loads = newest_loads(raw, office, generation)
    mart = consolidate(raw, office=office, generation=generation, newest=loads.select(office, generation))
    return export_mart(spark, mart, table, location, loads=_named(loads, office, generation))


def refresh_changed_offices(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    office: str = OFFICE,
    generation: str = GENERATION,
) -> list[str]:
    """Refresh only the offices whose newest load differs from what the export holds.

    An office changes when its newest generation or that load's row count
    differs from the record, when the record doesn't know its load, when it is new,
    or when it has no load any more. Raw loads are taken as append-only: a
    load's rows may grow by late re-deliveries but are never edited in place.
    Returns the refreshed office codes.
    """
    held = recorded_loads(spark, table)
    loads = newest_loads(raw, office, generation)
    current = {r[office]: (r[generation], r["rows"]) for r in loads.collect()}
    changed = sorted({o for o, load in current.items() if held.get(o) != load} | (set(held) - set(current)))
    if changed:
        scoped = pin_small(loads.where(F.col(office).isin(changed)))
        pairs = scoped.select(office, generation)
        mart = consolidate(raw.where(exact_col(raw, office).isin(changed)), office=office, generation=generation, newest=pairs)
        refresh_branches(spark, table, mart, changed, loads=_named(scoped, office, generation))
    return changed
