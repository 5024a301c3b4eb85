"""Landing sheet extracts into the raw table as new generations.

The raw table is a Parquet table partitioned by ``office`` and generation.
Landing a batch gives every office in it one new generation (its current
maximum plus one), fills the four loader columns and appends the rows.
Earlier generations are never touched.

Identity: unless the caller names the batch, every office's extract is known by
a fingerprint of its rows, in any order. A new extract is landed; the one that the
office landed last is not landed again, so a job that is run twice adds nothing.

Restarts: before any data is written the generation chosen for each office is
recorded in a small ledger; a rerun of the same batch reuses those numbers,
unless another batch has landed under them since. Rows are written to the table's folder with
dynamic partition overwrite, which replaces exactly the ``(office, new
generation)`` partitions, so a rerun after a stop at any point rewrites the
same partitions instead of adding a second copy. Only when the write has
committed are the new partitions added to the catalog, in one statement:
readers never see a half-written generation. The ledger then marks the
offices as landed and later reruns skip them.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchmart.functions.columns import EXTRACTED_AT, GENERATION, META, RAW_ID, quote
from branchmart.operators.joins import BROADCAST_ROW_LIMIT, pin_small
from branchmart.operators.snapshot import OFFICE, literal_filter
from branchmart.sources.catalog import read_stored, register_external_table, table_location
from branchmart.sources.schemas import REGISTRY_RAW

RAW_PARTITIONS = (OFFICE, GENERATION)
DROPPED_AT_ONCE = 500
#: How Spark names the folder of rows without a partition value.
NO_GENERATION = "__HIVE_DEFAULT_PARTITION__"

LEDGER = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("office", T.StringType()),
        T.StructField("generation", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)


def create_raw_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: T.StructType = REGISTRY_RAW,
    initial: DataFrame | None = None,
) -> str:
    """Create the partitioned raw table at ``location``; optionally import existing loads.

    Rows are first brought together by load, so there are few files per load;
    adaptive execution splits large loads over several tasks.
    """
    register_external_table(spark, table, location, schema, partitioned_by=RAW_PARTITIONS)
    if initial is not None:
        order = spark.table(table).columns
        rows = initial.select(*[quote(c) for c in order]).hint("rebalance", *[F.col(c) for c in RAW_PARTITIONS])
        rows.write.insertInto(table)
    return table


def read_raw(spark: SparkSession, table: str, schema: T.StructType = REGISTRY_RAW) -> DataFrame:
    """The raw table with columns in declared order (partition columns are stored last)."""
    return spark.table(table).select(*[quote(f.name) for f in schema.fields])


def read_ledger(spark: SparkSession, location: str) -> DataFrame:
    """All entries of the ledger; none if there is no ledger yet."""
    stored = read_stored(spark, location, LEDGER)
    return spark.createDataFrame([], LEDGER) if stored is None else stored


def record(spark: SparkSession, location: str, entries: list[tuple[str, str, int, str, int | None]]) -> None:
    """Append entries of batch, office, generation, state and rows to the ledger."""
    if not entries:
        return
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(*entry, now) for entry in entries], LEDGER).coalesce(1).write.mode("append").parquet(location)


def extract_fingerprints(extract: DataFrame) -> DataFrame:
    """Per office: ``rows``, and a ``fingerprint`` of them that doesn't depend on their order.

    Rows are hashed as JSON text, where a value and the column it stands in belong
    together. Copies count.
    """
    row = F.to_json(F.struct(*[quote(c) for c in sorted(extract.columns)]))
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), row).cast("decimal(20,0)")).cast("string")
    return extract.groupBy(OFFICE).agg(F.count(F.lit(1)).alias("rows"), F.md5(F.concat_ws("/", total(1), total(2))).alias("fingerprint"))


def _known_landings(ledger: DataFrame, batches: DataFrame) -> dict[tuple[str, str], int]:
    """What the ledger says of each office's batch: (office, state) -> generation.

    A batch named by its content may return after another one, when a sheet is put
    back to an earlier state. It then counts as new, so entries older than the last
    landing of another batch are left out for it.
    """
    entries = ledger.join(pin_small(batches.withColumnRenamed("batch_id", "own")), [OFFICE])
    other = F.max(F.when((F.col("batch_id") != F.col("own")) & (F.col("state") == "landed"), F.col("generation")))
    own = entries.groupBy(OFFICE, "by_content").agg(other.alias("other"), *[
        F.max(F.when((F.col("batch_id") == F.col("own")) & (F.col("state") == state), F.col("generation"))).alias(state)
        for state in ("planned", "landed")
    ])
    known = {}
    for r in own.collect():
        for state in ("planned", "landed"):
            if r[state] is not None and not (r["by_content"] and r["other"] is not None and r[state] < r["other"]):
                known[r[OFFICE], state] = r[state]
    return known


def land_generation(
    spark: SparkSession,
    raw_table: str,
    extract: DataFrame,
    batch_id: str | None,
    ledger: str,
    load_time: dt.datetime | None = None,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Land one batch of sheet extracts (rows with an ``office`` column).

    Without a ``batch_id``, an office's extract is its own batch, known by its
    content. Returns the batch's rows as stored in the raw table, including offices
    a previous run of the same batch already landed.
    """
    raw = spark.table(raw_table)
    extracts = pin_small(extract_fingerprints(extract), limit)
    named = F.concat(F.lit("extract-"), "fingerprint") if batch_id is None else F.lit(batch_id)
    batches = extracts.select(OFFICE, named.alias("batch_id"), F.lit(batch_id is None).alias("by_content"))
    wanted = {r[OFFICE]: r["rows"] for r in extracts.collect()}
    batch = {r[OFFICE]: r["batch_id"] for r in batches.collect()}

    states = _known_landings(read_ledger(spark, ledger), batches)
    landed = {o: g for (o, s), g in states.items() if s == "landed"}
    planned = {o: g for (o, s), g in states.items() if s == "planned"}

    pending = sorted(o for o in wanted if o not in landed)
    for office in pending:
        if not office.replace("_", "").isalnum():
            raise ValueError(f"office code {office!r} must be letters, digits or _")
    # A planned generation that readers already see was either landed by this batch
    # just before it stopped, or taken by another batch since; then a new one is planned.
    seen = _loaded_by(raw, {o: planned[o] for o in pending if o in planned})
    done = [o for o, batches in seen.items() if batches == {batch[o]}]
    record(spark, ledger, [(batch[o], o, planned[o], "landed", wanted[o]) for o in done])
    pending = [o for o in pending if o not in done]
    unplanned = [o for o in pending if o not in planned or o in seen]
    known: dict[str, int | None] = {}
    if unplanned:
        # Only partition columns are read, and only the batch's offices' partitions.
        current = raw.where(F.col(OFFICE).isin(unplanned)).groupBy(OFFICE).agg(F.max(GENERATION).alias("last_gen"))
        known = {r[OFFICE]: r["last_gen"] for r in current.collect()}
    for office in unplanned:
        last = known.get(office)
        planned[office] = 0 if last is None else last + 1
    record(spark, ledger, [(batch[o], o, planned[o], "planned", None) for o in unplanned])

    if pending:
        stamp = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        at_type = raw.schema[EXTRACTED_AT].dataType
        # Rows extracted at or after the stamp are rare; Parquet statistics let the
        # scan skip every row group that ends before it.
        later = (
            raw.where(F.col(EXTRACTED_AT) >= F.lit(stamp.isoformat(sep=" ")).cast(at_type))
            .agg(F.max(EXTRACTED_AT))
            .first()[0]
        )
        if later is not None:
            stamp = later.replace(tzinfo=None) + dt.timedelta(milliseconds=1)
        plan = pin_small(
            spark.createDataFrame([(o, planned[o], batch[o]) for o in pending], f"{OFFICE} string, {GENERATION} bigint, _batch string"), limit
        )
        meta = F.to_json(F.struct(F.array().cast("array<string>").alias("changes"), F.col("_batch").alias("sync_id")))
        rows = extract.join(plan, [OFFICE], "inner").withColumns(
            {
                RAW_ID: F.expr("uuid()"),
                EXTRACTED_AT: F.lit(stamp.isoformat(sep=" ")).cast(at_type),
                META: meta,
            }
        )
        (
            rows.select(*[quote(c) for c in raw.columns])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*RAW_PARTITIONS)
            .parquet(table_location(spark, raw_table))
        )
        specs = " ".join(
            f"PARTITION ({quote(OFFICE)} = '{o}', {quote(GENERATION)} = {planned[o]})" for o in pending
        )
        spark.sql(f"ALTER TABLE {raw_table} ADD IF NOT EXISTS {specs}")
        record(spark, ledger, [(batch[o], o, planned[o], "landed", wanted[o]) for o in pending])

    loads = [(o, landed.get(o, planned.get(o))) for o in sorted(wanted)]
    all_pairs = pin_small(spark.createDataFrame(loads, f"{OFFICE} string, {GENERATION} bigint"), limit)
    stored = read_raw(spark, raw_table)
    return stored.join(all_pairs, [OFFICE, GENERATION], "left_semi").select(*[quote(c) for c in stored.columns])


def _loaded_by(raw: DataFrame, generations: dict[str, int]) -> dict[str, set[str]]:
    """For the given loads that hold rows: the batches that landed them."""
    if not generations:
        return {}
    keys = [OFFICE, GENERATION]
    rows = raw.where(literal_filter(raw, keys, list(generations.items())))
    batch = F.get_json_object(META, "$.sync_id").alias("batch")
    found: dict[str, set[str]] = {}
    for r in rows.select(*keys, batch).distinct().collect():
        if generations.get(r[OFFICE]) == r[GENERATION]:
            found.setdefault(r[OFFICE], set()).add(r["batch"])
    return found


def expire_generations(spark: SparkSession, table: str, keep: int = 2, at_once: int = 8) -> DataFrame:
    """Keep only the newest ``keep`` loads of each office in the raw table; return the table.

    Older loads and rows without a generation are taken out partition by
    partition, ``at_once`` of them at a time; no row that stays is read or written. A partition is overwritten
    with nothing before the catalog forgets it, so its rows are gone from storage
    too, and a stopped run is finished by the next one.
    """
    if keep < 1:
        raise ValueError("at least one load of each office must stay")
    loads = spark.table(table).select(*RAW_PARTITIONS).distinct()
    newest_first = Window.partitionBy(OFFICE).orderBy(F.col(GENERATION).desc_nulls_last())
    old = loads.withColumn("_rank", F.row_number().over(newest_first)).where((F.col("_rank") > keep) | F.col(GENERATION).isNull())
    nothing = spark.table(table).drop(*RAW_PARTITIONS).where("FALSE")
    location, expired = table_location(spark, table), [tuple(r)[:2] for r in old.collect()]

    def empty(load: tuple[str, int | None]) -> None:
        """Overwrite one load's partition; its folder is the only one that the write touches."""
        folder = f"{OFFICE}={load[0]}/{GENERATION}={NO_GENERATION if load[1] is None else load[1]}"
        nothing.write.mode("overwrite").parquet(f"{location}/{folder}")

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(empty, expired))
    specs = [f"PARTITION ({quote(OFFICE)} = '{o}', {quote(GENERATION)} = {'NULL' if g is None else g})" for o, g in expired]
    for first in range(0, len(specs), DROPPED_AT_ONCE):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs[first : first + DROPPED_AT_ONCE])}")
    return read_raw(spark, table)


def gained_rows(raw_after: DataFrame, before: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Per office: rows and distinct generations above the office's newest before a landing.

    ``before`` has one row per office with ``last_gen`` (see
    :func:`branchmart.operators.snapshot.max_generation`); an office absent
    from it gains every row it has.
    """
    pinned = pin_small(before.select(OFFICE, "last_gen"), limit)
    joined = raw_after.join(pinned, [OFFICE], "left")
    gen = F.col(GENERATION)
    new = joined.where(gen.isNotNull() & (F.col("last_gen").isNull() | (gen > F.col("last_gen"))))
    return new.groupBy(OFFICE).agg(
        F.count(F.lit(1)).alias("rows_added"), F.countDistinct(gen).alias("new_generations")
    )
