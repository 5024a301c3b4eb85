"""Reports over the mart, the raw loads and the next landing batch.

All of these are grouped aggregates. Counts per key value are computed with
map-side partial aggregation, so a hot value (such as the all-zero
placeholder key held by a tenth of all rows) is reduced on every executor
before the shuffle and never lands whole on one task. Joins only ever meet
tables with one row per office, or the size-checked set of repeated row
hashes that lets copy searches shuffle only candidate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchmart.functions.columns import EXTRACTED_AT, GENERATION, TAG, exact_col, quote
from branchmart.functions.keys import is_blank, is_zero_placeholder
from branchmart.operators.joins import pin_small
from branchmart.operators.snapshot import OFFICE, generation_stats, max_generation, rows_at_newest
from branchmart.session import checkpoint_root


def hashable(col: Column, dt: T.DataType) -> Column:
    """``col`` with -0.0 turned into 0.0 at any depth.

    Grouping treats 0.0 and -0.0 as equal, but hashing does not; after this,
    rows that group together also hash together (NaN already hashes alike).
    """
    if not _has_float(dt):
        return col
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.when(col == 0, F.lit(0).cast(dt)).otherwise(col)
    if isinstance(dt, T.StructType):
        rebuilt = F.struct(*[hashable(col[f.name], f.dataType).alias(f.name) for f in dt.fields])
        return F.when(col.isNull(), F.lit(None).cast(dt)).otherwise(rebuilt)
    if isinstance(dt, T.ArrayType):
        return F.transform(col, lambda e: hashable(e, dt.elementType))
    if isinstance(dt, T.MapType):
        return F.transform_values(col, lambda _, v: hashable(v, dt.valueType))
    return col


def _has_float(dt: T.DataType) -> bool:
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return True
    if isinstance(dt, T.StructType):
        return any(_has_float(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _has_float(dt.elementType)
    if isinstance(dt, T.MapType):
        return _has_float(dt.keyType) or _has_float(dt.valueType)
    return False


def rows_with_repeated_hash(df: DataFrame) -> DataFrame:
    """The rows of ``df`` whose whole-row hash occurs more than once.

    Copies always share a hash, so these rows hold every group of copies
    (plus, rarely, rows that only collide). Finding the repeated hashes
    shuffles 8 bytes per row instead of the row. That set is checkpointed to
    the session's shared checkpoint folder, so it is computed once and
    survives the loss of an executor. Spark picks the join by its size.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    row_hash = F.xxhash64(*[hashable(df[quote(f.name)], f.dataType) for f in df.schema.fields])
    repeated = (
        df.select(row_hash.alias("_row_hash"))
        .groupBy("_row_hash")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("_row_hash")
        .checkpoint()
    )
    return (
        df.withColumn("_row_hash", row_hash)
        .join(repeated, ["_row_hash"], "left_semi")
        .drop("_row_hash")
    )


def _flag(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def rows_per_office(
    mart: DataFrame, offices: DataFrame, office: str = OFFICE, key: str = "k", tag: str = TAG
) -> DataFrame:
    """Mart row count and blank-key count for every office of a directory (0 when none)."""
    counts = mart.groupBy(exact_col(mart, tag).alias("_code")).agg(
        F.count(F.lit(1)).alias("rows"), _flag(is_blank(exact_col(mart, key))).alias("blank_keys")
    )
    listed = offices.select(exact_col(offices, office).alias(tag))
    return listed.join(counts, listed[tag] == counts["_code"], "left").select(
        listed[tag],
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("blank_keys", F.lit(0)).cast("long").alias("blank_keys"),
    )


def approx_distinct_keys(mart: DataFrame, key: str = "k", tag: str = TAG, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per office (relative std. error ``rsd``)."""
    return mart.groupBy(exact_col(mart, tag).alias(tag)).agg(
        F.approx_count_distinct(exact_col(mart, key), rsd).cast("double").alias("distinct_keys")
    )


def repeated_rows(df: DataFrame, count_column: str = "copies") -> DataFrame:
    """Distinct rows occurring two or more times, with their number of occurrences.

    Rows are equal when every column is equal, NULL equal to NULL, arrays and
    structs element by element. Only rows whose row hash repeats can be copies,
    so only those rows are grouped on their full width (see :func:`rows_with_repeated_hash`).
    """
    source = rows_with_repeated_hash(df)
    return (
        source.groupBy(*[source[quote(c)] for c in df.columns])
        .agg(F.count(F.lit(1)).alias(count_column))
        .where(F.col(count_column) >= 2)
    )


def repeated_keys(mart: DataFrame, key: str = "k", tag: str = TAG) -> DataFrame:
    """Key values held by two or more mart rows of the same office."""
    return (
        mart.groupBy(exact_col(mart, tag).alias(tag), exact_col(mart, key).alias(key))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
    )


def keys_in_several_offices(mart: DataFrame, key: str = "k", tag: str = TAG) -> DataFrame:
    """Key values found under two or more offices, with the sorted office codes.

    Rows are first reduced to one per (key, office), so the list collected
    per key is bounded by the number of offices.
    """
    per_office = mart.groupBy(exact_col(mart, key).alias(key), exact_col(mart, tag).alias(tag)).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_office.groupBy(key)
        .agg(
            F.sort_array(F.collect_list(tag)).alias("offices"),
            F.sum("_rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") >= 2)
        .select(key, "offices", "rows")
    )


def top_keys(mart: DataFrame, n: int = 10, key: str = "k") -> DataFrame:
    """The ``n`` key values with most mart rows; ties by key in code-point order.

    The sort-with-limit runs as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition; the rank is numbered on those ``n`` rows.
    """
    counts = mart.groupBy(exact_col(mart, key).alias(key)).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col(key).asc()).limit(n)
    order = Window.orderBy(F.col("rows").desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).alias("rank"), key, "rows")


def landing_quality(landing: DataFrame, office: str = OFFICE, key: str = "k") -> DataFrame:
    """Per office: rows, NULL / blank / all-zero keys, and rows that are exact copies.

    ``copy_rows`` is rows minus distinct rows, where rows compare on every
    column with NULL equal to NULL: the sum, over groups of equal rows, of the
    group size minus one. Groups are found by :func:`repeated_rows`, so only
    rows whose row hash repeats are shuffled on their full width.
    """
    k = exact_col(landing, key)
    counts = landing.groupBy(exact_col(landing, office).alias(office)).agg(
        F.count(F.lit(1)).alias("rows"),
        _flag(k.isNull()).alias("null_keys"),
        _flag(is_blank(k)).alias("blank_keys"),
        _flag(is_zero_placeholder(k)).alias("zero_keys"),
    )
    copies = (
        repeated_rows(landing, "_n")
        .groupBy(F.col(quote(office)).alias(office))
        .agg(F.sum(F.col("_n") - 1).alias("_copies"))
    )
    return counts.join(copies, [office], "left").select(
        office, "rows", "null_keys", "blank_keys", "zero_keys",
        F.coalesce("_copies", F.lit(0)).cast("long").alias("copy_rows"),
    )


def office_freshness(
    raw: DataFrame,
    load_log: DataFrame,
    offices: DataFrame,
    office: str = OFFICE,
    generation: str = GENERATION,
    extracted_at: str = EXTRACTED_AT,
) -> DataFrame:
    """Newest generation, its extraction time range and the newest logged success per office.

    The newest generations come from two narrow columns; the extraction times
    are read from the newest loads only (literal pair filter), not from the
    whole history.
    """
    newest = pin_small(max_generation(raw, (office,), generation))
    pairs = newest.where(F.col("last_gen").isNotNull()).withColumnRenamed("last_gen", generation)
    current = rows_at_newest(raw, pairs, (office,), generation)
    at = exact_col(current, extracted_at)
    span = current.groupBy(exact_col(current, office).alias("_s")).agg(
        F.min(at).alias("first_extracted_at"), F.max(at).alias("last_extracted_at")
    )
    known = newest.select(F.col(quote(office)).alias("_o"), "last_gen")
    logged = (
        load_log.where(F.col("status") == "succeeded")
        .groupBy(F.col("office").alias("_l"))
        .agg(F.max("generation_id").alias("logged_gen"))
    )
    listed = offices.select(exact_col(offices, office).alias("office"))
    out = (
        listed.join(known, listed["office"] == known["_o"], "left")
        .join(span, listed["office"] == span["_s"], "left")
        .join(logged, listed["office"] == logged["_l"], "left")
    )
    agrees = F.coalesce(F.col("last_gen") == F.col("logged_gen"), F.lit(False))
    return out.select(
        "office", "last_gen", "first_extracted_at", "last_extracted_at", "logged_gen", agrees.alias("agrees")
    )


def empty_offices(
    raw: DataFrame,
    mart: DataFrame,
    offices: DataFrame,
    office: str = OFFICE,
    generation: str = GENERATION,
    tag: str = TAG,
) -> DataFrame:
    """Directory offices with no mart row, and why.

    ``no_rows``: nothing loaded; ``no_generation``: rows but every generation
    NULL; ``no_valid_key``: the newest generation has only NULL keys.
    """
    loaded = max_generation(raw, (office,), generation).select(
        F.col(quote(office)).alias("_o"), "last_gen", F.lit(True).alias("_loaded")
    )
    in_mart = mart.groupBy(exact_col(mart, tag).alias("_m")).agg(F.count(F.lit(1)).alias("_rows"))
    listed = offices.select(exact_col(offices, office).alias("office"))
    out = listed.join(loaded, listed["office"] == loaded["_o"], "left").join(
        in_mart, listed["office"] == in_mart["_m"], "left"
    )
    reason = (
        F.when(F.col("_loaded").isNull(), F.lit("no_rows"))
        .when(F.col("last_gen").isNull(), F.lit("no_generation"))
        .otherwise(F.lit("no_valid_key"))
    )
    return out.where(F.coalesce(F.col("_rows"), F.lit(0)) == 0).select("office", reason.alias("reason"))


def generation_history(raw: DataFrame, key: str = "k", office: str = OFFICE, generation: str = GENERATION) -> DataFrame:
    """Per office and generation: rows, keyed rows, extraction range, newest flag."""
    return generation_stats(raw, key=key, office=office, generation=generation).select(
        "office", "generation", "rows", "keyed_rows", "first_extracted_at", "last_extracted_at", "is_latest"
    )


def load_audit(
    raw: DataFrame,
    load_log: DataFrame,
    office: str = OFFICE,
    generation: str = GENERATION,
) -> DataFrame:
    """Reconcile the loader's log with the generations found in the raw table.

    One row per logged attempt and one per raw (office, generation) that no
    attempt names. ``raw_rows`` counts the raw rows of that generation (0 when
    none). ``finding``: ``unlogged`` (rows but no attempt), ``no_generation``
    (an attempt without a generation number, such as a running or cancelled
    one), ``succeeded_without_rows``, ``failed_with_rows``, else ``ok``.

    Both sides have one row per load (the raw side after partial aggregation
    over two narrow columns), so the full outer join meets two small tables.
    """
    gen = exact_col(raw, generation)
    per_load = (
        raw.where(gen.isNotNull())
        .groupBy(exact_col(raw, office).alias("_ro"), gen.alias("_rg"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    log = load_log.select(
        F.col("attempt_id"), F.col("office").alias("_lo"), F.col("generation_id").alias("_lg"), F.col("status")
    )
    joined = log.join(
        per_load, (F.col("_lo") == F.col("_ro")) & (F.col("_lg") == F.col("_rg")), "full_outer"
    )
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    finding = (
        F.when(F.col("attempt_id").isNull(), F.lit("unlogged"))
        .when(F.col("_lg").isNull(), F.lit("no_generation"))
        .when((F.col("status") == "succeeded") & F.col("_rows").isNull(), F.lit("succeeded_without_rows"))
        .when((F.col("status") == "failed") & F.col("_rows").isNotNull(), F.lit("failed_with_rows"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        F.coalesce("_lo", "_ro").alias("office"),
        F.coalesce("_lg", "_rg").alias("generation"),
        "attempt_id",
        "status",
        rows.alias("raw_rows"),
        finding.alias("finding"),
    )
