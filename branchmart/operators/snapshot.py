"""Generations: the newest load of each office and what surrounds it.

A loader copies a whole sheet again and again; each copy carries a load
generation number and the highest number of an office is its current
snapshot. Rules kept throughout:

* the maximum is taken per office, over all its rows (NULL keys included),
  comparing generations as numbers; extraction time plays no part;
* a NULL generation never matches anything;
* a newer generation replaces the whole snapshot: records missing from it
  are gone, there is no per-record "latest row".

Physical plan: the maxima are a grouped aggregate over two narrow columns
(partial aggregation on the executors, one tiny exchange). The resulting
table has one row per office; after a size check it is broadcast and its
(office, generation) pairs are pushed into the payload scan as a literal
filter, so partitions, files and row groups of older loads are skipped and
no payload row is shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchmart.functions.columns import EXTRACTED_AT, GENERATION, RAW_ID, exact_col, quote
from branchmart.operators.joins import BROADCAST_ROW_LIMIT, pin_small

OFFICE = "office"

# Largest number of (office, generation) pairs spelled out as a literal scan filter.
LITERAL_FILTER_LIMIT = 1_000


def max_generation(
    df: DataFrame, by: Sequence[str] = (OFFICE,), generation: str = GENERATION
) -> DataFrame:
    """One row per group with ``last_gen``, the largest non-null generation.

    ``last_gen`` is NULL when every generation of the group is NULL. With
    ``by=()`` the result is exactly one row, even for an empty input.
    """
    return df.groupBy(*[quote(b) for b in by]).agg(F.max(exact_col(df, generation)).alias("last_gen"))


def _newest_pairs(df: DataFrame, by: Sequence[str], generation: str) -> DataFrame:
    return (
        max_generation(df, by, generation)
        .where(F.col("last_gen").isNotNull())
        .withColumnRenamed("last_gen", generation)
    )


def rows_at_newest(
    df: DataFrame,
    newest: DataFrame,
    by: Sequence[str] = (OFFICE,),
    generation: str = GENERATION,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Rows of ``df`` whose (group, generation) is one of the pairs in ``newest``.

    ``newest`` holds one row per group and is fixed when this is called, whatever
    its size. Its pairs also become a literal scan filter that skips older
    loads, as long as there are few enough to spell out.
    """
    keys = [*by, generation]
    order = [quote(c) for c in df.columns]
    pinned = pin_small(newest.select(*[quote(k) for k in keys]), limit)
    return df.where(_pair_filter(df, keys, pinned)).join(pinned, keys, "left_semi").select(*order)


def _pair_filter(df: DataFrame, keys: Sequence[str], pinned: DataFrame) -> Column:
    """The literal filter for the rows of ``pinned``, or none where they are too many to list."""
    pairs = [tuple(r) for r in pinned.select(*[quote(k) for k in keys]).limit(LITERAL_FILTER_LIMIT + 1).collect()]
    return literal_filter(df, keys, pairs) if len(pairs) <= LITERAL_FILTER_LIMIT else F.lit(True)


def literal_filter(df: DataFrame, keys: Sequence[str], tuples: Sequence[tuple]) -> Column:
    """A scan filter, made of literals, that keeps the rows whose ``keys`` are in ``tuples``.

    Up to :data:`LITERAL_FILTER_LIMIT` tuples it is exact: an OR of per-tuple
    equalities, so a table partitioned by office and generation is pruned to
    the listed partitions and Parquet skips row groups by their statistics.
    Beyond that, only the distinct values of the last key are listed (when
    few enough), and the join that follows decides exactly. No tuple at all
    gives a filter that is always false.
    """
    if not tuples:
        return F.lit(False)
    cols = [exact_col(df, k) for k in keys]
    if len(tuples) <= LITERAL_FILTER_LIMIT:
        terms = [
            functools.reduce(lambda a, b: a & b, [c == F.lit(v) for c, v in zip(cols, t)]) for t in tuples
        ]
        return _balanced_or(terms)
    last = sorted({t[-1] for t in tuples})
    return cols[-1].isin(last) if len(last) <= LITERAL_FILTER_LIMIT else F.lit(True)


def _balanced_or(terms: list[Column]) -> Column:
    """OR of the terms as a balanced tree, so the depth grows with log(n), not n."""
    while len(terms) > 1:
        paired = [terms[i] | terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        terms = paired + ([terms[-1]] if len(terms) % 2 else [])
    return terms[0]


def latest_snapshot(
    df: DataFrame,
    by: Sequence[str] = (OFFICE,),
    generation: str = GENERATION,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Every row of each group's newest generation, all columns unchanged.

    With ``by=()`` (one table per office) the newest generation is a scalar
    subquery that Spark evaluates at run time and pushes into the scan; the
    result then follows new loads whenever it is executed. With groups, the
    newest generations are resolved when the DataFrame is built; publish a
    view (see :mod:`branchmart.plans.views`) for a result that stays live.
    """
    gen = exact_col(df, generation)
    if not by:
        return df.where(gen == df.agg(F.max(gen)).scalar())
    return rows_at_newest(df, _newest_pairs(df, by, generation), by, generation, limit)


def rows_at_generation(
    df: DataFrame,
    office: str,
    generation: int | None = None,
    office_column: str = OFFICE,
    generation_column: str = GENERATION,
) -> DataFrame:
    """All rows of one office at one generation.

    Without an explicit generation, take the office's second-largest distinct
    generation, or its largest when it has only one (the previous snapshot, to
    compare the current one against). Both are scalar subqueries over the
    office's narrow columns, so the final scan gets two literal filters.
    """
    one = df.where(exact_col(df, office_column) == F.lit(office))
    gen = exact_col(df, generation_column)
    if generation is not None:
        return one.where(gen == F.lit(generation))
    newest = one.agg(F.max(gen)).scalar()
    before = one.where(gen < newest).agg(F.max(gen)).scalar()
    return one.where(gen == F.coalesce(before, newest))


def newest_rows_with_null_key(
    df: DataFrame, key: str = "k", by: Sequence[str] = (OFFICE,), generation: str = GENERATION
) -> DataFrame:
    """Rows of each office's newest generation whose key is NULL (what staging drops)."""
    return latest_snapshot(df, by, generation).where(exact_col(df, key).isNull())


def generation_stats(
    df: DataFrame,
    key: str = "k",
    office: str = OFFICE,
    generation: str = GENERATION,
    extracted_at: str = EXTRACTED_AT,
) -> DataFrame:
    """Per office and non-null generation: counts and extraction time range.

    One grouped aggregate; the output has one row per load, so the window
    that marks the newest load runs over a table of loads, not of rows.
    """
    per_load = (
        df.where(exact_col(df, generation).isNotNull())
        .groupBy(exact_col(df, office).alias("office"), exact_col(df, generation).alias("generation"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(exact_col(df, key)).alias("keyed_rows"),
            F.min(exact_col(df, extracted_at)).alias("first_extracted_at"),
            F.max(exact_col(df, extracted_at)).alias("last_extracted_at"),
        )
    )
    newest = F.max("generation").over(Window.partitionBy("office"))
    return per_load.withColumn("is_latest", F.col("generation") == newest)


def late_rows(
    df: DataFrame,
    office: str = OFFICE,
    generation: str = GENERATION,
    extracted_at: str = EXTRACTED_AT,
    raw_id: str = RAW_ID,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Rows of an older generation extracted after the newest load began.

    These are late re-deliveries: a pick by extraction time would mistake
    them for current rows. ``t`` is the earliest extraction time among the
    office's rows of its newest generation.

    Plan: the newest generation per office reads two narrow columns; ``t`` is
    read from the newest loads only (literal pair filter). The history scan
    then carries ``extracted_at > min(t)`` as a literal, so Parquet skips
    every row group extracted before the earliest newest load began, and the
    per-office bounds meet it in a broadcast join.
    """
    pairs = _newest_pairs(df, (office,), generation)
    current = rows_at_newest(df, pairs, (office,), generation, limit)
    starts = current.groupBy(exact_col(current, office).alias(office)).agg(
        F.max(exact_col(current, generation)).alias("_newest_gen"),
        F.min(exact_col(current, extracted_at)).alias("_newest_start"),
    )
    pinned = pin_small(starts, limit)
    gen, at = exact_col(df, generation), exact_col(df, extracted_at)
    earliest = pinned.agg(F.min("_newest_start")).first()[0]
    if earliest is None:
        return df.where(F.lit(False)).select(exact_col(df, office), exact_col(df, raw_id), gen, at)
    since = F.lit(earliest.isoformat(sep=" ")).cast(df.schema[extracted_at].dataType)
    joined = df.where(gen.isNotNull() & (at > since)).join(pinned, [office], "inner")
    return joined.where((gen < F.col("_newest_gen")) & (at > F.col("_newest_start"))).select(
        exact_col(df, office), exact_col(df, raw_id), gen, at
    )


def generation_changes(
    df: DataFrame,
    key: str = "k",
    office: str = OFFICE,
    generation: str = GENERATION,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Per office: keys the newest generation added, removed and kept vs the one before.

    Key sets are the distinct non-null keys of each generation. Only the two
    newest loads are read (their generation numbers are pushed into the scan);
    keys are deduplicated per (office, key) with map-side partial aggregation,
    so a hot placeholder key does not pile up on one task.
    """
    gens = df.where(exact_col(df, generation).isNotNull()).select(
        exact_col(df, office).alias(office), exact_col(df, generation).alias(generation)
    ).distinct()
    rank = F.row_number().over(Window.partitionBy(office).orderBy(F.col(generation).desc()))
    pairs = gens.withColumn("_rank", rank).where(F.col("_rank") <= 2)
    pinned = pin_small(pairs, limit)
    offices = pinned.select(office).distinct()
    keyed = df.where(exact_col(df, key).isNotNull()).select(
        exact_col(df, office).alias(office), exact_col(df, generation).alias(generation), exact_col(df, key).alias("_key")
    )
    membership = (
        keyed.where(_pair_filter(keyed, [office, generation], pinned))
        .join(pinned, [office, generation], "inner")
        .groupBy(office, "_key")
        .agg(
            F.max((F.col("_rank") == 1).cast("int")).alias("_in_new"),
            F.max((F.col("_rank") == 2).cast("int")).alias("_in_prev"),
        )
    )
    counts = membership.groupBy(office).agg(
        F.sum(((F.col("_in_new") == 1) & (F.col("_in_prev") == 0)).cast("long")).alias("added"),
        F.sum(((F.col("_in_new") == 0) & (F.col("_in_prev") == 1)).cast("long")).alias("removed"),
        F.sum(((F.col("_in_new") == 1) & (F.col("_in_prev") == 1)).cast("long")).alias("kept"),
    )
    return offices.join(counts, [office], "left").select(
        office,
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
    )



def newest_load_accounting(
    df: DataFrame,
    key: str = "k",
    office: str = OFFICE,
    generation: str = GENERATION,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Per office with a non-null generation: its newest load split into kept and dropped rows.

    ``newest_rows`` = rows of the newest generation, ``kept_rows`` = those with
    a key (what the mart holds), ``dropped_rows`` = those without (what the
    review table holds); kept plus dropped is always the newest load's size.
    One grouped aggregate over the newest load's rows, read with the literal
    pair filter, then a join with the one-row-per-office maxima.
    """
    pairs = pin_small(_newest_pairs(df, (office,), generation), limit)
    current = rows_at_newest(df, pairs, (office,), generation, limit)
    k = exact_col(current, key)
    counts = current.groupBy(exact_col(current, office).alias(office)).agg(
        F.count(F.lit(1)).alias("newest_rows"),
        F.count(k).alias("kept_rows"),
    )
    return pairs.join(counts, [office], "left").select(
        office,
        F.col(quote(generation)).alias("last_gen"),
        F.coalesce("newest_rows", F.lit(0)).cast("long").alias("newest_rows"),
        F.coalesce("kept_rows", F.lit(0)).cast("long").alias("kept_rows"),
        (F.coalesce("newest_rows", F.lit(0)) - F.coalesce("kept_rows", F.lit(0))).cast("long").alias("dropped_rows"),
    )


def landing_changes(
    raw: DataFrame,
    landing: DataFrame,
    key: str = "k",
    office: str = OFFICE,
    generation: str = GENERATION,
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Per office of a landing batch: keys it would add, remove and keep against the current snapshot.

    Key sets are the distinct non-null keys, exact as stored, of the landing
    rows and of the office's newest generation. Only offices of the batch
    matter, so the raw side is cut to them before its newest load is read. Both
    sides are reduced to one row per (office, key) with map-side partial
    aggregation before they meet, so a hot placeholder key never lands whole
    on one task.
    """
    batch = landing.select(exact_col(landing, office).alias(office)).distinct()
    pinned = pin_small(batch, limit)
    scoped = raw.join(pinned, exact_col(raw, office) == pinned[office], "left_semi")
    current = rows_at_newest(scoped, _newest_pairs(scoped, (office,), generation), (office,), generation, limit)
    old = current.where(exact_col(current, key).isNotNull()).select(
        exact_col(current, office).alias(office), exact_col(current, key).alias("_key"),
        F.lit(0).alias("_in_new"), F.lit(1).alias("_in_old"),
    )
    new = landing.where(exact_col(landing, key).isNotNull()).select(
        exact_col(landing, office).alias(office), exact_col(landing, key).alias("_key"),
        F.lit(1).alias("_in_new"), F.lit(0).alias("_in_old"),
    )
    membership = new.unionByName(old).groupBy(office, "_key").agg(
        F.max("_in_new").alias("_in_new"), F.max("_in_old").alias("_in_old")
    )
    counts = membership.groupBy(office).agg(
        F.sum(((F.col("_in_new") == 1) & (F.col("_in_old") == 0)).cast("long")).alias("added"),
        F.sum(((F.col("_in_new") == 0) & (F.col("_in_old") == 1)).cast("long")).alias("removed"),
        F.sum(((F.col("_in_new") == 1) & (F.col("_in_old") == 1)).cast("long")).alias("kept"),
    )
    return pinned.join(counts, [office], "left").select(
        office,
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
    )
