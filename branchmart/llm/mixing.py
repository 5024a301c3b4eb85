"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, read again from the
start where its target asks for repeats. A document's virtual finish time is the
number of its source's words up to its end, divided by the source's target.
All queues are merged in the order of finish times and cut at the total budget,
so at every point of the mix the sources keep their proportions.

Running sums never need a whole source in one task: words are first summed per
source and range of the shuffle order, and only then within each range. The cut
is found the same way, from sums per range of finish times.

Defined results for odd input: a null source is a source of its own; null and
empty texts have no words and are never taken; a source of only such texts has the
target 0; documents equal in id and text
are queued side by side; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchmart.session import saved

RANGES = 4096
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shuffled_place(key: str, seed: int) -> Column:
    """A document's place in the shuffled order; depends on its id and text."""
    return F.xxhash64(F.lit(seed), F.col(key), F.col("text"))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """Weights given in turn to the sources in code-point order, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", "source_size", F.get(choices, turn % len(weights)).alias("weight"))


def source_targets(weighted: DataFrame, total: Column, repeats: float = 2.0) -> DataFrame:
    """Share ``total`` by weight, no source above ``repeats`` times its size.

    What a capped source leaves over goes to the others by weight, until none
    is above its cap. Sources are taken in the order in which they fill up;
    each sees the level that remains once those before it are full.
    """
    fill = F.col("cap") / F.col("weight")
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before, whole = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    caps = weighted.withColumn("cap", repeats * F.col("source_size")).withColumn("fill", fill).withColumn("total", total)
    used, gone = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("cap", "weight"))
    level = (F.col("total") - used) / (F.sum("weight").over(whole) - gone)
    levels = caps.withColumn("level", level).withColumn("full", F.col("fill") <= F.col("level"))
    shared = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(whole)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * shared)
    return levels.select("source", "source_size", target.alias("target"))


def mix_plan(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    key: str = "doc_id",
    seed: int = SEED,
) -> DataFrame:
    """Per document: key, shuffled place, size, source_size, target, and the finish times of the passes it is taken in.

    ``share`` is the budget as a multiple of all words. ``finishes`` is empty
    for documents left out and has one entry for each time the mix repeats one.
    """
    queue = saved(
        docs.select(
            F.col(key).alias("key"),
            F.col("source").cast("string").alias("source"),
            word_count("text").alias("size"),
            shuffled_place(key, seed).alias("shuffled"),
        ).withColumn("stretch", F.shiftrightunsigned("shuffled", 52).cast("int")),
        "mix-queue",
    )
    stretches = queue.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    sources = stretches.groupBy("source").agg(F.sum("words").alias("source_size"))
    total = share * F.sum("source_size").over(Window.partitionBy())
    targets = source_targets(cycled_weights(sources, weights), total, repeats)

    def by_source(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
        right = right.withColumnsRenamed({c: f"_{c}" for c in ("source", *more)})
        same = F.col("source").eqNullSafe(F.col("_source"))
        for c in more:
            same = same & (F.col(c) == F.col(f"_{c}"))
        return left.join(right, same).drop("_source", *(f"_{c}" for c in more))

    places = by_source(starts.drop("words"), targets)
    inside = Window.partitionBy("source", "stretch").orderBy("shuffled", "key").rowsBetween(Window.unboundedPreceding, 0)
    queued = by_source(queue.withColumn("inside", F.sum("size").over(inside)), places, "stretch")
    end = F.col("start") + F.col("inside")
    # A source without words has the target 0 and no finish times.
    passes = [F.try_divide(end + F.lit(n) * F.col("source_size"), F.col("target")) for n in range(repeats)]
    timed = saved(
        queued.select("key", "size", "source_size", "target", "shuffled", F.array(*passes).alias("finish")), "mix-times"
    )
    return _cut(timed, share, repeats)


def _cut(timed: DataFrame, share: float, repeats: int) -> DataFrame:
    """Keep passes in the order of finish times until the budget is used up."""
    step = F.least(F.floor(F.col("one") * RANGES), F.lit(4 * RANGES)).cast("int")
    passes = timed.where("size > 0").select("key", "size", "shuffled", F.explode("finish").alias("one")).withColumn("range", step)
    sums = passes.groupBy("range").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.orderBy("range"))
    budget = share * (timed.agg(F.sum("size")).first()[0] or 0)
    full = sums.select("range", (upto - F.col("words")).alias("used"), upto.alias("upto")).where(F.col("upto") >= budget)
    crossing = full.agg(F.min(F.struct("range", "used"))).first()[0]
    if crossing is None:
        last, edge = 4 * RANGES + 1, None
    else:
        last = crossing["range"]
        order = Window.partitionBy("range").orderBy("one", "shuffled", "key").rowsBetween(Window.unboundedPreceding, -1)
        room = budget - crossing["used"]
        inside = passes.where(F.col("range") == last).withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0)))
        edge = inside.where(F.col("before") < room).agg(F.max(F.struct("one", "shuffled", "key"))).first()[0]
    in_range = lambda t: F.least(F.floor(t * RANGES), F.lit(4 * RANGES))
    if edge is None:
        taken = lambda t: in_range(t) < last
    else:
        place = lambda t: F.struct(t.alias("one"), F.col("shuffled"), F.col("key"))
        at = F.struct(F.lit(edge["one"]).alias("one"), F.lit(edge["shuffled"]).alias("shuffled"), F.lit(edge["key"]).alias("key"))
        taken = lambda t: (in_range(t) < last) | ((in_range(t) == last) & (place(t) <= at))
    finishes = F.when(F.col("size") > 0, F.filter("finish", taken)).otherwise(F.array().cast("array<double>"))
    return timed.select("key", "shuffled", "size", "source_size", "target", finishes.alias("finishes"))


def mix_documents(docs: DataFrame, key: str = "doc_id", seed: int = SEED, **options) -> DataFrame:
    """The mix itself: documents in the order of their finish times, repeats included.

    Rows equal in id and text are all taken as often as the one taken most.
    """
    plan = mix_plan(docs, key=key, seed=seed, **options).where(F.size("finishes") > 0)
    turns = plan.groupBy(F.col("key").alias("_key"), F.col("shuffled").alias("_shuffled")).agg(F.max("finishes").alias("_finishes"))
    same = F.col(key).eqNullSafe(F.col("_key")) & (shuffled_place(key, seed) == F.col("_shuffled"))
    repeated = docs.join(turns, same).withColumn("_finish", F.explode("_finishes"))
    return repeated.orderBy("_finish", key).select(*docs.columns)
