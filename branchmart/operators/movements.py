"""Monthly arrivals, departures and moves of residents, from all loads of all offices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchmart.functions.columns import EXTRACTED_AT, GENERATION
from branchmart.operators.joins import join_small
from branchmart.operators.residents import identity_number
from branchmart.operators.snapshot import OFFICE
from branchmart.session import saved


def population_movements(raw: DataFrame, key: str = "k") -> DataFrame:
    """Residents, arrivals, departures and moves between offices per month and office.

    An office's residents at a month's end are the valid identity numbers in the
    load that was its newest then. No month is computed on its own: each load is
    the newest for one span of months, so a resident's presence is a few
    spans, and only where joined spans begin and end does anything change. The work
    grows with the rows, not with rows times months. Months are counted from year 0.
    """
    month = (F.year(EXTRACTED_AT) * 12 + F.month(EXTRACTED_AT) - 1).alias("month")
    rows = raw.select(OFFICE, GENERATION, month, identity_number(F.col(key)).alias("resident"))
    loads = saved(rows.groupBy(OFFICE, GENERATION).agg(F.min("month").alias("first"), F.max("month").alias("last")), "movements")
    start, end = loads.agg(F.min("first"), F.max("last")).first()

    newer = Window.partitionBy(OFFICE).orderBy(GENERATION).rowsBetween(1, Window.unboundedFollowing)
    until = F.coalesce(F.min("first").over(newer) - 1, F.lit(end)).alias("until")
    newest = loads.where(F.col(GENERATION).isNotNull()).select(OFFICE, GENERATION, "first", until).where("first <= until")
    held = join_small(rows.where("resident IS NOT NULL"), newest.drop("first"), [OFFICE, GENERATION], "inner")
    spans = held.where("month <= until").groupBy(OFFICE, "resident", "until").agg(F.min("month").alias("since"))

    own = Window.partitionBy(OFFICE, "resident").orderBy("since")
    came = F.coalesce(F.lag("until").over(own) + 1 != F.col("since"), F.lit(True))
    left = F.coalesce(F.lead("since").over(own) - 1 != F.col("until"), F.col("until") < F.lit(end))
    changes = spans.select(OFFICE, "resident", "since", "until", came.alias("came"), left.alias("left")).select(
        OFFICE, "resident",
        F.inline(F.array_compact(F.array(
            F.when(F.col("came"), F.struct(F.col("since").alias("month"), F.lit(True).alias("arrival"))),
            F.when(F.col("left"), F.struct((F.col("until") + 1).alias("month"), F.lit(False).alias("arrival"))),
        ))),
    )
    # Nobody arrives at and departs from one office in the same month, so any departure is from another.
    same_month = Window.partitionBy("resident", "month")
    moved = F.col("arrival") & ~F.min("arrival").over(same_month)
    counts = changes.withColumn("moved", moved).groupBy(OFFICE, "month").agg(
        F.count_if("arrival").alias("arrived"), F.count_if(~F.col("arrival")).alias("departed"), F.count_if("moved").alias("moved_in")
    )

    months = F.explode(F.sequence(F.lit(start).cast("int"), F.lit(end).cast("int"))).alias("month")
    table = loads.select(OFFICE).distinct().select(OFFICE, months).join(counts, [OFFICE, "month"], "left").fillna(0)
    so_far = Window.partitionBy(OFFICE).orderBy("month")
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return table.select(
        first_day.alias("month"), OFFICE, F.sum(F.col("arrived") - F.col("departed")).over(so_far).alias("residents"), "arrived", "departed", "moved_in"
    )
