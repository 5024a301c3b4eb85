"""Joins against per-office tables whose rows are fixed at one moment.

These tables hold one row per office (or per office and generation).
:func:`pin_small` computes such a table once. A small one becomes a local
relation that Spark broadcasts; a larger one is checkpointed and joined as Spark
sees fit. Either way its rows no longer change when a new load arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchmart.session import checkpoint_root

# One row of a per-office table is a code, a generation and a few numbers,
# well under 100 bytes, so this bound keeps a broadcast below ~10 MB and the
# rows the driver holds while checking it to a few tens of MB.
BROADCAST_ROW_LIMIT = 100_000


def pin_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Compute ``df`` now; up to ``limit`` rows it is also marked for broadcasting.

    At most ``limit + 1`` rows reach the driver. A larger table is written to
    the session's shared checkpoint folder.
    """
    spark = df.sparkSession
    rows = df.limit(limit + 1).collect()
    if len(rows) <= limit:
        return F.broadcast(spark.createDataFrame(rows, schema=df.schema))
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint()


def join_small(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left_semi",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``left`` to a table expected to be small, fixed now and broadcast only when checked.

    Keys are matched with ``=``, so NULL keys never match. Semi and anti joins
    keep ``left``'s column order (a join on named keys would move them first).
    """
    joined = left.join(pin_small(right, limit), list(keys), how)
    if how.replace("_", "").lower() in ("leftsemi", "semi", "leftanti", "anti"):
        return joined.select(*[F.col("`" + c.replace("`", "``") + "`") for c in left.columns])
    return joined
