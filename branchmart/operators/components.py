"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchmart.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Rows of node and component (its smallest node) for every node in ``links`` (a, b).

    In every round each node joins the neighbour that comes first in a random
    order, and links inside the joined nodes disappear. A constant share of the
    nodes is used up in each round, so chains end as fast as stars, and the work
    of later rounds shrinks. Links with a null end are ignored.
    """
    links = links.select("a", "b").where("a != b")
    at = saved(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node")), "components")
    turn = 0
    while not links.isEmpty():
        order = lambda node: F.xxhash64(F.lit(turn), node)
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = ends.groupBy("a").agg(F.min(F.struct(order(F.col("b")).alias("rank"), "b")).alias("best"))
        own = F.struct(order(F.col("a")).alias("rank"), F.col("a").alias("b"))
        joined = saved(first.select(F.col("a").alias("old"), F.least("best", own)["b"].alias("new")), "components")
        at = saved(
            at.join(joined, at["at"] == joined["old"], "left").select("node", F.coalesce("new", "at").alias("at")), "components"
        )
        moved = links.join(joined, links["a"] == joined["old"]).select(F.col("new").alias("a"), "b")
        other = joined.withColumnsRenamed({"old": "_old", "new": "_new"})
        moved = moved.join(other, moved["b"] == other["_old"]).select("a", F.col("_new").alias("b"))
        links = saved(moved.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "components")
        turn += 1
    smallest = at.groupBy("at").agg(F.min("node").alias("component"))
    return at.join(smallest, "at").select("node", "component")
