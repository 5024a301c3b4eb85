"""Find exact copies by sorting documents by their content.

Texts are equal when they are the same after every run of ASCII white space has
become one space. The steps:

1. The documents are dealt into ranges of their normalised content. Spark samples
   the splitters. They compare a text's opening and, where openings agree, a hash of
   the whole text, so that a sample never carries whole texts to the driver and an
   opening that millions share still spreads over many ranges.
2. Every range is sorted by the whole text, on disk where memory runs out. Equal
   texts now lie side by side and are told apart by full comparisons of neighbours.
3. The smallest identifier of each run of equal texts stays.

A text with very many copies would fill one range. A heavy-hitter sketch names such
texts beforehand. Their copies are dealt into parts of their own by identifier, and
the parts' results, one for each text, are put together at the end.

Defined results for odd input: null and empty texts are equal, and so are texts of
white space only to a single space; of rows that repeat both identifier and text,
one stays; a null identifier stays only where no equal text has one; an empty table
gives an empty result; other columns of the input are not looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchmart.session import saved

SPACES = r"[\x20\x09-\x0D]+"
OPENING = 32
#: Texts that hold more than one row in so many are dealt into parts; there are at most as many of them.
SHARE = 1024


def squeezed(text: Column | str) -> Column:
    """The text with every run of ASCII white space as one space; '' for null."""
    return F.coalesce(F.regexp_replace(text, SPACES, " "), F.lit(""))


def frequent_texts(docs: DataFrame) -> DataFrame:
    """Digests of the texts that hold more than a ``SHARE``-th of all rows, with the parts to deal them into."""
    top = F.expr(f"approx_top_k(digest, {SHARE}, {16 * SHARE})")
    counted = docs.agg(F.count("*").alias("rows"), top.alias("top")).select("rows", F.explode("top").alias("one"))
    parts = F.ceil(F.col("one.count") * SHARE / F.col("rows")).cast("int")
    return counted.select(F.col("one.item").alias("digest"), parts.alias("parts")).where("parts > 1")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, keep_id (the identifier that stays), group_size, kept and text_sha256."""
    rows = docs.select(F.col(key).alias("key"), squeezed(text).alias("text")).withColumn("digest", F.xxhash64("text"))
    frequent = frequent_texts(rows)
    part = F.coalesce(F.pmod(F.xxhash64("key"), F.col("parts")), F.lit(0))
    dealt = rows.join(F.broadcast(frequent), "digest", "left").select(
        F.left("text", F.lit(OPENING)).alias("opening"), "digest", part.alias("part"), "text", "key", F.col("parts").isNotNull().alias("frequent")
    )
    run = Window.partitionBy("opening", "digest", "part", "text")
    ordered = run.orderBy(F.col("key").asc_nulls_last())
    compared = dealt.repartitionByRange("opening", "digest", "part").select(
        "key", "frequent", F.sha2("text", 256).alias("text_sha256"),
        F.row_number().over(ordered).alias("place"), F.first("key").over(ordered).alias("first"), F.count("*").over(run).alias("size"),
    )
    found = saved(compared, "exact-copies")
    whole = found.where("frequent").groupBy("text_sha256").agg(F.min("key").alias("whole_first"), F.count("*").alias("whole_size"))
    keep = F.when(F.col("frequent"), F.col("whole_first")).otherwise(F.col("first"))
    return found.join(F.broadcast(whole), "text_sha256", "left").select(
        F.col("key").alias(key),
        keep.alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        ((F.col("place") == 1) & F.col("key").eqNullSafe(keep)).alias("kept"),
        "text_sha256",
    )
