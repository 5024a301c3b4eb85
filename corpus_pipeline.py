"""From crawled documents to balanced training shards, in five stages.

Each stage is a function of (spark, docs, tables_dir). It works on all documents
that the one before it left and returns them with the same columns; the last one
adds each document's shard. ``run`` writes every stage's result to the cluster's
shared folder, so a failure repeats one stage at most.

Repeated rows are judged alike, null ids stay in, and empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.llm import decontamination, mixing, near_dedup, quality_ratio, sharding
from branchmart.llm.queries import table, trusted_documents
from branchmart.session import run_folder, saved

SHARDS = 24


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the plain rules and read like the trusted ones."""
    ratios = quality_ratio.log_ratios(docs, trusted_documents(docs, table(spark, tables_dir, "labels")))
    # The documents' own columns travel in one, out of the way of those that the rules add.
    packed = docs.select("text", F.struct(*docs.columns).alias("document"))
    return quality_ratio.judge_documents(packed, ratios).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id."""
    copies = near_dedup.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    leaks = decontamination.benchmark_passages(docs, table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions of their sources' weights; a mix may repeat one."""
    return mixing.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the shard that holds them; shards are nearly equal in bytes.

    The slot map is stored beside the stage's result, for runs that add to it.
    """
    slot_map = sharding.stored_map(spark, sharding.slot_sizes(docs), SHARDS, f"{run_folder(spark, 'shards')}/map")
    return sharding.assign_shards(docs, slot_map)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "pipeline")
    return docs
