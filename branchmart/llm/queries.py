"""Jobs over the corpus tables, each a function of (spark, tables_dir).

``tables_dir`` holds documents, pages, conversations, benchmark and labels as
Parquet. The operators do the work; these functions choose production
parameters and the columns of a report on every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.llm import (
    decontamination,
    divergence,
    exact_dedup,
    licenses,
    mixing,
    near_dedup,
    quality_ratio,
    quality_vote,
    sharding,
    token_alignment,
    training_order,
    url_rules,
)
from branchmart.session import run_folder

#: Hosts and paths of the site lists; the longest that fits a URL decides.
SITE_RULES = [
    url_rules.host_rule("net/", "block"),
    url_rules.host_rule("example.net/en/", "allow"),
    url_rules.host_rule("example.com/de/", "block"),
    url_rules.host_rule("org/fr/", "allow"),
]
TRUSTED_DOCUMENTS = 20_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Shard and gapless position of every document; shards hold nearly equal bytes."""
    placed = sharding.number_in_shards(table(spark, tables_dir, "documents"), shards)
    return placed.select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page's URL."""
    rules = SITE_RULES + [url_rules.word_rule(word, "block") for word in url_rules.UNWANTED_WORDS]
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with the target of its source."""
    plan = mixing.mix_plan(table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.size("finishes")).cast("long").alias("taken")
    return plan.select(F.col("key").alias("doc_id"), "size", "source_size", "target", taken)


def trusted_documents(docs: DataFrame, labels: DataFrame, most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Documents labelled as good, at most ``most`` of them, picked by a hash of the id.

    The bound keeps the list of ids small enough to broadcast at any scale.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    picked = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(picked), "doc_id", "left_semi")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures, mean log ratio and verdict of every document."""
    docs = table(spark, tables_dir, "documents")
    ratios = quality_ratio.log_ratios(docs, trusted_documents(docs, table(spark, tables_dir, "labels")))
    return quality_ratio.judge_documents(docs, ratios).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document, and whether it is the one to keep."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return decontamination.benchmark_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from the labels."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, tables_dir, "labels").where(~held_out).where("quality IS NOT NULL")
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality_vote.SAMPLE)
    labelled = docs.join(F.broadcast(sample.select("doc_id", F.col("quality").alias("label"))), "doc_id")
    scored = quality_vote.score_documents(docs, quality_vote.fit_quality(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document, with how much of the notice is there."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))


def export_training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as fixed-stride token shards in a shuffled order; one row per sequence."""
    folder = f"{run_folder(spark, 'training-order')}/shards"
    uri = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return training_order.write_training_order(table(spark, tables_dir, "documents"), uri)


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_dedup.exact_copies(table(spark, tables_dir, "documents"))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words most."""
    return divergence.source_divergence(table(spark, tables_dir, "documents"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return token_alignment.align_tokens(table(spark, tables_dir, "documents"))
