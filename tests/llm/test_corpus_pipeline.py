"""The corpus pipeline, stage by stage, on a small table with known good, copied, leaked and odd documents.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, words string, score string, kept string, shard_name string"


def prose(seed, n=90):
    rng = random.Random(seed)
    return [f"word{rng.randrange(40)}" for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = prose(9000, 40)
    texts = {i: prose(i) for i in range(200)}
    texts |= {200 + i: texts[i] for i in range(10)}  # exact copies
    texts |= {210 + i: [*texts[i][:50], "changed", *texts[i][51:]] for i in range(10)}  # near copies
    texts |= {300 + i: prose(500 + i, 60) + item for i in range(5)}  # a benchmark passage each
    texts |= {400 + i: [f"{w}%%$" for w in prose(700 + i)] for i in range(40)}  # junk
    rows = [(i, " ".join(t), "en", f"s{i % 3}") for i, t in texts.items()]
    rows += [(500, None, None, None), (501, "", "en", "s0"), (502, "too short", "en", None), (None, " ".join(prose(800)), "en", "s1")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "w", "s", "k", "n") for r in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(200)] + [(400, 0, 0), (None, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_does_its_part(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = {r["doc_id"]: r for r in docs.collect()}
    good, copies, leaks = set(range(200)), set(range(200, 220)), set(range(300, 305))
    expected = [good | copies | leaks | {None}, good | leaks | {None}, good | {None}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected):
        docs = stage(spark, docs, tables).cache()
        rows = docs.collect()
        assert {r["doc_id"] for r in rows} == ids and len(rows) == len(ids), name
        assert all(r == before[r["doc_id"]] for r in rows), name
    mixed = corpus_pipeline.mix(spark, docs, tables).cache()
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} <= expected[-1]
    words = lambda frame: frame.agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert words(mixed) == pytest.approx(1.5 * words(docs), rel=0.02)
    placed = corpus_pipeline.shard(spark, mixed, tables)
    assert placed.count() == mixed.count() and {r["shard"] for r in placed.collect()} <= set(range(corpus_pipeline.SHARDS))


def test_the_whole_run_and_an_empty_table(spark, tables, tmp_path):
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, tables).collect()}
    assert ids and ids <= {None, *range(200)}
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
