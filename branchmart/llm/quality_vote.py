"""Score document quality by a vote of the most similar labelled documents.

A document is described by how often it uses byte pairs and by how much of it
repeats earlier words. Latent-semantic analysis of a labelled sample turns these
counts into short vectors. The sample's vectors are given to every task, which
compares all its documents with all of them, block by block, and weights the
labels of the nearest by their similarity.

Defined results for odd input: null and empty texts have a zero vector, which is
similar to nothing, and get the share of good labels; repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchmart.llm.words import random_words, window_hashes, word_hashes

TERMS = 1024
#: Labelled documents used at most, picked by a hash of the id.
SAMPLE = 4000
DIMENSIONS = 48
NEIGHBOURS = 25
BLOCK = 512


@dataclass(frozen=True)
class QualityModel:
    """Projection of term weights, and vectors and labels of the sample."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts per text, in blocks: hashed byte pairs, and words in repeated runs of three."""
    texts = texts.fill_null("").cast(pa.large_string())
    slot = (random_words(1 << 16, 31) % np.uint64(TERMS)).astype(np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + (1 << 21), side="right")) - 1
        last = min(max(last, first + 1), first + BLOCK, len(texts))
        counts = np.zeros((last - first, TERMS + 1), dtype=np.float32)
        hashes, bounds = word_hashes(texts.slice(first, last - first), fold_case=False)
        runs = window_hashes(hashes, random_words(3, 37))
        for i in range(last - first):
            for low in range(offsets[first + i], offsets[first + i + 1], 1 << 21):
                piece = data[low : min(low + (1 << 21) + 1, offsets[first + i + 1])].astype(np.int64)
                counts[i, :TERMS] += np.bincount(slot[piece[:-1] << 8 | piece[1:]], minlength=TERMS)
            own = runs[bounds[i] : max(bounds[i], bounds[i + 1] - 2)]
            counts[i, TERMS] = len(own) - len(np.unique(own))
        yield counts
        first = last


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Square roots of term shares, times the terms' weights."""
    total = np.maximum(counts[:, :TERMS].sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts / total) * weights


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row.tobytes() for counts in term_counts(batch.column(1)) for row in counts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["label", "counts"])


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id", sample: int = SAMPLE) -> QualityModel:
    """Fit the vectors on at most ``sample`` labelled documents."""
    picked = labelled.orderBy(F.xxhash64(key), key).limit(sample)
    rows = picked.select(F.col(label).cast("double").alias("label"), F.col(text).alias("text")).mapInArrow(_count_rows, "label double, counts binary")
    table = rows.toArrow()
    labels = table.column("label").to_numpy().astype(np.float32)
    counts = np.array([np.frombuffer(x.as_py(), dtype=np.float32) for x in table.column("counts")]).reshape(-1, TERMS + 1)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    terms = _weighted(counts, weights)
    _, directions = np.linalg.eigh(terms.T @ terms)
    projection = np.ascontiguousarray(directions[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    return QualityModel(weights, projection, _unit(terms @ projection), labels)


def vote(model: QualityModel, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Similarity-weighted share of good labels among the nearest sample documents."""
    if not len(model.labels):
        return np.full(len(counts), 0.5)
    cosine = _unit(_weighted(counts, model.weights) @ model.projection) @ model.vectors.T
    k = min(neighbours, len(model.labels))
    nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0) ** 8
    prior = 1e-3
    score = (weight * model.labels[nearest]).sum(axis=1) + prior * model.labels.mean()
    return (score / (weight.sum(axis=1) + prior)).clip(0, 1).astype(np.float64)


def score_documents(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) of every document, from its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [vote(shared.value, counts) for counts in term_counts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], names=[key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).alias("text")).mapInArrow(score, f"`{key}` {kind}, score double")
