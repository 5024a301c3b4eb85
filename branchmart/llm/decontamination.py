"""Find benchmark passages in documents, also where some words were replaced.

Windows of up to twelve words are hashed under fixed masks, each of which compares
seven words and ignores those between them. The masks are chosen together: however
the replaced words lie in a passage that still counts, one mask fits between them
somewhere. Documents and benchmark items are joined on these hashes; around every
hit the words are then compared in line, and a passage counts where enough of them
are equal. Items of five to eleven words are too short for the masks; they are found
where a document has them whole.

Before the join, tasks drop hashes that no item has by means of a bit map of a
fixed size. It only saves shuffling: the join decides, however large the
benchmark is.

Defined results for odd input: null and empty texts match nothing; items shorter
than five words match nothing, as ordinary texts hold them too; a null item id
is kept; equal items and repeated documents are all reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchmart.llm.words import random_words, window_hashes, word_hashes
from branchmart.session import saved

#: Words of the longest mask, and of the shortest item that is looked for.
SPAN, SHORTEST = 12, 5
#: The words at 0 are ignored. Any three replaced words in 16, and any two in 12 to 15, leave a hit.
MASKS = [np.array(list(mask), dtype=np.uint64) for mask in ("11110111", "110111011", "111010000111", "110000110111", "111001001011")]
#: In some stretch of 16 words of an item at least 13 must be equal.
STRETCH, EQUAL = 16, 13
MAP_BITS = 1 << 25

HIT = "row_id bigint, doc_id bigint, first bigint, words array<bigint>, hits array<struct<at: bigint, hash: bigint>>"


def seed_hashes(hashes: np.ndarray) -> list[np.ndarray]:
    """The hashes of all windows of a word sequence, by mask."""
    weights = random_words(SPAN, 29)
    return [window_hashes(hashes, weights[: len(mask)] * mask) + np.uint64(k) for k, mask in enumerate(MASKS)]


def whole_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hashes of all windows of ``size`` words, none of them ignored."""
    return window_hashes(hashes, random_words(SPAN, 37)[:size])


def _item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per item and window: the item's length in words, the window's place and its hash."""
    for batch in batches:
        hashes, bounds = word_hashes(batch.column(1))
        items, places, values = ([np.zeros(0, dtype=np.int64)] for _ in range(3))
        for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            size = int(end - start)
            own = seed_hashes(hashes[start:end]) if size >= SPAN else [whole_hashes(hashes[start:end], size)] if size >= SHORTEST else []
            for seeds in own:
                items.append(np.full(len(seeds), i))
                places.append(np.arange(len(seeds)))
                values.append(seeds.view(np.int64))
        item = np.concatenate(items)
        columns = [np.diff(bounds)[item], np.concatenate(places), np.concatenate(values)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(item)), *(pa.array(c, pa.int64()) for c in columns)],
            names=["item_id", "item_size", "item_at", "hash"],
        )


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of every item, in order."""
    for batch in batches:
        hashes, bounds = word_hashes(batch.column(1))
        words = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column(0), words], names=["item_id", "item_words"])


def _may_have(present: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes whose bit is set in the map."""
    bit = hashes % np.uint64(MAP_BITS)
    return np.flatnonzero(present[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)


def _find_hits(present: np.ndarray, short: list[int]):
    """Runs of nearby windows whose hash an item may have, with the words around them.

    ``short`` lists the sizes of the items that are looked for whole.
    """
    lengths = [*map(len, MASKS), *short]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = word_hashes(batch.column(2))
            seeds = seed_hashes(hashes) + [whole_hashes(hashes, size) for size in short]
            found = [(_may_have(present, s), s) for s in seeds]
            places = np.concatenate([p for p, _ in found])
            spans = np.repeat(lengths, [len(p) for p, _ in found])
            values = np.concatenate([s[p] for p, s in found]).view(np.int64)
            row = np.searchsorted(bounds, places, side="right") - 1
            inside = places + spans <= bounds[row + 1]
            order = np.lexsort((places[inside], row[inside]))
            places, values, row = places[inside][order], values[inside][order], row[inside][order]
            cuts = np.flatnonzero((np.diff(row) > 0) | (np.diff(places) > STRETCH)) + 1
            out = []
            for part in np.split(np.arange(len(places)), cuts) if len(places) else []:
                r = row[part[0]]
                low = max(bounds[r], places[part[0]] - STRETCH)
                high = min(bounds[r + 1], places[part[-1]] + SPAN + STRETCH)
                hits = [{"at": int(places[i] - bounds[r]), "hash": int(values[i])} for i in part]
                out.append((batch.column(0)[r].as_py(), batch.column(1)[r].as_py(), int(low - bounds[r]), hashes[low:high].view(np.int64), hits))
            columns = list(zip(*out, strict=True)) or [()] * 5
            hit = pa.list_(pa.struct([("at", pa.int64()), ("hash", pa.int64())]))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), hit)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["row_id", "doc_id", "first", "words", "hits"]
            )

    return find


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal words in the best stretch where an item and a document lie over each other."""
    for batch in batches:
        docs, items, sizes, places = (batch.column(c).to_pylist() for c in ("doc_id", "item_id", "item_size", "place"))
        out = []
        for i in range(batch.num_rows):
            words, item = (batch.column(c)[i].values.to_numpy() for c in ("words", "item_words"))
            stretch = min(STRETCH, sizes[i])
            if len(words) == len(item) > 0:
                equal = item == words
                # Words of the stretch that lie beyond the document's edge count as replaced.
                sums = np.convolve(equal, np.ones(stretch, dtype=int))
                best = int(sums.argmax())
                if sums[best] * STRETCH >= EQUAL * stretch:
                    out.append((docs[i], items[i], places[i] + max(0, best + 1 - stretch), int(sums[best]), int(equal.sum())))
        columns = list(zip(*out, strict=True)) or [()] * 5
        names = ["doc_id", "item_id", "doc_word", "stretch_equal", "words_equal"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _bit_map(seeds: DataFrame) -> np.ndarray:
    """Which hash remainders occur, one bit each; its size is fixed."""
    bit = F.expr(f"pmod(hash, {MAP_BITS}) + 1")  # Spark counts bits from 1
    maps = seeds.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    present = np.zeros(MAP_BITS // 8, dtype=np.uint8)
    for bucket, bits in maps.collect():
        first = (bucket - 1) * len(bits)
        present[first : first + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return present


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document and item it holds a passage of: where it begins and how many words are equal."""
    items = benchmark.select(F.col(item).cast("long").alias("item_id"), F.lower(item_text).alias("text"))
    seeds = saved(items.mapInArrow(_item_seeds, "item_id bigint, item_size bigint, item_at bigint, hash bigint"), "seeds")
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(key).cast("long").alias("doc_id"), F.lower(text).alias("text"))
    short = sorted(r[0] for r in seeds.where(F.col("item_size") < SPAN).select("item_size").distinct().collect())
    runs = saved(rows.mapInArrow(_find_hits(_bit_map(seeds), short), HIT), "hits")
    hits = runs.select("row_id", "first", F.explode("hits").alias("hit")).select("row_id", "first", "hit.*")
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    lines = hits.join(seeds, "hash").select("row_id", "first", "item_id", "item_size", shift).distinct()
    # Only the words where the item and the run overlap travel on.
    place = F.greatest("first", "shift")
    end = F.least(F.col("first") + F.size("words"), F.col("shift") + F.col("item_size"))
    part = lambda words, start: F.slice(words, (F.col("place") - start + 1).cast("int"), F.greatest(F.col("end") - F.col("place"), F.lit(0)).cast("int"))
    laid = lines.join(runs.drop("hits"), ["row_id", "first"]).withColumns({"place": place, "end": end})
    laid = laid.withColumn("words", part("words", F.col("first")))
    items = items.mapInArrow(_item_words, "item_id bigint, item_words array<bigint>").distinct()
    laid = laid.join(items, "item_id").withColumn("item_words", part("item_words", F.col("shift")))
    laid = laid.select("doc_id", "item_id", "item_size", "place", "words", "item_words")
    found = laid.mapInArrow(_verify, "doc_id bigint, item_id bigint, doc_word bigint, stretch_equal bigint, words_equal bigint")
    best = F.max_by(F.struct("doc_word", "stretch_equal", "words_equal"), F.struct("words_equal", "stretch_equal", -F.col("doc_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
