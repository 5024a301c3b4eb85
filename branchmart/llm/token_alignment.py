"""Align the tokens of two tokenizers over the same texts.

One vocabulary is a byte-level BPE, the other a sentencepiece model with byte
fallback. Both see a text with a space before it. Two tokens are linked where their
bytes overlap; places where tokens of both end cut a text into groups.

The tokenizers' own spans give coarse cuts: offsets in characters from one, in
bytes from the other. Both are too coarse where tokens split a character, and there
the bytes that each token decodes to refine them.

No token of either vocabulary runs over a single space between two printed ASCII
characters. A batch of texts is therefore cut into units at such spaces, and every
different unit is tokenized once, many of them strung together in one call.

How often two ids are linked in the whole corpus is counted in a first pass. The
second looks the counts up: the most frequent pairs, a fixed number, are broadcast,
and the others are joined by a shuffle in which no pair is frequent any more.

Defined results for odd input: null and empty texts have no tokens, nor have texts
that one tokenizer doesn't reproduce byte for byte; rows that repeat an identifier
are documents of their own; an empty table gives an empty result; other columns are
not looked at.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from branchmart.session import saved

ID_AND_END = attrgetter("id", "end")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: Pairs of ids whose counts are broadcast, about 16 MB.
FREQUENT_PAIRS = 1 << 18
#: Bytes of units that are tokenized in one call, and documents that are put together at once.
PIECE, DOCUMENTS = 1 << 12, 512
TEXT_BYTES = 1 << 24
NOTHING, SPACE, COMMA, BAR, SEMICOLON = (pa.scalar(text, pa.large_string()) for text in ("", " ", ",", "|", ";"))


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printed Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_ends(sizes: np.ndarray, stops: np.ndarray, split: np.ndarray) -> np.ndarray:
    """Byte offsets at which tokens end.

    ``stops`` are the ends of the tokenizer's spans, in bytes. They hold except where
    tokens ``split`` a character; there a token ends its own size after the one before.
    """
    held = np.maximum.accumulate(np.where(split, -1, np.arange(len(sizes))))
    own = np.cumsum(sizes)
    return own + np.where(held >= 0, stops[held] - own[held], 0)


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], offsets]), pa.int64()), values)


class Side(NamedTuple):
    """The tokens of a text in one vocabulary: ids and where they end."""

    ids: np.ndarray
    ends: np.ndarray

    def listed(self, cuts: np.ndarray) -> pa.Array:
        """The ids between every two cuts, as text."""
        return pc.binary_join(_lists(np.searchsorted(self.ends, cuts, side="right"), pa.array(self.ids).cast(pa.large_string())), COMMA)


class Aligner:
    """Both tokenizers, made from the content of their files."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        alphabet, listed = byte_alphabet(), [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        single = [BYTE_PIECE.fullmatch(piece) for piece in listed]
        self.a_bytes = [bytes(map(alphabet.__getitem__, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(s[1], 16)]) if s else piece.replace("▁", " ").encode() for piece, s in zip(listed, single, strict=True)]
        self.b_single = np.array([s is not None for s in single])
        self.a_sizes, self.b_sizes = (np.array(list(map(len, tokens))) for tokens in (self.a_bytes, self.b_bytes))

    def sides(self, data: bytes) -> tuple[Side, Side] | None:
        """The tokens of a text that begins with a space; None if a tokenizer changes its bytes."""
        text = data.decode()
        found = self.a.encode(text, add_special_tokens=False)
        pieces = self.b.encode(text[1:], return_type="proto").pieces  # the model adds the space
        b, b_stops = np.fromiter(chain.from_iterable(map(ID_AND_END, pieces)), np.int64, 2 * len(pieces)).reshape(-1, 2).T
        a = np.array(found.ids)
        if any(b"".join(map(table.__getitem__, ids)) != data for table, ids in ((self.a_bytes, found.ids), (self.b_bytes, b.tolist()))):
            return None
        characters = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80)
        begins, stops = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(a)).reshape(-1, 2).T
        split = np.append(begins[1:] < stops[:-1], False)
        a_ends = token_ends(self.a_sizes[a], np.append(characters, len(data))[stops], split)
        split = np.append(self.b_single[b[:-1]], False)
        return Side(a, a_ends), Side(b, token_ends(self.b_sizes[b], b_stops + 1, split))

    def align(self, units: pa.Array) -> list[pa.Table]:
        """The alignment of units that may follow each other in one text.

        A unit that a tokenizer changes is searched for by halving, and gets nulls.
        """
        sides = self.sides(b"".join(unit.as_buffer() for unit in units))
        if sides is None and len(units) > 1:
            return self.align(units[: len(units) // 2]) + self.align(units[len(units) // 2 :])
        if sides is None:
            return [pa.table({name: pa.nulls(1, kind) for name, kind in UNIT.items()})]
        a, b = sides
        stops = np.cumsum(pc.binary_length(units).to_numpy())
        upto = lambda ends: np.searchsorted(ends, stops, side="right")
        # Between two neighbouring cuts lies exactly one token of each side: a link.
        ends = np.zeros((2, stops[-1] + 1), dtype=bool)
        ends[0, a.ends] = ends[1, b.ends] = True
        cuts, common = np.flatnonzero(ends.any(axis=0)), np.flatnonzero(ends.all(axis=0))
        links = a.ids[np.searchsorted(a.ends, cuts)] << 32 | b.ids[np.searchsorted(b.ends, cuts)]
        groups = pc.binary_join_element_wise(a.listed(common), b.listed(common), BAR)
        counts = (np.diff(upto(ends), prepend=0) for ends in (a.ends, b.ends, common))
        columns = [*counts, pc.binary_join(_lists(upto(common), groups), SEMICOLON), _lists(upto(cuts), pa.array(links))]
        return [pa.table(dict(zip(UNIT, columns, strict=True)))]


#: Per unit: tokens of both sides, groups, the groups as text, and the linked ids packed in pairs.
UNIT = {"a": pa.int64(), "b": pa.int64(), "groups": pa.int64(), "text": pa.large_string(), "links": pa.large_list(pa.int64())}


def cut_units(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All units of the texts, each with the space before it, and where every text's units begin and end."""
    texts = pc.binary_join_element_wise(NOTHING, texts.cast(pa.large_string()), SPACE)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[: offsets[-1]]
    printed = (data > 0x20) & (data < 0x7F)
    begins = np.zeros(len(data), dtype=bool)
    begins[1:-1] = (data[1:-1] == 0x20) & printed[:-2] & printed[2:]
    begins[offsets[:-1]] = True
    starts = np.flatnonzero(begins)
    units = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), texts.buffers()[2])
    return units, np.searchsorted(starts, offsets)


def align_units(both: Aligner, units: pa.Array) -> pa.Table:
    """The alignment of every unit, in order.

    Units with a printed ASCII character at both ends are strung together; others,
    found only at the ends of texts, could merge with a neighbour and stay alone.
    """
    ends = pc.and_(pc.match_substring_regex(units, r"^ [!-~]"), pc.match_substring_regex(units, r"[!-~]\z")).to_numpy(zero_copy_only=False)
    plain, alone = np.flatnonzero(ends), np.flatnonzero(~ends)
    filled = np.cumsum(pc.binary_length(units).to_numpy()[plain]) // PIECE
    parts = [p for p in np.split(plain, np.flatnonzero(np.diff(filled)) + 1) if len(p)] + [alone[i : i + 1] for i in range(len(alone))]
    found = pa.concat_tables([table for part in parts for table in both.align(units.take(pa.array(part)))])
    return found.take(pa.array(np.argsort(np.concatenate(parts), kind="stable"))).combine_chunks()


@lru_cache(maxsize=1)
def aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<bigint>"


def _documents(keys: pa.Array, units: pa.Table, codes: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Documents put together from their units; ``bounds`` has where their units begin and end in ``codes``."""
    own = units.take(pa.array(codes[bounds[0] : bounds[-1]]))
    bounds = bounds - bounds[0]
    summed = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
    changed = summed(own["a"].is_null().to_numpy()) > 0
    counts = [np.where(changed, 0, summed(own[name].fill_null(0).to_numpy())) for name in ("a", "b", "groups")]
    texts = pc.binary_join(_lists(bounds[1:], own["text"].combine_chunks()), SEMICOLON)
    digests = ["" if not n else sha256(text.as_buffer()).hexdigest() for n, text in zip(counts[0], texts, strict=True)]
    links = own["links"].combine_chunks()
    row = np.repeat(np.repeat(np.arange(len(keys)), np.diff(bounds)), pc.list_value_length(links).fill_null(0).to_numpy())
    values = links.flatten().to_numpy()
    row, values = row[~changed[row]], values[~changed[row]]
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    first = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(values) != 0))[: len(row)])
    times = np.diff(np.append(first, len(row)))
    places = np.searchsorted(row[first], np.arange(len(keys) + 1)).astype(np.int32)
    pairs = [pa.ListArray.from_arrays(pa.array(places), pa.array(c, pa.int64())) for c in (values[first], times)]
    columns = [keys, *map(pa.array, counts), pa.array(np.bincount(row, minlength=len(keys))), pa.array(digests, pa.string()), *pairs]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``TEXT_BYTES``, which bounds the memory that units take."""
    filled = np.cumsum(pc.binary_length(batch.column(1).fill_null("")).to_numpy().astype(np.int64)) // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
    return (batch.slice(low, high - low) for low, high in zip(cuts, cuts[1:]) if high > low)


def _aligned(byte_level: bytes, pieces: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_level, pieces)
        for batch in (part for batch in batches for part in _parts(batch)):
            texts = batch.column(1).fill_null("")
            some = pc.greater(pc.binary_length(texts), 0)
            units, bounds = cut_units(texts.filter(some))
            bounds = bounds[np.concatenate([[0], np.cumsum(some.to_numpy(zero_copy_only=False))])]
            coded = units.dictionary_encode()
            found, codes = align_units(both, coded.dictionary) if len(units) else None, coded.indices.to_numpy()
            for low in range(0, batch.num_rows, DOCUMENTS):
                high = min(batch.num_rows, low + DOCUMENTS)
                yield _documents(batch.column(0).slice(low, DOCUMENTS), found or NO_UNITS, codes, bounds[low : high + 1])

    return run


NO_UNITS = pa.table({name: pa.array([], kind) for name, kind in UNIT.items()})


def align_tokens(
    docs: DataFrame, key: str = "doc_id", text: str = "text", byte_level: str | None = None, pieces: str | None = None, frequent: int = FREQUENT_PAIRS
) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``count_sum`` adds up, over a document's links, how often the corpus links the
    same two ids; ``n_best`` counts the links to the partner that an id of the second
    vocabulary is linked with most. ``byte_level`` and ``pieces`` are the tokenizers'
    files, by default byte_bpe_50k.json and piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names; the driver reads them.
    """
    contents = []
    for path, name in ((byte_level, "byte_bpe_50k.json"), (pieces, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    aligned = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        _aligned(*contents), ALIGNED
    )
    aligned = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens", compression="zstd")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = _link_counts(links, frequent)
    return aligned.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")], "groups_sha256",
    )


def _link_counts(links: DataFrame, frequent: int) -> DataFrame:
    """Per row: its links whose pair is its second id's most frequent, and the sum of its links' counts."""
    counted = links.groupBy("pair").agg(F.sum("times").alias("count"))
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("second")
    counts = saved(counted.select("pair", "count", second), "pair-counts")
    most = counts.groupBy("second").agg(F.max("count").alias("most"))
    judged = saved(counts.join(most, "second").select("pair", "count", (F.col("count") == F.col("most")).alias("best")), "pair-counts")
    top = saved(judged.orderBy(F.desc("count"), "pair").limit(frequent), "frequent-pairs")

    def summed(rows: DataFrame) -> DataFrame:
        best = F.when(F.col("best"), F.col("times")).otherwise(0)
        return rows.groupBy("row").agg(F.sum(best).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))

    common = summed(links.join(F.broadcast(top), "pair"))
    rare = summed(links.join(F.broadcast(top.select("pair")), "pair", "left_anti").join(judged, "pair"))
    return common.unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
