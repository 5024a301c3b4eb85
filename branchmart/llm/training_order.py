"""Write token sequences to fixed-stride binary shards in a shuffled training order.

Texts become the token ids of a byte-level BPE vocabulary, two bytes each; the first
id after the vocabulary ends a document. The documents of an input partition are
strung together and cut into sequences of equal length, which are saved, so that
every text is tokenized once. A keyed Feistel permutation then gives every sequence
its slot in the training order: it maps the numbers 0 to n - 1 onto themselves, so
no slot is left out or used twice, and no list of slots is kept.

A shard holds a fixed range of slots, and every record has the same length. A
reader finds slot s in shard s // records at byte (s % records) * length * 2, and so
resumes anywhere with one seek.

Defined results for odd input: null and empty texts are just an end mark; repeated
documents are written each; the last sequence of a partition is filled up with end
marks; an empty table writes nothing; white space of 10,000 characters or more is
tokenized in pieces and still decodes to itself.
"""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.llm.words import mixed
from branchmart.session import saved

LENGTH = 2048
RECORDS = 8192
ROUNDS = 4
#: Shards are written in so many groups, which bounds the disk that shuffling takes.
GROUPS = 3
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Splits like PATTERN where single blanks part the words. Without look-ahead it is faster.
SINGLE_BLANKS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
#: White space as the patterns know it, which leaves out the separators that Python counts in.
BLANK_RUN = re.compile(r"[^\S\x1c-\x1f][^\S\x1c-\x1f]+")
#: With a run of white space in fewer characters than these, cutting a text there costs more than it saves.
RUN_DISTANCE = 64
BLANKS = 10_000
LONG_BLANK = re.compile(rf"(\s{{{BLANKS}}})")
TOKEN = np.dtype("<u2")


def ranked_tokens(ranks: bytes) -> dict[bytes, int]:
    """The tokens of a rank file's content with their ids."""
    return {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=1)
def vocabulary_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content."""
    tokens = ranked_tokens(ranks)
    if len(tokens) >= 1 << 16:
        raise ValueError(f"a vocabulary of {len(tokens)} tokens does not fit two bytes")
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})


@lru_cache(maxsize=1)
def single_blank_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer for texts without runs of white space before a word.

    It names the end mark, as tiktoken looks for special tokens at every character if there are none.
    """
    tokens = ranked_tokens(ranks)
    return tiktoken.Encoding("single-blanks", pat_str=SINGLE_BLANKS, mergeable_ranks=tokens, special_tokens={"<|end|>": len(tokens)})


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text; very long white space, which overruns the pattern's stack, is cut."""
    if len(text) < BLANKS:
        return encoding.encode_ordinary(text)
    return [i for part in LONG_BLANK.split(text) for i in encoding.encode_ordinary(part)]


def token_bytes(encoding: tiktoken.Encoding, quick: tiktoken.Encoding, text: str) -> bytes:
    """The ids of ``token_ids``, two bytes each.

    ``quick`` is the single-blank encoding. A run of white space gives its last character to
    the next word. The text is cut there, so that both encodings split each part in the same way.
    """
    found = []
    for part in [text] if len(text) < BLANKS else LONG_BLANK.split(text):
        cuts = [run.end() - 1 for run in BLANK_RUN.finditer(part) if run.end() < len(part)]
        if len(cuts) * RUN_DISTANCE > len(part):
            found.append(array("H", encoding.encode_ordinary(part)))
        else:
            pieces = (part[low:high] for low, high in pairwise([0, *cuts, len(part)]))
            found += [quick.encode_to_numpy(piece, disallowed_special=()).astype(TOKEN) for piece in pieces]
    return b"".join(found)


def feistel_slots(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` under a keyed permutation of 0 to n - 1.

    The network permutes the next power of four; a number that leaves the range
    walks on along its cycle until it is back inside.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)

    def permute(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for turn in range(ROUNDS):
            salt = np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % (1 << 64))
            left, right = right, left ^ (mixed(right + salt) & mask)
        return left << half | right

    slots = permute(numbers.astype(np.uint64))
    while (outside := slots >= np.uint64(n)).any():
        slots[outside] = permute(slots[outside])
    return slots.astype(np.int64)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Free a job's shuffle files when it ends instead of when the driver collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _sequences(ranks: bytes, length: int):
    """Tokenize a partition's texts and cut them into numbered sequences."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, quick, size = vocabulary_encoding(ranks), single_blank_encoding(ranks), length * TOKEN.itemsize
        end = array("H", [encoding.n_vocab]).tobytes()
        partition, done, rest = TaskContext.get().partitionId(), 0, b""

        def emit(data: bytes) -> pa.RecordBatch:
            nonlocal done
            count = len(data) // size
            numbers = np.arange(done, done + count)
            done += count
            rows = pa.array([data[i * size : (i + 1) * size] for i in range(count)], pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, partition)), pa.array(numbers), rows], names=["partition", "number", "tokens"]
            )

        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                texts = batch.column(0).slice(low, 256).fill_null("")
                data = rest + b"".join(token_bytes(encoding, quick, t.as_py()) + end for t in texts)
                whole = len(data) - len(data) % size
                rest = data[whole:]
                yield emit(data[:whole])
        if rest:
            yield emit(rest + end * ((size - len(rest)) // len(end)))

    return cut


def _slots(starts: np.ndarray, n: int, key: int, low: int, high: int):
    """The sequences whose slots lie from ``low`` up to ``high``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = feistel_slots(starts[batch.column(0).to_numpy()] + batch.column(1).to_numpy(), n, key)
            inside = (slots >= low) & (slots < high)
            yield pa.RecordBatch.from_arrays([pa.array(slots[inside]), batch.column(2).filter(pa.array(inside))], names=["slot", "tokens"])

    return place


def _write_shards(folder: str, size: int, records: int):
    """Write a task's sequences, sorted by slot, to one file per shard."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        attempt, shard, out = TaskContext.get().taskAttemptId(), None, None

        def close() -> None:
            if out:
                out.close()
                store.move(f"{root}/.{shard:06d}-{attempt}", f"{root}/{shard:06d}.tokens")

        for batch in batches:
            slots = batch.column(0).to_numpy()
            for part in np.split(np.arange(len(slots)), np.flatnonzero(np.diff(slots // records)) + 1):
                if len(part) and slots[part[0]] // records != shard:
                    close()
                    shard = int(slots[part[0]] // records)
                    out = store.open_output_stream(f"{root}/.{shard:06d}-{attempt}")
                for i in part:
                    out.write(batch.column(1)[i].as_buffer())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(slots // records), pa.array(slots % records * size), batch.column(2)],
                names=["slot", "shard", "byte_offset", "tokens_crc32"],
            )
        close()

    return write


def write_training_order(
    docs: DataFrame,
    folder: str,
    text: str = "text",
    key: int = 1,
    length: int = LENGTH,
    records: int = RECORDS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write all sequences under ``folder``, a URI that every executor reaches.

    ``vocabulary`` is a file of BPE ranks that the driver reads, by default
    byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.

    Returns one row per sequence: slot, shard, byte_offset in the shard and the
    checksum of its tokens. A shard appears under its name only when complete, so
    a repeated task replaces a shard by an equal one.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    cut = docs.select(F.col(text).alias("text")).mapInArrow(_sequences(ranks, length), "partition bigint, number bigint, tokens binary")
    sequences = saved(cut, "token-sequences", compression="zstd")
    with freed_shuffles(docs.sparkSession):
        return _write(sequences, folder, key, length * TOKEN.itemsize, records)


def _write(sequences: DataFrame, folder: str, key: int, size: int, records: int) -> DataFrame:
    counts = np.zeros(0, dtype=np.int64)
    if found := sequences.groupBy("partition").count().collect():
        partitions, numbers = np.array(found).T
        counts = np.bincount(partitions, numbers).astype(np.int64)
    starts, n = np.cumsum(counts) - counts, int(counts.sum())
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    shards = max(1, -(-n // records))
    group, written = -(-shards // GROUPS), []
    for first in range(0, shards, group):
        last = min(shards, first + group)
        placed = sequences.mapInArrow(_slots(starts, n, key, first * records, last * records), "slot bigint, tokens binary")
        shard = (F.col("slot") / records).cast("int") - first
        ordered = placed.repartitionById(last - first, shard).sortWithinPartitions("slot")
        checked = ordered.withColumn("tokens_crc32", F.crc32("tokens"))
        schema = "slot bigint, shard bigint, byte_offset bigint, tokens_crc32 bigint"
        written.append(saved(checked.mapInArrow(_write_shards(folder, size, records), schema), "training-order"))
    return reduce(DataFrame.unionAll, written)


def read_slots(folder: str, start: int, stop: int, length: int = LENGTH, records: int = RECORDS) -> Iterator[np.ndarray]:
    """Token ids of the slots from ``start`` up to ``stop``, read in order."""
    store, root = fs.FileSystem.from_uri(folder)
    size = length * TOKEN.itemsize
    for shard in range(start // records, -(-stop // records)):
        low, high = max(start, shard * records), min(stop, (shard + 1) * records)
        with store.open_input_file(f"{root}/{shard:06d}.tokens") as data:
            data.seek((low - shard * records) * size)
            for _ in range(low, high):
                yield np.frombuffer(data.read(size), dtype=TOKEN)
