"""Find near-duplicate documents with b-bit MinHash.

Documents are compared as sets of five-word shingles; two are linked when their
sets share at least three quarters of their union, and a group is everything
that links connect. The steps:

1. Every whole text becomes a signature of 200 minima. Five minima at a time form
   a band key; the lowest two bits of each are packed into eight integers.
2. Documents with equal sets are folded into one representative.
3. Representatives that share a band key are candidates. Each is paired with the
   leader of its bucket, so a bucket of any size gives one pair per member.
4. Counting equal bits, corrected for chance agreement, estimates a pair's
   similarity and drops hopeless ones; the others are confirmed on their full
   sets.
5. Members of a bucket that are still in different groups are compared with each
   other too, in blocks, so no link is lost to the shortcut of step 3.

A pair at exactly three quarters shares no band key once in 50,000 cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchmart.llm.words import mixed, random_words, window_hashes, word_hashes
from branchmart.operators.components import connected_components
from branchmart.session import saved

SHINGLE = 5
BANDS, ROWS = 40, 5
MINIMA = BANDS * ROWS
BLOCK = 1 << 15

SIGNATURE = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, bits array<bigint>"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text with fewer than five words has one shingle, all its words; one without
    words has none.
    """
    hashes, bounds = word_hashes(texts)
    weights = random_words(SHINGLE, 11)
    shingles = window_hashes(hashes, weights)
    sets = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= SHINGLE:
            sets.append(np.unique(shingles[start : end - SHINGLE + 1]))
        elif end > start:
            part = (hashes[start:end] * weights[: end - start]).sum(dtype=np.uint64)
            sets.append(mixed(np.array([part + np.uint64(end - start)], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash minima of non-empty sets, one row per set."""
    flips, factors = (random_words(MINIMA, seed).astype(np.uint32) for seed in (13, 17))
    factors |= np.uint32(1)
    out = np.full((len(sets), MINIMA), 0xFFFFFFFF, dtype=np.uint32)
    sizes = np.array([len(s) for s in sets])
    first = 0
    while first < len(sets):
        last = max(first + 1, int(np.searchsorted(np.cumsum(sizes[first:]), BLOCK)) + first)
        values = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        for low in range(0, len(values), 4 * BLOCK) if last == first + 1 else (0,):
            part = values[low : low + 4 * BLOCK] if last == first + 1 else values
            starts = [0] if last == first + 1 else np.concatenate([[0], np.cumsum(sizes[first : last - 1])])
            for k in range(MINIMA):
                least = np.minimum.reduceat((part ^ flips[k]) * factors[k], starts)
                np.minimum(out[first:last, k], least, out=out[first:last, k])
        first = last
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key_weights = random_words(ROWS, 19)
    for batch in batches:
        sets = shingle_sets(batch.column(1))
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        some = np.flatnonzero(sizes)
        least = minima([sets[i] for i in some])
        keys = mixed((least.reshape(-1, BANDS, ROWS).astype(np.uint64) * key_weights).sum(axis=2, dtype=np.uint64) + random_words(BANDS, 23))
        # Mixed with the number of its function, so that different minima agree by chance
        # in each function for itself.
        low = mixed(least.astype(np.uint64) + random_words(MINIMA, 31))
        planes = [np.packbits(np.pad(low >> np.uint64(bit) & np.uint64(1), ((0, 0), (0, 256 - MINIMA))).astype(np.uint8), axis=1) for bit in (0, 1)]
        bits = np.concatenate(planes, axis=1).view(np.int64)
        spread = lambda rows, width: pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum((sizes > 0) * width)]).astype(np.int32), pa.array(rows.reshape(-1).view(np.int64))
        )
        sums = np.array([[s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mixed(s))] for s in sets], dtype=np.uint64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes), *(pa.array(np.ascontiguousarray(sums[:, i]).view(np.int64)) for i in (0, 1)), spread(keys, BANDS), spread(bits, 8)],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits"],
        )


def signatures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Set size, set fingerprint, band keys and packed low bits of every document."""
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(_signatures, SIGNATURE)


def _estimate(bits: str, other: str) -> Column:
    """Similarity from two packed signatures, corrected for two bits agreeing by chance."""
    word = lambda name, i: F.get(name, F.lit(i))
    differ = lambda i: word(bits, i).bitwiseXOR(word(other, i))
    unequal = sum((F.bit_count(differ(i).bitwiseOR(differ(i + 4))) for i in range(4)), F.lit(0))
    return ((1 - unequal / MINIMA) - 0.25) / 0.75


def _text_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = shingle_sets(batch.column(1))
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = pa.array(np.concatenate([np.zeros(0, dtype=np.uint64), *sets]).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(bounds, values)], names=["doc_id", "shingles"])


def _linked(shared: Column, size: Column, other: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size + other - shared)


def _tile_links(percent: int, least_estimate: float):
    """Links between members of one tile of a bucket that are in different groups."""

    def find(key: tuple, tile: pa.Table) -> pa.Table:
        band, low, high = (k.as_py() for k in key)
        matrix = lambda name: np.array(tile.column(name).to_pylist(), dtype=np.int64)
        docs, groups, block = (tile.column(c).to_numpy() for c in ("doc_id", "component", "block"))
        bits, bands, sets = matrix("bits"), matrix("bands"), tile.column("shingles").combine_chunks()
        root = {g: g for g in groups.tolist()}

        def find_root(g: int) -> int:
            while root[g] != g:
                root[g] = g = root[root[g]]
            return g

        links = []
        for i in range(len(docs)):
            others = np.flatnonzero((groups != groups[i]) & ((block == high) & (block[i] == low)) & ((low != high) | (docs > docs[i])))
            differ = bits[others] ^ bits[i]
            unequal = np.bitwise_count(differ[:, :4] | differ[:, 4:]).sum(axis=1)
            others = others[((1 - unequal / MINIMA) - 0.25) / 0.75 >= least_estimate]
            # A pair that shares several band keys is compared under the first.
            others = others[bands[i][(bands[others] == bands[i]).argmax(axis=1)] == band] if len(others) else others
            for j in others.tolist():
                one, two = find_root(int(groups[i])), find_root(int(groups[j]))
                if one != two:
                    a, b = (sets[k].values.to_numpy() for k in (i, j))
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    if 100 * shared >= percent * (len(a) + len(b) - shared):
                        root[one] = two
                        links.append((int(docs[i]), int(docs[j])))
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return find


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75, margin: float = 0.2, block: int = 256
) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id of its group) and kept.

    Two documents are linked when their shingle sets share ``percent`` of their
    union. Pairs whose estimated similarity is more than ``margin`` (over five
    standard deviations) below that are dropped before the exact check.

    Defined results for odd input: documents without words are linked with
    nothing; a null id has no group; rows that repeat an id are one document
    with several texts, of which the groups use one per shingle set.
    """
    least_estimate = percent / 100 - margin
    signed = saved(signatures(docs, key, text), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    first = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("doc_id"))
    picked = signed.join(first, [*same_set, "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    distinct = saved(picked.select("doc_id", "n_shingles", "bands", "bits"), "distinct-documents")

    entries = distinct.select("doc_id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("members")).where("members > 1")
    shared = saved(entries.join(buckets, "band"), "shared-bands")

    wanted = shared.select("doc_id").distinct()
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).join(wanted, "doc_id", "left_semi")
    sets = saved(texts.mapInArrow(_text_sets, "doc_id bigint, shingles array<bigint>").dropDuplicates(["doc_id"]), "shingle-sets")

    pairs = shared.where("doc_id != leader").select("doc_id", "leader").distinct()
    details = distinct.select("doc_id", "bits")
    leaders = details.withColumnsRenamed({"doc_id": "leader", "bits": "leader_bits"})
    likely = pairs.join(details, "doc_id").join(leaders, "leader").where(_estimate("bits", "leader_bits") >= least_estimate)
    both = likely.select("doc_id", "leader").join(sets, "doc_id")
    both = both.join(sets.withColumnsRenamed({"doc_id": "leader", "shingles": "leader_shingles"}), "leader")
    common = F.size(F.array_intersect("shingles", "leader_shingles"))
    confirmed = both.where(_linked(common, F.size("shingles"), F.size("leader_shingles"), percent))
    links = saved(confirmed.select(F.col("leader").alias("a"), F.col("doc_id").alias("b")), "links")

    rest = _links_past_leaders(shared, connected_components(links), distinct, sets, percent, least_estimate, block)
    groups = connected_components(links.unionByName(saved(rest, "links")))
    by_set = first.withColumnRenamed("doc_id", "_first").join(groups, F.col("_first") == F.col("node"), "left")
    by_set = by_set.select(*same_set, F.coalesce("component", "_first").alias("component_id"))
    found = signed.select("doc_id", *same_set).join(by_set, same_set, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _links_past_leaders(
    shared: DataFrame, groups: DataFrame, distinct: DataFrame, sets: DataFrame, percent: int, least_estimate: float, block: int
) -> DataFrame:
    """Links between members of a bucket that its leader didn't bring together.

    Members outside the leader's group are compared with all others, those inside
    it only with the ones outside. Both are dealt into blocks, and every pair of
    blocks is a task of its own, so no task holds more than two blocks.
    """
    members = shared.where("doc_id != leader and members > 2").join(groups, F.col("doc_id") == F.col("node"), "left").drop("node")
    leaders = groups.withColumnRenamed("component", "leader_component")
    members = members.join(leaders, F.col("leader") == F.col("node"), "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"),
        F.coalesce(F.col("component") == F.col("leader_component"), F.lit(False)).alias("inside"),
    )
    counted = members.groupBy("band").agg(
        F.count_if(~F.col("inside")).alias("rest"), F.count_if("inside").alias("led"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    )
    blocks = lambda n: F.ceil(F.col(n) / block).cast("int")
    open_bands = counted.where("rest > 0 and low != high").select("band", blocks("rest").alias("rest"), blocks("led").alias("led"))
    number = lambda n: F.pmod(F.xxhash64("doc_id"), F.greatest(F.col(n), F.lit(1))).cast("int")
    dealt = members.join(open_bands, "band").withColumns({
        "block": F.when(F.col("inside"), F.col("rest") + number("led")).otherwise(number("rest")),
        "others": F.col("rest") + F.when(F.col("inside"), F.lit(0)).otherwise(F.col("led")),
    })
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1))).select(
        "band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "component"
    )
    full = tiles.join(distinct.select("doc_id", "bands", "bits"), "doc_id").join(sets, "doc_id")
    return full.groupBy("band", "low", "high").applyInArrow(_tile_links(percent, least_estimate), "a bigint, b bigint")
