"""Deal records to shards through fixed virtual slots.

Every record hashes into one of a few thousand slots, and a small versioned map
says which shard holds which slot. The map is planned from the bytes per slot,
so shards end up nearly equal in size. When the data changes, ``rebalance``
edits the map: it moves as few slots as the tolerance allows, and records move
only with their slot.

Records that share a key share a slot. A slot that outgrows its fair share is
split into parts, and its records are spread over them by their position in the
input; so one key may hold a third of all rows without filling one shard.

Defined results for odd input: a null key hashes like any other value, a null
text has no bytes, repeated rows are dealt one by one, an empty table gives an
empty result, and input columns named like the added ones are replaced.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from branchmart.session import run_folder, saved

SLOTS = 4096
ROW_OVERHEAD = 8
PART_ROWS = 256
#: Rounds of moving parts when a map is edited; large parts settle first.
TURNS = 4
MAP_SCHEMA = "version int, slot int, part int, parts int, shard int, bytes bigint"


@dataclass(frozen=True)
class Part:
    """One part of a virtual slot and the shard that holds it."""

    slot: int
    part: int
    parts: int
    shard: int
    bytes: int


def slot_of(key: Column | str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; depends on its key alone."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def text_bytes(text: Column | str) -> Column:
    """Stored size of a record: UTF-8 bytes of its text and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def slot_sizes(
    docs: DataFrame, key: str = "doc_id", size: Column | None = None, slots: int = SLOTS
) -> dict[int, tuple[int, int]]:
    """Bytes and rows per slot; at most ``slots`` rows reach the driver."""
    sizes = docs.select(slot_of(key, slots).alias("slot"), (text_bytes("text") if size is None else size).alias("size"))
    sums = sizes.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    return {r["slot"]: (r["bytes"], r["rows"]) for r in sums.collect()}


def _parts_needed(sizes: dict[int, tuple[int, int]], shards: int) -> dict[int, int]:
    """Parts for each slot, so that none holds much more than an eighth of a shard."""
    limit = max(1, sum(size for size, _ in sizes.values()) // (shards * 8))
    return {slot: max(1, min(-(-size // limit), rows // PART_ROWS)) for slot, (size, rows) in sizes.items()}


def plan_map(sizes: dict[int, tuple[int, int]], shards: int, slots: int = SLOTS) -> list[Part]:
    """A new map: the largest parts first, each to the lightest shard so far.

    A slot above an eighth of a shard is split, as long as every part still
    gets enough rows for the parts to come out alike.
    """
    split = _parts_needed(sizes, shards)
    pieces = []
    for slot in range(slots):
        size, parts = sizes.get(slot, (0, 0))[0], split.get(slot, 1)
        pieces += [(size // parts, slot, part, parts) for part in range(parts)]
    load = [(0, shard) for shard in range(shards)]
    plan = []
    for size, slot, part, parts in sorted(pieces, key=lambda p: (-p[0], p[1], p[2])):
        held, shard = heapq.heappop(load)
        plan.append(Part(slot, part, parts, shard, size))
        heapq.heappush(load, (held + size, shard))
    return sorted(plan, key=lambda p: (p.slot, p.part))


def rebalance(
    current: list[Part], sizes: dict[int, tuple[int, int]], shards: int, tolerance: float = 0.02
) -> list[Part]:
    """Edit a map for new sizes or another number of shards, moving few slots.

    A slot that has outgrown its share is split into more parts; the new ones go
    where there is room. Parts leave a shard only while it holds more than
    ``1 + tolerance`` times the mean (or no longer exists), each time for the
    lightest shard.
    """
    needed = _parts_needed(sizes, shards)
    split = {p.slot: max(p.parts, needed.get(p.slot, 1)) for p in current}
    size = {slot: sizes.get(slot, (0, 0))[0] // parts for slot, parts in split.items()}
    parts = [Part(p.slot, p.part, split[p.slot], p.shard, size[p.slot]) for p in current]
    held: dict[int, list[Part]] = {shard: [] for shard in range(shards)}
    had = {p.slot: p.parts for p in current}
    homeless = [Part(slot, part, n, -1, size[slot]) for slot, n in split.items() for part in range(had[slot], n)]
    for part in parts:
        held.get(part.shard, homeless).append(part)
    mean = sum(size[slot] * n for slot, n in split.items()) / shards
    load = {shard: sum(p.bytes for p in own) for shard, own in held.items()}
    for _ in range(TURNS):
        for shard, own in held.items():
            own.sort(key=lambda p: (p.bytes, p.slot, p.part))
            while own and load[shard] > mean * (1 + tolerance):
                # The largest part that the shard has too much, or the smallest of all.
                part = own.pop(max(0, bisect_right(own, load[shard] - mean, key=lambda p: p.bytes) - 1))
                homeless.append(part)
                load[shard] -= part.bytes
        if not homeless:
            break
        light = [(size, shard) for shard, size in load.items()]
        heapq.heapify(light)
        for part in sorted(homeless, key=lambda p: (-p.bytes, p.slot, p.part)):
            _, shard = heapq.heappop(light)
            held[shard].append(Part(part.slot, part.part, part.parts, shard, part.bytes))
            load[shard] += part.bytes
            heapq.heappush(light, (load[shard], shard))
        homeless = []
    return sorted((p for own in held.values() for p in own), key=lambda p: (p.slot, p.part))


def save_map(spark: SparkSession, parts: list[Part], path: str) -> int:
    """Append the map as the next version at ``path``; earlier versions stay readable."""
    version = latest_version(spark, path) + 1
    rows = [(version, p.slot, p.part, p.parts, p.shard, p.bytes) for p in parts]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return version


def latest_version(spark: SparkSession, path: str) -> int:
    """The newest version stored at ``path``, 0 if there is none."""
    try:
        stored = spark.read.schema(MAP_SCHEMA).parquet(path)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" in str(missing):
            return 0
        raise
    return stored.agg(F.max("version")).first()[0] or 0


def load_map(spark: SparkSession, path: str, version: int | None = None) -> list[Part]:
    """A stored map, the newest unless a version is given."""
    version = version or latest_version(spark, path)
    rows = spark.read.schema(MAP_SCHEMA).parquet(path).where(F.col("version") == version).collect()
    return sorted((Part(*r[1:]) for r in rows), key=lambda p: (p.slot, p.part))


def stored_map(spark: SparkSession, sizes: dict[int, tuple[int, int]], shards: int, path: str, slots: int = SLOTS) -> list[Part]:
    """The map at ``path`` after fitting it to ``sizes``, read back from its newest version.

    The first run plans a map. Later ones edit the version before, so most records
    keep their shard; a map that needs no edit gets no new version.
    """
    current = load_map(spark, path) if latest_version(spark, path) else []
    fitted = rebalance(current, sizes, shards) if current else plan_map(sizes, shards, slots)
    where = lambda parts: [(p.slot, p.part, p.parts, p.shard) for p in parts]
    if where(fitted) != where(current):
        save_map(spark, fitted, path)
    return load_map(spark, path)


def assign_shards(
    docs: DataFrame, parts: list[Part], key: str = "doc_id", slots: int = SLOTS, position: str | None = None
) -> DataFrame:
    """``docs`` with ``virtual_slot``, ``slot_part`` and ``shard``; no row moves.

    ``position`` names a column that spreads the records of split slots; by
    default it is their place in the input. The map is broadcast: its size
    depends on the number of slots and shards, not on the data.
    """
    rows = [(p.slot, p.part, p.parts, p.shard) for p in parts]
    slot_map = docs.sparkSession.createDataFrame(rows, "_slot int, _part int, _parts int, shard int")
    place = F.col(position) if position else F.monotonically_increasing_id()
    placed = docs.drop("shard", "virtual_slot", "slot_part").withColumns({"virtual_slot": slot_of(key, slots), "_place": place})
    same = (F.col("virtual_slot") == F.col("_slot")) & (F.pmod(F.xxhash64("_place"), F.col("_parts")) == F.col("_part"))
    joined = placed.join(F.broadcast(slot_map), same).withColumn("slot_part", F.col("_part"))
    return joined.drop("_slot", "_part", "_parts", "_place")


def number_in_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", slots: int = SLOTS, map_path: str | None = None
) -> DataFrame:
    """Per record: its key, size, text checksum, shard and gapless position in the shard.

    The slot map is kept at ``map_path``, by default in a new folder of this run.

    Only these narrow columns are shuffled. Positions are counted within each
    slot part, and the counts of the parts before it in the shard are added, so
    no task holds a whole shard.
    """
    narrow = saved(
        docs.select(
            F.col(key).alias("key"),
            text_bytes(text).alias("size"),
            F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
            F.monotonically_increasing_id().alias("place"),
        ),
        "shard-records",
    )
    spark = docs.sparkSession
    parts = stored_map(spark, slot_sizes(narrow, "key", F.col("size"), slots), shards, map_path or f"{run_folder(spark, 'shards')}/map", slots)
    dealt = assign_shards(narrow, parts, "key", slots, position="place")
    part = ["shard", "virtual_slot", "slot_part"]
    before = Window.partitionBy("shard").orderBy("virtual_slot", "slot_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*part).agg(F.count("*").alias("rows"))
    starts = starts.select(*part, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy(*part).orderBy("key", "place"))
    numbered = dealt.withColumn("inside", inside).join(F.broadcast(starts), part)
    return numbered.select("key", "size", "text_crc32", "shard", (F.col("start") + F.col("inside") - 1).alias("position"))
