"""Keeping the mart current while raw rows arrive as a stream.

Rows arrive in any order; late rows of an older generation can come after a
newer one. A micro-batch (``foreachBatch``) does three things:

1. record each office's newest generation so far (NULL keys included) under
   ``state/maxima/batch_id=N``: the previous batch's table merged with this
   batch's maxima, one row per office;
2. keep the batch's rows that can still be current (key present, generation
   at least the office's newest so far) under
   ``state/rows/office=../generation=../batch_id=N``;
3. rewrite the whole mart: stored rows whose (office, generation) is the
   office's newest, projected to the mart columns, partitioned by office.

Both state writes replace only the partitions of batch ``N`` (dynamic
partition overwrite), so when Spark replays a batch after a failure or a
restart from the checkpoint, it reads the same inputs and rewrites the same
files: no row is counted twice. Structured Streaming numbers micro-batches
consecutively, so step 1 reads only batch ``N - 1``'s table (one row per
office), and the work per batch does not grow with the number of batches
run before; only when that table is missing (say, after the state folder
was copied without it) are all earlier batches' tables merged. The
per-office table is checked for size and broadcast. No payload row is
shuffled: state rows are partitioned on write, not repartitioned.

Why files and not Spark's managed state (``applyInPandasWithState``): the
state of an office is its whole current snapshot, and keyed state would hold
it under one key, on one task. A large office (a fifth of all rows) would then
sit in one task's memory. State files partitioned by office and generation
spread it over as many tasks as the data needs, and superseded generations are
pruned from every read by their partition values.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from branchmart.functions.columns import GENERATION, LOADER_COLUMNS, TAG, exact_col, kept_columns, quote
from branchmart.operators.joins import BROADCAST_ROW_LIMIT, pin_small
from branchmart.operators.snapshot import OFFICE, literal_filter
from branchmart.sources.catalog import holds_files, read_stored
from branchmart.sources.schemas import REGISTRY_RAW

_BATCH = "batch_id"
_PLAIN_CODE = re.compile(r"[A-Za-z0-9_-]+")


class StreamingMart:
    """State, output and per-batch logic of the streaming mart.

    The output folder is rewritten after every batch, so a new stream (no
    state yet) refuses an output folder that already holds files.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        output_dir: str,
        schema: T.StructType = REGISTRY_RAW,
        key: str = "k",
        office: str = OFFICE,
        generation: str = GENERATION,
        deny: Iterable[str] = LOADER_COLUMNS,
        tag: str = TAG,
        limit: int = BROADCAST_ROW_LIMIT,
    ) -> None:
        self.spark = spark
        self.rows_dir = f"{state_dir.rstrip('/')}/rows"
        self.maxima_dir = f"{state_dir.rstrip('/')}/maxima"
        self.output_dir = output_dir
        self.schema = schema
        self.key, self.office, self.generation, self.tag, self.limit = key, office, generation, tag, limit
        self.payload = kept_columns([f.name for f in schema.fields if f.name != office], deny)
        fields = {f.name: f for f in schema.fields}
        self.row_schema = T.StructType(
            [fields[c] for c in self.payload]
            + [fields[office], fields[generation], T.StructField(_BATCH, T.LongType())]
        )
        self.maxima_schema = T.StructType(
            [fields[office], T.StructField("last_gen", T.LongType()), T.StructField(_BATCH, T.LongType())]
        )
        self.mart_schema = T.StructType([fields[c] for c in self.payload] + [T.StructField(tag, T.StringType())])
        if holds_files(spark, output_dir) and not holds_files(spark, state_dir):
            raise ValueError(f"{output_dir} holds files but {state_dir} has no stream state; choose an empty output")

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        root = self.rows_dir if path.startswith(self.rows_dir) else path
        stored = read_stored(self.spark, path, schema, basePath=root)
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def _pin(self, per_office: DataFrame) -> DataFrame:
        return pin_small(per_office.where(F.col("last_gen").isNotNull()), self.limit)

    def _maxima_before(self, batch_id: int) -> DataFrame:
        """Each office's newest generation over the batches before ``batch_id``."""
        fields = [f for f in self.maxima_schema.fields if f.name != _BATCH]
        last = read_stored(self.spark, f"{self.maxima_dir}/{_BATCH}={batch_id - 1}", T.StructType(fields))
        if last is not None:
            return last
        earlier = self._read(self.maxima_dir, self.maxima_schema).where(F.col(_BATCH) < batch_id)
        return earlier.groupBy(self.office).agg(F.max("last_gen").alias("last_gen"))

    def newest(self) -> DataFrame:
        """Each office's newest generation through the last batch, size-checked and local."""
        maxima = self._read(self.maxima_dir, self.maxima_schema)
        last = maxima.agg(F.max(_BATCH)).collect()[0][0]
        return self._pin(maxima.where(F.col(_BATCH) == F.lit(last)).drop(_BATCH))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` body; safe to run again for the same ``batch_id``."""
        gen = exact_col(batch, self.generation)
        valid = batch.where(gen.isNotNull())
        this_batch = valid.groupBy(exact_col(batch, self.office).alias(self.office)).agg(F.max(gen).alias("last_gen"))
        merged = (
            this_batch.unionByName(self._maxima_before(batch_id))
            .groupBy(self.office)
            .agg(F.max("last_gen").alias("last_gen"))
        )
        newest = self._pin(merged)
        (
            newest.withColumn(_BATCH, F.lit(batch_id).cast("long"))
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(_BATCH)
            .parquet(self.maxima_dir)
        )
        keep = valid.where(exact_col(batch, self.key).isNotNull()).join(newest, [self.office], "inner")
        (
            keep.where(F.col(quote(self.generation)) >= F.col("last_gen"))
            .select(
                *[quote(c) for c in self.payload],
                quote(self.office),
                quote(self.generation),
                F.lit(batch_id).cast("long").alias(_BATCH),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.office, self.generation, _BATCH)
            .parquet(self.rows_dir)
        )
        self.write_mart(newest)

    def _stored(self, loads: list[tuple[str, int]]) -> DataFrame:
        """Stored rows of the given loads; folders of superseded loads are not even listed.

        One pattern names all folders, so an office without any (its newest load
        has only null keys) is no error.
        """
        folders = ",".join(f"{self.office}={office}/{self.generation}={generation}" for office, generation in loads)
        plain = all(_PLAIN_CODE.fullmatch(office) for office, _ in loads)
        # Spark escapes other characters in folder names, so then it looks for the folders itself.
        path = f"{self.rows_dir}/{{{folders}}}" if plain else self.rows_dir
        return self._read(path, self.row_schema)

    def current(self, newest: DataFrame | None = None) -> DataFrame:
        """The mart computed from the stored state."""
        newest = self.newest() if newest is None else newest
        keys = [self.office, self.generation]
        tuples = [(r[self.office], r["last_gen"]) for r in newest.collect()]
        if not tuples:
            return self.spark.createDataFrame([], self.mart_schema)
        stored = self._stored(tuples)
        pairs = newest.select(self.office, F.col("last_gen").alias(self.generation))
        rows = stored.where(literal_filter(stored, keys, tuples)).join(pairs, keys, "left_semi")
        return rows.select(*[quote(c) for c in self.payload], F.col(quote(self.office)).alias(self.tag))

    def write_mart(self, newest: DataFrame | None = None) -> None:
        """Rewrite the complete mart output (not a delta)."""
        (
            self.current(newest)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(self.tag)
            .parquet(self.output_dir)
        )

    def read_output(self) -> DataFrame:
        """The last complete mart written by the stream."""
        df = self._read(self.output_dir, self.mart_schema)
        return df.select(*[quote(f.name) for f in self.mart_schema.fields])


def start_streaming_mart(
    spark: SparkSession,
    source_dir: str,
    mart: StreamingMart,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet files landing in ``source_dir``.

    ``available_now`` processes what is there and stops, in several micro-batches
    if ``max_files_per_trigger`` bounds their size; otherwise the query runs on ``processing_time`` triggers. A new
    start with the same ``checkpoint_dir`` resumes after the last committed
    batch.
    """
    reader = spark.readStream.schema(mart.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(mart.process).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
