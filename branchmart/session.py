"""Session helpers: a tuned local session and the shared scratch location.

Jobs that write intermediate or exported tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster),
never a machine-local temporary folder. Every run takes a fresh subfolder, so
nothing a run did not create is ever overwritten or removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "branchmart") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). On a
    local master with none configured, a fresh folder is made and set, as tests
    need; on a cluster a missing setting is an error, because a local folder
    would not be visible to other executors or survive their loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="branchmart-checkpoint-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/branchmart/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs the tasks it was running, not the
    steps before them, and later passes read only the columns they need.
    ``options`` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    folder = f"{run_folder(spark, purpose)}/table"
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
