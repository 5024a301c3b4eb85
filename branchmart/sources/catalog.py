"""Sources: logical table names resolved to locations and read with a schema.

A :class:`SourceGroup` is the Spark counterpart of a declared source group:
a folder (or any URI Spark can read) holding one Parquet dataset per table,
plus the declared schema of each table. Reads never infer types, and every
scan is an ordinary ``spark.read`` so filters and column pruning reach it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from branchmart.functions.columns import quote
from branchmart.sources.schemas import DECLARED


@dataclass(frozen=True)
class SourceGroup:
    """Tables of one source group: ``name -> <root>/<name>.parquet``."""

    root: str
    schemas: dict[str, T.StructType] = field(default_factory=lambda: dict(DECLARED))
    suffix: str = ".parquet"

    def location(self, name: str) -> str:
        if name not in self.schemas:
            raise KeyError(f"table {name!r} is not declared in this source group")
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def scan(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a declared table with its declared schema, columns in declared order.

        A declared column that no file has would silently read as null, so the
        files' own columns are checked first.
        """
        schema = self.schemas[name]
        require_columns(spark, self.location(name), schema)
        df = spark.read.schema(schema).parquet(self.location(name))
        return df.select(*[quote(f.name) for f in schema.fields])

    def register(self, spark: SparkSession, name: str, namespace: str = "raw") -> str:
        """Expose a table in the catalog as ``namespace.name`` (an external table).

        Views over catalog tables see new rows on every read, which temp views
        over a path do not. A table of that name over another location is an error.
        """
        return register_external_table(spark, f"{namespace}.{name}", self.location(name), self.schemas[name])


class MissingColumnsError(ValueError):
    """Declared columns that the files of a table do not have."""


def require_columns(spark: SparkSession, location: str, schema: T.StructType) -> None:
    """Stop if the Parquet files at ``location`` lack a column of ``schema``; letter case doesn't matter.

    One file's footer usually settles it. Only if that file lacks a column are
    the footers of all files read, by Spark tasks: a column that newer files have
    is null in older ones, which is no error.
    """

    def missing(**options: str) -> list[str]:
        held = {name.lower() for name in spark.read.options(**options).parquet(location).columns}
        return [f.name for f in schema.fields if f.name.lower() not in held]

    if missing() and (lacking := missing(mergeSchema="true")):
        raise MissingColumnsError(f"{location} has no column {', '.join(map(repr, lacking))}")


def read_stored(spark: SparkSession, location: str, schema: T.StructType, **options: str) -> DataFrame | None:
    """Parquet files at ``location``, or None if there is no such folder.

    Any other failure to read is an error: taking it for an empty store would make
    a job repeat or drop what is stored there.
    """
    try:
        return spark.read.schema(schema).options(**options).parquet(location)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def register_external_table(
    spark: SparkSession,
    qualified: str,
    location: str,
    schema: T.StructType,
    partitioned_by: tuple[str, ...] = (),
) -> str:
    """Create an external Parquet table over ``location``; a name never changes its location."""
    namespace, _, table = qualified.rpartition(".")
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}")
    if spark.catalog.tableExists(qualified):
        props = _table_details(spark, qualified)
        if props.get("Type", "").upper() != "EXTERNAL":
            raise RuntimeError(f"{qualified} exists and is not an external table")
        if props.get("Location", "").rstrip("/").removeprefix("file:") == location.rstrip("/").removeprefix("file:"):
            return qualified
        raise RuntimeError(f"{qualified} already stands for {props.get('Location')}")
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(quote(p) for p in partitioned_by)})" if partitioned_by else ""
    target = ".".join(quote(p) for p in qualified.split("."))
    spark.sql(f"CREATE TABLE {target} ({columns}) USING parquet{parts} LOCATION '{location}'")
    return qualified


def holds_files(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` holds any visible file (a missing folder holds none)."""
    try:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return listing.select("path").limit(1).count() > 0


def table_location(spark: SparkSession, qualified: str) -> str:
    """The storage location of a catalog table."""
    details = _table_details(spark, qualified)
    if "Location" not in details:
        raise ValueError(f"{qualified} has no location")
    return details["Location"]


def _table_details(spark: SparkSession, qualified: str) -> dict[str, str]:
    """What the catalog says of a table besides its columns."""
    rows = [(r["col_name"], r["data_type"]) for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()]
    heading = max(i for i, (name, _) in enumerate(rows) if name.startswith("# Detailed"))
    return dict(rows[heading + 1 :])
