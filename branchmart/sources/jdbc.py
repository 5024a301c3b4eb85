"""Raw tables that live in a relational database, read at one fixed generation.

The newest generation and the rows are separate queries, and a load may arrive
between them. :func:`read_newest_load` therefore asks for the newest generation
first, together with the range of the split column there, and names that
generation in every query that follows. The rows are split into ranges, one query
and one task each, that together hold every row of the load exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from branchmart.functions.columns import GENERATION


def jdbc_settings(environ: Mapping[str, str], prefix: str) -> tuple[str, dict[str, str]]:
    """JDBC URL and connection properties taken from environment variables.

    Reads ``<prefix>HOST``, ``<prefix>PORT`` (default 5432), ``<prefix>DBNAME``,
    ``<prefix>USER`` and ``<prefix>PASSWORD``; the prefix is the caller's
    choice, so credentials stay out of code and job arguments. Returns the
    PostgreSQL URL and the properties for :func:`read_jdbc`.
    """
    missing = [f"{prefix}{n}" for n in ("HOST", "DBNAME", "USER", "PASSWORD") if not environ.get(f"{prefix}{n}")]
    if missing:
        raise KeyError(f"missing connection settings: {missing}")
    port = environ.get(f"{prefix}PORT") or "5432"
    url = f"jdbc:postgresql://{environ[prefix + 'HOST']}:{port}/{environ[prefix + 'DBNAME']}"
    properties = {
        "user": environ[f"{prefix}USER"],
        "password": environ[f"{prefix}PASSWORD"],
        "driver": "org.postgresql.Driver",
    }
    return url, properties


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a raw table that lives in a relational database.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel; filters and column
    pruning are pushed into each query. Credentials come from ``properties``
    (user, password, driver), never from code.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def sql_name(name: str) -> str:
    """A column or table name quoted for the database, so that its letter case counts."""
    return ".".join('"' + part.replace('"', '""') + '"' for part in name.split("."))


def newest_load_query(table: str, split: str, generation: str = GENERATION) -> str:
    """One row: the newest generation of ``table``, and the least and greatest ``split`` in it."""
    source, gen, column = sql_name(table), sql_name(generation), sql_name(split)
    return (
        f"SELECT {gen} AS generation, MIN({column}) AS low, MAX({column}) AS high FROM {source} "
        f"WHERE {gen} = (SELECT MAX({gen}) FROM {source}) GROUP BY {gen}"
    )


def load_ranges(number: int, low: int | None, high: int | None, parts: int, split: str, generation: str = GENERATION) -> list[str]:
    """Conditions that share out the rows of load ``number``, up to ``parts`` ranges of ``split``.

    The outer ranges are open, so rows that join the load late are read too. Rows
    without a ``split`` value belong to the first.
    """
    column, own = sql_name(split), f"{sql_name(generation)} = {int(number)}"
    if low is None or high is None:
        return [own]
    low, high = int(low), int(high)
    parts = max(1, min(parts, high - low + 1))
    cuts = [low + (high - low + 1) * i // parts for i in range(1, parts)]
    if not cuts:
        return [own]
    inner = [f"{own} AND {column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{own} AND ({column} < {cuts[0]} OR {column} IS NULL)", *inner, f"{own} AND {column} >= {cuts[-1]}"]


def read_newest_load(
    spark: SparkSession,
    url: str,
    table: str,
    split: str,
    parts: int = 16,
    generation: str = GENERATION,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """All rows of the newest generation of ``table``, read in parallel by ranges of the whole number ``split``.

    A table without a generation gives no rows.
    """
    newest = read_jdbc(spark, url, f"({newest_load_query(table, split, generation)}) newest", properties=properties).first()
    ranges = ["1 = 0"] if newest is None else load_ranges(*newest, parts, split, generation)
    return spark.read.jdbc(url, sql_name(table), predicates=ranges, properties=properties or {})
