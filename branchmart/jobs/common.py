"""Shared pieces of the jobs: reading the registry tables and run-scoped names."""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.sources.catalog import SourceGroup


def tables(tables_dir: str) -> SourceGroup:
    """The registry tables kept under ``tables_dir``."""
    return SourceGroup(tables_dir)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A registry table read with its declared schema."""
    return tables(tables_dir).scan(spark, name)


def run_namespace(prefix: str) -> str:
    """A catalog namespace of its own for one run of a job that writes tables."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def office_codes(df: DataFrame, column: str = "office") -> list[str]:
    """Distinct office codes of a table, sorted; one row per office."""
    return sorted(r[0] for r in df.select(F.col(column)).where(F.col(column).isNotNull()).distinct().collect())


def folder_namespace(prefix: str, tables_dir: str) -> str:
    """The catalog namespace of one tables folder, so that folders never share names."""
    return f"{prefix}_{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"
