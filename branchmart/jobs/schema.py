"""Jobs over the offices' catalog listings (``branch_columns``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchmart.jobs.common import read
from branchmart.plans import branch_schema

COLUMNS = "branch_columns"

_STAGED = """
WITH kept AS (
  SELECT office, ordinal, column_name, data_type FROM branch_columns
  WHERE lower(column_name) NOT IN ('no_', '_airbyte_raw_id', '_airbyte_extracted_at',
                                   '_airbyte_meta', '_airbyte_generation_id')
), numbered AS (
  SELECT office, CAST(row_number() OVER (PARTITION BY office ORDER BY ordinal) AS INTEGER) AS position,
         column_name, data_type
  FROM kept
), offices AS (SELECT DISTINCT office FROM branch_columns)
SELECT office, position, column_name, data_type FROM numbered
UNION ALL
SELECT o.office, CAST(coalesce(max(n.position), 0) + 1 AS INTEGER), 'kantor_id', 'text'
FROM offices o LEFT JOIN numbered n ON n.office = o.office
GROUP BY o.office
"""

STAGED_COLUMNS_SQL = _STAGED

KEY_COLUMN_MATCHES_SQL = """
SELECT office,
       sum(CASE WHEN column_name = 'K' THEN 1 ELSE 0 END) = 1 AS key_found,
       coalesce(list_sort(list(column_name) FILTER (
         WHERE column_name <> 'K'
           AND lower(regexp_replace(column_name, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) = 'k')),
         []::VARCHAR[]) AS near_names
FROM branch_columns
GROUP BY office
"""


def staged_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each office's staging output columns by position, then ``kantor_id``."""
    return branch_schema.staged_columns(read(spark, tables_dir, COLUMNS))


def validate_branch_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per office: can its raw table join the positional union (ok / warning / error)."""
    return branch_schema.validate_branch_schemas(read(spark, tables_dir, COLUMNS))


def mart_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart's columns and types over the offices that pass validation."""
    return branch_schema.mart_schema(read(spark, tables_dir, COLUMNS))


def resolve_key_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each office has the key column ``K`` exactly, and near misses."""
    return branch_schema.resolve_key_column(read(spark, tables_dir, COLUMNS))
