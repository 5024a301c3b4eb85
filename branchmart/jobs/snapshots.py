"""Jobs over the raw loads: scans, generations and the rows around them.

Each job takes the session and the folder holding the registry tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over tables named like the registry tables; the tests compare the jobs
with them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.functions.columns import require_not_null as keep_present
from branchmart.functions.columns import star_except as drop_loader_columns
from branchmart.functions.columns import tag
from branchmart.jobs.common import folder_namespace, read
from branchmart.operators import snapshot as ops
from branchmart.operators.profile import generation_history as history
from branchmart.session import run_folder
from branchmart.sources.catalog import register_external_table

RAW = "registry_raw"

RAW_ROWS_SQL = "SELECT * FROM registry_raw"

NEWEST_GENERATION_PER_OFFICE_SQL = """
SELECT office, max(_airbyte_generation_id) AS last_gen
FROM registry_raw
GROUP BY office
"""

NEWEST_GENERATION_ROWS_SQL = """
SELECT r.*
FROM registry_raw r
JOIN (SELECT office, max(_airbyte_generation_id) AS g FROM registry_raw GROUP BY office) n
  ON r.office = n.office AND r._airbyte_generation_id = n.g
"""

ROWS_AT_GENERATION_C5_SQL = """
WITH gens AS (
  SELECT DISTINCT _airbyte_generation_id AS g FROM registry_raw
  WHERE office = 'C5' AND _airbyte_generation_id IS NOT NULL
), pick AS (
  SELECT coalesce((SELECT max(g) FROM gens WHERE g < (SELECT max(g) FROM gens)), (SELECT max(g) FROM gens)) AS g
)
SELECT r.* FROM registry_raw r, pick
WHERE r.office = 'C5' AND r._airbyte_generation_id = pick.g
"""

ROWS_WITH_KEY_SQL = "SELECT * FROM registry_raw WHERE k IS NOT NULL"

RAW_WITHOUT_LOADER_COLUMNS_SQL = """
SELECT office, k, full_name, sex, date_of_birth, rt_rw, family_card, address, village, religion,
       marital_status, occupation, household_size, monthly_income, verified_at, phones, geo
FROM registry_raw
"""

B3_ROWS_TAGGED_SQL = """
SELECT k, full_name, sex, date_of_birth, rt_rw, family_card, address, village, religion,
       marital_status, occupation, household_size, monthly_income, verified_at, phones, geo,
       'B3' AS kantor_id
FROM registry_raw WHERE office = 'B3'
"""

NEWEST_ROWS_WITHOUT_KEY_SQL = """
SELECT r.*
FROM registry_raw r
JOIN (SELECT office, max(_airbyte_generation_id) AS g FROM registry_raw GROUP BY office) n
  ON r.office = n.office AND r._airbyte_generation_id = n.g
WHERE r.k IS NULL
"""

LATE_REDELIVERIES_SQL = """
WITH newest AS (
  SELECT office, max(_airbyte_generation_id) AS g FROM registry_raw GROUP BY office
), started AS (
  SELECT r.office, n.g, min(r._airbyte_extracted_at) AS t
  FROM registry_raw r JOIN newest n ON r.office = n.office AND r._airbyte_generation_id = n.g
  GROUP BY r.office, n.g
)
SELECT r.office, r._airbyte_raw_id, r._airbyte_generation_id, r._airbyte_extracted_at
FROM registry_raw r JOIN started s ON r.office = s.office
WHERE r._airbyte_generation_id < s.g AND r._airbyte_extracted_at > s.t
"""

LOADS_PER_GENERATION_SQL = """
SELECT office, _airbyte_generation_id AS generation,
       count(*) AS rows, count(k) AS keyed_rows,
       min(_airbyte_extracted_at) AS first_extracted_at,
       max(_airbyte_extracted_at) AS last_extracted_at,
       _airbyte_generation_id = max(_airbyte_generation_id) OVER (PARTITION BY office) AS is_latest
FROM registry_raw
WHERE _airbyte_generation_id IS NOT NULL
GROUP BY office, _airbyte_generation_id
"""

KEYS_ADDED_REMOVED_KEPT_SQL = """
WITH gens AS (
  SELECT DISTINCT office, _airbyte_generation_id AS g FROM registry_raw
  WHERE _airbyte_generation_id IS NOT NULL
), ranked AS (
  SELECT office, g, row_number() OVER (PARTITION BY office ORDER BY g DESC) AS rk FROM gens
), keys AS (
  SELECT DISTINCT r.office, r.k, x.rk
  FROM registry_raw r JOIN ranked x ON r.office = x.office AND r._airbyte_generation_id = x.g
  WHERE x.rk <= 2 AND r.k IS NOT NULL
), flags AS (
  SELECT office, k, max(CASE WHEN rk = 1 THEN 1 ELSE 0 END) AS in_new,
         max(CASE WHEN rk = 2 THEN 1 ELSE 0 END) AS in_prev
  FROM keys GROUP BY office, k
), offices AS (SELECT DISTINCT office FROM gens)
SELECT o.office,
       coalesce(sum(CASE WHEN in_new = 1 AND in_prev = 0 THEN 1 ELSE 0 END), 0) AS added,
       coalesce(sum(CASE WHEN in_new = 0 AND in_prev = 1 THEN 1 ELSE 0 END), 0) AS removed,
       coalesce(sum(CASE WHEN in_new = 1 AND in_prev = 1 THEN 1 ELSE 0 END), 0) AS kept
FROM offices o LEFT JOIN flags f ON o.office = f.office
GROUP BY o.office
"""

NEWEST_LOAD_ACCOUNTING_SQL = """
WITH newest AS (
  SELECT office, max(_airbyte_generation_id) AS g FROM registry_raw GROUP BY office
)
SELECT n.office, n.g AS last_gen, count(r.office) AS newest_rows, count(r.k) AS kept_rows,
       count(r.office) - count(r.k) AS dropped_rows
FROM newest n
LEFT JOIN registry_raw r ON r.office = n.office AND r._airbyte_generation_id = n.g
WHERE n.g IS NOT NULL
GROUP BY n.office, n.g
"""

LANDING_CHANGES_SQL = """
WITH newest AS (
  SELECT office, max(_airbyte_generation_id) AS g FROM registry_raw GROUP BY office
), old_keys AS (
  SELECT DISTINCT r.office, r.k FROM registry_raw r JOIN newest n
    ON r.office = n.office AND r._airbyte_generation_id = n.g
  WHERE r.k IS NOT NULL
), new_keys AS (
  SELECT DISTINCT office, k FROM registry_landing WHERE k IS NOT NULL
), batch AS (SELECT DISTINCT office FROM registry_landing)
SELECT b.office,
  (SELECT count(*) FROM new_keys x WHERE x.office = b.office
     AND NOT EXISTS (SELECT 1 FROM old_keys y WHERE y.office = x.office AND y.k = x.k)) AS added,
  (SELECT count(*) FROM old_keys y WHERE y.office = b.office
     AND NOT EXISTS (SELECT 1 FROM new_keys x WHERE x.office = y.office AND x.k = y.k)) AS removed,
  (SELECT count(*) FROM new_keys x JOIN old_keys y ON x.office = y.office AND x.k = y.k
     WHERE x.office = b.office) AS kept
FROM batch b
"""


def source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row, all generations, read with the declared schema and column order."""
    return read(spark, tables_dir, RAW)


def max_generation(spark: SparkSession, tables_dir: str, office: str | None = None) -> DataFrame:
    """Each office's newest generation (NULL when all its generations are NULL).

    With ``office`` the result is exactly one row for that office, ``last_gen``
    NULL when it has no rows.
    """
    raw = read(spark, tables_dir, RAW)
    if office is None:
        return ops.max_generation(raw)
    one = ops.max_generation(raw.where(F.col("office") == office), by=())
    return one.select(F.lit(office).alias("office"), "last_gen")


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of each office's newest generation, before any key filter."""
    return ops.latest_snapshot(read(spark, tables_dir, RAW))


def rows_at_generation(
    spark: SparkSession, tables_dir: str, office: str = "C5", generation: int | None = None
) -> DataFrame:
    """One office's rows at one generation (default: the one before its newest)."""
    return ops.rows_at_generation(read(spark, tables_dir, RAW), office, generation)


def require_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose key ``k`` is present; blanks and placeholders stay."""
    return keep_present(read(spark, tables_dir, RAW), "k")


def star_except(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows without the loader columns and the sheet row number."""
    return drop_loader_columns(read(spark, tables_dir, RAW))


def tag_branch(spark: SparkSession, tables_dir: str, office: str = "B3") -> DataFrame:
    """One office's rows (all generations) without loader columns, tagged with its code."""
    raw = read(spark, tables_dir, RAW)
    rows = raw.where(F.col("office") == office).drop("office")
    return tag(drop_loader_columns(rows), office.upper())


def dropped_null_key_rows(spark: SparkSession, tables_dir: str, review_location: str | None = None) -> DataFrame:
    """Newest-generation rows with a NULL key: what the mart drops, kept for review.

    Every run writes a review table of its own beside the mart's views, named in
    the catalog (by default in a new folder under the session's checkpoint
    root), and reads it back. A given ``review_location`` must not exist yet.
    """
    rows = ops.newest_rows_with_null_key(read(spark, tables_dir, RAW))
    location = review_location or f"{run_folder(spark, 'review')}/dropped_null_key_rows"
    rows.write.mode("errorifexists").parquet(location)
    name = f"{folder_namespace('analytics', tables_dir)}.dropped_null_key_rows_{uuid.uuid4().hex[:10]}"
    return spark.table(register_external_table(spark, name, location, rows.schema))


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older-generation rows extracted after the office's newest load began."""
    return ops.late_rows(read(spark, tables_dir, RAW))


def generation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per office and generation: counts, extraction range and the current flag."""
    return history(read(spark, tables_dir, RAW))


def generation_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per office: keys added, removed and kept by the newest generation."""
    return ops.generation_changes(read(spark, tables_dir, RAW))


def newest_load_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per office: the newest load's rows, those the mart keeps and those it drops."""
    return ops.newest_load_accounting(read(spark, tables_dir, RAW))


def landing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per office of the next landing batch: keys it would add, remove and keep."""
    return ops.landing_changes(read(spark, tables_dir, RAW), read(spark, tables_dir, "registry_landing"))
