"""Report jobs over the mart, the raw loads, the load log and the landing batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchmart.jobs.common import read
from branchmart.jobs.mart import CONSOLIDATED_MART_SQL, consolidate_frame
from branchmart.operators import profile

RAW = "registry_raw"

_MART = f"({CONSOLIDATED_MART_SQL}) m"

# Unicode white space in RE2 syntax: ASCII controls, NEL and the separators.
_BLANK_RE2 = r"[\s\x{0B}\x{85}\p{Z}]*"

ROWS_AND_BLANK_KEYS_PER_OFFICE_SQL = f"""
SELECT d.office AS kantor_id,
       count(m.kantor_id) AS rows,
       coalesce(sum(CASE WHEN regexp_full_match(m.k, '{_BLANK_RE2}') THEN 1 ELSE 0 END), 0) AS blank_keys
FROM office_directory d LEFT JOIN {_MART} ON m.kantor_id = d.office
GROUP BY d.office
"""

LANDING_KEY_QUALITY_SQL = f"""
WITH per_office AS (
  SELECT office, count(*) AS rows,
         sum(CASE WHEN k IS NULL THEN 1 ELSE 0 END) AS null_keys,
         sum(CASE WHEN regexp_full_match(k, '{_BLANK_RE2}') THEN 1 ELSE 0 END) AS blank_keys,
         sum(CASE WHEN regexp_full_match(k, '0+') THEN 1 ELSE 0 END) AS zero_keys
  FROM registry_landing GROUP BY office
), distinct_rows AS (
  SELECT office, count(*) AS n FROM (SELECT DISTINCT * FROM registry_landing) GROUP BY office
)
SELECT p.office, p.rows, p.null_keys, p.blank_keys, p.zero_keys, p.rows - d.n AS copy_rows
FROM per_office p JOIN distinct_rows d ON p.office = d.office
"""

OFFICE_FRESHNESS_SQL = """
WITH newest AS (
  SELECT office, max(_airbyte_generation_id) AS last_gen FROM registry_raw GROUP BY office
), span AS (
  SELECT r.office, min(r._airbyte_extracted_at) AS first_extracted_at, max(r._airbyte_extracted_at) AS last_extracted_at
  FROM registry_raw r JOIN newest n ON r.office = n.office AND r._airbyte_generation_id = n.last_gen
  GROUP BY r.office
), logged AS (
  SELECT office, max(generation_id) AS logged_gen FROM load_log WHERE status = 'succeeded' GROUP BY office
)
SELECT d.office, n.last_gen, s.first_extracted_at, s.last_extracted_at, l.logged_gen,
       coalesce(n.last_gen = l.logged_gen, false) AS agrees
FROM office_directory d
LEFT JOIN newest n ON n.office = d.office
LEFT JOIN span s ON s.office = d.office
LEFT JOIN logged l ON l.office = d.office
"""

OFFICES_WITHOUT_MART_ROWS_SQL = f"""
WITH loaded AS (
  SELECT office, max(_airbyte_generation_id) AS last_gen FROM registry_raw GROUP BY office
), in_mart AS (SELECT kantor_id, count(*) AS n FROM {_MART} GROUP BY kantor_id)
SELECT d.office,
       CASE WHEN l.office IS NULL THEN 'no_rows'
            WHEN l.last_gen IS NULL THEN 'no_generation'
            ELSE 'no_valid_key' END AS reason
FROM office_directory d
LEFT JOIN loaded l ON l.office = d.office
LEFT JOIN in_mart i ON i.kantor_id = d.office
WHERE i.n IS NULL
"""

REPEATED_MART_ROWS_SQL = f"""
SELECT k, full_name, sex, date_of_birth, rt_rw, family_card, address, village, religion,
       marital_status, occupation, household_size, monthly_income, verified_at, phones, geo,
       kantor_id, count(*) AS copies
FROM {_MART}
GROUP BY ALL
HAVING count(*) >= 2
"""

REPEATED_KEYS_PER_OFFICE_SQL = f"""
SELECT kantor_id, k, count(*) AS rows FROM {_MART} GROUP BY kantor_id, k HAVING count(*) >= 2
"""

KEYS_IN_SEVERAL_OFFICES_SQL = f"""
SELECT k, list_sort(list(DISTINCT kantor_id)) AS offices, count(*) AS rows
FROM {_MART}
GROUP BY k
HAVING count(DISTINCT kantor_id) >= 2
"""

TOP_10_KEYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, k ASC) AS INTEGER) AS rank, k, rows
FROM (SELECT k, count(*) AS rows FROM {_MART} GROUP BY k)
ORDER BY rows DESC, k ASC
LIMIT 10
"""

LOAD_AUDIT_SQL = """
WITH per_load AS (
  SELECT office, _airbyte_generation_id AS generation, count(*) AS raw_rows
  FROM registry_raw WHERE _airbyte_generation_id IS NOT NULL GROUP BY office, _airbyte_generation_id
)
SELECT coalesce(l.office, p.office) AS office,
       coalesce(l.generation_id, p.generation) AS generation,
       l.attempt_id, l.status, coalesce(p.raw_rows, 0) AS raw_rows,
       CASE WHEN l.attempt_id IS NULL THEN 'unlogged'
            WHEN l.generation_id IS NULL THEN 'no_generation'
            WHEN l.status = 'succeeded' AND p.raw_rows IS NULL THEN 'succeeded_without_rows'
            WHEN l.status = 'failed' AND p.raw_rows IS NOT NULL THEN 'failed_with_rows'
            ELSE 'ok' END AS finding
FROM load_log l FULL OUTER JOIN per_load p
  ON l.office = p.office AND l.generation_id = p.generation
"""


def mart_rows_per_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows and blank keys for every directory office (0 when none)."""
    return profile.rows_per_office(consolidate_frame(spark, tables_dir), read(spark, tables_dir, "office_directory"))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per office in the mart (HyperLogLog++, 1% std. error)."""
    return profile.approx_distinct_keys(consolidate_frame(spark, tables_dir))


def landing_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per office of the next landing batch: null, blank, all-zero keys and copies."""
    return profile.landing_quality(read(spark, tables_dir, "registry_landing"))


def office_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest generation, its extraction range and the load log's newest success."""
    return profile.office_freshness(
        read(spark, tables_dir, RAW), read(spark, tables_dir, "load_log"), read(spark, tables_dir, "office_directory")
    )


def empty_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory offices without mart rows and the reason."""
    return profile.empty_offices(
        read(spark, tables_dir, RAW), consolidate_frame(spark, tables_dir), read(spark, tables_dir, "office_directory")
    )


def repeated_mart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows that occur more than once as exact copies, with the count."""
    return profile.repeated_rows(consolidate_frame(spark, tables_dir))


def repeated_keys_per_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys held by more than one mart row of the same office."""
    return profile.repeated_keys(consolidate_frame(spark, tables_dir))


def keys_in_several_offices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys found in the mart under two or more offices."""
    return profile.keys_in_several_offices(consolidate_frame(spark, tables_dir))


def top_keys_in_mart(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent keys of the mart, ranked."""
    return profile.top_keys(consolidate_frame(spark, tables_dir), n)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load log reconciled with the raw table's generations, with a finding per load."""
    return profile.load_audit(read(spark, tables_dir, RAW), read(spark, tables_dir, "load_log"))
