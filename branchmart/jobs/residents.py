"""Jobs about residents: population figures, map layers, households, history, listed rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchmart.jobs.common import read, run_namespace
from branchmart.jobs.mart import CONSOLIDATED_MART_SQL, RAW, consolidate_frame
from branchmart.operators import branch_migration, identity, listed_rows, movements
from branchmart.operators import residents as ops
from branchmart.session import run_folder
from branchmart.sources.landing import create_raw_table, read_raw

log = logging.getLogger(__name__)

POPULATION_PROFILE_SQL = rf"""
WITH mart AS ({CONSOLIDATED_MART_SQL}), dated AS (
  SELECT *, CASE
    WHEN regexp_matches(date_of_birth, '^([0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}})\z') THEN try_strptime(date_of_birth, '%d-%m-%Y')
    WHEN regexp_matches(date_of_birth, '^([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})\z') THEN try_strptime(date_of_birth, '%d/%m/%Y')
    WHEN regexp_matches(date_of_birth, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})\z') THEN try_strptime(date_of_birth, '%Y-%m-%d')
    WHEN regexp_matches(date_of_birth, '^([0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}})\z') THEN try_strptime(date_of_birth, '%d %b %Y')
  END AS born
  FROM mart
), aged AS (
  SELECT *, CASE WHEN born <= DATE '2026-12-31' THEN date_sub('year', born::DATE, DATE '2026-12-31') END AS age FROM dated
)
SELECT kantor_id, village,
       CASE WHEN upper(sex) IN ('L', 'M') THEN 'L' WHEN upper(sex) IN ('P', 'F') THEN 'P' ELSE 'unknown' END AS sex,
       CASE WHEN age < 15 THEN '0-14' WHEN age < 65 THEN '15-64' WHEN age >= 65 THEN '65+' ELSE 'unknown' END AS age_band,
       count(*) AS residents, CAST(sum(monthly_income) AS DOUBLE) / count(monthly_income) AS average_income
FROM aged GROUP BY 1, 2, 3, 4
"""

RESIDENT_MAP_TILES_SQL = f"""
WITH located AS (
  SELECT geo.lat AS lat, geo.lon AS lon, family_card FROM ({CONSOLIDATED_MART_SQL}) m
  WHERE geo.lat BETWEEN -85 AND 85 AND geo.lon IS NOT NULL
)
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor((lon + 180) / 360 * 2 ** zoom) AS INTEGER) AS x,
       CAST(floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 2 ** zoom) AS INTEGER) AS y,
       count(*) AS residents, count(DISTINCT family_card) AS households
FROM located, range(5, 15) zooms(zoom)
GROUP BY 1, 2, 3
"""

_PAYLOAD = (
    "k, full_name, sex, date_of_birth, rt_rw, family_card, address, village, religion, "
    "marital_status, occupation, household_size, monthly_income, verified_at, phones, geo"
)

RESIDENT_HISTORY_SQL = f"""
WITH loads AS (
  SELECT office, _airbyte_generation_id AS g, row_number() OVER (PARTITION BY office ORDER BY _airbyte_generation_id) AS n,
         max(_airbyte_generation_id) OVER (PARTITION BY office) AS newest
  FROM (SELECT DISTINCT office, _airbyte_generation_id FROM registry_raw WHERE _airbyte_generation_id IS NOT NULL)
), held AS (
  SELECT DISTINCT {_PAYLOAD}, r.office AS kantor_id, l.g, l.n, l.newest
  FROM registry_raw r JOIN loads l ON r.office = l.office AND r._airbyte_generation_id = l.g
  WHERE k IS NOT NULL
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY {_PAYLOAD}, kantor_id ORDER BY n) AS run FROM held
)
SELECT {_PAYLOAD}, kantor_id, min(g) AS first_generation, max(g) AS last_generation, max(g) = max(newest) AS is_current
FROM runs GROUP BY {_PAYLOAD}, kantor_id, run
"""


_NUMBER = r"""nullif(nullif(regexp_extract(translate(k, '０１２３４５６７８９', '0123456789'), '^[\s\p{Z}]*([0-9]{16})[\s\p{Z}]*\z', 1), ''), '0000000000000000')"""

POPULATION_MOVEMENTS_SQL = f"""
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(_airbyte_extracted_at)), date_trunc('month', max(_airbyte_extracted_at)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM registry_raw
), seen AS (
  SELECT month, office, {_NUMBER} AS number FROM months JOIN registry_raw ON _airbyte_extracted_at < month + INTERVAL 1 MONTH
  WHERE _airbyte_generation_id IS NOT NULL
  QUALIFY _airbyte_generation_id = max(_airbyte_generation_id) OVER (PARTITION BY month, office)
), held AS (
  SELECT DISTINCT month, office, number FROM seen WHERE number IS NOT NULL
), departed AS (
  SELECT month, office, number FROM (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, office, number FROM held) before
  WHERE month IN (SELECT month FROM months) EXCEPT SELECT month, office, number FROM held
), arrived AS (
  SELECT month, office, number FROM held EXCEPT SELECT CAST(month + INTERVAL 1 MONTH AS DATE), office, number FROM held
), moved AS (
  SELECT DISTINCT a.month, a.office, a.number FROM arrived a JOIN departed d ON a.month = d.month AND a.number = d.number AND a.office <> d.office
), events AS (
  SELECT month, office, 1 AS r, 0 AS a, 0 AS d, 0 AS m FROM held UNION ALL SELECT month, office, 0, 1, 0, 0 FROM arrived
  UNION ALL SELECT month, office, 0, 0, 1, 0 FROM departed UNION ALL SELECT month, office, 0, 0, 0, 1 FROM moved
  UNION ALL SELECT month, office, 0, 0, 0, 0 FROM months, (SELECT DISTINCT office FROM registry_raw) offices
)
SELECT month, office, CAST(sum(r) AS BIGINT) AS residents, CAST(sum(a) AS BIGINT) AS arrived, CAST(sum(d) AS BIGINT) AS departed, CAST(sum(m) AS BIGINT) AS moved_in
FROM events GROUP BY month, office
"""

RECOVERED_IDENTITY_NUMBERS_SQL = rf"""
WITH dated AS (
  SELECT *, {_NUMBER} AS number, regexp_replace(strip_accents(lower(full_name)), '[\s\p{{Z}}]', '', 'g') AS name, CAST(CASE
    WHEN regexp_matches(date_of_birth, '^([0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}})\z') THEN try_strptime(date_of_birth, '%d-%m-%Y')
    WHEN regexp_matches(date_of_birth, '^([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})\z') THEN try_strptime(date_of_birth, '%d/%m/%Y')
    WHEN regexp_matches(date_of_birth, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})\z') THEN try_strptime(date_of_birth, '%Y-%m-%d')
    WHEN regexp_matches(date_of_birth, '^([0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}})\z') THEN try_strptime(date_of_birth, '%d %b %Y')
  END AS DATE) AS born
  FROM registry_raw
), witnesses AS (
  SELECT name, born, family_card, count(DISTINCT number) AS found, min(number) AS number FROM dated
  WHERE number IS NOT NULL AND name <> '' AND born <= DATE '2026-12-31' AND trim(family_card) <> '' GROUP BY ALL
), lost AS (
  SELECT DISTINCT _airbyte_raw_id, office, k, name, born, family_card, number, _airbyte_generation_id AS g,
         max(_airbyte_generation_id) OVER (PARTITION BY office) AS newest FROM dated
)
SELECT _airbyte_raw_id, office, k, CASE WHEN found = 1 THEN w.number END AS identity_number, coalesce(found, 0) AS numbers_found
FROM lost l LEFT JOIN witnesses w ON l.name = w.name AND l.born = w.born AND l.family_card = w.family_card
WHERE g = newest AND l.number IS NULL
"""


def population_profile(spark: SparkSession, tables_dir: str, day: str = "2026-12-31") -> DataFrame:
    """Residents and average income by office, village, sex and age band on ``day``."""
    return ops.population_profile(consolidate_frame(spark, tables_dir), day)


def resident_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residents and households per web map tile, from country to village zoom."""
    return ops.map_tiles(consolidate_frame(spark, tables_dir))


def linked_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family cards that belong together because a resident is registered on several."""
    return ops.linked_households(consolidate_frame(spark, tables_dir))


def resident_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every resident row, with the loads between which it was valid."""
    return ops.resident_history(read(spark, tables_dir, RAW))


def stage_listed_branches(spark: SparkSession, tables_dir: str, office: str = "") -> DataFrame:
    """Current valid rows of each office's own raw table, aligned by its column listing.

    Offices whose listing lacks the key or clashes in a type give no rows and
    are logged with the reason, as are rows whose number of cells differs from the
    listing.
    """
    rows, columns = read(spark, tables_dir, "branch_rows"), read(spark, tables_dir, "branch_columns")
    if office:
        rows, columns = (df.where(F.col("office") == office) for df in (rows, columns))
    for refused in listed_rows.refused_offices(columns).orderBy("office").collect():
        log.warning("office %s is refused: %s", refused["office"], refused["reason"])
    for misfit in listed_rows.misfit_rows(rows, columns).groupBy("office").count().orderBy("office").collect():
        log.warning("office %s: %s rows do not fit its column listing and are left out", misfit["office"], misfit["count"])
    return listed_rows.stage_listed_rows(rows, columns)


def population_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trend per office: residents, arrivals, departures and moves from other offices."""
    return movements.population_movements(read(spark, tables_dir, RAW))


def recover_identity_numbers(spark: SparkSession, tables_dir: str, day: str = "2026-12-31") -> DataFrame:
    """Identity numbers that current rows lack, restored from the same person's other rows."""
    return identity.recover_identity_numbers(read(spark, tables_dir, RAW), day)


def migrate_branch_tables(spark: SparkSession, tables_dir: str, namespace: str | None = None) -> DataFrame:
    """Move all loads of the offices' own raw tables into one shared raw table; return it.

    ``namespace`` gets the tables ``registry_raw`` and ``held_rows``. The second keeps
    the rows that could not move, with office, cells and reason.
    """
    space, folder = namespace or run_namespace("migration"), run_folder(spark, "migration")
    aligned = branch_migration.aligned_rows(read(spark, tables_dir, "branch_rows"), read(spark, tables_dir, "branch_columns"))
    shared = create_raw_table(
        spark, f"{space}.registry_raw", f"{folder}/registry_raw", branch_migration.SHARED_RAW, branch_migration.movable_rows(aligned)
    )
    branch_migration.held_rows(aligned).write.option("path", f"{folder}/held_rows").saveAsTable(f"{space}.held_rows")
    return read_raw(spark, shared, branch_migration.SHARED_RAW)
