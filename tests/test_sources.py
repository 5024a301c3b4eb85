"""Sources: declared tables resolved to locations, and database settings from the environment."""

from __future__ import annotations

import os

import duckdb
import pytest

from branchmart.sources.catalog import MissingColumnsError, SourceGroup
from branchmart.sources.jdbc import jdbc_settings, load_ranges, newest_load_query
from branchmart.sources.schemas import REGISTRY_RAW


def test_declared_table_is_read_with_its_declared_schema(spark, data_root):
    group = SourceGroup(os.path.join(data_root, "sf0.001"))
    assert group.location("registry_raw").endswith("/registry_raw.parquet")
    assert group.scan(spark, "registry_raw").schema == REGISTRY_RAW
    with pytest.raises(KeyError):
        group.location("not_declared")


def test_database_settings_come_from_the_environment():
    # Made-up connection settings for the test.
    env = {"REG_HOST": "db.example", "REG_DBNAME": "registry", "REG_USER": "loader", "REG_PASSWORD": "not-a-secret"}
    url, props = jdbc_settings(env, "REG_")
    assert url == "jdbc:postgresql://db.example:5432/registry"
    assert props == {"user": "loader", "password": "not-a-secret", "driver": "org.postgresql.Driver"}
    with pytest.raises(KeyError, match="REG_PASSWORD"):
        jdbc_settings({k: v for k, v in env.items() if k != "REG_PASSWORD"}, "REG_")


def test_a_missing_declared_column_is_named(spark, scratch):
    raw = spark.createDataFrame([], REGISTRY_RAW)
    raw.withColumnRenamed("k", "nik").withColumnRenamed("village", "town").write.parquet(f"{scratch}/registry_raw.parquet")
    group = SourceGroup(scratch)
    with pytest.raises(MissingColumnsError, match="'k', 'village'"):
        group.scan(spark, "registry_raw")
    # Newer files have the columns: older rows are null there.
    raw.withColumnRenamed("k", "K").write.mode("append").parquet(f"{scratch}/registry_raw.parquet")
    assert group.scan(spark, "registry_raw").columns == REGISTRY_RAW.names


ROWS = [(1, 7, "a"), (3, None, "b"), *((3, n, f"r{n}") for n in (4, 5, 5, 9, 40)), (None, 5, "c")]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:2], [], [(None, 1, "a")]])
@pytest.mark.parametrize("parts", [1, 3, 100])
def test_ranges_share_out_exactly_the_newest_load(rows, parts):
    table = duckdb.connect()
    table.execute('CREATE TABLE "Raw" ("_airbyte_generation_id" BIGINT, "No_" BIGINT, v TEXT)')
    if rows:
        table.executemany('INSERT INTO "Raw" VALUES (?, ?, ?)', rows)
    newest = table.execute(newest_load_query("Raw", "No_")).fetchall()
    generations = [g for g, *_ in rows if g is not None]
    if not generations:
        assert newest == []
        return
    assert len(newest) == 1 and newest[0][0] == max(generations)
    ranges = load_ranges(*newest[0], parts, "No_")
    assert len(ranges) <= parts
    read = [v for where in ranges for (v,) in table.execute(f'SELECT v FROM "Raw" WHERE {where}').fetchall()]
    assert sorted(read) == sorted(v for g, _, v in rows if g == max(generations))


def test_queries_sent_to_the_database():
    assert newest_load_query("public.raw_a1", "No_", "gen") == (
        'SELECT "gen" AS generation, MIN("No_") AS low, MAX("No_") AS high FROM "public"."raw_a1" '
        'WHERE "gen" = (SELECT MAX("gen") FROM "public"."raw_a1") GROUP BY "gen"'
    )
    assert load_ranges(12, 1, 100, 3, "No_", "gen") == [
        '"gen" = 12 AND ("No_" < 34 OR "No_" IS NULL)', '"gen" = 12 AND "No_" >= 34 AND "No_" < 67', '"gen" = 12 AND "No_" >= 67'
    ]
