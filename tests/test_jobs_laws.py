"""Jobs without a SQL statement, checked on the registry tables against their laws."""

from __future__ import annotations

import collections
import json
import os
import uuid

import duckdb
import pytest

from branchmart.jobs import mart, reports, schema, snapshots
from branchmart.jobs.common import read
from branchmart.sources.landing import create_raw_table
from branchmart.sources.schemas import REGISTRY_LANDING, REGISTRY_RAW
from row_bags import bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables in {path}")
    return path


def duck_rows(sql):
    return duckdb.sql(sql).fetchall()


def test_approx_distinct_keys_within_five_percent(spark, tables_dir):
    exact = dict(
        duck_rows(
            f"""
            WITH raw AS (SELECT * FROM read_parquet('{tables_dir}/registry_raw.parquet')),
            newest AS (SELECT office, max(_airbyte_generation_id) AS g FROM raw GROUP BY office)
            SELECT r.office, count(DISTINCT r.k) FROM raw r JOIN newest n
              ON r.office = n.office AND r._airbyte_generation_id = n.g
            WHERE r.k IS NOT NULL GROUP BY r.office
            """
        )
    )
    got = {r["kantor_id"]: r["distinct_keys"] for r in reports.approx_distinct_keys(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for office, n in exact.items():
        assert abs(got[office] - n) <= 0.05 * n, office


def test_landing_appends_one_new_generation_per_office(spark, tables_dir, scratch):
    raw_file = f"{tables_dir}/registry_raw.parquet"
    before = dict(duck_rows(f"SELECT office, max(_airbyte_generation_id) FROM read_parquet('{raw_file}') GROUP BY office"))
    latest_at = duck_rows(f"SELECT max(_airbyte_extracted_at) FROM read_parquet('{raw_file}')")[0][0]
    old_ids = {r[0] for r in duck_rows(f"SELECT _airbyte_raw_id FROM read_parquet('{raw_file}')")}
    name = f"t_{uuid.uuid4().hex[:8]}.raw"
    table = create_raw_table(spark, name, f"{scratch}/raw", initial=read(spark, tables_dir, "registry_raw"))
    landed_frame = mart.land_generation(spark, tables_dir, table)
    assert landed_frame.columns == [f.name for f in REGISTRY_RAW.fields]
    landed = landed_frame.collect()

    payload = [f.name for f in REGISTRY_LANDING.fields]
    want = bag(duck_rows(f"SELECT {', '.join(payload)} FROM read_parquet('{tables_dir}/registry_landing.parquet')"))
    assert bag(tuple(r[c] for c in payload) for r in landed) == want

    gens = collections.defaultdict(set)
    for r in landed:
        gens[r["office"]].add(r["_airbyte_generation_id"])
    for office, values in gens.items():
        assert len(values) == 1, office
        last = before.get(office)
        assert last is None or values.pop() > last, office
    ids = [r["_airbyte_raw_id"] for r in landed]
    assert None not in ids and len(set(ids)) == len(ids) and not (set(ids) & old_ids)
    assert all(r["_airbyte_extracted_at"] > latest_at.replace(tzinfo=None) for r in landed)
    assert all(isinstance(json.loads(r["_airbyte_meta"]), dict) for r in landed)

    # The same extracts again add nothing; next month's, with one row less, land in full.
    total = spark.table(table).count()
    assert mart.land_generation(spark, tables_dir, table).count() == len(landed)
    assert spark.table(table).count() == total
    next_month = f"{scratch}/next"
    read(spark, tables_dir, "registry_landing").where("NOT (office = 'A1' AND no_ = 1)").write.parquet(f"{next_month}/registry_landing.parquet")
    later = mart.land_generation(spark, next_month, table).where("office = 'A1'")
    assert 0 < later.count() < sum(r["office"] == "A1" for r in landed)
    assert later.first()["_airbyte_generation_id"] > max(r["_airbyte_generation_id"] for r in landed if r["office"] == "A1")


def test_listing_statuses_on_the_registry(spark, data_root):
    got = {r["office"]: r["status"] for r in schema.validate_branch_schemas(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert {o: s for o, s in got.items() if s != "ok"} == {
        "B1": "error",
        "B2": "error",
        "C1": "warning",
        "C2": "warning",
        "C3": "error",
        "C7": "error",
    }


def test_max_generation_for_one_office_is_one_row(spark, tables_dir):
    raw_file = f"{tables_dir}/registry_raw.parquet"
    want = duck_rows(f"SELECT max(_airbyte_generation_id) FROM read_parquet('{raw_file}') WHERE office = 'C5'")[0][0]
    assert [tuple(r) for r in snapshots.max_generation(spark, tables_dir, "C5").collect()] == [("C5", want)]
    assert [tuple(r) for r in snapshots.max_generation(spark, tables_dir, "Z9").collect()] == [("Z9", None)]
