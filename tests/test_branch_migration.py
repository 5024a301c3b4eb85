"""Moving the offices' own tables into one: nothing is lost, and what moves reads as before."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

from branchmart.jobs import residents
from branchmart.jobs.common import read
from branchmart.operators.branch_migration import aligned_rows, held_rows, movable_rows
from branchmart.operators.stage import consolidate
from row_bags import bag

LISTING = [
    ("_airbyte_raw_id", "varchar"), ("_airbyte_extracted_at", "timestamp with time zone"), ("_airbyte_generation_id", "bigint"), ("No_", "integer"),
    ("K", "text"), ("monthly_income", "numeric(14,2)"), ("phones", "text[]"), ("geo", "jsonb"), ("notes", "smallint"),
]
GOOD = ["r", "2025-03-31 04:03:08.783979+07", "2", "3", None, "1570000.00", '["1", "2"]', '{"lat": 1.5, "lon": null}', "7"]


def test_rows_move_whole_or_wait_with_a_reason(spark):
    change = lambda place, cell: GOOD[:place] + [cell] + GOOD[place + 1 :]
    # Made-up rows: each of them has one cell that is no value of its column's type.
    bad = {3: "99999999999", 5: "1.234", 6: "[1", 7: "[5]", 8: "70000", 1: "2025-13-31 04:03:08+00", 2: "1e3"}
    rows = [("A1", GOOD), ("A1", GOOD), ("A1", [None] * 9), ("A1", GOOD[:8]), ("A1", None), ("C1", ["x"]), ("D1", ["x"])]
    rows += [("A1", change(place, cell)) for place, cell in bad.items()]
    columns = [("A1", i + 1, n, t, True) for i, (n, t) in enumerate(LISTING)] + [("C1", 1, "k", "text", True)]
    listing = spark.createDataFrame(columns, "office string, ordinal int, column_name string, data_type string, is_nullable boolean")
    aligned = aligned_rows(spark.createDataFrame(rows, "office string, cells array<string>"), listing)
    moved = movable_rows(aligned).select(
        "office", "_airbyte_raw_id", "_airbyte_extracted_at", "_airbyte_generation_id", "no_", "k", "monthly_income", "phones", "geo.lat", "sex"
    ).collect()
    good = ("A1", "r", dt.datetime(2025, 3, 30, 21, 3, 8, 783979), 2, 3, None, Decimal("1570000.00"), ("1", "2"), 1.5, None)
    assert bag(moved) == bag([good, good, ("A1", *[None] * 9)])
    held = [(r["office"], r["cells"], r["reason"]) for r in held_rows(aligned).collect()]
    assert len(held) == len(rows) - 3
    reasons = {r for _, _, r in held}
    assert {"no column listing", "no column named exactly 'K'", "8 cells for 9 listed columns", "0 cells for 9 listed columns",
            "column 'notes' holds no smallint", "a cell does not fit column geo"} <= reasons


def test_the_shared_table_gives_the_mart_of_the_own_tables(spark, data_root):
    tables_dir, space = f"{data_root}/sf0.01", f"t_{uuid.uuid4().hex[:8]}"
    shared = residents.migrate_branch_tables(spark, tables_dir, space)
    held = spark.table(f"{space}.held_rows")
    assert shared.count() + held.count() == read(spark, tables_dir, "branch_rows").count()
    assert bag(consolidate(shared).collect()) == bag(residents.stage_listed_branches(spark, tables_dir).collect())
