"""Movements and recovered numbers against plain Python on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from branchmart.operators.identity import recover_identity_numbers
from branchmart.operators.movements import population_movements
from row_bags import bag


def test_residents_who_move_between_offices_are_counted(spark):
    rng = random.Random(5)
    at = lambda month: dt.datetime(2024 + month // 12, month % 12 + 1, rng.randrange(1, 29))
    # Loads come in any order of months, as late deliveries do; some months have none.
    rows = [
        (rng.choice("ABC"), at(rng.choice([10, 11, 12, 14, 15])), rng.choice([None, 1, 2, 9, 10, 11]), rng.choice([None, "", "0" * 16, *[f"{i:016d}" for i in range(1, 7)]]))
        for _ in range(90)
    ]
    month_of = lambda day: day.year * 12 + day.month - 1
    before, want = {}, []
    for month in range(min(month_of(r[1]) for r in rows), max(month_of(r[1]) for r in rows) + 1):
        seen = [r for r in rows if month_of(r[1]) <= month and r[2] is not None]
        newest = {o: max((r[2] for r in seen if r[0] == o), default=None) for o in "ABC"}
        now = {o: {r[3] for r in seen if r[0] == o and r[2] == newest[o] and r[3] and r[3] != "0" * 16} for o in "ABC"}
        gone = {o: before.get(o, set()) - now[o] for o in "ABC"}
        for o in "ABC":
            came = now[o] - before.get(o, set())
            moved = {k for k in came if any(k in gone[other] for other in "ABC" if other != o)}
            want.append((dt.date(month // 12, month % 12 + 1, 1), o, len(now[o]), len(came), len(gone[o]), len(moved)))
        before = now
    assert sum(w[5] for w in want) > 0
    raw = spark.createDataFrame(rows, "office string, _airbyte_extracted_at timestamp_ntz, _airbyte_generation_id bigint, k string")
    assert bag(population_movements(raw).collect()) == bag(want)
    assert population_movements(raw.where("FALSE")).collect() == []


def test_numbers_come_back_only_when_all_witnesses_agree(spark):
    one, two = "1" * 16, "2" * 16
    rows = [
        ("A", "w1", 1, one, "José  Lima", "1-2-1990", "c1"), ("B", "w2", None, f" {one} ", "josélima", "1990-02-01", "c1"),
        ("A", "w3", 1, one, "Ana", "1-2-1990", "c2"), ("B", "w4", 1, two, "Ana", "1-2-1990", "c2"),
        ("A", "w5", 1, two, "Eva", "1-2-2090", "c3"), ("A", "w6", 1, two, "Ida", "1-2-1990", " "),
        ("A", "r1", 2, None, "JOSE LIMA", "01/02/1990", "c1"), ("A", "r2", 2, "", "Ana", "1-2-1990", "c2"),
        ("A", "r3", 2, "x", "Eva", "1-2-2090", "c3"), ("A", "r4", 2, None, "Ida", "1-2-1990", " "), ("A", "r5", 2, None, None, None, None),
    ]
    raw = spark.createDataFrame(
        rows + rows[6:8], "office string, _airbyte_raw_id string, _airbyte_generation_id bigint, k string, full_name string, date_of_birth string, family_card string"
    )
    found = recover_identity_numbers(raw, "2026-12-31").collect()
    got = {r["_airbyte_raw_id"]: (r["identity_number"], r["numbers_found"]) for r in found}
    assert len(found) == 5 and got == {"r1": (one, 1), "r2": (None, 2), "r3": (None, 0), "r4": (None, 0), "r5": (None, 0)}
