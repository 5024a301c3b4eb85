"""Households, listed rows, dropped rows and past marts against plain Python on small odd rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from branchmart.operators.listed_rows import misfit_rows, refused_offices, stage_listed_rows
from branchmart.operators.residents import birth_date, linked_households, resident_history
from branchmart.operators.snapshot import newest_rows_with_null_key
from branchmart.operators.stage import consolidate_as_of
from row_bags import bag


def test_birth_dates_are_read_only_in_the_known_forms(spark):
    cases = {
        "09-07-1981": dt.date(1981, 7, 9), "9/7/1981": dt.date(1981, 7, 9), "1981-07-09": dt.date(1981, 7, 9), "9 Jul 1981": dt.date(1981, 7, 9),
        "29-02-2023": None, "00-00-0000": None, "9-7/1981": None, "9 Foo 1981": None, "1981-07-09\n": None, " 1981-07-09": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", birth_date(F.col("t")).alias("d")).collect()
    assert {r["t"]: r["d"] for r in rows} == cases


def test_households_chain_over_residents_with_valid_numbers(spark):
    rng = random.Random(4)
    number = lambda i: f"{i + 1:016d}"
    rows = [(f"card{rng.randrange(60):02d}", number(rng.randrange(80))) for _ in range(90)]
    rows += [("z1", " " + number(500)), ("z2", number(500).translate(str.maketrans("0123456789", "０１２３４５６７８９")) + " ")]
    rows += [("y1", "0" * 16), ("y2", "0" * 16), ("x1", None), (None, number(1)), (None, number(2)), ("x2", "12"), ("x3", "12"), rows[0]]
    valid = [(c, k.strip().translate(str.maketrans("０１２３４５６７８９", "0123456789"))) for c, k in rows if c and k]
    valid = {(c, k) for c, k in valid if len(k) == 16 and k != "0" * 16}
    group = {c: c for c, _ in rows if c}
    for c, k in valid:
        for d, other in valid:
            if k == other and group[c] != group[d]:
                low, high = sorted((group[c], group[d]))
                group = {x: low if g == high else g for x, g in group.items()}
    want = {
        (c, g, sum(x == g for x in group.values()), len({k for d, k in valid if group[d] == g})) for c, g in group.items()
    }
    got = linked_households(spark.createDataFrame(rows, "family_card string, k string")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_listed_rows_are_aligned_by_name(spark):
    generation = ("_airbyte_generation_id", "bigint")
    listings = {
        "A1": [generation, ("K", "text"), ("sex", "text"), ("phones", "text[]"), ("geo", "jsonb"), ("verified_at", "timestamp without time zone")],
        "B1": [("notes", "text"), ("Date of Birth ", "text"), ("K", "text"), ("household_size", "bigint"), generation],
        "C1": [generation, ("k", "text")],
        "C3": [generation, ("K", "bigint")],
        "C4": [generation, ("K", "text")],
    }
    columns = [(o, i + 1, n, t, True) for o, listed in listings.items() for i, (n, t) in enumerate(listed)]
    cells = [
        ("A1", ["9", "old", "L", None, None, None]),
        ("A1", ["10", "a", "P", '["1", "2"]', '{"lat": 1.5, "lon": null}', "2024-07-11 00:46:11.5"]),
        ("A1", ["10", None, "P", None, None, None]), ("A1", ["10", "too short"]),
        ("B1", ["x", "1-1-1990", "b", "5000000000", "1"]), ("B1", ["x", "1-1-1990", "b", "5000000000", "1"]),
        ("C1", ["1", "c"]), ("C3", ["1", "7"]), ("D1", ["1"]),
        # The newest load doesn't fit the listing; the older one must not take its place.
        ("C4", ["9", "old"]), ("C4", ["10", "new", "one too many"]),
    ]
    listing = spark.createDataFrame(columns, "office string, ordinal int, column_name string, data_type string, is_nullable boolean")
    rows = spark.createDataFrame(cells, "office string, cells array<string>")
    staged = stage_listed_rows(rows, listing)
    got = staged.select("kantor_id", "k", "sex", "date_of_birth", "household_size", "phones", "geo", "verified_at").collect()
    a1 = ("A1", "a", "P", None, None, ("1", "2"), (1.5, None), dt.datetime(2024, 7, 11, 0, 46, 11, 500000))
    b1 = ("B1", "b", None, "1-1-1990", 5_000_000_000, None, None, None)
    assert bag(got) == bag([a1, b1, b1])
    assert {r["office"]: r["reason"] for r in refused_offices(listing).collect()} == {
        "C1": "no column named exactly 'K'", "C3": "column 'K' has type bigint",
    }
    assert sorted(r["cells"] for r in misfit_rows(rows, listing).collect()) == [["10", "new", "one too many"], ["10", "too short"]]


def test_dropped_rows_and_past_marts_equal_brute_force(spark):
    rng = random.Random(8)
    start = dt.datetime(2025, 1, 1)
    rows = [
        (rng.choice("ABC"), f"r{i}", start + dt.timedelta(days=rng.randrange(30)), "{}", rng.choice([None, 1, 2, 9, 10]), rng.choice([None, "", "x", "y"]))
        for i in range(120)
    ]
    rows += rows[:5]
    raw = spark.createDataFrame(
        rows, "office string, _airbyte_raw_id string, _airbyte_extracted_at timestamp_ntz, _airbyte_meta string, _airbyte_generation_id bigint, k string"
    )

    def newest(some):
        last = {o: max((r[4] for r in some if r[0] == o and r[4] is not None), default=None) for o in "ABC"}
        return [r for r in some if r[4] is not None and r[4] == last[r[0]]]

    dropped = newest_rows_with_null_key(raw).select("office", "_airbyte_generation_id").collect()
    assert bag(dropped) == bag((r[0], r[4]) for r in newest(rows) if r[5] is None)
    for day in (0, 3, 12, 40):
        cutoff = start + dt.timedelta(days=day)
        seen = [r for r in rows if r[2] < cutoff]
        got = consolidate_as_of(raw, str(cutoff)).select("kantor_id", "k").collect()
        assert bag(got) == bag((r[0], r[5]) for r in newest(seen) if r[5] is not None)


def test_history_over_many_loads_equals_brute_force(spark):
    rng = random.Random(5)
    versions = [("", None), ("", "y"), ("x", None), ("x", "y"), (None, "y")]
    rows = [(o, g * 3, *v) for o, most in (("A", 150), ("B", 64), ("C", 1)) for g in range(most) for v in versions if rng.random() < 0.8]
    rows += [("A", g * 3, "all", None) for g in range(150)] + [("A", 0, "ends", None), ("A", 447, "ends", None)]
    rows += [("A", 450, None, "a load without keys"), ("A", None, "x", "y"), ("D", None, "x", "y"), (None, 3, "x", "y")]
    rows += rows[::7] + rows[:1] * 50
    schema = "office string, _airbyte_generation_id bigint, k string, full_name string"
    expected, stored = [], set(rows)
    for office in "ABC":
        loads = sorted({g for o, g, *_ in rows if o == office and g is not None})
        for version in {(k, name) for o, g, k, name in rows if o == office and k is not None}:
            held = [(office, g, *version) in stored for g in loads]
            starts = [g for i, g in enumerate(loads) if held[i] and not (i and held[i - 1])]
            ends = [g for i, g in enumerate(loads) if held[i] and not any(held[i + 1 : i + 2])]
            expected += [(*version, office, a, b, b == loads[-1]) for a, b in zip(starts, ends)]
    history = resident_history(spark.createDataFrame(rows, schema))
    assert history.columns == ["k", "full_name", "kantor_id", "first_generation", "last_generation", "is_current"]
    assert bag(history.collect()) == bag(expected)
    assert resident_history(spark.createDataFrame([], schema)).collect() == []
