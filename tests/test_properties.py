"""Properties of the mart over random raw tables, against a plain-Python brute force."""

from __future__ import annotations

import collections
import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from branchmart.operators.snapshot import generation_changes, landing_changes, late_rows, newest_load_accounting
from branchmart.operators.stage import consolidate, consolidate_branches
from branchmart.sources.schemas import REGISTRY_RAW
from branchmart.streaming.consolidate_stream import StreamingMart

SCHEMA = (
    "office string, _airbyte_raw_id string, _airbyte_extracted_at timestamp_ntz, _airbyte_meta string, "
    "_airbyte_generation_id bigint, no_ bigint, k string, payload string"
)

OFFICES = st.sampled_from(["A1", "A2", "B4", "C5"])
GENERATIONS = st.one_of(st.none(), st.integers(min_value=0, max_value=12))
KEYS = st.one_of(st.none(), st.sampled_from(["", " ", "\u00a0", "0000", "a", "A", "a "]))
ROWS = st.lists(st.tuples(OFFICES, GENERATIONS, KEYS, st.sampled_from(["p", "q"])), max_size=25)

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    data = [(o, f"id-{i}", None, "{}", g, i, k, p) for i, (o, g, k, p) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def brute_force(rows):
    newest = {}
    for o, g, _, _ in rows:
        if g is not None:
            newest[o] = max(newest.get(o, g), g)
    return collections.Counter((k, p, o) for o, g, k, p in rows if g is not None and g == newest[o] and k is not None)


@SETTINGS
@given(rows=ROWS)
def test_shared_and_per_office_forms_match_brute_force(spark, rows):
    raw = frame(spark, rows)
    want = brute_force(rows)
    shared = collections.Counter(tuple(r) for r in consolidate(raw).collect())
    assert shared == want
    offices = sorted({o for o, _, _, _ in rows})
    if offices:
        split = [(o, raw.where(F.col("office") == o).drop("office")) for o in offices]
        assert collections.Counter(tuple(r) for r in consolidate_branches(split).collect()) == want


@SETTINGS
@given(rows=ROWS, older=ROWS)
def test_older_loads_change_nothing(spark, rows, older):
    newest = {}
    for o, g, _, _ in rows:
        if g is not None:
            newest[o] = max(newest.get(o, g), g)
    # Keep only extra rows strictly older than their office's newest load.
    extra = [(o, g, k, p) for o, g, k, p in older if o in newest and g is not None and g < newest[o]]
    before = collections.Counter(tuple(r) for r in consolidate(frame(spark, rows)).collect())
    after = collections.Counter(tuple(r) for r in consolidate(frame(spark, rows + extra)).collect())
    assert before == after


STREAM_ROWS = st.lists(
    st.lists(st.tuples(OFFICES, GENERATIONS, KEYS, st.sampled_from(["p", "q"])), min_size=1, max_size=6),
    min_size=1,
    max_size=4,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=STREAM_ROWS)
def test_streaming_mart_equals_the_batch_mart_after_every_batch(spark, batches):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    mart = StreamingMart(spark, f"{folder}/state", f"{folder}/mart")
    seen = []
    payload = [f.name for f in REGISTRY_RAW.fields][7:]
    for batch_id, rows in enumerate(batches):
        data = [
            (o, f"b{batch_id}-{i}", None, "{}", g, i, k, p) + (None,) * (len(payload) - 1)
            for i, (o, g, k, p) in enumerate(rows)
        ]
        mart.process(spark.createDataFrame(data, REGISTRY_RAW), batch_id)
        seen.extend(rows)
        got = collections.Counter((r["k"], r["full_name"], r["kantor_id"]) for r in mart.read_output().collect())
        assert got == brute_force(seen)


TIMED_ROWS = st.lists(
    st.tuples(OFFICES, GENERATIONS, KEYS, st.integers(min_value=0, max_value=30)), max_size=25
)


def timed_frame(spark, rows):
    data = [
        (o, f"id-{i}", dt.datetime(2025, 1, 1) + dt.timedelta(days=d), "{}", g, i, k, "p")
        for i, (o, g, k, d) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA)


@SETTINGS
@given(rows=TIMED_ROWS)
def test_late_rows_and_generation_changes_match_brute_force(spark, rows):
    raw = timed_frame(spark, rows)
    newest, start, gens = {}, {}, collections.defaultdict(set)
    for o, g, _, _ in rows:
        if g is not None:
            newest[o] = max(newest.get(o, g), g)
            gens[o].add(g)
    for o, g, _, d in rows:
        if g is not None and g == newest[o]:
            start[o] = min(start.get(o, d), d)
    want_late = collections.Counter(
        f"id-{i}" for i, (o, g, _, d) in enumerate(rows) if g is not None and g < newest[o] and d > start[o]
    )
    assert collections.Counter(r["_airbyte_raw_id"] for r in late_rows(raw).collect()) == want_late

    want_changes = {}
    for o, values in gens.items():
        ordered = sorted(values, reverse=True)
        new = {k for oo, g, k, _ in rows if oo == o and g == ordered[0] and k is not None}
        prev = {k for oo, g, k, _ in rows if oo == o and len(ordered) > 1 and g == ordered[1] and k is not None}
        want_changes[o] = (len(new - prev), len(prev - new), len(new & prev))
    got = {r["office"]: (r["added"], r["removed"], r["kept"]) for r in generation_changes(raw).collect()}
    assert got == want_changes


LANDING = st.lists(st.tuples(OFFICES, KEYS), max_size=15)


@SETTINGS
@given(rows=ROWS, landing=LANDING)
def test_landing_changes_and_newest_load_accounting_match_brute_force(spark, rows, landing):
    raw = frame(spark, rows)
    newest = {}
    for o, g, _, _ in rows:
        if g is not None:
            newest[o] = max(newest.get(o, g), g)
    current = [(o, k) for o, g, k, _ in rows if g is not None and g == newest[o]]
    want_accounting = {
        o: (g, sum(1 for oo, _ in current if oo == o), sum(1 for oo, k in current if oo == o and k is not None))
        for o, g in newest.items()
    }
    got = {r["office"]: (r["last_gen"], r["newest_rows"], r["kept_rows"]) for r in newest_load_accounting(raw).collect()}
    assert got == want_accounting

    extract = spark.createDataFrame([(o, i, k) for i, (o, k) in enumerate(landing)], "office string, no_ bigint, k string")
    want_changes = {}
    for o in {o for o, _ in landing}:
        new = {k for oo, k in landing if oo == o and k is not None}
        old = {k for oo, k in current if oo == o and k is not None}
        want_changes[o] = (len(new - old), len(old - new), len(new & old))
    got = {r["office"]: (r["added"], r["removed"], r["kept"]) for r in landing_changes(raw, extract).collect()}
    assert got == want_changes
