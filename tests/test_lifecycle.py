"""Views, landing, export, refresh and the streaming mart, end to end on small tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from branchmart.operators.snapshot import latest_snapshot, max_generation
from branchmart.operators.stage import consolidate
from branchmart.plans.views import Branch, add_branch, publish_views
from branchmart.sources.catalog import register_external_table
from branchmart.sources.export import (
    export_mart,
    export_snapshot,
    recorded_loads,
    refresh_branches,
    refresh_changed_offices,
)
from branchmart.sources.landing import (
    LEDGER,
    create_raw_table,
    expire_generations,
    extract_fingerprints,
    gained_rows,
    land_generation,
    read_ledger,
    read_raw,
)
from branchmart.sources.schemas import REGISTRY_LANDING, REGISTRY_RAW
from branchmart.streaming.consolidate_stream import StreamingMart, start_streaming_mart
from row_bags import bag

PAYLOAD = [f.name for f in REGISTRY_LANDING.fields if f.name not in ("office", "no_")]


def landing_rows(spark, rows):
    """Landing rows from (office, no_, k) triples; other payload columns null."""
    data = [(o, n, k) + (None,) * (len(PAYLOAD) - 1) for o, n, k in rows]
    return spark.createDataFrame(data, REGISTRY_LANDING)


def raw_rows(spark, rows):
    """Raw rows from (office, generation, k, extracted day) tuples."""
    data = []
    for i, (o, g, k, day) in enumerate(rows):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(days=day)
        data.append((o, f"id-{i}", at, "{}", g, i, k) + (None,) * (len(PAYLOAD) - 1))
    return spark.createDataFrame(data, REGISTRY_RAW)


def namespace():
    return f"t_{uuid.uuid4().hex[:8]}"


BASE = [("A1", 1, "a", 1), ("A1", 2, "b", 5), ("A2", 3, "c", 2), ("B4", 1, "d", 1), ("B4", 2, None, 6)]


def test_view_shows_new_generation_without_rebuild(spark, scratch):
    ns = namespace()
    table = create_raw_table(spark, f"{ns}.raw", f"{scratch}/raw", initial=raw_rows(spark, BASE))
    mart = publish_views(spark, [Branch(c, table, "office") for c in ("A1", "A2", "B4")], namespace=ns)
    assert bag(spark.table(mart).select("k", "kantor_id").collect()) == bag([("b", "A1"), ("c", "A2")])
    land_generation(spark, table, landing_rows(spark, [("A1", 1, "x"), ("B4", 1, "y"), ("C7", 1, "z")]), "b1", f"{scratch}/ledger")
    after = bag(spark.table(mart).select("k", "kantor_id").collect())
    assert after == bag([("x", "A1"), ("c", "A2"), ("y", "B4")])


def test_new_raw_column_appears_only_after_publishing_again(spark, scratch):
    ns = namespace()
    raw = raw_rows(spark, BASE)
    raw.write.parquet(f"{scratch}/v1")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")
    spark.sql(f"CREATE TABLE {ns}.raw USING parquet LOCATION '{scratch}/v1'")
    branches = [Branch("A1", f"{ns}.raw", "office")]
    mart = publish_views(spark, branches, namespace=ns)
    before = spark.table(mart).columns
    spark.sql(f"ALTER TABLE {ns}.raw ADD COLUMNS (extra string)")
    assert spark.table(mart).columns == before
    publish_views(spark, branches, namespace=ns)
    assert spark.table(mart).columns == before[:-1] + ["extra", "kantor_id"]


def test_add_branch_checks_and_appends(spark, scratch):
    ns = namespace()
    table = create_raw_table(spark, f"{ns}.raw", f"{scratch}/raw", initial=raw_rows(spark, BASE))
    branches = [Branch(c, table, "office") for c in ("A1", "A2", "B4")]
    publish_views(spark, branches, namespace=ns)
    land_generation(spark, table, landing_rows(spark, [("C7", 1, "n1"), ("C7", 2, None)]), "onboard", f"{scratch}/ledger")
    extended = add_branch(spark, branches, Branch("C7", table, "office"), namespace=ns)
    assert [b.code for b in extended] == ["A1", "A2", "B4", "C7"]
    got = bag(spark.table(f"{ns}.mart_capil").select("k", "kantor_id").collect())
    assert got == bag([("b", "A1"), ("c", "A2"), ("n1", "C7")])
    with pytest.raises(ValueError, match="already"):
        add_branch(spark, extended, Branch("A1", table, "office"), namespace=ns)


def test_landing_gives_one_new_generation_per_office(spark, scratch):
    ns = namespace()
    raw = raw_rows(spark, BASE)
    table = create_raw_table(spark, f"{ns}.raw", f"{scratch}/raw", initial=raw)
    extract = landing_rows(spark, [("A1", 1, "x"), ("A1", 1, "x"), ("C7", 1, "z")])
    new = land_generation(spark, table, extract, "b1", f"{scratch}/ledger")
    rows = new.collect()
    assert len(rows) == 3 and len({r["_airbyte_raw_id"] for r in rows}) == 3
    gens = {r["office"]: r["_airbyte_generation_id"] for r in rows}
    assert gens["A1"] == 3
    latest = max(r["_airbyte_extracted_at"] for r in raw.collect())
    assert all(r["_airbyte_extracted_at"] > latest for r in rows)
    after = read_raw(spark, table)
    assert after.count() == len(BASE) + 3
    assert bag(consolidate(after).where("kantor_id IN ('A1', 'C7')").select("k", "kantor_id").collect()) == bag(
        [("x", "A1"), ("x", "A1"), ("z", "C7")]
    )


def test_rerun_after_a_stop_loads_each_office_once(spark, scratch):
    ns = namespace()
    raw = raw_rows(spark, BASE)
    table = create_raw_table(spark, f"{ns}.raw", f"{scratch}/raw", initial=raw)
    extract = landing_rows(spark, [("A1", 1, "x"), ("A2", 1, "y"), ("A2", 2, "y2"), ("B4", 1, "w")])
    ledger = f"{scratch}/ledger"
    land_generation(spark, table, extract.where(F.col("office") == "A1"), "b1", ledger)
    # A stop after A2's rows were added but before the ledger marked it landed: the
    # same batch lands with a ledger that is lost, and only its plan is known.
    spark.createDataFrame([("b1", "A2", 4, "planned", None, dt.datetime(2026, 1, 1))], LEDGER).write.mode("append").parquet(ledger)
    land_generation(spark, table, extract.where(F.col("office") == "A2"), "b1", f"{scratch}/lost-ledger")
    half = read_raw(spark, table).where("office = 'A2' AND _airbyte_generation_id = 4").count()
    assert half == 2
    land_generation(spark, table, extract, "b1", ledger)
    land_generation(spark, table, extract, "b1", ledger)
    gained = {r["office"]: (r["rows_added"], r["new_generations"]) for r in gained_rows(read_raw(spark, table), max_generation(raw)).collect()}
    assert gained == {"A1": (1, 1), "A2": (2, 1), "B4": (1, 1)}
    states = read_ledger(spark, ledger).where("state = 'landed'").groupBy("office").count().collect()
    assert {r["office"]: r["count"] for r in states} == {"A1": 1, "A2": 1, "B4": 1}


def test_rerun_keeps_what_another_batch_landed_meanwhile(spark, scratch):
    ns = namespace()
    table = create_raw_table(spark, f"{ns}.raw", f"{scratch}/raw", initial=raw_rows(spark, BASE))
    ledger = f"{scratch}/ledger"
    # The first batch stops right after it has planned generation 3.
    spark.createDataFrame([("b1", "A1", 3, "planned", None, dt.datetime(2026, 1, 1))], LEDGER).write.parquet(ledger)
    land_generation(spark, table, landing_rows(spark, [("A1", 1, "second")]), "b2", ledger)
    land_generation(spark, table, landing_rows(spark, [("A1", 1, "first")]), "b1", ledger)
    land_generation(spark, table, landing_rows(spark, [("A1", 1, "first")]), "b1", ledger)
    new = read_raw(spark, table).where("office = 'A1' AND _airbyte_generation_id >= 3")
    assert bag(new.select("k", "_airbyte_generation_id").collect()) == bag([("second", 3), ("first", 4)])


def test_extracts_are_known_by_their_content(spark, scratch):
    raw = raw_rows(spark, BASE)
    table, ledger = create_raw_table(spark, f"{namespace()}.raw", f"{scratch}/raw", initial=raw), f"{scratch}/ledger"
    first, second = [("A1", 1, "x"), ("A1", 1, "x"), ("A2", 1, "y")], [("A1", 2, "z"), ("A2", 1, "y")]
    land = lambda rows: bag(land_generation(spark, table, landing_rows(spark, rows), None, ledger).select("k", "_airbyte_generation_id").collect())
    one = bag([("x", 3), ("x", 3), ("y", 4)])
    assert land(first) == land(first[::-1]) == one
    # The next extract lands where it differs; A2's sheet is still the one landed last.
    assert land(second) == land(second) == bag([("z", 4), ("y", 4)])
    # A1's sheet is put back to its earlier state: a new load again.
    assert land(first) == land(first) == bag([("x", 5), ("x", 5), ("y", 4)])
    assert read_raw(spark, table).count() == len(BASE) + 2 + 1 + 1 + 2


def test_a_value_that_moves_to_another_column_changes_the_fingerprint(spark):
    rows = [("A", "x", None), ("B", None, "x"), ("C", "x", None), ("C", "x", None)]
    found = extract_fingerprints(spark.createDataFrame(rows, "office string, a string, b string").withColumn("office_", F.lit(1)))
    assert len({r["fingerprint"] for r in found.collect()}) == 3


def test_an_unreadable_ledger_stops_the_landing(spark, scratch):
    table = create_raw_table(spark, f"{namespace()}.raw", f"{scratch}/raw", initial=raw_rows(spark, BASE))
    os.makedirs(f"{scratch}/ledger/state=1")
    os.makedirs(f"{scratch}/ledger/other=1")
    for folder in ("state=1", "other=1"):  # folders whose partition columns conflict
        spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/ledger/{folder}/part")
    with pytest.raises(Exception):
        land_generation(spark, table, landing_rows(spark, [("A1", 1, "x")]), None, f"{scratch}/ledger")
    assert read_raw(spark, table).count() == len(BASE)


def test_snapshot_is_fixed_when_built_at_every_size(spark, scratch):
    ns = namespace()
    table = create_raw_table(spark, f"{ns}.raw", f"{scratch}/raw", initial=raw_rows(spark, BASE))
    small, large = (latest_snapshot(read_raw(spark, table), limit=n) for n in (1000, 0))
    before = bag(small.select("office", "k").collect())
    land_generation(spark, table, landing_rows(spark, [("A1", 1, "new")]), "b1", f"{scratch}/ledger")
    assert bag(small.select("office", "k").collect()) == bag(large.select("office", "k").collect()) == before


def test_expiry_keeps_the_newest_loads_and_the_mart(spark, scratch):
    rows = [*BASE, ("A1", 10, "e", 1), ("A1", None, "f", 1), ("B4", None, "g", 1)]
    table = create_raw_table(spark, f"{namespace()}.raw", f"{scratch}/raw", initial=raw_rows(spark, rows))
    mart = bag(consolidate(read_raw(spark, table)).select("k").collect())
    for _ in range(2):
        left = expire_generations(spark, table, keep=2)
        assert bag(left.select("office", "k").collect()) == bag([("A1", "e"), ("A1", "b"), ("A2", "c"), ("B4", "d"), ("B4", None)])
    assert bag(consolidate(left).select("k").collect()) == mart
    # The folder itself no longer holds the expired rows.
    stored = spark.read.schema(REGISTRY_RAW).parquet(f"{scratch}/raw")
    assert bag(stored.select("k").collect()) == bag(left.select("k").collect())


def test_refresh_after_a_plain_export_leaves_no_stale_office(spark, scratch):
    ns = namespace()
    old = raw_rows(spark, [("A1", 1, "old", 1), ("B4", 1, "gone", 1)])
    now = raw_rows(spark, [("A1", 1, "old", 1), ("A1", 2, "new", 1)])
    table = export_snapshot(spark, now, f"{ns}.mart", f"{scratch}/export")
    export_mart(spark, consolidate(old), table, f"{scratch}/export")
    assert refresh_changed_offices(spark, now, table) == ["A1", "B4"]
    assert bag(spark.table(table).select("k").collect()) == bag([("new",)])


def test_export_replaces_and_refresh_rewrites_only_selected_offices(spark, scratch):
    ns = namespace()
    old = raw_rows(spark, [("A1", 1, "a", 1), ("B4", 1, "d", 1), ("C5", 1, "e", 1)])
    table = export_mart(spark, consolidate(old), f"{ns}.mart", f"{scratch}/export")
    assert bag(spark.table(table).select("k", "kantor_id").collect()) == bag([("a", "A1"), ("d", "B4"), ("e", "C5")])
    export_mart(spark, consolidate(old.where("office != 'C5'")), f"{ns}.mart", f"{scratch}/export")
    assert bag(spark.table(table).select("k", "kantor_id").collect()) == bag([("a", "A1"), ("d", "B4")])
    assert not any("kantor_id=C5" in file for file in spark.table(table).inputFiles())
    now = raw_rows(spark, [("A1", 1, "a", 1), ("A1", 2, "a2", 3), ("B4", 1, "d", 1), ("B4", 2, None, 4), ("C5", 3, "e3", 2)])
    refresh_branches(spark, table, consolidate(now.where(F.col("office").isin("B4", "C5"))), ["B4", "C5"])
    got = bag(spark.table(table).select("k", "kantor_id").collect())
    assert got == bag([("a", "A1"), ("e3", "C5")])


STOP = "raise_error('stopped')"  # made up: the rows that fail stand for a run that is stopped


def test_readers_see_the_whole_export_before_or_after_a_run(spark, scratch):
    raw = raw_rows(spark, [("A1", 1, "a", 1), ("B4", 1, "d", 1), ("C5", 1, "e", 1)])
    table = export_snapshot(spark, raw, f"{namespace()}.mart", f"{scratch}/export")
    reader, whole = spark.table(table), bag(consolidate(raw).collect())
    later = consolidate(raw_rows(spark, [("A1", 2, "a2", 2), ("B4", 2, None, 2), ("C5", 2, "bad", 2)]))
    stopped = later.repartition(3).withColumn("k", F.expr(f"CASE WHEN k = 'bad' THEN {STOP} ELSE k END"))
    for run in (lambda: export_mart(spark, stopped, table, f"{scratch}/export"), lambda: refresh_branches(spark, table, stopped, ["A1", "B4", "C5"])):
        with pytest.raises(Exception, match="stopped"):
            run()
        assert bag(spark.table(table).collect()) == whole
    refresh_branches(spark, table, later, ["A1", "B4"])
    assert bag(spark.table(table).select("k").collect()) == bag([("a2",), ("e",)])
    # A reader that began before the refresh still gets the export it began with.
    assert bag(reader.collect()) == whole
    refresh_branches(spark, table, later, ["B4"])
    assert bag(spark.table(table).select("k").collect()) == bag([("a2",), ("e",)])


def test_an_export_never_replaces_another_table(spark, scratch):
    name = f"{namespace()}.mart"
    register_external_table(spark, name, f"{scratch}/own", consolidate(raw_rows(spark, BASE)).schema)
    with pytest.raises(RuntimeError, match="not an export"):
        export_mart(spark, consolidate(raw_rows(spark, BASE)), name, f"{scratch}/export")


def test_first_export_refuses_a_folder_holding_other_files(spark, scratch):
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/taken")
    with pytest.raises(RuntimeError, match="already holds files"):
        export_mart(spark, consolidate(raw_rows(spark, BASE)), f"{namespace()}.mart", f"{scratch}/taken")
    assert spark.read.parquet(f"{scratch}/taken").count() == 1


def test_refresh_adds_new_raw_columns_and_onboards_offices(spark, scratch):
    ns = namespace()
    old = raw_rows(spark, [("A1", 1, "a", 1), ("B4", 1, "d", 1)])
    table = export_mart(spark, consolidate(old), f"{ns}.mart", f"{scratch}/export")
    now = raw_rows(spark, [("A1", 1, "a", 1), ("B4", 2, "d2", 3), ("C7", 0, "n", 4), ("C7", 0, None, 4)])
    now = now.withColumn("notes", F.concat(F.lit("note "), F.col("k")))
    assert "notes" not in spark.table(table).columns
    refresh_branches(spark, table, consolidate(now), ["B4", "C7", "D1"])
    after = spark.table(table)
    assert after.columns[-2:] == ["notes", "kantor_id"]
    got = bag(after.select("k", "notes", "kantor_id").collect())
    assert got == bag([("a", None, "A1"), ("d2", "note d2", "B4"), ("n", "note n", "C7")])


def test_streaming_mart_matches_batch_and_survives_restart(spark, scratch):
    batches = [
        [("A1", 1, "a", 1), ("A2", 1, "p", 1)],
        [("A1", 2, "b", 4), ("A1", 2, None, 4)],
        [("A1", 1, "late", 6), ("A2", 2, None, 7)],
        [("A1", 2, "b", 8), ("B1", None, "n", 8)],
    ]
    source = f"{scratch}/source"
    mart = StreamingMart(spark, f"{scratch}/state", f"{scratch}/mart")
    every = []
    frames = []
    for i, rows in enumerate(batches):
        offset = len(every)
        every.extend(rows)
        frame = raw_rows(spark, rows).withColumn("_airbyte_raw_id", F.concat(F.lit(f"b{offset}-"), "_airbyte_raw_id"))
        frames.append(frame)
        frame.coalesce(1).write.mode("append").parquet(source)
        start_streaming_mart(spark, source, mart, f"{scratch}/checkpoint").awaitTermination()
        expected = bag(consolidate(raw_rows(spark, every)).collect())
        assert bag(mart.read_output().collect()) == expected, f"after batch {i}"
    # One file per start, so the stream numbered the batches 0, 1, 2, 3. A replay
    # of a committed batch (same id, same rows) must leave the result unchanged.
    last = len(batches) - 1
    mart.process(frames[last], last)
    mart.process(frames[last], last)
    assert bag(mart.read_output().collect()) == bag(consolidate(raw_rows(spark, every)).collect())


def test_streaming_mart_merges_all_earlier_maxima_after_a_gap_in_batch_ids(spark, scratch):
    mart = StreamingMart(spark, f"{scratch}/state", f"{scratch}/mart")
    first = raw_rows(spark, [("A1", 3, "a", 1), ("A2", 1, "p", 1)])
    later = raw_rows(spark, [("A1", 2, "late", 2), ("A2", 1, "q", 2)])
    mart.process(first, 0)
    mart.process(later, 7)
    assert bag(mart.read_output().select("k", "kantor_id").collect()) == bag([("a", "A1"), ("p", "A2"), ("q", "A2")])
    assert {r["office"]: r["last_gen"] for r in mart.newest().collect()} == {"A1": 3, "A2": 1}


def test_streaming_mart_reads_only_current_state_folders(spark, scratch):
    mart = StreamingMart(spark, f"{scratch}/state", f"{scratch}/mart")
    for batch, rows in enumerate([[("A1", 1, "a", 1), ("B4", 1, "d", 1)], [("A1", 2, "b", 2), ("B4", 2, None, 2)]]):
        mart.process(raw_rows(spark, rows), batch)
    files = mart.current().inputFiles()
    assert files and all("office=A1" in f and "generation_id=2" in f for f in files)
    assert bag(mart.read_output().select("k").collect()) == bag([("b",)])


def test_new_stream_refuses_an_output_folder_holding_files(spark, scratch):
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/taken")
    with pytest.raises(ValueError, match="no stream state"):
        StreamingMart(spark, f"{scratch}/state", f"{scratch}/taken")


def test_landing_stamps_later_than_rows_extracted_in_the_future(spark, scratch):
    ns = namespace()
    far = 365 * 200  # made-up extraction about two hundred years ahead
    raw = raw_rows(spark, [("A1", 1, "a", 1), ("B4", 1, "d", far)])
    table = create_raw_table(spark, f"{ns}.raw", f"{scratch}/raw", initial=raw)
    rows = land_generation(spark, table, landing_rows(spark, [("A1", 1, "x")]), "b1", f"{scratch}/ledger").collect()
    latest = max(r["_airbyte_extracted_at"] for r in raw.collect())
    assert [r["_airbyte_generation_id"] for r in rows] == [2]
    assert rows[0]["_airbyte_extracted_at"] > latest


def test_refresh_rewrites_only_offices_whose_newest_load_changed(spark, scratch):
    ns = namespace()
    first = [("A1", 1, "a", 1), ("B4", 1, "d", 1), ("C5", 1, "e", 1), ("C5", 1, None, 1)]
    table = export_snapshot(spark, raw_rows(spark, first), f"{ns}.mart", f"{scratch}/export")
    assert recorded_loads(spark, table) == {"A1": (1, 1), "B4": (1, 1), "C5": (1, 2)}
    assert refresh_changed_offices(spark, raw_rows(spark, first), table) == []
    # A1 gets a new load, C5 a late re-delivery into its newest load, C7 its first load.
    later = first + [("A1", 2, "a2", 5), ("C5", 1, "e-late", 6), ("C7", 0, "n", 6)]
    raw = raw_rows(spark, later)
    files = lambda: [f for f in spark.table(table).inputFiles() if "kantor_id=B4" in f]
    untouched = files()
    assert refresh_changed_offices(spark, raw, table) == ["A1", "C5", "C7"]
    assert untouched and files() == untouched
    got = bag(spark.table(table).select("k", "kantor_id").collect())
    assert got == bag(consolidate(raw).select("k", "kantor_id").collect())
    assert recorded_loads(spark, table)["A1"] == (2, 1)


def test_views_published_by_name_align_reordered_columns(spark, scratch):
    ns = namespace()
    a1 = spark.createDataFrame([("r1", None, "{}", 1, "a", "islam", "farmer")], "_airbyte_raw_id string, _airbyte_extracted_at timestamp, _airbyte_meta string, _airbyte_generation_id bigint, k string, religion string, occupation string")
    c2 = spark.createDataFrame([("r2", None, "{}", 3, "b", "teacher", "hindu")], "_airbyte_raw_id string, _airbyte_extracted_at timestamp, _airbyte_meta string, _airbyte_generation_id bigint, k string, occupation string, religion string")
    tables = []
    for code, df in (("A1", a1), ("C2", c2)):
        df.write.parquet(f"{scratch}/{code}")
        tables.append(Branch(code, register_external_table(spark, f"{ns}.raw_{code.lower()}", f"{scratch}/{code}", df.schema)))
    mart = publish_views(spark, tables, namespace=ns, by_name=True)
    got = {r["kantor_id"]: (r["religion"], r["occupation"]) for r in spark.table(mart).collect()}
    assert got == {"A1": ("islam", "farmer"), "C2": ("hindu", "teacher")}


def test_full_export_follows_new_mart_columns(spark, scratch):
    ns = namespace()
    raw = raw_rows(spark, [("A1", 1, "a", 1), ("B4", 1, "d", 1)])
    table = export_mart(spark, consolidate(raw), f"{ns}.mart", f"{scratch}/export")
    wider = raw.withColumn("notes", F.lit("n"))
    export_mart(spark, consolidate(wider), table, f"{scratch}/export")
    after = spark.table(table)
    assert after.columns == consolidate(wider).columns
    assert bag(after.select("k", "notes", "kantor_id").collect()) == bag([("a", "n", "A1"), ("d", "n", "B4")])
