"""Statistics store: reads, writes, checks and legacy cells."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.time import parse_bound
from fleetpulse.plans import store
from fleetpulse.plans.fleet_store import FleetStore
from fleetpulse.sources import stats_store
from fleetpulse.sources.cells import export_cells, import_cells
from fleetpulse.schemas import STATS_CELL
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("name,sql", [
    ("stats_full_scan", store.STATS_FULL_SCAN_SQL),
    ("stats_range_scan", store.STATS_RANGE_SCAN_SQL),
    ("stats_compaction", store.STATS_COMPACTION_SQL),
    ("stats_revision_changes", store.STATS_REVISION_CHANGES_SQL),
    ("stats_validation", store.STATS_VALIDATION_SQL),
    ("stats_store_upsert", store.STATS_STORE_UPSERT_SQL),
    ("stats_store_cycle", store.STATS_STORE_CYCLE_SQL),
    ("fleet_rates", store.FLEET_RATES_SQL),
    ("fleet_rates_truncated", store.FLEET_RATES_TRUNCATED_SQL),
])
def test_against_duckdb(spark, odd_dir, name, sql):
    assert_same_rows(getattr(store, name)(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("bad", ["2026-03-02", "bogus", "2026-13-01 00:00:00", "2026-03-02T01:00:00",
                                 " 2026-03-02 01:00:00", None])
def test_unparsable_bound_is_an_error(spark, odd_dir, bad):
    with pytest.raises(ValueError):
        store.stats_range_scan(spark, odd_dir, start=bad)


def test_bound_time_zone():
    assert parse_bound("2026-03-02 01:00:00") == 1772413200000
    assert parse_bound("2026-03-02 02:00:00", "Europe/Berlin") == 1772413200000


def test_range_scan_prunes_at_the_scan(spark, odd_dir):
    df = store.stats_range_scan(spark, odd_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "window_start" in plan.split("PushedFilters")[1][:600]
    assert "stat_date" in plan.split("PushedFilters")[1][:600]


def test_upsert_twice_raises_revision(spark, odd_dir, tmp_path):
    path = str(tmp_path / "store")
    first = {r["window_start"]: r for r in store.stats_store_upsert(spark, odd_dir, store_dir=path).collect()}
    second = {r["window_start"]: r for r in store.stats_store_upsert(spark, odd_dir, store_dir=path).collect()}
    assert first.keys() == second.keys()
    incoming = {r["window_start"] for r in store.fleet_health_batch(spark, odd_dir).collect()}
    for ws in first:
        a, b = first[ws], second[ws]
        assert (a["online_count"], a["fault_count"]) == (b["online_count"], b["fault_count"])
        assert b["revision"] == a["revision"] + (1 if ws in incoming else 0)
    writes = list((tmp_path / "store" / "window_stats").iterdir())
    assert len(writes) == 2
    assert {p.name.split("=")[0] for w in writes for p in w.iterdir() if "=" in p.name} == {"stat_date"}


def test_compaction_keeps_readers_view(spark, odd_dir, tmp_path):
    before = stats_store.full_scan(spark, f"{odd_dir}/window_stats.parquet")
    path = str(tmp_path / "store")
    store.stats_compaction(spark, odd_dir, store_dir=path)
    after = FleetStore(spark, path).stats()
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_validation_quarantines_failures(spark, odd_dir, tmp_path):
    out = str(tmp_path / "validation")
    checked = store.stats_validation(spark, odd_dir, out_dir=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    valid = spark.read.parquet(f"{out}/valid")
    assert quarantine.count() == checked.where("reason IS NOT NULL").count()
    assert valid.count() == checked.where("reason IS NULL").count()
    again = store.stats_validation(spark, odd_dir, out_dir=out)
    assert again.exceptAll(checked).count() == 0 and checked.exceptAll(again).count() == 0
    assert quarantine.where("reason IS NULL").count() == 0


def _be_long(x: int) -> bytes:
    return struct.pack(">q", x)


def _be_double(x: float) -> bytes:
    return struct.pack(">d", x)


def test_cells_import_against_brute_force(spark):
    # made-up export: both layouts, an older version, both fleet-size
    # spellings, a 4-byte value, another family and a text note
    S, E = "fleet:stats_by_start", "fleet:stats_by_end"
    cells = [
        (S, _be_long(600000), "f1", "kaijilv", 10, _be_double(0.5)),
        (S, _be_long(600000), "f1", "kaijilv", 5, _be_double(0.25)),
        (S, _be_long(600000), "f1", "guzhanglv", 10, _be_double(0.125)),
        (S, _be_long(600000), "f1", "kaijishu", 10, _be_long(1000)),
        (S, _be_long(600000), "f1", "guzhangshu", 10, _be_long(125)),
        (S, _be_long(600000), "f1", "amount", 10, _be_long(2000)),
        (S, _be_long(600000), "f1", "devamount", 11, _be_long(1999)),
        (S, _be_long(600000), "f0", "kaijishu", 99, _be_long(7)),
        (S, _be_long(600000), "f1", "note", 12, b"hello world!!!!!"),
        (S, _be_long(660000), "f1", "kaijishu", 10, b"\x00\x00\x00\x05"),
        (E, _be_long(780000), "f1", "windowstart", 10, _be_long(600000)),
        (E, _be_long(780000), "f1", "kaijishu", 10, _be_long(-3)),
        (E, _be_long(900000), "f1", "kaijilv", 10, _be_double(-1.5)),
    ]
    df = spark.createDataFrame(cells, STATS_CELL)
    got = {(r["source_table"], r["window_end"] if r["source_table"] == E else r["window_start"]): r
           for r in import_cells(df).collect()}
    s1 = got[(S, 600000)]
    assert (s1["online_rate"], s1["fault_rate"], s1["online_count"], s1["fault_count"], s1["fleet_size"],
            s1["window_end"]) == (0.5, 0.125, 1000, 125, 1999, 780000)
    s2 = got[(S, 660000)]
    assert s2["online_count"] is None and s2["window_end"] == 840000
    e1 = got[(E, 780000)]
    assert (e1["window_start"], e1["online_count"], e1["online_rate"]) == (600000, -3, None)
    e2 = got[(E, 900000)]
    assert e2["window_start"] is None and e2["online_rate"] == -1.5
    assert len(got) == 4


def test_cells_round_trip(spark, odd_dir):
    current = store.stats_full_scan(spark, odd_dir)
    cells = (export_cells(current)
             .withColumn("source_table", F.lit("fleet:stats_by_start"))
             .withColumn("cell_ts", F.lit(1).cast("bigint")))
    back = import_cells(cells).drop("source_table")
    cols = ["online_rate", "fault_rate", "online_count", "fault_count", "fleet_size", "window_start"]
    assert back.select(*cols).exceptAll(current.select(*cols)).count() == 0
    assert current.select(*cols).exceptAll(back.select(*cols)).count() == 0


def test_cells_import_on_table(spark, odd_dir):
    df = store.stats_cells_import(spark, odd_dir)
    assert df.groupBy("source_table", "window_end").count().where("count > 1").count() == 0
    raw = spark.read.parquet(f"{odd_dir}/stats_cells.parquet").where("family = 'f1'")
    keys = raw.select("source_table", "row_key").distinct().count()
    assert df.count() == keys


def test_history_of_both_layouts_becomes_revisions(spark, odd_dir, tmp_path):
    key = lambda n: n.to_bytes(8, "big", signed=True)
    start, end = "fleet:stats_by_start", "fleet:stats_by_end"
    # made-up cells of the window from 60000 to 240000, and one of a window without fault count
    cells = [(start, key(60000), "f1", "kaijishu", 10, key(7)), (end, key(240000), "f1", "guzhangshu", 20, key(2)),
             (end, key(240000), "f1", "kaijishu", 30, key(8)), (start, key(60000), "f1", "kaijishu", 30, key(4)),
             (start, key(60000), "f1", "devamount", 40, key(100)), (start, key(60000), "f1", "amount", 40, key(40)),
             (end, key(240000), "f1", "amount", 40, key(50)), (start, key(60000), "f2", "kaijishu", 50, key(1)),
             (start, key(60000), "f1", "kaijishu", 60, b"text"), (start, key(60000), "f1", "note", 70, key(1)),
             (start, key(0), "f1", "kaijishu", 5, key(1))]
    spark.createDataFrame(cells, "source_table string, row_key binary, family string, qualifier string, cell_ts long, value binary") \
        .write.parquet(str(tmp_path / "tables" / "stats_cells.parquet"))
    kept = str(tmp_path / "store")
    for _ in range(2):
        rows = store.stats_history_migration(spark, str(tmp_path / "tables"), kept).orderBy("revision").collect()
        assert [(r.window_start, r.window_end, r.revision, r.online_count, r.fault_count, r.fleet_size, r.online_rate, r.fault_rate)
                for r in rows] == [(60000, 240000, 0, 7, 2, 2000, 7 / 2000, 2 / 7), (60000, 240000, 1, 4, 2, 2000, 4 / 2000, 0.5),
                                   (60000, 240000, 2, 4, 2, 40, 0.1, 0.5)]
    aside = spark.read.parquet(f"{kept}/quarantine").select("write_id", "reason", "window_start", "cell_ts").collect()
    assert sorted(r[1:] for r in aside) == sorted(2 * [("unreadable", 60000, 60), ("no_count", 60000, 10), ("no_count", 0, 5)])
    assert_same_rows(store.stats_history_migration(spark, odd_dir), duck(odd_dir), store.STATS_HISTORY_MIGRATION_SQL)
