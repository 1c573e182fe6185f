"""Range join and backfill repair."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.range_join import range_join
from fleetpulse.operators.dedup import counts_by_instant, device_instants
from fleetpulse.plans import backfill
from fleetpulse.plans.fleet_store import FleetStore
from fleetpulse.plans.lateness import on_time_device_windows
from fleetpulse.operators.watermark import late_data_split
from fleetpulse.operators.windows import fleet_window_counts, merge_device_windows
from fleetpulse.sources.late_lines import accepted_lines
from tests.compare import assert_same_rows, duck
from tests.golden import ADDITIVE_9_11, EXACT_9_11, ON_TIME, counts_by_window, golden_late_lines, golden_messages

POINTS = [(1, -5), (2, 0), (3, 59_999), (4, 60_000), (5, 500_000), (6, 10_000_000), (7, None), (8, 179_999)]
RANGES = [(0, 180_000), (60_000, 240_000), (-60_000, 120_000), (100, 100), (400_000, 9_000_000),
          (150_000, 150_001), (-10, -1)]


def _brute(points, ranges, left):
    out = []
    for pid, t in points:
        hits = [(s, e) for s, e in ranges if t is not None and s <= t < e]
        out += [(pid, s, e) for s, e in hits]
        if left and not hits:
            out.append((pid, None, None))
    return sorted(out, key=lambda r: (r[0], -1 if r[1] is None else r[1]))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("longer", [[], [(-2**63, 2**63 - 1), (5, 10**12)]])
def test_range_join_matches_brute_force(spark, how, longer):
    p = spark.createDataFrame(POINTS, "pid int, t bigint")
    r = spark.createDataFrame(RANGES + longer, "window_start bigint, window_end bigint")
    got = range_join(p, "t", r, how=how)
    rows = sorted(((x["pid"], x["window_start"], x["window_end"]) for x in got.collect()),
                  key=lambda r: (r[0], -1 if r[1] is None else r[1]))
    assert rows == _brute(POINTS, RANGES + longer, how == "left")


def test_range_join_avoids_nested_loops(spark, odd_dir):
    plan = backfill.late_counts_stats_join(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_golden_instants(spark):
    late = accepted_lines(golden_late_lines(spark))
    assert sorted(tuple(r) for r in device_instants(late).select("dev_id", "is_faulty", "t").collect()) == \
        [("d1", False, 601000), ("d6", True, 602000)]
    assert sorted(tuple(r) for r in counts_by_instant(late).select("t", "late_online", "late_fault").collect()) == \
        [(601000, 1, 0), (602000, 2, 1)]


def _on_time_store(spark):
    status = on_time_device_windows(late_data_split(golden_messages(spark)))
    return (status.where("online_on_time")
            .select("dev_id", "window_start", (F.col("window_start") + 180000).alias("window_end"),
                    F.col("fault_on_time").alias("is_faulty")))


def test_golden_exact_repair(spark):
    stored = _on_time_store(spark)
    assert counts_by_window(fleet_window_counts(stored)) == ON_TIME
    merged = backfill.merge_late_into(stored, accepted_lines(golden_late_lines(spark)))
    assert counts_by_window(fleet_window_counts(merged)) == EXACT_9_11
    again = backfill.merge_late_into(merged, accepted_lines(golden_late_lines(spark)))
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_golden_additive_repair(spark):
    stored = fleet_window_counts(_on_time_store(spark))
    instants = backfill.late_instants(accepted_lines(golden_late_lines(spark)))
    hits = range_join(instants, "t", stored.select("window_start", "window_end"))
    inc = hits.groupBy("window_start").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_faulty").alias("nf"))
    added = (stored.join(inc, "window_start", "left")
             .select("window_start", (F.col("online_count") + F.coalesce("n", F.lit(0))).alias("online_count"),
                     (F.col("fault_count") + F.coalesce("nf", F.lit(0))).alias("fault_count")))
    assert counts_by_window(added) == ADDITIVE_9_11


@pytest.mark.parametrize("name,sql", [
    ("dedup_device_instants", backfill.DEDUP_DEVICE_INSTANTS_SQL),
    ("late_counts_by_instant", backfill.LATE_COUNTS_BY_INSTANT_SQL),
    ("late_counts_stats_join", backfill.LATE_COUNTS_STATS_JOIN_SQL),
    ("late_instants_by_window", backfill.LATE_INSTANTS_BY_WINDOW_SQL),
    ("merged_device_windows", backfill.MERGED_DEVICE_WINDOWS_SQL),
    ("backfill_stats_exact", backfill.BACKFILL_STATS_EXACT_SQL),
    ("backfill_stats_additive", backfill.BACKFILL_STATS_ADDITIVE_SQL),
    ("backfill_stats_rounds", backfill.BACKFILL_STATS_ROUNDS_SQL),
    ("windows_to_repair", backfill.WINDOWS_TO_REPAIR_SQL),
])
def test_against_duckdb(spark, odd_dir, name, sql):
    assert_same_rows(getattr(backfill, name)(spark, odd_dir), duck(odd_dir), sql)


def test_exact_repair_is_idempotent(spark, odd_dir, tmp_path):
    first = backfill.backfill_stats_exact(spark, odd_dir, store_dir=str(tmp_path / "a"))
    merged = FleetStore(spark, str(tmp_path / "a")).device_windows()
    from fleetpulse.plans import inputs
    again = merge_device_windows(backfill.merge_late_into(merged, inputs.late_messages(spark, odd_dir)))
    assert again.exceptAll(merged.select(*again.columns)).count() == 0
    assert first.where("fault_count > online_count").count() == 0


def test_additive_is_stored_plus_increments(spark, odd_dir):
    added = backfill.backfill_stats_additive(spark, odd_dir)
    inc = backfill.late_instants_by_window(spark, odd_dir)
    from fleetpulse.plans.store import stats_range_scan
    stored = stats_range_scan(spark, odd_dir, "2026-03-02 01:00:00", "2026-03-02 03:30:00")
    expect = (stored.join(inc, ["window_start", "window_end"], "left")
              .select("window_start", (F.col("online_count") + F.coalesce("late_instants", F.lit(0))).alias("o"),
                      (F.col("fault_count") + F.coalesce("late_faulty", F.lit(0))).alias("f")))
    got = added.select("window_start", F.col("online_count").alias("o"), F.col("fault_count").alias("f"))
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_bounded_exact_repair_keeps_other_windows(spark, odd_dir, tmp_path):
    lo, hi = 1772413200000, 1772418600000
    out = str(tmp_path / "bounded")
    stats = backfill.backfill_stats_exact(spark, odd_dir, lo=lo, hi=hi, store_dir=out)
    assert stats.where(f"window_start < {lo} OR window_start >= {hi}").count() == 0
    full = backfill.backfill_stats_exact(spark, odd_dir, store_dir=str(tmp_path / "full"))
    inside = full.where(f"window_start >= {lo} AND window_start < {hi}")
    assert stats.exceptAll(inside).count() == 0 and inside.exceptAll(stats).count() == 0
    stored = spark.read.parquet(f"{odd_dir}/device_windows.parquet")
    written = FleetStore(spark, out).stored_device_windows()
    outside = f"window_start < {lo} OR window_start >= {hi}"
    cols = ["dev_id", "window_start", "window_end", "is_faulty"]
    assert written.where(outside).select(*cols).exceptAll(stored.where(outside).select(*cols)).count() == 0
    assert stored.where(outside).select(*cols).exceptAll(written.where(outside).select(*cols)).count() == 0


def test_repairs_of_one_store_add_up(spark, small_dir, tmp_path):
    from fleetpulse.plans.backfill import backfill_stats_additive, backfill_stats_exact
    from fleetpulse.sources import stats_store
    folder = str(tmp_path / "store")
    first = backfill_stats_additive(spark, small_dir, "2026-03-02 00:00:00", "2026-03-02 01:00:00", folder).count()
    second = backfill_stats_additive(spark, small_dir, "2026-03-02 01:00:00", "2026-03-02 02:00:00", folder).count()
    before = stats_store.read_stats(spark, f"{small_dir}/window_stats.parquet").count()
    assert first and FleetStore(spark, folder).stored_stats().count() == before + first + second
    once = backfill_stats_exact(spark, small_dir, store_dir=folder).collect()
    again = backfill_stats_exact(spark, small_dir, store_dir=folder).collect()
    assert sorted(once) == sorted(again)


def test_windows_to_repair_are_those_a_repair_changes(spark, odd_dir):
    from fleetpulse.sources import stats_store
    before = {r["window_start"]: r for r in backfill.windows_to_repair(spark, odd_dir).collect()}
    exact = {r["window_start"]: (r["online_count"], r["fault_count"])
             for r in backfill.backfill_stats_exact(spark, odd_dir).collect()}
    stored = {r["window_start"]: (r["online_count"], r["fault_count"])
              for r in stats_store.full_scan(spark, f"{odd_dir}/window_stats.parquet").collect()}
    assert set(before) == {w for w in exact.keys() | stored.keys() if exact.get(w) != stored.get(w)}
    for window, row in before.items():
        assert row["reason"] == ("missing" if window not in stored else
                                 "no_devices" if window not in exact else "different")
