"""Fleet statistics per sliding window."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetpulse.config import FleetParams
from fleetpulse.operators.windows import fleet_stats, sliding_windows
from fleetpulse.plans import health, inputs
from tests.compare import assert_same_rows, duck
from tests.golden import BATCH, counts_by_window, golden_messages


def test_golden_batch(spark):
    stats = fleet_stats(golden_messages(spark))
    assert counts_by_window(stats) == BATCH
    row = stats.where("window_start = 540000").first()
    assert row["online_rate"] == pytest.approx(0.0025)
    assert row["fault_rate"] == pytest.approx(0.8)
    assert row["window_end"] == 720000 and row["fleet_size"] == 2000


def test_windows_of_negative_and_boundary_times(spark):
    df = spark.createDataFrame([(1, -1), (2, 0), (3, 179999), (4, 180000)], "arrival_seq bigint, t bigint")
    got = {}
    for r in sliding_windows(df).collect():
        got.setdefault(r["arrival_seq"], set()).add(r["window_start"])
    assert got[1] == {-60000, -120000, -180000}
    assert got[2] == {0, -60000, -120000}
    assert got[3] == {120000, 60000, 0}
    assert got[4] == {180000, 120000, 60000}


def test_windows_when_size_is_not_a_multiple_of_slide(spark):
    params = FleetParams(window_ms=150_000, slide_ms=60_000)
    df = spark.createDataFrame([(1, 130_000)], "arrival_seq bigint, t bigint")
    starts = sorted(r["window_start"] for r in sliding_windows(df, params).collect())
    assert starts == [0, 60000, 120000]
    df = spark.createDataFrame([(1, 170_000)], "arrival_seq bigint, t bigint")
    starts = sorted(r["window_start"] for r in sliding_windows(df, params).collect())
    assert starts == [60000, 120000]


def test_copies_change_nothing(spark, odd_dir):
    msgs = inputs.messages(spark, odd_dir)
    once = fleet_stats(msgs)
    twice = fleet_stats(msgs.unionByName(msgs.where(F.col("arrival_seq") % 3 == 0)))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_fault_count_never_exceeds_online(spark, odd_dir):
    stats = health.fleet_health_batch(spark, odd_dir)
    assert stats.where("fault_count > online_count").count() == 0


@pytest.mark.parametrize("name,sql", [
    ("fleet_health_batch", health.FLEET_HEALTH_BATCH_SQL),
    ("fleet_health_hourly", health.FLEET_HEALTH_HOURLY_SQL),
    ("fleet_health_all_sources", health.FLEET_HEALTH_ALL_SOURCES_SQL),
    ("fleet_counts_fork_join", health.FLEET_COUNTS_FORK_JOIN_SQL),
    ("device_window_status", health.DEVICE_WINDOW_STATUS_SQL),
    ("online_devices_per_window", health.ONLINE_DEVICES_PER_WINDOW_SQL),
    ("faulty_devices_per_window", health.FAULTY_DEVICES_PER_WINDOW_SQL),
    ("device_fault_window_counts", health.DEVICE_FAULT_WINDOW_COUNTS_SQL),
    ("fleet_window_counts", health.FLEET_WINDOW_COUNTS_SQL),
    ("device_windows_compaction", health.MERGED_STORED_DEVICE_WINDOWS_SQL),
    ("telemetry_events_view", health.TELEMETRY_EVENTS_VIEW_SQL),
    ("fleet_health_events_view", health.FLEET_HEALTH_EVENTS_VIEW_SQL),
])
@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_against_duckdb(spark, data_root, name, sql, scale):
    tables = f"{data_root}/{scale}"
    assert_same_rows(getattr(health, name)(spark, tables), duck(tables), sql)


def test_fork_join_equals_flagship_rates(spark, odd_dir):
    flagship = health.fleet_health_batch(spark, odd_dir).where("fault_count > 0")
    joined = health.fleet_counts_fork_join(spark, odd_dir)
    a = flagship.select("window_start", "online_rate", "fault_rate")
    assert a.exceptAll(joined).count() == 0 and joined.exceptAll(a).count() == 0


def test_approximate_counts_within_bounds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    exact = health.fleet_health_batch(spark, tables)
    approx = health.fleet_online_approx(spark, tables)
    rows = exact.join(approx, "window_start").collect()
    assert len(rows) == exact.count()
    for r in rows:
        for est, true in ((r["approx_online"], r["online_count"]), (r["approx_fault"], r["fault_count"])):
            assert est >= 0
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true)


def test_hourly_windows_are_tumbling(spark, small_dir):
    hourly = health.fleet_health_hourly(spark, small_dir)
    assert hourly.where("window_end - window_start <> 3600000 OR window_start % 3600000 <> 0").count() == 0
