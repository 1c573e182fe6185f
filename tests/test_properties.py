"""Properties that tie the jobs together, and randomized checks against
brute force."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from fleetpulse.operators.range_join import range_join
from fleetpulse.operators.watermark import with_arrival_watermark
from fleetpulse.operators.windows import fleet_window_counts, merge_device_windows
from fleetpulse.plans import health
from fleetpulse.plans.backfill import merge_late_into
from fleetpulse.sources.late_lines import accepted_lines, read_late_text
from fleetpulse.streaming.fleet_stream import FleetStreamJob
from fleetpulse.streaming.sources import message_file_stream


def test_stream_plus_exact_repair_equals_batch(spark, small_dir, tmp_path):
    """On-time device windows from the stream, repaired with the late files
    the stream captured, give the batch answer for every window."""
    folder = tmp_path / "in"
    folder.mkdir()
    src = f"{small_dir}/device_messages.parquet"
    (folder / "m.parquet").write_bytes(open(src, "rb").read())
    job = FleetStreamJob(spark, str(tmp_path / "work"))
    job.run(message_file_stream(spark, str(folder)))
    late = accepted_lines(read_late_text(spark, job.late_files_path()))
    repaired = fleet_window_counts(merge_late_into(job.device_windows(), late))
    batch = health.fleet_health_batch(spark, small_dir).select(*repaired.columns)
    assert job.capture_rejects().count() == 0
    assert repaired.exceptAll(batch).count() == 0 and batch.exceptAll(repaired).count() == 0


def test_per_window_totals_agree_with_flagship(spark, small_dir):
    flagship = health.fleet_health_batch(spark, small_dir)
    online = health.online_devices_per_window(spark, small_dir)
    faulty = health.faulty_devices_per_window(spark, small_dir)
    a = flagship.select("window_start", "window_end", "online_count")
    assert a.exceptAll(online).count() == 0 and online.exceptAll(a).count() == 0
    b = flagship.where("fault_count > 0").select("window_start", "window_end", "fault_count")
    assert b.exceptAll(faulty).count() == 0 and faulty.exceptAll(b).count() == 0


def test_merge_is_idempotent_on_stored_windows(spark, odd_dir):
    stored = spark.read.parquet(f"{odd_dir}/device_windows.parquet")
    once = merge_device_windows(stored)
    twice = merge_device_windows(once.unionByName(stored.select(*once.columns)))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 10_000), st.integers(-200_000, 2_000_000)),
                min_size=1, max_size=40, unique_by=lambda r: r[0]),
       st.sampled_from([1, 3, 64, 1 << 22, None]))
def test_bucketed_watermark_equals_global_running_max(spark, rows, span):
    df = spark.createDataFrame(rows, "arrival_seq bigint, t bigint")
    marked = with_arrival_watermark(df, bucket_span=span, bucket_rows=4)
    got = {r["arrival_seq"]: r["watermark"] for r in marked.collect()}
    seen, expected = None, {}
    for seq, t in sorted(rows):
        expected[seq] = max(0, seen if seen is not None else 0) - 10_000
        seen = t if seen is None else max(seen, t)
    assert got == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-500_000, 3_000_000), min_size=1, max_size=30),
       st.lists(st.tuples(st.integers(-500_000, 3_000_000), st.integers(0, 2_500_000)),
                min_size=1, max_size=12))
def test_range_join_equals_brute_force(spark, points, ranges):
    pts = [(i, t) for i, t in enumerate(points)]
    rng = [(s, s + length) for s, length in ranges]
    p = spark.createDataFrame(pts, "pid int, t bigint")
    r = spark.createDataFrame(rng, "window_start bigint, window_end bigint")
    got = sorted((x["pid"], x["window_start"], x["window_end"])
                 for x in range_join(p, "t", r).collect())
    want = sorted((i, s, e) for i, t in pts for s, e in rng if s <= t < e)
    assert got == want


def test_quantile_buckets_are_balanced_and_ordered(spark):
    from fleetpulse.operators.watermark import with_quantile_buckets
    # made-up sequence numbers: two dense bursts far apart
    seqs = list(range(0, 3000)) + list(range(10**12, 10**12 + 3000))
    df = spark.createDataFrame([(s,) for s in seqs], "arrival_seq bigint")
    rows = with_quantile_buckets(df, target_rows=500).collect()
    sizes = {}
    for r in rows:
        sizes[r["_bucket"]] = sizes.get(r["_bucket"], 0) + 1
    assert len(sizes) == 12 and max(sizes.values()) <= 800
    ordered = sorted(rows, key=lambda r: r["arrival_seq"])
    assert all(a["_bucket"] <= b["_bucket"] for a, b in zip(ordered, ordered[1:]))
