"""Arrival-order watermark and late classification."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window, functions as F

from fleetpulse.operators.watermark import late_data_split, with_arrival_watermark
from fleetpulse.plans import lateness
from fleetpulse.plans import inputs
from tests.compare import assert_same_rows, duck
from tests.golden import GOLDEN, golden_messages


@pytest.mark.parametrize("span", [None, 1 << 22, 2, 4])
def test_golden_missed_windows(spark, span):
    split = late_data_split(golden_messages(spark), bucket_span=span, bucket_rows=3)
    got = {r["arrival_seq"]: r["missed_windows"] for r in split.collect()}
    expected = {r[0]: r[7] for r in GOLDEN if r[7] is not None}
    assert got == expected
    late = {r["arrival_seq"] for r in split.where("is_late").collect()}
    assert late == {9, 10, 11}


def test_first_arrival_and_far_future(spark):
    # made-up rows: a clock far ahead lifts every later watermark
    df = spark.createDataFrame([(1, 5000), (2, 4_000_000_000_000), (3, 6000), (4, 1000)],
                               "arrival_seq bigint, t bigint")
    got = {r["arrival_seq"]: r["watermark"] for r in with_arrival_watermark(df, bucket_rows=1).collect()}
    assert got == {1: -10000, 2: -5000, 3: 4_000_000_000_000 - 10000, 4: 4_000_000_000_000 - 10000}


def test_watermark_sorts_its_input_once(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(100_000).selectExpr("id AS arrival_seq", "id * 7 % 1000 AS t").write.parquet(path)
    marked = with_arrival_watermark(spark.read.parquet(path), bucket_rows=10_000)
    plan = marked._jdf.queryExecution().executedPlan().toString().splitlines()
    assert len([line for line in plan if "Sort [" in line and "arrival_seq" in line]) == 1


def test_watermark_never_decreases(spark, odd_dir):
    wm = lateness.event_time_watermark(spark, odd_dir, bucket_span=1 << 14)
    prev = F.lag("watermark").over(Window.orderBy("arrival_seq"))
    assert wm.withColumn("_p", prev).where("watermark < _p").count() == 0


@pytest.mark.parametrize("name,sql", [
    ("event_time_watermark", lateness.EVENT_TIME_WATERMARK_SQL),
    ("late_data_split", lateness.LATE_DATA_SPLIT_SQL),
    ("late_side_output", lateness.LATE_SIDE_OUTPUT_SQL),
    ("late_rows_by_device", lateness.LATE_ROWS_BY_DEVICE_SQL),
    ("late_impact_by_window", lateness.LATE_IMPACT_BY_WINDOW_SQL),
])
@pytest.mark.parametrize("span", [None, 1 << 22, 1 << 12])
def test_against_duckdb(spark, odd_dir, name, sql, span):
    assert_same_rows(getattr(lateness, name)(spark, odd_dir, bucket_span=span), duck(odd_dir), sql)


def test_on_time_never_exceeds_all(spark, odd_dir):
    impact = lateness.late_impact_by_window(spark, odd_dir)
    bad = impact.where("online_on_time > online_all OR fault_on_time > fault_all "
                       "OR fault_on_time > online_on_time")
    assert bad.count() == 0


def test_delay_quantiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r["hour"]: r for r in lateness.late_delay_quantiles(spark, tables).collect()}
    hb = (inputs.messages(spark, tables, extra_cols=["received_at"]).where("metric = 'alive'")
          .select(F.date_trunc("hour", "received_at").alias("hour"),
                  (F.unix_millis("received_at") - F.col("t")).alias("d")).toPandas())
    assert set(got) == {h.to_pydatetime() for h in hb["hour"].drop_duplicates()}
    for hour, group in hb.groupby("hour"):
        values = sorted(group["d"].tolist())
        n = len(values)
        row = got[hour.to_pydatetime()]
        assert row["heartbeats"] == n
        for q, col in ((0.5, "p50_delay_ms"), (0.9, "p90_delay_ms"), (0.99, "p99_delay_ms")):
            target = math.ceil(q * n)
            allowed = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (hour, col)
            assert min(abs(rank - target) for rank in ranks) <= allowed, (hour, col)


def test_replay_keeps_offsets_in_order(spark, odd_dir):
    assert_same_rows(lateness.topic_replay_watermark(spark, odd_dir), duck(odd_dir), lateness.TOPIC_REPLAY_WATERMARK_SQL)


@pytest.mark.parametrize("group", [(), ("g",)])
def test_earlier_maximum_over_many_ranges(spark, monkeypatch, group):
    from fleetpulse.operators import total_order
    monkeypatch.setattr(total_order, "LEAST_BUCKET_ROWS", 1)
    # made-up rows, two thirds with the same first sort key, some without a value
    rows = [(i % 3, 5 if i % 3 else i, i, None if i % 7 == 0 else (i * 37) % 101) for i in range(200)]
    found = total_order.with_earlier_max(
        spark.createDataFrame(rows, "g int, a int, b int, v int"), "v", ["a", "b"], group, range_rows=9)
    want = []
    for g in ({r[0] for r in rows} if group else {None}):
        own = sorted((r for r in rows if g is None or r[0] == g), key=lambda r: r[1:3])
        for i, r in enumerate(own):
            before = [x[3] for x in own[:i] if x[3] is not None]
            want.append((*r, max(before, default=None), i + 1))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2]) == sorted(want, key=lambda r: r[2])


def test_records_of_one_millisecond_follow_their_offsets(spark):
    # made-up records that share a derived arrival number
    df = spark.createDataFrame([(1, 3, 1000), (1, 1, 90_000), (1, 2, 50_000)], "arrival_seq bigint, partition_offset bigint, t bigint")
    marked = with_arrival_watermark(df, then_by=("partition_offset",)).collect()
    assert {r.partition_offset: r.watermark for r in marked} == {1: -10_000, 2: 80_000, 3: 80_000}
