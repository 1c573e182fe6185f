"""A device that sends a third of all messages must not concentrate work."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from fleetpulse.operators.windows import fleet_stats


def _skewed(spark):
    # made-up telemetry: device "hot" sends 40% of the heartbeats
    base = spark.range(0, 60_000)
    return base.select(
        F.col("id").alias("arrival_seq"),
        F.when(F.col("id") % 5 < 2, F.lit("hot"))
         .otherwise(F.concat(F.lit("d"), (F.col("id") % 997).cast("string"))).alias("dev_id"),
        F.lit("s").alias("sensor_id"),
        F.lit("alive").alias("metric"),
        F.when(F.col("id") % 11 == 0, F.lit("2")).otherwise(F.lit("1")).alias("v"),
        F.lit("state").alias("unit"),
        (F.col("id") * 37 % 3_600_000).alias("t"))


def test_hot_device_counts_match_brute_force(spark):
    df = _skewed(spark)
    got = {r["window_start"]: (r["online_count"], r["fault_count"]) for r in fleet_stats(df).collect()}
    pdf = df.toPandas()
    rows = []
    for k in range(3):
        starts = (pdf["t"] // 60_000 - k) * 60_000
        rows.append(pd.DataFrame({"dev_id": pdf["dev_id"], "ws": starts, "f": pdf["v"] == "2"}))
    allw = pd.concat(rows)
    per_dev = allw.groupby(["ws", "dev_id"])["f"].any().reset_index()
    want = {ws: (len(g), int(g["f"].sum())) for ws, g in per_dev.groupby("ws")}
    assert got == want


def test_partial_aggregation_before_the_shuffle(spark):
    plan = fleet_stats(_skewed(spark))._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rfind("Exchange hashpartitioning(dev_id")
    assert first_exchange >= 0
    below = plan[first_exchange:]
    assert "partial_max" in below or "partial_bool_or" in below or "functions=[partial" in below
