"""Delivery delay of heartbeats, to choose the watermark delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetpulse.functions.time import hour_start

QUANTILES = (0.5, 0.9, 0.99)


def delay_quantiles(heartbeats_with_receive_time: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of received_at: heartbeat count and approximate p50, p90
    and p99 of delay_ms = received_at (ms, rounded down) - t.

    ``percentile_approx`` keeps a bounded summary per group and returns
    values present in the data, with rank error about 1/accuracy of the
    group size."""
    rows = heartbeats_with_receive_time.select(
        hour_start(F.col("received_at")).alias("hour"),
        F.try_subtract(F.unix_millis(F.col("received_at")), F.col("t")).alias("delay_ms"))
    q = F.percentile_approx("delay_ms", list(QUANTILES), accuracy)
    return (rows.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("heartbeats"), q.alias("_q"))
            .select("hour", "heartbeats",
                    F.col("_q")[0].cast("bigint").alias("p50_delay_ms"),
                    F.col("_q")[1].cast("bigint").alias("p90_delay_ms"),
                    F.col("_q")[2].cast("bigint").alias("p99_delay_ms")))
