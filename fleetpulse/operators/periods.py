"""Unbroken online periods of devices.

Heartbeats less than a gap apart belong to one period.  Those in the same
slot of the gap's width always do, so each device's heartbeats collapse to one
row per slot, with partial aggregation, before any device's rows are put in
order.  A device that sends a large share of all messages costs no more than
one that just stays online.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.operators.heartbeats import heartbeats, is_fault


def online_periods(telemetry: DataFrame, gap_ms: int | None = None,
                   params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """(dev_id, first_t, last_t, heartbeats, is_faulty) per online period.

    A gap of ``gap_ms`` (default: the window size) or more between two
    heartbeats ends a period.  ``heartbeats`` counts distinct times; repeated
    rows and the order of arrival change nothing."""
    gap = F.lit(gap_ms or params.window_ms).cast("bigint")
    instants = (heartbeats(telemetry, params).where("dev_id IS NOT NULL AND t IS NOT NULL")
                .groupBy("dev_id", "t").agg(F.bool_or(is_fault(params)).alias("is_faulty")))
    rounded = F.call_function("div", F.col("t"), gap)
    slot = rounded - F.when(F.col("t") % gap < 0, 1).otherwise(0)
    slots = (instants.groupBy("dev_id", slot.alias("slot"))
             .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"),
                  F.count(F.lit(1)).alias("heartbeats"), F.bool_or("is_faulty").alias("is_faulty")))
    in_order = Window.partitionBy("dev_id").orderBy("slot")
    # A device's first slot and a distance beyond 64 bits give null: a new period.
    since = F.try_subtract(F.col("first_t"), F.lag("last_t").over(in_order))
    started = slots.withColumn("starts", F.coalesce(since >= gap, F.lit(True)).cast("bigint"))
    return (started.withColumn("period", F.sum("starts").over(in_order.rowsBetween(
                Window.unboundedPreceding, Window.currentRow)))
            .groupBy("dev_id", "period")
            .agg(F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"),
                 F.sum("heartbeats").alias("heartbeats"), F.bool_or("is_faulty").alias("is_faulty"))
            .drop("period"))
