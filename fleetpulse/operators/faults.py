"""When devices begin to report faults, and what they measured up to then."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.operators.heartbeats import heartbeats, is_fault, is_heartbeat
from fleetpulse.operators.total_order import with_earlier_max
from fleetpulse.sources.tables import materialize


def fault_onsets(messages: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """(dev_id, fault_t) of each instant at which a device reports a fault and did not
    at its instant before.

    Heartbeats of one device and millisecond are one instant, faulty if any of them is."""
    instants = (heartbeats(messages, params).groupBy("dev_id", "t").agg(F.bool_or(is_fault(params)).alias("is_faulty"))
                .withColumn("instant", F.struct("t", "is_faulty")))
    followed = with_earlier_max(instants, "instant", ["t"], ("dev_id",))
    return (followed.where(F.col("is_faulty") & ~F.coalesce("earlier.is_faulty", F.lit(False)))
            .select("dev_id", F.col("t").alias("fault_t")))


def readings_at_onset(messages: DataFrame, onsets: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Each onset with the device's latest reading of every metric other than the
    heartbeat, up to and including that millisecond.

    Of readings of one millisecond the one that arrived first counts.  An onset before
    any reading gives one row without a metric.  Readings and onsets are put in one
    order by time, which is dealt out in ranges, so a device that sends a large share
    of all messages is worked on by many tasks."""
    readings = (messages.where(F.col("metric").isNotNull() & ~is_heartbeat(params))
                .groupBy("dev_id", "metric", "t")
                .agg(F.min(F.struct("arrival_seq", "sensor_id", "v", "unit")).alias("first"))
                .select("dev_id", "metric", "t", F.struct("t", "first.*").alias("reading")))
    known = readings.groupBy(F.col("dev_id").alias("_dev_id"), "metric").agg(F.min("t").alias("_since"))
    asked = materialize(onsets.join(
        known, (F.col("dev_id") == F.col("_dev_id")) & (F.col("_since") <= F.col("fault_t")), "left")
        .select("dev_id", "fault_t", "metric"), "fault-onsets")
    # At the same millisecond readings come before the onset that looks for them.
    in_order = readings.withColumn("asks", F.lit(False)).unionByName(
        asked.where("metric IS NOT NULL").select("dev_id", "metric", F.col("fault_t").alias("t"), F.lit(True).alias("asks")),
        allowMissingColumns=True)
    answered = with_earlier_max(in_order, "reading", ["t", "asks"], ("dev_id", "metric")).where("asks")
    return answered.select(
        "dev_id", F.col("t").alias("fault_t"), "metric", F.col("earlier.t").alias("reading_t"),
        *(F.col(f"earlier.{c}").alias(c) for c in ("sensor_id", "v", "unit"))).unionByName(
        asked.where("metric IS NULL"), allowMissingColumns=True)
