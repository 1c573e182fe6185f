"""Windowed device status and fleet counts.

The fleet statistics are an exact distinct count done in two aggregations,
both with map-side partial aggregation so a chatty device (one gateway may
send a large share of all messages) collapses to one row per task before any
shuffle:

1. per (device, window): was it online, did it report a fault (``bool_or``)
2. per window: count the devices and the faulty ones
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.functions.rates import fault_rate, online_rate
from fleetpulse.functions.windows import with_windows
from fleetpulse.operators.heartbeats import heartbeats, is_fault
from fleetpulse.schemas import STATS_COLUMNS


def sliding_windows(messages: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Each message once per window containing its event time."""
    return with_windows(messages, "t", params)


def device_window_status(telemetry: DataFrame, params: FleetParams = DEFAULT_PARAMS,
                         heartbeats_only: bool = True) -> DataFrame:
    """One row per (dev_id, window_start) with a heartbeat: is_faulty is true
    if any of the device's heartbeats in the window reports a fault."""
    rows = heartbeats(telemetry, params) if heartbeats_only else telemetry
    rows = rows.where(F.col("dev_id").isNotNull() & F.col("t").isNotNull())
    flagged = rows.select("dev_id", "t", is_fault(params).alias("_fault"))
    windowed = with_windows(flagged, "t", params)
    return (windowed.groupBy("dev_id", "window_start")
            .agg(F.bool_or("_fault").alias("is_faulty"))
            .select("dev_id", "window_start",
                    (F.col("window_start") + F.lit(params.window_ms)).alias("window_end"),
                    "is_faulty"))


def merge_device_windows(rows: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Collapse device-window rows to one per (dev_id, window_start); a null
    is_faulty counts as false and any true wins.  Merging is a set union, so
    repeating rows or merges changes nothing."""
    return (rows.groupBy("dev_id", "window_start")
            .agg(F.bool_or(F.coalesce(F.col("is_faulty"), F.lit(False))).alias("is_faulty"))
            .select("dev_id", "window_start",
                    (F.col("window_start") + F.lit(params.window_ms)).alias("window_end"),
                    "is_faulty"))


def fleet_window_counts(device_windows: DataFrame, params: FleetParams = DEFAULT_PARAMS,
                        already_distinct: bool = True) -> DataFrame:
    """Per window: online_count (devices) and fault_count (faulty devices).
    A faulty device also counts as online."""
    rows = device_windows if already_distinct else merge_device_windows(device_windows, params)
    return (rows.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("online_count"),
                 F.count_if(F.col("is_faulty")).alias("fault_count"))
            .select("window_start",
                    (F.col("window_start") + F.lit(params.window_ms)).alias("window_end"),
                    "online_count", "fault_count"))


def with_rates(counts: DataFrame, params: FleetParams = DEFAULT_PARAMS,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Add fleet_size and the two rates, in the statistics column order, then the
    ``keep`` columns."""
    return (counts
            .withColumn("fleet_size", F.lit(params.fleet_size).cast("bigint"))
            .withColumn("online_rate", online_rate(F.col("online_count"), F.col("fleet_size")))
            .withColumn("fault_rate", fault_rate(F.col("fault_count"), F.col("online_count")))
            .select(*STATS_COLUMNS, *keep))


def fleet_stats(telemetry: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """The fleet-health statistics per window from telemetry rows."""
    return with_rates(fleet_window_counts(device_window_status(telemetry, params), params), params)


def online_devices_per_window(telemetry: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct online devices per window (final totals)."""
    return (fleet_window_counts(device_window_status(telemetry, params), params)
            .select("window_start", "window_end", "online_count"))


def faulty_devices_per_window(telemetry: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct devices with a fault heartbeat per window; windows without a
    fault give no row."""
    faults = telemetry.where(is_fault(params))
    return (fleet_window_counts(device_window_status(faults, params), params)
            .select("window_start", "window_end", F.col("online_count").alias("fault_count")))


def approx_fleet_counts(telemetry: DataFrame, params: FleetParams = DEFAULT_PARAMS,
                        lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of online and faulty devices per window.

    One shuffle of mergeable sketches per window instead of the two exact
    aggregations; meant for fleets where exact distinct counts are too
    costly.  Apache DataSketches HLL sketches with 2^14 buckets (about 0.8%
    relative standard error) stay in a compact exact list for small
    windows, so small counts come out exact.  Duplicated messages do not
    change a sketch."""
    rows = (heartbeats(telemetry, params)
            .where(F.col("dev_id").isNotNull() & F.col("t").isNotNull())
            .select("dev_id", "t", is_fault(params).alias("_fault")))
    windowed = with_windows(rows, "t", params)
    online = F.hll_sketch_agg("dev_id", lg_config_k)
    faulty = F.hll_sketch_agg(F.when(F.col("_fault"), F.col("dev_id")), lg_config_k)
    return (windowed.groupBy("window_start")
            .agg(F.hll_sketch_estimate(online).cast("double").alias("approx_online"),
                 F.hll_sketch_estimate(faulty).cast("double").alias("approx_fault")))


def device_fault_window_counts(device_windows: DataFrame) -> DataFrame:
    """Per device: windows online, windows faulty, first faulty window."""
    return (device_windows.groupBy("dev_id")
            .agg(F.count(F.lit(1)).alias("windows_online"),
                 F.count_if(F.col("is_faulty")).alias("windows_faulty"),
                 F.min(F.when(F.col("is_faulty"), F.col("window_start"))).alias("first_fault_window")))
