"""Fleet-health jobs: per sliding window, how many devices were online, how
many reported a fault, and the two rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetpulse.config import DEFAULT_PARAMS, HOURLY_PARAMS, FleetParams
from fleetpulse.operators.heartbeats import heartbeats
from fleetpulse.operators.periods import online_periods
from fleetpulse.operators.windows import (
    approx_fleet_counts, device_fault_window_counts as per_device_counts,
    device_window_status as status_of, faulty_devices_per_window as faulty_totals,
    fleet_stats, fleet_window_counts as counts_of, merge_device_windows,
    online_devices_per_window as online_totals)
from fleetpulse.plans import inputs
from fleetpulse.plans.fleet_store import open_store
from fleetpulse.plans.ingest import ACCEPTED_LINES_SQL, ACCEPTED_MESSAGES_SQL
from fleetpulse.sources.device_window_store import DEVICE_WINDOW_COLUMNS
from fleetpulse.sources.tables import materialize, read_table

# DuckDB statement pieces: exact floor division and the device-window status of
# a heartbeat set ``hb(dev_id, t, v)``.
FLOOR_MINUTE = "((t - (((t % 60000) + 60000) % 60000)) // 60000)"

# A heartbeat three minutes or more after the device's last one starts a period.
DEVICE_ONLINE_PERIODS_SQL = f"""
WITH instants AS (
    SELECT dev_id, t, bool_or(v IS NOT DISTINCT FROM '2') AS is_faulty
    FROM (SELECT dev_id, metric, v, t FROM ({ACCEPTED_MESSAGES_SQL})
          UNION ALL SELECT dev_id, metric, v, t FROM ({ACCEPTED_LINES_SQL}))
    WHERE metric = 'alive' GROUP BY dev_id, t),
marked AS (
    SELECT *, coalesce(t::HUGEINT - lag(t) OVER (PARTITION BY dev_id ORDER BY t) >= 180000, TRUE) AS starts
    FROM instants),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY dev_id ORDER BY t) AS period FROM marked)
SELECT dev_id, min(t) AS first_t, max(t) AS last_t, count(*) AS heartbeats, bool_or(is_faulty) AS is_faulty
FROM numbered GROUP BY dev_id, period
"""

DEVICE_WINDOWS_OF_HB = f"""
SELECT dev_id, ({FLOOR_MINUTE} - k) * 60000 AS window_start,
       ({FLOOR_MINUTE} - k) * 60000 + 180000 AS window_end,
       bool_or(v IS NOT DISTINCT FROM '2') AS is_faulty
FROM hb, range(3) AS r(k)
WHERE dev_id IS NOT NULL AND t IS NOT NULL
GROUP BY ALL
"""

STATS_OF_DW = """
SELECT count(*) / 2000.0 AS online_rate,
       count(*) FILTER (WHERE is_faulty) / CAST(count(*) AS DOUBLE) AS fault_rate,
       count(*) AS online_count, count(*) FILTER (WHERE is_faulty) AS fault_count,
       CAST(2000 AS BIGINT) AS fleet_size, window_start, window_start + 180000 AS window_end
FROM dw GROUP BY window_start
"""

HEARTBEATS_OF_MESSAGES = f"SELECT dev_id, t, v FROM ({ACCEPTED_MESSAGES_SQL}) WHERE metric = 'alive'"

DEVICE_WINDOW_STATUS_SQL = f"WITH hb AS ({HEARTBEATS_OF_MESSAGES}) {DEVICE_WINDOWS_OF_HB}"

FLEET_HEALTH_BATCH_SQL = f"""
WITH hb AS ({HEARTBEATS_OF_MESSAGES}), dw AS ({DEVICE_WINDOWS_OF_HB}) {STATS_OF_DW}
"""

FLEET_HEALTH_ALL_SOURCES_SQL = f"""
WITH hb AS ({HEARTBEATS_OF_MESSAGES}
            UNION ALL SELECT dev_id, t, v FROM ({ACCEPTED_LINES_SQL}) WHERE metric = 'alive'),
     dw AS ({DEVICE_WINDOWS_OF_HB}) {STATS_OF_DW}
"""

FLEET_HEALTH_HOURLY_SQL = f"""
WITH hb AS ({HEARTBEATS_OF_MESSAGES}),
dw AS (SELECT dev_id, (t - (((t % 3600000) + 3600000) % 3600000)) AS window_start,
              bool_or(v IS NOT DISTINCT FROM '2') AS is_faulty
       FROM hb GROUP BY ALL)
SELECT count(*) / 2000.0 AS online_rate,
       count(*) FILTER (WHERE is_faulty) / CAST(count(*) AS DOUBLE) AS fault_rate,
       count(*) AS online_count, count(*) FILTER (WHERE is_faulty) AS fault_count,
       CAST(2000 AS BIGINT) AS fleet_size, window_start, window_start + 3600000 AS window_end
FROM dw GROUP BY window_start
"""

ONLINE_DEVICES_PER_WINDOW_SQL = f"""
WITH hb AS ({HEARTBEATS_OF_MESSAGES}), dw AS ({DEVICE_WINDOWS_OF_HB})
SELECT window_start, window_start + 180000 AS window_end, count(*) AS online_count
FROM dw GROUP BY window_start
"""

FAULTY_DEVICES_PER_WINDOW_SQL = f"""
WITH hb AS ({HEARTBEATS_OF_MESSAGES}), dw AS ({DEVICE_WINDOWS_OF_HB})
SELECT window_start, window_start + 180000 AS window_end, count(*) AS fault_count
FROM dw WHERE is_faulty GROUP BY window_start
"""

FLEET_COUNTS_FORK_JOIN_SQL = f"""
WITH hb AS ({HEARTBEATS_OF_MESSAGES}), dw AS ({DEVICE_WINDOWS_OF_HB})
SELECT window_start, count(*) / 2000.0 AS online_rate,
       count(*) FILTER (WHERE is_faulty) / CAST(count(*) AS DOUBLE) AS fault_rate
FROM dw GROUP BY window_start HAVING count(*) FILTER (WHERE is_faulty) > 0
"""

DEVICE_FAULT_WINDOW_COUNTS_SQL = f"""
WITH hb AS ({HEARTBEATS_OF_MESSAGES}), dw AS ({DEVICE_WINDOWS_OF_HB})
SELECT dev_id, count(*) AS windows_online, count(*) FILTER (WHERE is_faulty) AS windows_faulty,
       min(window_start) FILTER (WHERE is_faulty) AS first_fault_window
FROM dw GROUP BY dev_id
"""

MERGED_STORED_DEVICE_WINDOWS_SQL = """
SELECT dev_id, window_start, window_start + 180000 AS window_end,
       bool_or(coalesce(is_faulty, FALSE)) AS is_faulty
FROM device_windows GROUP BY dev_id, window_start
"""

FLEET_WINDOW_COUNTS_SQL = f"""
SELECT window_start, window_start + 180000 AS window_end, count(*) AS online_count,
       count(*) FILTER (WHERE is_faulty) AS fault_count
FROM ({MERGED_STORED_DEVICE_WINDOWS_SQL}) GROUP BY window_start
"""

TELEMETRY_EVENTS_VIEW_SQL = """
SELECT event_id AS arrival_seq,
       'dev-' || CAST(user_id AS VARCHAR) AS dev_id,
       's' || CAST(event_id % 4 AS VARCHAR) AS sensor_id,
       CASE WHEN event_type IN ('view', 'click', 'error') THEN 'alive' ELSE 'temp' END AS metric,
       CASE WHEN event_type = 'error' THEN '2'
            WHEN event_type IN ('view', 'click') THEN '1'
            ELSE CAST(event_id % 5 AS VARCHAR) END AS v,
       CASE WHEN event_type IN ('view', 'click', 'error') THEN 'state' ELSE 'C' END AS unit,
       1704067200000 + ((epoch_ms(ts) - 1704067200000) // 600000) * 1000
         - CASE event_id % 20 WHEN 0 THEN 300000 WHEN 1 THEN 90000 WHEN 2 THEN 5000 ELSE 0 END AS t
FROM events
"""

FLEET_HEALTH_EVENTS_VIEW_SQL = f"""
WITH hb AS (SELECT dev_id, t, v FROM ({TELEMETRY_EVENTS_VIEW_SQL}) WHERE metric = 'alive'),
     dw AS ({DEVICE_WINDOWS_OF_HB}) {STATS_OF_DW}
"""

# Stand-in telemetry from the shared ``events`` table: time is compressed
# 600-fold from this origin, and three rows in twenty are set back so that
# lateness occurs.
EVENTS_ORIGIN_MS = 1_704_067_200_000
EVENTS_COMPRESSION = 600
EVENTS_SET_BACK_MS = {0: 300_000, 1: 90_000, 2: 5_000}
EVENTS_ALIVE_TYPES = ("view", "click", "error")


def fleet_health_batch(spark: SparkSession, tables_dir: str,
                       params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Per sliding window: online and faulty device counts and rates over all
    accepted heartbeats, lateness ignored."""
    return fleet_stats(inputs.messages(spark, tables_dir), params)


def fleet_health_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship over hourly tumbling windows (size equal to slide)."""
    return fleet_stats(inputs.messages(spark, tables_dir), HOURLY_PARAMS)


def fleet_health_all_sources(spark: SparkSession, tables_dir: str,
                             params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Complete statistics from every heartbeat known: the stream and the late
    files together.  A message in both sources counts once, like any repeat."""
    cols = ["dev_id", "metric", "v", "t"]
    both = (heartbeats(inputs.messages(spark, tables_dir), params).select(*cols)
            .unionByName(heartbeats(inputs.late_messages(spark, tables_dir), params).select(*cols)))
    return fleet_stats(both, params)


def fleet_online_approx(spark: SparkSession, tables_dir: str,
                        params: FleetParams = DEFAULT_PARAMS, lg_config_k: int = 14) -> DataFrame:
    """Approximate online and faulty device counts per window (HLL sketches)."""
    return approx_fleet_counts(inputs.messages(spark, tables_dir), params, lg_config_k)


def fleet_counts_fork_join(spark: SparkSession, tables_dir: str,
                           params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Online and faulty totals per window computed apart and inner-joined on
    window start (and on event time within the join tolerance) into rates.
    Windows without a faulty device give no row.

    Both branches read one device-window status.  Catalyst prunes the two
    branches differently, so they would not share a shuffle and the raw
    messages would be parsed twice; the status (one row per device and
    window, far smaller than the messages) is therefore written once to the
    shared checkpoint folder and both branches read it."""
    status = materialize(status_of(inputs.messages(spark, tables_dir), params),
                         "fleet_counts_fork_join")
    online = counts_of(status, params).select(
        "window_start", F.col("window_end").alias("_online_end"), "online_count")
    faulty = counts_of(status.where(F.col("is_faulty")), params).select(
        F.col("window_start").alias("_fault_start"), F.col("window_end").alias("_fault_end"),
        F.col("online_count").alias("fault_count"))
    tol = params.join_tolerance_ms
    joined = online.join(
        faulty,
        (online["window_start"] == faulty["_fault_start"])
        & faulty["_fault_end"].between(online["_online_end"] - tol, online["_online_end"] + tol),
        "inner")
    return joined.select(
        "window_start",
        (F.col("online_count") / F.lit(float(params.fleet_size))).alias("online_rate"),
        (F.col("fault_count") / F.col("online_count").cast("double")).alias("fault_rate"))


def device_online_periods(spark: SparkSession, tables_dir: str,
                          params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Each device's unbroken online periods, from the stream and the late
    files together, for uptime and outage reports."""
    columns = ["dev_id", "metric", "v", "t"]
    return online_periods(inputs.messages(spark, tables_dir).select(*columns).unionByName(
        inputs.late_messages(spark, tables_dir).select(*columns)), params=params)


def device_window_status(spark: SparkSession, tables_dir: str,
                         params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Per device and window: online, and whether it reported any fault."""
    return status_of(inputs.messages(spark, tables_dir), params)


def online_devices_per_window(spark: SparkSession, tables_dir: str,
                              params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Final number of distinct online devices per sliding window."""
    return online_totals(inputs.messages(spark, tables_dir), params)


def faulty_devices_per_window(spark: SparkSession, tables_dir: str,
                              params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Final number of distinct devices reporting a fault per sliding window;
    windows without a fault give no row."""
    return faulty_totals(inputs.messages(spark, tables_dir), params)


def device_fault_window_counts(spark: SparkSession, tables_dir: str,
                               params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Per device: windows online, windows with a fault, first faulty window
    (for maintenance lists)."""
    return per_device_counts(status_of(inputs.messages(spark, tables_dir), params))


def fleet_window_counts(spark: SparkSession, tables_dir: str,
                        params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Recount online and faulty devices per window from the stored
    per-device window status (repeats and null flags tolerated)."""
    return counts_of(inputs.device_windows(spark, tables_dir), params, already_distinct=False)


def device_windows_compaction(spark: SparkSession, tables_dir: str,
                              params: FleetParams = DEFAULT_PARAMS,
                              store_dir: str | None = None) -> DataFrame:
    """Compact the store's device windows to one row per device and window, in
    one step.  Every reader and later repair of the store sees the result."""
    kept = open_store(spark, tables_dir, store_dir, "device_windows_compaction", params)
    kept.compact(window_stats=False)
    return kept.stored_device_windows().select(*DEVICE_WINDOW_COLUMNS)


def telemetry_events_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in telemetry built from the shared events table (see the
    constants above), ts read as UTC."""
    ev = read_table(spark, tables_dir, "events").select("event_id", "ts", "user_id", "event_type")
    ms = F.expr("timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', CAST(ts AS TIMESTAMP_NTZ))")
    alive = F.col("event_type").isin(*EVENTS_ALIVE_TYPES)
    alive = F.coalesce(alive, F.lit(False))
    set_back = F.lit(0).cast("bigint")
    for rem, delta in sorted(EVENTS_SET_BACK_MS.items(), reverse=True):
        set_back = F.when(F.col("event_id") % 20 == rem, F.lit(delta).cast("bigint")).otherwise(set_back)
    step = EVENTS_COMPRESSION * 1000
    compressed = F.expr(f"(__ms - {EVENTS_ORIGIN_MS}L) div {step}L")
    return (ev.withColumn("__ms", ms).select(
        F.col("event_id").alias("arrival_seq"),
        F.concat(F.lit("dev-"), F.col("user_id").cast("string")).alias("dev_id"),
        F.concat(F.lit("s"), (F.col("event_id") % 4).cast("string")).alias("sensor_id"),
        F.when(alive, "alive").otherwise("temp").alias("metric"),
        F.when(F.col("event_type") == "error", "2")
         .when(F.col("event_type").isin("view", "click"), "1")
         .otherwise((F.col("event_id") % 5).cast("string")).alias("v"),
        F.when(alive, "state").otherwise("C").alias("unit"),
        (F.lit(EVENTS_ORIGIN_MS) + compressed * 1000 - set_back).alias("t")))


def fleet_health_events_view(spark: SparkSession, tables_dir: str,
                             params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """The batch flagship over the stand-in telemetry of the events table."""
    return fleet_stats(telemetry_events_view(spark, tables_dir), params)
