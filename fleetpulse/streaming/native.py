"""The fleet-health stream on Spark's built-in event-time machinery.

``withWatermark`` plus two chained windowed aggregations in append mode:
per (window, device) whether it was online and faulty, then per window the
counts.  Spark keeps the aggregation state and evicts a window once the
watermark passes its end, emitting it once.  This is cheaper than the
arrival-order job (no carried state, no side outputs) but Spark decides
lateness per micro-batch, so which late rows count can depend on where
batches are cut.

The heartbeat filter is written so that Catalyst cannot move it ahead of the
watermark: every accepted message, of any metric, must advance event time,
or the last windows would never close once heartbeats stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.functions.rates import fault_rate, online_rate
from fleetpulse.operators.heartbeats import is_fault
from fleetpulse.schemas import STATS, STATS_COLUMNS
from fleetpulse.session import new_run_dir
from fleetpulse.sources.messages import MESSAGE_FIELDS, decode_messages
from fleetpulse.sources.tables import table_path
from fleetpulse.streaming import fsutil
from fleetpulse.streaming.sinks import start_sink
from fleetpulse.streaming.sources import message_file_stream

# Event times outside this range cannot be timestamps; such rows carry no
# event time and are left out.
_MAX_EVENT_MS = 1 << 53


def native_fleet_stats(messages: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Streaming statistics per closed window from raw messages."""
    accepted = decode_messages(messages).where(F.col("reason").isNull()).select(*MESSAGE_FIELDS)
    timed = (accepted
             .withColumn("event_time", F.when(F.abs(F.col("t")) < F.lit(_MAX_EVENT_MS),
                                              F.timestamp_millis(F.col("t"))))
             .withWatermark("event_time", f"{params.delay_ms} milliseconds"))
    # CASE keeps the metric test from being pushed below the watermark.
    beats = timed.where(F.when(F.col("metric") == params.heartbeat_metric, F.col("event_time"))
                        .isNotNull() & F.col("dev_id").isNotNull())
    size, slide = f"{params.window_ms} milliseconds", f"{params.slide_ms} milliseconds"
    per_device = (beats.groupBy(F.window("event_time", size, slide), "dev_id")
                  .agg(F.bool_or(is_fault(params)).alias("is_faulty")))
    per_window = (per_device.groupBy("window")
                  .agg(F.count(F.lit(1)).alias("online_count"),
                       F.count_if("is_faulty").alias("fault_count")))
    return (per_window
            .withColumn("window_start", F.unix_millis(F.col("window.start")))
            .withColumn("window_end", F.unix_millis(F.col("window.end")))
            .withColumn("fleet_size", F.lit(params.fleet_size).cast("bigint"))
            .withColumn("online_rate", online_rate(F.col("online_count"), F.col("fleet_size")))
            .withColumn("fault_rate", fault_rate(F.col("fault_count"), F.col("online_count")))
            .select(*STATS_COLUMNS))


def run_native_fleet_stream(spark: SparkSession, messages: DataFrame, work_dir: str,
                            params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Run to the end of the input (append mode, Parquet sink) and return
    the emitted windows."""
    out = f"{work_dir}/stats"
    query = start_sink(native_fleet_stats(messages, params), "parquet", f"{work_dir}/checkpoint",
                       path=out, available_now=True)
    query.awaitTermination()
    if not fsutil.exists(spark, out):
        return spark.createDataFrame([], STATS)
    return spark.read.schema(STATS).parquet(out)


def fleet_health_native_stream(spark: SparkSession, tables_dir: str,
                               params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """The flagship stream on Spark's own watermark and window aggregation."""
    stream = message_file_stream(spark, table_path(tables_dir, "device_messages"))
    return run_native_fleet_stream(spark, stream, new_run_dir(spark, "fleet_health_native_stream"), params)
