"""Streaming jobs as runnable functions.

Each function ``(spark, tables_dir)`` reads the raw message table (or late
lines) of a data folder as a file stream, runs the query with an
``availableNow`` trigger so it processes everything present and stops, and
returns the query's final output read back from where it was written.  The
same ``run_*`` functions take any streaming DataFrame (Kafka in production)
and a work folder; running again with the same work folder resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.functions.time import utc_date_of_ms
from fleetpulse.operators.watermark import DEFAULT_BUCKET_SPAN
from fleetpulse.operators.windows import device_window_status
from fleetpulse.plans.fleet_store import FleetStore
from fleetpulse.schemas import STATS_COLUMNS
from fleetpulse.session import new_run_dir
from fleetpulse.sources.late_lines import decode_lines
from fleetpulse.sources.messages import MESSAGE_FIELDS, REJECT_FIELDS, decode_messages
from fleetpulse.sources.tables import spread, table_path
from fleetpulse.streaming import fsutil
from fleetpulse.streaming.fleet_stream import FleetStreamJob, batch_id_text
from fleetpulse.streaming.sources import late_line_file_stream, message_file_stream

RAW_COLUMNS = ["topic_partition", "partition_offset", "received_at", "message_key", "payload"]


def _messages_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    return message_file_stream(spark, table_path(tables_dir, "device_messages"), max_files)


# -- the fleet-health stream and its side outputs ---------------------------

def run_fleet_stream(spark: SparkSession, messages: DataFrame, work_dir: str,
                     params: FleetParams = DEFAULT_PARAMS, outputs=None,
                     bucket_span: int | None = DEFAULT_BUCKET_SPAN) -> FleetStreamJob:
    """Run the fleet-health stream over ``messages`` until no input is left."""
    from fleetpulse.streaming.fleet_stream import ALL_OUTPUTS
    job = FleetStreamJob(spark, work_dir, params, outputs or ALL_OUTPUTS, bucket_span)
    job.run(messages)
    return job


def _fleet_job(spark: SparkSession, tables_dir: str, name: str, outputs: set[str],
               params: FleetParams) -> FleetStreamJob:
    return run_fleet_stream(spark, _messages_stream(spark, tables_dir),
                            new_run_dir(spark, name), params, frozenset(outputs))


def fleet_health_stream(spark: SparkSession, tables_dir: str,
                        params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Per closed window: online and faulty device counts and rates from the
    message stream, each window emitted once (revision 0 of the store)."""
    job = _fleet_job(spark, tables_dir, "fleet_health_stream", {"stats", "late"}, params)
    return job.stats()


def late_data_capture_stream(spark: SparkSession, tables_dir: str,
                             params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Heartbeats that missed any of their windows, as captured for backfill
    (the comma-separated files sit beside the returned records)."""
    job = _fleet_job(spark, tables_dir, "late_data_capture_stream", {"capture"}, params)
    return job.captured()


def device_window_status_stream(spark: SparkSession, tables_dir: str,
                                params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Per-device window status, appended once per closed window."""
    job = _fleet_job(spark, tables_dir, "device_window_status_stream", {"device_windows"}, params)
    return job.device_windows()


def device_silence_alerts(spark: SparkSession, tables_dir: str,
                          params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Maintenance alerts: devices online in one window and absent from the
    next, each issued once, when that next window closes."""
    return _fleet_job(spark, tables_dir, "device_silence_alerts", {"alerts"}, params).alerts()


def online_fault_join_stream(spark: SparkSession, tables_dir: str,
                             params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Per closed window with a fault: online and faulty totals from two
    branches joined within the event-time tolerance, as rates."""
    job = _fleet_job(spark, tables_dir, "online_fault_join_stream", {"fork_join"}, params)
    return job.fork_join()


def online_running_totals_stream(spark: SparkSession, tables_dir: str,
                                 params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Running distinct online devices per window; the last update of each."""
    job = _fleet_job(spark, tables_dir, "online_running_totals_stream", {"running_totals"}, params)
    return job.latest_totals().select("window_start", "window_end", "online_count")


def faulty_running_totals_stream(spark: SparkSession, tables_dir: str,
                                 params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Running distinct faulty devices per window; the last update of each
    window that has a fault."""
    job = _fleet_job(spark, tables_dir, "faulty_running_totals_stream", {"running_totals"}, params)
    return (job.latest_totals().where(F.col("fault_count") > 0)
            .select("window_start", "window_end", "fault_count"))


def fleet_health_live_and_repaired(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                                   params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """The whole job on one store: the live stream stores each window it closes and
    sets late heartbeats aside; the repair merges them and restates their windows.

    Closed windows end up as if no heartbeat had been late.  Run again with the same
    ``store_dir``, it goes on where it stopped."""
    root = store_dir or new_run_dir(spark, "fleet_health_live_and_repaired")
    kept = FleetStore(spark, f"{root}/store", params)
    FleetStreamJob(spark, f"{root}/stream", params, frozenset(), kept=kept).run(_messages_stream(spark, tables_dir))
    kept.repair_late_windows()
    return kept.stats().select(*STATS_COLUMNS)


# -- raw stream reading and archiving ----------------------------------------

def run_stream_source(spark: SparkSession, messages: DataFrame, work_dir: str) -> DataFrame:
    """Copy raw records to a Parquet sink; the file sink's log and the
    checkpoint make every record land exactly once across restarts."""
    out = f"{work_dir}/records"
    query = (messages.select(*RAW_COLUMNS).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(messages.select(*RAW_COLUMNS).schema).parquet(out)


def telemetry_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record of the message stream, read once from the earliest
    offsets, values unchanged."""
    return run_stream_source(spark, _messages_stream(spark, tables_dir),
                             new_run_dir(spark, "telemetry_stream_source"))


def run_archive(spark: SparkSession, messages: DataFrame, work_dir: str) -> DataFrame:
    """Parse each micro-batch once and archive accepted messages in a table
    partitioned by event_date (UTC date of t); rejects go to their own
    table.  Partitions are written per batch id with dynamic overwrite, so a
    re-executed batch replaces exactly its own files."""
    archive, rejects = f"{work_dir}/archive", f"{work_dir}/rejects"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        wid = batch_id_text(batch_id)
        places = ["topic_partition", "partition_offset"]
        # Only rejects keep their payload, which would be most of what is held between the two writes.
        decoded = decode_messages(spread(batch.select("arrival_seq", *places, "payload"))).select(
            *places, *MESSAGE_FIELDS, "reason",
            F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")).persist()
        try:
            (decoded.where(F.col("reason").isNull())
             .select("arrival_seq", *places, *MESSAGE_FIELDS[1:])
             .withColumn("event_date", utc_date_of_ms(F.col("t")))
             .withColumn("write_id", F.lit(wid))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_date", "write_id").parquet(archive))
            (decoded.where(F.col("reason").isNotNull()).select(*REJECT_FIELDS)
             .write.mode("overwrite").parquet(f"{rejects}/write_id={wid}"))
        finally:
            decoded.unpersist()

    query = (messages.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not fsutil.exists(spark, archive):
        return spark.createDataFrame([], "arrival_seq bigint, topic_partition int, partition_offset bigint, "
                                         "dev_id string, sensor_id string, metric string, v string, "
                                         "unit string, t bigint, event_date date")
    return spark.read.parquet(archive).select(
        "arrival_seq", "topic_partition", "partition_offset", *MESSAGE_FIELDS[1:],
        F.col("event_date").cast("date").alias("event_date"))


def telemetry_stream_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive of every accepted message, partitioned by event date."""
    return run_archive(spark, _messages_stream(spark, tables_dir),
                       new_run_dir(spark, "telemetry_stream_archive"))


# How long a message is remembered after a copy of it arrived, by receive time.
DEDUP_HORIZON_MS = 3_600_000


def run_message_dedup(spark: SparkSession, messages: DataFrame, work_dir: str,
                      horizon_ms: int = DEDUP_HORIZON_MS) -> DataFrame:
    """Drop redelivered copies (equal six fields), and nothing else.

    A batch keeps the first arrival of each message and removes those seen
    before.  What was seen is stored in folders by receive time, and only those
    of the last ``horizon_ms`` are read, so the memory needed stays bounded.
    The event time plays no part: a device clock far ahead expires nothing."""
    keys = MESSAGE_FIELDS[1:]
    remembered: list[tuple[int, str]] = []  # what this run wrote: (span, folder)
    seen, out = f"{work_dir}/seen", f"{work_dir}/messages"
    span = F.lit(horizon_ms)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = decode_messages(batch).where(F.col("reason").isNull())
        arrived = rows.groupBy(*keys).agg(F.min("arrival_seq").alias("arrival_seq"),
                                          F.max("received_at").alias("_clock"))
        arrived = arrived.persist()
        try:
            clock = arrived.agg(F.floor(F.max(F.unix_millis("_clock")) / span)).first()[0]
            earlier = [int(n.split("=")[1]) for n in fsutil.list_names(spark, seen)
                       if n.startswith("span=")] if fsutil.exists(spark, seen) else []
            newest = max([*earlier, clock if clock is not None else 0])
            fresh = arrived
            if earlier:
                known = (spark.read.parquet(seen)
                         .where((F.col("span") >= max(earlier) - 1) & (F.col("batch") < batch_id))
                         .select(*(F.col(k).alias(f"_{k}") for k in keys)).distinct())
                same = F.lit(True)
                for k in keys:
                    same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
                fresh = arrived.join(known, same, "left_anti")
            (fresh.select(*MESSAGE_FIELDS).write.mode("overwrite").parquet(f"{out}/batch={batch_id}"))
            (arrived.select(*keys).withColumn("span", F.lit(newest)).withColumn("batch", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("span", "batch").parquet(seen))
            remembered.append((newest, f"{seen}/span={newest}/batch={batch_id}"))
            for span_written, folder in remembered:
                if span_written < newest - 1:
                    fsutil.delete(spark, folder)
            remembered[:] = [r for r in remembered if r[0] >= newest - 1]
        finally:
            arrived.unpersist()

    query = (messages.writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    schema = ("arrival_seq bigint, dev_id string, sensor_id string, metric string, "
              "v string, unit string, t bigint")
    if not fsutil.exists(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(out)


def stream_message_dedup(spark: SparkSession, tables_dir: str,
                         horizon_ms: int = DEDUP_HORIZON_MS) -> DataFrame:
    """Streaming removal of redelivered messages that loses no distinct one."""
    return run_message_dedup(spark, _messages_stream(spark, tables_dir),
                             new_run_dir(spark, "stream_message_dedup"), horizon_ms)


# -- streaming backfill -------------------------------------------------------

def run_backfill_stream(kept: FleetStore, late_lines: DataFrame, work_dir: str) -> FleetStore:
    """Merge each micro-batch of late lines into the store and restate the windows
    it touches.  A file delivered twice, a retried batch or a restart changes no count."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        kept.merge_batch(device_window_status(decode_lines(batch).where("reason IS NULL"), kept.params), work_dir, batch_id)

    query = (late_lines.writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return kept


def backfill_stats_stream(spark: SparkSession, tables_dir: str,
                          params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Late files applied as they arrive; returns the statistics readers see."""
    work = new_run_dir(spark, "backfill_stats_stream")
    kept = FleetStore(spark, f"{work}/store", params, device_windows=table_path(tables_dir, "device_windows"))
    kept.state_windows()
    run_backfill_stream(kept, late_line_file_stream(spark, table_path(tables_dir, "late_lines")), work)
    return kept.stats().select(*STATS_COLUMNS)


def _expected_sql() -> dict[str, str]:
    """DuckDB statements of the final results, over the raw tables."""
    from fleetpulse.plans.backfill import BACKFILL_STATS_EXACT_SQL
    from fleetpulse.plans.health import FLEET_HEALTH_BATCH_SQL, FLOOR_MINUTE
    from fleetpulse.plans.ingest import ACCEPTED_MESSAGES_SQL, DECODED_MESSAGES_SQL

    marked = f"""
      SELECT *, greatest(0, coalesce(max(t) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING
                                                    AND 1 PRECEDING), 0)) - 10000 AS watermark
      FROM ({ACCEPTED_MESSAGES_SQL})"""
    counting = f"""
      SELECT dev_id, window_start, window_start + 180000 AS window_end,
             bool_or(v IS NOT DISTINCT FROM '2') AS is_faulty
      FROM (SELECT dev_id, v, watermark, ({FLOOR_MINUTE} - k) * 60000 AS window_start
            FROM ({marked}), range(3) AS r(k) WHERE metric = 'alive' AND dev_id IS NOT NULL)
      WHERE window_start + 180000 - 1 > watermark
      GROUP BY dev_id, window_start"""
    closed = f"SELECT * FROM ({counting}) WHERE window_end <= (SELECT greatest(0, max(t)) - 10000 FROM ({ACCEPTED_MESSAGES_SQL}))"
    stats = """
      SELECT count(*) / 2000.0 AS online_rate,
             count(*) FILTER (WHERE is_faulty) / CAST(count(*) AS DOUBLE) AS fault_rate,
             count(*) AS online_count, count(*) FILTER (WHERE is_faulty) AS fault_count,
             CAST(2000 AS BIGINT) AS fleet_size, window_start, window_start + 180000 AS window_end
      FROM ({rows}) GROUP BY window_start"""
    missed = (f"CAST(({FLOOR_MINUTE} * 60000 + 180000 - 1 <= watermark)::INT "
              f"+ ({FLOOR_MINUTE} * 60000 + 120000 - 1 <= watermark)::INT "
              f"+ ({FLOOR_MINUTE} * 60000 + 60000 - 1 <= watermark)::INT AS INTEGER)")
    return {
        "fleet_health_stream": stats.format(rows=closed),
        "device_window_status_stream": closed,
        "fleet_health_live_and_repaired": f"""
          SELECT * FROM ({FLEET_HEALTH_BATCH_SQL})
          WHERE window_end <= (SELECT greatest(0, max(t)) - 10000 FROM ({ACCEPTED_MESSAGES_SQL}))""",
        "device_silence_alerts": f"""
          SELECT dev_id, window_start, window_end FROM ({closed}) w
          WHERE window_end + 60000 <= (SELECT greatest(0, max(t)) - 10000 FROM ({ACCEPTED_MESSAGES_SQL}))
            AND NOT EXISTS (SELECT 1 FROM ({closed}) n
                            WHERE n.dev_id = w.dev_id AND n.window_start = w.window_start + 60000)""",
        "online_fault_join_stream": f"""
          SELECT window_start, online_count / 2000.0 AS online_rate,
                 fault_count / CAST(online_count AS DOUBLE) AS fault_rate
          FROM ({stats.format(rows=closed)}) WHERE fault_count > 0""",
        "online_running_totals_stream": f"""
          SELECT window_start, window_start + 180000 AS window_end, count(*) AS online_count
          FROM ({counting}) GROUP BY window_start""",
        "faulty_running_totals_stream": f"""
          SELECT window_start, window_start + 180000 AS window_end, count(*) AS fault_count
          FROM ({counting}) WHERE is_faulty GROUP BY window_start""",
        "late_data_capture_stream": f"""
          SELECT arrival_seq, dev_id, sensor_id, metric, v, unit, t, {missed} AS missed_windows
          FROM ({marked}) WHERE metric = 'alive' AND {missed} >= 1""",
        "telemetry_stream_source": """
          SELECT topic_partition, partition_offset, received_at, message_key, payload FROM device_messages""",
        "telemetry_stream_archive": f"""
          SELECT d.arrival_seq, m.topic_partition, m.partition_offset, d.dev_id, d.sensor_id, d.metric,
                 d.v, d.unit, d.t, CAST(make_timestamp(d.t * 1000) AS DATE) AS event_date
          FROM ({DECODED_MESSAGES_SQL}) d JOIN device_messages m USING (arrival_seq)
          WHERE d.reason IS NULL""",
        "backfill_stats_stream": BACKFILL_STATS_EXACT_SQL,
    }


STREAM_RESULT_SQL = _expected_sql()
FLEET_HEALTH_STREAM_SQL = STREAM_RESULT_SQL["fleet_health_stream"]
FLEET_HEALTH_LIVE_AND_REPAIRED_SQL = STREAM_RESULT_SQL["fleet_health_live_and_repaired"]
DEVICE_WINDOW_STATUS_STREAM_SQL = STREAM_RESULT_SQL["device_window_status_stream"]
DEVICE_SILENCE_ALERTS_SQL = STREAM_RESULT_SQL["device_silence_alerts"]
ONLINE_FAULT_JOIN_STREAM_SQL = STREAM_RESULT_SQL["online_fault_join_stream"]
ONLINE_RUNNING_TOTALS_STREAM_SQL = STREAM_RESULT_SQL["online_running_totals_stream"]
FAULTY_RUNNING_TOTALS_STREAM_SQL = STREAM_RESULT_SQL["faulty_running_totals_stream"]
LATE_DATA_CAPTURE_STREAM_SQL = STREAM_RESULT_SQL["late_data_capture_stream"]
TELEMETRY_STREAM_SOURCE_SQL = STREAM_RESULT_SQL["telemetry_stream_source"]
TELEMETRY_STREAM_ARCHIVE_SQL = STREAM_RESULT_SQL["telemetry_stream_archive"]
BACKFILL_STATS_STREAM_SQL = STREAM_RESULT_SQL["backfill_stats_stream"]
