"""Late-data jobs: the watermark each message saw on arrival, which
heartbeats missed which windows, and what that cost the on-time figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.functions.windows import window_missed, with_windows
from fleetpulse.operators.delays import delay_quantiles
from fleetpulse.operators.heartbeats import heartbeats, is_fault
from fleetpulse.operators.total_order import with_earlier_max
from fleetpulse.operators.watermark import (
    DEFAULT_BUCKET_SPAN, late_data_split as classify, with_arrival_watermark)
from fleetpulse.operators.windows import device_window_status
from fleetpulse.plans import inputs
from fleetpulse.plans.health import FLOOR_MINUTE
from fleetpulse.plans.ingest import ACCEPTED_LINES_SQL, ACCEPTED_MESSAGES_SQL
from fleetpulse.sources.messages import decode_messages
from fleetpulse.sources.tables import materialize, spread

EVENT_TIME_WATERMARK_SQL = f"""
SELECT arrival_seq, t,
       greatest(0, coalesce(max(t) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 10000
         AS watermark
FROM ({ACCEPTED_MESSAGES_SQL})
"""

# A record's clock is the latest receive time in its partition so far.
TOPIC_REPLAY_WATERMARK_SQL = f"""
WITH clocked AS (
  SELECT arrival_seq, topic_partition, partition_offset,
         max(epoch_us(received_at) // 1000) OVER (PARTITION BY topic_partition ORDER BY partition_offset) AS clock
  FROM device_messages),
placed AS (
  SELECT c.*, m.t, row_number() OVER replay AS position,
         max(m.t) OVER (replay ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM clocked c LEFT JOIN ({ACCEPTED_MESSAGES_SQL}) m USING (arrival_seq)
  WINDOW replay AS (ORDER BY clock, topic_partition, partition_offset, arrival_seq))
SELECT arrival_seq, topic_partition, partition_offset, position, greatest(0, coalesce(earlier, 0)) - 10000 AS watermark
FROM placed
"""

LATE_DATA_SPLIT_SQL = f"""
WITH wm AS (
  SELECT *, greatest(0, coalesce(max(t) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 10000
            AS watermark
  FROM ({ACCEPTED_MESSAGES_SQL}))
SELECT arrival_seq, dev_id, v, t, watermark,
       CAST(({FLOOR_MINUTE} * 60000 + 180000 - 1 <= watermark)::INT
          + ({FLOOR_MINUTE} * 60000 + 120000 - 1 <= watermark)::INT
          + ({FLOOR_MINUTE} * 60000 + 60000 - 1 <= watermark)::INT AS INTEGER) AS missed_windows,
       ({FLOOR_MINUTE} * 60000 + 180000 - 1 <= watermark) AS is_late
FROM wm WHERE metric = 'alive'
"""

LATE_SIDE_OUTPUT_SQL = f"""
SELECT m.arrival_seq, m.dev_id, m.sensor_id, m.metric, m.v, m.unit, m.t
FROM ({ACCEPTED_MESSAGES_SQL}) m JOIN ({LATE_DATA_SPLIT_SQL}) s USING (arrival_seq)
WHERE s.missed_windows = 3
"""

LATE_ROWS_BY_DEVICE_SQL = f"""
SELECT dev_id, count(*) AS heartbeats,
       count(*) FILTER (WHERE missed_windows IN (1, 2)) AS partly_late,
       count(*) FILTER (WHERE missed_windows = 3) AS fully_late
FROM ({LATE_DATA_SPLIT_SQL}) GROUP BY dev_id
"""

# Per device and window: its status over all heartbeats, and over those in time for the window.
ON_TIME_DEVICE_WINDOWS_SQL = f"""
SELECT dev_id, window_start,
       bool_or(v IS NOT DISTINCT FROM '2') AS f_all,
       bool_or(window_start + 180000 - 1 > watermark) AS on_time,
       bool_or(window_start + 180000 - 1 > watermark AND v IS NOT DISTINCT FROM '2') AS f_on_time
FROM (SELECT dev_id, ({FLOOR_MINUTE} - k) * 60000 AS window_start, v, watermark
      FROM ({LATE_DATA_SPLIT_SQL}), range(3) AS r(k) WHERE dev_id IS NOT NULL)
GROUP BY ALL
"""

LATE_IMPACT_BY_WINDOW_SQL = f"""
SELECT window_start, count(*) AS online_all, count(*) FILTER (WHERE on_time) AS online_on_time,
       count(*) FILTER (WHERE f_all) AS fault_all, count(*) FILTER (WHERE f_on_time) AS fault_on_time
FROM ({ON_TIME_DEVICE_WINDOWS_SQL}) GROUP BY window_start
"""

BACKFILL_GAP_AUDIT_SQL = f"""
WITH files AS (SELECT dev_id, ({FLOOR_MINUTE} - k) * 60000 AS window_start, bool_or(v IS NOT DISTINCT FROM '2') AS is_faulty
               FROM ({ACCEPTED_LINES_SQL}), range(3) AS r(k) WHERE metric = 'alive' GROUP BY ALL),
known AS (SELECT w.*, on_time OR f.dev_id IS NOT NULL AS online, f_on_time OR coalesce(f.is_faulty, FALSE) AS is_faulty
          FROM ({ON_TIME_DEVICE_WINDOWS_SQL}) w LEFT JOIN files f USING (dev_id, window_start))
SELECT dev_id, window_start, window_start + 180000 AS window_end, CASE WHEN online THEN 'fault' ELSE 'online' END AS lost
FROM known WHERE NOT online OR (f_all AND NOT is_faulty)
"""


def _decoded_for_watermark(spark: SparkSession, tables_dir: str, columns: list[str],
                          label: str) -> DataFrame:
    """Accepted messages with the given columns, written once.

    The arrival watermark reads its input twice (per-bucket maxima and the
    running maximum inside buckets); writing the few decoded columns once is
    cheaper than decoding every JSON payload twice."""
    return materialize(inputs.messages(spark, tables_dir).select(*columns), label)


def event_time_watermark(spark: SparkSession, tables_dir: str,
                         params: FleetParams = DEFAULT_PARAMS,
                         bucket_span: int | None = DEFAULT_BUCKET_SPAN) -> DataFrame:
    """The watermark each accepted message saw on arrival (every metric
    counts, in arrival_seq order)."""
    msgs = _decoded_for_watermark(spark, tables_dir, ["arrival_seq", "t"], "event_time_watermark")
    return (with_arrival_watermark(msgs, params, bucket_span=bucket_span)
            .select("arrival_seq", "t", "watermark"))


def topic_replay_watermark(spark: SparkSession, tables_dir: str,
                           params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Every record of an archived topic with its place in one fixed order across
    the partitions, and the watermark it meets there.

    A topic keeps order only within a partition.  A record's clock is the latest
    receive time, in milliseconds, that its partition has shown up to its offset;
    records are replayed by clock, partition and offset.  Unusable payloads have a
    place too, but do not move the watermark."""
    raw = inputs.raw_messages(spark, tables_dir).select(
        "arrival_seq", "topic_partition", "partition_offset", "received_at", "payload")
    same_offset = Window.partitionBy("topic_partition", "partition_offset")
    records = materialize(decode_messages(spread(raw)).select(
        "arrival_seq", "topic_partition", "partition_offset", F.when(F.col("reason").isNull(), F.col("t")).alias("t"),
        F.max(F.unix_millis("received_at")).over(same_offset).alias("received")), "topic-records")
    clocked = with_earlier_max(records, "received", ["partition_offset", "arrival_seq"], ("topic_partition",)) \
        .select("arrival_seq", "topic_partition", "partition_offset", "t", F.greatest("received", "earlier").alias("clock"))
    replayed = with_earlier_max(clocked, "t", ["clock", "topic_partition", "partition_offset", "arrival_seq"])
    return replayed.select("arrival_seq", "topic_partition", "partition_offset", "position",
                           (F.greatest(F.lit(0), "earlier") - F.lit(params.delay_ms)).alias("watermark"))


def late_data_split(spark: SparkSession, tables_dir: str,
                    params: FleetParams = DEFAULT_PARAMS,
                    bucket_span: int | None = DEFAULT_BUCKET_SPAN) -> DataFrame:
    """Every accepted heartbeat with how many of its windows had closed when
    it arrived; is_late means all of them."""
    msgs = _decoded_for_watermark(spark, tables_dir, ["arrival_seq", "dev_id", "metric", "v", "t"],
                                 "late_data_split")
    return (classify(msgs, params, bucket_span)
            .select("arrival_seq", "dev_id", "v", "t", "watermark", "missed_windows", "is_late"))


def late_side_output(spark: SparkSession, tables_dir: str,
                     params: FleetParams = DEFAULT_PARAMS,
                     bucket_span: int | None = DEFAULT_BUCKET_SPAN) -> DataFrame:
    """Heartbeats that arrived after all their windows had closed."""
    msgs = _decoded_for_watermark(spark, tables_dir, list(inputs.MESSAGE_COLUMNS), "late_side_output")
    return (classify(msgs, params, bucket_span).where(F.col("is_late"))
            .select("arrival_seq", "dev_id", "sensor_id", "metric", "v", "unit", "t"))


def late_rows_by_device(spark: SparkSession, tables_dir: str,
                        params: FleetParams = DEFAULT_PARAMS,
                        bucket_span: int | None = DEFAULT_BUCKET_SPAN) -> DataFrame:
    """Per device: heartbeats, and how many arrived partly or fully late."""
    split = late_data_split(spark, tables_dir, params, bucket_span)
    n = params.windows_per_event
    return (split.groupBy("dev_id")
            .agg(F.count(F.lit(1)).alias("heartbeats"),
                 F.count_if(F.col("missed_windows").between(1, n - 1)).alias("partly_late"),
                 F.count_if(F.col("missed_windows") == n).alias("fully_late")))


def on_time_device_windows(classified: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Per (device, window) of heartbeats that carry a ``watermark``: online
    and faulty over all heartbeats, and over those that did not miss the
    window."""
    rows = (classified.where(F.col("dev_id").isNotNull())
            .select("dev_id", "t", "watermark", is_fault(params).alias("_fault")))
    windowed = with_windows(rows, "t", params)
    on_time = ~window_missed(F.col("window_end"), F.col("watermark"))
    return (windowed.groupBy("dev_id", "window_start")
            .agg(F.bool_or("_fault").alias("fault_all"),
                 F.bool_or(on_time).alias("online_on_time"),
                 F.bool_or(on_time & F.col("_fault")).alias("fault_on_time")))


def late_impact_by_window(spark: SparkSession, tables_dir: str,
                          params: FleetParams = DEFAULT_PARAMS,
                          bucket_span: int | None = DEFAULT_BUCKET_SPAN) -> DataFrame:
    """Per window: complete counts next to on-time counts, i.e. what a
    backfill must repair."""
    msgs = _decoded_for_watermark(spark, tables_dir, ["arrival_seq", "dev_id", "metric", "v", "t"],
                                 "late_impact_by_window")
    status = on_time_device_windows(classify(msgs, params, bucket_span), params)
    return (status.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("online_all"),
                 F.count_if("online_on_time").alias("online_on_time"),
                 F.count_if("fault_all").alias("fault_all"),
                 F.count_if("fault_on_time").alias("fault_on_time")))


def unrestored_windows(on_time: DataFrame, from_files: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """The device windows that ``on_time_device_windows`` finds incomplete and the
    device status ``from_files`` does not complete: ``lost`` is "online" if neither
    shows the device, "fault" if neither shows its fault."""
    incomplete = on_time.where(~F.col("online_on_time") | (F.col("fault_all") & ~F.col("fault_on_time")))
    known = incomplete.join(from_files.select("dev_id", "window_start", "is_faulty"), ["dev_id", "window_start"], "left")
    online = F.col("online_on_time") | F.col("is_faulty").isNotNull()
    faulty = F.col("fault_on_time") | F.coalesce("is_faulty", F.lit(False))
    return known.where(~online | (F.col("fault_all") & ~faulty)).select(
        "dev_id", "window_start", (F.col("window_start") + F.lit(params.window_ms)).alias("window_end"),
        F.when(online, "fault").otherwise("online").alias("lost"))


def backfill_gap_audit(spark: SparkSession, tables_dir: str, params: FleetParams = DEFAULT_PARAMS,
                       bucket_span: int | None = DEFAULT_BUCKET_SPAN) -> DataFrame:
    """Device windows that stay wrong even after a backfill, because the late
    heartbeats that would repair them are in no late file."""
    msgs = _decoded_for_watermark(spark, tables_dir, ["arrival_seq", "dev_id", "metric", "v", "t"], "backfill_gap_audit")
    return unrestored_windows(on_time_device_windows(classify(msgs, params, bucket_span), params),
                              device_window_status(inputs.late_messages(spark, tables_dir), params), params)


def late_delay_quantiles(spark: SparkSession, tables_dir: str,
                         params: FleetParams = DEFAULT_PARAMS, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of receipt: heartbeat count and approximate delivery
    delay quantiles, to choose the watermark delay."""
    hb = heartbeats(inputs.messages(spark, tables_dir, extra_cols=["received_at"]), params)
    return delay_quantiles(hb, accuracy)
