"""Ingest jobs: decode messages and late lines, keep rejects apart, remove
repeated deliveries, pick heartbeats and assign windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.operators.dedup import distinct_with_copies, first_arrivals
from fleetpulse.operators.heartbeats import fault_heartbeats, heartbeats
from fleetpulse.operators.quality import count_reasons
from fleetpulse.operators.windows import sliding_windows as assign_windows
from fleetpulse.plans import inputs

# DuckDB statement of accepted and rejected messages over the raw
# ``device_messages`` table: one JSON object, devId a non-empty string or a
# number, t an integer (JSON integer or digit string) within 64 bits;
# number members keep their literal text.
DECODED_MESSAGES_SQL = r"""
SELECT arrival_seq, payload,
       CASE WHEN jp IS NULL THEN 'not_json'
            WHEN coalesce(NOT ((json_type(jp, '$.devId') = 'VARCHAR' AND json_extract_string(jp, '$.devId') <> '')
                      OR json_type(jp, '$.devId') IN ('BIGINT', 'UBIGINT', 'DOUBLE')), TRUE) THEN 'no_device'
            WHEN (CASE WHEN json_type(jp, '$.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(jp, '$.t')::VARCHAR AS BIGINT)
                       WHEN json_type(jp, '$.t') = 'VARCHAR' AND regexp_full_match(json_extract_string(jp, '$.t'), '[+-]?[0-9]+')
                            THEN TRY_CAST(json_extract_string(jp, '$.t') AS BIGINT) END) IS NULL THEN 'bad_time'
       END AS reason,
       CASE WHEN json_type(jp, '$.devId') = 'VARCHAR' THEN json_extract_string(jp, '$.devId')
            WHEN json_type(jp, '$.devId') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN coalesce(nullif(regexp_extract(jp, '"devId"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)', 1), ''),
                          json_extract(jp, '$.devId')::VARCHAR) END AS dev_id,
       {sId} AS sensor_id, {metric} AS metric, {v} AS v, {unit} AS unit,
       CASE WHEN json_type(jp, '$.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(jp, '$.t')::VARCHAR AS BIGINT)
            WHEN json_type(jp, '$.t') = 'VARCHAR' AND regexp_full_match(json_extract_string(jp, '$.t'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(jp, '$.t') AS BIGINT) END AS t
FROM (SELECT arrival_seq, payload,
             CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS jp
      FROM device_messages)
"""


def _member_sql(key: str) -> str:
    number = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    return (f"CASE WHEN json_type(jp, '$.{key}') = 'VARCHAR' THEN json_extract_string(jp, '$.{key}') "
            f"WHEN json_type(jp, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN coalesce(nullif(regexp_extract(jp, '\"{key}\"\\s*:\\s*{number}', 1), ''), "
            f"json_extract(jp, '$.{key}')::VARCHAR) "
            f"WHEN json_type(jp, '$.{key}') = 'NULL' THEN NULL "
            f"ELSE json_extract(jp, '$.{key}')::VARCHAR END")


DECODED_MESSAGES_SQL = DECODED_MESSAGES_SQL.format(
    sId=_member_sql("sId"), metric=_member_sql("metric"), v=_member_sql("v"), unit=_member_sql("unit"))

ACCEPTED_MESSAGES_SQL = f"""
SELECT arrival_seq, dev_id, sensor_id, metric, v, unit, t
FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NULL
"""

REJECTED_MESSAGES_SQL = f"""
SELECT arrival_seq, payload, reason FROM ({DECODED_MESSAGES_SQL}) WHERE reason IS NOT NULL
"""

# DuckDB statement of decoded late lines over the ``late_lines`` table.
DECODED_LINES_SQL = r"""
SELECT file_name, line_no, line,
       CASE WHEN len(string_split(line, ',')) < 6 THEN 'too_short'
            WHEN string_split(line, ',')[1] = '' THEN 'no_device'
            WHEN NOT regexp_full_match(string_split(line, ',')[6], '[+-]?[0-9]+')
                 OR TRY_CAST(string_split(line, ',')[6] AS BIGINT) IS NULL THEN 'bad_time' END AS reason,
       string_split(line, ',')[1] AS dev_id, string_split(line, ',')[2] AS sensor_id,
       string_split(line, ',')[3] AS metric, string_split(line, ',')[4] AS v,
       string_split(line, ',')[5] AS unit,
       CASE WHEN regexp_full_match(string_split(line, ',')[6], '[+-]?[0-9]+')
            THEN TRY_CAST(string_split(line, ',')[6] AS BIGINT) END AS t
FROM late_lines
"""

ACCEPTED_LINES_SQL = f"""
SELECT file_name, line_no, dev_id, sensor_id, metric, v, unit, t
FROM ({DECODED_LINES_SQL}) WHERE reason IS NULL
"""

REJECTED_LINES_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({DECODED_LINES_SQL}) WHERE reason IS NOT NULL
"""

REJECTS_BY_REASON_SQL = f"""
SELECT 'device_messages' AS source, reason, count(*) AS rows FROM ({REJECTED_MESSAGES_SQL}) GROUP BY reason
UNION ALL
SELECT 'late_lines' AS source, reason, count(*) AS rows FROM ({REJECTED_LINES_SQL}) GROUP BY reason
"""

FIRST_ARRIVALS_SQL = f"""
SELECT min(arrival_seq) AS arrival_seq, dev_id, sensor_id, metric, v, unit, t
FROM ({ACCEPTED_MESSAGES_SQL}) GROUP BY dev_id, sensor_id, metric, v, unit, t
"""

LATE_LINES_DEDUP_SQL = f"""
SELECT dev_id, sensor_id, metric, v, unit, t, count(*) AS copies
FROM ({ACCEPTED_LINES_SQL}) GROUP BY dev_id, sensor_id, metric, v, unit, t
"""

HEARTBEATS_SQL = f"SELECT * FROM ({ACCEPTED_MESSAGES_SQL}) WHERE metric = 'alive'"

FAULT_HEARTBEATS_SQL = f"SELECT * FROM ({ACCEPTED_MESSAGES_SQL}) WHERE metric = 'alive' AND v = '2'"

SLIDING_WINDOWS_SQL = f"""
SELECT arrival_seq, dev_id, metric, t,
       (floor(t / 60000)::BIGINT - k) * 60000 AS window_start,
       (floor(t / 60000)::BIGINT - k) * 60000 + 180000 AS window_end
FROM ({ACCEPTED_MESSAGES_SQL}), range(3) AS r(k)
"""


def ingest_json_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted stream messages as typed telemetry rows."""
    return inputs.messages(spark, tables_dir)


def ingest_json_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream messages that cannot be used, with the reason."""
    return inputs.message_rejects(spark, tables_dir)


def ingest_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted late-file lines as typed telemetry rows."""
    return inputs.late_messages(spark, tables_dir)


def ingest_late_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-file lines that cannot be used, with the reason."""
    return inputs.late_rejects(spark, tables_dir)


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable rows per source and reason, for data-quality monitoring."""
    return (count_reasons(inputs.message_rejects(spark, tables_dir), "device_messages")
            .unionByName(count_reasons(inputs.late_rejects(spark, tables_dir), "late_lines")))


def message_redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages without redelivered copies (first arrival kept)."""
    return first_arrivals(inputs.messages(spark, tables_dir))


def late_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct late messages with how many lines carried each."""
    return distinct_with_copies(inputs.late_messages(spark, tables_dir))


def filter_heartbeats(spark: SparkSession, tables_dir: str,
                      params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Accepted heartbeat messages, unchanged."""
    return heartbeats(inputs.messages(spark, tables_dir), params)


def filter_faults(spark: SparkSession, tables_dir: str,
                  params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Accepted heartbeats that report a fault, unchanged."""
    return fault_heartbeats(inputs.messages(spark, tables_dir), params)


def sliding_windows(spark: SparkSession, tables_dir: str,
                    params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Every accepted message once per window containing its event time."""
    return (assign_windows(inputs.messages(spark, tables_dir), params)
            .select("arrival_seq", "dev_id", "metric", "t", "window_start", "window_end"))
