"""Fault diagnosis: what devices measured when they began to fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.operators.faults import fault_onsets, readings_at_onset
from fleetpulse.plans import inputs
from fleetpulse.plans.ingest import ACCEPTED_MESSAGES_SQL
from fleetpulse.sources.tables import materialize

FAULT_ONSET_READINGS_SQL = f"""
WITH messages AS MATERIALIZED ({ACCEPTED_MESSAGES_SQL}),
instants AS (SELECT dev_id, t, bool_or(v IS NOT DISTINCT FROM '2') AS is_faulty
             FROM messages WHERE metric = 'alive' GROUP BY dev_id, t),
followed AS (SELECT *, lag(is_faulty) OVER (PARTITION BY dev_id ORDER BY t) AS was_faulty FROM instants),
onsets AS (SELECT dev_id, t AS fault_t FROM followed WHERE is_faulty AND was_faulty IS NOT TRUE)
SELECT o.dev_id, o.fault_t, r.metric, r.t AS reading_t, r.sensor_id, r.v, r.unit
FROM onsets o LEFT JOIN (SELECT * FROM messages WHERE metric <> 'alive') r ON r.dev_id = o.dev_id AND r.t <= o.fault_t
QUALIFY row_number() OVER (PARTITION BY o.dev_id, o.fault_t, r.metric ORDER BY r.t DESC, r.arrival_seq) = 1
"""


def fault_onset_readings(spark: SparkSession, tables_dir: str, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """For each moment a device begins to report a fault, its latest reading of every
    other metric up to then, however old, to look for causes."""
    messages = materialize(inputs.messages(spark, tables_dir), "fault_onset_readings")
    return readings_at_onset(messages, fault_onsets(messages, params), params)
