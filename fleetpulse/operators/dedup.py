"""Removing repeated deliveries and collapsing repeated late lines.

All of these are single aggregations: partial aggregation merges copies on
the map side, so even a group of copies holding a large share of the rows
reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.operators.heartbeats import is_fault
from fleetpulse.schemas import TELEMETRY_FIELDS


def first_arrivals(messages: DataFrame) -> DataFrame:
    """One row per group of copies (equal six fields, null equal to null),
    the one with the smallest arrival_seq."""
    return (messages.groupBy(*TELEMETRY_FIELDS)
            .agg(F.min("arrival_seq").alias("arrival_seq"))
            .select("arrival_seq", *TELEMETRY_FIELDS))


def distinct_with_copies(rows: DataFrame) -> DataFrame:
    """One row per distinct six-field content with the number of copies."""
    return rows.groupBy(*TELEMETRY_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def device_instants(rows: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per (dev_id, t); faulty if any copy reports a fault."""
    return (rows.groupBy("dev_id", "t")
            .agg(F.bool_or(is_fault(params)).alias("is_faulty")))


def counts_by_instant(rows: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Per exact millisecond: messages and fault messages (not devices)."""
    return (rows.groupBy("t")
            .agg(F.count(F.lit(1)).alias("late_online"),
                 F.count_if(is_fault(params)).alias("late_fault")))
