"""Heartbeat and fault predicates.

A heartbeat has metric exactly ``alive`` (case-sensitive, no trimming); it
reports a fault when its reading is exactly the string ``2`` (so ``2.0``,
`` 2`` and null are not faults).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetpulse.config import DEFAULT_PARAMS, FleetParams


def is_heartbeat(params: FleetParams = DEFAULT_PARAMS, metric: str = "metric") -> Column:
    return F.col(metric).eqNullSafe(params.heartbeat_metric)


def is_fault(params: FleetParams = DEFAULT_PARAMS, value: str = "v") -> Column:
    """Null-safe, so a null reading gives false rather than null."""
    return F.col(value).eqNullSafe(params.fault_value)


def heartbeats(df: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Keep heartbeat rows, unchanged."""
    return df.where(is_heartbeat(params))


def fault_heartbeats(df: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Keep heartbeats that report a fault, unchanged."""
    return df.where(is_heartbeat(params) & is_fault(params))
