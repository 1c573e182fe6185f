"""Data-quality checks on stored statistics and unusable input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetpulse.config import DEFAULT_PARAMS, FleetParams

RATE_TOLERANCE = 1e-9


def _rate_off(actual: Column, numerator: Column, denominator: Column) -> Column:
    """True when a stored rate is null or differs by more than the relative
    tolerance from numerator / denominator (a zero denominator mismatches)."""
    expected = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    far = F.abs(actual - expected) > F.lit(RATE_TOLERANCE) * F.abs(expected)
    return (actual.isNull() | (denominator == 0) | expected.isNull()
            | F.coalesce(far, F.lit(True)))


def stats_check_reason(params: FleetParams = DEFAULT_PARAMS) -> Column:
    """First failed check of a stored statistics row, null if it passes."""
    ws, we = F.col("window_start"), F.col("window_end")
    online, fault, fleet = F.col("online_count"), F.col("fault_count"), F.col("fleet_size")
    length = F.try_subtract(we, ws)
    return (F.when(F.pmod(ws, F.lit(params.slide_ms)) != 0, F.lit("misaligned"))
            .when(length.isNull() | (length != F.lit(params.window_ms)), F.lit("bad_bounds"))
            .when((online < 0) | (fault < 0) | (fault > online), F.lit("bad_counts"))
            .when((fleet <= 0) | (online > fleet), F.lit("over_fleet"))
            .when(_rate_off(F.col("online_rate"), online, fleet)
                  | _rate_off(F.col("fault_rate"), fault, online), F.lit("rate_mismatch")))


def validate_stats(stored: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct stored rows with ``reason`` (null when every check passes)."""
    return stored.distinct().withColumn("reason", stats_check_reason(params))


def count_reasons(rejects: DataFrame, source: str) -> DataFrame:
    return (rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "reason", "rows"))
