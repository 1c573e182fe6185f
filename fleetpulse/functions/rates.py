"""Online and fault rates.

online_rate = online devices / fleet size, fault_rate = faulty devices /
online devices.  Neither is clamped to 1.  A zero divisor gives null.  The
truncated forms reproduce integer division, as legacy stored rows hold it.
"""

from pyspark.sql import Column, functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def truncated_ratio(numerator: str, denominator: str) -> Column:
    """Integer quotient of two long columns, truncated toward zero, as a
    double; null when the divisor is zero."""
    return F.expr(
        f"CASE WHEN `{denominator}` <> 0 THEN CAST(`{numerator}` div `{denominator}` AS DOUBLE) END")


def online_rate(online_count: Column, fleet_size: Column) -> Column:
    return ratio(online_count, fleet_size)


def fault_rate(fault_count: Column, online_count: Column) -> Column:
    return ratio(fault_count, online_count)
