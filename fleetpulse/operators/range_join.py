"""Joining points in time to the stored windows that contain them.

``start <= t < end`` is a range (theta) condition, which Spark would run as
a nested-loop join.  Each range is instead cut into time bins as wide as the
power of two that covers its length, so it touches at most two of them, and a
point is looked up in one bin for each width in use (at most 64).  The range
test stays in the join condition.  One very long range therefore adds one
lookup per point and leaves the bins of all other ranges as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _bin(value: Column, level: Column) -> Column:
    """``value`` divided by 2^level, rounded toward negative infinity."""
    return F.call_function("shiftright", value, level)


def range_join(points: DataFrame, t_col: str, ranges: DataFrame,
               start: str = "window_start", end: str = "window_end",
               how: str = "inner") -> DataFrame:
    """Join each point to every range with ``start <= t < end``.

    ``how`` is ``inner`` or ``left``; a left join keeps points inside no range
    once, with null range columns.  Column names of the two sides must not
    clash.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    # A length beyond 64 bits is null and takes the widest bins.
    length = F.try_subtract(F.col(end), F.col(start))
    leveled = (ranges.where(F.col(end) > F.col(start))
               .withColumn("_level", F.coalesce(F.length(F.bin(length - F.lit(1))), F.lit(63))))
    levels = [row[0] for row in leveled.select("_level").distinct().collect()]
    binned = leveled.withColumn("_bin", F.explode(F.sequence(
        _bin(F.col(start), F.col("_level")), _bin(F.col(end) - F.lit(1), F.col("_level")))))
    # A left join matches the distinct times and then returns to the points by time.
    sought = points if how == "inner" else points.select(t_col).distinct()
    keyed = (sought.withColumn("_level", F.explode(F.array(*map(F.lit, levels or [0]))))
             .withColumn("_bin", _bin(F.col(t_col), F.col("_level"))))
    matched = (keyed.join(binned, ["_level", "_bin"])
               .where((F.col(t_col) >= F.col(start)) & (F.col(t_col) < F.col(end)))
               .drop("_level", "_bin"))
    if how == "inner":
        return matched
    return points.join(matched, t_col, "left").select(*points.columns, *ranges.columns)
