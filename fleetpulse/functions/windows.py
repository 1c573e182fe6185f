"""Sliding event-time windows on epoch-millisecond longs.

A window is the half-open range ``[s, s + size)`` with ``s`` a multiple of
the slide (aligned to epoch 0).  An event time ``t`` lies in every window
with ``s <= t < s + size``; with size 3 min and slide 1 min that is three
windows.  Floor division keeps this right for negative times too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetpulse.config import FleetParams
from fleetpulse.functions.integers import floor_to_multiple


def window_start_candidates(t: Column, params: FleetParams) -> list[Column]:
    """Starts of the windows containing ``t``, latest first.

    When the size is not a multiple of the slide the earliest candidate may
    not contain ``t``; such candidates are null.  Starts or ends that would
    overflow a long are null as well.
    """
    latest = floor_to_multiple(t, params.slide_ms)
    starts = []
    for k in range(params.windows_per_event):
        start = F.try_subtract(latest, F.lit(k * params.slide_ms).cast("bigint"))
        if params.window_ms % params.slide_ms:
            start = F.when(t - start < F.lit(params.window_ms), start)
        end = F.try_add(start, F.lit(params.window_ms).cast("bigint"))
        starts.append(F.when(end.isNotNull(), start))
    return starts


def with_windows(df: DataFrame, t_col: str, params: FleetParams,
                 start_col: str = "window_start", end_col: str = "window_end") -> DataFrame:
    """One row per (input row, window containing its event time)."""
    starts = F.array(*window_start_candidates(F.col(t_col), params))
    return (df.withColumn(start_col, F.explode(starts))
              .where(F.col(start_col).isNotNull())
              .withColumn(end_col, F.col(start_col) + F.lit(params.window_ms)))


def missed_window_count(t: Column, watermark: Column, params: FleetParams) -> Column:
    """How many of the windows containing ``t`` had closed for a row that saw
    ``watermark``.  A window closes once ``watermark >= window_end - 1``."""
    total = F.lit(0)
    for start in window_start_candidates(t, params):
        end_minus_one = start + F.lit(params.window_ms - 1)
        closed = start.isNotNull() & (end_minus_one <= watermark)
        total = total + F.when(closed, 1).otherwise(0)
    return total.cast("int")


def window_missed(window_end: Column, watermark: Column) -> Column:
    """True when a window had closed for a row that saw ``watermark``."""
    return (window_end - F.lit(1)) <= watermark
