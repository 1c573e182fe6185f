"""Arrival-order event-time watermark and late-data classification.

The watermark a message sees on arrival is the largest event time among all
earlier arrivals (any metric), floored at 0, minus the allowed delay::

    watermark(row) = max(0, max t of rows with smaller arrival_seq) - delay

A window closes for a row once ``watermark >= window_end - 1``; a heartbeat
that finds a window closed is lost from it ("missed").  Missing all of its
windows makes it late.

A running maximum over a global order would put every row in one task.
Instead rows are cut into contiguous, equal-frequency arrival_seq buckets:
each bucket is sorted on its own task for the running maximum inside it, the
per-bucket maxima (one row per bucket) are turned into an exclusive prefix
maximum, and that small table is joined back on the bucket id.  A streaming
job passes the maximum carried over from earlier micro-batches as
``carried_max``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.functions.integers import floor_to_multiple
from fleetpulse.functions.windows import missed_window_count
from fleetpulse.operators.heartbeats import is_heartbeat

# ``bucket_span`` is the number of contiguous arrival_seq values per bucket.
# None (the default) cuts equal-frequency buckets instead: about
# TARGET_BUCKET_ROWS rows each (one task sorts a bucket) and at most
# MAX_BUCKETS of them, which bounds the per-bucket prefix table so it can be
# broadcast.  Equal-frequency buckets stay balanced however unevenly the
# sequence numbers are spread (gaps, bursts, clock-derived sequences).
DEFAULT_BUCKET_SPAN = None
TARGET_BUCKET_ROWS = 1 << 21
# Smaller inputs are cut into a bucket per core, of at least this many rows.
LEAST_BUCKET_ROWS = 1 << 14
MAX_BUCKETS = 1 << 16


def with_quantile_buckets(rows: DataFrame, order_col: str = "arrival_seq",
                          target_rows: int = TARGET_BUCKET_ROWS,
                          max_buckets: int = MAX_BUCKETS) -> DataFrame:
    """Add ``_bucket``: contiguous ranges of ``order_col`` holding about
    ``target_rows`` rows each, numbered in order.

    Splits come from approximate quantiles of the order column (one pass);
    each row then finds its bucket by binary search in the JVM."""
    from pyspark.ml.feature import QuantileDiscretizer

    n = rows.agg(F.count(F.lit(1))).first()[0]
    cores = rows.sparkSession.sparkContext.defaultParallelism
    k = max(1, min(max_buckets, max(-(-n // target_rows), min(cores, n // LEAST_BUCKET_ROWS))))
    if k == 1:
        return rows.withColumn("_bucket", F.lit(0.0))
    keyed = rows.withColumn("_seq", F.col(order_col).cast("double"))
    model = QuantileDiscretizer(numBuckets=k, inputCol="_seq", outputCol="_bucket",
                                relativeError=min(0.25 / k, 1e-3), handleInvalid="keep").fit(keyed)
    return model.transform(keyed).drop("_seq")


def with_arrival_watermark(rows: DataFrame, params: FleetParams = DEFAULT_PARAMS,
                           carried_max: Column | int | None = None,
                           order_col: str = "arrival_seq", time_col: str = "t",
                           bucket_span: int | None = DEFAULT_BUCKET_SPAN,
                           bucket_rows: int = TARGET_BUCKET_ROWS,
                           then_by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``watermark``: what each row saw on arrival.  Rows with the same
    ``order_col`` arrive in the order of the ``then_by`` columns."""
    if bucket_span is None:
        bucketed = with_quantile_buckets(rows, order_col, bucket_rows)
    else:
        bucketed = rows.withColumn("_bucket", floor_to_multiple(F.col(order_col), bucket_span))
    in_bucket = Window.partitionBy("_bucket").orderBy(order_col, *then_by)
    ranked = bucketed.withColumn(
        "_before_in_bucket", F.max(time_col).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    # One row per bucket, from partial maxima: only ``ranked`` moves and sorts the input.
    # The running maximum over buckets runs on that small table.
    per_bucket = bucketed.groupBy("_bucket").agg(F.max(time_col).alias("_bmax"))
    prefix = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_before_bucket"))
    # With equal-frequency buckets the table has at most MAX_BUCKETS rows, so
    # broadcasting it is safe; explicit spans leave the choice to AQE.
    joined = ranked.join(F.broadcast(prefix) if bucket_span is None else prefix, "_bucket", "left")
    carried = F.lit(None).cast("bigint") if carried_max is None else (
        carried_max if isinstance(carried_max, Column) else F.lit(carried_max).cast("bigint"))
    seen = F.greatest(F.lit(0).cast("bigint"), F.col("_before_bucket"),
                      F.col("_before_in_bucket"), carried)
    return (joined.withColumn("watermark", seen - F.lit(params.delay_ms))
            .drop("_bucket", "_before_in_bucket", "_before_bucket"))


def classify_lateness(rows_with_watermark: DataFrame,
                      params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Add ``missed_windows`` (0 to windows per event) and ``is_late``
    (missed all of them) to rows that carry a ``watermark``."""
    missed = missed_window_count(F.col("t"), F.col("watermark"), params)
    return (rows_with_watermark
            .withColumn("missed_windows", missed)
            .withColumn("is_late", F.col("missed_windows") == F.lit(params.windows_per_event)))


def late_data_split(messages: DataFrame, params: FleetParams = DEFAULT_PARAMS,
                    bucket_span: int | None = DEFAULT_BUCKET_SPAN,
                    bucket_rows: int = TARGET_BUCKET_ROWS) -> DataFrame:
    """Every heartbeat with the watermark it saw and how many of its windows
    it missed.  The watermark is driven by messages of every metric."""
    marked = with_arrival_watermark(messages, params, bucket_span=bucket_span, bucket_rows=bucket_rows)
    return classify_lateness(marked.where(is_heartbeat(params)), params)
