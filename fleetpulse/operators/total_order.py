"""What each row of a long sequence finds before it.

One task cannot go through all rows in order.  The rows are dealt out by ranges of
the whole sort key, so that many rows with the same first key are split too; each
range is gone through by its own task, and a table with one row for each range
carries the results of earlier ones over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetpulse.operators.watermark import LEAST_BUCKET_ROWS, MAX_BUCKETS, TARGET_BUCKET_ROWS
from fleetpulse.sources.tables import materialize


def with_earlier_max(rows: DataFrame, value: str, order: list[str], group: tuple[str, ...] = (),
                     range_rows: int = TARGET_BUCKET_ROWS) -> DataFrame:
    """Add ``position``, from 1, and ``earlier``, the largest ``value`` of all rows at
    smaller positions (null if none), to rows sorted by ``order``.

    With ``group`` columns, which must not be null, each group is a sequence of its
    own.  Rows equal in all of ``order`` may come in any order."""
    count = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    ranges = max(1, min(MAX_BUCKETS, max(-(-count // range_rows), min(cores, count // LEAST_BUCKET_ROWS))))
    dealt = materialize(rows.repartitionByRange(ranges, *group, *order)
                        .withColumn("_range", F.spark_partition_id()), "ranges")
    keys = ["_range", *group]
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dealt.groupBy(*keys).agg(F.max(value).alias("_max"), F.count(F.lit(1)).alias("_n"))
               .select(*keys, F.max("_max").over(before).alias("_max"), F.sum("_n").over(before).alias("_n")))
    inside = Window.partitionBy(*keys).orderBy(*order)
    return (dealt.withColumn("_own", F.max(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_place", F.row_number().over(inside))
            .join(carried, keys)
            .select(*rows.columns, F.greatest("_own", "_max").alias("earlier"),
                    (F.col("_place") + F.coalesce("_n", F.lit(0))).cast("long").alias("position")))
