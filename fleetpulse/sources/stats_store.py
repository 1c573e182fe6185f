"""The window-statistics store.

Statistics are kept by revision: revision 0 comes from the stream, later
revisions from repairs.  A write appends new revision rows and never
rewrites older data; readers see, per window_start, the newest revision
(largest revision, then latest written_at; exact copies count once).

Layout: Parquet partitioned by ``stat_date`` (UTC date of window_start) and
``write_id`` (one per writing job or micro-batch).  Writing with dynamic
partition overwrite makes a retried write replace its own partitions only,
so a re-executed micro-batch does not append twice.  A store may be read
from several locations at once (for example a legacy export plus the
folder new revisions go to).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetpulse.functions.time import parse_bound, utc_date_for_ms_value, utc_date_of_ms
from fleetpulse.schemas import STORED_STATS, STORED_STATS_COLUMNS

STORE_VALUE_COLUMNS = [c for c in STORED_STATS_COLUMNS if c != "stat_date"]


def read_stats(spark: SparkSession, *paths: str) -> DataFrame:
    """All stored statistics rows of one or more store locations."""
    if not paths:
        raise ValueError("read_stats needs at least one path")
    frames = [spark.read.parquet(p).select(*STORED_STATS_COLUMNS) for p in paths]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def newest_order(columns: list[str]) -> list[str]:
    """Field order deciding the newest row of a window: revision, then
    written_at, then the remaining values (a deterministic tie-break)."""
    return ["revision", "written_at"] + [c for c in columns
                                         if c not in ("revision", "written_at", "window_start")]


def newest_revision(stored: DataFrame) -> DataFrame:
    """One row per window_start: the largest revision, then the latest
    written_at; remaining ties are broken by the row's values, so the
    choice is deterministic.  One aggregation with partial aggregation."""
    order = newest_order(stored.columns)
    best = F.max(F.struct(*order)).alias("_best")
    return (stored.groupBy("window_start").agg(best)
            .select("window_start", *[F.col(f"_best.{c}").alias(c) for c in order])
            .select(*stored.columns))


def range_predicate(lo_ms: int, hi_ms: int):
    """``lo <= window_start < hi`` plus the matching stat_date range, so the
    scan reads only the partitions and row groups the range needs."""
    pred = (F.col("window_start") >= F.lit(lo_ms)) & (F.col("window_start") < F.lit(hi_ms))
    if hi_ms > lo_ms:
        first_day = utc_date_for_ms_value(lo_ms)
        last_day = utc_date_for_ms_value(hi_ms - 1)
        pred = pred & F.col("stat_date").between(F.lit(first_day), F.lit(last_day))
    return pred


def full_scan(spark: SparkSession, *paths: str) -> DataFrame:
    """Every window's current statistics, with revision and written_at."""
    return newest_revision(read_stats(spark, *paths)).select(*STORE_VALUE_COLUMNS)


def range_scan(spark: SparkSession, paths: list[str], start: str, end: str,
               time_zone: str = "UTC") -> DataFrame:
    """Current statistics of windows with ``start <= window_start < end``.

    Bounds are ``yyyy-MM-dd HH:mm:ss`` in ``time_zone``; an unparsable bound
    raises instead of scanning everything."""
    lo, hi = parse_bound(start, time_zone), parse_bound(end, time_zone)
    stored = read_stats(spark, *paths).where(range_predicate(lo, hi))
    return newest_revision(stored).select(*STORE_VALUE_COLUMNS)


def with_next_revision(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Give each incoming window revision = 1 + its largest stored revision,
    or 0 when the store has none.  The stored side is reduced to one row per
    window before the join."""
    latest = stored.groupBy("window_start").agg(F.max("revision").alias("_prev"))
    return (incoming.join(latest, "window_start", "left")
            .withColumn("revision", F.coalesce(F.col("_prev") + 1, F.lit(0)).cast("int"))
            .drop("_prev"))


def to_stored_rows(stats: DataFrame, written_at=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Statistics rows (with revision) in the stored layout, plus the
    ``keep`` columns."""
    ts = F.current_timestamp() if written_at is None else written_at
    return (stats.withColumn("written_at", ts)
            .withColumn("stat_date", utc_date_of_ms(F.col("window_start")))
            .select(*STORED_STATS_COLUMNS, *keep))


def append_stats(stored_rows: DataFrame, store_path: str, write_id: str | None = None) -> str:
    """Append stored rows under ``write_id`` (a fresh id by default).

    Dynamic partition overwrite replaces only (stat_date, write_id)
    partitions present in the data, so repeating a write with the same id is
    idempotent and other writers' rows are never touched."""
    wid = write_id or uuid.uuid4().hex
    (stored_rows.withColumn("write_id", F.lit(wid))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("stat_date", "write_id").parquet(store_path))
    return wid
