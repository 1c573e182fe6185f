"""The fleet's one persistent store: which device was online or faulty in which
window, and the statistics per window.

The live stream, repairs from late data, upserts and compactions all change the
same store, in any order and repeatedly.  Device status is a set: merging rows
that are there already changes nothing.  Statistics are recounted from it and
stored as the window's next revision, in the same step, so readers never see one
without the other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.functions.time import utc_date_for_ms_value, utc_date_of_ms
from fleetpulse.operators.windows import fleet_window_counts, merge_device_windows, with_rates
from fleetpulse.schemas import DEVICE_WINDOW, STORED_STATS
from fleetpulse.session import new_run_dir
from fleetpulse.sources import stats_store
from fleetpulse.sources.device_window_store import DEVICE_WINDOW_COLUMNS
from fleetpulse.sources.tables import table_path
from fleetpulse.sources.versions import Version, VersionedTables

#: How far the live stream has closed its windows.
WATERMARK = "watermark"

DATE = T.StructField("stat_date", T.DateType())
TABLES = {
    # ``round`` is the late file a row came from, where files are applied one by one.
    "device_windows": T.StructType([*DEVICE_WINDOW.fields, T.StructField("round", T.IntegerType()), DATE]),
    "window_stats": STORED_STATS,
    # Late device status that no repair has merged yet.
    "late_windows": DEVICE_WINDOW,
    "late_files": T.StructType([T.StructField("file_name", T.StringType()), T.StructField("round", T.IntegerType())]),
}


def _date(ms: int) -> Column | None:
    """The UTC date of a window start, None beyond the calendar."""
    try:
        return F.lit(utc_date_for_ms_value(ms))
    except (ValueError, OverflowError):
        return None


def within(lo: int | None, hi: int | None) -> Column:
    """``lo <= window_start < hi``, and the dates that go with it, so that a scan
    reads only their folders.  Rows without a date are looked at."""
    inside, date = F.lit(True), F.col("stat_date")
    if lo is not None:
        inside &= F.col("window_start") >= lo
        if (first := _date(lo)) is not None:
            inside &= date.isNull() | (date >= first)
    if hi is not None:
        inside &= F.col("window_start") < hi
        if (last := _date(hi)) is not None:
            inside &= date.isNull() | (date <= last)
    return inside


class FleetStore:
    """The store in ``folder``.

    A new one starts from the datasets ``device_windows`` and ``window_stats``, if
    given.  They are read where they are and never changed; compaction copies what
    counts into the store."""

    def __init__(self, spark: SparkSession, folder: str, params: FleetParams = DEFAULT_PARAMS,
                 device_windows: str | None = None, window_stats: str | None = None):
        self.spark = spark
        self.params = params
        self.tables = VersionedTables(spark, folder, TABLES, {"device_windows": "stat_date", "window_stats": "stat_date"})
        first = {t: p for t, p in (("device_windows", device_windows), ("window_stats", window_stats)) if p}
        if first and self.tables.current().number == 0:
            self.tables.change(lambda before: None if before.number else before.adding(**first))

    # -- readers -----------------------------------------------------------
    def stored_stats(self, version: Version | None = None) -> DataFrame:
        """Every revision of every window."""
        return self.tables.read("window_stats", (version or self.tables.current()).of("window_stats"))

    def stats(self) -> DataFrame:
        """What readers see: each window's newest revision."""
        return stats_store.newest_revision(self.stored_stats()).select(*stats_store.STORE_VALUE_COLUMNS)

    def stored_device_windows(self, version: Version | None = None) -> DataFrame:
        return self.tables.read("device_windows", (version or self.tables.current()).of("device_windows"))

    def device_windows(self, after_round: int | None = None) -> DataFrame:
        """Each device's status in each window, or what it was after the given late file."""
        rows = self.stored_device_windows()
        if after_round is not None:
            rows = rows.where(F.col("round").isNull() | (F.col("round") <= after_round))
        return merge_device_windows(rows, self.params)

    # -- writers -----------------------------------------------------------
    def write_devices(self, rows: DataFrame, number: Column | None = None) -> str:
        number = F.lit(None) if number is None else number
        return self.tables.write("device_windows", rows.select(
            *DEVICE_WINDOW_COLUMNS, number.cast("int").alias("round"), utc_date_of_ms(F.col("window_start")).alias("stat_date")))

    def write_next_revision(self, stats: DataFrame, before: Version) -> str:
        revised = stats_store.with_next_revision(stats, self.stored_stats(before))
        return self.tables.write("window_stats", stats_store.to_stored_rows(revised))

    def recounted(self, version: Version, lo: int | None = None, hi: int | None = None,
                  windows: DataFrame | None = None) -> DataFrame:
        """Statistics from the device status of ``version``, of the windows starting
        in [lo, hi), or of the given ones only."""
        rows = self.stored_device_windows(version).where(within(lo, hi))
        if windows is not None:
            rows = rows.join(windows.select("window_start").distinct(), "window_start", "left_semi")
        return with_rates(fleet_window_counts(merge_device_windows(rows, self.params), self.params), self.params)

    def merge(self, rows: DataFrame, lo: int | None = None, hi: int | None = None) -> Version:
        """Merge device status into the windows starting in [lo, hi) and store the
        next revision of every window there."""
        inside = rows.withColumn("stat_date", F.lit(None).cast("date")).where(within(lo, hi))

        def step(before: Version) -> Version:
            merged = before.adding(device_windows=self.write_devices(inside))
            return merged.adding(window_stats=self.write_next_revision(self.recounted(merged, lo, hi), before))
        return self.tables.change(step)

    def state_windows(self) -> Version:
        """Give every window of a store that has no statistics yet its first ones."""
        return self.tables.change(lambda before: None if before.of("window_stats") else before.adding(
            window_stats=self.write_next_revision(self.recounted(before), before)))

    def load_history(self, revisions: DataFrame) -> Version:
        """Give a store that has no statistics yet a whole history of them, with
        revisions and write times as they are."""
        return self.tables.change(lambda before: None if before.of("window_stats") else before.adding(
            window_stats=self.tables.write("window_stats", revisions)))

    def replace_devices(self, merged: Callable[[DataFrame], DataFrame]) -> Version:
        """Replace the device status by what ``merged`` makes of it."""
        return self.tables.change(lambda before: before.replacing(
            device_windows=self.write_devices(merged(self.stored_device_windows(before)))))

    def upsert(self, stats: Callable[[Version], DataFrame]) -> Version:
        """Store statistics as the next revision of their windows."""
        return self.tables.change(
            lambda before: before.adding(window_stats=self.write_next_revision(stats(before), before)))

    def last_upsert(self, version: Version) -> DataFrame:
        """The statistics that the last write before ``version`` added."""
        return self.tables.read("window_stats", version.of("window_stats")[-1:])

    def compact(self, device_windows: bool = True, window_stats: bool = True) -> Version:
        """Replace the tables by one row for each device and window, and the newest
        revision of each window."""
        def step(before: Version) -> Version:
            kept = {}
            if device_windows:
                kept["device_windows"] = self.write_devices(
                    merge_device_windows(self.stored_device_windows(before), self.params))
            if window_stats:
                kept["window_stats"] = self.tables.write(
                    "window_stats", stats_store.newest_revision(self.stored_stats(before)))
            return before.replacing(**kept)
        return self.tables.change(step)

    # -- streams -------------------------------------------------------------
    def _repaired(self, before: Version, rows: DataFrame) -> Version:
        """``before`` with device status merged in, and the next revision of the
        windows that it touches."""
        added = self.write_devices(rows)
        merged = before.adding(device_windows=added)
        touched = self.tables.read("device_windows", [added])
        lo, hi = touched.agg(F.min("window_start"), F.max("window_start")).first()
        if lo is None:
            return merged
        return merged.adding(window_stats=self.write_next_revision(self.recounted(merged, lo, hi + 1, touched), before))

    def merge_batch(self, rows: DataFrame, stream: str, batch_id: int) -> Version:
        """Merge the device status of one batch and restate the windows it touches.

        ``stream`` names whatever numbers the batches, such as the checkpoint folder.
        A batch that comes again changes nothing."""
        return self.tables.change(
            lambda before: None if before.marks.get(stream, -1) >= batch_id
            else self._repaired(before, rows).marking({stream: batch_id}))

    def close_windows(self, closed: DataFrame, late: DataFrame, stream: str, batch_id: int, watermark: int) -> Version:
        """Store the windows that a batch of the live stream closed, with their first
        statistics, and set its late device status aside.  A batch that comes again
        changes nothing."""
        def step(before: Version) -> Version | None:
            if before.marks.get(stream, -1) >= batch_id:
                return None
            stats = with_rates(fleet_window_counts(closed, self.params), self.params)
            return before.adding(device_windows=self.write_devices(closed),
                                 late_windows=self.tables.write("late_windows", late),
                                 window_stats=self.write_next_revision(stats, before)) \
                .marking({stream: batch_id, WATERMARK: watermark})
        return self.tables.change(step)

    def repair_late_windows(self) -> Version:
        """Merge the late device status set aside so far and restate its windows.
        What belongs to a window that is still open waits."""
        def step(before: Version) -> Version | None:
            if not before.of("late_windows"):
                return None
            late = self.tables.read("late_windows", before.of("late_windows"))
            due = F.col("window_end") <= before.marks[WATERMARK]
            waiting = self.tables.write("late_windows", late.where(~due))
            return self._repaired(before, late.where(due)).replacing(late_windows=waiting)
        return self.tables.change(step)


def open_store(spark: SparkSession, tables_dir: str, store_dir: str | None, job: str,
               params: FleetParams = DEFAULT_PARAMS) -> FleetStore:
    """The store in ``store_dir``, or a fresh one for this run.  A new one starts
    from the stored tables of the data folder."""
    return FleetStore(spark, store_dir or new_run_dir(spark, job), params,
                      table_path(tables_dir, "device_windows"), table_path(tables_dir, "window_stats"))
