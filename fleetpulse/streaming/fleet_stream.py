"""The streaming fleet-health job and its side outputs.

Spark's built-in watermark drops late rows at micro-batch granularity, so
which rows count depends on where batches happen to be cut.  This job
classifies lateness by arrival order instead, which gives the same answer
whatever the batch boundaries: a heartbeat counts only in the windows it did
not miss (see ``fleetpulse.operators.watermark``).  It runs as
``foreachBatch`` over the raw message stream:

1. decode the batch once; rejects go to their own table
2. give every accepted message the watermark it saw, carrying the largest
   event time of earlier batches forward
3. heartbeats: late side output (missed all windows), late capture (missed
   any; Parquet plus comma-separated files for backfill), and per-device
   window rows for the windows they did not miss
4. merge those rows into the open-window state (one row per device and
   open window, written as a snapshot per batch)
5. advance the watermark W = max(0, largest t) - delay; every open window
   with window_end <= W is final (any later heartbeat would miss it), so it
   is emitted exactly once: its device windows to the device store and its
   statistics to the statistics store as revision 0, and it leaves the state

Arrival order is the order of micro-batches, and within a batch the order
of arrival_seq; files must therefore be added to a file source in arrival
order.  (With Kafka, arrival_seq comes from a record's time and partition, and
records that share it are ordered by their offset.)

The state a batch reads is the snapshot of the batch before it, so its size
is bounded by devices times open windows and no batch lists the folders of
older batches.  A run deletes the snapshots it wrote once they are a few batches old.  Every write is keyed by the batch id and replaces only what
that batch wrote, and the carried maximum of batch N comes from the progress
record of batch N - 1, so a batch that Spark re-executes after a failure or
restart produces the same files.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.functions.windows import window_missed, with_windows
from fleetpulse.operators.heartbeats import is_fault, is_heartbeat
from fleetpulse.operators.watermark import (
    DEFAULT_BUCKET_SPAN, classify_lateness, with_arrival_watermark)
from fleetpulse.operators.windows import fleet_window_counts, merge_device_windows, with_rates
from fleetpulse.plans.fleet_store import FleetStore
from fleetpulse.schemas import STATS, STATS_COLUMNS, TELEMETRY_FIELDS
from fleetpulse.sources import stats_store as store
from fleetpulse.sources.messages import MESSAGE_FIELDS, REJECT_FIELDS, decode_messages
from fleetpulse.sources.tables import spread
from fleetpulse.streaming import fsutil

ALL_OUTPUTS = frozenset({
    "stats", "device_windows", "late", "capture", "fork_join", "running_totals", "alerts"})


# Written for the next steps only; of these, a run keeps its last few batches.
PASSING = ("pending", "pending_late", "open")
KEPT_BATCHES = 3


@dataclass
class CarriedState:
    """What a batch needs from the batches before it: the largest accepted
    event time so far and the batch whose open-window snapshot is current
    (None when no window is open)."""
    max_t: int | None = None
    state_batch: int | None = None

    def to_json(self) -> str:
        return json.dumps({"max_t": self.max_t, "state_batch": self.state_batch})

    @staticmethod
    def from_json(text: str) -> "CarriedState":
        data = json.loads(text)
        return CarriedState(data["max_t"], data.get("state_batch"))


def batch_id_text(batch_id: int) -> str:
    return f"b{int(batch_id):012d}"


class FleetStreamJob:
    """The fleet-health stream over one work folder.

    ``outputs`` selects what is written besides the open-window state:
    ``stats`` (revision 0 of the statistics store), ``device_windows``
    (closed per-device windows), ``late`` (side output), ``capture`` (late
    records and comma-separated files), ``fork_join`` (two-branch rates),
    ``running_totals`` (updated totals per touched window and batch) and
    ``alerts`` (devices of a closed window that the next one lacks).

    With a ``kept`` store, each batch also stores the windows it closes there and
    sets its late device status aside, for ``FleetStore.repair_late_windows``.
    """

    def __init__(self, spark: SparkSession, work_dir: str, params: FleetParams = DEFAULT_PARAMS,
                 outputs: frozenset[str] = ALL_OUTPUTS, bucket_span: int | None = DEFAULT_BUCKET_SPAN,
                 kept: FleetStore | None = None):
        unknown = set(outputs) - ALL_OUTPUTS
        if unknown:
            raise ValueError(f"unknown outputs {sorted(unknown)}")
        self.spark = spark
        self.root = work_dir.rstrip("/")
        self.params = params
        self.outputs = frozenset(outputs)
        self.bucket_span = bucket_span
        self.kept = kept
        self._state: dict[int, CarriedState] = {}
        # What this run wrote for the next batch only: (batch id, path).
        self._passing: list[tuple[int, str]] = []

    # -- paths -------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path("checkpoint")

    # -- carried state -----------------------------------------------------
    def _progress_file(self, batch_id: int) -> str:
        return self.path(f"progress/{batch_id_text(batch_id)}.json")

    def _state_before(self, batch_id: int) -> CarriedState:
        if batch_id - 1 in self._state:
            return self._state[batch_id - 1]
        earlier = [n for n in fsutil.list_names(self.spark, self.path("progress"))
                   if n.endswith(".json") and n < f"{batch_id_text(batch_id)}.json"]
        if not earlier:
            return CarriedState()
        text = fsutil.read_text(self.spark, self.path(f"progress/{max(earlier)}"))
        return CarriedState.from_json(text)

    def _record_state(self, batch_id: int, state: CarriedState) -> None:
        fsutil.write_text(self.spark, self._progress_file(batch_id), state.to_json())
        self._state = {batch_id: state}
        self._passing.append((batch_id, self._progress_file(batch_id)))
        for batch, path in self._passing:
            if batch <= batch_id - KEPT_BATCHES:
                fsutil.delete(self.spark, path)
        self._passing = [(batch, path) for batch, path in self._passing if batch > batch_id - KEPT_BATCHES]

    # -- writers -----------------------------------------------------------
    def _write(self, df: DataFrame, name: str, batch_id: int, fmt: str = "parquet") -> None:
        target = self.path(f"{name}/write_id={batch_id_text(batch_id)}")
        if name in PASSING:
            self._passing.append((batch_id, target))
        df.write.mode("overwrite").format(fmt).save(target)

    # -- one micro-batch ---------------------------------------------------
    def process_batch(self, raw: DataFrame, batch_id: int) -> None:
        params = self.params
        before = self._state_before(batch_id)
        decoded = decode_messages(spread(raw.select("arrival_seq", "partition_offset", "payload"))).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            self._write(decoded.where(F.col("reason").isNotNull()).select(*REJECT_FIELDS),
                        "rejects", batch_id)
            accepted = decoded.where(F.col("reason").isNull()).select(*MESSAGE_FIELDS, "partition_offset")
            batch_max = accepted.agg(F.max("t")).first()[0]
            marked = with_arrival_watermark(accepted, params, carried_max=before.max_t,
                                            bucket_span=self.bucket_span, then_by=("partition_offset",))
            beats = classify_lateness(marked.where(is_heartbeat(params)), params).persist(
                StorageLevel.MEMORY_AND_DISK)
            try:
                self._side_outputs(beats, batch_id)
                self._write(self._device_rows(beats, missed=False), "pending", batch_id)
                if self.kept:
                    self._write(self._device_rows(beats, missed=True), "pending_late", batch_id)
            finally:
                beats.unpersist()
        finally:
            decoded.unpersist()

        candidates = [m for m in (before.max_t, batch_max) if m is not None]
        max_t = max(candidates) if candidates else None
        watermark = max(0, max_t if max_t is not None else 0) - params.delay_ms
        state_batch = self._advance_windows(before, batch_id, watermark)
        self._record_state(batch_id, CarriedState(max_t, state_batch))

    def _side_outputs(self, beats: DataFrame, batch_id: int) -> None:
        n = self.params.windows_per_event
        if "late" in self.outputs:
            self._write(beats.where(F.col("missed_windows") == n).select(*MESSAGE_FIELDS),
                        "late", batch_id)
        if "capture" in self.outputs:
            self._capture(beats.where(F.col("missed_windows") >= 1), batch_id)

    def _device_rows(self, beats: DataFrame, missed: bool) -> DataFrame:
        """Per (window, device) of this batch, for the windows the heartbeats missed,
        or did not miss: online, and faulty if any of them reports a fault."""
        params = self.params
        rows = (beats.where(F.col("dev_id").isNotNull())
                .select("dev_id", "t", "watermark", is_fault(params).alias("_fault")))
        closed = window_missed(F.col("window_end"), F.col("watermark"))
        return (with_windows(rows, "t", params).where(closed if missed else ~closed)
                .groupBy("window_start", "window_end", "dev_id")
                .agg(F.bool_or("_fault").alias("is_faulty")))

    def _advance_windows(self, before: CarriedState, batch_id: int, watermark: int) -> int | None:
        """Merge the batch's rows into the open-window state, emit the windows
        the watermark has passed and write the rest as the new snapshot.
        Returns the batch id of the current snapshot."""
        params = self.params
        cols = ["window_start", "dev_id", "is_faulty"]
        new_rows = self._read(f"pending/write_id={batch_id_text(batch_id)}").select(*cols)
        rows = new_rows
        if before.state_batch is not None:
            rows = self._read(f"open/write_id={batch_id_text(before.state_batch)}").select(*cols).unionByName(rows)
        merged = merge_device_windows(rows, params).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            end = F.col("window_start") + F.lit(params.window_ms)
            passed = None if before.state_batch is None else max(0, before.max_t or 0) - params.delay_ms
            leaves = end <= F.lit(watermark)
            closing = merged.where(leaves if passed is None else leaves & (end > F.lit(passed)))
            if "alerts" in self.outputs:
                # A closed window stays in the state until the next one has closed too.
                leaves = F.try_add(end, F.lit(params.slide_ms)) <= F.lit(watermark)
                following = merged.select("dev_id", (F.col("window_start") - F.lit(params.slide_ms))
                                          .alias("window_start"))
                silent = merged.where(leaves).join(following, ["dev_id", "window_start"], "left_anti")
                self._write(silent.select("dev_id", "window_start", "window_end"), "alerts", batch_id)
            if self.kept:
                late = self._read(f"pending_late/write_id={batch_id_text(batch_id)}")
                self.kept.close_windows(closing, late, self.root, batch_id, watermark)
            if "device_windows" in self.outputs:
                self._write(closing, "device_windows", batch_id)
            if "stats" in self.outputs:
                stats = with_rates(fleet_window_counts(closing, params), params).withColumn(
                    "revision", F.lit(0))
                store.append_stats(store.to_stored_rows(stats), self.path("window_stats"),
                                   write_id=batch_id_text(batch_id))
            if "fork_join" in self.outputs:
                self._write(self._fork_join(closing), "fork_join", batch_id)
            if "running_totals" in self.outputs:
                touched = new_rows.select("window_start").distinct()
                totals = (fleet_window_counts(merged.join(touched, "window_start", "left_semi"), params)
                          .withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")))
                self._write(totals, "running_totals", batch_id)
            self._write(merged.where(~F.coalesce(leaves, F.lit(False))).select(*cols), "open", batch_id)
        finally:
            merged.unpersist()
        return batch_id

    def _capture(self, missed: DataFrame, batch_id: int) -> None:
        """Heartbeats that missed any window: a Parquet record with
        missed_windows, and comma-separated lines for backfill.  A field
        holding a comma or line break cannot be written as a line and goes
        to the capture rejects instead."""
        fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in TELEMETRY_FIELDS]
        unwritable = F.lit(False)
        for c in fields:
            unwritable = unwritable | c.rlike("[,\r\n]")
        tagged = missed.withColumn("_unwritable", unwritable)
        self._write(tagged.select(*MESSAGE_FIELDS, "missed_windows", "_unwritable"), "capture", batch_id)
        recorded = self.spark.read.parquet(self.path(f"capture/write_id={batch_id_text(batch_id)}"))
        lines = recorded.where(~F.col("_unwritable")).select(
            F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in TELEMETRY_FIELDS])
            .alias("value"))
        lines.write.mode("overwrite").text(self.path(f"late_files/batch={batch_id_text(batch_id)}"))
        self._write(recorded.where(F.col("_unwritable")).select(*MESSAGE_FIELDS, "missed_windows"),
                    "capture_rejects", batch_id)

    def _fork_join(self, merged: DataFrame) -> DataFrame:
        """Online and faulty totals of closed windows computed as two
        branches and inner-joined on window start with the event-time
        tolerance; windows without a faulty device drop out."""
        params = self.params
        online = (fleet_window_counts(merged, params)
                  .select("window_start", F.col("window_end").alias("_t_online"), "online_count"))
        faulty = (fleet_window_counts(merged.where(F.col("is_faulty")), params)
                  .select(F.col("window_start").alias("_ws"), F.col("window_end").alias("_t_fault"),
                          F.col("online_count").alias("fault_count")))
        tol = params.join_tolerance_ms
        joined = online.join(faulty, (online["window_start"] == faulty["_ws"])
                             & faulty["_t_fault"].between(online["_t_online"] - tol,
                                                          online["_t_online"] + tol))
        return joined.select(
            "window_start",
            (F.col("online_count") / F.lit(float(params.fleet_size))).alias("online_rate"),
            (F.col("fault_count") / F.col("online_count").cast("double")).alias("fault_rate"))

    # -- running -----------------------------------------------------------
    def run(self, messages: DataFrame, available_now: bool = True,
            processing_time: str | None = None):
        """Start the query over a streaming DataFrame of raw messages.  With
        ``available_now`` it processes what is there and stops."""
        writer = (messages.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    # -- readers -----------------------------------------------------------
    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def _read_or_empty(self, name: str, schema: str) -> DataFrame:
        if fsutil.exists(self.spark, self.path(name)):
            return self._read(name)
        return self.spark.createDataFrame([], schema)

    def stats(self) -> DataFrame:
        """Closed windows' statistics (revision 0 rows of the store)."""
        if not fsutil.exists(self.spark, self.path("window_stats")):
            return self.spark.createDataFrame([], STATS)
        return store.read_stats(self.spark, self.path("window_stats")).select(*STATS_COLUMNS)

    def device_windows(self) -> DataFrame:
        return self._read_or_empty("device_windows", "dev_id string, window_start bigint, "
                                   "window_end bigint, is_faulty boolean").select(
            "dev_id", "window_start", "window_end", "is_faulty")

    def alerts(self) -> DataFrame:
        """Devices online in a window and absent from the next closed one."""
        return self._read_or_empty("alerts", "dev_id string, window_start bigint, window_end bigint").select(
            "dev_id", "window_start", "window_end")

    def late(self) -> DataFrame:
        return self._read_or_empty("late", _MESSAGE_SCHEMA).select(*MESSAGE_FIELDS)

    def captured(self) -> DataFrame:
        return self._read_or_empty("capture", _MESSAGE_SCHEMA + ", missed_windows int").select(
            *MESSAGE_FIELDS, "missed_windows")

    def capture_rejects(self) -> DataFrame:
        return self._read_or_empty("capture_rejects", _MESSAGE_SCHEMA + ", missed_windows int").select(
            *MESSAGE_FIELDS, "missed_windows")

    def late_files_path(self) -> str:
        return self.path("late_files")

    def rejects(self) -> DataFrame:
        return self._read_or_empty("rejects", "arrival_seq bigint, payload string, reason string").select(
            *REJECT_FIELDS)

    def fork_join(self) -> DataFrame:
        return self._read_or_empty("fork_join", "window_start bigint, online_rate double, "
                                   "fault_rate double").select("window_start", "online_rate", "fault_rate")

    def running_totals(self) -> DataFrame:
        """Every emitted update: window_start, window_end, online_count,
        fault_count, batch_id."""
        return self._read_or_empty("running_totals", "window_start bigint, window_end bigint, "
                                   "online_count bigint, fault_count bigint, batch_id bigint").select(
            "window_start", "window_end", "online_count", "fault_count", "batch_id")

    def latest_totals(self) -> DataFrame:
        """The last emitted update of every window."""
        updates = self.running_totals()
        last = F.max(F.struct("batch_id", "online_count", "fault_count")).alias("_last")
        return (updates.groupBy("window_start", "window_end").agg(last)
                .select("window_start", "window_end", F.col("_last.online_count").alias("online_count"),
                        F.col("_last.fault_count").alias("fault_count")))


_MESSAGE_SCHEMA = ("arrival_seq bigint, dev_id string, sensor_id string, metric string, v string, "
                   "unit string, t bigint")
