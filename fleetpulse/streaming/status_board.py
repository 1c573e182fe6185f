"""The latest reading of every device, sensor and metric, kept current by a stream.

A batch adds its own latest readings to the board, so its work follows the batch and
not the fleet.  Now and then they are merged into one row for each reading.  Readers
find a whole board at any time, also while the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from fleetpulse.plans.ingest import ACCEPTED_MESSAGES_SQL
from fleetpulse.session import new_run_dir
from fleetpulse.sources.messages import accepted_messages
from fleetpulse.sources.tables import spread, table_path
from fleetpulse.sources.versions import Version, VersionedTables
from fleetpulse.streaming import fsutil
from fleetpulse.streaming.sources import message_file_stream

DEVICE_STATUS_BOARD_SQL = f"""
SELECT dev_id, sensor_id, metric, v, unit, t FROM ({ACCEPTED_MESSAGES_SQL})
QUALIFY row_number() OVER (PARTITION BY dev_id, sensor_id, metric ORDER BY t DESC, arrival_seq) = 1
"""

#: A long backlog arrives in batches of about so many bytes of files.
BATCH_BYTES = 50 << 30

READING = T.StructType([
    *(T.StructField(c, T.StringType()) for c in ("dev_id", "sensor_id", "metric", "v", "unit")),
    T.StructField("t", T.LongType()), T.StructField("arrival_seq", T.LongType())])


def latest_readings(messages: DataFrame) -> DataFrame:
    """One row for each (dev_id, sensor_id, metric), nulls included: the message with the
    largest event time, and of several the one that arrived first."""
    latest = F.max(F.struct("t", (-F.col("arrival_seq")).alias("order"), "v", "unit")).alias("latest")
    return messages.groupBy("dev_id", "sensor_id", "metric").agg(latest).select(
        "dev_id", "sensor_id", "metric", "latest.v", "latest.unit", "latest.t", (-F.col("latest.order")).alias("arrival_seq"))


class StatusBoard:
    """The board in ``folder``; ``merge_every`` batches are merged into one table."""

    def __init__(self, spark: SparkSession, folder: str, merge_every: int = 20):
        self.tables = VersionedTables(spark, folder, {"readings": READING})
        self.merge_every = merge_every
        self._written: set[str] = set()
        self._replaced: list[str] = []

    def readings(self) -> DataFrame:
        """The board as it is now."""
        stored = self.tables.read("readings", self.tables.current().of("readings"))
        return latest_readings(stored).drop("arrival_seq")

    def _write(self, messages: DataFrame) -> str:
        write = self.tables.write("readings", latest_readings(messages))
        self._written.add(write)
        return write

    def add(self, messages: DataFrame, stream: str, batch_id: int) -> None:
        """Bring the board up to date with a batch.  ``stream`` names whatever numbers
        the batches; a batch that comes again changes nothing."""
        def step(before: Version) -> Version | None:
            if before.marks.get(stream, -1) >= batch_id:
                return None
            writes = before.of("readings")
            if len(writes) < self.merge_every:
                return before.adding(readings=self._write(messages)).marking({stream: batch_id})
            known = self.tables.read("readings", writes)
            return before.replacing(readings=self._write(known.unionByName(messages.select(known.columns)))) \
                .marking({stream: batch_id})

        if len(self.tables.change(step).of("readings")) == 1:
            self._forget_replaced()

    def _forget_replaced(self) -> None:
        """Delete what this run wrote and the merge before this one replaced.  Readers
        may still be busy with what the present merge replaced."""
        for folder in self._replaced:
            fsutil.delete(self.tables.spark, folder)
        self._replaced = [f for f in self.tables.unused() if f.rpartition("=")[2] in self._written]


def run_status_board(board: StatusBoard, messages: DataFrame, work_dir: str) -> StatusBoard:
    """Keep ``board`` current with raw ``messages`` until no input is left.  Run again
    with the same folders, it goes on where it stopped."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        board.add(accepted_messages(spread(batch.select("arrival_seq", "payload"))), work_dir, batch_id)

    query = (messages.writeStream.foreachBatch(apply).option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return board


def device_status_board(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """The latest reading of every device, sensor and metric, for operators who ask how
    a device is doing now.  No message is too late to count, but an older event time
    never replaces a newer one."""
    root = work_dir or new_run_dir(spark, "device_status_board")
    stream = message_file_stream(spark, table_path(tables_dir, "device_messages"),
                                 max_bytes_per_trigger=max_bytes_per_trigger)
    return run_status_board(StatusBoard(spark, f"{root}/board"), stream, f"{root}/stream").readings()
