"""Tables that change together.

A folder holds the rows of its tables and, under ``versions/``, one small file
for each state the tables have been in.  The file names the writes that count,
so a change becomes visible for all tables at once when its file appears, and a
job that dies before that leaves nothing behind but unread rows::

    <folder>/<table>/write_id=<id>/[<partition>=<value>/]*.parquet
    <folder>/versions/<number>.json

Readers keep the version they started with.  Two jobs that change the tables at
the same time cannot lose each other's rows: the later one finds its number
taken and works out its change again from what the first one left.

Rows of replaced writes stay on disk for readers of older versions; ``unused``
names them for whoever cleans up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from fleetpulse.streaming import fsutil


@dataclass(frozen=True)
class Version:
    """The writes of each table that count, and numbers that jobs keep with them,
    such as the last batch each has finished.  A write is an id, or the path of a
    dataset that stays where it is."""
    number: int = 0
    writes: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def of(self, table: str) -> list[str]:
        return self.writes.get(table, [])

    def adding(self, **added: str) -> Version:
        return replace(self, writes=self.writes | {t: [*self.of(t), w] for t, w in added.items()})

    def replacing(self, **kept: str) -> Version:
        return replace(self, writes=self.writes | {t: [w] for t, w in kept.items()})

    def marking(self, marks: dict[str, int]) -> Version:
        return replace(self, marks=self.marks | marks)


class VersionedTables:
    """Tables under one folder.  ``schemas`` has the columns of each; a column that
    ``partitions`` names for a table becomes its folders."""

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, StructType],
                 partitions: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schemas = schemas
        self.partitions = partitions or {}

    def current(self) -> Version:
        names = [n for n in fsutil.list_names(self.spark, f"{self.folder}/versions") if n.endswith(".json")]
        if not names:
            return Version()
        return Version(**json.loads(fsutil.read_text(self.spark, f"{self.folder}/versions/{max(names)}")))

    def write(self, table: str, rows: DataFrame) -> str:
        """Store rows that no reader sees until a version names the returned id."""
        write_id = uuid.uuid4().hex
        writer = rows.select(self.schemas[table].fieldNames()).write
        if table in self.partitions:
            writer = writer.partitionBy(self.partitions[table])
        writer.parquet(self._path(table, write_id))
        return write_id

    def read(self, table: str, writes: list[str]) -> DataFrame:
        """The rows of the given writes.  Columns that a dataset kept elsewhere
        lacks are null."""
        schema = self.schemas[table]
        own = [self._path(table, w) for w in writes if "/" not in w]
        frames = [self.spark.read.schema(schema).option("basePath", f"{self.folder}/{table}").parquet(*own)] if own else []
        for path in (w for w in writes if "/" in w):
            found = self.spark.read.parquet(path)
            frames.append(found.select(*(
                (F.col(f.name) if f.name in found.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema)))
        if not frames:
            return self.spark.createDataFrame([], schema)
        rows = frames[0].select(schema.fieldNames())
        for frame in frames[1:]:
            rows = rows.unionByName(frame.select(schema.fieldNames()))
        return rows

    def change(self, step: Callable[[Version], Version | None]) -> Version:
        """Publish what ``step`` makes of the current version; None changes nothing.

        ``step`` runs again if another job published first."""
        while True:
            before = self.current()
            after = step(before)
            if after is None:
                return before
            after = replace(after, number=before.number + 1)
            if fsutil.write_new_text(self.spark, f"{self.folder}/versions/{after.number:012d}.json",
                                     json.dumps(after.__dict__)):
                return after

    def unused(self) -> list[str]:
        """Folders of rows that the current version does not count.  A job that is
        still writing owns some of them."""
        now = self.current()
        return [f"{self.folder}/{table}/{name}" for table in self.schemas
                for name in fsutil.list_names(self.spark, f"{self.folder}/{table}")
                if name.startswith("write_id=") and name.removeprefix("write_id=") not in now.of(table)]

    def _path(self, table: str, write_id: str) -> str:
        return f"{self.folder}/{table}/write_id={write_id}"
