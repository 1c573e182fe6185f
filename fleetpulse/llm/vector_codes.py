"""Vectors compressed to a few bytes: one codebook entry for each part.

The entries are refined by k-means rounds.  The nearest entry is found by
Orchard's search.  Each entry keeps all others sorted by their distance from
it.  The search walks the list of the best entry so far; a better one found
there takes over with its own list.  Nothing beyond twice the current distance
can be nearer, so there the search ends.

Codebooks have a fixed size, whatever the number of vectors, and only their
sums and counts travel between the tasks and the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.vectors import matrix, most_common_length, scaled, usable
from fleetpulse.sources.tables import materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Vectors searched together.
BLOCK = 4096


@dataclass(frozen=True)
class Codebook:
    """Entries of one part with each entry's neighbours, nearest first, and their
    squared distances."""
    entries: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray

    @staticmethod
    def of(entries: np.ndarray) -> Codebook:
        gaps = np.stack([((entries - one) ** 2).sum(axis=1) for one in entries])
        neighbours = np.argsort(gaps, axis=1, kind="stable")
        return Codebook(entries, neighbours, np.take_along_axis(gaps, neighbours, axis=1))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each vector, of equally near ones the first, and
        the squared distance.  All vectors take each step of their search together."""
        best = np.zeros(len(vectors), np.int64)
        distance = ((vectors - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((len(vectors), len(self.entries)), bool)
        seen[:, 0] = True
        place = np.zeros(len(vectors), np.int64)
        searching = np.arange(len(vectors))
        while True:
            searching = searching[place[searching] < len(self.entries)]
            searching = searching[self.gaps[best[searching], place[searching]] <= 4 * distance[searching]]
            if not len(searching):
                return best, distance
            other = self.neighbours[best[searching], place[searching]]
            place[searching] += 1
            fresh = ~seen[searching, other]
            asking, other = searching[fresh], other[fresh]
            seen[asking, other] = True
            found = ((vectors[asking] - self.entries[other]) ** 2).sum(axis=1)
            better = (found < distance[asking]) | (found == distance[asking]) & (other < best[asking])
            moved = asking[better]
            best[moved], distance[moved], place[moved] = other[better], found[better], 0


def _assigned(batches: Iterator[pa.RecordBatch], column: str, entries: np.ndarray):
    """Blocks of rows with their parts, the nearest entry of each part and its distance."""
    books = [Codebook.of(part) for part in entries]
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            rows = batch.slice(start, BLOCK)
            parts = np.split(matrix(rows.column(column), entries.shape[0] * entries.shape[2]), len(books), axis=1)
            found = [book.nearest(part) for book, part in zip(books, parts)]
            yield rows, parts, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])


def _sums(entries: np.ndarray):
    """One row for each component of each entry: the sum of its parts, and their number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(entries), np.zeros(entries.shape[:2], np.int64)
        for _, parts, nearest, _ in _assigned(batches, "x", entries):
            for own, count, part, entry in zip(sums, counts, parts, nearest):
                np.add.at(own, entry, part)
                count += np.bincount(entry, minlength=len(count))
        used = np.flatnonzero(np.repeat(counts, entries.shape[2]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(sums.ravel()[used]), pa.array(np.repeat(counts, entries.shape[2])[used])],
            ["place", "total", "n"])
    return add


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, size: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of ``vectors`` (id, x).

    They start from the vectors with the ``size`` smallest ids.  Each round gives
    every part to its nearest entry and moves the entry to the rounded-down mean
    of its parts; an entry without parts stays."""
    first = vectors.orderBy("id", "x").limit(size).select("x").collect()
    start = np.array([row.x for row in first], np.int64)
    entries = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds):
        found = vectors.select("x").mapInArrow(_sums(entries), "place long, total long, n long") \
            .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
        moved = entries.ravel().copy()
        moved[found["place"]] = found["total"] // found["n"]
        entries = moved.reshape(entries.shape)
    return entries


def _codes(entries: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, nearest, distances in _assigned(batches, "x", entries):
            codes = np.ascontiguousarray(nearest.T.astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(distances.sum(axis=0))], ["id", "label", "code", "error"])
    return encode


def decode(code: bytes, entries: np.ndarray) -> np.ndarray:
    """The vector of whole numbers that a code stands for."""
    return np.concatenate([part[entry] for part, entry in zip(entries, code)])


def fingerprint(entries: np.ndarray) -> str:
    """The SHA-256 of all components as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks.

    Components count as floor(1024 x); their squared distances must fit 64 bits.
    Rows are (id, label, code, error, label_error): one byte for each part, the
    squared distance of the decoded vector, and that summed over all rows with the
    same label, nulls together.  Vectors that are null or hold a null or
    non-finite component are left out, and so are those of another length than
    most, or a length that ``parts`` does not divide.  Repeated rows stay."""
    whole = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), scaled(F.col(vector_col), SCALE).alias("x"))
    length = most_common_length(whole, parts)
    if not length:
        none = whole.limit(0).select("id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"),
                                     F.lit(0).cast("long").alias("label_error"))
        return none, np.zeros((parts, 0, 0), np.int64)
    whole = whole.where(F.size("x") == length)
    entries = learn_codebooks(whole, parts, rounds=rounds)
    fields = {f.name: f.dataType.simpleString() for f in whole.schema}
    coded = materialize(whole.mapInArrow(
        _codes(entries), f"id {fields['id']}, label {fields['label']}, code binary, error long"), "vector-codes")
    of_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("same"))).drop("same"), entries
