"""Embeddings turned to uncorrelated components of variance one.

All covariances come from variances alone: that of the sum of two dimensions
exceeds their own two by twice their covariance.  Each task adds up the squares
of the centred values, for every dimension and every sum of two, in exact
whole numbers.  To keep the values whole, a vector x of n with the sums S is
centred as n x - S.  The driver sees one number for each pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.vectors import matrix, most_common_length, scaled, usable
from fleetpulse.sources.tables import materialize

COMPONENTS = 4
SCALE = 256
#: Rows whose squares are added before they leave 64-bit numbers.
BLOCK = 1024
_HALF = 26


@dataclass(frozen=True)
class Whitening:
    """The number of vectors fitted, their sums, and the directions (dimension,
    component) with their variances, by falling variance."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.n * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) / self.n @ self.directions / np.sqrt(self.variances)


def sums_of_squares(values: np.ndarray) -> list[int]:
    """The exact sum of squares of each column; values lie below 2 to the 52nd."""
    high, low = values >> _HALF, values & (1 << _HALF) - 1
    add = lambda a, b: np.einsum("ij,ij->j", a, b).tolist()
    return [(h << 2 * _HALF) + (m << _HALF + 1) + l for h, m, l in zip(add(high, high), add(high, low), add(low, low))]


def _squares(n: int, sums: np.ndarray):
    """For every dimension (i, i) and every sum of two (i, j): its sum of squares."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(sums)
        found = [[0] * (size - i) for i in range(size)]
        for batch in batches:
            whole = n * matrix(batch.column(0), size) - sums
            for start in range(0, len(whole), BLOCK):
                centred = np.asfortranarray(whole[start:start + BLOCK])
                for i, own in enumerate(found):
                    other = centred[:, i:].copy(order="F")
                    other[:, 1:] += centred[:, i:i + 1]
                    found[i] = [a + b for a, b in zip(own, sums_of_squares(other))]
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
             pa.array([Decimal(v) for own in found for v in own], pa.decimal128(38, 0))], ["i", "j", "squares"])
    return add


def covariance(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance matrix of the ``n`` vectors ``fit`` (x), each entry the double
    nearest to its exact value."""
    size = len(sums)
    rows = fit.select("x").mapInArrow(_squares(n, sums), "i int, j int, squares decimal(38,0)") \
        .groupBy("i", "j").agg(F.sum("squares").alias("squares")).collect()
    squares = {(r.i, r.j): int(r.squares) for r in rows}
    found = np.zeros((size, size))
    for (i, j), both in squares.items():
        twice = 2 * both if i == j else both - squares[i, i] - squares[j, j]
        found[i, j] = found[j, i] = twice / (2 * n ** 3)
    return found


def fit_whitening(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening learned from the vectors ``fit`` (x); none without vectors.

    Directions along which the vectors do not vary cannot be whitened and are left out."""
    places = fit.select(F.posexplode("x").alias("place", "value")).groupBy("place") \
        .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("place").collect()
    if not places:
        return None
    n, sums = places[0].n, np.array([p.total for p in places], np.int64)
    found = covariance(fit, n, sums)
    variances, directions = np.linalg.eigh(found)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > max(np.trace(found), 0) * len(sums) * np.finfo(float).eps]
    return Whitening(n, sums, directions[:, order], variances[order], float(np.trace(found)))


def _apply(model: Whitening):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), len(model.sums))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array((model.centred(x) ** 2).sum(axis=1)),
                 pa.array(list(model.whitened(x)), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])
    return apply


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(id, deviation, whitened) of ``vectors`` (id, x): the exact squared length of
    n x - S, which must fit 64 bits, and the whitened components."""
    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "x").mapInArrow(_apply(model), f"id {kind}, deviation long, whitened array<double>")


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the covariance matrix of the whitened vectors is from the identity,
    in its worst entry."""
    size = len(model.variances)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    white = whiten(fit.select(F.lit(0).alias("id"), "x"), model)
    found = white.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first() if pairs else []
    return max((abs(value - (i == j)) for value, (i, j) in zip(found, pairs)), default=0.0)


def whitened_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component: (id, component, n, deviation,
    whitened, explained, identity_error).

    Components count as floor(256 x).  The whitening is learned from each distinct
    vector once, ``n`` in all, so that copies carry no weight, and applied to every
    row.  Vectors that are null or hold a null or non-finite component are left
    out, and so are empty ones and those of another length than most.  ``explained``
    is the component's share of the total variance.  There are fewer components
    where the vectors vary in fewer directions."""
    whole = vectors.where(usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), scaled(F.col(vector_col), SCALE).alias("x"))
    whole = whole.where(F.size("x") == most_common_length(whole))
    fit = materialize(whole.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fit, components)
    kind = whole.schema["id"].dataType.simpleString()
    if model is None:
        return whole.sparkSession.createDataFrame(
            [], f"{id_col} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    return whiten(whole, model).select("id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        "deviation", F.col("value").alias("whitened"), F.get(explained, F.col("place")).alias("explained"),
        F.lit(float(identity_error(fit, model))).alias("identity_error"))
