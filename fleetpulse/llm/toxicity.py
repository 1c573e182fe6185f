"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another, and each classifier sees the
probabilities of the categories before it.  While training, those come from
models that did not see the text (out of fold), so later classifiers learn how
far earlier ones can be trusted.

Features are words and word beginnings, as log counts.  The most telling ones
are selected by Spark over all labelled texts drawn; only their counts reach
the fit, whose size is bounded by TRAINING_TEXTS and FEATURES.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About this many labelled texts are drawn for training.
TRAINING_TEXTS = 8000
#: Features selected for each category.
FEATURES = 200
#: A feature must occur in this many of the drawn texts.
LEAST_TEXTS = 5
FOLDS = 4
BEGINNINGS = (5, 6, 7, 8)
CACHED_WORDS = 500_000

_WORD = re.compile(r"[^\W\d_]+")


def _features(word: str) -> list[str]:
    """The word itself, and its beginnings marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]


class _Columns(dict):
    """Feature numbers by word, looked up once per distinct word."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self._numbers = numbers

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > CACHED_WORDS:
            self.clear()
        found = tuple(self._numbers[f] for f in _features(word) if f in self._numbers)
        self[word] = found
        return found

    def values(self, text: str | None) -> np.ndarray:
        """Log counts of the features; the last is the text's length in words."""
        words = _WORD.findall((text or "").lower())
        found = np.zeros(len(self._numbers) + 1, np.float32)
        for columns in filter(None, map(self.__getitem__, words)):
            for column in columns:
                found[column] += 1
        found[-1] = len(words)
        return np.log1p(found)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method, intercept last."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        p = _chance(x @ weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge),
                               x.T @ (p - y) + ridge * weights)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class ClassifierChain:
    categories: list[str]
    numbers: dict[str, int]
    weights: list[np.ndarray]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities by text and category."""
        found = np.zeros((len(x), 0))
        for weights in self.weights:
            own = np.hstack([x, found]) @ weights[:-1] + weights[-1]
            found = np.hstack([found, _chance(own)[:, None]])
        return found


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> list[np.ndarray]:
    """Each category's weights, in order."""
    weights, earlier = [], np.zeros((len(x), 0))
    for y in labels.T:
        features = np.hstack([x, earlier])
        out_of_fold = np.zeros(len(x))
        for fold in np.unique(folds):
            held = folds == fold
            own = fit_logistic(features[~held], y[~held])
            out_of_fold[held] = _chance(features[held] @ own[:-1] + own[-1])
        weights.append(fit_logistic(features, y))
        earlier = np.hstack([earlier, out_of_fold[:, None]])
    return weights


def learn_chain(docs: DataFrame, labels: DataFrame, categories: list[str], id_col: str = "doc_id",
                text_col: str = "text", training_texts: int = TRAINING_TEXTS) -> ClassifierChain:
    """Learn from ``labels`` (id and one 0/1 column per category, in chain order).

    About ``training_texts`` labelled rows are drawn by a hash of their id; rows
    with a missing label are left out.  Without any labelled text the chain
    gives every category the probability zero."""
    known = labels.select(F.col(id_col).alias("id"), *categories).dropna()
    share = training_texts / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .join(F.broadcast(drawn), "id")

    def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({f for w in set(_WORD.findall((t or "").lower())) for f in _features(w)})
                     for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.string())), *batch.columns[1:]], ["features", *categories])

    kinds = ", ".join(f"{c} {drawn.schema[c].dataType.simpleString()}" for c in categories)
    sizes = sample.agg(F.count(F.lit(1)).alias("all"), *(F.sum(c).alias(c) for c in categories)).first()
    if not sizes["all"]:
        return ClassifierChain(categories, {}, [np.array([0.0] * (k + 1) + [-30.0]) for k in range(len(categories))])
    support = sample.select("text", *categories).mapInArrow(features_of, f"features array<string>, {kinds}") \
        .select(F.explode("features").alias("feature"), *categories).groupBy("feature") \
        .agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories)) \
        .where(F.col("n") >= LEAST_TEXTS)
    chosen: dict[str, int] = {}
    from fleetpulse.sources.tables import materialize
    support = materialize(support, "feature-support")
    for category in categories:
        rate = sizes[category] / sizes["all"]
        # How far the category's share among texts with the feature lies from its share at large.
        telling = F.abs(F.col(category) - rate * F.col("n")) / F.sqrt(F.col("n") + F.lit(LEAST_TEXTS))
        for row in support.orderBy(telling.desc(), "feature").limit(FEATURES).collect():
            chosen.setdefault(row.feature, len(chosen))

    def counts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _Columns(chosen)
        for batch in batches:
            found = [columns.values(t.as_py()).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.binary()), *batch.columns[2:]], ["id", "x", *categories])

    id_kind = drawn.schema["id"].dataType.simpleString()
    rows = sample.mapInArrow(counts_of, f"id {id_kind}, x binary, {kinds}") \
        .withColumn("fold", F.pmod(F.hash("id"), F.lit(FOLDS))).orderBy("id").collect()
    x = np.stack([np.frombuffer(r.x, np.float32) for r in rows]).astype(float)
    y = np.array([[float(r[c]) for c in categories] for r in rows])
    return ClassifierChain(categories, chosen, fit_chain(x, y, np.array([r.fold for r in rows])))


def classify_texts(docs: DataFrame, chain: ClassifierChain, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The id and every category's probability for every row, from its whole text.

    A null text counts as empty."""
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _Columns(chain.numbers)
        for whole in batches:
            for first in range(0, len(whole), 2048):
                batch = whole.slice(first, 2048)
                x = np.stack([columns.values(t.as_py()) for t in batch.column(1)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(p) for p in chain.predict(x).T)], ["id", *chain.categories])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        classify, f"id {kind}, " + ", ".join(f"{c} double" for c in chain.categories)).withColumnRenamed("id", id_col)
