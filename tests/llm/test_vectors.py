"""Vector codes and whitening against plain arithmetic, on small made-up vectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, code string"
UNUSABLE = [None, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [], [1.0] * 4]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Vectors in few steps, so that distances tie, with repeated ones and odd ones."""
    draw = np.random.default_rng(7)
    own = [(draw.normal(size=8) @ np.diag([3, 2.5, 2, 1.5, 1, 1, 1, 1])).round(1).tolist() for _ in range(400)]
    own += own[:30] + [own[0]] * 50
    found = [(i, v, None if i % 5 == 0 else i % 3, "clash", "clash") for i, v in enumerate(own)]
    return found + [(1000 + i, v, 1, None, None) for i, v in enumerate(UNUSABLE)]


def as_floats(vector) -> np.ndarray:
    return np.array(vector, np.float32).astype(float)


def usable(rows):
    return [r for r in rows if r[0] < 1000]


def test_search_finds_the_first_nearest_entry():
    draw = np.random.default_rng(1)
    for spread in (2, 50):
        entries, vectors = (draw.integers(-spread, spread, (n, 3)) for n in (60, 500))
        gaps = ((vectors[:, None] - entries[None]) ** 2).sum(axis=2)
        best, distance = vector_codes.Codebook.of(entries).nearest(vectors)
        assert best.tolist() == gaps.argmin(axis=1).tolist()
        assert distance.tolist() == gaps.min(axis=1).tolist()


def test_codes_equal_comparing_all_entries(spark, rows):
    coded, codebooks = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3))
    x = {i: np.floor(as_floats(v) * 1024).astype(int) for i, v, *_ in usable(rows)}
    books = [[x[i][2 * p:2 * p + 2] for i in sorted(x)[:256]] for p in range(4)]
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (((part - book[e]) ** 2).sum(), e))
    for p, book in enumerate(books):
        parts = [v[2 * p:2 * p + 2] for v in x.values()]
        for _ in range(4):
            given = [nearest(part, book) for part in parts]
            for entry in set(given):
                own = [part for part, g in zip(parts, given) if g == entry]
                book[entry] = sum(own) // len(own)
    assert codebooks.tolist() == [[e.tolist() for e in book] for book in books]
    labels, errors = {}, {}
    for i, _, label, *_ in usable(rows):
        code = [nearest(x[i][2 * p:2 * p + 2], book) for p, book in enumerate(books)]
        errors[i] = (bytes(code), int(((x[i] - vector_codes.decode(bytes(code), codebooks)) ** 2).sum()))
        labels[label] = labels.get(label, 0) + errors[i][1]
    assert {r.id: (bytes(r.code), r.error, r.label_error) for r in coded.collect()} == \
        {i: (*errors[i], labels[label]) for i, _, label, *_ in usable(rows)}


def test_sums_of_squares_are_exact():
    values = np.random.default_rng(2).integers(-(1 << 51), 1 << 51, (whitening.BLOCK, 3))
    assert whitening.sums_of_squares(values) == [sum(int(v) ** 2 for v in column) for column in values.T]


def test_whitening_equals_exact_covariances(spark, rows):
    found = whitening.whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    x = {i: np.floor(as_floats(v) * 256).astype(int).tolist() for i, v, *_ in usable(rows)}
    fit = sorted(set(map(tuple, x.values())))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    mean = [Fraction(s, n) for s in sums]
    exact = [[sum((v[i] - mean[i]) * (v[j] - mean[j]) for v in fit) / n for j in range(8)] for i in range(8)]
    values, vectors = np.linalg.eigh(np.array(exact, float))
    assert len(found) == 4 * len(x)
    signs = {}
    for r in found:
        direction, e = vectors[:, -r.component], values[-r.component]
        want = float(np.array([float(a - m) for a, m in zip(x[r.vec_id], mean)]) @ direction / np.sqrt(e))
        sign = signs.setdefault(r.component, np.sign(want * r.whitened))
        assert abs(want * sign - r.whitened) < 1e-9
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x[r.vec_id], sums))
        assert abs(r.explained - e / values.sum()) < 1e-12 and r.identity_error < 1e-9


def test_too_few_vectors(spark):
    none = spark.createDataFrame([(i, v, 1, None, None) for i, v in enumerate(UNUSABLE[:5])], SCHEMA)
    one = spark.createDataFrame([(1, [1.0] * 8, None, None, None)] * 2, SCHEMA)
    for empty in (none, none.limit(0)):
        assert vector_codes.compress(empty)[0].count() == 0
        assert whitening.whitened_vectors(empty).count() == 0
    assert [(bytes(r.code), r.error) for r in vector_codes.compress(one)[0].collect()] == [(bytes(4), 0)] * 2
    # Vectors that do not vary have no directions.
    assert whitening.whitened_vectors(one).count() == 0
