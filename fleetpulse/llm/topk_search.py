"""Exact top-k search by integer inner product, one term at a time.

Rows are packed into blocks.  For some queries and some candidates of two
blocks, every term (vector component) adds its posting column, weighted by each
query, into a dense score array; the columns of common terms are added by one
matrix product.  The best k are selected there and the winners of all blocks
merged by a small window.  Query blocks meet candidate blocks by an
equality join on their numbers, so no side is broadcast.  A block holds a bounded
number of weights, in the smallest integer type that fits them, and a task gets
few blocks, so neither memory nor the data read by a task grows with the tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weights in a block.
BLOCK_WEIGHTS = 1 << 22
#: Candidates that are worth a block of their own, to keep all cores busy.
LEAST_CANDIDATES = 4096
#: Blocks for each core, if there are candidates enough.
BLOCKS_PER_CORE = 4
#: Scores held at once are those of so many queries and candidates.
QUERIES_AT_ONCE = 128
CANDIDATES_AT_ONCE = 4096

_BLOCK = "block int, ids binary, weights binary, terms int, type string"


def integer_weights(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, weights): each component x as floor(256 * x).

    Vectors that are null, or hold a null or non-finite component, are left out."""
    value = F.col(vector_col)
    usable = value.isNotNull() & F.forall(
        value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(value, lambda x: F.floor(x.cast("double") * 256)).alias("weights"))


def _pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    lists = pa.concat_arrays(rows["weights"].chunks)
    sizes = pc.list_value_length(lists).to_numpy()
    weights = np.zeros((len(sizes), sizes.max()), np.int64)
    weights[np.arange(weights.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    low, high = weights.min(initial=0), weights.max(initial=0)
    small = next(t for t in (np.int16, np.int32, np.int64) if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    return pa.table({"block": pa.array([key[0].as_py()], pa.int32()),
                     "ids": [pc.fill_null(rows["id"], np.iinfo(np.int64).min).to_numpy().tobytes()],
                     "weights": [weights.astype(small).tobytes()],
                     "terms": pa.array([weights.shape[1]], pa.int32()), "type": [np.dtype(small).str]})


def _blocks(vectors: DataFrame, least: int = 1) -> tuple[DataFrame, int]:
    """One packed row per block, and the number of blocks: ``least``, or more
    where those would hold too many weights."""
    rows, terms = vectors.agg(F.count(F.lit(1)), F.max(F.size("weights"))).first()
    least = min(least, rows // LEAST_CANDIDATES)
    count = max(1, least, -(-rows * (terms or 0) // BLOCK_WEIGHTS))
    block = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    return vectors.groupBy(block.alias("block")).applyInArrow(_pack, _BLOCK), count


def _matrix(ids: bytes, weights: bytes, terms: int, kind: str) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(ids, np.int64)
    return keys, np.frombuffer(weights, kind).reshape(len(keys), terms)


def _number_type(queries: np.ndarray, candidates: np.ndarray) -> type:
    """The fastest type that holds every possible score exactly."""
    largest = candidates.shape[1]
    for weights in (queries, candidates):
        largest *= max(-int(weights.min(initial=0)), int(weights.max(initial=0)))
    return np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64


def _best(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best of each row, ties to the smaller id."""
    order = np.lexsort((ids, ~scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    chosen = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[chosen], ids[chosen], scores[chosen]


def block_top_k(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
                candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of one block for each query of one block, as
    query ids, candidate ids and scores."""
    terms = min(queries.shape[1], candidates.shape[1])
    queries, candidates = queries[:, :terms], candidates[:, :terms]
    kind = _number_type(queries, candidates)
    lowest = np.iinfo(kind).min if kind is np.int64 else -np.inf
    queries = queries.astype(kind)
    found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The score that a further candidate must reach.
    least = np.full(len(queries), lowest, kind)
    for first in range(0, len(ids), CANDIDATES_AT_ONCE):
        keys = ids[first:first + CANDIDATES_AT_ONCE]
        postings = candidates[first:first + CANDIDATES_AT_ONCE].T.astype(kind, order="C")
        held = np.count_nonzero(postings, axis=1)
        # Terms that most rows hold are added together, as full columns.
        common, rare = np.flatnonzero(2 * held > len(keys)), np.flatnonzero((held > 0) & (2 * held <= len(keys)))
        columns = postings[common]
        rows = {term: np.flatnonzero(postings[term]) for term in rare}
        asked_too = np.flatnonzero(np.isin(keys, query_ids))
        news = [found]
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            asked = queries[part]
            scores = asked[:, common] @ columns
            for term in rare:
                scores[:, rows[term]] += asked[:, term, None] * postings[term, rows[term]]
            row, own = np.nonzero(query_ids[part, None] == keys[asked_too])
            scores[row, asked_too[own]] = lowest
            good = scores >= least[part, None]
            if len(keys) > k and np.count_nonzero(good) > 4 * k * len(asked):
                good &= scores >= np.partition(scores, len(keys) - k, axis=1)[:, len(keys) - k, None]
            good[row, asked_too[own]] = False
            row, column = np.divmod(np.flatnonzero(good), len(keys))
            news.append(_best(row + start, keys[column], scores[row, column].astype(np.int64), k))
        found = _best(*(np.concatenate(x) for x in zip(*news)), k)
        full = np.flatnonzero(np.bincount(found[0], minlength=len(queries)) == k)
        least[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
    return query_ids[found[0]], found[1], found[2]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                pair = batch.slice(i, 1).to_pylist()[0]
                asked, searched = (_matrix(*(pair[side + c] for c in ("ids", "weights", "terms", "type")))
                                   for side in ("q_", ""))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in block_top_k(*asked, *searched, k)], ["query_id", "vec_id", "score"])
    return search


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) for frames of (id, weights).

    A query never finds its own id.  Equal scores rank by the smaller id, and a
    query with fewer than k candidates returns all of them.  Vectors of unequal
    length are compared as if padded with zeros.  Scores are 64-bit integers."""
    cores = queries.sparkSession.sparkContext.defaultParallelism
    query_blocks, query_count = _blocks(queries)
    candidate_blocks, candidate_count = _blocks(candidates, BLOCKS_PER_CORE * cores)
    pair = ["q_block", "block"]
    asked = query_blocks.select(
        *(F.col(c).alias(f"q_{c}") for c in query_blocks.columns),
        F.explode(F.sequence(F.lit(0), F.lit(candidate_count - 1))).alias("block"))
    searched = candidate_blocks.withColumn(
        "q_block", F.explode(F.sequence(F.lit(0), F.lit(query_count - 1))))
    pairs = query_count * candidate_count
    if pairs > int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        # More pairs then make more tasks, not larger ones.
        asked, searched = asked.repartition(pairs, *pair), searched.repartition(pairs, *pair)
    winners = asked.join(searched, pair).drop(*pair).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (winners.withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
