"""SimHash near-duplicates found by multi-index hashing.

A text's fingerprint has 64 bits; near-duplicates differ in few of them.  The
fingerprint is cut into segments whose search radii add up, by the pigeonhole
principle, to finding every pair within the distance: one side looks up its
own segment values, the other all values within the segment's radius, and
every match is verified on the complete fingerprint.

Equal fingerprints are one node from the start.  Before the full search each
segment value links its members to one of them, so that inside a large group
of near copies the search has no pairs left to return.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.sources.tables import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a text.

    A-Z are lower-cased, words are runs of anything but white space.  A bit is
    set when it is set in over half of the shingles' XXH64 values, repeats
    included.  A text of fewer words is one shingle; no words give zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[shingle_words - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def _with_fingerprint(shingle_words: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.int64())], ["id", "print"])
    return add


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, print) for every row; a null text has the fingerprint zero."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).mapInArrow(
        _with_fingerprint(shingle_words), "id long, print long")


def segments(max_distance: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of each segment.

    A pair that exceeds every radius r differs in at least sum(r + 1) bits, so
    radii with sum(r + 1) = max_distance + 1 miss nothing.  Three segments keep
    segment values selective (about 21 bits) at few enumerated neighbours."""
    count = min(3, max_distance + 1)
    extra = max_distance + 1
    radii = [extra // count - 1 + (i < extra % count) for i in range(count)]
    widths = [64 // count + (i < 64 % count) for i in range(count)]
    shifts = [sum(widths[:i]) for i in range(count)]
    return [(shift, min(width, 32), radius) for shift, width, radius in zip(shifts, widths, radii)]


def _ball(width: int, radius: int) -> list[int]:
    """All masks of at most ``radius`` bits in ``width``."""
    return [sum(1 << b for b in bits) for size in range(radius + 1)
            for bits in combinations(range(width), size)]


def _keys(nodes: DataFrame, max_distance: int, enumerate_ball: bool) -> DataFrame:
    parts = []
    for number, (shift, width, radius) in enumerate(segments(max_distance)):
        own = F.shiftrightunsigned("print", shift).bitwiseAND(F.lit((1 << width) - 1))
        masks = _ball(width, radius) if enumerate_ball else [0]
        parts += [own.bitwiseXOR(F.lit(mask)) * 4 + number for mask in masks]
    return nodes.withColumn("key", F.explode(F.array(*parts)))


def near_links(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between ids of ``nodes`` (id, print; prints distinct) that
    connect the same groups as all pairs within ``max_distance`` bits do."""
    table = _keys(nodes, max_distance, enumerate_ball=False)
    hubs = table.groupBy("key").agg(F.min(F.struct("id", "print")).alias("hub"))
    near = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= max_distance
    first = materialize(
        table.join(hubs, "key").where((F.col("id") != F.col("hub.id")) & near("print", "hub.print"))
        .select(F.col("id").alias("a"), F.col("hub.id").alias("b")).distinct(), "near-links")
    groups = connected_components(first)
    grouped = materialize(
        nodes.join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("id", "print", F.coalesce("component", "id").alias("component")), "near-groups")
    asking = _keys(grouped, max_distance, enumerate_ball=True).select(
        "key", F.col("print").alias("p"), F.col("component").alias("a"))
    own = _keys(grouped, max_distance, enumerate_ball=False).select(
        "key", "print", F.col("component").alias("b"))
    second = asking.join(own, (asking.key == own.key) & (F.col("a") != F.col("b")) & near("p", "print"))
    return first.union(second.select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest
    id reachable over fingerprints at most ``max_distance`` bits apart.  Texts
    without words share the fingerprint zero and link like any other."""
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = materialize(prints.groupBy("print").agg(F.min("id").alias("id")), "distinct-fingerprints")
    groups = connected_components(near_links(nodes, max_distance)).withColumnRenamed("node", "id")
    of_print = nodes.join(groups, "id", "left").select(
        "print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(of_print, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")
