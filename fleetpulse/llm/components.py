"""Connected components of a link table, without leaving the cluster.

Alternates two star operations: every node hands its neighbours to the
smallest one it knows, first the larger neighbours, then the smaller ones.
The links shrink to one star per component within a few rounds.  Each round
is written to the shared work folder, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.sources.tables import materialize


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """``links`` (high, low), high > low: relink neighbours to the node's minimum."""
    if larger:
        ends = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low"), F.col("high")))
    else:
        ends = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    least = ends.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    joined = ends.join(least, "node")
    if larger:
        moved = joined.where(F.col("other") > F.col("node")).select(
            F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("other").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("node"), F.col("least")))
    return moved.where(F.col("high") > F.col("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node
    reachable, itself included.  Loops and repeated links change nothing."""
    current = materialize(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("high > low").distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = materialize(_stars(_stars(current, larger=True), larger=False), "links")
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
