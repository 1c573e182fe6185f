"""Exact duplicates of whole texts.

Texts are equal when they are the same after every run of white space became
one space.  Rows are grouped by a 128-bit hash of that text together with the
text itself, so the aggregation compares bytes inside each hash group and two
texts that merely share a hash stay apart.  Copies are combined before the
shuffle: a text that makes up a third of the table reaches it once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of white space that are not already a single space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised_text(text: Column) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the smallest id with an
    equal text), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    A null text counts as empty, and all empty texts are equal.  Repeated ids
    give repeated rows.  Other columns of ``docs`` are ignored."""
    texts = docs.select(F.col(id_col).alias("_id"), normalised_text(F.col(text_col)).alias("_text"))
    hashed = texts.withColumn("_hash", F.unhex(F.md5("_text")))
    groups = (
        hashed.groupBy("_hash", "_text")
        .agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("_hash", F.sha2("_text", 256).alias("_sha"), "keep_id", "group_size")
    )
    members = hashed.select("_id", "_hash", F.sha2("_text", 256).alias("_sha"))
    return members.join(groups, ["_hash", "_sha"]).select(
        F.col("_id").alias(id_col), "keep_id", "group_size",
        (F.col("_id") == F.col("keep_id")).alias("kept"), F.col("_sha").alias("text_sha256"))
