"""From raw documents to packed training sequences, stage by stage.

Each stage is a function ``(spark, docs, tables_dir)``; all but the last return
the columns of ``documents``.  A stage's result is written before the next one
starts, so a lost executor costs a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import language_id, line_dedup, packing, queries, simhash, toxicity
from fleetpulse.sources.tables import materialize, read_table

#: Shorter lines, such as headings and closing brackets, recur by chance in unrelated texts.
LEAST_LINE_WORDS = 5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out texts without letters, and those that no language the labelled
    documents teach fits better than all others together.

    A text in a language they do not teach goes to the nearest one, and may stay."""
    model = language_id.learn_languages(docs.where(~language_id.held_out(F.col("doc_id"))))
    found = language_id.identify_languages(docs, model)
    rejected = found.where((F.col("lang_pred") == language_id.UNDETERMINED) | (F.col("score") < 0.5))
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps texts that the classifier chain does not hold toxic."""
    chain = queries.toxicity_chain(docs, read_table(spark, tables_dir, "labels"))
    toxic = toxicity.classify_texts(docs, chain).where("toxic >= 0.5")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out lines of at least five distinct words that nearly repeat an earlier
    line of any text."""
    repeated = line_dedup.repeated_lines(docs, least_words=LEAST_LINE_WORDS)
    return line_dedup.without_lines(docs, repeated).withColumn("n_chars", F.length("text").cast("long"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group."""
    copies = simhash.near_duplicates(docs).where("doc_id <> component_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of what is left, in sequences of at most 2,048 tokens."""
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", known_language),
    ("toxicity", not_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", one_of_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to ``documents``; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
