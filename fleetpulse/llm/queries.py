"""The operators applied to the tables of a data folder, one function
``(spark, tables_dir)`` per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (
    chat_format, decontamination, exact_dedup, katz, language_id, packing,
    piece_coding, simhash, topk_search, toxicity, vector_codes, whitening)
from fleetpulse.sources.tables import read_table


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    weights = topk_search.integer_weights(
        read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return topk_search.top_k(weights.where(F.col("id") % 50 == 0), weights, k=5)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.learn_languages(docs.where(~language_id.held_out(F.col("doc_id"))))
    return language_id.identify_languages(docs, model).withColumn(
        "held_out", language_id.held_out(F.col("doc_id")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of at most 2,048 tokens."""
    pieces = packing.pack_texts(
        read_table(spark, tables_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of conversations (conv_id, turn, role, text) read back from their
    rendered form; each row is one message."""
    events = conversations.select(
        "conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
    return chat_format.digests(chat_format.render(chat_format.final_messages(events)))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return katz.score_texts(read_table(spark, tables_dir, "documents"), ~held_out).select(
        "*", held_out.alias("held_out"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with the hash of the text they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_coding.encode_texts(read_table(spark, tables_dir, "documents"), model_file)
    return piece_coding.decode_texts(encoded, model_file).select(
        "doc_id", "n_pieces", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ClassifierChain:
    """Low quality first, whose probability then helps to recognise toxic texts."""
    return toxicity.learn_chain(
        docs, labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"),
        ["low_quality", "toxic"])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probabilities of low quality and toxicity, and the verdict."""
    docs = read_table(spark, tables_dir, "documents")
    chain = toxicity_chain(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.classify_texts(docs, chain).select(
        "doc_id", F.col("low_quality").alias("low_quality_score"),
        F.col("toxic").alias("toxic_score"), (F.col("toxic") >= 0.5).alias("toxic"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how many of its words repeat test items, and which."""
    found = decontamination.repeated_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of four bytes, with its error."""
    coded, codebooks = vector_codes.compress(read_table(spark, tables_dir, "embeddings"))
    return coded.select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.lit(vector_codes.fingerprint(codebooks)).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    return whitening.whitened_vectors(read_table(spark, tables_dir, "embeddings"))
