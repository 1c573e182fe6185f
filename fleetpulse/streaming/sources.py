"""Opening the raw message stream.

Production reads Kafka with Spark's own source (the connector jar must be on
the classpath); files of raw messages, in the raw-message schema, are read
with the file source.  Both resume from the query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetpulse.schemas import LATE_LINE, RAW_MESSAGE
from fleetpulse.sources.late_lines import text_lines
from fleetpulse.sources.tables import stream_path


def message_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Raw messages from Parquet files, oldest files first.  Files must be
    added in arrival order for lateness to follow arrival_seq.

    A long backlog arrives in batches of at most so many files, or of about so many
    bytes."""
    reader = spark.readStream.schema(RAW_MESSAGE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(stream_path(path))


def message_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         starting_offsets: str = "earliest",
                         max_offsets_per_trigger: int = 50_000_000) -> DataFrame:
    """Raw messages from a Kafka topic in the raw-message schema, at most
    ``max_offsets_per_trigger`` in a batch.

    Kafka gives no order across partitions; arrival_seq is derived from the
    broker timestamp (microseconds) and the partition.  Records that share both
    share arrival_seq, and the jobs take them in the order of their offsets."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
           .load())
    return kafka_records_to_messages(raw)


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Kafka records (key, value, partition, offset, timestamp) in the
    raw-message schema, with arrival_seq derived as described above."""
    return records.select(
        (F.unix_micros("timestamp") * F.lit(1024) + F.col("partition")).alias("arrival_seq"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("partition_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"))


def late_line_file_stream(spark: SparkSession, path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Late lines as a stream: Parquet files of (file_name, line_no, line)."""
    reader = spark.readStream.schema(LATE_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def late_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     named_by_folder: bool = False) -> DataFrame:
    """The lines of late comma-separated text files as a stream of (file_name, path,
    block, line).  Large files are read by many tasks; ``with_line_numbers`` numbers the
    lines of a batch.  With ``named_by_folder`` the files lie in ``file_name=<name>``
    folders below ``path``."""
    reader = spark.readStream.schema("value string, file_name string" if named_by_folder else "value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return text_lines(reader.text(path), named_by_folder)
