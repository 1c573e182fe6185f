"""Typed inputs shared by the jobs, read with only the columns they need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.late_lines import accepted_lines, rejected_lines
from fleetpulse.sources.messages import accepted_messages, rejected_messages
from fleetpulse.sources.tables import read_table, spread


MESSAGE_COLUMNS = ("arrival_seq", "dev_id", "sensor_id", "metric", "v", "unit", "t")


def raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_messages")


def messages(spark: SparkSession, tables_dir: str, extra_cols: list[str] | None = None) -> DataFrame:
    """Accepted telemetry messages (arrival_seq and the six fields)."""
    raw = raw_messages(spark, tables_dir)
    cols = ["arrival_seq", "payload"] + list(extra_cols or [])
    return accepted_messages(spread(raw.select(*cols)), extra_cols)


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_messages(spread(raw_messages(spark, tables_dir).select("arrival_seq", "payload")))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "late_lines")


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted late lines (file_name, line_no and the six fields)."""
    return accepted_lines(late_lines(spark, tables_dir))


def late_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_lines(late_lines(spark, tables_dir))


def stats_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/window_stats.parquet"


def device_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_windows")
