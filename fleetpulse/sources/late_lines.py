"""Decoding comma-separated late-message lines.

Each line is ``devId,sId,metric,v,unit,t`` with no header, quoting or
trimming.  A line splits at every comma; fields 1 to 6 are kept, further
fields ignored, and empty fields stay empty strings.  A line is accepted
when it has at least six fields, a non-empty device id and a sixth field
that is an optional sign and ASCII digits within signed 64 bits.  Rejects
carry the first failing reason: ``too_short``, ``no_device`` or
``bad_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetpulse.functions.integers import strict_long
from fleetpulse.session import new_run_dir

LINE_FIELDS = ["file_name", "line_no", "dev_id", "sensor_id", "metric", "v", "unit", "t"]
LINE_REJECT_FIELDS = ["file_name", "line_no", "line", "reason"]

TOO_SHORT = "too_short"
NO_DEVICE = "no_device"
BAD_TIME = "bad_time"


def decode_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the six telemetry fields and ``reason`` (null when accepted)."""
    parts = F.split(F.col(line_col), ",", -1)
    field = [F.get(parts, i) for i in range(6)]
    t_value = strict_long(field[5])
    reason = (F.when(F.size(parts) < 6, F.lit(TOO_SHORT))
              .when(field[0] == "", F.lit(NO_DEVICE))
              .when(t_value.isNull(), F.lit(BAD_TIME)))
    return lines.select(
        "*",
        field[0].alias("dev_id"), field[1].alias("sensor_id"), field[2].alias("metric"),
        field[3].alias("v"), field[4].alias("unit"), t_value.alias("t"),
        reason.alias("reason"))


def accepted_lines(lines: DataFrame) -> DataFrame:
    decoded = decode_lines(lines)
    return decoded.where(F.col("reason").isNull()).select(*LINE_FIELDS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    decoded = decode_lines(lines)
    return decoded.where(F.col("reason").isNotNull()).select(*LINE_REJECT_FIELDS)


def with_line_numbers(lines: DataFrame, folder: str) -> DataFrame:
    """(file_name, line_no, line) of text lines as a scan gives them, with the ``path``
    they come from and the ``block`` of it, by first byte.

    A large file is read in blocks by many tasks.  Each counts its own lines, and the
    counts of a file's earlier blocks are added.  The lines are written to ``folder``
    in between, since numbers hold only for one and the same scan."""
    lines.withColumn("_id", F.monotonically_increasing_id()).write.mode("overwrite").parquet(folder)
    scanned = lines.sparkSession.read.parquet(folder)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (scanned.groupBy("path", "block").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
              .select("path", "block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    return scanned.join(blocks, ["path", "block"]).select(
        "file_name", (F.col("_id") + F.col("_shift") + 1).alias("line_no"), "line")


def text_lines(files: DataFrame, named_by_folder: bool = False) -> DataFrame:
    """The lines of text files as ``with_line_numbers`` takes them.  A file is named by
    its path, or by its ``file_name=<name>`` folder."""
    path = F.col("_metadata.file_path")
    return files.select((F.col("file_name") if named_by_folder else path).alias("file_name"), path.alias("path"),
                        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def read_late_text(spark: SparkSession, path: str) -> DataFrame:
    """Late files as written by the capture job: one row per text line with
    its file name and line number."""
    return with_line_numbers(text_lines(spark.read.text(path)), f"{new_run_dir(spark, 'late-text')}/lines")


def scan_late_text(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line) of late text files below ``file_name=<name>`` folders.

    Lines end at a line feed, a carriage return or both, and are otherwise
    unchanged; blank lines are kept.  Large files are split over many tasks, so
    lines carry no number."""
    return (spark.read.schema("value string, file_name string").text(folder)
            .select("file_name", F.col("value").alias("line")))
