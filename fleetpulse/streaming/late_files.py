"""Intake of late text files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from fleetpulse.sources.late_lines import decode_lines, with_line_numbers
from fleetpulse.streaming import fsutil

FIELDS = ["dev_id", "sensor_id", "metric", "v", "unit"]
TAKEN_LINE = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
    *(T.StructField(c, T.StringType()) for c in FIELDS), T.StructField("t", T.LongType())])


def take_in_late_files(spark: SparkSession, lines: DataFrame, work_dir: str) -> DataFrame:
    """Number and parse the lines of late text files until no new file is left.

    ``lines`` is a stream such as ``late_text_stream`` gives.  Usable lines go to the
    ``accepted`` table, others with their reason to ``unusable``, so that senders can
    find and correct them; returned are both.  Each file is taken in once, also if the
    job is stopped and run again with the same ``work_dir``."""
    tables = [f"{work_dir}/{name}" for name in ("accepted", "unusable")]

    def apply(batch: DataFrame, batch_id: int) -> None:
        scanned = f"{work_dir}/scanned/batch={batch_id}"
        decoded = decode_lines(with_line_numbers(batch, scanned))
        fields = [F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in (*FIELDS, "t")]
        decoded = decoded.select("file_name", "line_no", "line", "reason", *fields)
        for table, chosen in zip(tables, ("reason IS NULL", "reason IS NOT NULL")):
            decoded.where(chosen).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        fsutil.delete(spark, scanned)

    query = (lines.writeStream.foreachBatch(apply).option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    written = [t for t in tables if fsutil.exists(spark, t)]
    if not written:
        return spark.createDataFrame([], TAKEN_LINE)
    return spark.read.schema(TAKEN_LINE).option("recursiveFileLookup", "true").parquet(*written)
