"""Result sinks for streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetpulse.schemas import TELEMETRY_FIELDS


def start_sink(results: DataFrame, fmt: str, checkpoint: str, path: str | None = None,
               output_mode: str = "append", query_name: str | None = None,
               available_now: bool = False, processing_time: str | None = None):
    """Start a streaming query writing ``results`` to ``console``, ``memory``
    or a file format (``parquet``, ``json``, ...).  The checkpoint is always
    set, so a restarted query resumes where it stopped."""
    writer = (results.writeStream.format(fmt).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if path:
        writer = writer.option("path", path)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def as_kafka_records(late: DataFrame) -> DataFrame:
    """Late heartbeats as Kafka records: key = device id, value = a JSON
    object with the message keys (devId, sId, metric, v, unit, t)."""
    keys = dict(zip(TELEMETRY_FIELDS, ["devId", "sId", "metric", "v", "unit", "t"]))
    value = F.to_json(F.struct(*[F.col(c).alias(k) for c, k in keys.items()]))
    return late.select(F.col("dev_id").cast("string").alias("key"), value.alias("value"))


def late_rows_to_kafka(late: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Publish late heartbeats to a Kafka topic (see ``as_kafka_records``)."""
    return (as_kafka_records(late)
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())
