"""Explicit schemas.  Nothing is inferred from data."""

from pyspark.sql import types as T

# Raw delivered message as the stream carries it.
RAW_MESSAGE = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("partition_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("message_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# The six keys of a telemetry payload, all read as text: a string member
# gives its value, any other member its JSON text as Spark writes it (2 as
# "2", 2.0 as "2.0", true as "true").  _corrupt_record flags unparsable input.
PAYLOAD = T.StructType([
    T.StructField("devId", T.StringType()),
    T.StructField("sId", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("v", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("t", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

TELEMETRY_FIELDS = ["dev_id", "sensor_id", "metric", "v", "unit", "t"]

TELEMETRY = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("dev_id", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("v", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("t", T.LongType()),
])

LATE_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

DEVICE_WINDOW = T.StructType([
    T.StructField("dev_id", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("is_faulty", T.BooleanType()),
])

STATS_COLUMNS = ["online_rate", "fault_rate", "online_count", "fault_count",
                 "fleet_size", "window_start", "window_end"]

STATS = T.StructType([
    T.StructField("online_rate", T.DoubleType()),
    T.StructField("fault_rate", T.DoubleType()),
    T.StructField("online_count", T.LongType()),
    T.StructField("fault_count", T.LongType()),
    T.StructField("fleet_size", T.LongType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
])

# One stored statistics row: a window's figures at one revision.
STORED_STATS = T.StructType(STATS.fields + [
    T.StructField("revision", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("stat_date", T.DateType()),
])

STORED_STATS_COLUMNS = [f.name for f in STORED_STATS.fields]

STATS_CELL = T.StructType([
    T.StructField("source_table", T.StringType()),
    T.StructField("row_key", T.BinaryType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("cell_ts", T.LongType()),
    T.StructField("value", T.BinaryType()),
])
