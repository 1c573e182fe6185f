"""Statistics exported from a wide-column store, one row per cell.

Two legacy layouts exist, both with column family ``f1`` and 8-byte
big-endian values:

* ``fleet:stats_by_start``: row key = window start; no end is stored, so
  window_end = window_start + window size.
* ``fleet:stats_by_end``: row key = window end; window start is the
  ``windowstart`` cell.

Qualifiers (the legacy names): ``kaijilv`` online rate and ``guzhanglv``
fault rate (doubles); ``kaijishu`` online count, ``guzhangshu`` fault count,
``amount`` or ``devamount`` fleet size, ``windowstart`` window start (longs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.functions.binary import (
    be_bytes_to_double, be_bytes_to_long, double_to_be_bytes, long_to_be_bytes)

FAMILY = "f1"
BY_START = "fleet:stats_by_start"
BY_END = "fleet:stats_by_end"

# Legacy qualifier -> field it holds.  Both fleet-size spellings map to one field.
QUALIFIER_FIELDS = {
    "kaijilv": "online_rate",
    "guzhanglv": "fault_rate",
    "kaijishu": "online_count",
    "guzhangshu": "fault_count",
    "amount": "fleet_size",
    "devamount": "fleet_size",
    "windowstart": "window_start_cell",
}
DOUBLE_FIELDS = ("online_rate", "fault_rate")
LONG_FIELDS = ("online_count", "fault_count", "fleet_size", "window_start_cell")
# The counts that rates are worked out from.
HISTORY_FIELDS = ("online_count", "fault_count", "fleet_size")

# Field -> qualifier written by the start-keyed export.
EXPORT_QUALIFIERS = [
    ("kaijilv", "online_rate", "double"),
    ("guzhanglv", "fault_rate", "double"),
    ("kaijishu", "online_count", "long"),
    ("guzhangshu", "fault_count", "long"),
    ("devamount", "fleet_size", "long"),
    ("windowstart", "window_start", "long"),
]


def import_cells(cells: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Typed statistics rows, one per (source_table, row_key).

    Per field the newest cell (largest cell_ts) wins; amount and devamount
    compete as one field.  A missing cell or a value that is not 8 bytes
    gives null."""
    mapping = F.create_map(*[x for q, f in QUALIFIER_FIELDS.items() for x in (F.lit(q), F.lit(f))])
    tagged = (cells.where(F.col("family") == FAMILY)
              .withColumn("_field", mapping[F.col("qualifier")])
              .where(F.col("_field").isNotNull()))
    fields = sorted(set(QUALIFIER_FIELDS.values()))
    newest = [F.max(F.when(F.col("_field") == f, F.struct("cell_ts", "value"))).alias(f)
              for f in fields]
    per_row = tagged.groupBy("source_table", "row_key").agg(*newest)
    decoded = per_row.select(
        "source_table",
        be_bytes_to_long(F.col("row_key")).alias("_key"),
        *[be_bytes_to_double(F.col(f"{f}.value")).alias(f) for f in DOUBLE_FIELDS],
        *[be_bytes_to_long(F.col(f"{f}.value")).alias(f) for f in LONG_FIELDS])
    by_start = F.col("source_table") == BY_START
    by_end = F.col("source_table") == BY_END
    return decoded.select(
        "source_table", "online_rate", "fault_rate", "online_count", "fault_count", "fleet_size",
        F.when(by_start, F.col("_key")).when(by_end, F.col("window_start_cell")).alias("window_start"),
        F.when(by_start, F.col("_key") + F.lit(params.window_ms))
        .when(by_end, F.col("_key")).alias("window_end"))


def history_cells(cells: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """The cells of both layouts that hold a count, with ``field``, ``window_start`` and
    ``number``; either of the last two is null if it cannot be read."""
    fields = F.create_map(*[F.lit(x) for q, f in QUALIFIER_FIELDS.items() if f in HISTORY_FIELDS for x in (q, f)])
    key = be_bytes_to_long(F.col("row_key"))
    return (cells.where((F.col("family") == FAMILY) & F.col("source_table").isin(BY_START, BY_END))
            .withColumn("field", fields[F.col("qualifier")]).where("field IS NOT NULL")
            .withColumn("window_start", F.when(F.col("source_table") == BY_START, key)
                        .otherwise(F.try_subtract(key, F.lit(params.window_ms))))
            .withColumn("number", be_bytes_to_long(F.col("value"))))


def cell_history(cells: DataFrame) -> DataFrame:
    """What the readable ``history_cells`` said of each window each time one of them
    was written: (window_start, cell_ts) and the counts, null if not yet written.

    A count stays until a newer cell replaces it.  Of equally new cells the start-keyed
    layout wins, then the ``amount`` spelling."""
    newest = F.struct(F.col("source_table") == BY_START, F.col("qualifier") != "devamount", "number")
    written = cells.groupBy("window_start", "cell_ts").agg(
        *(F.max(F.when(F.col("field") == f, newest)).alias(f) for f in HISTORY_FIELDS))
    so_far = Window.partitionBy("window_start").orderBy("cell_ts")
    return written.select("window_start", "cell_ts", *(
        F.last(f"{f}.number", ignorenulls=True).over(so_far).alias(f) for f in HISTORY_FIELDS))


def export_cells(stats: DataFrame) -> DataFrame:
    """Start-keyed cells for current statistics: one cell per non-null field."""
    cells = F.array(*[
        F.struct(F.lit(q).alias("qualifier"),
                 (double_to_be_bytes(F.col(f)) if kind == "double"
                  else long_to_be_bytes(F.col(f))).alias("value"))
        for q, f, kind in EXPORT_QUALIFIERS])
    return (stats.select(long_to_be_bytes(F.col("window_start")).alias("row_key"),
                         F.inline(cells))
            .where(F.col("value").isNotNull())
            .select("row_key", F.lit(FAMILY).alias("family"), "qualifier", "value"))
