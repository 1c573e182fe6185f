"""Statistics-store jobs: current and ranged reads, upserts, compaction,
revision history, consistency checks, legacy cell import and export, and
recomputed rates."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.functions.rates import fault_rate, online_rate, truncated_ratio
from fleetpulse.functions.time import parse_bound, utc_date_of_ms
from fleetpulse.operators.quality import validate_stats
from fleetpulse.operators.windows import device_window_status
from fleetpulse.plans import inputs
from fleetpulse.plans.fleet_store import FleetStore, open_store
from fleetpulse.plans.health import fleet_health_batch
from fleetpulse.schemas import STATS_COLUMNS, STORED_STATS_COLUMNS
from fleetpulse.session import new_run_dir
from fleetpulse.sources import stats_store as store
from fleetpulse.sources.cells import cell_history, export_cells, history_cells, import_cells
from fleetpulse.sources.tables import read_table

CURRENT_ORDER_SQL = ("revision DESC, written_at DESC, online_rate DESC NULLS LAST, fault_rate DESC NULLS LAST, "
                     "online_count DESC NULLS LAST, fault_count DESC NULLS LAST, fleet_size DESC NULLS LAST, "
                     "window_end DESC NULLS LAST, stat_date DESC NULLS LAST")

CURRENT_ROWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY {CURRENT_ORDER_SQL}) AS rn
  FROM window_stats) WHERE rn = 1
"""

STATS_FULL_SCAN_SQL = f"""
SELECT online_rate, fault_rate, online_count, fault_count, fleet_size, window_start, window_end,
       revision, written_at
FROM ({CURRENT_ROWS_SQL})
"""

# 2026-03-02 01:00:00 UTC to 2026-03-02 02:30:00 UTC as epoch milliseconds.
STATS_RANGE_SCAN_SQL = f"""
SELECT * FROM ({STATS_FULL_SCAN_SQL})
WHERE window_start >= 1772413200000 AND window_start < 1772418600000
"""

STATS_COMPACTION_SQL = f"""
SELECT online_rate, fault_rate, online_count, fault_count, fleet_size, window_start, window_end,
       revision, written_at, stat_date
FROM ({CURRENT_ROWS_SQL})
"""

FLEET_RATES_SQL = f"""
SELECT window_start, window_end, online_count, fault_count, CAST(2000 AS BIGINT) AS fleet_size,
       online_count / 2000.0 AS online_rate,
       CASE WHEN online_count <> 0 THEN fault_count / CAST(online_count AS DOUBLE) END AS fault_rate
FROM ({CURRENT_ROWS_SQL})
"""

FLEET_RATES_TRUNCATED_SQL = f"""
SELECT window_start, window_end, online_count, fault_count, CAST(2000 AS BIGINT) AS fleet_size,
       CAST(sign(online_count) * (abs(online_count) // 2000) AS DOUBLE) AS online_rate,
       CASE WHEN online_count <> 0
            THEN CAST(sign(fault_count) * sign(online_count) * (abs(fault_count) // abs(online_count)) AS DOUBLE)
       END AS fault_rate
FROM ({CURRENT_ROWS_SQL})
"""

STATS_REVISION_CHANGES_SQL = f"""
WITH first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start
                                 ORDER BY revision ASC, written_at DESC, online_count DESC NULLS LAST,
                                          fault_count DESC NULLS LAST) AS rn
    FROM window_stats) WHERE rn = 1),
newest AS ({CURRENT_ROWS_SQL})
SELECT f.window_start, f.revision AS first_revision, n.revision AS newest_revision,
       f.online_count AS online_before, n.online_count AS online_after,
       f.fault_count AS fault_before, n.fault_count AS fault_after
FROM first f JOIN newest n USING (window_start)
WHERE f.revision <> n.revision
"""

STATS_VALIDATION_SQL = """
SELECT online_rate, fault_rate, online_count, fault_count, fleet_size, window_start, window_end,
       revision, written_at,
       CASE WHEN ((window_start % 60000) + 60000) % 60000 <> 0 THEN 'misaligned'
            WHEN window_end - window_start <> 180000 THEN 'bad_bounds'
            WHEN online_count < 0 OR fault_count < 0 OR fault_count > online_count THEN 'bad_counts'
            WHEN fleet_size <= 0 OR online_count > fleet_size THEN 'over_fleet'
            WHEN online_rate IS NULL OR fault_rate IS NULL OR online_count = 0
                 OR abs(online_rate - online_count / CAST(fleet_size AS DOUBLE)) > 1e-9 * abs(online_count / CAST(fleet_size AS DOUBLE))
                 OR abs(fault_rate - fault_count / CAST(online_count AS DOUBLE)) > 1e-9 * abs(fault_count / CAST(online_count AS DOUBLE))
            THEN 'rate_mismatch' END AS reason
FROM (SELECT DISTINCT * FROM window_stats)
"""

# A count is the 8 bytes of a signed number, most significant first.
SIGNED = "((('0x' || hex({0}))::UBIGINT::HUGEINT + 9223372036854775808) % 18446744073709551616 - 9223372036854775808)::BIGINT"

STATS_HISTORY_MIGRATION_SQL = f"""
WITH cells AS (
  SELECT {SIGNED.format("row_key")} - CASE source_table WHEN 'fleet:stats_by_end' THEN 180000 ELSE 0 END AS window_start,
         cell_ts, qualifier, {SIGNED.format("value")} AS number,
         CASE source_table WHEN 'fleet:stats_by_start' THEN 0 ELSE 2 END + CAST(qualifier = 'devamount' AS INTEGER) AS place
  FROM stats_cells
  WHERE family = 'f1' AND qualifier IN ('kaijishu', 'guzhangshu', 'amount', 'devamount')
    AND octet_length(row_key) = 8 AND octet_length(value) = 8),
history AS (
  SELECT w.window_start, w.cell_ts,
         arg_min(number, (-c.cell_ts, place)) FILTER (WHERE qualifier = 'kaijishu') AS online_count,
         arg_min(number, (-c.cell_ts, place)) FILTER (WHERE qualifier = 'guzhangshu') AS fault_count,
         coalesce(arg_min(number, (-c.cell_ts, place)) FILTER (WHERE qualifier LIKE '%amount'), 2000) AS fleet_size
  FROM (SELECT DISTINCT window_start, cell_ts FROM cells) w
  JOIN cells c ON c.window_start = w.window_start AND c.cell_ts <= w.cell_ts
  GROUP BY w.window_start, w.cell_ts)
SELECT CASE WHEN fleet_size <> 0 THEN online_count / CAST(fleet_size AS DOUBLE) END AS online_rate,
       CASE WHEN online_count <> 0 THEN fault_count / CAST(online_count AS DOUBLE) END AS fault_rate,
       online_count, fault_count, fleet_size, window_start, window_start + 180000 AS window_end,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY cell_ts) - 1 AS INTEGER) AS revision,
       make_timestamp(cell_ts * 1000) AS written_at, CAST(make_timestamp(window_start * 1000) AS DATE) AS stat_date
FROM history WHERE online_count IS NOT NULL AND fault_count IS NOT NULL
"""

# The default report range of ``stats_range_scan``.
DEFAULT_RANGE = ("2026-03-02 01:00:00", "2026-03-02 02:30:00")
# Where ``stats_store_cycle`` divides its repairs.
DEFAULT_CYCLE_BOUND = "2026-03-02 03:00:00"


def stats_full_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored window's current statistics (newest revision)."""
    return store.full_scan(spark, inputs.stats_path(tables_dir))


def stats_range_scan(spark: SparkSession, tables_dir: str, start: str = DEFAULT_RANGE[0],
                     end: str = DEFAULT_RANGE[1], time_zone: str = "UTC") -> DataFrame:
    """Current statistics of windows starting in ``[start, end)``; reads only
    the date partitions and row groups the range needs."""
    return store.range_scan(spark, [inputs.stats_path(tables_dir)], start, end, time_zone)


def stats_store_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                       params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Upsert freshly computed statistics (the batch flagship over the raw
    messages) into the store: each incoming window gets the next revision,
    added without rewriting older data.  Returns what readers see."""
    kept = open_store(spark, tables_dir, store_dir, "stats_store_upsert", params)
    kept.upsert(lambda _: fleet_health_batch(spark, tables_dir, params))
    return kept.stats().select(*STATS_COLUMNS, "revision")


def stats_compaction(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Replace the store's statistics by the newest revision of each window, in one
    step, partitioned by stat_date like any later write."""
    kept = open_store(spark, tables_dir, store_dir, "stats_compaction")
    kept.compact(device_windows=False)
    return kept.stored_stats()


def stats_store_cycle(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                      until: str = DEFAULT_CYCLE_BOUND, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """A store's working day: load the messages' device status, repair the windows
    starting before ``until`` from late data, then all others, compact the store and
    repeat the first repair.

    Every run changes the same store.  Running them again, or in another order,
    changes nothing but revisions.  Returns what readers see."""
    kept = open_store(spark, tables_dir, store_dir, "stats_store_cycle", params)
    late = device_window_status(inputs.late_messages(spark, tables_dir), params)
    split = parse_bound(until)
    kept.merge(device_window_status(inputs.messages(spark, tables_dir), params))
    kept.merge(late, hi=split)
    kept.merge(late, lo=split)
    kept.compact()
    kept.merge(late, hi=split)
    return kept.stats().select(*STATS_COLUMNS, "revision")


def stats_revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repaired window: counts at the first stored revision and at the
    newest one.  One aggregation computes both ends."""
    stored = store.read_stats(spark, inputs.stats_path(tables_dir))
    newest = F.max(F.struct(*store.newest_order(stored.columns))).alias("_new")
    first = F.max(F.struct((-F.col("revision").cast("bigint")).alias("neg_revision"), "written_at",
                           "online_count", "fault_count")).alias("_first")
    per_window = stored.groupBy("window_start").agg(first, newest)
    return (per_window
            .where((-F.col("_first.neg_revision")) != F.col("_new.revision").cast("bigint"))
            .select("window_start",
                    (-F.col("_first.neg_revision")).cast("int").alias("first_revision"),
                    F.col("_new.revision").alias("newest_revision"),
                    F.col("_first.online_count").alias("online_before"),
                    F.col("_new.online_count").alias("online_after"),
                    F.col("_first.fault_count").alias("fault_before"),
                    F.col("_new.fault_count").alias("fault_after")))


def stats_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Check every distinct stored row; failing rows go to a quarantine table
    and passing rows to a valid table.  Returns both, with the reason."""
    stored = store.read_stats(spark, inputs.stats_path(tables_dir))
    checked = validate_stats(stored, params).drop("stat_date")
    run = out_dir or new_run_dir(spark, "stats_validation")
    # Each run adds a folder of its own, so checks can be repeated in one place.
    quarantine, valid = (f"{run}/{name}/write_id={uuid.uuid4().hex}" for name in ("quarantine", "valid"))
    checked.where(F.col("reason").isNotNull()).write.parquet(quarantine)
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(valid)
    return spark.read.parquet(quarantine).unionByName(
        spark.read.parquet(valid).withColumn("reason", F.lit(None).cast("string")))


def stats_cells_import(spark: SparkSession, tables_dir: str,
                       params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Typed statistics rows from exported cells of both legacy layouts."""
    return import_cells(read_table(spark, tables_dir, "stats_cells"), params)


def stats_cells_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current statistics as start-keyed legacy cells."""
    return export_cells(stats_full_scan(spark, tables_dir))


def stats_history_migration(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                            params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Move the whole history of both legacy layouts into the store, one row per window
    and revision, with true rates.

    Cells that cannot be read, and revisions that lack a count, go to the ``quarantine``
    table beside it.  A store that has statistics already keeps them and takes no
    history.  Returns every stored revision."""
    root = store_dir or new_run_dir(spark, "stats_history_migration")
    cells = history_cells(read_table(spark, tables_dir, "stats_cells"), params)
    readable = F.col("window_start").isNotNull() & F.col("number").isNotNull()
    history = cell_history(cells.where(readable))
    counted = F.col("online_count").isNotNull() & F.col("fault_count").isNotNull()
    (cells.where(~readable).withColumn("reason", F.lit("unreadable"))
     .unionByName(history.where(~counted).withColumn("reason", F.lit("no_count")), allowMissingColumns=True)
     .write.parquet(f"{root}/quarantine/write_id={uuid.uuid4().hex}"))

    number = F.row_number().over(Window.partitionBy("window_start").orderBy("cell_ts")) - 1
    size = F.coalesce("fleet_size", F.lit(params.fleet_size).cast("long"))
    revisions = history.where(counted).withColumn("fleet_size", size).select(
        online_rate(F.col("online_count"), F.col("fleet_size")).alias("online_rate"),
        fault_rate(F.col("fault_count"), F.col("online_count")).alias("fault_rate"),
        "online_count", "fault_count", "fleet_size", "window_start",
        F.try_add("window_start", F.lit(params.window_ms)).alias("window_end"), number.alias("revision"),
        F.timestamp_millis("cell_ts").alias("written_at"), utc_date_of_ms(F.col("window_start")).alias("stat_date"))
    kept = FleetStore(spark, root, params)
    kept.load_history(revisions)
    return kept.stored_stats().select(*STORED_STATS_COLUMNS)


def fleet_rates(spark: SparkSession, tables_dir: str, fleet_size: int = 2000) -> DataFrame:
    """True rates recomputed from stored counts with the given fleet size."""
    cur = stats_full_scan(spark, tables_dir).withColumn("fleet_size", F.lit(fleet_size).cast("bigint"))
    return cur.select("window_start", "window_end", "online_count", "fault_count", "fleet_size",
                      online_rate(F.col("online_count"), F.col("fleet_size")).alias("online_rate"),
                      fault_rate(F.col("fault_count"), F.col("online_count")).alias("fault_rate"))


def fleet_rates_truncated(spark: SparkSession, tables_dir: str, fleet_size: int = 2000) -> DataFrame:
    """Rates as legacy rows hold them: integer quotients as doubles."""
    cur = stats_full_scan(spark, tables_dir).withColumn("fleet_size", F.lit(fleet_size).cast("bigint"))
    return cur.select("window_start", "window_end", "online_count", "fault_count", "fleet_size",
                      truncated_ratio("online_count", "fleet_size").alias("online_rate"),
                      truncated_ratio("fault_count", "online_count").alias("fault_rate"))


def _upsert_sql() -> str:
    from fleetpulse.plans.health import FLEET_HEALTH_BATCH_SQL
    return f"""
WITH inc AS ({FLEET_HEALTH_BATCH_SQL}),
mx AS (SELECT window_start, max(revision) AS r FROM window_stats GROUP BY window_start),
cur AS ({STATS_FULL_SCAN_SQL})
SELECT inc.*, CAST(coalesce(mx.r + 1, 0) AS INTEGER) AS revision
FROM inc LEFT JOIN mx USING (window_start)
UNION ALL
SELECT online_rate, fault_rate, online_count, fault_count, fleet_size, window_start, window_end, revision
FROM cur WHERE window_start NOT IN (SELECT window_start FROM inc)
"""


STATS_STORE_UPSERT_SQL = _upsert_sql()


def _cycle_sql() -> str:
    from fleetpulse.plans.health import DEVICE_WINDOW_STATUS_SQL, FLOOR_MINUTE
    from fleetpulse.plans.ingest import ACCEPTED_LINES_SQL
    return f"""
WITH live AS (SELECT dev_id, window_start, is_faulty FROM device_windows
              UNION ALL SELECT dev_id, window_start, is_faulty FROM ({DEVICE_WINDOW_STATUS_SQL})),
known AS (SELECT * FROM live UNION ALL
          SELECT dev_id, ({FLOOR_MINUTE} - k) * 60000, v IS NOT DISTINCT FROM '2'
          FROM ({ACCEPTED_LINES_SQL}), range(3) AS r(k) WHERE metric = 'alive'),
merged AS (SELECT dev_id, window_start, bool_or(coalesce(is_faulty, FALSE)) AS is_faulty
           FROM known GROUP BY dev_id, window_start),
counts AS (SELECT window_start, count(*) AS n, count(*) FILTER (WHERE is_faulty) AS f FROM merged GROUP BY window_start),
before AS (SELECT window_start, max(revision) AS r FROM window_stats GROUP BY window_start)
SELECT n / 2000.0 AS online_rate, f / CAST(n AS DOUBLE) AS fault_rate, n AS online_count, f AS fault_count,
       CAST(2000 AS BIGINT) AS fleet_size, window_start, window_start + 180000 AS window_end,
       -- One revision for each run that restates the window: the load, and one or two repairs.
       CAST(coalesce(r, -1) + CAST(window_start IN (SELECT window_start FROM live) AS INTEGER)
            + CASE WHEN window_start < 1772420400000 THEN 2 ELSE 1 END AS INTEGER) AS revision
FROM counts LEFT JOIN before USING (window_start)
UNION ALL
SELECT online_rate, fault_rate, online_count, fault_count, fleet_size, window_start, window_end, revision
FROM ({STATS_FULL_SCAN_SQL}) WHERE window_start NOT IN (SELECT window_start FROM counts)
"""


STATS_STORE_CYCLE_SQL = _cycle_sql()
