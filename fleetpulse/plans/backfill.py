"""Backfill jobs: repair stored window statistics from late messages.

Exact repair merges the stored per-device window status with the windows of
late heartbeats as sets (a device is faulty in a window if any row says
so), then recounts: rerunning with the same late lines changes nothing and
missing windows are created.  Additive repair, for stores that keep counts
only, adds distinct late (device, instant) pairs to the stored counts of the
windows containing them; a device already counted is counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetpulse.config import DEFAULT_PARAMS, FleetParams
from fleetpulse.functions.rates import fault_rate, online_rate
from fleetpulse.functions.time import parse_bound
from fleetpulse.operators.dedup import counts_by_instant, device_instants
from fleetpulse.functions.windows import with_windows
from fleetpulse.operators.heartbeats import heartbeats, is_fault
from fleetpulse.operators.range_join import range_join
from fleetpulse.operators.windows import (
    device_window_status, fleet_window_counts, merge_device_windows, with_rates)
from fleetpulse.plans import inputs
from fleetpulse.plans.fleet_store import FleetStore, open_store
from fleetpulse.plans.health import FLOOR_MINUTE
from fleetpulse.plans.ingest import ACCEPTED_LINES_SQL
from fleetpulse.plans.store import STATS_FULL_SCAN_SQL
from fleetpulse.session import new_run_dir
from fleetpulse.sources.late_lines import decode_lines
from fleetpulse.sources import stats_store as store
from fleetpulse.sources.device_window_store import DEVICE_WINDOW_COLUMNS
from fleetpulse.sources.tables import table_path
from fleetpulse.sources.versions import Version
from fleetpulse.schemas import STATS_COLUMNS

DEDUP_DEVICE_INSTANTS_SQL = f"""
SELECT dev_id, t, bool_or(v IS NOT DISTINCT FROM '2') AS is_faulty
FROM ({ACCEPTED_LINES_SQL}) GROUP BY dev_id, t
"""

LATE_COUNTS_BY_INSTANT_SQL = f"""
SELECT t, count(*) AS late_online, count(*) FILTER (WHERE v IS NOT DISTINCT FROM '2') AS late_fault
FROM ({ACCEPTED_LINES_SQL}) GROUP BY t
"""

LATE_COUNTS_STATS_JOIN_SQL = f"""
SELECT c.t, c.late_online, c.late_fault, s.window_start, s.window_end, s.online_count, s.fault_count,
       s.online_rate, s.fault_rate, s.fleet_size
FROM ({LATE_COUNTS_BY_INSTANT_SQL}) c
LEFT JOIN ({STATS_FULL_SCAN_SQL}) s ON c.t >= s.window_start AND c.t < s.window_end
"""

LATE_INSTANTS_SQL = f"""
SELECT dev_id, t, bool_or(v IS NOT DISTINCT FROM '2') AS is_faulty
FROM ({ACCEPTED_LINES_SQL}) WHERE metric = 'alive' GROUP BY dev_id, t
"""

LATE_INSTANTS_BY_WINDOW_SQL = f"""
SELECT s.window_start, s.window_end, count(*) AS late_instants,
       count(*) FILTER (WHERE i.is_faulty) AS late_faulty
FROM ({LATE_INSTANTS_SQL}) i JOIN ({STATS_FULL_SCAN_SQL}) s ON i.t >= s.window_start AND i.t < s.window_end
GROUP BY s.window_start, s.window_end
"""

LATE_HEARTBEAT_WINDOWS_SQL = f"""
SELECT dev_id, ({FLOOR_MINUTE} - k) * 60000 AS window_start, v IS NOT DISTINCT FROM '2' AS is_faulty
FROM ({ACCEPTED_LINES_SQL}), range(3) AS r(k) WHERE metric = 'alive'
"""

MERGED_DEVICE_WINDOWS_SQL = f"""
SELECT dev_id, window_start, window_start + 180000 AS window_end,
       bool_or(coalesce(is_faulty, FALSE)) AS is_faulty
FROM (SELECT dev_id, window_start, is_faulty FROM device_windows
      UNION ALL {LATE_HEARTBEAT_WINDOWS_SQL})
GROUP BY dev_id, window_start
"""

BACKFILL_STATS_EXACT_SQL = f"""
SELECT count(*) / 2000.0 AS online_rate,
       count(*) FILTER (WHERE is_faulty) / CAST(count(*) AS DOUBLE) AS fault_rate,
       count(*) AS online_count, count(*) FILTER (WHERE is_faulty) AS fault_count,
       CAST(2000 AS BIGINT) AS fleet_size, window_start, window_start + 180000 AS window_end
FROM ({MERGED_DEVICE_WINDOWS_SQL}) GROUP BY window_start
"""

# Range 2026-03-02 01:00:00 to 03:30:00 UTC in epoch milliseconds.
BACKFILL_STATS_ADDITIVE_SQL = f"""
WITH stored AS (SELECT * FROM ({STATS_FULL_SCAN_SQL})
                WHERE window_start >= 1772413200000 AND window_start < 1772422200000),
inc AS (SELECT s.window_start, count(*) AS n, count(*) FILTER (WHERE i.is_faulty) AS nf
        FROM ({LATE_INSTANTS_SQL}) i JOIN stored s ON i.t >= s.window_start AND i.t < s.window_end
        GROUP BY s.window_start)
SELECT (s.online_count + coalesce(inc.n, 0)) / CAST(s.fleet_size AS DOUBLE) AS online_rate,
       CASE WHEN s.online_count + coalesce(inc.n, 0) <> 0
            THEN (s.fault_count + coalesce(inc.nf, 0)) / CAST(s.online_count + coalesce(inc.n, 0) AS DOUBLE) END
         AS fault_rate,
       s.online_count + coalesce(inc.n, 0) AS online_count, s.fault_count + coalesce(inc.nf, 0) AS fault_count,
       s.fleet_size, s.window_start, s.window_end
FROM stored s LEFT JOIN inc USING (window_start)
"""

BACKFILL_STATS_ROUNDS_SQL = f"""
WITH hbw AS (SELECT DISTINCT file_name, ({FLOOR_MINUTE} - k) * 60000 AS window_start
             FROM ({ACCEPTED_LINES_SQL}), range(3) AS r(k) WHERE metric = 'alive'),
rev AS (SELECT window_start, count(*) AS revision FROM hbw GROUP BY window_start)
SELECT e.*, CAST(coalesce(rev.revision, 0) AS INTEGER) AS revision
FROM ({BACKFILL_STATS_EXACT_SQL}) e LEFT JOIN rev USING (window_start)
"""

# Windows whose stored counts are missing or differ from the recount.
WINDOWS_TO_REPAIR_SQL = f"""
SELECT window_start,
       CASE WHEN s.online_count IS NULL THEN 'missing' WHEN e.online_count IS NULL THEN 'no_devices'
            ELSE 'different' END AS reason,
       s.online_count AS stored_online, s.fault_count AS stored_fault,
       e.online_count AS exact_online, e.fault_count AS exact_fault
FROM ({STATS_FULL_SCAN_SQL}) s FULL JOIN ({BACKFILL_STATS_EXACT_SQL}) e USING (window_start)
WHERE s.online_count IS DISTINCT FROM e.online_count OR s.fault_count IS DISTINCT FROM e.fault_count
"""

# Late files whose rounds are worked out in one pass; their names pass through the driver.
ROUNDS_AT_ONCE = 64

DEFAULT_ADDITIVE_RANGE = ("2026-03-02 01:00:00", "2026-03-02 03:30:00")


def late_heartbeat_windows(late: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Per-device window status of late heartbeat lines."""
    return device_window_status(late, params).select(*DEVICE_WINDOW_COLUMNS)


def merge_late_into(stored_windows: DataFrame, late: DataFrame,
                    params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Stored device windows merged with the windows of late heartbeats."""
    union = stored_windows.select(*DEVICE_WINDOW_COLUMNS).unionByName(late_heartbeat_windows(late, params))
    return merge_device_windows(union, params)


def dedup_device_instants(spark: SparkSession, tables_dir: str,
                          params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Late messages collapsed to one row per device and exact millisecond."""
    return device_instants(inputs.late_messages(spark, tables_dir), params)


def late_counts_by_instant(spark: SparkSession, tables_dir: str,
                           params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Late messages and late fault messages per exact millisecond."""
    return counts_by_instant(inputs.late_messages(spark, tables_dir), params)


def late_counts_stats_join(spark: SparkSession, tables_dir: str,
                           params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Each late instant's counts next to every stored window containing it
    (left join: an instant inside no window keeps one row of nulls)."""
    counts = counts_by_instant(inputs.late_messages(spark, tables_dir), params)
    current = store.full_scan(spark, inputs.stats_path(tables_dir)).select(
        "window_start", "window_end", "online_count", "fault_count", "online_rate", "fault_rate",
        "fleet_size")
    joined = range_join(counts, "t", current, how="left")
    return joined.select("t", "late_online", "late_fault", "window_start", "window_end",
                         "online_count", "fault_count", "online_rate", "fault_rate", "fleet_size")


def late_instants(late: DataFrame, params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct late heartbeat (dev_id, t) pairs, faulty if any copy is."""
    return device_instants(heartbeats(late, params), params)


def late_instants_by_window(spark: SparkSession, tables_dir: str,
                            params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Per stored window: the distinct late device instants inside it and the
    faulty ones, i.e. what an additive repair adds."""
    instants = late_instants(inputs.late_messages(spark, tables_dir), params)
    current = store.full_scan(spark, inputs.stats_path(tables_dir)).select("window_start", "window_end")
    joined = range_join(instants, "t", current)
    return (joined.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("late_instants"),
                 F.count_if("is_faulty").alias("late_faulty")))


def merged_device_windows(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                          params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Stored device windows merged with late heartbeats as sets, which then
    replace the store's rows."""
    kept = open_store(spark, tables_dir, store_dir, "merged_device_windows", params)
    kept.replace_devices(lambda stored: merge_late_into(stored, inputs.late_messages(spark, tables_dir), params))
    return kept.stored_device_windows().select(*DEVICE_WINDOW_COLUMNS)


def backfill_stats_exact(spark: SparkSession, tables_dir: str, lo: int | None = None,
                         hi: int | None = None, store_dir: str | None = None,
                         params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Exact repair of the windows starting in [lo, hi), all by default: merge late
    heartbeats into the store's device windows, recount and rerate, and store the
    next revision of each window.  Earlier repairs of the same store stay."""
    kept = open_store(spark, tables_dir, store_dir, "backfill_stats_exact", params)
    late = late_heartbeat_windows(inputs.late_messages(spark, tables_dir), params)
    return kept.last_upsert(kept.merge(late, lo, hi)).select(*STATS_COLUMNS)


def windows_to_repair(spark: SparkSession, tables_dir: str,
                      params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Windows whose stored counts an exact repair would change, and why.

    ``missing``: only the recount has the window; ``no_devices``: only the
    store has it; ``different``: the counts differ."""
    stored = store.full_scan(spark, inputs.stats_path(tables_dir)).select(
        "window_start", F.lit(True).alias("_stored"),
        F.col("online_count").alias("stored_online"), F.col("fault_count").alias("stored_fault"))
    merged = merge_late_into(inputs.device_windows(spark, tables_dir),
                             inputs.late_messages(spark, tables_dir), params)
    exact = fleet_window_counts(merged, params).select(
        "window_start", F.lit(True).alias("_exact"),
        F.col("online_count").alias("exact_online"), F.col("fault_count").alias("exact_fault"))
    same = (F.col("stored_online").eqNullSafe(F.col("exact_online"))
            & F.col("stored_fault").eqNullSafe(F.col("exact_fault")))
    reason = (F.when(F.col("_stored").isNull(), "missing")
              .when(F.col("_exact").isNull(), "no_devices")
              .when(~same, "different"))
    return (stored.join(exact, "window_start", "full").withColumn("reason", reason)
            .where("reason IS NOT NULL")
            .select("window_start", "reason", "stored_online", "stored_fault", "exact_online", "exact_fault"))


def backfill_stats_additive(spark: SparkSession, tables_dir: str,
                            start: str = DEFAULT_ADDITIVE_RANGE[0], end: str = DEFAULT_ADDITIVE_RANGE[1],
                            store_dir: str | None = None,
                            params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Additive repair of the stored windows starting in ``[start, end)``
    (UTC): stored counts plus the late instants inside each window, rates
    recomputed, stored as the next revision.  No window is created."""
    lo, hi = parse_bound(start), parse_bound(end)
    kept = open_store(spark, tables_dir, store_dir, "backfill_stats_additive", params)
    instants = late_instants(inputs.late_messages(spark, tables_dir), params)

    def added(before: Version) -> DataFrame:
        current = store.newest_revision(kept.stored_stats(before).where(store.range_predicate(lo, hi)))
        hits = range_join(instants, "t", current.select("window_start", "window_end"))
        increments = (hits.groupBy("window_start")
                      .agg(F.count(F.lit(1)).alias("_n"), F.count_if("is_faulty").alias("_nf")))
        return (current.join(increments, "window_start", "left")
                .withColumn("online_count", F.col("online_count") + F.coalesce("_n", F.lit(0)))
                .withColumn("fault_count", F.col("fault_count") + F.coalesce("_nf", F.lit(0)))
                .withColumn("online_rate", online_rate(F.col("online_count"), F.col("fleet_size")))
                .withColumn("fault_rate", fault_rate(F.col("fault_count"), F.col("online_count")))
                .select(*STATS_COLUMNS))
    return kept.last_upsert(kept.upsert(added)).select(*STATS_COLUMNS)


def apply_late_files(kept: FleetStore, lines: DataFrame, rounds_at_once: int = ROUNDS_AT_ONCE) -> Version:
    """Apply late files (file_name, line_no, line) to the store one after another,
    by name, each as an exact repair of the windows it touches.

    The store remembers the files it has: a run that was stopped goes on with the
    next file, and a file that comes again changes nothing.  The rounds of up to
    ``rounds_at_once`` files are worked out in one pass and published together.
    The first round that put a device online in a window, and the first that
    marked it faulty, give the counts after every round as running sums."""
    params = kept.params
    names = lines.select("file_name").distinct()
    while True:
        def step(before: Version) -> Version | None:
            finished = kept.tables.read("late_files", before.of("late_files"))
            waiting = names.join(finished, "file_name", "left_anti").orderBy("file_name").limit(rounds_at_once).collect()
            if not waiting:
                return None
            last = finished.agg(F.max("round")).first()[0] or 0
            rounds = kept.spark.createDataFrame(
                [(row.file_name, last + i) for i, row in enumerate(waiting, 1)], "file_name string, round int")
            late = decode_lines(lines.join(F.broadcast(rounds), "file_name")).where("reason IS NULL")
            status = (with_windows(heartbeats(late, params).select("round", "dev_id", "t", is_fault(params).alias("_fault")), "t", params)
                      .groupBy("round", "dev_id", "window_start").agg(F.bool_or("_fault").alias("is_faulty"))
                      .withColumn("window_end", F.col("window_start") + F.lit(params.window_ms)))
            merged = before.adding(device_windows=kept.write_devices(status, F.col("round")),
                                   late_files=kept.tables.write("late_files", rounds))
            increments = kept.tables.read("device_windows", merged.of("device_windows")[-1:])
            return merged.adding(window_stats=kept.tables.write(
                "window_stats", _restated_by_round(kept, before, increments)))
        before = kept.tables.current()
        if kept.tables.change(step).number == before.number:
            return before


def _restated_by_round(kept: FleetStore, before: Version, increments: DataFrame) -> DataFrame:
    """A revision of each window for every round of ``increments`` that touches it."""
    touched = increments.select("window_start", "round").distinct()
    earlier = kept.stored_device_windows(before).join(touched.select("window_start").distinct(), "window_start", "left_semi")
    rows = earlier.withColumn("round", F.lit(0)).unionByName(increments)
    firsts = (rows.groupBy("dev_id", "window_start")
              .agg(F.min("round").alias("online"), F.min(F.when(F.col("is_faulty"), F.col("round"))).alias("faulty")))
    # One row for each first, and one for each round that touches a window.
    events = firsts.select("window_start", F.inline(F.array(
        F.struct(F.col("online").alias("round"), F.lit(1).alias("_on"), F.lit(0).alias("_f"), F.lit(0).alias("_touch")),
        F.struct(F.col("faulty").alias("round"), F.lit(0).alias("_on"), F.lit(1).alias("_f"), F.lit(0).alias("_touch"))))) \
        .where("round IS NOT NULL") \
        .union(touched.select("window_start", "round", F.lit(0), F.lit(0), F.lit(1)))
    per_round = events.groupBy("window_start", "round").agg(*(F.sum(c).alias(c) for c in ("_on", "_f", "_touch")))
    upto = Window.partitionBy("window_start").orderBy("round")
    counts = per_round.select(
        "window_start", (F.col("window_start") + F.lit(kept.params.window_ms)).alias("window_end"), "_touch",
        F.sum("_on").over(upto).alias("online_count"), F.sum("_f").over(upto).alias("fault_count"),
        F.sum("_touch").over(upto).alias("_rounds")).where("_touch = 1")
    latest = kept.stored_stats(before).groupBy("window_start").agg(F.max("revision").alias("_latest"))
    revised = with_rates(counts, kept.params, keep=("_rounds",)).join(latest, "window_start", "left") \
        .withColumn("revision", (F.coalesce("_latest", F.lit(0)) + F.col("_rounds")).cast("int"))
    return store.to_stored_rows(revised)


def backfill_stats_rounds(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                          params: FleetParams = DEFAULT_PARAMS) -> DataFrame:
    """Late files applied one after another (file names ascending) as successive
    exact repairs of a store that starts from the stored device windows.

    A run with the ``store_dir`` of a stopped one goes on after its last finished
    files.  Returns the final statistics with revision = the number of rounds that
    touched the window."""
    kept = FleetStore(spark, store_dir or new_run_dir(spark, "backfill_stats_rounds"), params,
                      device_windows=table_path(tables_dir, "device_windows"))
    kept.state_windows()
    apply_late_files(kept, inputs.late_lines(spark, tables_dir))
    return kept.stats().select(*STATS_COLUMNS, "revision")
