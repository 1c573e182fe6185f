"""One store changed by the live stream, repairs, upserts and compactions."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetpulse.plans import backfill, store
from fleetpulse.plans.fleet_store import FleetStore
from fleetpulse.streaming import jobs
from fleetpulse.streaming.fleet_stream import FleetStreamJob
from fleetpulse.streaming.sources import message_file_stream
from tests.compare import assert_same_rows, duck
from tests.golden import GOLDEN, golden_payload

DEVICES = "dev_id string, window_start long, window_end long, is_faulty boolean"
LINES = "file_name string, line_no int, line string"


def counts(kept: FleetStore) -> dict[int, tuple]:
    return {r.window_start: (r.online_count, r.fault_count, r.revision) for r in kept.stats().collect()}


def devices(spark, *rows):
    return spark.createDataFrame([(d, w, w + 180000, f) for d, w, f in rows], DEVICES)


def test_repairs_and_compactions_in_any_order_lose_nothing(spark, tmp_path):
    early, late = [("a", 0, False), ("b", 0, True)], [("a", 0, True), ("a", 600000, None)]
    ends = []
    for name, order in {"one": "eclee", "two": "lcce", "three": "elc"}.items():
        kept = FleetStore(spark, str(tmp_path / name))
        for step in order:
            if step == "c":
                kept.compact()
            else:
                kept.merge(devices(spark, *(early if step == "e" else late)), *((None, 600000) if step == "e" else (None, None)))
        ends.append({w: c[:2] for w, c in counts(kept).items()})
        assert kept.device_windows().count() == 3
    assert ends == [{0: (2, 2), 600000: (1, 0)}] * 3


def test_a_change_made_meanwhile_is_kept(spark, tmp_path):
    kept = FleetStore(spark, str(tmp_path / "store"))
    other = FleetStore(spark, str(tmp_path / "store"))
    stored, tries = kept.recounted, []

    def interrupted(*args, **options):
        tries.append(1)
        if len(tries) == 1:
            other.merge(devices(spark, ("other", 0, True)))
        return stored(*args, **options)
    kept.recounted = interrupted
    kept.merge(devices(spark, ("own", 0, False)))
    assert len(tries) == 2 and counts(kept) == {0: (2, 1, 1)}
    # The rows of the first try count nowhere.
    assert len(kept.tables.unused()) == 2


def test_ranges_read_only_their_dates(spark, odd_dir, tmp_path):
    kept = FleetStore(spark, str(tmp_path / "store"), device_windows=f"{odd_dir}/device_windows.parquet")
    kept.compact()
    plan = kept.recounted(kept.tables.current(), lo=1772413200000)._jdf.queryExecution().executedPlan().toString()
    assert "stat_date" in plan.split("PartitionFilters")[1][:300]


def test_late_files_go_on_after_a_stop(spark, tmp_path, monkeypatch):
    # made-up late lines: b is online in file 1, faulty in file 2, and both are in the base or come again
    lines = spark.createDataFrame([
        ("f1", 1, "b,s,alive,1,u,180000"), ("f2", 1, "b,s,alive,2,u,180000"), ("f2", 2, "c,s,temp,2,u,180000"),
        ("f3", 1, "b,s,alive,2,u,180000"), ("f4", 1, "broken")], LINES)
    base = str(tmp_path / "base")
    devices(spark, ("a", 180000, False), ("a", 900000, True)).write.parquet(base)
    kept = FleetStore(spark, str(tmp_path / "store"), device_windows=base)
    kept.state_windows()
    write, published = kept.tables.write, []

    def stopping(table, rows):
        if table == "late_files":
            published.append(table)
            if len(published) == 3:
                raise RuntimeError("stopped")
        return write(table, rows)
    monkeypatch.setattr(kept.tables, "write", stopping)
    with pytest.raises(RuntimeError):
        backfill.apply_late_files(kept, lines, rounds_at_once=1)
    assert counts(kept)[180000] == (2, 1, 2)
    again = FleetStore(spark, str(tmp_path / "store"))
    backfill.apply_late_files(again, lines)
    # Windows of the base alone keep revision 0; three files touch the others.
    assert counts(again) == {60000: (1, 1, 3), 120000: (1, 1, 3), 180000: (2, 1, 3), 900000: (1, 1, 0)}
    revisions = {(r.revision, r.online_count, r.fault_count)
                 for r in again.stored_stats().where("window_start = 180000").collect()}
    assert revisions == {(0, 1, 0), (1, 2, 0), (2, 2, 1), (3, 2, 1)}
    state = {r.dev_id: r.is_faulty for r in again.device_windows(after_round=1).where("window_start = 180000").collect()}
    assert state == {"a": False, "b": False}
    before = again.tables.current().number
    backfill.apply_late_files(again, lines)
    assert again.tables.current().number == before


def test_cycle_repeats_change_only_revisions(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "store")
    first = {r.window_start: tuple(r) for r in store.stats_store_cycle(spark, odd_dir, folder).collect()}
    again = {r.window_start: tuple(r) for r in store.stats_store_cycle(spark, odd_dir, folder).collect()}
    assert {w: r[:-1] for w, r in first.items()} == {w: r[:-1] for w, r in again.items()}
    assert all(again[w][-1] >= first[w][-1] for w in first)


def test_live_and_repaired_equals_batch(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "store")
    for _ in range(2):  # the second run finds nothing new
        found = jobs.fleet_health_live_and_repaired(spark, odd_dir, folder)
        assert_same_rows(found, duck(odd_dir), jobs.FLEET_HEALTH_LIVE_AND_REPAIRED_SQL)


def test_live_store_over_many_batches_and_restarts(spark, tmp_path):
    """One message a batch, with repairs in between; few snapshots stay."""
    folder = tmp_path / "in"
    folder.mkdir()
    rows = [*GOLDEN, (13, "d9", "s1", "temp", "1", "C", 2_000_000, None)]
    kept = FleetStore(spark, str(tmp_path / "store"))
    for part in (rows[:9], rows[9:]):
        for row in part:
            path = str(folder / f"m-{row[0]:03d}.parquet")
            pq.write_table(pa.table({
                "arrival_seq": [row[0]], "topic_partition": pa.array([0], pa.int32()), "partition_offset": [row[0]],
                "received_at": pa.array([0], pa.timestamp("us", tz="UTC")), "message_key": [row[1]],
                "payload": [golden_payload(row)]}), path)
            os.utime(path, (1_000_000 + row[0],) * 2)
        job = FleetStreamJob(spark, str(tmp_path / "work"), outputs=frozenset(), kept=kept)
        job.run(message_file_stream(spark, str(folder), 1))
        kept.repair_late_windows()
    assert len(os.listdir(tmp_path / "work" / "open")) <= 6
    con = duck(str(tmp_path))
    con.execute(f"CREATE VIEW device_messages AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    assert_same_rows(kept.stats().select(*store.STATS_COLUMNS), con, jobs.FLEET_HEALTH_LIVE_AND_REPAIRED_SQL)
