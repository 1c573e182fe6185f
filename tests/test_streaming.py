"""Streaming jobs: micro-batch boundaries, restarts and side outputs."""

from __future__ import annotations

import os
import time

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetpulse.operators.windows import device_window_status
from fleetpulse.plans.backfill import BACKFILL_STATS_EXACT_SQL
from fleetpulse.plans.fleet_store import FleetStore
from fleetpulse.sources.late_lines import accepted_lines, read_late_text
from fleetpulse.streaming import jobs
from fleetpulse.streaming.fleet_stream import FleetStreamJob
from fleetpulse.streaming.sources import late_line_file_stream, message_file_stream
from tests.compare import assert_same_rows
from tests.golden import GOLDEN, ON_TIME, counts_by_window, golden_payload


def _write_parts(table, folder, parts: int, key: str) -> list[str]:
    """Split a table into files in ``key`` order, oldest file first."""
    os.makedirs(folder, exist_ok=True)
    table = table.sort_by(key)
    n = table.num_rows
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def _duck_over(folder: str, view: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    return con


@pytest.fixture(scope="module")
def message_parts(small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("messages"))
    table = pq.read_table(f"{small_dir}/device_messages.parquet")
    staged = str(tmp_path_factory.mktemp("staged"))
    paths = _write_parts(table, staged, 4, "arrival_seq")
    return folder, paths


def _feed(paths, folder, upto):
    for path in paths[:upto]:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            with open(path, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())
            stat = os.stat(path)
            os.utime(target, (stat.st_mtime, stat.st_mtime))


@pytest.fixture(scope="module")
def odd_message_parts(odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd_messages"))
    table = pq.read_table(f"{odd_dir}/device_messages.parquet")
    staged = str(tmp_path_factory.mktemp("odd_staged"))
    return folder, _write_parts(table, staged, 4, "arrival_seq")


@pytest.mark.parametrize("parts", ["message_parts", "odd_message_parts"])
def test_fleet_stream_batches_and_restart(spark, request, parts, tmp_path):
    folder, paths = request.getfixturevalue(parts)
    work = str(tmp_path / "fleet")
    _feed(paths, folder, 2)
    FleetStreamJob(spark, work, bucket_span=1 << 10).run(message_file_stream(spark, folder, 1))
    _feed(paths, folder, 4)
    job = FleetStreamJob(spark, work, bucket_span=1 << 10)
    job.run(message_file_stream(spark, folder, 1))
    con = _duck_over(folder, "device_messages")
    sql = jobs.STREAM_RESULT_SQL
    assert_same_rows(job.stats(), con, sql["fleet_health_stream"])
    assert_same_rows(job.device_windows(), con, sql["device_window_status_stream"])
    assert_same_rows(job.alerts(), con, sql["device_silence_alerts"])
    assert_same_rows(job.fork_join(), con, sql["online_fault_join_stream"])
    assert_same_rows(job.captured(), con, sql["late_data_capture_stream"])
    totals = job.latest_totals()
    assert_same_rows(totals.select("window_start", "window_end", "online_count"), con,
                     sql["online_running_totals_stream"])
    assert_same_rows(totals.where("fault_count > 0").select("window_start", "window_end", "fault_count"),
                     con, sql["faulty_running_totals_stream"])
    per_batch = job.running_totals().groupBy("window_start", "batch_id").count()
    assert per_batch.where("count > 1").count() == 0
    assert job.stats().groupBy("window_start").count().where("count > 1").count() == 0


def _golden_folder(tmp_path, with_closing_row: bool):
    import pyarrow as pa
    folder = tmp_path / "golden"
    folder.mkdir()
    rows = list(GOLDEN)
    if with_closing_row:
        rows.append((13, "d9", "s1", "temp", "1", "C", 2_000_000, None))
    for i, row in enumerate(rows):
        table = pa.table({"arrival_seq": [row[0]], "topic_partition": pa.array([0], pa.int32()),
                          "partition_offset": [row[0]],
                          "received_at": pa.array([row[0] * 1_000_000], pa.timestamp("us", tz="UTC")),
                          "message_key": [row[1]], "payload": [golden_payload(row)]})
        path = str(folder / f"m-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return str(folder)


def test_golden_replay_one_message_per_batch(spark, tmp_path):
    folder = _golden_folder(tmp_path, with_closing_row=True)
    job = FleetStreamJob(spark, str(tmp_path / "work"))
    job.run(message_file_stream(spark, folder, 1))
    assert counts_by_window(job.stats()) == ON_TIME
    assert sorted(r["arrival_seq"] for r in job.late().collect()) == [9, 10, 11]
    captured = {r["arrival_seq"]: r["missed_windows"] for r in job.captured().collect()}
    assert captured == {8: 2, 9: 3, 10: 3, 11: 3}
    # the late files read back as late lines with the same fields
    back = accepted_lines(read_late_text(spark, job.late_files_path()))
    fields = ["dev_id", "sensor_id", "metric", "v", "unit", "t"]
    expected = job.captured().select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                                       if c != "t" else F.col(c) for c in fields])
    assert back.select(*fields).exceptAll(expected).count() == 0
    assert expected.exceptAll(back.select(*fields)).count() == 0


def test_windows_stay_open_without_a_later_message(spark, tmp_path):
    folder = _golden_folder(tmp_path, with_closing_row=False)
    job = FleetStreamJob(spark, str(tmp_path / "work"))
    job.run(message_file_stream(spark, folder, 1))
    emitted = counts_by_window(job.stats())
    assert set(emitted) == {480000, 540000, 600000, 660000}
    assert all(emitted[w] == ON_TIME[w] for w in emitted)


def test_capture_rejects_unwritable_fields(spark, tmp_path):
    import pyarrow as pa
    folder = tmp_path / "msgs"
    folder.mkdir()
    # made-up messages: a late heartbeat whose sensor id holds a comma
    payloads = ['{"devId":"a","metric":"alive","v":"1","t":900000}',
                '{"devId":"b","sId":"x,y","metric":"alive","v":"2","t":100000}',
                '{"devId":"c","metric":"alive","v":"1","t":100000}']
    table = pa.table({"arrival_seq": [1, 2, 3], "topic_partition": pa.array([0, 0, 0], pa.int32()),
                      "partition_offset": [1, 2, 3],
                      "received_at": pa.array([0, 0, 0], pa.timestamp("us", tz="UTC")),
                      "message_key": ["a", "b", "c"], "payload": payloads})
    pq.write_table(table, str(folder / "m.parquet"))
    job = FleetStreamJob(spark, str(tmp_path / "work"))
    job.run(message_file_stream(spark, str(folder)))
    assert sorted(r["arrival_seq"] for r in job.captured().collect()) == [2, 3]
    assert [r["arrival_seq"] for r in job.capture_rejects().collect()] == [2]
    lines = read_late_text(spark, job.late_files_path()).collect()
    assert [r["line"] for r in lines] == ["c,,alive,1,,100000"]


def test_backfill_stream_with_repeated_file_and_restart(spark, odd_dir, tmp_path):
    table = pq.read_table(f"{odd_dir}/late_lines.parquet")
    staged = str(tmp_path / "staged")
    paths = _write_parts(table, staged, 3, "file_name")
    folder = tmp_path / "late"
    folder.mkdir()
    _feed(paths, str(folder), 2)
    base = spark.read.parquet(f"{odd_dir}/device_windows.parquet")
    work = str(tmp_path / "work")
    kept = FleetStore(spark, str(tmp_path / "store"), device_windows=f"{odd_dir}/device_windows.parquet")
    kept.state_windows()
    jobs.run_backfill_stream(kept, late_line_file_stream(spark, str(folder), 1), work)
    _feed(paths, str(folder), 3)
    dup = folder / "again.parquet"
    dup.write_bytes(open(paths[0], "rb").read())
    jobs.run_backfill_stream(kept, late_line_file_stream(spark, str(folder), 1), work)
    con = _duck_over(str(folder), "late_lines")
    con.execute(f"CREATE VIEW device_windows AS SELECT * FROM read_parquet('{odd_dir}/device_windows.parquet')")
    assert_same_rows(kept.stats().select("online_rate", "fault_rate", "online_count", "fault_count",
                                         "fleet_size", "window_start", "window_end"),
                     con, BACKFILL_STATS_EXACT_SQL)
    from fleetpulse.plans.backfill import merge_late_into
    lines = spark.read.parquet(f"{odd_dir}/late_lines.parquet")
    expected = merge_late_into(base, accepted_lines(lines))
    merged = kept.device_windows()
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0


def test_archive_and_source_survive_restart(spark, message_parts, tmp_path):
    _, paths = message_parts
    folder = tmp_path / "in"
    folder.mkdir()
    _feed(paths, str(folder), 1)
    jobs.run_archive(spark, message_file_stream(spark, str(folder), 1), str(tmp_path / "archive"))
    jobs.run_stream_source(spark, message_file_stream(spark, str(folder), 1), str(tmp_path / "source"))
    _feed(paths, str(folder), 4)
    archive = jobs.run_archive(spark, message_file_stream(spark, str(folder), 1), str(tmp_path / "archive"))
    source = jobs.run_stream_source(spark, message_file_stream(spark, str(folder), 1), str(tmp_path / "source"))
    con = _duck_over(str(folder), "device_messages")
    assert_same_rows(archive, con, jobs.STREAM_RESULT_SQL["telemetry_stream_archive"])
    assert_same_rows(source, con, jobs.STREAM_RESULT_SQL["telemetry_stream_source"])
    dates = {p.split("=")[1] for p in os.listdir(tmp_path / "archive" / "archive") if p.startswith("event_date=")}
    assert dates


def test_archive_holds_payloads_of_rejects_only(spark, message_parts, tmp_path, monkeypatch):
    _, paths = message_parts
    folder = tmp_path / "in"
    folder.mkdir()
    _feed(paths, str(folder), 1)
    held, frame = [], type(spark.range(1))
    persist = frame.persist

    def noted(df, *args):
        held.append(df.groupBy(F.col("reason").isNull().alias("accepted")).agg(F.count("payload").alias("n")).collect())
        return persist(df, *args)

    monkeypatch.setattr(frame, "persist", noted)
    jobs.run_archive(spark, message_file_stream(spark, str(folder)), str(tmp_path / "archive"))
    assert held and all(r.n == 0 for rows in held for r in rows if r.accepted)
    rejects = spark.read.parquet(str(tmp_path / "archive" / "rejects"))
    assert rejects.where("payload IS NOT NULL").count() == sum(r.n for rows in held for r in rows)


def test_stream_dedup_removes_copies(spark, message_parts, tmp_path):
    _, paths = message_parts
    folder = tmp_path / "in"
    folder.mkdir()
    _feed(paths, str(folder), 4)
    out = jobs.run_message_dedup(spark, message_file_stream(spark, str(folder), 1), str(tmp_path / "dedup"))
    keys = ["dev_id", "sensor_id", "metric", "v", "unit", "t"]
    assert out.groupBy(*keys).count().where("count > 1").count() == 0


def test_native_stream_golden_replay(spark, tmp_path):
    """Spark's own watermark filters late rows with the previous batch's
    watermark, so the message that moves event time is delivered twice."""
    import pyarrow as pa
    from fleetpulse.streaming.native import run_native_fleet_stream
    folder = tmp_path / "native"
    folder.mkdir()
    rows = [r for r in GOLDEN if r[0] <= 7] + [GOLDEN[6]] + [r for r in GOLDEN if r[0] > 7]
    rows.append((13, "d9", "s1", "temp", "1", "C", 2_000_000, None))
    for i, row in enumerate(rows):
        table = pa.table({"arrival_seq": [i + 1], "topic_partition": pa.array([0], pa.int32()),
                          "partition_offset": [i + 1],
                          "received_at": pa.array([0], pa.timestamp("us", tz="UTC")),
                          "message_key": [row[1]], "payload": [golden_payload(row)]})
        path = str(folder / f"m-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    stats = run_native_fleet_stream(spark, message_file_stream(spark, str(folder), 1), str(tmp_path / "w"))
    assert counts_by_window(stats) == ON_TIME


class _FailOnce(FleetStreamJob):
    """Fails the second micro-batch once, after its pending rows and side
    outputs are written but before its windows are advanced."""
    failed = False

    def _advance_windows(self, state_batch, batch_id, watermark):
        if batch_id == 1 and not _FailOnce.failed:
            _FailOnce.failed = True
            raise RuntimeError("injected failure")
        return super()._advance_windows(state_batch, batch_id, watermark)


def test_fleet_stream_recovers_from_a_failed_batch(spark, message_parts, tmp_path):
    _, paths = message_parts
    folder = tmp_path / "in"
    folder.mkdir()
    _feed(paths, str(folder), 4)
    work = str(tmp_path / "work")
    with pytest.raises(Exception):
        _FailOnce(spark, work, bucket_span=1 << 10).run(message_file_stream(spark, str(folder), 1))
    job = FleetStreamJob(spark, work, bucket_span=1 << 10)
    job.run(message_file_stream(spark, str(folder), 1))
    con = _duck_over(str(folder), "device_messages")
    assert_same_rows(job.stats(), con, jobs.STREAM_RESULT_SQL["fleet_health_stream"])
    assert_same_rows(job.captured(), con, jobs.STREAM_RESULT_SQL["late_data_capture_stream"])
    assert job.stats().groupBy("window_start").count().where("count > 1").count() == 0


def test_captured_late_files_stream_into_backfill(spark, small_dir, tmp_path):
    """The late files the fleet stream writes, read back as a text-file
    stream by the backfill job, repair the on-time store to the batch
    answer."""
    from fleetpulse.plans.health import fleet_health_batch
    from fleetpulse.streaming.sources import late_text_stream
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "m.parquet").write_bytes(open(f"{small_dir}/device_messages.parquet", "rb").read())
    fleet = FleetStreamJob(spark, str(tmp_path / "fleet"))
    fleet.run(message_file_stream(spark, str(folder)))
    lines = late_text_stream(spark, fleet.late_files_path() + "/*/")
    kept = FleetStore(spark, str(tmp_path / "store"), device_windows=str(tmp_path / "fleet" / "device_windows"))
    kept.state_windows()
    jobs.run_backfill_stream(kept, lines, str(tmp_path / "repair"))
    cols = ["online_count", "fault_count", "window_start", "window_end"]
    got = kept.stats().select(*cols)
    want = fleet_health_batch(spark, small_dir).select(*cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_memory_sink_preview(spark, message_parts, tmp_path):
    from fleetpulse.streaming.native import native_fleet_stats
    from fleetpulse.streaming.sinks import start_sink
    _, paths = message_parts
    folder = tmp_path / "in"
    folder.mkdir()
    _feed(paths, str(folder), 4)
    query = start_sink(native_fleet_stats(message_file_stream(spark, str(folder))), "memory",
                       str(tmp_path / "ck"), query_name="fleet_preview", available_now=True)
    query.awaitTermination()
    preview = spark.sql("SELECT * FROM fleet_preview")
    assert preview.count() > 0
    assert preview.where("fault_count > online_count").count() == 0


def test_stream_dedup_keeps_every_distinct_message_once(spark, message_parts, tmp_path):
    from fleetpulse.operators.dedup import first_arrivals
    from fleetpulse.sources.messages import accepted_messages
    _, paths = message_parts
    folder = tmp_path / "in"
    folder.mkdir()
    _feed(paths, str(folder), 4)
    out = jobs.run_message_dedup(spark, message_file_stream(spark, str(folder), 1), str(tmp_path / "d"))
    keys = ["dev_id", "sensor_id", "metric", "v", "unit", "t"]
    distinct = first_arrivals(accepted_messages(spark.read.parquet(str(folder)))).select(*keys)
    assert distinct.exceptAll(out.select(*keys).distinct()).count() == 0
    assert first_arrivals(out).count() == distinct.count()


def test_stream_dedup_is_not_misled_by_a_clock_far_ahead(spark, tmp_path):
    import datetime as dt
    folder = tmp_path / "in"
    folder.mkdir()
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    far = 9_000_000_000_000_000_000
    # made-up messages in three batches; the second carries a clock far ahead
    for batch, times in enumerate([[1000, 2000], [far, 1000], [1500, far, 2500]]):
        rows = [(10 * batch + i, 0, 10 * batch + i, now + dt.timedelta(minutes=batch), None,
                 '{"devId":"d","t":%d}' % t) for i, t in enumerate(times)]
        spark.createDataFrame(rows, "arrival_seq bigint, topic_partition int, partition_offset bigint, "
                                    "received_at timestamp, message_key string, payload string") \
            .coalesce(1).write.mode("append").parquet(str(folder))
    out = jobs.run_message_dedup(spark, message_file_stream(spark, str(folder), 1), str(tmp_path / "d"))
    assert sorted(r.t for r in out.collect()) == [1000, 1500, 2000, 2500, far]


def test_kafka_records_map_to_raw_messages(spark):
    import datetime as dt
    from fleetpulse.streaming.sources import kafka_records_to_messages
    # made-up Kafka records in the source's record schema
    ts = dt.datetime(2026, 3, 2, 0, 0, 1, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(b"dev-1", b'{"devId":"dev-1","t":1}', "t", 3, 17, ts, 0),
         (None, b"oops", "t", 0, 18, ts, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int")
    rows = sorted(kafka_records_to_messages(records).collect(), key=lambda r: r["arrival_seq"])
    assert [r["payload"] for r in rows] == ["oops", '{"devId":"dev-1","t":1}']
    assert [r["message_key"] for r in rows] == [None, "dev-1"]
    assert [(r["topic_partition"], r["partition_offset"]) for r in rows] == [(0, 18), (3, 17)]
    assert rows[1]["arrival_seq"] - rows[0]["arrival_seq"] == 3


def test_late_rows_as_kafka_records_decode_back(spark):
    from fleetpulse.sources.messages import accepted_messages
    from fleetpulse.streaming.sinks import as_kafka_records
    from tests.golden import golden_messages
    late = golden_messages(spark).where("arrival_seq IN (9, 10, 11)")
    records = as_kafka_records(late)
    raw = records.select(F.monotonically_increasing_id().alias("arrival_seq"), F.col("value").alias("payload"))
    back = accepted_messages(raw).select("dev_id", "sensor_id", "metric", "v", "unit", "t")
    want = late.select("dev_id", "sensor_id", "metric", "v", "unit", "t")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert sorted(r["key"] for r in records.collect()) == ["d1", "d6", "d6"]


def test_repair_merges_late_lines_beyond_the_calendar(spark, tmp_path):
    kept = FleetStore(spark, str(tmp_path / "store"))
    # made-up lines with a time near the 64-bit limit
    for batch, device in enumerate(["b", "c"]):
        late = spark.createDataFrame([("f", 1, f"{device},s,alive,2,u,9000000000000000000")],
                                     "file_name string, line_no int, line string")
        kept.merge_batch(device_window_status(accepted_lines(late)), "lines", batch)
    far = kept.stats().where("window_start > 1000000000000000000").collect()
    assert len(far) == 3 and all((r.online_count, r.fault_count) == (2, 2) for r in far)
