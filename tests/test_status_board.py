"""The board of latest readings."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq

from fleetpulse.streaming.sources import message_file_stream
from fleetpulse.streaming.status_board import (
    DEVICE_STATUS_BOARD_SQL, StatusBoard, device_status_board, run_status_board)
from tests.compare import assert_same_rows, duck
from tests.golden import TELEMETRY_DDL


def _board(board) -> dict:
    return {tuple(r)[:3]: tuple(r)[3:] for r in board.readings().collect()}


def test_older_times_never_replace_newer_ones(spark, tmp_path):
    board = StatusBoard(spark, str(tmp_path), merge_every=2)
    # made-up readings, one without sensor and metric
    batches = [[(1, "d", "s", "temp", "a", "C", 10), (2, "d", None, None, "n", None, 1)],
               [(3, "d", "s", "temp", "b", "C", 10), (4, "d", "s", "Temp", "c", "C", 1)],
               [(5, "d", "s", "temp", None, None, 11), (6, "d", None, None, "m", None, 0)],
               [(7, "d", "s", "temp", "late", "C", 2)]]
    for number, rows in enumerate(batches):
        board.add(spark.createDataFrame(rows, TELEMETRY_DDL), "stream", number)
    want = {("d", "s", "temp"): (None, None, 11), ("d", None, None): ("n", None, 1), ("d", "s", "Temp"): ("c", "C", 1)}
    assert _board(board) == want
    # A batch that comes again is not taken again.
    version = board.tables.current()
    board.add(spark.createDataFrame([(9, "d", "s", "temp", "x", "C", 99)], TELEMETRY_DDL), "stream", 3)
    assert board.tables.current() == version and _board(board) == want


def test_storage_stays_bounded(spark, tmp_path):
    board = StatusBoard(spark, str(tmp_path), merge_every=2)
    for number in range(12):
        board.add(spark.createDataFrame([(number, "d", "s", "temp", str(number), "C", number)], TELEMETRY_DDL), "stream", number)
    assert _board(board) == {("d", "s", "temp"): ("11", "C", 11)}
    assert len(glob.glob(str(tmp_path / "readings" / "*"))) <= 5


def test_stream_goes_on_after_a_stop(spark, odd_dir, tmp_path):
    table = pq.read_table(f"{odd_dir}/device_messages.parquet").sort_by("arrival_seq")
    folder, work = tmp_path / "messages", str(tmp_path / "work")
    folder.mkdir()
    for part in range(3):
        start, end = (table.num_rows * p // 3 for p in (part, part + 1))
        pq.write_table(table.slice(start, end - start), folder / f"{part}.parquet")
        if part != 1:
            # Each run takes its backlog in batches of one file.
            stream = message_file_stream(spark, str(folder), max_bytes_per_trigger=1)
            board = run_status_board(StatusBoard(spark, str(tmp_path / "board")), stream, work)
    assert len(os.listdir(f"{work}/checkpoint/commits")) >= 3
    assert_same_rows(board.readings(), duck(odd_dir), DEVICE_STATUS_BOARD_SQL)


def test_against_duckdb(spark, small_dir):
    assert_same_rows(device_status_board(spark, small_dir), duck(small_dir), DEVICE_STATUS_BOARD_SQL)
