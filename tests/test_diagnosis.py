"""Readings at the onset of faults, and device windows that no backfill restores."""

from __future__ import annotations

import pytest

from fleetpulse.operators import total_order
from fleetpulse.operators.faults import fault_onsets, readings_at_onset
from fleetpulse.operators.watermark import late_data_split
from fleetpulse.operators.windows import device_window_status
from fleetpulse.plans import diagnosis, lateness
from fleetpulse.sources.late_lines import accepted_lines
from tests.compare import assert_same_rows, duck
from tests.golden import TELEMETRY_DDL, golden_late_lines, golden_messages


@pytest.mark.parametrize("least_rows", [1, 10_000])
def test_latest_readings_when_a_fault_begins(spark, monkeypatch, least_rows):
    monkeypatch.setattr(total_order, "LEAST_BUCKET_ROWS", least_rows)
    # made-up messages: d1 fails at 20, recovers at 40 and fails again at 50
    rows = [(1, "d1", "s", "temp", "old", "C", 5), (2, "d1", "s", "temp", "new", "C", 20), (3, "d1", "r", "temp", "later", "C", 20),
            (4, "d1", "s", "Alive", None, None, 50), (5, "d1", "s", "temp", "after", "C", 51), (6, "d1", "s", None, "x", "C", 1),
            (7, "d1", "s", "alive", "1", "", 10), (8, "d1", "s", "alive", "2", "", 20), (9, "d1", "s", "alive", "1", "", 20),
            (10, "d1", "s", "alive", "2", "", 30), (11, "d1", "s", "alive", "2.0", "", 40), (12, "d1", "s", "alive", "2", "", 50),
            (13, "d2", "s", "alive", "2", "", 7), (14, "d2", "s", "temp", "8", "C", 8), (15, "D1", "s", "alive", "2", "", 9)]
    messages = spark.createDataFrame(rows + rows[:9], TELEMETRY_DDL)
    found = {tuple(r) for r in readings_at_onset(messages, fault_onsets(messages)).collect()}
    assert found == {("d1", 20, "temp", 20, "s", "new", "C"), ("d1", 50, "temp", 20, "s", "new", "C"),
                     ("d1", 50, "Alive", 50, "s", None, None),
                     ("d2", 7, *[None] * 5), ("D1", 9, *[None] * 5)}


def test_windows_that_late_files_do_not_restore(spark):
    status = lateness.on_time_device_windows(late_data_split(golden_messages(spark)))

    def lost(seqs):
        files = device_window_status(accepted_lines(golden_late_lines(spark, seqs)))
        return {(r.dev_id, r.window_start): r.lost for r in lateness.unrestored_windows(status, files).collect()}

    of_d5 = {("d5", 540000): "online", ("d5", 600000): "online"}
    of_d6 = [("d6", w) for w in (480000, 540000, 600000)]
    assert lost(()) == of_d5 | dict.fromkeys(of_d6, "online")
    assert lost((11,)) == of_d5 | dict.fromkeys(of_d6, "fault")
    assert lost((10, 11)) == of_d5
    assert lost((8, 10)) == {}


@pytest.mark.parametrize("job,sql", [(diagnosis.fault_onset_readings, diagnosis.FAULT_ONSET_READINGS_SQL),
                                     (lateness.backfill_gap_audit, lateness.BACKFILL_GAP_AUDIT_SQL)])
def test_against_duckdb(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)
