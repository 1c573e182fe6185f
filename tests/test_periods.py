"""Online periods of devices, and scanning late text files."""

from __future__ import annotations

from fleetpulse.operators.periods import online_periods
from fleetpulse.plans import health
from fleetpulse.sources.late_lines import scan_late_text
from tests.compare import assert_same_rows, duck


def test_periods_of_hand_written_heartbeats(spark):
    # made-up heartbeats: a gap of exactly three minutes, negative and extreme times
    rows = [("a", "alive", "1", 0), ("a", "alive", "2", 179_999), ("a", "alive", "1", 359_999),
            ("a", "alive", "1", 0), ("a", "temp", "2", 400_000), ("a", "alive", None, -1),
            ("A", "alive", "1", -2**63), ("A", "alive", "2", 2**63 - 1), (None, "alive", "1", 5)]
    got = online_periods(spark.createDataFrame(rows, "dev_id string, metric string, v string, t bigint"))
    assert sorted(map(tuple, got.collect())) == [
        ("A", -2**63, -2**63, 1, False), ("A", 2**63 - 1, 2**63 - 1, 1, True),
        ("a", -1, 179_999, 3, True), ("a", 359_999, 359_999, 1, False)]


def test_periods_against_duckdb(spark, odd_dir):
    assert_same_rows(health.device_online_periods(spark, odd_dir), duck(odd_dir),
                     health.DEVICE_ONLINE_PERIODS_SQL)


def test_text_lines_keep_everything_but_their_ends(spark, tmp_path):
    # made-up files: every kind of line end, blank lines, blanks and quotes
    for name, data in (("007", b'a,b\r\n\r\n "x" \n'), ("late%2Fb", b"one\rtwo\n\nlast")):
        (tmp_path / f"file_name={name}").mkdir()
        (tmp_path / f"file_name={name}" / "part.txt").write_bytes(data)
    got = sorted(map(tuple, scan_late_text(spark, str(tmp_path)).collect()))
    assert got == [("007", ""), ("007", ' "x" '), ("007", "a,b"),
                   ("late/b", ""), ("late/b", "last"), ("late/b", "one"), ("late/b", "two")]
