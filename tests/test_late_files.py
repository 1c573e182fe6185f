"""Late text files: line numbers across blocks, and intake as files arrive."""

from __future__ import annotations

import os

import pytest

from fleetpulse.sources.late_lines import read_late_text
from fleetpulse.streaming.late_files import take_in_late_files
from fleetpulse.streaming.sources import late_text_stream


@pytest.fixture
def small_blocks(spark):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "256")
    yield
    spark.conf.set(setting, before)


def _write(folder, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    (folder / name).write_bytes(text.encode())


def test_lines_keep_their_numbers_across_blocks(spark, small_blocks, tmp_path):
    # made-up lines of many lengths, blank ones and both line ends included
    lines = {name: [f"{name}-{i}" * (i % 9) for i in range(size)] for name, size in (("a", 200), ("b", 1), ("c", 57))}
    for name, own in lines.items():
        _write(tmp_path / "files", f"{name}.csv", "".join(x + ("\r\n" if i % 2 else "\n") for i, x in enumerate(own)))
    _write(tmp_path / "files", "empty.csv", "")
    assert spark.read.text(str(tmp_path / "files")).rdd.getNumPartitions() > 10
    found = {(os.path.basename(r.file_name)[0], r.line_no): r.line for r in read_late_text(spark, str(tmp_path / "files")).collect()}
    assert found == {(name, i): x for name, own in lines.items() for i, x in enumerate(own, 1)}


def test_intake_takes_each_file_once_and_names_unusable_lines(spark, tmp_path):
    files, work = tmp_path / "files", str(tmp_path / "work")

    def intake():
        return sorted(tuple(r) for r in take_in_late_files(
            spark, late_text_stream(spark, str(files), named_by_folder=True), work).collect())

    # made-up late lines
    _write(files / "file_name=one.csv", "part.txt", "d1,s1,alive,2,state,5\n\nd1,s1,alive\n")
    first = [("one.csv", 1, "d1,s1,alive,2,state,5", None, "d1", "s1", "alive", "2", "state", 5),
             ("one.csv", 2, "", "too_short", *[None] * 6), ("one.csv", 3, "d1,s1,alive", "too_short", *[None] * 6)]
    assert intake() == first
    _write(files / "file_name=two.csv", "part.txt", ",s1,alive,2,state,5\r\nd2,,,,,x")
    both = [*first, ("two.csv", 1, ",s1,alive,2,state,5", "no_device", *[None] * 6),
            ("two.csv", 2, "d2,,,,,x", "bad_time", *[None] * 6)]
    assert intake() == both
    assert intake() == both
