"""The command line lists and runs jobs."""

from __future__ import annotations

from fleetpulse import cli


def test_every_job_is_listed():
    names = set(cli.jobs())
    assert {"fleet_health_batch", "fleet_health_stream", "backfill_stats_rounds",
            "stats_cells_import", "late_data_split"} <= names
    assert not any(name.startswith("_") for name in names)


def test_run_writes_the_result(spark, small_dir, tmp_path, capsys):
    out = str(tmp_path / "health")
    assert cli.main(["run", "fleet_health_batch", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert cli.main(["run", "no_such_job", small_dir]) == 2


def test_job_arguments_take_the_default_type():
    from fleetpulse.plans import backfill, store
    assert cli.job_arguments(store.stats_range_scan, ["start=2026-03-02 00:00:00"]) == \
        {"start": "2026-03-02 00:00:00"}
    assert cli.job_arguments(store.fleet_rates, ["fleet_size=1500"]) == {"fleet_size": 1500}
    assert cli.job_arguments(backfill.backfill_stats_exact, ["lo=60000"]) == {"lo": 60000}


def test_run_with_arguments(spark, small_dir, capsys):
    assert cli.main(["run", "stats_range_scan", small_dir, "--arg", "start=2026-03-02 00:00:00",
                     "--arg", "end=2026-03-02 01:00:00"]) == 0
    import duckdb
    want = duckdb.sql(f"SELECT count(DISTINCT window_start) FROM '{small_dir}/window_stats.parquet' "
                      "WHERE window_start >= 1772409600000 AND window_start < 1772413200000").fetchall()[0][0]
    assert capsys.readouterr().out.strip() == str(want)
