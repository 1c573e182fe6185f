"""Physical-plan properties: everything stays in the JVM, scans read only
the columns they need."""

from __future__ import annotations

import pytest

from fleetpulse.plans import backfill, health, ingest, lateness, store

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "PythonUDF", "AggregateInPandas", "WindowInPandas")

BATCH_JOBS = [
    ingest.ingest_json_messages, ingest.ingest_late_lines, ingest.message_redelivery_dedup,
    health.fleet_health_batch, health.fleet_online_approx, health.fleet_counts_fork_join,
    health.fleet_health_all_sources, health.telemetry_events_view,
    lateness.late_data_split, lateness.late_impact_by_window, lateness.late_delay_quantiles,
    store.stats_full_scan, store.stats_revision_changes, store.stats_cells_import, store.stats_cells_export,
    backfill.late_counts_stats_join, backfill.late_instants_by_window, backfill.dedup_device_instants,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan


def test_message_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(health.fleet_health_batch(spark, small_dir))
    schema = plan.split("ReadSchema:")[1].split("\n")[0] if "ReadSchema:" in plan else plan
    assert "payload" in schema and "received_at" not in schema and "message_key" not in schema


def test_flagship_has_two_aggregation_shuffles(spark, small_dir):
    df = health.fleet_health_batch(spark, small_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") == 4
