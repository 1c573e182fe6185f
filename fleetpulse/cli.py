"""Command line: list the jobs, or run one over a data folder.

    python -m fleetpulse list
    python -m fleetpulse run fleet_health_batch /data/fleet --out /data/out/health
    python -m fleetpulse run late_side_output /data/fleet --show 20
    python -m fleetpulse run stats_range_scan /data/fleet --arg start="2026-03-02 00:00:00" \
        --arg end="2026-03-02 06:00:00" --show 50

A job is any public function of the plan and streaming modules whose first
two parameters are ``(spark, tables_dir)``.  Without ``--out`` or
``--show`` the job runs to completion and its row count is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

JOB_MODULES = (
    "fleetpulse.plans.ingest", "fleetpulse.plans.health", "fleetpulse.plans.lateness",
    "fleetpulse.plans.store", "fleetpulse.plans.backfill",
    "fleetpulse.streaming.jobs", "fleetpulse.streaming.native",
)


def jobs() -> dict[str, Callable]:
    """Job name -> function, discovered by signature."""
    import importlib

    found: dict[str, Callable] = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module_name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def job_arguments(fn: Callable, pairs: list[str]) -> dict:
    """``NAME=VALUE`` pairs as keyword arguments of ``fn``; a value takes the
    type of the parameter's default (int, float or str)."""
    params = inspect.signature(fn).parameters
    out = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or name not in params or name in ("spark", "tables_dir"):
            raise SystemExit(f"unknown argument {pair!r} for {fn.__name__}")
        default = params[name].default
        if isinstance(default, bool):
            out[name] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[name] = int(value)
        elif isinstance(default, float):
            out[name] = float(value)
        elif default is None and value.lstrip("-").isdigit():
            out[name] = int(value)
        else:
            out[name] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetpulse", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, help="print this many result rows")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--arg", action="append", default=[], metavar="NAME=VALUE",
                     help="a job argument, converted to the type of its default")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m fleetpulse list'", file=sys.stderr)
        return 2
    from fleetpulse.session import build_session

    spark = build_session(args.master)
    fn = registry[args.job]
    result = fn(spark, args.tables_dir, **job_arguments(fn, args.arg))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    elif args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())
    return 0
