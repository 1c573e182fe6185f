"""Locating and reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder).  Readers select only the columns a job needs so the
Parquet scan prunes the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The streaming file source needs a folder or a glob; a single file is
    turned into a one-element glob over its parent folder."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        parent, name = os.path.split(path.rstrip("/"))
        return f"{parent}/{{{name}}}"
    return path


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism before
    CPU-heavy per-row work (JSON decoding).

    A large file stored as one Parquet row group is read by a single task;
    a round-robin repartition lets every core decode.  Inputs that already
    arrive in enough partitions (the normal case at scale) are left as they
    are, so this adds no shuffle there."""
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


@contextmanager
def without_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Writes made inside delete their shuffle files as soon as they are done, since
    nothing reads those again."""
    with _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield


@contextmanager
def arrow_batches_of(spark: SparkSession, most_bytes: int) -> Iterator[None]:
    """Jobs run inside pass rows to Python in batches of about ``most_bytes``.

    Spark's own limit is a number of rows, so long texts would make batches of tens of
    megabytes, which each task holds several times."""
    with _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(most_bytes)):
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back.

    Used where one expensive input feeds two branches of a plan that Catalyst
    cannot share (it prunes the branches differently): the decoded columns
    are written once, compressed and columnar, instead of decoding every
    payload twice.  The written table also cuts the lineage, so a lost
    executor does not force a re-decode."""
    from fleetpulse.session import new_run_dir

    path = f"{new_run_dir(df.sparkSession, label)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
