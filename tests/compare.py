"""Comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["device_messages", "late_lines", "device_windows", "window_stats", "stats_cells", "events"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _in_utc(df: pd.DataFrame, session_tz: str) -> pd.DataFrame:
    """Spark hands timestamps to pandas as naive times in the session time
    zone; turn them into naive UTC times like DuckDB's."""
    out = df.copy()
    for col in out.columns:
        series = out[col]
        if pd.api.types.is_datetime64_any_dtype(series) and getattr(series.dt, "tz", None) is None:
            out[col] = series.dt.tz_localize(session_tz).dt.tz_convert("UTC").dt.tz_localize(None)
    return out


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            series = out[col]
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]")
        elif out[col].dtype == object:
            out[col] = out[col].map(lambda x: bytes(x) if isinstance(x, (bytearray, memoryview)) else x)
    return out


def _is_null(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, float) and math.isnan(v)


def _sort_key(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return (0, "")
    return (1, repr(value) if not isinstance(value, (int, float)) else f"{float(value):+.12e}")


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = _normalise(df)[columns]
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(None if _is_null(v) else v for v in rec))
    return sorted(rows, key=lambda r: tuple(_sort_key(v) for v in r))


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if hasattr(a, "item"):
        a = a.item()
    if hasattr(b, "item"):
        b = b.item()
    return a == b


def assert_same_rows(spark_df, con, sql: str, tol: float = 1e-9, limit_report: int = 5) -> int:
    """Rows of the Spark DataFrame equal the rows of the DuckDB query
    (as multisets, floats within a relative tolerance).  Returns the count."""
    got = _in_utc(spark_df.toPandas(), spark_df.sparkSession.conf.get("spark.sql.session.timeZone"))
    want = con.execute(sql).fetchdf()
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    got_rows, want_rows = rows_of(got, columns), rows_of(want, columns)
    assert len(got_rows) == len(want_rows), f"{len(got_rows)} rows vs {len(want_rows)} expected"
    bad = [(g, w) for g, w in zip(got_rows, want_rows)
           if not all(_same(x, y, tol) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:limit_report]}"
    return len(got_rows)
