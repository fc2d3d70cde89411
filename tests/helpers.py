"""Comparison helpers: Spark results against DuckDB SQL or expected rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("listings", "listing_lines", "configurations", "cost_shares", "events")


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, ordered: bool = False):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        for x, y in zip(a, e):
            assert _close(x, y, rel), f"row {i}: {a} != {e}"


def assert_matches_sql(df, con, sql: str, rel: float = 1e-9, ordered: bool = False):
    expected = con.execute(sql).df()
    actual = df.toPandas()
    assert list(actual.columns) == list(expected.columns), (
        f"columns {list(actual.columns)} vs {list(expected.columns)}"
    )
    assert_same_rows(rows_of(actual), rows_of(expected), rel=rel, ordered=ordered)
