"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("trip_records", "trip_resubmissions", "model_scores")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


class Result:
    """Rows and column names of a DuckDB query, as Python values."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def run_sql(data_dir: str, sql: str) -> Result:
    cur = duck(data_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "toArray"):
        v = v.toArray().tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if a == b:
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same(
    spark_df,
    expected: Result,
    key: list[str] | None = None,
    rel: float = 1e-9,
    abs_: float = 1e-9,
    slack: dict[str, float] | None = None,
    ordered: bool = False,
):
    """Same columns, same row count, and equal rows (floats within tolerance).

    ``slack`` allows a column to differ by a fixed amount, for values rounded
    near a midpoint.
    """
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    g = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    e = [tuple(_norm(v) for v in row) for row in expected.rows]
    assert len(g) == len(e), (len(g), len(e))
    if not ordered:
        idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
        g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        e.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    slack = slack or {}
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            tol = slack.get(c)
            if tol is not None and isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol + 1e-9, (c, rg, re_)
            else:
                assert _close(a, b, rel, abs_), (c, rg, re_)
