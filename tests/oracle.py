"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["train_log", "test_log_a", "test_log_b", "log_lines", "submission_ids", "past_scores"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, tuple) else str(v))
                 for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    try:
        return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()], \
            [d[0] for d in con.description]
    finally:
        con.close()


def assert_matches_sql(df, data_dir: str, sql: str, rel: float = 1e-9):
    got = sorted(rows_of_spark(df), key=_key)
    want, cols = rows_of_sql(data_dir, sql)
    want = sorted(want, key=_key)
    assert df.columns == cols, f"columns differ:\n{df.columns}\n{cols}"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b, name in zip(g, w, cols):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), f"{name}: {a} != {b} in {g} vs {w}"
            else:
                assert a == b, f"{name}: {a!r} != {b!r}\n{g}\n{w}"
