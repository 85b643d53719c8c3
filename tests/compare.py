"""Compare a Spark result with a DuckDB result as multisets of rows."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("events", "score_labels", "sessions_train", "sessions_validate", "sessions_score", "model_catalog",
          "ridge_coefficients", "model_nodes", "model_trees")


class Result:
    """Rows of a DuckDB result with their column names (nulls and NaN kept apart)."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = rows


def duck(sql: str, tables_dir: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is not None else v
        return ("t", v.to_pydatetime())
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, datetime.date):
        return ("t", datetime.datetime.combine(v, datetime.time()))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    return ("s", str(v))


def _close(a, b, rel):
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= rel * max(abs(x), abs(y), 1e-300) or abs(x - y) < 1e-300
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    def k(v):
        if v[0] == "f":
            return ("f", float(f"{v[1]:.6g}") if math.isfinite(v[1]) else v[1])
        if v[0] == "l":
            return ("l", tuple(k(x) for x in v[1]))
        return (v[0], str(v[1:]))
    return tuple(k(v) for v in row)


def rows_of(names, rows, columns) -> list:
    idx = [list(names).index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_sort_key)


def assert_same_rows(spark_df, sql: Result, rel: float = 1e-9) -> None:
    cols = list(spark_df.columns)
    got = rows_of(cols, [tuple(r) for r in spark_df.collect()], cols)
    want = rows_of(sql.columns, sql.rows, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b, rel) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
