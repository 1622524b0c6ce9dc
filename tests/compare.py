"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[:-len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def assert_same(df, con, sql, rel=1e-6):
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got_s, want_s) if not _close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: got {bad[0][0]} want {bad[0][1]}"
