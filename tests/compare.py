"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("phase_lines", "phases", "traces", "phase_feed", "pattern_searches")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    return ("v", v)


def _close(a, b, rel=1e-9):
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-12)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    if a[0] == "f" and b[0] == "v" and isinstance(b[1], (int,)):
        return _close(a, ("f", float(b[1])))
    if b[0] == "f" and a[0] == "v" and isinstance(a[1], (int,)):
        return _close(("f", float(a[1])), b)
    return a == b


def _key(row):
    return tuple(repr(x) if x[0] != "f" else ("f", round(x[1], 6)) for x in row)


def assert_same(spark_df, data_dir: str, sql: str, columns=None):
    """The Spark rows equal the DuckDB rows as multisets (floats to 1e-9 relative)."""
    cols = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    dcols, drows = duck(data_dir, sql)
    idx = [dcols.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in drows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=lambda r: repr(_key(r)))
    want.sort(key=lambda r: repr(_key(r)))
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
