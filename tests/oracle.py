"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["device_readings", "reading_lines", "reading_inserts", "delete_requests", "run_log",
          "maintenance_events"]


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(df, sql: str, data_dir: str, ignore: tuple = ()):
    cols, expected = duck(sql, data_dir)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got_cols = [c for c in df.columns if c not in ignore]
    assert got_cols == [cols[i] for i in keep], (got_cols, cols)
    got = [tuple(r[c] for c in got_cols) for r in df.collect()]
    exp = [tuple(r[i] for i in keep) for r in expected]
    g, e = bag(got), bag(exp)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; missing {missing}; extra {extra}")
