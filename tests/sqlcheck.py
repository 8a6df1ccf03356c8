"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False):
    got_raw = [tuple(r) for r in df.collect()]
    want_raw = duck(tables_dir, sql)
    if ordered:
        got = [tuple(norm_value(v) for v in r) for r in got_raw]
        want = [tuple(norm_value(v) for v in r) for r in want_raw]
    else:
        got, want = norm_rows(got_raw), norm_rows(want_raw)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert got == want, _diff(got, want)


def _diff(got, want):
    g, w = set(got), set(want)
    return f"only spark: {sorted(g - w, key=repr)[:5]} only duckdb: {sorted(w - g, key=repr)[:5]}"
