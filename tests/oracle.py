"""Compare a Spark result with expected-result SQL run by DuckDB over the same Parquet tables."""
from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["service_orders", "members", "csv_files", "boards", "templates", "published_pages", "build_records"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[i].asDict(recursive=True) if hasattr(r[i], "asDict") else
                               [x.asDict(recursive=True) if hasattr(x, "asDict") else x for x in r[i]]
                               if isinstance(r[i], list) else r[i]) for i in range(len(r))))
    return out


def as_sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(df, root: str, sql: str):
    """Return (ok, message) comparing the DataFrame with the SQL result as multisets."""
    cols, rows = duck(root, sql)
    if list(df.columns) != cols:
        return False, f"columns {df.columns} != {cols}"
    got = as_sorted(spark_rows(df))
    want = as_sorted([tuple(_norm(x) for x in r) for r in rows])
    if got == want:
        return True, f"{len(got)} rows"
    extra = [r for r in got if r not in want][:3]
    missing = [r for r in want if r not in got][:3]
    return False, f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}"
