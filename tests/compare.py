"""Helpers to compare Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in values)


def duck_views(con, data_dir: str, names) -> None:
    for n in names:
        con.execute(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{data_dir}/{n}.parquet')")


RAW_TABLES = [
    "consultation", "discharge_feed", "invoice_feed", "profiles", "plan_member", "assigned_plan", "organization",
    "insurer_alias", "department", "consult_order_map", "med_order", "prescription", "feed_arrival", "claim_status_log",
]


def duck_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    duck_views(con, data_dir, RAW_TABLES)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def diff_summary(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only spark: {only_a}\nonly sql: {only_b}"
