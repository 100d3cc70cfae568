"""Helpers to compare a Spark result with the result of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("timeline", "api_pages", "landed_lines", "account_lists", "bookmarks", "service_scores", "tweet_refs",
          "page_responses")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 3)) if isinstance(v, float) else repr(v))
                 for v in row)


def spark_rows(df) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(a: list, b: list) -> bool:
    return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))


def diff(a: list, b: list, limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    return (f"rows {len(a)} vs {len(b)}; spark-only {len(only_a)}: {only_a[:limit]}\n"
            f"sql-only {len(only_b)}: {only_b[:limit]}")
