"""Comparing Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import decimal
import math

import duckdb

TABLES = (
    "corpus_lines", "skip_patterns", "weather_lines", "click_log", "topic_messages",
    "progress_log", "source_rows", "put_log",
)


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows(df) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def plan_text(df, mode: str = "formatted") -> str:
    """The text of ``df.explain(mode)``."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
