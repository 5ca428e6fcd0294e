"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["exam_candidates", "exam_lines", "score_revisions", "municipalities", "test_items"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_rows, duck_rows, label=""):
    a, b = normalise(spark_rows), normalise(duck_rows)
    assert len(a) == len(b), f"{label}: {len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{label}: {x} != {y}"
