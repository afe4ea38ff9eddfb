"""Helpers that compare a Spark DataFrame with rows from DuckDB or Python."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collect with UTC wall-clock times, whatever the Python process zone is."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.col(field.name).cast("timestamp_ntz").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duck_connection(root)
    try:
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, int) and not isinstance(value, bool):
        return int(value)
    return value


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(actual, expected, ordered: bool = False, context: str = "") -> None:
    a, e = normalize(actual), normalize(expected)
    if ordered:
        assert a == e, f"{context}: ordered rows differ; first diff at " + str(
            next((i, x, y) for i, (x, y) in enumerate(zip(a, e)) if x != y) if a != e and len(a) == len(e) else (len(a), len(e))
        )
        return
    ca, ce = Counter(a), Counter(e)
    if ca != ce:
        missing = list((ce - ca).elements())[:5]
        extra = list((ca - ce).elements())[:5]
        raise AssertionError(
            f"{context}: {len(a)} rows vs {len(e)} expected; missing {missing}; extra {extra}"
        )
