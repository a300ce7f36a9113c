"""Helpers shared by the tests: result normalisation and comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from cadenza.schemas import RECORD_SCHEMAS, TABLES

TABLE_NAMES = (*TABLES, *RECORD_SCHEMAS)


def data_dir(name: str) -> str:
    """A data set folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return str(value.quantize(Decimal("0.01"))) if value.as_tuple().exponent < 0 else str(value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, list):
        return tuple(map(norm, value))
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql: str, label: str = "") -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    got_rows = spark_df.collect()
    cursor = con.execute(sql)
    want_cols = [d[0] for d in cursor.description]
    want_rows = cursor.fetchall()
    assert spark_df.columns == want_cols, f"{label}: columns {spark_df.columns} != {want_cols}"
    got, want = normalise(got_rows), normalise(want_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{label}: {len(got_rows)} rows vs {len(want_rows)}; extra {extra}; missing {missing}")
