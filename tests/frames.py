"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("products", "stores", "transactions", "transaction_feed", "events")

# DuckDB result types and the Spark types they stand for.
SPARK_TYPE = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR[]": "array<string>",
}


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    types = [SPARK_TYPE.get(str(d[1]), str(d[1])) for d in cur.description]
    return columns, types, cur.fetchall()


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    columns, _, rows = duckdb_result(data_dir, sql)
    return columns, rows


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, list):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None) - (value.utcoffset() or value.utcoffset())
    return value


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 6, ordered: bool = False) -> None:
    """The Spark DataFrame holds the same columns, column types and rows (as a multiset) as the SQL result."""
    columns, types, expected = duckdb_result(data_dir, sql)
    assert df.columns == columns, f"columns differ: {df.columns} vs {columns}"
    assert [t for _, t in df.dtypes] == types, f"types differ: {df.dtypes} vs {types}"
    actual = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v, digits) for v in r) for r in actual] == [
            tuple(_norm(v, digits) for v in r) for r in expected
        ]
        return
    got, want = normalized(actual, digits), normalized(expected, digits)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"{sum((want - got).values())} rows missing, {sum((got - want).values())} extra; "
            f"e.g. missing {missing}, extra {extra}"
        )
