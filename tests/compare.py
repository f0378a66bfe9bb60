"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("customers", "products", "order_lines", "customer_workbooks", "product_files", "order_files")


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        if set(value) == {"key", "value"}:
            return tuple(sorted(zip(value["key"], value["value"])))
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duckdb(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False) -> None:
    if ordered:
        assert spark_rows == duck_rows
        return
    left, right = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((left - right).elements())[:5]
    only_duck = list((right - left).elements())[:5]
    assert not only_spark and not only_duck, f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
