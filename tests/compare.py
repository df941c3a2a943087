"""Comparing a Spark result with DuckDB SQL over the same Parquet export."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("shop_orders", "products", "user_actions", "courier_actions")


def _norm(value):
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(Decimal("0.01"))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def duckdb_rows(export: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{export}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def diff(spark_rows: list[tuple], oracle_rows: list[tuple], limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(oracle_rows)
    only_spark = list((a - b).elements())[:limit]
    only_oracle = list((b - a).elements())[:limit]
    return f"spark-only {only_spark}\noracle-only {only_oracle}"
