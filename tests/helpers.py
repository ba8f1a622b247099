"""Shared helpers for the tests."""

import os
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq

TABLES = ["order_feed", "stock_loads", "stock_moves", "order_master", "order_errors", "etl_runs"]


def sf_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def rows(path_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(path_dir, f"{table}.parquet")).to_pylist()


def duck(base: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    return v


def as_set(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)
