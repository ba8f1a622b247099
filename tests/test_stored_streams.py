"""Streams over stored tables, each of which is one file or a folder of files."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockflow import schemas
from stockflow.plans import jobs

NOW = dt.datetime(2026, 1, 1)


def _table(spark, rows, schema, path, folder):
    df = spark.createDataFrame(rows, ", ".join(f"{f.name} {'double' if 'decimal' in f.dataType.simpleString() else f.dataType.simpleString()}" for f in schema.fields))
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if folder:
        df.repartition(3).write.parquet(path)
    else:
        pq.write_table(df.toArrow(), path)


@pytest.fixture(scope="module", params=[True, False], ids=["folder", "file"])
def base(request, spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    orders = [(1, 1, "o1", "c", "p", 2, 1.5, "w", NOW, NOW, "api"), (2, 1, "o2", "c", "p", 9, 1.5, "w", NOW, NOW, "api"),
              (3, 2, "o1", "c", "p", 1, 1.5, "w", NOW, NOW, "api"), (4, 2, "o4", None, "p", 1, 1.5, "w", NOW, NOW, "api")]
    _table(spark, orders, schemas.ORDER_FEED, f"{base}/order_feed.parquet", request.param)
    _table(spark, [(1, "p", "w", 5, 0, 3, NOW)], schemas.STOCK_LOADS, f"{base}/stock_loads.parquet", request.param)
    _table(spark, [(1, "p", "w", "RESTOCK", 4, NOW)], schemas.STOCK_MOVES, f"{base}/stock_moves.parquet", request.param)
    return base


EXPECTED = {
    "fulfil_order_stream": ("seq", "status", [(1, "SHIPPED"), (2, "INSUFFICIENT_STOCK"), (3, "DUPLICATE"), (4, "INVALID")]),
    "stream_stock_moves": ("product_id", "quantity_available", [("p", 9)]),
    "stream_error_log": ("order_id", "error_type", [("o1", "DUPLICATE"), ("o2", "STOCK"), ("o4", "VALIDATION")]),
    "stream_batch_summary": ("batch_no", "total", [(1, 2), (2, 2)]),
    "stream_reorder_alerts": ("seq", "remaining_stock", [(1, 3)]),
    "stream_shipped_revenue_by_day": ("order_date", "shipped_orders", [(NOW.date(), 1)]),
    "stream_validation_quarantine": ("seq", "status", [(4, "INVALID")]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_stored_table_is_streamed_whole(spark, base, name):
    first, second, rows = EXPECTED[name]
    assert sorted(map(tuple, getattr(jobs, name)(spark, base).select(first, second).collect())) == rows
