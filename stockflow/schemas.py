"""Declared schemas of the input and output tables.

Inputs are read with these schemas, never inferred.  Timestamps are
zone-less (``TimestampNTZType``); amounts are decimals.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
PRICE = T.DecimalType(12, 2)
AMOUNT = T.DecimalType(14, 2)
REVENUE = T.DecimalType(24, 2)

# The stock key: one inventory record per exact (product_id, warehouse_id).
STOCK_KEY = ["product_id", "warehouse_id"]

ORDER_FEED = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("batch_no", T.IntegerType(), False),
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", PRICE),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("order_date", TS),
    T.StructField("received_at", TS, False),
    T.StructField("source", T.StringType(), False),
])

STOCK_LOADS = T.StructType([
    T.StructField("load_seq", T.LongType(), False),
    T.StructField("product_id", T.StringType(), False),
    T.StructField("warehouse_id", T.StringType(), False),
    T.StructField("quantity_available", T.IntegerType()),
    T.StructField("quantity_reserved", T.IntegerType()),
    T.StructField("reorder_threshold", T.IntegerType()),
    T.StructField("loaded_at", TS, False),
])

STOCK_MOVES = T.StructType([
    T.StructField("move_id", T.LongType(), False),
    T.StructField("product_id", T.StringType(), False),
    T.StructField("warehouse_id", T.StringType(), False),
    T.StructField("move_type", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("moved_at", TS, False),
])

ORDER_MASTER = T.StructType([
    T.StructField("order_id", T.StringType(), False),
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("product_id", T.StringType(), False),
    T.StructField("warehouse_id", T.StringType(), False),
    T.StructField("quantity", T.IntegerType(), False),
    T.StructField("unit_price", PRICE, False),
    T.StructField("total_amount", AMOUNT, False),
    T.StructField("status", T.StringType(), False),
    T.StructField("order_date", TS, False),
    T.StructField("processed_at", TS),
    T.StructField("error_message", T.StringType()),
    T.StructField("created_at", TS, False),
    T.StructField("updated_at", TS, False),
])

ORDER_ERRORS = T.StructType([
    T.StructField("error_id", T.LongType(), False),
    T.StructField("order_id", T.StringType(), False),
    T.StructField("run_id", T.StringType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("occurred_at", TS, False),
    T.StructField("resolved", T.BooleanType()),
])

ETL_RUNS = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("run_timestamp", TS, False),
    T.StructField("total_input", T.IntegerType()),
    T.StructField("total_success", T.IntegerType()),
    T.StructField("total_failed", T.IntegerType()),
    T.StructField("total_skipped", T.IntegerType()),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("notes", T.StringType()),
])

TABLES = {
    "order_feed": ORDER_FEED,
    "stock_loads": STOCK_LOADS,
    "stock_moves": STOCK_MOVES,
    "order_master": ORDER_MASTER,
    "order_errors": ORDER_ERRORS,
    "etl_runs": ETL_RUNS,
}

# The stored orders table: column rules of the orders schema.  Lengths are
# character limits of the VARCHAR columns.
ORDERS_TABLE_LENGTHS = {
    "order_id": 50,
    "customer_id": 50,
    "product_id": 50,
    "warehouse_id": 20,
}

# The inventory table as kept by refresh_inventory and the fulfilment jobs.
INVENTORY = T.StructType([
    T.StructField("inventory_id", T.StringType()),
    T.StructField("product_id", T.StringType(), False),
    T.StructField("warehouse_id", T.StringType(), False),
    T.StructField("quantity_available", T.IntegerType()),
    T.StructField("quantity_reserved", T.IntegerType()),
    T.StructField("reorder_threshold", T.IntegerType()),
    T.StructField("last_updated", TS),
])
