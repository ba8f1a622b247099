"""Table layouts for selective keyed reads.

Parquet has no indexes, so keyed reads are served by the layout:

* Orders are sorted along a space-filling curve over ``ORDER_KEYS``: each column is
  cut into ranges with about equally many rows, and the bits of the range numbers
  are interleaved.  So every file covers a narrow part of each column, not of the first
  one only.  A small table beside the orders holds the least and greatest value of
  every key column in each file; a read looks there first and opens only files that
  can hold its rows.
* Inventory is range-partitioned and sorted by (product_id, warehouse_id).

Parquet bloom filters on the ids let an equality lookup skip row groups in the files
that it opens.  Range partitioning samples the keys first, so a key that holds a
large share of the rows is spread over several files instead of one task writing it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions import ntz
from stockflow.schemas import INVENTORY, ORDER_MASTER

ORDER_KEYS = ["customer_id", "order_date", "warehouse_id", "product_id", "status"]
# Whose range number gives the next bit of the curve.  Customers have the most different
# values and are looked up alone, so they get more bits than the others.
TURNS = ["customer_id", "status", "order_date", "customer_id", "warehouse_id", "product_id", "customer_id"] * 2
# Rows, at most on average, from which the ranges are taken.
SAMPLE_ROWS = 20_000
INVENTORY_SORT = ["product_id", "warehouse_id"]


def _bloom(columns: list[str]) -> dict[str, str]:
    return {f"parquet.bloom.filter.enabled#{c}": "true" for c in columns}


def _range_number(column: str, bounds: list, first: int = 0) -> Column:
    """How many of the sorted ``bounds`` the value reaches, by halving; nulls reach all."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    bound = bounds[middle]
    return (F.when(F.col(column) < (ntz(bound) if isinstance(bound, dt.datetime) else F.lit(bound)), _range_number(column, bounds[:middle], first))
            .otherwise(_range_number(column, bounds[middle + 1:], first + middle + 1)))


def _with_place(orders: DataFrame) -> DataFrame:
    """``orders`` with their ``_place`` on the space-filling curve."""
    share = min(1.0, SAMPLE_ROWS / max(orders.count(), 1))
    sample = orders.select(*ORDER_KEYS).sample(share, seed=1).collect()
    numbers, width = {}, {}
    for c in ORDER_KEYS:
        values = sorted(r[c] for r in sample if r[c] is not None)
        parts = 1 << TURNS.count(c)
        bounds = sorted({values[len(values) * i // parts] for i in range(1, parts)}) if values else []
        numbers[f"_range_{c}"], width[c] = _range_number(c, bounds), len(bounds).bit_length()
    place = F.lit(0)
    for i, c in enumerate(TURNS):
        # The highest bits first; a column with few different values runs out of them early.
        bit = width[c] - 1 - TURNS[:i].count(c)
        if bit >= 0:
            place = place * 2 + F.shiftright(f"_range_{c}", bit).bitwiseAND(F.lit(1))
    return orders.withColumns(numbers).withColumn("_place", place).drop(*numbers)


def write_orders_layout(orders: DataFrame, path: str, files: int | None = None) -> None:
    """Write stored orders laid out for reads by customer, product,
    warehouse, status and order date."""
    spark = orders.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Orders with equal places are told apart by the keys and the id, so none fills a file alone.
    order = ["_place", *ORDER_KEYS, "order_id"]
    (_with_place(orders.select(*ORDER_MASTER.names)).repartitionByRange(n, *order).sortWithinPartitions(*order).drop("_place")
     .write.mode("overwrite").options(**_bloom(["customer_id", "product_id", "warehouse_id"])).parquet(f"{path}/orders"))
    reach = [f(c).alias(f"{name}_{c}") for c in ORDER_KEYS for name, f in (("least", F.min), ("greatest", F.max))]
    (spark.read.schema(ORDER_MASTER).parquet(f"{path}/orders").groupBy(F.col("_metadata.file_name").alias("file")).agg(*reach)
     .coalesce(1).write.mode("overwrite").parquet(f"{path}/files"))


def files_for(spark: SparkSession, path: str, **wanted: tuple) -> list[str]:
    """Names of the order files that can hold rows with each ``wanted`` column between its two values."""
    files = spark.read.parquet(f"{path}/files")
    for column, (least, greatest) in wanted.items():
        files = files.filter((F.col(f"greatest_{column}") >= least) & (F.col(f"least_{column}") <= greatest))
    return [r["file"] for r in files.select("file").collect()]


def _orders_in(spark: SparkSession, path: str, files: list[str]) -> DataFrame:
    if not files:
        return spark.createDataFrame([], ORDER_MASTER)
    return spark.read.schema(ORDER_MASTER).parquet(*[f"{path}/orders/{f}" for f in files])


def orders_for_customer(spark: SparkSession, path: str, customer_id: str) -> DataFrame:
    """All stored orders of one customer (exact id)."""
    wanted = F.lit(customer_id)
    return (_orders_in(spark, path, files_for(spark, path, customer_id=(wanted, wanted)))
            .filter(F.col("customer_id") == wanted)
            .select("order_id", "status", "order_date", "total_amount"))


def orders_in_window(spark: SparkSession, path: str, warehouse_id: str, status: str,
                     start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Orders of one warehouse and status with start <= order_date < end."""
    warehouse, state = F.lit(warehouse_id), F.lit(status)
    files = files_for(spark, path, warehouse_id=(warehouse, warehouse), status=(state, state), order_date=(ntz(start), ntz(end)))
    return (_orders_in(spark, path, files)
            .filter((F.col("status") == state) & (F.col("warehouse_id") == warehouse)
                    & (F.col("order_date") >= ntz(start)) & (F.col("order_date") < ntz(end)))
            .select("order_id", "product_id", "quantity", "order_date"))


def write_inventory_layout(inventory: DataFrame, path: str, files: int | None = None) -> None:
    """Write inventory laid out for reads by product and warehouse."""
    spark = inventory.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (inventory.select(*[f.name for f in INVENTORY.fields])
     .repartitionByRange(n, *INVENTORY_SORT).sortWithinPartitions(*INVENTORY_SORT)
     .write.mode("overwrite").options(**_bloom(INVENTORY_SORT)).parquet(path))


def stock_for_product(spark: SparkSession, path: str, product_id: str) -> DataFrame:
    """Current stock records of one product (exact id) across warehouses."""
    return (spark.read.schema(INVENTORY).parquet(path)
            .filter(F.col("product_id") == F.lit(product_id))
            .select("warehouse_id", "quantity_available", "quantity_reserved", "reorder_threshold"))
