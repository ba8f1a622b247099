"""Folds and resumed runs where Spark splits hot join keys, or a batch accepts nothing."""

import datetime as dt

from pyspark.sql import functions as F

from stockflow.operators import allocation, moves
from stockflow.plans.incremental import FulfilmentState, run_incremental
from stockflow.schemas import ORDER_FEED
from stockflow.session import replace_partitions

SPLITTING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_reservations_stay_in_order_when_a_hot_key_is_split(spark, scratch):
    (spark.range(20_000, numPartitions=16)
     .select(F.col("id").alias("move_id"), F.when(F.col("id") % 10 < 9, "hot").otherwise(F.concat(F.lit("p"), F.col("id"))).alias("product_id"),
             F.lit("w").alias("warehouse_id"), F.lit("RESERVE").alias("move_type"), F.lit(1).alias("quantity"))
     .write.parquet(f"{scratch}/moves"))
    (spark.range(3_000).select(F.when(F.col("id") == 0, "hot").otherwise(F.concat(F.lit("p"), F.col("id"))).alias("product_id"), F.lit("w").alias("warehouse_id"),
                               F.lit(100).alias("quantity_available"), F.lit(0).alias("quantity_reserved"))
     .write.parquet(f"{scratch}/stock"))
    before = {k: spark.conf.get(k, None) for k in SPLITTING}
    try:
        for key, value in SPLITTING.items():
            spark.conf.set(key, value)
        granted = moves.stock_reserve(spark.read.parquet(f"{scratch}/moves"), spark.read.parquet(f"{scratch}/stock"))
        hot = granted.join(spark.read.parquet(f"{scratch}/moves"), "move_id").where("product_id = 'hot' and granted")
        assert hot.count() == 100
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_run_resumes_after_a_batch_that_accepts_nothing(spark, scratch):
    now = dt.datetime(2026, 1, 1)
    feed = spark.createDataFrame([(1, 1, "o1", "c", "p", "w", 5, 1, now, now, "api"), (2, 2, "o2", "c", "p", "w", 1, 1, now, now, "api")],
                                 "seq long, batch_no int, order_id string, customer_id string, product_id string, warehouse_id string, quantity int, "
                                 "unit_price int, order_date timestamp_ntz, received_at timestamp_ntz, source string")
    feed = feed.select(*[F.col(f.name).cast(f.dataType) for f in ORDER_FEED.fields])
    stock = spark.createDataFrame([("p", "w", 3, 0, 1)], "product_id string, warehouse_id string, quantity_available int, quantity_reserved int, reorder_threshold int")
    first = run_incremental(spark, feed, stock, f"{scratch}/state", run_ts=now, batches=[1])
    assert first.table("ledger").count() == 0
    run_incremental(spark, feed, stock, f"{scratch}/state", run_ts=now)
    again = FulfilmentState(spark, f"{scratch}/state", stock)
    assert again.committed_steps() == [1, 2]
    assert [r["order_id"] for r in again.table("ledger").collect()] == ["o2"]


def test_orders_are_looked_up_without_sorting_them(spark):
    orders = spark.createDataFrame([("p", "w", 1, "o1", 2), ("p", "w", 2, "o1", 1), ("p", "x", 3, "o2", 1), ("p", "w", 4, "o3", 1)],
                                   "product_id string, warehouse_id string, seq long, order_id string, quantity int")
    stock = spark.createDataFrame([("p", "w", 3, 0, 1)], "product_id string, warehouse_id string, quantity_available int, quantity_reserved int, reorder_threshold int")
    accepted = spark.createDataFrame([("o3",), ("o3",), ("o9",), (None,)], "order_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        marked = allocation._annotate(orders, stock, accepted)
        plan = marked._jdf.queryExecution().executedPlan().toString()
        rows = marked.select("seq", "_repeated", "_in_ledger", "_has_stock", "_eligible").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Sort" not in plan
    assert sorted(map(tuple, rows)) == [(1, True, False, True, True), (2, True, False, True, True), (3, False, False, False, False), (4, False, True, True, False)]


def test_partitions_are_replaced_without_sorting_rows(spark, scratch):
    # One task gets more partitions than it keeps open.
    spark.range(48, numPartitions=1).selectExpr("id", "id % 24 AS step").write.partitionBy("step").parquet(f"{scratch}/t")
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    replace_partitions(spark.range(100, 140, numPartitions=1).selectExpr("id", "id % 20 AS step"), f"{scratch}/t", "step")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting
    rows = sorted(map(tuple, spark.read.parquet(f"{scratch}/t").select("id", "step").collect()))
    assert rows == sorted([(i, i % 24) for i in range(48) if i % 24 >= 20] + [(i, i % 20) for i in range(100, 140)])


def test_the_ledger_of_a_step_holds_ids_only(spark, scratch):
    now = dt.datetime(2026, 1, 1)
    feed = spark.createDataFrame([(1, 1, "o1", "c", "p", 1, 1, "w", now, now, "api")],
                                 "seq long, batch_no int, order_id string, customer_id string, product_id string, quantity int, unit_price int, warehouse_id string, "
                                 "order_date timestamp_ntz, received_at timestamp_ntz, source string")
    stock = spark.createDataFrame([("p", "w", 3, 0, 1)], "product_id string, warehouse_id string, quantity_available int, quantity_reserved int, reorder_threshold int")
    state = run_incremental(spark, feed.select(*[F.col(f.name).cast(f.dataType) for f in ORDER_FEED.fields]), stock, f"{scratch}/state", run_ts=now)
    assert [r.asDict() for r in state.table("ledger").collect()] == [{"order_id": "o1", "step": 1}]
