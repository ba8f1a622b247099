"""The split stock fold against a plain loop, and runs with restocks against a serial model."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import serial_model
from helpers import rows, sf_dir
from stockflow.operators import inventory, stock_fold
from stockflow.plans import jobs


def _events(rng, restocks):
    """Made-up events of many keys: (product, warehouse, seq, quantity, restock, available, reserved)."""
    events = []
    for key in range(40):
        avail, res = rng.choice([0, 3, 50, 2_000, 10**6]), rng.choice([0, 0, 5, -4, -700])
        for _ in range(rng.choice([1, 20, 150])):
            restock = restocks and rng.random() < 0.1
            quantity = int(2 ** (rng.random() * rng.choice([3, 11, 18]))) * (rng.choice([1, 1, -1]) if restock else 1)
            events.append((f"p{key}", "w", len(events), quantity, restock, avail, res))
    return events


@pytest.mark.parametrize("restocks", [False, True])
def test_segments_equal_one_pass_in_order(spark, scratch, restocks):
    events = _events(random.Random(restocks), restocks)
    expected, stock = {}, {}
    for product, _, seq, quantity, restock, avail, res in events:
        avail, res = stock.get(product, (avail, res))
        if restock:
            stock[product] = (avail + quantity, res)
            continue
        ships = avail - res >= quantity
        stock[product] = (avail - quantity, max(res, 0)) if ships else (avail, res)
        expected[seq] = (ships, avail - res, stock[product][0] - stock[product][1] if ships else None)
    df = spark.createDataFrame(events, "product_id string, warehouse_id string, seq long, quantity int, _restock boolean, _avail0 int, _res0 int")
    found = stock_fold.fold_stock(df.withColumn("at", F.col("seq")), scratch, ("at",), segment=12).where("not _restock").collect()
    assert {r["seq"]: (r["accepted"], r["available_before"], r["remaining"]) for r in found} == expected


def test_no_task_holds_a_whole_hot_key(spark, scratch):
    df = spark.range(20_000).select(F.lit("hot").alias("product_id"), F.lit("w").alias("warehouse_id"), F.col("id").alias("seq"), (F.col("id") % 9 + 1).alias("quantity"),
                                    F.lit(30_000).alias("_avail0"), F.lit(0).alias("_res0"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = stock_fold.fold_stock(df, scratch, segment=1_000)
    most = found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert most <= 8_000  # some of the 20 segments share a task
    assert found.where("accepted").agg(F.sum("quantity")).first()[0] == 30_000


def test_segments_do_not_wait_for_each_other(spark):
    hot = spark.range(4_000).select(F.lit("hot").alias("product_id"), F.lit("w").alias("warehouse_id"), (F.col("id") / 100).cast("int").alias("_segment"), F.col("id").alias("seq"),
                                    F.lit(1).alias("quantity"), F.lit(False).alias("_restock"), F.lit(10**6).alias("_avail0"), F.lit(0).alias("_res0"))
    before, jobs_run = spark.conf.get("spark.sql.shuffle.partitions"), []
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for partitions in (2, 20):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.sparkContext.setJobGroup(f"segments-{partitions}", "")
        opening = stock_fold._chain(hot, ("seq",))
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"segments-{partitions}")))
        assert opening["hot", "w", 39] == (10**6 - 3_900, 0)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert jobs_run[0] == jobs_run[1] > 0


@pytest.fixture(scope="module")
def restocked(spark):
    stock_fold.SEGMENT, before = 300, stock_fold.SEGMENT
    run, opening, restocks = jobs._restocked_run(spark, sf_dir("odd"), ("closing",))
    stock_fold.SEGMENT = before
    return run, opening, restocks


def test_orders_meet_the_stock_of_their_moment(spark, restocked):
    run, opening, _ = restocked
    stock = {(r["product_id"], r["warehouse_id"]): r.asDict() for r in opening.collect()}
    moves = [m for m in rows(sf_dir("odd"), "stock_moves") if m["move_type"] == "RESTOCK"]
    expected, closing, _ = serial_model.process(rows(sf_dir("odd"), "order_feed"), stock, restocks=moves)
    found = {r["seq"]: (r["status"], r["remaining_stock"], r["total_amount"]) for r in run.outcomes.collect()}
    assert found == {seq: (r["status"], r["remaining_stock"], r["total_amount"]) for seq, r in expected.items()}
    assert {(r["product_id"], r["warehouse_id"]): r["quantity_available"] for r in run.closing.collect()} == {k: s["quantity_available"] for k, s in closing.items()}


def test_restocks_of_unknown_stock_change_nothing(spark):
    stock = spark.createDataFrame([("a", "w", None), ("b", "w", 3)], "product_id string, warehouse_id string, quantity_available int")
    added = spark.createDataFrame([("a", "w", 5), ("b", "w", -1), ("b", "w", 4), ("c", "w", 9)], "product_id string, warehouse_id string, quantity int")
    assert sorted(inventory.add_restocks(stock, added).collect()) == [("a", "w", None), ("b", "w", 6)]
