"""From raw orders to fresh reports, in steps that can be resumed.

Each step writes one table of the run's folder and reads only tables that earlier
steps wrote.  A table counts as done once Spark has marked its write as complete,
so a run that is started again in the same folder goes on where it stopped, with
the same rows.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import allocation, audit, inventory, orders, publish, reports
from stockflow.plans.history import with_new_ids


class Steps:
    """Tables of one run, each built once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def done(self, name: str) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}/_SUCCESS")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if not self.done(name):
            build().write.mode("overwrite").parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")


def run_and_refresh(spark: SparkSession, folder: str, *, feed: DataFrame, stock: DataFrame, stored: DataFrame,
                    errors: DataFrame, run_id: str, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """Fulfil ``feed``, bring orders, stock, error log and run audit up to date, and write all reports from them.

    Returns the tables by name: ``orders``, ``stock``, ``errors`` and the reports.
    """
    steps = Steps(spark, folder)
    # Stock and accepted ids as they were at the start, also for a run that goes on later.
    opening = steps.table("opening_stock", lambda: stock)
    ledger = steps.table("opening_ledger", lambda: orders.accepted_ids(stored))
    started, took_ms = time.monotonic(), None
    if not steps.done("outcomes"):
        allocation.process_orders(feed, opening, ledger, work_dir=f"{steps.folder}/_work", output=f"{steps.folder}/outcomes")
        took_ms = int((time.monotonic() - started) * 1000)
    outcomes = spark.read.parquet(f"{steps.folder}/outcomes")
    published, quarantined = publish.publish_orders(outcomes, run_ts)
    steps.table("quarantine", lambda: quarantined)
    merged = steps.table("orders", lambda: publish.merge_into_orders(stored, published, run_ts))
    closing = steps.table("stock", lambda: allocation.closing_inventory(opening, outcomes, run_ts))
    logged = audit.error_log(outcomes, run_id, run_ts)
    log = steps.table("errors", lambda: errors.unionByName(with_new_ids(logged, errors)))
    steps.table("run_audit", lambda: audit.run_audit(outcomes, run_id, run_ts, took_ms))
    steps.table("reconciliation", lambda: audit.reconcile_match_rate(audit.reconcile(outcomes)))
    built = {
        "fulfilment_rate": lambda: reports.fulfilment_rate(merged),
        "daily_revenue_trend": lambda: reports.daily_revenue_trend(merged),
        "top_products": lambda: reports.top_products(merged),
        "customer_segments": lambda: reports.customer_segments(merged),
        "inventory_health": lambda: inventory.inventory_health(closing, merged),
        "error_analysis": lambda: reports.error_analysis(log),
    }
    return {"orders": merged, "stock": closing, "errors": log, **{name: steps.table(name, build) for name, build in built.items()}}


def warehouse_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """The fulfilment report with each warehouse's number of stock records to reorder."""
    low = tables["inventory_health"].filter(F.col("stock_health").isin("OUT_OF_STOCK", "REORDER_NOW")).groupBy("warehouse_id").agg(F.count("*").alias("_n"))
    return (tables["fulfilment_rate"].join(low, "warehouse_id", "left")
            .withColumn("records_to_reorder", F.coalesce("_n", F.lit(0)).cast("long")).drop("_n"))
