"""Publishing fulfilment outcomes into the stored orders table.

The orders table demands non-null ids, quantity and price, positive amounts,
bounded string lengths and a unique order_id.  Outcomes keep every input
row, so publishing first quarantines rows that break a column rule and then
picks at most one row per order id: the accepted row when the id has one,
otherwise the id's only row; an id with several candidate rows and none
accepted is left out, since no single row speaks for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import ntz
from stockflow.functions import status as S
from stockflow.operators.orders import split_by_row_rules

ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "warehouse_id", "quantity", "unit_price",
                 "total_amount", "status", "order_date"]


def publish_orders(outcomes: DataFrame, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(published, quarantined).

    ``published`` has one row per published order id with the orders table
    columns (order_date defaults to ``run_ts``); ``quarantined`` holds the
    rows that break a column rule with the names of the rules.  The pick per
    id is a partial aggregate (count and max_by), so an id repeated many
    times is reduced before the shuffle.
    """
    clean, quarantined = split_by_row_rules(outcomes)
    row = F.struct(*[F.col(c) for c in ORDER_COLUMNS if c != "order_id"], F.col("committed"))
    per_id = (clean.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(row, F.col("committed").cast("int")).alias("_row")))
    picked = per_id.filter(F.col("_row.committed") | (F.col("_n") == 1))
    published = picked.select(
        "order_id",
        *[F.col(f"_row.{c}").alias(c) for c in ORDER_COLUMNS if c not in ("order_id", "order_date")],
        F.coalesce(F.col("_row.order_date"), ntz(run_ts)).alias("order_date"))
    return published.select(*ORDER_COLUMNS), quarantined


def merge_into_orders(stored: DataFrame, published: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The stored orders table after upserting ``published`` by order_id.

    A published row replaces the stored row with its id and gets ``updated_at =
    run_ts``, but the order keeps the time it was created; new ids are inserted.
    Untouched rows stay as stored, in every column.  Rows published with status
    DUPLICATE are never merged.
    """
    incoming = (published.filter(F.col("status") != S.DUPLICATE)
                .select(*ORDER_COLUMNS, ntz(run_ts).alias("updated_at"),
                        F.when(F.col("status") == S.SHIPPED, ntz(run_ts)).alias("processed_at")))
    kept = stored.join(incoming.select("order_id"), "order_id", "left_anti").select(*stored.columns)
    if "created_at" in stored.columns:
        created = stored.select("order_id", "created_at")
        incoming = incoming.join(created, "order_id", "left").withColumn("created_at", F.coalesce("created_at", "updated_at"))
    incoming = incoming.select(*[c for c in incoming.columns if c in stored.columns])
    return kept.unionByName(incoming, allowMissingColumns=True)
