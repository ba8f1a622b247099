"""Order operators: ingest, totals, validation, table rules and key checks.

All are row-local column expressions (no shuffle) except the key checks,
which aggregate on the key with a map-side partial count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import ntz
from stockflow.functions import status as S
from stockflow.functions.numeric import ratio_pct
from stockflow.functions.validation import (
    RULE_NAMES,
    is_valid_all_rules,
    is_valid_five_rules,
    row_violations,
    rule_flags,
    sql_blank,
    sql_messages,
    sql_valid,
    validation_messages,
)
from stockflow.operators.inventory import inventory_id
from stockflow.schemas import AMOUNT, STOCK_KEY


def order_total(quantity: Column, unit_price: Column) -> Column:
    """quantity * unit_price in two decimals; null if either is null.

    The product of an int and a decimal(12,2) is cast to the stored
    decimal(14,2); under ANSI mode an amount that does not fit raises.
    """
    return (quantity * unit_price).cast(AMOUNT)


def with_order_total(feed: DataFrame) -> DataFrame:
    return feed.withColumn("total_amount", order_total(F.col("quantity"), F.col("unit_price")))


def load_order_feed(feed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Raw orders as typed orders: status PENDING, order date defaulted to the
    run time, computed total.  Nothing is dropped or corrected."""
    return feed.select(
        "seq", "order_id", "customer_id", "product_id", "warehouse_id", "quantity", "unit_price",
        order_total(F.col("quantity"), F.col("unit_price")).alias("total_amount"),
        F.lit(S.PENDING).alias("status"),
        F.coalesce(F.col("order_date"), ntz(run_ts)).alias("order_date"),
        F.lit(None).cast("timestamp_ntz").alias("processed_at"),
        F.lit(None).cast("string").alias("error_message"),
    )


def order_validate(feed: DataFrame) -> DataFrame:
    """Every broken validation rule's message per order, in rule order."""
    return feed.select("seq", validation_messages().alias("messages"))


def order_reject(feed: DataFrame) -> DataFrame:
    """Orders that break validation rules, marked INVALID with their reasons
    joined by '; '.  Valid orders are absent."""
    return (feed.select("seq", "order_id", validation_messages().alias("_m"))
            .filter(F.size("_m") > 0)
            .select("seq", "order_id", F.lit(S.INVALID).alias("status"),
                    F.array_join("_m", "; ").alias("error_message")))


def order_is_valid(feed: DataFrame) -> DataFrame:
    """The five-rule validity flag that ignores the warehouse."""
    return feed.select("seq", is_valid_five_rules().alias("is_valid"))


def row_constraints(feed: DataFrame) -> DataFrame:
    """Rows that break the stored orders table's column rules, with the
    names of the broken rules in fixed order."""
    return (feed.select("seq", row_violations().alias("violations"))
            .filter(F.size("violations") > 0))


def split_by_row_rules(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) rows; quarantined rows carry ``violations``."""
    tagged = df.withColumn("violations", row_violations())
    clean = tagged.filter(F.size("violations") == 0).drop("violations")
    quarantined = tagged.filter(F.size("violations") > 0)
    return clean, quarantined


def key_constraints(feed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Key values that break the uniqueness the tables demand.

    ``order_id``: a non-null id carried by two or more feed rows.
    ``inventory_id``: a joined product_warehouse id shared by distinct stock
    keys, as when ('A_B', 'C') meets ('A', 'B_C').
    """
    orders = (feed.filter(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= 2)
              .select(F.lit("order_id").alias("key_kind"), F.col("order_id").alias("key_value"), "n_rows"))
    stock = (inventory.select(*STOCK_KEY).distinct()
             .groupBy(inventory_id(F.col("product_id"), F.col("warehouse_id")).alias("key_value"))
             .agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= 2)
             .select(F.lit("inventory_id").alias("key_kind"), "key_value", "n_rows"))
    return orders.unionByName(stock)


def feed_quality_summary(feed: DataFrame) -> DataFrame:
    """Rows per broken validation rule, all six rules always present.

    One pass with six conditional counts, then the six results are unpivoted;
    no per-rule scan and no join.
    """
    counts = feed.agg(F.count(F.lit(1)).alias("_n"),
                      *[F.count_if(broken).alias(name) for name, broken in rule_flags()])
    stacked = counts.select("_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(name).alias("rule"), F.col(name).cast("long").alias("n_rows"))
        for i, name in enumerate(RULE_NAMES)])).alias("r")).select("_n", "r.*")
    return (stacked.select("rule", "n_rows",
                           ratio_pct(F.col("n_rows"), F.greatest(F.col("_n"), F.lit(1))).alias("pct_rows"), "_pos")
            .orderBy("_pos").drop("_pos"))


def order_duplicates(feed: DataFrame, ledger_ids: DataFrame) -> DataFrame:
    """Valid orders whose id is already in the ledger of accepted ids."""
    return (feed.filter(is_valid_all_rules()).select("seq", "order_id")
            .join(ledger_ids.select("order_id").distinct(), "order_id", "left_semi")
            .select("seq", "order_id"))


def accepted_ids(stored_orders: DataFrame) -> DataFrame:
    """Ledger ids from stored orders: statuses PROCESSING, SHIPPED, DELIVERED."""
    return (stored_orders.filter(F.col("status").isin(S.ACCEPTED_STATUSES))
            .select("order_id").distinct())


ORDER_VALIDATE_SQL = f"SELECT seq, {sql_messages()} AS messages FROM order_feed"

ORDER_REJECT_SQL = f"""
SELECT seq, order_id, 'INVALID' AS status, array_to_string(messages, '; ') AS error_message
FROM (SELECT seq, order_id, {sql_messages()} AS messages FROM order_feed) WHERE len(messages) > 0
"""

ORDER_IS_VALID_SQL = f"""
SELECT seq, NOT ({sql_blank('order_id')} OR {sql_blank('customer_id')} OR {sql_blank('product_id')}
                 OR quantity IS NULL OR quantity <= 0 OR unit_price IS NULL OR unit_price <= 0) AS is_valid
FROM order_feed
"""

ORDER_TOTAL_SQL = "SELECT seq, CAST(quantity * unit_price AS DECIMAL(14,2)) AS total_amount FROM order_feed"

LOAD_ORDER_FEED_SQL = """
SELECT seq, order_id, customer_id, product_id, warehouse_id, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(14,2)) AS total_amount, 'PENDING' AS status,
       coalesce(order_date, TIMESTAMP '2026-07-01 00:00:00') AS order_date,
       CAST(NULL AS TIMESTAMP) AS processed_at, CAST(NULL AS VARCHAR) AS error_message
FROM order_feed
"""

ROW_CONSTRAINTS_SQL = """
SELECT seq, v AS violations FROM (
  SELECT seq, list_filter([
    CASE WHEN order_id IS NULL THEN 'order_id_null' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id_null' END,
    CASE WHEN product_id IS NULL THEN 'product_id_null' END,
    CASE WHEN warehouse_id IS NULL THEN 'warehouse_id_null' END,
    CASE WHEN quantity IS NULL THEN 'quantity_null' END,
    CASE WHEN unit_price IS NULL THEN 'unit_price_null' END,
    CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END,
    CASE WHEN unit_price <= 0 THEN 'unit_price_not_positive' END,
    CASE WHEN length(order_id) > 50 THEN 'order_id_too_long' END,
    CASE WHEN length(customer_id) > 50 THEN 'customer_id_too_long' END,
    CASE WHEN length(product_id) > 50 THEN 'product_id_too_long' END,
    CASE WHEN length(warehouse_id) > 20 THEN 'warehouse_id_too_long' END], lambda x: x IS NOT NULL) AS v
  FROM order_feed) WHERE len(v) > 0
"""

FEED_QUALITY_SUMMARY_SQL = f"""
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE {sql_blank('order_id')}) AS r1,
         count(*) FILTER (WHERE {sql_blank('customer_id')}) AS r2,
         count(*) FILTER (WHERE {sql_blank('product_id')}) AS r3,
         count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) AS r4,
         count(*) FILTER (WHERE unit_price IS NULL OR unit_price <= 0) AS r5,
         count(*) FILTER (WHERE {sql_blank('warehouse_id')}) AS r6
  FROM order_feed
), u AS (
  SELECT 'missing_order_id' AS rule, r1 AS k, n FROM c UNION ALL
  SELECT 'missing_customer_id', r2, n FROM c UNION ALL
  SELECT 'missing_product_id', r3, n FROM c UNION ALL
  SELECT 'bad_quantity', r4, n FROM c UNION ALL
  SELECT 'bad_unit_price', r5, n FROM c UNION ALL
  SELECT 'missing_warehouse_id', r6, n FROM c
)
SELECT rule, k::BIGINT AS n_rows, ((2 * 10000 * k + greatest(n, 1)) // (2 * greatest(n, 1)))::DOUBLE / 100 AS pct_rows
FROM u
"""

ORDER_DUPLICATES_SQL = f"""
SELECT seq, order_id FROM order_feed
WHERE {sql_valid()}
  AND order_id IN (SELECT order_id FROM order_master WHERE status IN ('PROCESSING', 'SHIPPED', 'DELIVERED'))
"""
