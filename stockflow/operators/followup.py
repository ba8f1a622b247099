"""What to do about orders that a fulfilment run refused or skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import status as S

# What a customer may change when an order is sent again.
CONTENT = ["customer_id", "product_id", "warehouse_id", "quantity", "unit_price"]


def changed_resends(outcomes: DataFrame) -> DataFrame:
    """Orders skipped as duplicates whose content differs from the order that shipped.

    An order id is accepted once at most, so each duplicate meets one row.  The
    duplicates are hashed, so the many more orders that shipped need no sort.
    """
    shipped = outcomes.filter(F.col("committed")).select("order_id", F.col("seq").alias("accepted_seq"), *[F.col(c).alias(f"_{c}") for c in CONTENT])
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in CONTENT]))
    return (outcomes.filter(F.col("status") == S.DUPLICATE).hint("shuffle_hash").join(shipped, "order_id")
            .select("seq", "order_id", "accepted_seq", changed.alias("changed")).filter(F.size("changed") > 0))


CHANGED_RESENDS_SQL = """
WITH pairs AS (
  SELECT d.seq, d.order_id, a.seq AS accepted_seq,
         list_filter([CASE WHEN d.customer_id IS DISTINCT FROM a.customer_id THEN 'customer_id' END,
                      CASE WHEN d.product_id IS DISTINCT FROM a.product_id THEN 'product_id' END,
                      CASE WHEN d.warehouse_id IS DISTINCT FROM a.warehouse_id THEN 'warehouse_id' END,
                      CASE WHEN d.quantity IS DISTINCT FROM a.quantity THEN 'quantity' END,
                      CASE WHEN d.unit_price IS DISTINCT FROM a.unit_price THEN 'unit_price' END], lambda x: x IS NOT NULL) AS changed
  FROM outcomes d JOIN outcomes a ON a.order_id = d.order_id AND a.committed
  WHERE d.status = 'DUPLICATE')
SELECT * FROM pairs WHERE len(changed) > 0
"""


def reroute_options(outcomes: DataFrame, closing: DataFrame) -> DataFrame:
    """Orders refused for want of stock, with the other warehouses that could ship them.

    The last refusal of each order that never shipped counts.  Each product has one
    row with its warehouses, most free stock first, so an order meets one row and
    keeps the warehouses that have enough.  Options take no stock.
    """
    refused = F.col("status").isin(S.INSUFFICIENT_STOCK, S.NO_INVENTORY_RECORD)
    # Of orders that shipped the id is enough, so only refusals carry more.
    shipped = outcomes.filter(F.col("committed")).select("order_id")
    orders = (outcomes.filter(refused).join(shipped, "order_id", "left_anti").groupBy("order_id")
              .agg(F.max_by(F.struct("seq", "product_id", "warehouse_id", "quantity"), "seq").alias("last")).select("order_id", "last.*"))
    free = closing.filter(F.col("effective_available") > 0).groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("effective_available")).alias("less"), F.col("warehouse_id").alias("other")))).alias("free"))
    enough = F.filter("free", lambda w: (-w["less"] >= F.col("quantity")) & (w["other"] != F.col("warehouse_id")))
    return orders.join(free, "product_id", "left").select(
        "order_id", "seq", "product_id", "warehouse_id", "quantity",
        F.coalesce(F.transform(enough, lambda w: w["other"]), F.array().cast("array<string>")).alias("options"))


REROUTE_OPTIONS_SQL = """
WITH refused AS (
  SELECT order_id, max(seq) AS seq FROM outcomes WHERE status IN ('INSUFFICIENT_STOCK', 'NO_INVENTORY_RECORD')
  AND order_id NOT IN (SELECT order_id FROM outcomes WHERE committed) GROUP BY order_id)
SELECT o.order_id, o.seq, o.product_id, o.warehouse_id, o.quantity,
       coalesce((SELECT list(c.warehouse_id ORDER BY c.effective_available DESC, c.warehouse_id) FROM closing c
                 WHERE c.product_id = o.product_id AND c.warehouse_id <> o.warehouse_id AND c.effective_available >= o.quantity), []) AS options
FROM outcomes o JOIN refused r ON o.seq = r.seq
"""


def resolve_errors(errors: DataFrame, orders: DataFrame) -> DataFrame:
    """The error log with the errors of fulfilled orders marked resolved; nothing is reopened."""
    fulfilled = orders.filter(F.col("status").isin(S.FULFILLED_STATUSES) & (F.col("order_id") != "")).select("order_id").distinct()
    return (errors.join(fulfilled.withColumn("_fulfilled", F.lit(True)), "order_id", "left")
            .withColumn("resolved", F.coalesce("_fulfilled", "resolved")).select(*errors.columns))


RESOLVE_ERRORS_SQL = """
SELECT e.error_id, e.order_id, e.run_id, e.error_type, e.error_message, e.occurred_at,
       CASE WHEN e.order_id <> '' AND e.order_id IN (SELECT order_id FROM order_master WHERE status IN ('SHIPPED', 'DELIVERED'))
            THEN true ELSE e.resolved END AS resolved
FROM order_errors e
"""
