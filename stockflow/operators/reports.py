"""Analytical reports over stored orders, errors and runs.

Each report is one aggregation planned by Catalyst: a partial (map-side)
aggregate, one shuffle on the group key and a final aggregate.  Windows here
run over already-aggregated rows (one per day, error type or top-k product),
so their single partition holds at most a few thousand rows.

The ``*_SQL`` constants state each report in DuckDB SQL over tables
registered under their own names; tests compare the DataFrame results with
them.  Half-up rounding uses the integer form floor((2|n| + d) / 2d).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import status as S
from stockflow.functions.numeric import decimal_mean, mean_half_up, ratio_pct
from stockflow.operators.cumulative import running_totals

TOP_PRODUCTS_LIMIT = 20
TOP_CUSTOMERS_LIMIT = 50


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("long")


def fulfilment_rate(orders: DataFrame) -> DataFrame:
    """Per warehouse: status counts, fulfilled share, failures and revenue.

    Statuses compare exactly.  Failures are INVALID, INSUFFICIENT_STOCK and
    ERROR; revenue covers every row, whatever its status.
    """
    status = F.col("status")
    agg = orders.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        _count_if(status == S.SHIPPED).alias("shipped"),
        _count_if(status == S.DELIVERED).alias("delivered"),
        _count_if(S.status_in(status, S.FULFILLED_STATUSES)).alias("fulfilled"),
        _count_if(S.status_in(status, S.REPORT_FAILED_STATUSES)).alias("failed"),
        F.sum("total_amount").cast("decimal(24,2)").alias("total_revenue"),
    )
    return (agg.withColumn("fulfilment_rate_pct", ratio_pct(F.col("fulfilled"), F.col("total_orders")))
            .select("warehouse_id", "total_orders", "shipped", "delivered", "fulfilled",
                    "fulfilment_rate_pct", "failed", "total_revenue")
            .orderBy(F.desc("fulfilment_rate_pct"), F.asc_nulls_last("warehouse_id")))


FULFILMENT_RATE_SQL = """
SELECT warehouse_id,
       count(*)::BIGINT AS total_orders,
       count(*) FILTER (WHERE status = 'SHIPPED')::BIGINT AS shipped,
       count(*) FILTER (WHERE status = 'DELIVERED')::BIGINT AS delivered,
       count(*) FILTER (WHERE status IN ('SHIPPED', 'DELIVERED'))::BIGINT AS fulfilled,
       ((2 * 10000 * count(*) FILTER (WHERE status IN ('SHIPPED', 'DELIVERED')) + count(*))
         // (2 * count(*)))::DOUBLE / 100 AS fulfilment_rate_pct,
       count(*) FILTER (WHERE status IN ('INVALID', 'INSUFFICIENT_STOCK', 'ERROR'))::BIGINT AS failed,
       sum(total_amount)::DECIMAL(24,2) AS total_revenue
FROM order_master
GROUP BY warehouse_id
ORDER BY fulfilment_rate_pct DESC, warehouse_id
"""


def daily_revenue_trend(orders: DataFrame) -> DataFrame:
    """Per order day: volume, revenue, mean value, fulfilled count and a
    rolling mean of daily revenue over this and the six previous order days
    (rows, not calendar days)."""
    daily = orders.groupBy(F.to_date("order_date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast("decimal(24,2)").alias("daily_revenue"),
        _count_if(S.status_in(F.col("status"), S.FULFILLED_STATUSES)).alias("fulfilled_count"),
    )
    # One row per day: the unpartitioned window sorts a few thousand rows.
    last7 = Window.orderBy("order_date").rowsBetween(-6, Window.currentRow)
    return (daily
            .withColumn("avg_order_value", decimal_mean(F.col("daily_revenue"), F.col("order_count")))
            .withColumn("rolling_7d_revenue",
                        mean_half_up(F.sum("daily_revenue").over(last7), F.count("daily_revenue").over(last7)))
            .select("order_date", "order_count", "daily_revenue", "avg_order_value",
                    "fulfilled_count", "rolling_7d_revenue")
            .orderBy("order_date"))


DAILY_REVENUE_TREND_SQL = """
WITH daily AS (
  SELECT CAST(order_date AS DATE) AS order_date,
         count(*)::BIGINT AS order_count,
         sum(total_amount)::DECIMAL(24,2) AS daily_revenue,
         count(*) FILTER (WHERE status IN ('SHIPPED', 'DELIVERED'))::BIGINT AS fulfilled_count
  FROM order_master GROUP BY 1
), win AS (
  SELECT *,
         sum(daily_revenue) OVER w AS s7,
         count(*) OVER w AS n7
  FROM daily
  WINDOW w AS (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT order_date, order_count, daily_revenue,
       daily_revenue::DOUBLE / order_count AS avg_order_value,
       fulfilled_count,
       (sign(s7) * ((2 * abs(s7 * 100)::HUGEINT + n7) // (2 * n7)))::DOUBLE / 100 AS rolling_7d_revenue
FROM win ORDER BY order_date
"""


def top_products(orders: DataFrame, limit: int = TOP_PRODUCTS_LIMIT) -> DataFrame:
    """The products with the largest fulfilled revenue, ranked with gaps.

    The top-k is taken first (a per-partition top-k and a merge), and the
    rank is computed over those rows only: every product with a larger
    revenue than a kept one is itself kept, so the rank is the global one.
    """
    per_product = (orders.filter(F.col("status").isin(S.FULFILLED_STATUSES))
                   .groupBy("product_id").agg(
                       F.count(F.lit(1)).alias("total_orders"),
                       F.sum("quantity").cast("long").alias("total_units_sold"),
                       F.sum("total_amount").cast("decimal(24,2)").alias("total_revenue"),
                       F.sum("unit_price").alias("_price_sum"),
                   ))
    top = per_product.orderBy(F.desc("total_revenue"), F.asc_nulls_last("product_id")).limit(limit)
    rank_window = Window.orderBy(F.desc("total_revenue"))
    return (top
            .withColumn("avg_unit_price", mean_half_up(F.col("_price_sum"), F.col("total_orders")))
            .withColumn("revenue_rank", F.rank().over(rank_window).cast("long"))
            .select("product_id", "total_orders", "total_units_sold", "total_revenue",
                    "avg_unit_price", "revenue_rank")
            .orderBy(F.desc("total_revenue"), F.asc_nulls_last("product_id")))


TOP_PRODUCTS_SQL = """
WITH p AS (
  SELECT product_id,
         count(*)::BIGINT AS total_orders,
         sum(quantity)::BIGINT AS total_units_sold,
         sum(total_amount)::DECIMAL(24,2) AS total_revenue,
         sum(unit_price) AS price_sum
  FROM order_master WHERE status IN ('SHIPPED', 'DELIVERED')
  GROUP BY product_id
)
SELECT product_id, total_orders, total_units_sold, total_revenue,
       (sign(price_sum) * ((2 * abs(price_sum * 100)::HUGEINT + total_orders) // (2 * total_orders)))::DOUBLE / 100
         AS avg_unit_price,
       (rank() OVER (ORDER BY total_revenue DESC))::BIGINT AS revenue_rank
FROM p ORDER BY total_revenue DESC, product_id LIMIT 20
"""


def error_analysis(errors: DataFrame) -> DataFrame:
    """Unresolved errors per type as stored: count, share and latest time.

    Only ``resolved = false`` rows count; a null ``resolved`` is left out and
    a null ``error_type`` is a group of its own.
    """
    per_type = (errors.filter(F.col("resolved") == F.lit(False))
                .groupBy("error_type").agg(
                    F.count(F.lit(1)).alias("error_count"),
                    F.max("occurred_at").alias("latest_occurrence")))
    # One row per error type: the grand-total window is tiny.
    everything = Window.partitionBy()
    return (per_type
            .withColumn("error_pct", ratio_pct(F.col("error_count"), F.sum("error_count").over(everything)))
            .select("error_type", "error_count", "error_pct", "latest_occurrence")
            .orderBy(F.desc("error_count"), F.asc_nulls_last("error_type")))


ERROR_ANALYSIS_SQL = """
WITH t AS (
  SELECT error_type, count(*)::BIGINT AS error_count, max(occurred_at) AS latest_occurrence
  FROM order_errors WHERE resolved = FALSE GROUP BY error_type
)
SELECT error_type, error_count,
       ((2 * 10000 * error_count + sum(error_count) OVER ()) // (2 * sum(error_count) OVER ()))::DOUBLE / 100
         AS error_pct,
       latest_occurrence
FROM t ORDER BY error_count DESC, error_type
"""


def _customer_values(orders: DataFrame) -> DataFrame:
    return (orders.filter(F.col("status").isin(S.FULFILLED_STATUSES))
            .groupBy("customer_id").agg(
                F.count(F.lit(1)).alias("order_count"),
                F.sum("total_amount").cast("decimal(24,2)").alias("lifetime_value"),
                F.min("order_date").alias("first_order"),
                F.max("order_date").alias("last_order")))


def customer_segments(orders: DataFrame, limit: int = TOP_CUSTOMERS_LIMIT) -> DataFrame:
    """The customers with the largest fulfilled order value, with tier."""
    top = _customer_values(orders).orderBy(F.desc("lifetime_value"), F.asc_nulls_last("customer_id")).limit(limit)
    return (top
            .withColumn("avg_order_value", decimal_mean(F.col("lifetime_value"), F.col("order_count")))
            .withColumn("customer_tier", S.customer_tier(F.col("order_count"), F.col("lifetime_value")))
            .select("customer_id", "order_count", "lifetime_value", "avg_order_value",
                    "first_order", "last_order", "customer_tier")
            .orderBy(F.desc("lifetime_value"), F.asc_nulls_last("customer_id")))


_TIER_CASE = """CASE WHEN order_count >= 10 AND lifetime_value >= 100000 THEN 'PLATINUM'
            WHEN order_count >= 5 AND lifetime_value >= 50000 THEN 'GOLD'
            WHEN order_count >= 2 THEN 'SILVER' ELSE 'BRONZE' END"""

_CUSTOMER_VALUES_SQL = """
  SELECT customer_id, count(*)::BIGINT AS order_count,
         sum(total_amount)::DECIMAL(24,2) AS lifetime_value,
         min(order_date) AS first_order, max(order_date) AS last_order
  FROM order_master WHERE status IN ('SHIPPED', 'DELIVERED') GROUP BY customer_id
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH c AS ({_CUSTOMER_VALUES_SQL})
SELECT customer_id, order_count, lifetime_value,
       lifetime_value::DOUBLE / order_count AS avg_order_value,
       first_order, last_order, {_TIER_CASE} AS customer_tier
FROM c ORDER BY lifetime_value DESC, customer_id LIMIT 50
"""


def customer_tier(orders: DataFrame) -> DataFrame:
    """Every customer with fulfilled orders and their value tier."""
    return (_customer_values(orders)
            .withColumn("customer_tier", S.customer_tier(F.col("order_count"), F.col("lifetime_value")))
            .select("customer_id", "order_count", "lifetime_value", "customer_tier"))


CUSTOMER_TIER_SQL = f"""
WITH c AS ({_CUSTOMER_VALUES_SQL})
SELECT customer_id, order_count, lifetime_value, {_TIER_CASE} AS customer_tier FROM c
"""


def customer_tier_counts(orders: DataFrame) -> DataFrame:
    """Number of customers and their total value per tier."""
    return (customer_tier(orders).groupBy("customer_tier").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("lifetime_value").cast("decimal(28,2)").alias("tier_value"))
        .orderBy("customer_tier"))


CUSTOMER_TIER_COUNTS_SQL = f"""
WITH t AS ({CUSTOMER_TIER_SQL})
SELECT customer_tier, count(*)::BIGINT AS n_customers, sum(lifetime_value)::DECIMAL(28,2) AS tier_value
FROM t GROUP BY customer_tier ORDER BY customer_tier
"""


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Rows per status exactly as stored."""
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.desc("order_count"), F.asc_nulls_last("status")))


ORDER_STATUS_COUNTS_SQL = """
SELECT status, count(*)::BIGINT AS order_count FROM order_master GROUP BY status ORDER BY order_count DESC, status
"""


def approx_distinct_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per warehouse and month (HyperLogLog++).

    Sketches merge map-side, so a hot customer or warehouse costs no more than
    any other; the standard error is ``rsd``.
    """
    return (orders.groupBy("warehouse_id", F.trunc("order_date", "month").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"))
            .orderBy("warehouse_id", "month"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, p90 and p99 order value per warehouse.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most n / accuracy, and returns stored values.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy("warehouse_id").agg(q.alias("_q"))
            .select("warehouse_id",
                    F.col("_q")[0].cast("decimal(14,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(14,2)").alias("p90"),
                    F.col("_q")[2].cast("decimal(14,2)").alias("p99"))
            .orderBy("warehouse_id"))


def order_is_terminal(orders: DataFrame) -> DataFrame:
    """Flag stored orders whose status is exactly DELIVERED or CANCELLED."""
    return orders.select("order_id", "status",
                         S.status_in(F.col("status"), S.TERMINAL_STATUSES).alias("is_terminal"))


ORDER_IS_TERMINAL_SQL = """
SELECT order_id, status, coalesce(status IN ('DELIVERED', 'CANCELLED'), FALSE) AS is_terminal FROM order_master
"""


def run_audit_totals(runs: DataFrame) -> DataFrame:
    """Running totals of the stored run audit in (run_timestamp, run_id) order.

    Nulls count as zero and counts are taken as stored.  The running sum is
    computed per hour and offset by the totals of earlier hours, so no task
    has to hold the whole audit.
    """
    cols = [("total_input", "cum_input"), ("total_success", "cum_success"),
            ("total_failed", "cum_failed"), ("total_skipped", "cum_skipped")]
    sums = {target: F.coalesce(F.col(source).cast("long"), F.lit(0)) for source, target in cols}
    out = running_totals(runs.select("run_id", "run_timestamp", *[c for c, _ in cols]),
                         F.date_trunc("hour", "run_timestamp"), ["run_timestamp", "run_id"], sums)
    return out.select("run_id", "run_timestamp", *[t for _, t in cols]).orderBy("run_timestamp", "run_id")


RUN_AUDIT_TOTALS_SQL = """
SELECT run_id, run_timestamp,
       sum(coalesce(total_input, 0)) OVER w::BIGINT AS cum_input,
       sum(coalesce(total_success, 0)) OVER w::BIGINT AS cum_success,
       sum(coalesce(total_failed, 0)) OVER w::BIGINT AS cum_failed,
       sum(coalesce(total_skipped, 0)) OVER w::BIGINT AS cum_skipped
FROM etl_runs
WINDOW w AS (ORDER BY run_timestamp, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY run_timestamp, run_id
"""


def customer_tier_by_month(orders: DataFrame) -> DataFrame:
    """Each customer's value tier as of the end of every month in which they
    had fulfilled orders, from running totals of count and value.

    Orders are first summed per (customer, month), so the running window per
    customer holds one row per active month, even for a very busy customer.
    """
    monthly = (orders.filter(F.col("status").isin(S.FULFILLED_STATUSES))
               .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_v")))
    upto = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    running = (monthly.withColumn("order_count", F.sum("_n").over(upto).cast("long"))
               .withColumn("lifetime_value", F.sum("_v").over(upto).cast("decimal(24,2)")))
    return running.select("customer_id", "month", "order_count", "lifetime_value",
                          S.customer_tier(F.col("order_count"), F.col("lifetime_value")).alias("customer_tier"))


def tier_migration_by_month(orders: DataFrame) -> DataFrame:
    """Customers moving between value tiers, per month: for each month and
    (previous tier, new tier) pair, how many customers changed.  A customer's
    first month counts as a move from no tier (null)."""
    tiers = customer_tier_by_month(orders)
    before = Window.partitionBy("customer_id").orderBy("month")
    moves = (tiers.withColumn("from_tier", F.lag("customer_tier").over(before))
             .filter(F.col("from_tier").isNull() | (F.col("from_tier") != F.col("customer_tier"))))
    return (moves.groupBy("month", "from_tier", F.col("customer_tier").alias("to_tier"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("month", F.asc_nulls_first("from_tier"), "to_tier"))
