"""Audit, reconciliation and summaries over fulfilment outcomes.

``outcomes`` is the table written by a fulfilment run: one row per input
order with ``status``, ``result``, ``committed``, ``total_amount`` and the
order columns (see ``operators.allocation.process_orders``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import ntz
from stockflow.functions import status as S
from stockflow.functions.numeric import ratio_pct
from stockflow.operators.cumulative import running_totals
from stockflow.schemas import REVENUE

# Width of the seq ranges used to spread per-result positions over tasks.
SEQ_BUCKET = 1 << 16

ERROR_STATUSES = list(S.ERROR_TYPE_BY_STATUS)


def _ts(value: dt.datetime) -> F.Column:
    return ntz(value)


def _money_sum(cond) -> F.Column:
    """Sum of non-null total_amount where ``cond`` holds; 0.00 when none."""
    return F.coalesce(F.sum(F.when(cond, F.col("total_amount"))), F.lit(0)).cast(REVENUE)


def error_log(outcomes: DataFrame, run_id: str, occurred_at: dt.datetime | F.Column,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """One error log row per refused, skipped or failed order.

    ``error_id`` is the order's seq, a null order id is logged as '' (the
    column is required), and the type follows the status: VALIDATION, STOCK,
    SYSTEM or DUPLICATE.
    """
    when_type = None
    for status, error_type in S.ERROR_TYPE_BY_STATUS.items():
        cond = F.col("status") == status
        when_type = F.when(cond, error_type) if when_type is None else when_type.when(cond, error_type)
    occurred = occurred_at if isinstance(occurred_at, F.Column) else _ts(occurred_at)
    return (outcomes.filter(F.col("status").isin(ERROR_STATUSES))
            .select(F.col("seq").alias("error_id"),
                    F.coalesce(F.col("order_id"), F.lit("")).alias("order_id"),
                    F.lit(run_id).cast("string").alias("run_id"),
                    when_type.alias("error_type"),
                    F.when(F.col("status") == S.DUPLICATE, F.lit(S.MSG_DUPLICATE))
                    .otherwise(F.col("error_message")).alias("error_message"),
                    occurred.alias("occurred_at"),
                    F.lit(False).alias("resolved"),
                    *keep))


def batch_summary(outcomes: DataFrame) -> DataFrame:
    """Per intake batch: total, success, failed, skipped and success rate."""
    result = F.col("result")
    return (outcomes.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(result == S.SUCCESS).cast("long").alias("success"),
        F.count_if(result == S.FAILED).cast("long").alias("failed"),
        F.count_if(result == S.SKIPPED).cast("long").alias("skipped"))
        .withColumn("success_rate_pct", ratio_pct(F.col("success"), F.greatest(F.col("total"), F.lit(1)), 1))
        .orderBy("batch_no"))


def lifetime_counters(summary: DataFrame) -> DataFrame:
    """Processed, failed and skipped totals over each batch and all earlier
    ones.  Runs over one row per batch."""
    upto = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (summary.select(
        "batch_no",
        F.sum("success").over(upto).cast("long").alias("total_processed"),
        F.sum("failed").over(upto).cast("long").alias("total_failed"),
        F.sum("skipped").over(upto).cast("long").alias("total_skipped"))
        .orderBy("batch_no"))


def run_audit(outcomes: DataFrame, run_id: F.Column | str, run_ts: dt.datetime,
              duration_ms: int | None, notes: str | None = None) -> DataFrame:
    """One audit row for the outcomes of one run (or one batch)."""
    rid = run_id if isinstance(run_id, F.Column) else F.lit(run_id)
    result = F.col("result")
    counts = outcomes.agg(
        F.count(F.lit(1)).cast("int").alias("total_input"),
        F.count_if(result == S.SUCCESS).cast("int").alias("total_success"),
        F.count_if(result == S.FAILED).cast("int").alias("total_failed"),
        F.count_if(result == S.SKIPPED).cast("int").alias("total_skipped"))
    return counts.select(
        rid.cast("string").alias("run_id"),
        _ts(run_ts).alias("run_timestamp"),
        "total_input", "total_success", "total_failed", "total_skipped",
        F.lit(duration_ms).cast("int").alias("duration_ms"),
        S.run_status(F.col("total_success"), F.col("total_failed")).alias("status"),
        F.lit(notes).cast("string").alias("notes"))


def reconcile(outcomes: DataFrame) -> DataFrame:
    """Input count, accepted count, failures, and expected against actual
    revenue, in one aggregation pass.

    Expected revenue counts rows whose status is SHIPPED or DELIVERED; actual
    revenue counts every accepted row (a committed ERROR included).  Skips are
    not reported, so the counts need not add up.
    """
    return outcomes.agg(
        F.count(F.lit(1)).alias("expected_count"),
        F.count_if(F.col("committed")).cast("long").alias("processed_count"),
        F.count_if(F.col("result") == S.FAILED).cast("long").alias("failed_count"),
        _money_sum(F.col("status").isin(S.FULFILLED_STATUSES)).alias("expected_revenue"),
        _money_sum(F.col("committed")).alias("actual_revenue"))


def reconcile_match_rate(report: DataFrame) -> DataFrame:
    """Add the match rate and the revenue difference to a reconciliation."""
    return report.select(
        "*",
        ratio_pct(F.col("processed_count"), F.greatest(F.col("expected_count"), F.lit(1))).alias("match_rate_pct"),
        (F.col("actual_revenue") - F.col("expected_revenue")).cast("decimal(25,2)").alias("revenue_difference"))


def reconcile_per_batch(outcomes: DataFrame) -> DataFrame:
    """Reconcile after each batch: the batch's own input and shipped revenue
    against lifetime accepted counts, failures and revenue up to that batch."""
    per_batch = outcomes.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("expected_count"),
        F.count_if(F.col("committed")).cast("long").alias("_processed"),
        F.count_if(F.col("result") == S.FAILED).cast("long").alias("_failed"),
        _money_sum(F.col("status") == S.SHIPPED).alias("expected_revenue"),
        _money_sum(F.col("committed")).alias("_actual"))
    upto = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_batch.select(
        "batch_no", "expected_count",
        F.sum("_processed").over(upto).cast("long").alias("processed_count"),
        F.sum("_failed").over(upto).cast("long").alias("failed_count"),
        "expected_revenue",
        F.sum("_actual").over(upto).cast(REVENUE).alias("actual_revenue"))
        .orderBy("batch_no"))


def batch_route(outcomes: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Each order's place in its result list (SUCCESS, FAILED or SKIPPED) in
    seq order, from 1 with no gaps.

    There are only three lists, so a plain window per result would sort each
    list in a single task; positions are computed per seq range and offset
    by the counts of earlier ranges instead.
    """
    ranked = running_totals(outcomes.select("seq", "result"), F.floor(F.col("seq") / F.lit(seq_bucket)),
                            ["seq"], {"position": F.lit(1).cast("long")}, partition_cols=["result"])
    return ranked.select("seq", "result", "position")


def order_lifecycle(outcomes: DataFrame) -> DataFrame:
    """Each order's status path as ordered rows: accepted orders pass through
    PROCESSING to their final status, others go from PENDING straight to it."""
    path = (F.when(F.col("committed"), F.array(F.lit(S.PENDING), F.lit(S.PROCESSING), F.col("status")))
            .otherwise(F.array(F.lit(S.PENDING), F.col("status"))))
    return (outcomes.select("seq", "committed", F.posexplode(path).alias("_pos", "status"))
            .select("seq", (F.col("_pos") + 1).cast("int").alias("step"), "status",
                    (F.col("committed") & (F.col("_pos") >= 1)).alias("processed")))


def error_isolation(outcomes: DataFrame) -> DataFrame:
    """Orders that hit an unexpected data error; ``committed`` tells whether
    their stock was taken (only the reorder threshold was null)."""
    return (outcomes.filter(F.col("status") == S.ERROR)
            .select("seq", "order_id", "committed", "error_message"))


def ledger_status_counts(ledger: DataFrame) -> DataFrame:
    """Accepted orders of a run per status."""
    return ledger.groupBy("status").agg(F.count(F.lit(1)).alias("order_count")).orderBy("status")


def revenue_by_warehouse(ledger: DataFrame) -> DataFrame:
    """Value of accepted orders per warehouse (non-null totals)."""
    return (ledger.filter(F.col("total_amount").isNotNull()).groupBy("warehouse_id")
            .agg(F.sum("total_amount").cast(REVENUE).alias("revenue")).orderBy("warehouse_id"))


def batch_warehouse_fulfilment(outcomes: DataFrame) -> DataFrame:
    """Per batch and warehouse: orders, shipped, refused, skipped, shipped
    share and shipped revenue."""
    status = F.col("status")
    refused = [S.INVALID, S.NO_INVENTORY_RECORD, S.INSUFFICIENT_STOCK, S.ERROR]
    return (outcomes.groupBy("batch_no", "warehouse_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(status == S.SHIPPED).cast("long").alias("shipped"),
        F.count_if(status.isin(refused)).cast("long").alias("refused"),
        F.count_if(status == S.DUPLICATE).cast("long").alias("skipped"),
        F.sum(F.when(status == S.SHIPPED, F.col("total_amount"))).cast(REVENUE).alias("shipped_revenue"))
        .withColumn("shipped_pct", ratio_pct(F.col("shipped"), F.col("total_orders")))
        .select("batch_no", "warehouse_id", "total_orders", "shipped", "refused", "skipped",
                "shipped_pct", "shipped_revenue")
        .orderBy("batch_no", "warehouse_id"))


def shipped_revenue_by_day(outcomes: DataFrame) -> DataFrame:
    """Shipped orders and revenue per order date (null dates left out)."""
    return (outcomes.filter((F.col("status") == S.SHIPPED) & F.col("order_date").isNotNull())
            .groupBy(F.to_date("order_date").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("shipped_orders"),
                 F.sum("total_amount").cast(REVENUE).alias("shipped_revenue"))
            .orderBy("order_date"))


REFUSAL_STATUSES = [S.INVALID, S.NO_INVENTORY_RECORD, S.INSUFFICIENT_STOCK, S.ERROR]


def refusal_causes_by_day(outcomes: DataFrame) -> DataFrame:
    """Refused orders per warehouse and order day, by cause, with the units
    they asked for.  An ERROR row whose stock was taken is not a refusal."""
    status = F.col("status")
    refused = outcomes.filter(status.isin(REFUSAL_STATUSES) & ~F.col("committed"))
    return (refused.groupBy("warehouse_id", F.to_date("order_date").alias("order_day")).agg(
        F.count(F.lit(1)).alias("refused_orders"),
        F.count_if(status == S.INVALID).cast("long").alias("invalid"),
        F.count_if(status == S.NO_INVENTORY_RECORD).cast("long").alias("no_inventory_record"),
        F.count_if(status == S.INSUFFICIENT_STOCK).cast("long").alias("insufficient_stock"),
        F.count_if(status == S.ERROR).cast("long").alias("error"),
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity").cast("long"))), F.lit(0))
        .alias("units_refused"))
        .orderBy("warehouse_id", "order_day"))


def unmet_demand_by_key(outcomes: DataFrame, closing: DataFrame) -> DataFrame:
    """Per stock key with refusals for lack of stock: refused orders, units
    they asked for, closing effective stock and the shortfall (units asked
    beyond what is left), to size restocks.  Refusals are summed per key
    before the join."""
    short = (outcomes.filter(F.col("status") == S.INSUFFICIENT_STOCK)
             .groupBy("product_id", "warehouse_id").agg(
                 F.count(F.lit(1)).alias("refused_orders"),
                 F.sum(F.col("quantity").cast("long")).alias("units_refused")))
    return (short.join(closing.select("product_id", "warehouse_id", "effective_available"),
                       ["product_id", "warehouse_id"], "inner")
            .select("product_id", "warehouse_id", "refused_orders", "units_refused", "effective_available",
                    (F.col("units_refused") - F.greatest(F.col("effective_available"), F.lit(0)))
                    .cast("long").alias("shortfall"))
            .orderBy(F.desc("shortfall"), "product_id", "warehouse_id"))
