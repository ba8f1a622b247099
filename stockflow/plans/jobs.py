"""Jobs over a folder of stored tables.

Every function here takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` with their declared schemas, and returns a DataFrame with
the job's documented columns.  Jobs that write tables (fulfilment runs,
layouts, state) put them in a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import audit, followup, inventory, moves, orders, publish, reports, turnover
from stockflow.plans import history, refresh
from stockflow.plans.fulfilment import RunTables, run_batch
from stockflow.plans.incremental import run_incremental
from stockflow.session import new_work_dir
from stockflow.sources import layout, store, tables
from stockflow.streaming import moves_stream, order_stream

# The run clock of the jobs: the close of the order period the tables cover.
RUN_TS = dt.datetime(2026, 7, 1)
# Run id stamped on the error log of a whole-feed run.
FEED_RUN_ID = "RUN-FEED-0001"

OUTCOME_COLUMNS = ["seq", "order_id", "status", "result", "remaining_stock", "total_amount"]


def _written(spark: SparkSession, df: DataFrame, name: str, order: list | None = None) -> DataFrame:
    """Write a job's result as a table in a fresh folder and return it read
    back (in ``order`` when the report has one)."""
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    return out.orderBy(*order) if order else out


# --------------------------------------------------------------------------
# Reports over stored orders, errors and runs
# --------------------------------------------------------------------------

def fulfilment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per warehouse: orders by outcome, fulfilled share, failures and revenue of stored orders."""
    return _written(spark, reports.fulfilment_rate(tables.order_master(spark, base_dir)), "fulfilment-rate",
                    [F.desc("fulfilment_rate_pct"), F.asc_nulls_last("warehouse_id")])


def daily_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily order volume and revenue of stored orders with a 7-order-day rolling mean."""
    return _written(spark, reports.daily_revenue_trend(tables.order_master(spark, base_dir)), "daily-trend",
                    ["order_date"])


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty products with the most fulfilled revenue, ranked with gaps."""
    return _written(spark, reports.top_products(tables.order_master(spark, base_dir)), "top-products",
                    [F.desc("total_revenue"), F.asc_nulls_last("product_id")])


def error_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unresolved logged errors per type: count, share and latest occurrence."""
    return _written(spark, reports.error_analysis(tables.order_errors(spark, base_dir)), "error-analysis",
                    [F.desc("error_count"), F.asc_nulls_last("error_type")])


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty customers with the highest fulfilled value, with dates and tier."""
    return _written(spark, reports.customer_segments(tables.order_master(spark, base_dir)), "customer-segments",
                    [F.desc("lifetime_value"), F.asc_nulls_last("customer_id")])


def customer_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer with fulfilled orders and their value tier."""
    return reports.customer_tier(tables.order_master(spark, base_dir))


def customer_tier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and their total value per value tier."""
    return reports.customer_tier_counts(tables.order_master(spark, base_dir))


def order_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored orders per status exactly as stored."""
    return reports.order_status_counts(tables.order_master(spark, base_dir))


def order_is_terminal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored orders flagged when their status is DELIVERED or CANCELLED."""
    return reports.order_is_terminal(tables.order_master(spark, base_dir))


def approx_distinct_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per warehouse and month."""
    return reports.approx_distinct_customers(tables.order_master(spark, base_dir))


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 order value per warehouse."""
    return reports.approx_order_value_quantiles(tables.order_master(spark, base_dir))


def run_audit_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals of the stored run audit in run order."""
    return reports.run_audit_totals(tables.etl_runs(spark, base_dir))


# --------------------------------------------------------------------------
# Raw order checks
# --------------------------------------------------------------------------

def load_order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the raw feed and write the ingested orders table."""
    return _written(spark, orders.load_order_feed(tables.order_feed(spark, base_dir), RUN_TS), "ingested-orders")


def order_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every broken validation rule of each raw order, in rule order."""
    return orders.order_validate(tables.order_feed(spark, base_dir))


def order_reject(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine the rejected orders with their messages."""
    return _written(spark, orders.order_reject(tables.order_feed(spark, base_dir)), "rejected-orders")


def order_is_valid(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five-rule validity flag of each raw order (warehouse not tested)."""
    return orders.order_is_valid(tables.order_feed(spark, base_dir))


def order_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw order's total amount."""
    feed = tables.order_feed(spark, base_dir)
    return feed.select("seq", orders.order_total(F.col("quantity"), F.col("unit_price")).alias("total_amount"))


def row_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the raw feed into clean rows and quarantined rows with the rules
    they break; returns the violations of the quarantined rows."""
    folder = new_work_dir(spark, "row-rules")
    clean, quarantined = orders.split_by_row_rules(tables.order_feed(spark, base_dir))
    clean.write.mode("overwrite").parquet(f"{folder}/clean")
    quarantined.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine").select("seq", "violations")


def feed_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw orders per broken validation rule, as a data quality report."""
    return orders.feed_quality_summary(tables.order_feed(spark, base_dir))


def current_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current stock: the latest load of each exact stock key."""
    return inventory.refresh_inventory(tables.stock_loads(spark, base_dir))


def key_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids repeated in the feed and joined stock ids shared by two keys."""
    return orders.key_constraints(tables.order_feed(spark, base_dir), current_inventory(spark, base_dir))


def order_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid raw orders whose id the stored orders have already accepted."""
    ledger = orders.accepted_ids(tables.order_master(spark, base_dir))
    return orders.order_duplicates(tables.order_feed(spark, base_dir), ledger)


# --------------------------------------------------------------------------
# Inventory
# --------------------------------------------------------------------------

def refresh_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the stock loads into an inventory table (new here, so every
    loaded key is inserted) and return the table."""
    return inventory.upsert_inventory_table(spark, tables.stock_loads(spark, base_dir),
                                            new_work_dir(spark, "inventory"))


def inventory_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid raw orders whose exact stock key has no current record."""
    return inventory.inventory_lookup(tables.order_feed(spark, base_dir), current_inventory(spark, base_dir))


def stock_sufficient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid raw orders judged against opening stock, without taking any."""
    return inventory.stock_sufficient(tables.order_feed(spark, base_dir), current_inventory(spark, base_dir))


def reorder_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock records at or below their reorder threshold."""
    return inventory.reorder_candidates(current_inventory(spark, base_dir))


def pending_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending stored orders per stock record, zero when none."""
    return inventory.pending_demand(tables.order_master(spark, base_dir), current_inventory(spark, base_dir))


def inventory_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stock record's health class with its pending orders; written as a report."""
    report = inventory.inventory_health(current_inventory(spark, base_dir), tables.order_master(spark, base_dir))
    return _written(spark, report, "inventory-health",
                    [F.asc_nulls_last("effective_available"), "product_id", "warehouse_id"])


def stock_restock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening stock plus restocked units per key."""
    return inventory.stock_restock(current_inventory(spark, base_dir), tables.stock_moves(spark, base_dir))


def stock_fulfil(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock after fulfilment moves applied without checks."""
    return inventory.stock_fulfil(current_inventory(spark, base_dir), tables.stock_moves(spark, base_dir))


# --------------------------------------------------------------------------
# Fulfilment runs
# --------------------------------------------------------------------------

def feed_run(spark: SparkSession, base_dir: str,
             derived: tuple[str, ...] = ("ledger", "closing", "alerts", "errors", "audit")) -> RunTables:
    """Fulfil the whole feed as one batch against current stock and write the
    run's outcomes and the ``derived`` tables (all of them by default)."""
    return run_batch(spark, tables.order_feed(spark, base_dir), current_inventory(spark, base_dir),
                     new_work_dir(spark, "feed-run"), run_id=FEED_RUN_ID, run_ts=RUN_TS, derived=derived)


def fulfil_order_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final status of every raw order when the whole feed is fulfilled as one batch."""
    return feed_run(spark, base_dir).outcomes.select(*OUTCOME_COLUMNS)


def fulfil_against_order_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole-feed run when the stored orders' accepted ids may not ship again."""
    ledger = orders.accepted_ids(tables.order_master(spark, base_dir))
    run = run_batch(spark, tables.order_feed(spark, base_dir), current_inventory(spark, base_dir),
                    new_work_dir(spark, "master-run"), ledger_ids=ledger, run_id=FEED_RUN_ID, run_ts=RUN_TS)
    return run.outcomes.select(*OUTCOME_COLUMNS)


def fulfil_resubmitted_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed's second submission after a first run, from that run's stock and ids."""
    first = feed_run(spark, base_dir, ("ledger", "closing"))
    second = run_batch(spark, tables.order_feed(spark, base_dir), first.closing.drop("units_shipped"),
                       new_work_dir(spark, "resubmit-run"), ledger_ids=first.ledger.select("order_id"),
                       run_id=FEED_RUN_ID, run_ts=RUN_TS)
    return second.outcomes.select(*OUTCOME_COLUMNS)


def write_error_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error log rows of the whole-feed run."""
    return feed_run(spark, base_dir, ("errors",)).errors


def reconcile_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input, accepted and failed counts and expected against actual revenue of a run."""
    return audit.reconcile(feed_run(spark, base_dir, ()).outcomes)


def reconcile_match_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The run reconciliation with match rate and revenue difference."""
    return audit.reconcile_match_rate(reconcile_run(spark, base_dir))


def closing_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock per key after the whole-feed run."""
    return (feed_run(spark, base_dir, ("closing",)).closing
            .select("product_id", "warehouse_id", "quantity_available", "quantity_reserved",
                    "effective_available", "units_shipped"))


def reorder_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reorder alerts raised by the whole-feed run's shipments."""
    return feed_run(spark, base_dir, ("alerts",)).alerts


def stock_health_after_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock records per warehouse and health class after the run."""
    return inventory.health_by_warehouse(feed_run(spark, base_dir, ("closing",)).closing)


def batch_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the successful, failed and skipped lists (one folder per result,
    rows with their place in the list) and return all three."""
    run = feed_run(spark, base_dir, ())
    routed = audit.batch_route(run.outcomes)
    routed.write.mode("overwrite").partitionBy("result").parquet(f"{run.folder}/lists")
    return spark.read.parquet(f"{run.folder}/lists").select("seq", "result", "position")


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's status path during the run as ordered rows."""
    return audit.order_lifecycle(feed_run(spark, base_dir, ()).outcomes)


def error_isolation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of the run that hit a data error, and whether their stock was taken."""
    return audit.error_isolation(feed_run(spark, base_dir, ()).outcomes)


def ledger_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted orders of the run per status."""
    return audit.ledger_status_counts(feed_run(spark, base_dir, ("ledger",)).ledger)


def revenue_by_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value of the run's accepted orders per warehouse."""
    return audit.revenue_by_warehouse(feed_run(spark, base_dir, ("ledger",)).ledger)


def batch_fulfilment_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fulfilment-rate report over the run's outcomes."""
    return reports.fulfilment_rate(feed_run(spark, base_dir, ()).outcomes)


def run_error_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The error analysis over the run's error log."""
    return reports.error_analysis(feed_run(spark, base_dir, ("errors",)).errors)


# --------------------------------------------------------------------------
# Batch-by-batch runs
# --------------------------------------------------------------------------

def incremental_outcomes(spark: SparkSession, base_dir: str) -> tuple[DataFrame, "FulfilmentState"]:
    """Fulfil the feed one intake batch at a time; all batches' outcomes."""
    state = run_incremental(spark, tables.order_feed(spark, base_dir), current_inventory(spark, base_dir),
                            new_work_dir(spark, "incremental"), run_ts=RUN_TS)
    return state.table("outcomes"), state


def fulfil_batches_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final status of every raw order when intake batches run one after another."""
    outcomes, _ = incremental_outcomes(spark, base_dir)
    return outcomes.select("seq", "batch_no", "order_id", "status", "result", "remaining_stock", "total_amount")


def write_run_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run audit row per intake batch."""
    _, state = incremental_outcomes(spark, base_dir)
    return state.table("audit").select("run_id", "run_timestamp", "total_input", "total_success", "total_failed",
                                       "total_skipped", "duration_ms", "status", "notes")


def batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per intake batch: totals by result and success rate."""
    outcomes, _ = incremental_outcomes(spark, base_dir)
    return audit.batch_summary(outcomes)


def lifetime_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processed, failed and skipped totals up to each batch."""
    outcomes, _ = incremental_outcomes(spark, base_dir)
    return audit.lifetime_counters(audit.batch_summary(outcomes))


def reconcile_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconciliation after each batch: its own input against lifetime figures."""
    outcomes, _ = incremental_outcomes(spark, base_dir)
    return audit.reconcile_per_batch(outcomes)


def batch_warehouse_fulfilment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fulfilment per intake batch and warehouse."""
    outcomes, _ = incremental_outcomes(spark, base_dir)
    return audit.batch_warehouse_fulfilment(outcomes)


# --------------------------------------------------------------------------
# Publishing into the stored orders table
# --------------------------------------------------------------------------

def publish_orders_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the whole-feed run's outcomes; quarantined rows are written
    beside the published table."""
    run = feed_run(spark, base_dir, ())
    published, quarantined = publish.publish_orders(run.outcomes, RUN_TS)
    quarantined.write.mode("overwrite").parquet(f"{run.folder}/orders_quarantine")
    published.write.mode("overwrite").parquet(f"{run.folder}/orders")
    return spark.read.parquet(f"{run.folder}/orders")


def merge_orders_into_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fulfil against the stored orders' ledger, publish, and upsert the
    published rows into a new version of the stored orders table."""
    stored = tables.order_master(spark, base_dir)
    folder = new_work_dir(spark, "merge-run")
    run = run_batch(spark, tables.order_feed(spark, base_dir), current_inventory(spark, base_dir), folder,
                    ledger_ids=orders.accepted_ids(stored), run_id=FEED_RUN_ID, run_ts=RUN_TS)
    published, quarantined = publish.publish_orders(run.outcomes, RUN_TS)
    quarantined.write.mode("overwrite").parquet(f"{folder}/orders_quarantine")
    publish.merge_into_orders(stored, published, RUN_TS).write.mode("overwrite").parquet(f"{folder}/order_master")
    return spark.read.parquet(f"{folder}/order_master").select(*publish.ORDER_COLUMNS, "updated_at")


# --------------------------------------------------------------------------
# Keyed reads from laid-out tables
# --------------------------------------------------------------------------

LOOKUP_CUSTOMER = "CUST-00-0000001"
LOOKUP_WAREHOUSE = "WH-N2"
LOOKUP_PRODUCT = "PRD-00-000007"
LOOKUP_WINDOW = (dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1))


# What the lookups return, stated as plain filters over the stored tables.
ORDERS_FOR_CUSTOMER_SQL = f"""
SELECT order_id, status, order_date, total_amount FROM order_master WHERE customer_id = '{LOOKUP_CUSTOMER}'
"""
PENDING_ORDERS_LOOKUP_SQL = f"""
SELECT order_id, product_id, quantity, order_date FROM order_master
WHERE warehouse_id = '{LOOKUP_WAREHOUSE}' AND status = 'PENDING'
  AND order_date >= TIMESTAMP '{LOOKUP_WINDOW[0]}' AND order_date < TIMESTAMP '{LOOKUP_WINDOW[1]}'
"""
STOCK_FOR_PRODUCT_SQL = f"""
WITH inv AS ({inventory.REFRESH_INVENTORY_SQL})
SELECT warehouse_id, quantity_available, quantity_reserved, reorder_threshold FROM inv
WHERE product_id = '{LOOKUP_PRODUCT}'
"""


def _orders_layout(spark: SparkSession, base_dir: str) -> str:
    path = new_work_dir(spark, "orders-layout")
    layout.write_orders_layout(tables.order_master(spark, base_dir), path)
    return path


def orders_for_customer(spark: SparkSession, base_dir: str, customer_id: str = LOOKUP_CUSTOMER) -> DataFrame:
    """All stored orders of one customer, read from the keyed layout."""
    return layout.orders_for_customer(spark, _orders_layout(spark, base_dir), customer_id)


def pending_orders_lookup(spark: SparkSession, base_dir: str, warehouse_id: str = LOOKUP_WAREHOUSE,
                          window: tuple[dt.datetime, dt.datetime] = LOOKUP_WINDOW) -> DataFrame:
    """Pending stored orders of one warehouse in a date window, from the keyed layout."""
    return layout.orders_in_window(spark, _orders_layout(spark, base_dir), warehouse_id, "PENDING", *window)


def stock_for_product(spark: SparkSession, base_dir: str, product_id: str = LOOKUP_PRODUCT) -> DataFrame:
    """Current stock of one product across warehouses, from the keyed layout."""
    path = new_work_dir(spark, "inventory-layout")
    layout.write_inventory_layout(current_inventory(spark, base_dir), path)
    return layout.stock_for_product(spark, path, product_id)


# --------------------------------------------------------------------------
# Stock movements
# --------------------------------------------------------------------------

def stock_reserve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservation requests in order per key: granted or not, reserved after."""
    return moves.stock_reserve(tables.stock_moves(spark, base_dir), current_inventory(spark, base_dir))


def apply_stock_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay all moves and write the closing stock snapshot."""
    closing = moves.apply_stock_moves(tables.stock_moves(spark, base_dir), current_inventory(spark, base_dir))
    path = new_work_dir(spark, "moves-closing")
    closing.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# Streams (consumed to the end with an available-now trigger)
# --------------------------------------------------------------------------

def _order_stream_state(spark: SparkSession, base_dir: str):
    inv = current_inventory(spark, base_dir)
    work = new_work_dir(spark, "order-stream")
    stream = order_stream.read_order_stream(spark, tables.stream_path(base_dir, "order_feed"))
    query = order_stream.start_fulfilment_stream(spark, stream, inv, work, run_id=FEED_RUN_ID)
    query.awaitTermination()
    return order_stream.stream_state(spark, work, inv)


def fulfil_order_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final status of every order when the feed is consumed as a stream."""
    return _order_stream_state(spark, base_dir).table("outcomes").select(*OUTCOME_COLUMNS)


def stream_reorder_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reorder alerts written as the order stream is fulfilled."""
    return _order_stream_state(spark, base_dir).table("alerts").drop("step")


def stream_error_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error log rows appended as the order stream is fulfilled."""
    return _order_stream_state(spark, base_dir).table("errors").drop("step")


def stream_batch_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch summaries and lifetime counters kept by the order stream."""
    return order_stream.batch_summaries(_order_stream_state(spark, base_dir))


def stream_shipped_revenue_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shipped revenue per order day kept by the order stream."""
    return order_stream.shipped_by_day(_order_stream_state(spark, base_dir))


def stream_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid orders quarantined as the stream arrives."""
    work = new_work_dir(spark, "quarantine-stream")
    stream = order_stream.read_order_stream(spark, tables.stream_path(base_dir, "order_feed"))
    order_stream.start_quarantine_stream(spark, stream, work).awaitTermination()
    return spark.read.parquet(f"{work}/quarantine")


def stream_stock_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock kept current as movements stream in."""
    inv = current_inventory(spark, base_dir)
    work = new_work_dir(spark, "moves-stream")
    stream = moves_stream.read_moves_stream(spark, tables.stream_path(base_dir, "stock_moves"))
    moves_stream.start_moves_stream(spark, stream, inv, work).awaitTermination()
    return moves_stream.current_stock(spark, work, inv)


def stock_changes_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock of each key after every intake batch in which it shipped, as kept
    by a batch-by-batch run (the stock after any batch is the opening stock
    overlaid with the latest change at or before it)."""
    _, state = incremental_outcomes(spark, base_dir)
    return (state.table("stock_changes")
            .select(F.col("step").cast("int").alias("batch_no"), "product_id", "warehouse_id",
                    "quantity_available", "quantity_reserved", "last_updated")
            .orderBy("batch_no", "product_id", "warehouse_id"))


def refusal_causes_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refused orders of the run per warehouse and day, by cause."""
    return audit.refusal_causes_by_day(feed_run(spark, base_dir, ()).outcomes)


def unmet_demand_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders refused for lack of stock per key, with the shortfall."""
    run = feed_run(spark, base_dir, ("closing",))
    return audit.unmet_demand_by_key(run.outcomes, run.closing)


def customer_tier_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's value tier at the end of every active month."""
    return reports.customer_tier_by_month(tables.order_master(spark, base_dir))


STOCK_AFTER_BATCH = 10


def stock_after_batch(spark: SparkSession, base_dir: str, batch_no: int = STOCK_AFTER_BATCH) -> DataFrame:
    """Full stock as it stood after intake batch ``batch_no`` of a batch-by-
    batch run, rebuilt from the opening stock and the kept changes."""
    _, state = incremental_outcomes(spark, base_dir)
    return state.stock_after(batch_no).select("product_id", "warehouse_id", "quantity_available",
                                              "quantity_reserved", "reorder_threshold")


def tier_migration_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers moving between value tiers per month."""
    return reports.tier_migration_by_month(tables.order_master(spark, base_dir))


# --------------------------------------------------------------------------
# Restocks during a run
# --------------------------------------------------------------------------

def _restocked_run(spark: SparkSession, base_dir: str, derived: tuple[str, ...]) -> tuple[RunTables, DataFrame, DataFrame]:
    """The feed fulfilled while restocks arrive; also the opening stock and the restocks."""
    opening = _written(spark, current_inventory(spark, base_dir), "opening-stock")
    restocks = inventory.restock_events(tables.stock_moves(spark, base_dir))
    run = run_batch(spark, tables.order_feed(spark, base_dir), opening, new_work_dir(spark, "restocked-run"),
                    run_id=FEED_RUN_ID, run_ts=RUN_TS, derived=derived, restocks=restocks)
    return run, opening, restocks


def fulfil_with_restocks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final status of every raw order when each meets the stock of its own moment."""
    return _restocked_run(spark, base_dir, ("closing",))[0].outcomes.select(*OUTCOME_COLUMNS)


def warehouse_stock_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units shipped per warehouse and month against the average stock held."""
    run, opening, restocks = _restocked_run(spark, base_dir, ())
    return turnover.stock_turnover(run.outcomes, opening, restocks)


# --------------------------------------------------------------------------
# Lasting tables
# --------------------------------------------------------------------------

def record_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record every intake batch in the lasting error log, run audit and ledger,
    and compare each run's counts with its logged errors."""
    outcomes, state = incremental_outcomes(spark, base_dir)
    kept = history.open_history(spark, new_work_dir(spark, "run-history"), tables.order_errors(spark, base_dir), tables.etl_runs(spark, base_dir))
    run_id = F.concat(F.lit("batch-"), F.col("batch_no").cast("string"))
    errors = audit.error_log(outcomes, "", RUN_TS, keep=("batch_no",)).withColumn("run_id", run_id)
    accepted = state.table("ledger").withColumnRenamed("step", "batch_no").select(run_id.alias("run_id"), "order_id")
    history.record_runs(kept, state.table("audit"), errors, accepted)
    return history.compare_runs(kept.table(history.AUDIT), kept.table(history.ERRORS))


def run_and_refresh_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fulfil the feed, update stored orders, stock and logs, and refresh all six
    reports from them; returns the overview per warehouse."""
    refreshed = refresh.run_and_refresh(
        spark, new_work_dir(spark, "refresh"), feed=tables.order_feed(spark, base_dir), stock=current_inventory(spark, base_dir),
        stored=tables.order_master(spark, base_dir), errors=tables.order_errors(spark, base_dir), run_id=FEED_RUN_ID, run_ts=RUN_TS)
    return refresh.warehouse_overview(refreshed)


def resolve_logged_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The error log with the errors of fulfilled orders closed, written as a new table."""
    return _written(spark, followup.resolve_errors(tables.order_errors(spark, base_dir), tables.order_master(spark, base_dir)), "resolved-errors")


def table_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the store's tables and fill the inventory from current stock, with declared defaults."""
    database = f"stockflow_{uuid.uuid4().hex[:12]}"
    store.create_tables(spark, database)
    return store.append_rows(current_inventory(spark, base_dir), database, "inventory", RUN_TS)


def inventory_init(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fresh stock records from the latest counts, with nothing reserved."""
    return _written(spark, inventory.inventory_init(current_inventory(spark, base_dir), RUN_TS), "new-inventory")


# --------------------------------------------------------------------------
# Following up refused and skipped orders
# --------------------------------------------------------------------------

def changed_resends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skipped duplicates whose content differs from the order that shipped."""
    return followup.changed_resends(feed_run(spark, base_dir, ()).outcomes)


def reroute_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Other warehouses that could ship the orders a run refused for want of stock."""
    run = feed_run(spark, base_dir, ("closing",))
    return followup.reroute_options(run.outcomes, run.closing)
