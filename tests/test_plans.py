"""Checks on physical plans: reports stay in the JVM, scans read only what
they need, and the allocation fold costs one shuffle on the stock key."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from helpers import sf_dir
from stockflow.operators import followup, stock_fold, inventory, reports
from stockflow.plans import jobs
from stockflow.sources import tables

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


REPORTS = {
    "fulfilment_rate": reports.fulfilment_rate,
    "daily_revenue_trend": reports.daily_revenue_trend,
    "top_products": reports.top_products,
    "customer_segments": reports.customer_segments,
    "customer_tier": reports.customer_tier,
    "customer_tier_by_month": reports.customer_tier_by_month,
    "approx_distinct_customers": reports.approx_distinct_customers,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_reports_run_without_python(spark, name):
    plan = _plan(REPORTS[name](tables.order_master(spark, sf_dir("sf0.001"))))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_are_pruned_and_filtered(spark):
    master = tables.order_master(spark, sf_dir("sf0.001"))
    plan = _plan(reports.fulfilment_rate(master))
    assert "ReadSchema: struct<warehouse_id:string,total_amount:decimal(14,2),status:string>" in plan
    plan = _plan(reports.top_products(master))
    assert "PushedFilters: [In(status, [DELIVERED,SHIPPED])]" in plan
    assert ("ReadSchema: struct<product_id:string,quantity:int,unit_price:decimal(12,2),"
            "total_amount:decimal(14,2),status:string>") in plan
    errors = tables.order_errors(spark, sf_dir("sf0.001"))
    plan = _plan(reports.error_analysis(errors))
    assert "PushedFilters: [IsNotNull(resolved), Not(EqualTo(resolved,true))]" in plan


def test_pending_demand_aggregates_before_the_join(spark):
    base = sf_dir("sf0.001")
    plan = _plan(inventory.pending_demand(tables.order_master(spark, base), jobs.current_inventory(spark, base)))
    # The order side is reduced to one row per key (partial and final
    # aggregate) before it meets the inventory.
    assert plan.count("HashAggregate") >= 2 and "Join" in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,PENDING)" in plan


def test_fold_is_one_key_shuffle_and_a_sort(spark, scratch):
    base = sf_dir("sf0.001")
    feed = tables.order_feed(spark, base).select("product_id", "warehouse_id", "seq", "order_id", "quantity",
                                                 F.lit(5).alias("_avail0"), F.lit(0).alias("_res0"),
                                                 F.lit(False).alias("_repeated"))
    plan = _plan(stock_fold.fold_stock(feed, scratch))
    nodes = [line.split(") ", 1)[1] for line in plan.splitlines() if re.match(r"^\(\d+\) ", line)]
    assert nodes.count("MapInArrow") == 1
    assert sum(n.startswith("Exchange") for n in nodes) == 1
    # The exchange is by a hash of the key, so that no join's exchange can stand in for it.
    assert "hashpartitioning(" in plan and "hashpartitioning(product_id" not in plan


OUTCOMES = ("seq long, order_id string, customer_id string, product_id string, warehouse_id string, quantity int, "
            "unit_price decimal(12,2), status string, committed boolean")


def test_resends_are_found_without_sorting_orders(spark):
    plan = _plan(followup.changed_resends(spark.createDataFrame([], OUTCOMES).repartition(2)))
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_only_refused_orders_are_picked_from_for_rerouting(spark):
    closing = spark.createDataFrame([], "product_id string, warehouse_id string, effective_available int")
    plan = _plan(followup.reroute_options(spark.createDataFrame([], OUTCOMES).repartition(2), closing))
    assert "Join type: LeftAnti" in plan and "max_by" in plan[plan.index("Join type: LeftAnti"):]
