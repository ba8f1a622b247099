import datetime as dt
import math
from fractions import Fraction
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from helpers import as_set, duck, sf_dir
from stockflow.operators import inventory, orders, reports
from stockflow.plans import jobs
from stockflow.sources import tables

ORACLE = {
    "fulfilment_rate": reports.FULFILMENT_RATE_SQL,
    "daily_revenue_trend": reports.DAILY_REVENUE_TREND_SQL,
    "top_products": reports.TOP_PRODUCTS_SQL,
    "error_analysis": reports.ERROR_ANALYSIS_SQL,
    "customer_segments": reports.CUSTOMER_SEGMENTS_SQL,
    "customer_tier": reports.CUSTOMER_TIER_SQL,
    "customer_tier_counts": reports.CUSTOMER_TIER_COUNTS_SQL,
    "order_status_counts": reports.ORDER_STATUS_COUNTS_SQL,
    "order_is_terminal": reports.ORDER_IS_TERMINAL_SQL,
    "run_audit_totals": reports.RUN_AUDIT_TOTALS_SQL,
    "refresh_inventory": inventory.REFRESH_INVENTORY_SQL,
    "pending_demand": inventory.PENDING_DEMAND_SQL,
    "inventory_health": inventory.INVENTORY_HEALTH_SQL,
    "stock_restock": inventory.STOCK_RESTOCK_SQL,
    "inventory_lookup": inventory.INVENTORY_LOOKUP_SQL,
    "stock_sufficient": inventory.STOCK_SUFFICIENT_SQL,
    "reorder_candidates": inventory.REORDER_CANDIDATES_SQL,
    "key_constraints": inventory.KEY_CONSTRAINTS_SQL,
    "order_validate": orders.ORDER_VALIDATE_SQL,
    "order_reject": orders.ORDER_REJECT_SQL,
    "order_is_valid": orders.ORDER_IS_VALID_SQL,
    "order_total": orders.ORDER_TOTAL_SQL,
    "load_order_feed": orders.LOAD_ORDER_FEED_SQL,
    "row_constraints": orders.ROW_CONSTRAINTS_SQL,
    "feed_quality_summary": orders.FEED_QUALITY_SUMMARY_SQL,
    "order_duplicates": orders.ORDER_DUPLICATES_SQL,
    "orders_for_customer": jobs.ORDERS_FOR_CUSTOMER_SQL,
    "pending_orders_lookup": jobs.PENDING_ORDERS_LOOKUP_SQL,
    "stock_for_product": jobs.STOCK_FOR_PRODUCT_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE))
def test_matches_sql(spark, name, scale):
    base = sf_dir(scale)
    got = getattr(jobs, name)(spark, base).collect()
    expected = duck(base).execute(ORACLE[name]).fetchall()
    assert as_set(got) == as_set(expected)


ORDERS_SCHEMA = ("order_id string, customer_id string, product_id string, warehouse_id string, quantity int, "
                 "unit_price decimal(12,2), total_amount decimal(14,2), status string, order_date timestamp_ntz")


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS_SCHEMA)


def test_rolling_mean_counts_rows_not_days(spark):
    rows = [("a", "c", "p", "w", 1, D("10.00"), D("10.00"), "SHIPPED", dt.datetime(2025, 1, 1)),
            ("b", "c", "p", "w", 1, D("30.00"), D("30.00"), "PENDING", dt.datetime(2025, 3, 1))]
    out = reports.daily_revenue_trend(_orders(spark, rows)).collect()
    assert [r["rolling_7d_revenue"] for r in out] == [10.0, 20.0]
    assert [r["fulfilled_count"] for r in out] == [1, 0]


def test_rank_ties_at_the_cut(spark):
    rows = [(f"o{i}", "c", f"p{i:02d}", "w", 1, D("5.00"), D("5.00"), "DELIVERED", dt.datetime(2025, 1, 1))
            for i in range(21)]
    out = reports.top_products(_orders(spark, rows)).collect()
    assert len(out) == 20
    assert {r["revenue_rank"] for r in out} == {1}


def test_rank_has_gaps(spark):
    rows = [("o1", "c", "p1", "w", 1, D("9.00"), D("9.00"), "SHIPPED", dt.datetime(2025, 1, 1)),
            ("o2", "c", "p2", "w", 1, D("9.00"), D("9.00"), "SHIPPED", dt.datetime(2025, 1, 1)),
            ("o3", "c", "p3", "w", 1, D("1.00"), D("1.00"), "SHIPPED", dt.datetime(2025, 1, 1)),
            ("o4", "c", "p4", "w", 1, D("50.00"), D("50.00"), "shipped", dt.datetime(2025, 1, 1))]
    out = {r["product_id"]: r["revenue_rank"] for r in reports.top_products(_orders(spark, rows)).collect()}
    assert out == {"p1": 1, "p2": 1, "p3": 3}


def test_tier_edges(spark):
    day = dt.datetime(2025, 1, 1)

    def customer(cid, count, value):
        each = (value / count).quantize(D("0.01"))
        last = value - each * (count - 1)
        return [(f"{cid}-{i}", cid, "p", "w", 1, each if i else last, each if i else last, "SHIPPED", day)
                for i in range(count)]

    rows = (customer("A", 10, D("100000.00")) + customer("B", 10, D("99999.99"))
            + customer("C", 5, D("49999.99")) + customer("D", 1, D("1000000.00")))
    tiers = {r["customer_id"]: r["customer_tier"] for r in reports.customer_tier(_orders(spark, rows)).collect()}
    assert tiers == {"A": "PLATINUM", "B": "GOLD", "C": "SILVER", "D": "BRONZE"}


def test_health_edges(spark):
    rows = [(f"p{i}", "w", eff, 0, 10) for i, eff in enumerate([-1, 0, 10, 11, 20, 21])]
    rows.append(("pn", "w", None, 0, 10))
    rows.append(("pt", "w", 5, 0, None))
    inv = spark.createDataFrame(rows, "product_id string, warehouse_id string, quantity_available int, "
                                      "quantity_reserved int, reorder_threshold int")
    empty = _orders(spark, [])
    got = {r["product_id"]: r["stock_health"] for r in inventory.inventory_health(inv, empty).collect()}
    assert got == {"p0": "REORDER_NOW", "p1": "OUT_OF_STOCK", "p2": "REORDER_NOW", "p3": "LOW_STOCK",
                   "p4": "LOW_STOCK", "p5": "HEALTHY", "pn": "HEALTHY", "pt": "HEALTHY"}


def test_half_up_rounding_of_ratios(spark):
    df = spark.createDataFrame([(1, 8), (29, 20000), (2, 3), (1, 1)], "a long, b long")
    from stockflow.functions.numeric import ratio_pct
    got = [r[0] for r in df.select(ratio_pct(F.col("a"), F.col("b"))).collect()]
    assert got == [12.5, 0.15, 66.67, 100.0]


def test_approximate_aggregates_within_bounds(spark):
    base = sf_dir("sf0.01")
    con = duck(base)
    exact = dict(((w, m), n) for w, m, n in con.execute(
        "SELECT warehouse_id, date_trunc('month', order_date)::DATE, count(DISTINCT customer_id) "
        "FROM order_master GROUP BY ALL").fetchall())
    got = {(r["warehouse_id"], r["month"]): r["customers"] for r in jobs.approx_distinct_customers(spark, base).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n
    values = {}
    for w, v in con.execute("SELECT warehouse_id, total_amount FROM order_master").fetchall():
        values.setdefault(w, []).append(v)
    for r in jobs.approx_order_value_quantiles(spark, base).collect():
        vals = sorted(values[r["warehouse_id"]])
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(Fraction(str(q)) * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_lookups_match_plain_filters(spark):
    base = sf_dir("sf0.01")
    master = tables.order_master(spark, base)
    got = as_set(jobs.orders_for_customer(spark, base, "CUST-00-0000001").collect())
    want = as_set(master.filter(F.col("customer_id") == "CUST-00-0000001")
                  .select("order_id", "status", "order_date", "total_amount").collect())
    assert got == want and got
    assert jobs.orders_for_customer(spark, base, "no such customer").count() == 0
    start, end = dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1)
    got = as_set(jobs.pending_orders_lookup(spark, base, "WH-N2", (start, end)).collect())
    want = as_set(master.filter((F.col("warehouse_id") == "WH-N2") & (F.col("status") == "PENDING")
                                & (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
                  .select("order_id", "product_id", "quantity", "order_date").collect())
    assert got == want
    inv = jobs.current_inventory(spark, base)
    got = as_set(jobs.stock_for_product(spark, base, "PRD-00-000007").collect())
    want = as_set(inv.filter(F.col("product_id") == "PRD-00-000007")
                  .select("warehouse_id", "quantity_available", "quantity_reserved", "reorder_threshold").collect())
    assert got == want and got


def test_customer_tier_by_month_matches_running_totals(spark):
    base = sf_dir("odd")
    con = duck(base)
    rows_ = con.execute("SELECT customer_id, date_trunc('month', order_date)::DATE, total_amount FROM order_master "
                        "WHERE status IN ('SHIPPED', 'DELIVERED') ORDER BY 1, 2").fetchall()
    monthly = {}
    for cid, month, amount in rows_:
        n, v = monthly.get((cid, month), (0, D("0")))
        monthly[(cid, month)] = (n + 1, v + amount)
    want = {}
    running = {}
    for (cid, month), (n, v) in sorted(monthly.items()):
        cn, cv = running.get(cid, (0, D("0")))
        cn, cv = cn + n, cv + v
        running[cid] = (cn, cv)
        tier = ("PLATINUM" if cn >= 10 and cv >= 100000 else "GOLD" if cn >= 5 and cv >= 50000
                else "SILVER" if cn >= 2 else "BRONZE")
        want[(cid, month)] = (cn, cv, tier)
    got = {(r["customer_id"], r["month"]): (r["order_count"], r["lifetime_value"], r["customer_tier"])
           for r in jobs.customer_tier_by_month(spark, base).collect()}
    assert got == want


def test_tier_migration_counts_changes(spark):
    base = sf_dir("odd")
    tiers = sorted((r["customer_id"], r["month"], r["customer_tier"])
                   for r in jobs.customer_tier_by_month(spark, base).collect())
    want = {}
    previous = {}
    for cid, month, tier in tiers:
        before = previous.get(cid)
        if before != tier:
            want[(month, before, tier)] = want.get((month, before, tier), 0) + 1
        previous[cid] = tier
    got = {(r["month"], r["from_tier"], r["to_tier"]): r["customers"]
           for r in jobs.tier_migration_by_month(spark, base).collect()}
    assert got == want
