from decimal import Decimal as D

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import rows, sf_dir
from serial_model import current_stock, process
from stockflow.operators import allocation, audit
from stockflow.plans import jobs

ORDER_SCHEMA = ("seq long, order_id string, customer_id string, product_id string, quantity int, "
                "unit_price decimal(12,2), warehouse_id string")
STOCK_SCHEMA = ("product_id string, warehouse_id string, quantity_available int, quantity_reserved int, "
                "reorder_threshold int")


def _run(spark, orders, stock, ledger=None):
    feed = spark.createDataFrame(orders, ORDER_SCHEMA)
    inv = spark.createDataFrame(stock, STOCK_SCHEMA)
    led = spark.createDataFrame([(i,) for i in ledger], "order_id string") if ledger else None
    return allocation.process_orders(feed, inv, led), inv


def _statuses(out):
    return [r["status"] for r in out.orderBy("seq").collect()]


GOLDEN_STOCK = [("PROD001", "WH-BLR", 500, 0, 50), ("PROD002", "WH-BLR", 200, 0, 30),
                ("PROD003", "WH-BLR", 10, 0, 20), ("PROD001", "WH-MUM", 300, 0, 40),
                ("PROD002", "WH-MUM", 150, 0, 25)]
GOLDEN_ORDERS = [
    (1, "ORD-001", "CUST-A", "PROD001", 10, D("499.00"), "WH-BLR"),
    (2, "ORD-002", "CUST-B", "PROD002", 5, D("1299.00"), "WH-BLR"),
    (3, "ORD-003", "CUST-C", "PROD001", 25, D("499.00"), "WH-MUM"),
    (4, "ORD-004", "CUST-D", "PROD002", 3, D("1299.00"), "WH-MUM"),
    (5, "ORD-005", "CUST-E", "PROD003", 8, D("2499.00"), "WH-BLR"),
    (6, "ORD-006", "CUST-F", "PROD003", 50, D("2499.00"), "WH-BLR"),
    (7, "ORD-001", "CUST-A", "PROD001", 10, D("499.00"), "WH-BLR"),
    (8, "ORD-007", None, "PROD001", 5, D("499.00"), "WH-BLR"),
    (9, "ORD-008", "CUST-G", "PROD999", 1, D("999.00"), "WH-BLR"),
]


def test_golden_sample(spark):
    out, inv = _run(spark, GOLDEN_ORDERS, GOLDEN_STOCK)
    got = {r["seq"]: r for r in out.collect()}
    assert [got[i]["status"] for i in range(1, 10)] == [
        "SHIPPED", "SHIPPED", "SHIPPED", "SHIPPED", "SHIPPED", "INSUFFICIENT_STOCK", "DUPLICATE", "INVALID",
        "NO_INVENTORY_RECORD"]
    assert got[6]["error_message"] == "Available: 2, Requested: 50"
    assert got[8]["error_message"] == "Missing customerId"
    closing = {(r["product_id"], r["warehouse_id"]): r["quantity_available"]
               for r in allocation.closing_inventory(inv, out).collect()}
    assert closing == {("PROD001", "WH-BLR"): 490, ("PROD002", "WH-BLR"): 195, ("PROD003", "WH-BLR"): 2,
                       ("PROD001", "WH-MUM"): 275, ("PROD002", "WH-MUM"): 147}
    alerts = [tuple(r) for r in allocation.reorder_alerts(out).collect()]
    assert alerts == [(5, "PROD003", "WH-BLR", 2)]
    (rec,) = audit.reconcile(out).collect()
    assert tuple(rec) == (9, 5, 3, D("47849.00"), D("47849.00"))
    revenue = {r["warehouse_id"]: r["revenue"] for r in audit.revenue_by_warehouse(allocation.ledger_of(out)).collect()}
    assert revenue == {"WH-BLR": D("31477.00"), "WH-MUM": D("16372.00")}
    errors = audit.error_log(out, "RUN-1", jobs.RUN_TS)
    types = sorted((r["error_type"], r["error_message"]) for r in errors.collect())
    assert types == [("DUPLICATE", "Duplicate order ID"),
                     ("STOCK", "Available: 2, Requested: 50"),
                     ("STOCK", "No inventory record found for product/warehouse combination"),
                     ("VALIDATION", "Missing customerId")]


def _o(seq, oid, key, q):
    return (seq, oid, "C", key, q, D("1.00"), "W")


@pytest.mark.parametrize("orders,stock,expected", [
    # Greedy skip and exact fit: a refusal takes nothing.
    ([_o(1, "X", "A", 8), _o(2, "Y", "A", 50), _o(3, "Z", "A", 2)], {"A": 10},
     ["SHIPPED", "INSUFFICIENT_STOCK", "SHIPPED"]),
    # A refused id can retry; an accepted one blocks.
    ([_o(1, "X", "A", 50), _o(2, "X", "A", 5), _o(3, "X", "A", 1)], {"A": 10},
     ["INSUFFICIENT_STOCK", "SHIPPED", "DUPLICATE"]),
    # A duplicate outranks a missing stock record.
    ([_o(1, "X", "A", 1), _o(2, "X", "B", 1)], {"A": 10}, ["SHIPPED", "DUPLICATE"]),
    # Cross-key chain.
    ([_o(1, "X", "A", 10), _o(2, "X", "B", 10), _o(3, "Y", "B", 10), _o(4, "Y", "C", 10), _o(5, "Z", "C", 10)],
     {"A": 10, "B": 10, "C": 10}, ["SHIPPED", "DUPLICATE", "SHIPPED", "DUPLICATE", "SHIPPED"]),
    # A duplicate flag must clear.
    ([_o(1, "X", "A", 1), _o(2, "X", "B", 5), _o(3, "Y", "B", 8), _o(4, "Z", "B", 5), _o(5, "Z", "C", 1)],
     {"A": 10, "B": 10, "C": 10}, ["SHIPPED", "DUPLICATE", "SHIPPED", "INSUFFICIENT_STOCK", "SHIPPED"]),
    # An invalid repeat is INVALID, not DUPLICATE.
    ([_o(1, "X", "A", 1), _o(2, "X", "A", 0)], {"A": 10}, ["SHIPPED", "INVALID"]),
])
def test_edge_cases(spark, orders, stock, expected):
    out, _ = _run(spark, orders, [(k, "W", v, 0, 5) for k, v in stock.items()])
    assert _statuses(out) == expected


def test_opening_reservation_and_null_fields(spark):
    out, inv = _run(spark, [_o(1, "X", "A", 7), _o(2, "Y", "A", 6), _o(3, "Z", "N", 1), _o(4, "T", "T", 1)],
                    [("A", "W", 10, 4, 0), ("N", "W", None, 0, 5), ("T", "W", 10, 0, None)])
    got = {r["seq"]: r for r in out.collect()}
    assert got[1]["error_message"] == "Available: 6, Requested: 7"
    assert got[2]["status"] == "SHIPPED" and got[2]["remaining_stock"] == 0
    assert (got[3]["status"], got[3]["committed"]) == ("ERROR", False)
    assert got[3]["error_message"] == "Unexpected error: quantity_available is null"
    assert (got[4]["status"], got[4]["committed"], got[4]["remaining_stock"]) == ("ERROR", True, 9)
    closing = {r["product_id"]: (r["quantity_available"], r["quantity_reserved"])
               for r in allocation.closing_inventory(inv, out).collect()}
    assert closing == {"A": (4, 4), "N": (None, 0), "T": (9, 0)}


def test_repeated_alerts(spark):
    out, _ = _run(spark, [_o(i, f"O{i}", "A", 1) for i in range(1, 4)], [("A", "W", 12, 0, 10)])
    assert [r["remaining_stock"] for r in allocation.reorder_alerts(out).orderBy("seq").collect()] == [10, 9]


def test_ledger_blocks_and_empty_batch(spark):
    out, _ = _run(spark, [_o(1, "X", "A", 1), _o(2, "Y", "A", 1)], [("A", "W", 10, 0, 5)], ledger=["X"])
    assert _statuses(out) == ["DUPLICATE", "SHIPPED"]
    empty, _ = _run(spark, [], [("A", "W", 10, 0, 5)])
    assert tuple(audit.reconcile(empty).collect()[0]) == (0, 0, 0, D("0.00"), D("0.00"))


def _compare(out_rows, expected):
    assert len(out_rows) == len(expected)
    for r in out_rows:
        e = expected[r["seq"]]
        for c in ("status", "result", "remaining_stock", "total_amount", "committed", "error_message"):
            assert r[c] == e[c], (r["seq"], c, r[c], e[c])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_feed_matches_serial_model(spark, scale):
    base = sf_dir(scale)
    out = allocation.process_orders(jobs.tables.order_feed(spark, base), jobs.current_inventory(spark, base))
    expected, _, _ = process(rows(base, "order_feed"), current_stock(rows(base, "stock_loads")))
    _compare(out.collect(), expected)


def test_against_stored_ledger_matches_serial_model(spark):
    base = sf_dir("sf0.01")
    ledger = [r["order_id"] for r in rows(base, "order_master")
              if r["status"] in ("PROCESSING", "SHIPPED", "DELIVERED")]
    got = jobs.fulfil_against_order_master(spark, base).collect()
    expected, _, _ = process(rows(base, "order_feed"), current_stock(rows(base, "stock_loads")), ledger)
    assert {r["seq"]: r["status"] for r in got} == {k: v["status"] for k, v in expected.items()}


keys = st.sampled_from(["A", "B", "C", "D"])
ids = st.sampled_from(["X", "Y", "Z", "V", "U"])
order = st.tuples(ids, keys, st.integers(min_value=-1, max_value=12))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order, min_size=1, max_size=25), st.lists(st.integers(min_value=0, max_value=25), min_size=3,
                                                          max_size=3))
def test_random_batches_match_serial_model(spark, orders, levels):
    feed = [(i + 1, oid, "C", key, q, D("2.00"), "W") for i, (oid, key, q) in enumerate(orders)]
    stock = [("A", "W", levels[0], 0, 3), ("B", "W", levels[1], 2, 3), ("C", "W", levels[2], -1, None)]
    out, _ = _run(spark, feed, stock)
    model_stock = {(p, w): {"quantity_available": a, "quantity_reserved": r, "reorder_threshold": t}
                   for p, w, a, r, t in stock}
    model_orders = [dict(zip(["seq", "order_id", "customer_id", "product_id", "quantity", "unit_price",
                              "warehouse_id"], o)) for o in feed]
    expected, _, accepted = process(model_orders, model_stock)
    got = out.collect()
    _compare(got, expected)
    committed = [r["order_id"] for r in got if r["committed"]]
    assert len(committed) == len(set(committed))


def test_hot_key_across_many_arrow_batches(spark):
    """One key spans many tiny Arrow batches; its state must carry over, and
    rows after it sells out are refused in bulk."""
    orders = [_o(i, f"O{i - 7}" if i % 10 == 0 else f"O{i}", "H" if i % 4 else "K", 1 + i % 5)
              for i in range(1, 200)]
    stock = [("H", "W", 60, 3, 5), ("K", "W", 40, -2, 5)]
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        out, _ = _run(spark, orders, stock)
        got = out.collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    model_stock = {(p, w): {"quantity_available": a, "quantity_reserved": r, "reorder_threshold": t}
                   for p, w, a, r, t in stock}
    model_orders = [dict(zip(["seq", "order_id", "customer_id", "product_id", "quantity", "unit_price",
                              "warehouse_id"], o)) for o in orders]
    expected, _, _ = process(model_orders, model_stock)
    _compare(got, expected)
    assert sum(r["status"] == "INSUFFICIENT_STOCK" for r in got) > 50


def test_golden_sample_sent_twice(spark, scratch):
    """The same nine orders arrive again as a second intake batch."""
    import datetime as dt

    from stockflow.plans.incremental import run_incremental

    schema = ("seq long, batch_no int, order_id string, customer_id string, product_id string, quantity int, "
              "unit_price decimal(12,2), warehouse_id string")
    rows_ = [(s, 1, *rest) for s, *rest in GOLDEN_ORDERS] + [(s + 100, 2, *rest) for s, *rest in GOLDEN_ORDERS]
    feed = spark.createDataFrame(rows_, schema)
    inv = spark.createDataFrame(GOLDEN_STOCK, STOCK_SCHEMA)
    state = run_incremental(spark, feed, inv, f"{scratch}/state", run_ts=dt.datetime(2026, 7, 1))
    outcomes = state.table("outcomes")
    second = {r["result"]: r["n"] for r in outcomes.filter("batch_no = 2").groupBy("result").count()
              .withColumnRenamed("count", "n").collect()}
    assert second == {"FAILED": 3, "SKIPPED": 6}
    per_batch = {r["batch_no"]: tuple(r)[1:] for r in audit.reconcile_per_batch(outcomes).collect()}
    assert per_batch[2] == (9, 5, 6, D("0.00"), D("47849.00"))
    assert per_batch[1] == (9, 5, 3, D("47849.00"), D("47849.00"))


def test_joined_key_collision_finds_no_record(spark):
    """('A_B', 'C') and ('A', 'B_C') join to the same text but are different
    stock records."""
    out, _ = _run(spark, [(1, "X", "C", "A", 1, D("1.00"), "B_C")], [("A_B", "C", 10, 0, 5)])
    assert _statuses(out) == ["NO_INVENTORY_RECORD"]


def test_resends_that_stay_refused_need_no_further_fold(spark, monkeypatch):
    folds, fold = [], allocation.fold_stock
    monkeypatch.setattr(allocation, "fold_stock", lambda *args: folds.append(args) or fold(*args))
    orders = [(seq, i, "c", "p", quantity, D("1.00"), "w") for seq, (i, quantity) in enumerate([("a", 10), ("a", 10), ("b", 3), ("b", 3), ("a", 9)])]
    out, _ = _run(spark, orders, [("p", "w", 5, 0, 1)])
    assert _statuses(out) == ["INSUFFICIENT_STOCK", "INSUFFICIENT_STOCK", "SHIPPED", "DUPLICATE", "INSUFFICIENT_STOCK"]
    assert [r["error_message"] for r in out.orderBy("seq").collect()][4] == "Available: 2, Requested: 9"
    assert len(folds) == 1
