from decimal import Decimal as D

from helpers import rows, sf_dir
from serial_model import blank, messages
from stockflow.operators import orders
from stockflow.plans import jobs

FEED_SCHEMA = ("seq long, batch_no int, order_id string, customer_id string, product_id string, quantity int, "
               "unit_price decimal(12,2), warehouse_id string, order_date timestamp_ntz, "
               "received_at timestamp_ntz, source string")


def _feed(spark, records):
    full = [(r[0], 1, *r[1:], None, None, "api") for r in records]
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_all_null_row_lists_six_messages(spark):
    feed = _feed(spark, [(1, None, None, None, None, None, None)])
    (row,) = orders.order_validate(feed).collect()
    assert row["messages"] == ["Missing orderId", "Missing customerId", "Missing productId",
                               "Quantity must be > 0 (got: null)", "Unit price must be > 0", "Missing warehouseId"]


def test_blank_ids(spark):
    ids = ["", " ", "\t", "\u2003", "  ", "\u00a0", "\u2007", "\u202f", " x "]
    feed = _feed(spark, [(i, v, "C", "P", 1, D("1.00"), "W") for i, v in enumerate(ids)])
    got = {r["seq"]: r["messages"] for r in orders.order_validate(feed).collect()}
    for i, v in enumerate(ids):
        assert (got[i] == ["Missing orderId"]) == blank(v), repr(v)


def test_warehouse_only_rule_differs_between_validators(spark):
    feed = _feed(spark, [(1, "O", "C", "P", 3, D("2.50"), None)])
    assert orders.order_is_valid(feed).collect()[0]["is_valid"] is True
    assert orders.order_validate(feed).collect()[0]["messages"] == ["Missing warehouseId"]


def test_reject_joins_messages(spark):
    feed = _feed(spark, [(1, "O", None, "P", 2, D("0.00"), "W"), (2, "O2", "C", "P", 1, D("1.00"), "W")])
    got = orders.order_reject(feed).collect()
    assert [(r["seq"], r["status"], r["error_message"]) for r in got] == [
        (1, "INVALID", "Missing customerId; Unit price must be > 0")]


def test_validation_matches_serial_model(spark):
    base = sf_dir("odd")
    feed = rows(base, "order_feed")
    got = {r["seq"]: r["messages"] for r in jobs.order_validate(spark, base).collect()}
    assert len(got) == len(feed)
    for o in feed:
        assert got[o["seq"]] == messages(o)
    valid = {r["seq"]: r["is_valid"] for r in jobs.order_is_valid(spark, base).collect()}
    for o in feed:
        five = [m for m in messages(o) if m != "Missing warehouseId"]
        assert valid[o["seq"]] is (not five)


def test_order_total_and_ingest(spark):
    feed = _feed(spark, [(1, "O", "C", "P", -2, D("3.25"), "W"), (2, "O", "C", "P", None, D("1.00"), "W")])
    got = {r["seq"]: r for r in orders.load_order_feed(feed, jobs.RUN_TS).collect()}
    assert got[1]["total_amount"] == D("-6.50") and got[2]["total_amount"] is None
    assert got[1]["status"] == "PENDING" and got[1]["order_date"] == jobs.RUN_TS
    assert got[1]["processed_at"] is None and got[1]["error_message"] is None


def test_row_constraints(spark):
    feed = _feed(spark, [(1, "x" * 51, " ", "P", 0, D("-1.00"), "W" * 21), (2, "O", "C", "P", 1, D("1.00"), "W"),
                         (3, None, "C", "P", None, D("1.00"), "W")])
    got = {r["seq"]: r["violations"] for r in orders.row_constraints(feed).collect()}
    assert got == {1: ["quantity_not_positive", "unit_price_not_positive", "order_id_too_long",
                       "warehouse_id_too_long"],
                   3: ["order_id_null", "quantity_null"]}


def test_key_constraints_finds_collisions(spark):
    feed = _feed(spark, [(1, "A", "C", "P", 1, D("1.00"), "W"), (2, "A", "C", "P", 1, D("1.00"), "W"),
                         (3, None, "C", "P", 1, D("1.00"), "W"), (4, None, "C", "P", 1, D("1.00"), "W")])
    inv = spark.createDataFrame([("A_B", "C"), ("A", "B_C"), ("X", "Y")], "product_id string, warehouse_id string")
    got = sorted(tuple(r) for r in orders.key_constraints(feed, inv).collect())
    assert got == [("inventory_id", "A_B_C", 2), ("order_id", "A", 2)]


def test_feed_quality_summary(spark):
    base = sf_dir("odd")
    feed = rows(base, "order_feed")
    got = {r["rule"]: (r["n_rows"], r["pct_rows"]) for r in jobs.feed_quality_summary(spark, base).collect()}
    names = {"Missing orderId": "missing_order_id", "Missing customerId": "missing_customer_id",
             "Missing productId": "missing_product_id", "Unit price must be > 0": "bad_unit_price",
             "Missing warehouseId": "missing_warehouse_id"}
    counts = dict.fromkeys(list(names.values()) + ["bad_quantity"], 0)
    for o in feed:
        for m in messages(o):
            counts[names.get(m, "bad_quantity")] += 1
    assert {k: v[0] for k, v in got.items()} == counts
    assert list(got) == ["missing_order_id", "missing_customer_id", "missing_product_id", "bad_quantity",
                         "bad_unit_price", "missing_warehouse_id"]
