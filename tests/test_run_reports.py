"""Reports over a fulfilment run, checked against plain Python over the
serial model's answer for the same orders."""

from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from helpers import rows, sf_dir
from serial_model import current_stock, process
from stockflow.operators import audit, inventory
from stockflow.plans import jobs


@pytest.fixture(scope="module")
def run(spark):
    base = sf_dir("odd")
    feed = rows(base, "order_feed")
    stock = current_stock(rows(base, "stock_loads"))
    expected, closing, _ = process(feed, stock)
    by_seq = {o["seq"]: o for o in feed}
    return jobs.feed_run(spark, base), expected, closing, by_seq, stock


def test_route_positions(run):
    tables, expected, *_ = run
    got = {r["seq"]: (r["result"], r["position"]) for r in audit.batch_route(tables.outcomes, seq_bucket=97).collect()}
    counters = Counter()
    for seq in sorted(expected):
        res = expected[seq]["result"]
        counters[res] += 1
        assert got[seq] == (res, counters[res])


def test_lifecycle_and_error_isolation(run):
    tables, expected, *_ = run
    paths = defaultdict(list)
    for r in audit.order_lifecycle(tables.outcomes).collect():
        paths[r["seq"]].append((r["step"], r["status"], r["processed"]))
    for seq, e in expected.items():
        steps = sorted(paths[seq])
        if e["committed"]:
            assert steps == [(1, "PENDING", False), (2, "PROCESSING", True), (3, e["status"], True)]
        else:
            assert steps == [(1, "PENDING", False), (2, e["status"], False)]
    errors = {r["seq"]: (r["committed"], r["error_message"]) for r in audit.error_isolation(tables.outcomes).collect()}
    assert errors == {s: (e["committed"], e["error_message"]) for s, e in expected.items() if e["status"] == "ERROR"}


def test_error_log_rows(run):
    tables, expected, _, by_seq, _ = run
    types = {"INVALID": "VALIDATION", "NO_INVENTORY_RECORD": "STOCK", "INSUFFICIENT_STOCK": "STOCK",
             "ERROR": "SYSTEM", "DUPLICATE": "DUPLICATE"}
    got = {r["error_id"]: r for r in tables.errors.collect()}
    want = {s: e for s, e in expected.items() if e["status"] in types}
    assert set(got) == set(want)
    for s, e in want.items():
        r = got[s]
        assert r["error_type"] == types[e["status"]]
        assert r["order_id"] == (by_seq[s]["order_id"] if by_seq[s]["order_id"] is not None else "")
        assert r["error_message"] == (e["error_message"] if e["status"] != "DUPLICATE" else "Duplicate order ID")
        assert r["resolved"] is False and r["run_id"] == jobs.FEED_RUN_ID


def test_reconcile_and_ledger_counts(run):
    tables, expected, *_ = run
    (rec,) = audit.reconcile(tables.outcomes).collect()
    accepted = [e for e in expected.values() if e["committed"]]
    assert rec["expected_count"] == len(expected)
    assert rec["processed_count"] == len(accepted)
    assert rec["failed_count"] == sum(e["result"] == "FAILED" for e in expected.values())
    assert rec["expected_revenue"] == sum((e["total_amount"] for e in expected.values()
                                           if e["status"] == "SHIPPED" and e["total_amount"] is not None), D("0"))
    assert rec["actual_revenue"] == sum((e["total_amount"] for e in accepted if e["total_amount"] is not None),
                                        D("0"))
    counts = {r["status"]: r["order_count"] for r in audit.ledger_status_counts(tables.ledger).collect()}
    assert counts == dict(Counter(e["status"] for e in accepted))


def test_closing_and_unmet_demand(run):
    tables, expected, closing, by_seq, stock = run
    got = {(r["product_id"], r["warehouse_id"]): (r["quantity_available"], r["quantity_reserved"])
           for r in tables.closing.collect()}
    assert got == {k: (v["quantity_available"], v["quantity_reserved"]) for k, v in closing.items()}
    short = defaultdict(lambda: [0, 0])
    for s, e in expected.items():
        if e["status"] == "INSUFFICIENT_STOCK":
            o = by_seq[s]
            short[(o["product_id"], o["warehouse_id"])][0] += 1
            short[(o["product_id"], o["warehouse_id"])][1] += o["quantity"]
    rows_ = audit.unmet_demand_by_key(tables.outcomes, tables.closing).collect()
    assert {(r["product_id"], r["warehouse_id"]): (r["refused_orders"], r["units_refused"]) for r in rows_} == {
        k: tuple(v) for k, v in short.items()}
    for r in rows_:
        c = closing[(r["product_id"], r["warehouse_id"])]
        eff = c["quantity_available"] - c["quantity_reserved"]
        assert r["shortfall"] == r["units_refused"] - max(eff, 0)


def test_refusal_causes(run):
    tables, expected, _, by_seq, _ = run
    want = defaultdict(Counter)
    for s, e in expected.items():
        if e["status"] in ("INVALID", "NO_INVENTORY_RECORD", "INSUFFICIENT_STOCK", "ERROR") and not e["committed"]:
            o = by_seq[s]
            key = (o["warehouse_id"], o["order_date"].date() if o["order_date"] else None)
            want[key][e["status"]] += 1
            want[key]["units"] += o["quantity"] if o["quantity"] and o["quantity"] > 0 else 0
    got = {(r["warehouse_id"], r["order_day"]): r for r in audit.refusal_causes_by_day(tables.outcomes).collect()}
    assert set(got) == set(want)
    for k, c in want.items():
        r = got[k]
        assert (r["invalid"], r["no_inventory_record"], r["insufficient_stock"], r["error"], r["units_refused"]) == (
            c["INVALID"], c["NO_INVENTORY_RECORD"], c["INSUFFICIENT_STOCK"], c["ERROR"], c["units"])


def test_health_after_run(run):
    tables, _, closing, _, _ = run
    got = {(r["warehouse_id"], r["stock_health"]): r["n_records"]
           for r in inventory.health_by_warehouse(tables.closing).collect()}
    want = Counter()
    for (p, w), c in closing.items():
        a, r, t = c["quantity_available"], c["quantity_reserved"], c["reorder_threshold"]
        eff = None if a is None or r is None else a - r
        if eff is not None and eff == 0:
            h = "OUT_OF_STOCK"
        elif eff is not None and t is not None and eff <= t:
            h = "REORDER_NOW"
        elif eff is not None and t is not None and eff <= 2 * t:
            h = "LOW_STOCK"
        else:
            h = "HEALTHY"
        want[(w, h)] += 1
    assert got == dict(want)


def test_batch_reports(run):
    tables, expected, _, by_seq, _ = run
    batches = sorted({o["batch_no"] for o in by_seq.values()})
    cum_acc = cum_fail = 0
    cum_rev = D("0")
    per_batch = {r["batch_no"]: r for r in audit.reconcile_per_batch(tables.outcomes).collect()}
    lifetime = {r["batch_no"]: r for r in audit.lifetime_counters(audit.batch_summary(tables.outcomes)).collect()}
    cum = Counter()
    for b in batches:
        rows_b = [(s, e) for s, e in expected.items() if by_seq[s]["batch_no"] == b]
        cum_acc += sum(e["committed"] for _, e in rows_b)
        cum_fail += sum(e["result"] == "FAILED" for _, e in rows_b)
        cum_rev += sum((e["total_amount"] for _, e in rows_b if e["committed"] and e["total_amount"] is not None),
                       D("0"))
        shipped = sum((e["total_amount"] for _, e in rows_b if e["status"] == "SHIPPED"), D("0"))
        r = per_batch[b]
        assert (r["expected_count"], r["processed_count"], r["failed_count"], r["expected_revenue"],
                r["actual_revenue"]) == (len(rows_b), cum_acc, cum_fail, shipped, cum_rev)
        cum.update(e["result"] for _, e in rows_b)
        l_ = lifetime[b]
        assert (l_["total_processed"], l_["total_failed"], l_["total_skipped"]) == (
            cum["SUCCESS"], cum["FAILED"], cum["SKIPPED"])
    by_bw = defaultdict(Counter)
    for s, e in expected.items():
        o = by_seq[s]
        c = by_bw[(o["batch_no"], o["warehouse_id"])]
        c["n"] += 1
        c[e["status"]] += 1
    got = {(r["batch_no"], r["warehouse_id"]): r for r in audit.batch_warehouse_fulfilment(tables.outcomes).collect()}
    assert set(got) == set(by_bw)
    for k, c in by_bw.items():
        r = got[k]
        refused = c["INVALID"] + c["NO_INVENTORY_RECORD"] + c["INSUFFICIENT_STOCK"] + c["ERROR"]
        assert (r["total_orders"], r["shipped"], r["refused"], r["skipped"]) == (
            c["n"], c["SHIPPED"], refused, c["DUPLICATE"])
