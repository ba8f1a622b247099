"""A plain-Python, one-order-at-a-time model of the fulfilment rules.

It walks the orders in seq order with a dict of stock and a set of accepted
ids, exactly as the rules are written, and serves as the brute-force answer
the Spark jobs are tested against.
"""

from __future__ import annotations

from decimal import Decimal

# Characters for which Java's Character.isWhitespace holds: ASCII controls
# tab..carriage return and the four separators, plus Unicode space, line and
# paragraph separators except the no-break spaces U+00A0, U+2007, U+202F.
_WS = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
          "\u2008\u2009\u200a\u2028\u2029\u205f\u3000")


def blank(s):
    return s is None or all(ch in _WS for ch in s)


def messages(o):
    m = []
    if blank(o["order_id"]):
        m.append("Missing orderId")
    if blank(o["customer_id"]):
        m.append("Missing customerId")
    if blank(o["product_id"]):
        m.append("Missing productId")
    if o["quantity"] is None or o["quantity"] <= 0:
        m.append(f"Quantity must be > 0 (got: {'null' if o['quantity'] is None else o['quantity']})")
    if o["unit_price"] is None or o["unit_price"] <= 0:
        m.append("Unit price must be > 0")
    if blank(o["warehouse_id"]):
        m.append("Missing warehouseId")
    return m


def process(orders, stock, ledger=(), restocks=None):
    """orders: dicts in any order; stock: {(product, warehouse): dict}.

    With restocks (dicts of stock moves), events are taken by time, restocks first.

    Returns ({seq: outcome}, closing stock dict, accepted id set)."""
    stock = {k: dict(v) for k, v in stock.items()}
    accepted = set(ledger)
    out = {}
    timeline = sorted(orders, key=lambda r: r["seq"])
    if restocks is not None:
        timeline = sorted([*restocks, *timeline], key=lambda r: r.get("moved_at") or r["received_at"])
    for o in timeline:
        q = o["quantity"]
        if "move_id" in o:
            s = stock.get((o["product_id"], o["warehouse_id"]))
            if s is not None and q is not None and s["quantity_available"] is not None:
                s["quantity_available"] += q
            continue
        total = None if q is None or o["unit_price"] is None else (Decimal(q) * o["unit_price"]).quantize(
            Decimal("0.01"))
        row = {"seq": o["seq"], "order_id": o["order_id"], "total_amount": total, "remaining_stock": None,
               "committed": False, "error_message": None}
        m = messages(o)
        key = (o["product_id"], o["warehouse_id"])
        if m:
            row.update(status="INVALID", error_message="; ".join(m))
        elif o["order_id"] in accepted:
            row.update(status="DUPLICATE")
        elif key not in stock:
            row.update(status="NO_INVENTORY_RECORD",
                       error_message="No inventory record found for product/warehouse combination")
        else:
            s = stock[key]
            a, r, t = s["quantity_available"], s["quantity_reserved"], s["reorder_threshold"]
            if a is None or r is None:
                col = "quantity_available" if a is None else "quantity_reserved"
                row.update(status="ERROR", error_message=f"Unexpected error: {col} is null")
            elif a - r < q:
                row.update(status="INSUFFICIENT_STOCK", error_message=f"Available: {a - r}, Requested: {q}")
            else:
                s["quantity_available"] = a - q
                s["quantity_reserved"] = max(0, r)
                accepted.add(o["order_id"])
                rem = s["quantity_available"] - s["quantity_reserved"]
                row.update(committed=True, remaining_stock=rem)
                if t is None:
                    row.update(status="ERROR", error_message="Unexpected error: reorder_threshold is null")
                else:
                    row.update(status="SHIPPED")
        row["result"] = {"SHIPPED": "SUCCESS", "DUPLICATE": "SKIPPED"}.get(row["status"], "FAILED")
        out[o["seq"]] = row
    return out, stock, accepted


def replay_moves(moves, stock):
    """Serial replay of stock moves; returns (closing dict, {move_id: granted})."""
    stock = {k: dict(v) for k, v in stock.items()}
    refused = {k: 0 for k in stock}
    granted = {}
    for m in sorted(moves, key=lambda r: r["move_id"]):
        key = (m["product_id"], m["warehouse_id"])
        q = m["quantity"]
        kind = m["move_type"]
        s = stock.get(key)
        if kind == "RESERVE":
            granted[m["move_id"]] = None
        if s is None or q is None or kind not in ("RESTOCK", "RESERVE", "FULFIL"):
            continue
        a, r = s["quantity_available"], s["quantity_reserved"]
        if a is None or r is None:
            continue
        if kind == "RESTOCK":
            s["quantity_available"] = a + q
        elif kind == "RESERVE":
            if a - r >= q:
                s["quantity_reserved"] = r + q
                granted[m["move_id"]] = True
            else:
                granted[m["move_id"]] = False
                refused[key] += 1
        else:
            s["quantity_available"] = a - q
            s["quantity_reserved"] = max(0, r - q)
    return stock, refused, granted


def current_stock(loads):
    """Latest load per exact stock key."""
    stock = {}
    for r in sorted(loads, key=lambda r: r["load_seq"]):
        stock[(r["product_id"], r["warehouse_id"])] = dict(r)
    return stock
