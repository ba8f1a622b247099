import pytest

from helpers import rows, sf_dir
from serial_model import current_stock, replay_moves
from stockflow.operators import inventory, moves
from stockflow.plans import jobs

STOCK_SCHEMA = "product_id string, warehouse_id string, quantity_available int, quantity_reserved int"
MOVE_SCHEMA = "move_id long, product_id string, warehouse_id string, move_type string, quantity int"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_matches_serial_model(spark, scale):
    base = sf_dir(scale)
    stock = current_stock(rows(base, "stock_loads"))
    closing, refused, _ = replay_moves(rows(base, "stock_moves"), stock)
    got = {(r["product_id"], r["warehouse_id"]): r for r in jobs.apply_stock_moves(spark, base).collect()}
    assert set(got) == set(closing)
    for key, s in closing.items():
        r = got[key]
        assert (r["quantity_available"], r["quantity_reserved"], r["refused_reservations"]) == (
            s["quantity_available"], s["quantity_reserved"], refused[key]), key
    # Reservations on their own: only RESERVE moves are replayed.
    reserves_only = [m for m in rows(base, "stock_moves") if m["move_type"] == "RESERVE"]
    _, _, granted = replay_moves(reserves_only, stock)
    reserve = {r["move_id"]: r["granted"] for r in jobs.stock_reserve(spark, base).collect()}
    assert reserve == granted


def _serial_fulfil_only(move_rows, stock):
    """FULFIL moves one by one; each field moves on its own and a null
    field stays null."""
    stock = {k: dict(v) for k, v in stock.items()}
    for m in sorted(move_rows, key=lambda r: r["move_id"]):
        s = stock.get((m["product_id"], m["warehouse_id"]))
        q = m["quantity"]
        if s is None or m["move_type"] != "FULFIL" or q is None:
            continue
        if s["quantity_available"] is not None:
            s["quantity_available"] -= q
        if s["quantity_reserved"] is not None:
            s["quantity_reserved"] = max(0, s["quantity_reserved"] - q)
    return stock


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fulfil_closed_form_matches_serial_model(spark, scale):
    base = sf_dir(scale)
    expected = _serial_fulfil_only(rows(base, "stock_moves"), current_stock(rows(base, "stock_loads")))
    got = {(r["product_id"], r["warehouse_id"]): (r["quantity_available"], r["quantity_reserved"])
           for r in jobs.stock_fulfil(spark, base).collect()}
    assert got == {k: (v["quantity_available"], v["quantity_reserved"]) for k, v in expected.items()}


def test_fulfil_with_negative_quantities_and_small_chunks(spark):
    inv = spark.createDataFrame([("A", "W", 3, 1), ("B", "W", 5, -1), ("C", "W", 4, None)], STOCK_SCHEMA)
    mv = [(1, "A", "W", "FULFIL", 5), (2, "B", "W", "FULFIL", -3), (3, "B", "W", "FULFIL", 2),
          (4, "A", "W", "FULFIL", -4), (5, "B", "W", "FULFIL", 9), (6, "C", "W", "FULFIL", 1),
          (7, "B", "W", "FULFIL", -2), (8, "X", "W", "FULFIL", 1), (9, "A", "W", "fulfil", 1)]
    moves_df = spark.createDataFrame(mv, MOVE_SCHEMA)
    stock = {(p, w): {"quantity_available": a, "quantity_reserved": r} for p, w, a, r in inv.collect()}
    expected = _serial_fulfil_only([dict(zip(["move_id", "product_id", "warehouse_id", "move_type", "quantity"], m))
                                    for m in mv], stock)
    for chunk in (1, 2, 1 << 20):
        got = {(r["product_id"], r["warehouse_id"]): (r["quantity_available"], r["quantity_reserved"])
               for r in inventory.stock_fulfil(inv, moves_df, chunk=chunk).collect()}
        assert got == {k: (v["quantity_available"], v["quantity_reserved"]) for k, v in expected.items()}


def test_unchecked_fulfil_goes_negative(spark):
    inv = spark.createDataFrame([("A", "W", 3, 1)], STOCK_SCHEMA)
    mv = spark.createDataFrame([(1, "A", "W", "FULFIL", 5)], MOVE_SCHEMA)
    (r,) = inventory.stock_fulfil(inv, mv).collect()
    assert (r["quantity_available"], r["quantity_reserved"]) == (-2, 0)


def test_restock_counts_exact_type_only(spark):
    inv = spark.createDataFrame([("A", "W", 3, 1), ("B", "W", None, 0)], STOCK_SCHEMA)
    mv = spark.createDataFrame([(1, "A", "W", "RESTOCK", 5), (2, "A", "W", "restock", 50),
                                (3, "A", "W", "RESTOCK", -2), (4, "B", "W", "RESTOCK", 5),
                                (5, "A", "W", "RESTOCK", None)], MOVE_SCHEMA)
    got = {r["product_id"]: r["quantity_available"] for r in inventory.stock_restock(inv, mv).collect()}
    assert got == {"A": 6, "B": None}


def test_reserve_all_or_nothing(spark):
    inv = spark.createDataFrame([("A", "W", 10, 2)], STOCK_SCHEMA)
    mv = spark.createDataFrame([(1, "A", "W", "RESERVE", 5), (2, "A", "W", "RESERVE", 9),
                                (3, "A", "W", "RESERVE", 3), (4, "A", "W", "RESERVE", None),
                                (5, "Z", "W", "RESERVE", 1)], MOVE_SCHEMA)
    got = {r["move_id"]: (r["granted"], r["reserved_after"]) for r in moves.stock_reserve(mv, inv).collect()}
    assert got == {1: (True, 7), 2: (False, 7), 3: (True, 10), 4: (None, None), 5: (None, None)}
