import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from helpers import sf_dir
from stockflow.operators import inventory, publish
from stockflow.plans import jobs
from stockflow.schemas import ORDER_FEED
from stockflow.sources import layout, tables
from stockflow.sources.csv_orders import read_orders_csv

HEADER = "seq,batch_no,order_id,customer_id,product_id,quantity,unit_price,warehouse_id,order_date,received_at,source"


def test_csv_keeps_nulls_blanks_and_odd_text(spark, scratch):
    # Made-up order lines for the test, including padded, blank and quoted ids.
    lines = [
        HEADER,
        '1,1,"A-1","C ","P","3","1.50","WH-N1",2025-01-01 10:00:00.000000,2025-01-01 10:00:01.000000,"api"',
        '2,1,"","\t","P ",,0.00," ",,2025-01-01 10:00:02.123456,"csv"',
        '3,2,,"say ""hi"""," ",ten,-1.25,"wh-n1",2025-01-02 00:00:00.000000,2025-01-02 00:00:00.000000,"queue"',
    ]
    path = f"{scratch}/drop"
    import os
    os.makedirs(path)
    with open(f"{path}/orders.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    got = {r["seq"]: r for r in read_orders_csv(spark, path).collect()}
    assert got[1]["customer_id"] == "C " and got[1]["quantity"] == 3 and got[1]["unit_price"] == D("1.50")
    assert got[1]["order_date"] == dt.datetime(2025, 1, 1, 10)
    assert got[2]["order_id"] == "" and got[2]["customer_id"] == "\t" and got[2]["product_id"] == "P "
    assert got[2]["quantity"] is None and got[2]["warehouse_id"] == " " and got[2]["order_date"] is None
    assert got[2]["received_at"] == dt.datetime(2025, 1, 1, 10, 0, 2, 123456)
    assert got[3]["order_id"] is None and got[3]["customer_id"] == 'say "hi"' and got[3]["product_id"] == " "
    assert got[3]["quantity"] is None and got[3]["unit_price"] == D("-1.25")


def test_csv_schema_is_declared(spark, scratch):
    import os
    os.makedirs(f"{scratch}/d")
    with open(f"{scratch}/d/x.csv", "w") as f:
        f.write(HEADER + "\n")
    assert read_orders_csv(spark, f"{scratch}/d").schema.simpleString() == ORDER_FEED.simpleString()


def test_refresh_replaces_whole_records(spark):
    schema = ("load_seq long, product_id string, warehouse_id string, quantity_available int, "
              "quantity_reserved int, reorder_threshold int, loaded_at timestamp_ntz")
    t = dt.datetime(2025, 1, 1)
    loads = spark.createDataFrame([(1, "A", "W", 5, 0, 9, t), (2, "A", "W", 9, None, 3, t),
                                   (2, "A", "W", 9, None, 3, t), (3, "a", "W", 1, 0, 1, t)], schema)
    got = {(r["product_id"], r["warehouse_id"]): r for r in inventory.refresh_inventory(loads).collect()}
    assert set(got) == {("A", "W"), ("a", "W")}
    assert (got[("A", "W")]["quantity_available"], got[("A", "W")]["quantity_reserved"]) == (9, None)
    assert got[("A", "W")]["inventory_id"] == "A_W" and got[("A", "W")]["effective_available"] is None
    current = inventory.refresh_inventory(loads)
    later = spark.createDataFrame([(4, "a", "W", 7, 0, 2, t)], schema)
    merged = {r["product_id"]: r["quantity_available"] for r in inventory.refresh_inventory(later, current).collect()}
    assert merged == {"A": 9, "a": 7}


LIMITS = {"order_id": 50, "customer_id": 50, "product_id": 50, "warehouse_id": 20}


def _breaks_row_rules(r):
    if any(r[c] is None for c in ("order_id", "customer_id", "product_id", "warehouse_id", "quantity", "unit_price")):
        return True
    return r["quantity"] <= 0 or r["unit_price"] <= 0 or any(len(r[c]) > n for c, n in LIMITS.items())


def _python_publish(outcomes):
    """Row rules and the one-row-per-id pick, written plainly."""
    limits = LIMITS
    clean = []
    for r in outcomes:
        if any(r[c] is None for c in ("order_id", "customer_id", "product_id", "warehouse_id", "quantity",
                                      "unit_price")):
            continue
        if r["quantity"] <= 0 or r["unit_price"] <= 0:
            continue
        if any(len(r[c]) > n for c, n in limits.items()):
            continue
        clean.append(r)
    by_id = {}
    for r in clean:
        by_id.setdefault(r["order_id"], []).append(r)
    out = {}
    for oid, rs in by_id.items():
        acc = [r for r in rs if r["committed"]]
        if acc:
            out[oid] = acc[0]
        elif len(rs) == 1:
            out[oid] = rs[0]
    return out


def test_publish_and_merge(spark):
    base = sf_dir("odd")
    run = jobs.feed_run(spark, base)
    outcomes = [r.asDict() for r in run.outcomes.collect()]
    expected = _python_publish(outcomes)
    published, quarantined = publish.publish_orders(run.outcomes, jobs.RUN_TS)
    got = {r["order_id"]: r for r in published.collect()}
    assert set(got) == set(expected)
    for oid, e in expected.items():
        assert (got[oid]["status"], got[oid]["quantity"], got[oid]["total_amount"]) == (
            e["status"], e["quantity"], e["total_amount"])
        assert got[oid]["order_date"] == (e["order_date"] or jobs.RUN_TS)
    assert quarantined.count() == sum(_breaks_row_rules(r) for r in outcomes)
    stored = jobs.tables.order_master(spark, base)
    merged = publish.merge_into_orders(stored, published, jobs.RUN_TS)
    ids = [r["order_id"] for r in merged.select("order_id").collect()]
    assert len(ids) == len(set(ids))
    stored_ids = {r["order_id"] for r in stored.select("order_id").collect()}
    incoming = {k for k, v in expected.items() if v["status"] != "DUPLICATE"}
    assert set(ids) == stored_ids | incoming


def test_inventory_table_upsert_keeps_unloaded_keys(spark, scratch):
    schema = ("load_seq long, product_id string, warehouse_id string, quantity_available int, "
              "quantity_reserved int, reorder_threshold int, loaded_at timestamp_ntz")
    t = dt.datetime(2025, 1, 1)
    first = spark.createDataFrame([(1, "A", "W", 5, 0, 9, t), (2, "B", "W", 7, 1, 3, t)], schema)
    second = spark.createDataFrame([(3, "B", "W", None, 0, 4, t), (4, "C", "W", 2, 0, 1, t)], schema)
    table = f"{scratch}/inventory"
    inventory.upsert_inventory_table(spark, first, table)
    merged = {r["product_id"]: (r["quantity_available"], r["reorder_threshold"])
              for r in inventory.upsert_inventory_table(spark, second, table).collect()}
    assert merged == {"A": (5, 9), "B": (None, 4), "C": (2, 1)}


def test_defaults_fill_omitted_columns_only(spark, scratch):
    from stockflow import schemas
    from stockflow.sources import tables

    t = dt.datetime(2026, 7, 1)
    given = spark.createDataFrame([("A", "W", None)], "product_id string, warehouse_id string, reorder_threshold int")
    (row,) = tables.with_defaults(given, "inventory", schemas.INVENTORY, t).collect()
    assert (row["quantity_available"], row["quantity_reserved"], row["reorder_threshold"], row["last_updated"]) == (
        0, 0, None, t)
    assert row["inventory_id"] is None
    errors = tables.create_if_absent(spark, f"{scratch}/order_errors", schemas.ORDER_ERRORS)
    assert errors.count() == 0 and errors.columns == [f.name for f in schemas.ORDER_ERRORS.fields]
    (init,) = inventory.inventory_init(spark.createDataFrame([("P", "W", 5, 2)], "product_id string, "
                                       "warehouse_id string, quantity_available int, reorder_threshold int"),
                                       t).collect()
    assert (init["inventory_id"], init["quantity_reserved"], init["last_updated"]) == ("P_W", 0, t)


def test_every_order_key_opens_a_part_of_the_files(spark, scratch):
    orders = tables.order_master(spark, sf_dir("sf0.01"))
    layout.write_orders_layout(orders, scratch, files=128)
    total = spark.read.parquet(f"{scratch}/files").count()
    assert total > 100 and spark.read.parquet(f"{scratch}/orders").count() == orders.count()
    share = {}
    for column in layout.ORDER_KEYS:
        values = [r[0] for r in orders.select(column).distinct().orderBy(column).collect()]
        value = F.lit(values[len(values) // 3])
        files = layout.files_for(spark, scratch, **{column: (value, value)})
        # No file with such a row is left out.
        assert {r[0] for r in spark.read.parquet(f"{scratch}/orders").filter(F.col(column) == value)
                .select("_metadata.file_name").distinct().collect()} <= set(files)
        share[column] = len(files) / total
    # 128 files are 7 bits of the curve: three for customers, one for each other column.
    # A bit halves the files; those across a border of ranges come on top.
    assert share["customer_id"] <= 0.25 and max(share.values()) <= 0.75, share
