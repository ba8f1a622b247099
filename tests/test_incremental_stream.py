import pytest
from pyspark.sql import functions as F

from helpers import sf_dir
from stockflow.operators import audit, moves
from stockflow.operators.orders import order_reject
from stockflow.plans import jobs
from stockflow.plans.incremental import run_incremental
from stockflow.sources import tables
from stockflow.streaming import moves_stream, order_stream

COLS = ["seq", "order_id", "status", "result", "remaining_stock", "total_amount"]


def _key(rows):
    return sorted(tuple(r) for r in rows)


@pytest.fixture(scope="module")
def small(spark):
    """The smallest tables and their whole-feed run."""
    base = sf_dir("sf0.001")
    run = jobs.feed_run(spark, base)
    return base, run


def test_batches_with_resume_equal_one_run(spark, small, scratch):
    base, run = small
    feed = tables.order_feed(spark, base)
    inv = jobs.current_inventory(spark, base)
    state_dir = f"{scratch}/state"
    batches = sorted(r[0] for r in feed.select("batch_no").distinct().collect())
    # Batches 1 and 2 arrive and run one at a time, then batch 3 alone.
    run_incremental(spark, feed, inv, state_dir, run_ts=jobs.RUN_TS, batches=[1])
    run_incremental(spark, feed, inv, state_dir, run_ts=jobs.RUN_TS, batches=[2])
    first = run_incremental(spark, feed, inv, state_dir, run_ts=jobs.RUN_TS, batches=[1, 2, 3])
    assert first.committed_steps() == [1, 2, 3]
    # A new runner over the same folder resumes at batch 4 and redoes nothing.
    state = run_incremental(spark, feed, inv, state_dir, run_ts=jobs.RUN_TS)
    assert state.committed_steps() == batches
    got = state.table("outcomes")
    assert got.count() == feed.count()
    assert _key(got.select(*COLS).collect()) == _key(run.outcomes.select(*COLS).collect())
    audit_rows = state.table("audit").collect()
    # The stock kept after batch 2 equals a fresh run of batches 1 and 2 alone.
    from stockflow.operators import allocation
    first_two = allocation.process_orders(feed.filter("batch_no <= 2"), inv)
    direct = _key(allocation.closing_inventory(inv, first_two)
                  .select("product_id", "warehouse_id", "quantity_available", "quantity_reserved").collect())
    kept = _key(state.stock_after(2).select("product_id", "warehouse_id", "quantity_available",
                                            "quantity_reserved").collect())
    assert kept == direct
    assert sorted(r["run_id"] for r in audit_rows) == sorted(f"batch-{b}" for b in batches)
    summary = {r["batch_no"]: r for r in audit.batch_summary(got).collect()}
    for a in audit_rows:
        s = summary[int(a["run_id"].split("-")[1])]
        assert (a["total_input"], a["total_success"], a["total_failed"], a["total_skipped"]) == (
            s["total"], s["success"], s["failed"], s["skipped"])


def _write_parts(df, folder, key, parts, which):
    """Write the ``which`` parts of ``df`` (cut into ``parts`` ranges of
    ``key``) as one file each into ``folder``, in ``key`` order."""
    import os
    import shutil
    import time

    lo, hi = df.select(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    os.makedirs(folder, exist_ok=True)
    for i in which:
        part = df.filter((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        tmp = f"{folder}_part{i}"
        part.coalesce(1).write.parquet(tmp)
        (name,) = [n for n in os.listdir(tmp) if n.endswith(".parquet")]
        shutil.copy(os.path.join(tmp, name), os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)
    return folder


def _split(df, folder, key, parts):
    return _write_parts(df, folder, key, parts, range(parts))


def test_stream_with_restart_equals_batch(spark, small, scratch):
    base, run = small
    feed = tables.order_feed(spark, base)
    inv = jobs.current_inventory(spark, base)
    src = f"{scratch}/feed"
    work = f"{scratch}/stream"

    def start():
        stream = order_stream.read_order_stream(spark, src, max_files_per_trigger=1)
        return order_stream.start_fulfilment_stream(spark, stream, inv, work, run_id="RUN-S")

    # The first two files arrive; the query drains them and stops.
    _write_parts(feed, src, "seq", 4, [0, 1])
    start().awaitTermination()
    assert len(order_stream.stream_state(spark, work, inv).committed_steps()) == 2
    # The rest arrive; the restarted query continues from its checkpoint.
    _write_parts(feed, src, "seq", 4, [2, 3])
    start().awaitTermination()
    start().awaitTermination()
    state = order_stream.stream_state(spark, work, inv)
    assert len(state.committed_steps()) == 4
    got = state.table("outcomes")
    assert got.count() == feed.count()
    assert _key(got.select(*COLS).collect()) == _key(run.outcomes.select(*COLS).collect())
    alerts = _key(state.table("alerts").drop("step").collect())
    assert alerts == _key(run.alerts.collect())
    summary = {r["batch_no"]: tuple(r)[1:5] for r in order_stream.batch_summaries(state).collect()}
    batch = {r["batch_no"]: tuple(r)[1:5] for r in audit.batch_summary(run.outcomes).collect()}
    assert summary == batch
    by_day = _key(order_stream.shipped_by_day(state).collect())
    assert by_day == _key(audit.shipped_revenue_by_day(run.outcomes).collect())


def test_quarantine_stream_equals_reject(spark, scratch):
    base = sf_dir("sf0.001")
    feed = tables.order_feed(spark, base)
    src = _split(feed, f"{scratch}/feed", "seq", 3)
    for _ in range(2):
        order_stream.start_quarantine_stream(
            spark, order_stream.read_order_stream(spark, src, max_files_per_trigger=1),
            f"{scratch}/q").awaitTermination()
    got = spark.read.parquet(f"{scratch}/q/quarantine")
    assert _key(got.collect()) == _key(order_reject(feed).collect())


def test_moves_stream_equals_replay(spark, scratch):
    base = sf_dir("sf0.01")
    mv = tables.stock_moves(spark, base)
    inv = jobs.current_inventory(spark, base)
    src = _split(mv, f"{scratch}/moves", "move_id", 3)
    for _ in range(2):
        moves_stream.start_moves_stream(
            spark, moves_stream.read_moves_stream(spark, src, max_files_per_trigger=1), inv,
            f"{scratch}/ms").awaitTermination()
    got = moves_stream.current_stock(spark, f"{scratch}/ms", inv)
    assert _key(got.collect()) == _key(moves.apply_stock_moves(mv, inv).collect())


def test_batches_out_of_seq_order_match_serial_batches(spark, scratch):
    """Batch numbers that do not follow seq: each batch still starts from the
    stock and ids the earlier batches left."""
    import datetime as dt
    from decimal import Decimal as D

    from serial_model import process

    rows = []
    for i in range(1, 61):
        batch = 1 + (i * 7) % 3
        oid = f"O{i % 17}"
        rows.append((i, batch, oid, "C", "A" if i % 3 else "B", 1 + i % 4, D("1.50"), "W",
                     dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), "api"))
    schema = ("seq long, batch_no int, order_id string, customer_id string, product_id string, quantity int, "
              "unit_price decimal(12,2), warehouse_id string, order_date timestamp_ntz, "
              "received_at timestamp_ntz, source string")
    feed = spark.createDataFrame(rows, schema)
    inv = spark.createDataFrame([("A", "W", 30, 0, 5), ("B", "W", 12, 1, 5)],
                                "product_id string, warehouse_id string, quantity_available int, "
                                "quantity_reserved int, reorder_threshold int")
    state = run_incremental(spark, feed, inv, f"{scratch}/s", run_ts=jobs.RUN_TS)
    got = {r["seq"]: r["status"] for r in state.table("outcomes").collect()}
    stock = {("A", "W"): {"quantity_available": 30, "quantity_reserved": 0, "reorder_threshold": 5},
             ("B", "W"): {"quantity_available": 12, "quantity_reserved": 1, "reorder_threshold": 5}}
    names = ["seq", "batch_no", "order_id", "customer_id", "product_id", "quantity", "unit_price", "warehouse_id"]
    accepted = set()
    want = {}
    for b in (1, 2, 3):
        batch = [dict(zip(names, r[:8])) for r in rows if r[1] == b]
        out, stock, accepted = process(batch, stock, accepted)
        want.update({s: o["status"] for s, o in out.items()})
    assert got == want


def test_resubmitted_feed_matches_serial_model(spark):
    from serial_model import current_stock, process

    from helpers import rows as table_rows

    base = sf_dir("odd")
    feed = table_rows(base, "order_feed")
    first, closing, accepted = process(feed, current_stock(table_rows(base, "stock_loads")))
    second, _, _ = process(feed, closing, accepted)
    got = {r["seq"]: (r["status"], r["remaining_stock"]) for r in jobs.fulfil_resubmitted_feed(spark, base).collect()}
    assert got == {s: (o["status"], o["remaining_stock"]) for s, o in second.items()}


def test_ledger_reads_only_the_buckets_of_the_orders(spark, scratch, monkeypatch):
    from stockflow.plans import incremental

    monkeypatch.setattr(incremental, "MERGE", 3)
    monkeypatch.setattr(incremental, "BUCKET_IDS", 20)
    before = spark.createDataFrame([("old-0",), (None,)], "order_id string")
    accepted = {"old-0"}
    for step in range(1, 14):
        # A new object each time, as after a restart; it knows only what was committed.
        state = incremental.FulfilmentState(spark, f"{scratch}/state", None, before)
        ids = [f"{step}-{i}" for i in range(40 if step != 5 else 0)]
        state.write("ledger", spark.createDataFrame([(i, step) for i in ids], "order_id string, step long"))
        if step == 8:
            # A stop before the commit: the step is written again.
            state._merge_ledger([*state.committed_steps(), step])
            state = incremental.FulfilmentState(spark, f"{scratch}/state", None, before)
            state.write("ledger", spark.createDataFrame([(i, step) for i in ids], "order_id string, step long"))
        state.commit([step])
        accepted |= set(ids)
    state = incremental.FulfilmentState(spark, f"{scratch}/state", None, before)
    everything = spark.createDataFrame([(i,) for i in [*accepted, "new"]], "order_id string")
    assert sorted(r[0] for r in state.ledger_for(everything).collect()) == sorted(accepted)
    few = spark.createDataFrame([("old-0",), ("2-7",), ("new",), (None,)], "order_id string")
    read = {r[0] for r in state.ledger_for(few).collect()}
    # The last step is read whole, of the others only the buckets of four ids.
    assert {"old-0", "2-7"} <= read <= accepted and len(read) < len(accepted) / 2
