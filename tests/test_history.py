"""Lasting tables, resumable refreshes and follow-ups of a run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import as_set, duck, sf_dir
from stockflow.operators import followup
from stockflow.plans import history, incremental, jobs, refresh
from stockflow.sources import store, tables
from stockflow.sources.history import History

NOW = dt.datetime(2026, 1, 1)


def _run(spark, run_id, n, first=1):
    """Made-up tables of one run with n errors."""
    audit = spark.createDataFrame([(run_id, NOW, n, 0, n, 0, 5, "FAILED", None)], tables.schemas.ETL_RUNS)
    errors = spark.createDataFrame([(first + i, f"o{i}", run_id, "STOCK", "m", NOW, False) for i in range(n)], tables.schemas.ORDER_ERRORS)
    return audit, errors, errors.select("run_id", "order_id")


def test_recording_a_run_again_replaces_only_its_rows(spark, scratch):
    audit, errors, _ = _run(spark, "old", 2)
    nameless = errors.limit(1).withColumn("run_id", F.lit(None).cast("string")).withColumn("error_id", F.lit(9).cast("long"))
    kept = history.open_history(spark, scratch, errors.union(nameless), audit)
    for n in (3, 3, 1):
        history.record_runs(kept, *_run(spark, "new", n))
        again = History(spark, scratch)
        counts = {r["run_id"]: (r["errors_logged"], r["unlogged"]) for r in history.compare_runs(again.table(history.AUDIT), again.table(history.ERRORS)).collect()}
        assert counts == {"old": (2, 0), "new": (n, 0), None: (1, None)}
        assert again.table(history.LEDGER).count() == n
        ids = [r[0] for r in again.table(history.ERRORS).select("error_id").collect()]
        assert len(set(ids)) == len(ids)


def test_a_stop_between_tables_leaves_the_version_before(spark, scratch, monkeypatch):
    audit, errors, _ = _run(spark, "old", 2)
    kept = history.open_history(spark, scratch, errors, audit)
    written = []

    def stop_at_second(self, rows, write=History.write_part):
        if len(written) == 1:
            raise KeyboardInterrupt
        written.append(write(self, rows))
        return written[-1]

    with monkeypatch.context() as patch:
        patch.setattr(History, "write_part", stop_at_second)
        with pytest.raises(KeyboardInterrupt):
            history.record_runs(kept, *_run(spark, "new", 3))
    again = History(spark, scratch)
    assert (again.version, again.table(history.ERRORS).count()) == (1, 2)
    history.record_runs(again, *_run(spark, "new", 3))
    assert History(spark, scratch).table(history.ERRORS).count() == 5


def test_batches_resume_after_a_stop_at_any_write(spark, scratch, monkeypatch):
    base = sf_dir("odd")
    feed, stock = tables.order_feed(spark, base), jobs.current_inventory(spark, base)
    monkeypatch.setattr(incremental, "GROUP", 2)
    batches = sorted(r[0] for r in feed.select("batch_no").distinct().collect())[:4]
    expected = as_set(incremental.run_incremental(spark, feed, stock, f"{scratch}/whole", run_ts=NOW, batches=batches).table("outcomes").select("seq", "status", "remaining_stock").collect())
    write, calls = incremental._write_steps, []
    for stop in (1, 6):
        def stopping(df, path, stop=stop):
            calls.append(path)
            write(df, path)
            if len(calls) == stop:
                raise KeyboardInterrupt

        calls.clear()
        monkeypatch.setattr(incremental, "_write_steps", stopping)
        with pytest.raises(KeyboardInterrupt):
            incremental.run_incremental(spark, feed, stock, f"{scratch}/stop{stop}", run_ts=NOW, batches=batches)
        monkeypatch.setattr(incremental, "_write_steps", write)
        again = incremental.run_incremental(spark, feed, stock, f"{scratch}/stop{stop}", run_ts=NOW, batches=batches)
        assert as_set(again.table("outcomes").select("seq", "status", "remaining_stock").collect()) == expected


def test_a_refresh_goes_on_where_it_stopped(spark, scratch, monkeypatch):
    base = sf_dir("odd")
    given = dict(feed=tables.order_feed(spark, base), stock=jobs.current_inventory(spark, base), stored=tables.order_master(spark, base),
                 errors=tables.order_errors(spark, base), run_id="r", run_ts=NOW)
    built, table = [], refresh.Steps.table

    def stopping(self, name, build):
        if not self.done(name):
            built.append(name)
        if name == "top_products" and built.count(name) == 1:
            raise KeyboardInterrupt
        return table(self, name, build)

    monkeypatch.setattr(refresh.Steps, "table", stopping)
    with pytest.raises(KeyboardInterrupt):
        refresh.run_and_refresh(spark, scratch, **given)
    result = refresh.run_and_refresh(spark, scratch, **given)
    assert {name for name in built if built.count(name) > 1} == {"top_products"}
    overview = refresh.warehouse_overview(result)
    assert overview.agg(F.sum("total_orders")).first()[0] == result["orders"].count()
    assert result["errors"].count() == result["errors"].select("error_id").distinct().count()


def test_follow_ups_equal_their_sql(spark):
    base = sf_dir("odd")
    run = jobs.feed_run(spark, base, ("closing",))
    con = duck(base)
    con.execute(f"CREATE VIEW outcomes AS SELECT * FROM read_parquet('{run.folder}/outcomes/*.parquet')")
    con.execute(f"CREATE VIEW closing AS SELECT * FROM read_parquet('{run.folder}/closing/*.parquet')")
    for found, sql in ((followup.changed_resends(run.outcomes), followup.CHANGED_RESENDS_SQL), (followup.reroute_options(run.outcomes, run.closing), followup.REROUTE_OPTIONS_SQL),
                       (jobs.resolve_logged_errors(spark, base), followup.RESOLVE_ERRORS_SQL)):
        wanted = con.execute(sql).fetchall()
        assert wanted and as_set(found.collect()) == as_set(wanted)


def test_declared_defaults_fill_omitted_values(spark):
    store.create_tables(spark, "store_test")
    given = spark.createDataFrame([("a_w", "a", "w", None, -3, None), ("b_w", "b", "w", 0, None, 7)],
                                  "inventory_id string, product_id string, warehouse_id string, quantity_available int, quantity_reserved int, reorder_threshold int")
    store.append_rows(given, "store_test", "inventory", NOW)
    store.create_tables(spark, "store_test")  # leaves the rows alone
    found = spark.table("store_test.inventory").orderBy("product_id").collect()
    assert [tuple(r)[3:] for r in found] == [(0, -3, 50, NOW), (0, 0, 7, NOW)]
    errors = store.append_rows(spark.createDataFrame([(1, "o")], "error_id long, order_id string"), "store_test", "order_errors", NOW).first()
    assert (errors["resolved"], errors["occurred_at"], errors["run_id"]) == (False, NOW, None)
    spark.sql("DROP DATABASE store_test CASCADE")
