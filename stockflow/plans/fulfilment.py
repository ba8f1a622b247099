"""Fulfilment runs: one batch of orders in, all of the run's tables out.

A run validates, de-duplicates and allocates a batch, then writes

* ``outcomes``  one row per input order with its final status,
* ``ledger``    the accepted rows (one per accepted order id),
* ``closing``   the stock snapshot after the batch,
* ``alerts``    reorder alerts,
* ``errors``    error log rows for refused, skipped and failed orders,
* ``audit``     one run audit row,

as Parquet below the run folder, and returns them read back from storage,
so reports on a run never recompute the allocation.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import allocation, audit
from stockflow.operators.inventory import add_restocks

TABLES = ("outcomes", "ledger", "closing", "alerts", "errors", "audit")


@dataclass
class RunTables:
    """The tables of one fulfilment run, read back from ``folder``.

    Tables a run was not asked to write are None.
    """

    folder: str
    outcomes: DataFrame
    ledger: DataFrame | None = None
    closing: DataFrame | None = None
    alerts: DataFrame | None = None
    errors: DataFrame | None = None
    audit: DataFrame | None = None


def read_run(spark: SparkSession, folder: str, derived: tuple[str, ...] = TABLES[1:]) -> RunTables:
    """Open the tables a finished run wrote to ``folder``."""
    found = {name: spark.read.parquet(f"{folder}/{name}") for name in ("outcomes", *derived) if name in TABLES}
    return RunTables(folder, **found)


def run_batch(spark: SparkSession, feed: DataFrame, inventory: DataFrame, folder: str, *,
              ledger_ids: DataFrame | None = None, run_id: str, run_ts: dt.datetime,
              notes: str | None = None, derived: tuple[str, ...] = TABLES[1:],
              restocks: DataFrame | None = None) -> RunTables:
    """Fulfil ``feed`` against ``inventory`` and the ``ledger_ids`` accepted
    before, and write the run's tables to ``folder`` (overwriting a partial
    attempt, so a retried run is idempotent).  ``derived`` names the tables
    written besides ``outcomes``.

    With ``restocks`` (see ``inventory.restock_events``) orders are taken by the
    time they were received, and closing stock holds what was restocked."""
    started = time.monotonic()
    outcomes = allocation.process_orders(feed, inventory, ledger_ids, work_dir=f"{folder}/_rounds",
                                         output=f"{folder}/outcomes", restocks=restocks,
                                         order_cols=() if restocks is None else ("received_at",))
    if restocks is not None:
        inventory = add_restocks(inventory, restocks)
    builders = {
        "ledger": lambda: allocation.ledger_of(outcomes),
        "closing": lambda: allocation.closing_inventory(inventory, outcomes, run_ts),
        "alerts": lambda: allocation.reorder_alerts(outcomes),
        "errors": lambda: audit.error_log(outcomes, run_id, run_ts),
    }
    for name in derived:
        if name in builders:
            builders[name]().write.mode("overwrite").parquet(f"{folder}/{name}")
    if "audit" in derived:
        duration_ms = int((time.monotonic() - started) * 1000)
        (audit.run_audit(outcomes, run_id, run_ts, duration_ms, notes)
         .write.mode("overwrite").parquet(f"{folder}/audit"))
    return read_run(spark, folder, derived)
