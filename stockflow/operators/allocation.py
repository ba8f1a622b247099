"""Greedy stock allocation of raw orders in arrival order.

Rules, applied to each order in ``seq`` order; the first that applies wins:

1. INVALID: a validation rule is broken (see ``functions.validation``).
2. DUPLICATE: an earlier *accepted* order has the same order_id (in this
   batch, or in the ledger of ids accepted before).  Refused ids can retry.
3. NO_INVENTORY_RECORD: no stock record for the exact (product, warehouse).
4. ERROR (not committed): the record's available or reserved is null.
5. INSUFFICIENT_STOCK: available - reserved < quantity.  Nothing is taken,
   so a later, smaller order on the same key can still ship.
6. Accepted: available drops by quantity and reserved becomes
   max(0, reserved).  Status SHIPPED, or ERROR (committed: stock is taken
   and the id blocks repeats) when the record's reorder threshold is null.

How it runs on Spark
--------------------
Stock is state per stock key and acceptance is state per order id; each
affects the other, so no single partitioning covers both.

* The stock state is a fold per key, in order (see ``stock_fold``).  A key with a
  huge share of the orders is cut into segments that are judged in parallel.
* Cross-key repeats of an id are settled by iteration: fold with the current
  DUPLICATE flags, recompute the flags from the accepted rows (an order is a
  duplicate iff an accepted row with its id has a smaller seq), and repeat
  until no changed flag changes what ships.  The fold also tells how much stock a
  flagged order would have met.  So a refused order that is sent again, and would be
  refused again, needs no further fold.  Only keys where another order would ship
  are folded again; each round writes just those keys' rows as a new layer, which also
  cuts lineage, so a round costs the changed keys, not the whole batch.  The earliest wrong
  flag is always fixed by the next round, so the loop ends with the exact
  serial answer; it is never cut short.
* Invalid rows take part in no join: they get their status at once.  Ledger
  duplicates and rows without a usable stock record skip the fold.

Restocks can arrive in between: they are further events of the fold.
"""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import logging
import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import ntz
from stockflow.functions import status as S
from stockflow.functions.validation import is_valid_all_rules, validation_messages
from stockflow.operators.inventory import inventory_id
from stockflow.operators.orders import order_total
from stockflow.operators.stock_fold import fold_stock
from stockflow.schemas import STOCK_KEY
from stockflow.session import new_work_dir, remove_own_folder, replace_partitions

log = logging.getLogger(__name__)

# Asked for instead of its quantity by an order that may not ship: more than any stock.
NEVER = 1 << 60


def _order(order_cols: tuple[str, ...]) -> F.Column:
    """Processing order: ``seq``, or (*order_cols, seq) compared in turn."""
    if not order_cols:
        return F.col("seq")
    return F.struct(*[F.col(c) for c in order_cols], F.col("seq"))


def _annotate(feed: DataFrame, inventory: DataFrame, ledger_ids: DataFrame | None) -> DataFrame:
    """Ledger membership, stock record and repeated-id markers of valid orders.

    The tables looked up have one row per key, so each is hashed and no order is
    sorted; an order_id or stock key with a huge share of the orders does no harm.
    """
    stock = inventory.select(
        *STOCK_KEY,
        F.col("quantity_available").alias("_avail0"),
        F.col("quantity_reserved").alias("_res0"),
        F.col("reorder_threshold").alias("_threshold"),
        F.lit(True).alias("_has_stock"))
    # Orders and ledger are counted together, so only ids that can make a
    # duplicate are left to look up: those that come twice or were accepted before.
    ids = feed.select("order_id", F.lit(1).alias("_order"))
    if ledger_ids is not None:
        ids = ids.unionByName(ledger_ids.select("order_id", F.lit(None).cast("int").alias("_order")))
    orders = F.count("_order")
    seen = (ids.groupBy("order_id").agg(orders.alias("_orders"), (F.count("*") > orders).alias("_in_ledger"))
            .filter((F.col("_orders") > 1) | ((F.col("_orders") > 0) & F.col("_in_ledger"))))
    return (feed.join(seen.hint("shuffle_hash"), "order_id", "left")
            .join(stock.hint("shuffle_hash"), STOCK_KEY, "left")
            .withColumn("_has_stock", F.coalesce("_has_stock", F.lit(False)))
            .withColumn("_in_ledger", F.coalesce("_in_ledger", F.lit(False)))
            .withColumn("_repeated", F.coalesce(F.col("_orders") > 1, F.lit(False)))
            .withColumn("_eligible", ~F.col("_in_ledger") & F.col("_has_stock")
                        & F.col("_avail0").isNotNull() & F.col("_res0").isNotNull())
            .drop("_orders"))


def _contested(eligible: DataFrame, folder: str, order_cols: tuple[str, ...]) -> DataFrame:
    """Mark eligible orders that come after another one with their id.

    Few ids repeat, so their orders alone are joined and written to ``folder``.
    """
    repeated = eligible.filter("_repeated")
    first = repeated.groupBy("order_id").agg(F.min(_order(order_cols)).alias("_first"))
    marked = _materialize(repeated.join(first, "order_id").withColumn("_duplicate", _order(order_cols) > F.col("_first")).drop("_first"), folder)
    return eligible.filter(~F.col("_repeated")).withColumn("_duplicate", F.lit(False)).unionByName(marked)


def _first_accepted(folded: DataFrame, order_cols: tuple[str, ...]) -> DataFrame:
    """Earliest accepted position per repeated id."""
    return (folded.filter(F.col("accepted") & F.col("_repeated"))
            .groupBy("order_id").agg(F.min(_order(order_cols)).alias("_accepted_at")))


def _materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` once and read it back: cuts lineage with one computation
    (a reliable ``checkpoint()`` would compute its input twice)."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


class _Layers:
    """Fold results kept as layers: layer 0 folds every key, layer k holds
    only the keys refolded in round k.  For each key the latest layer that
    holds it is current, so a round writes only the keys it refolded."""

    def __init__(self, first: DataFrame):
        self.layers = [first.withColumn("_layer", F.lit(0))]
        self.overrides: list[DataFrame] = []

    def add(self, round_no: int, keys: DataFrame, rows: DataFrame) -> None:
        self.overrides.append(keys.withColumn("_layer", F.lit(round_no)))
        self.layers.append(rows.withColumn("_layer", F.lit(round_no)))

    def current(self) -> DataFrame:
        """Current rows."""
        rows = functools.reduce(DataFrame.unionByName, self.layers)
        if not self.overrides:
            return rows.drop("_layer")
        latest = functools.reduce(DataFrame.unionByName, self.overrides).groupBy(*STOCK_KEY).agg(F.max("_layer").alias("_latest"))
        return (rows.join(latest, STOCK_KEY, "left")
                .filter(F.coalesce(F.col("_latest"), F.lit(0)) == F.col("_layer"))
                .drop("_layer", "_latest"))


def _folded(orders: DataFrame, restocks: DataFrame | None, folder: str, order_cols: tuple[str, ...]) -> DataFrame:
    """Verdicts of ``orders``, written to ``folder``; ``restocks`` of their keys arrive in between.

    Orders flagged ``_duplicate`` take nothing, but get the stock that was there.
    """
    events = orders.withColumn("_asked", F.col("quantity")).withColumn("quantity", F.when(F.col("_duplicate"), F.lit(NEVER)).otherwise(F.col("quantity")))
    if restocks is None:
        return _materialize(fold_stock(events, f"{folder}-keys", order_cols).drop("quantity", "_restock"), folder)
    events = (events.withColumn("_restock", F.lit(False))
              .unionByName(restocks.withColumn("_restock", F.lit(True)), allowMissingColumns=True))
    return _materialize(fold_stock(events, f"{folder}-keys", order_cols).filter(~F.col("_restock")).drop("quantity", "_restock"), folder)


def _settle(eligible: DataFrame, restocks: DataFrame | None, work_dir: str, order_cols: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Fold and re-flag until no flag changes what ships.

    Returns the fold's verdicts of the eligible rows whose id is not repeated, and
    of those whose id is, the latter with their final ``_duplicate`` flag.
    """
    # First guess: every repeated id ships on its first eligible row, so all
    # its later rows are duplicates.  Any guess settles to the same
    # answer; a good one saves rounds.
    started = time.monotonic()
    first = _folded(_contested(eligible, f"{work_dir}/contested", order_cols), restocks, f"{work_dir}/folded-0", order_cols)
    log.info("first fold written in %.2f s", time.monotonic() - started)
    layers = _Layers(first)
    # Few ids repeat, and the rounds look at their rows only, so these get tables of their own.
    repeats = _Layers(_materialize(first.filter("_repeated"), f"{work_dir}/repeats-0"))
    # Each round mends at least the earliest wrong flag, so this ends.
    for round_no in itertools.count(1):
        tried = repeats.current()
        flagged = (tried.drop("_duplicate").join(_first_accepted(tried, order_cols), "order_id", "left")
                   .withColumn("_duplicate", F.coalesce(F.col("_accepted_at") < _order(order_cols), F.lit(False))).drop("_accepted_at"))
        flagged = _materialize(flagged, f"{work_dir}/flagged-{round_no}")
        # Orders that shipped though they are duplicates, or did not though they are none and there was stock.
        wrong = F.when(F.col("_duplicate"), F.col("accepted")).otherwise(~F.col("accepted") & (F.col("available_before") >= F.col("_asked")))
        dirty = _materialize(flagged.filter(wrong).select(*STOCK_KEY).distinct(), f"{work_dir}/changed-{round_no}")
        if dirty.isEmpty():
            log.info("allocation settled after %d fold rounds, %.2f s", round_no, time.monotonic() - started)
            return layers.current().filter(~F.col("_repeated")), flagged
        duplicates = flagged.filter("_duplicate").join(dirty, STOCK_KEY, "left_semi").select("seq", "_duplicate")
        refold = (eligible.join(dirty, STOCK_KEY, "left_semi").join(duplicates, "seq", "left")
                  .withColumn("_duplicate", F.coalesce("_duplicate", F.lit(False))))
        again = None if restocks is None else restocks.join(dirty, STOCK_KEY, "left_semi")
        # The fold reads its events several times, so the joins above are done once.
        refold = _materialize(refold, f"{work_dir}/refold-{round_no}")
        rows = _folded(refold, again, f"{work_dir}/folded-{round_no}", order_cols)
        layers.add(round_no, dirty, rows)
        repeats.add(round_no, dirty, rows.filter("_repeated"))
        log.info("round %d: refolded changed keys after %.2f s", round_no, time.monotonic() - started)


def _null_stock_column() -> F.Column:
    return (F.when(F.col("_avail0").isNull(), F.lit("quantity_available"))
            .when(F.col("_res0").isNull(), F.lit("quantity_reserved"))
            .when(F.col("_threshold").isNull(), F.lit("reorder_threshold")))


def process_orders(feed: DataFrame, inventory: DataFrame, ledger_ids: DataFrame | None = None,
                   work_dir: str | None = None, output: str | None = None, partition_by: str | None = None,
                   order_cols: tuple[str, ...] = (), restocks: DataFrame | None = None) -> DataFrame:
    """Fulfil one batch of raw orders against opening stock and a ledger.

    ``feed`` has the raw order columns and a unique ``seq``; ``inventory``
    has one row per stock key; ``ledger_ids`` holds ids accepted earlier.
    Orders are processed in ``seq`` order, or by ``order_cols`` first (for
    example ``("batch_no",)`` to run intake batches one after another).
    Returns one row per feed row: the feed columns plus ``total_amount``,
    ``status``, ``result``, ``error_message``, ``messages``, ``committed``,
    ``available_before``, ``remaining_stock``, ``reorder_threshold`` and the
    opening ``quantity_available`` / ``quantity_reserved`` of its stock key
    (null for INVALID rows, whose stock is never looked up).

    ``restocks`` (stock key, ``quantity``, a unique ``seq`` of their own and
    ``order_cols``) add to available stock on their way.  At equal ``order_cols``
    they come before orders.  Those without a quantity or a stock record with both
    figures change nothing.

    The iteration runs Spark jobs (a write and an emptiness check per round)
    and keeps its round tables in ``work_dir``, by default a fresh folder
    below ``spark.checkpoint.dir``.  The outcomes are written to ``output``
    (default ``<work_dir>/outcomes``) and returned read back from there;
    with ``partition_by`` only the partitions present are replaced.
    """
    feed_cols = feed.columns
    spark = feed.sparkSession
    work_dir = work_dir or new_work_dir(spark, "allocation")
    output = output or f"{work_dir}/outcomes"
    # Round tables go to a subfolder made here and removed once the outcomes
    # are written.
    rounds_dir = f"{work_dir}/rounds-{uuid.uuid4().hex[:12]}"
    # The annotated rows feed the fold, the refolds and the final assembly,
    # so they are computed once and written.  They hold only what verdicts
    # depend on; the other columns of an order meet its verdict at the end, by seq.
    valid = feed.filter(is_valid_all_rules()).select(*STOCK_KEY, "seq", *order_cols, "order_id", "quantity")
    rows = _materialize(_annotate(valid, inventory, ledger_ids), f"{rounds_dir}/annotated")
    # The fold carries an id only where it repeats.
    eligible = rows.filter(F.col("_eligible")).select(*STOCK_KEY, "seq", *order_cols, F.when(F.col("_repeated"), F.col("order_id")).alias("order_id"),
                                                      "quantity", "_avail0", "_res0", "_threshold", "_repeated")
    started = time.monotonic()
    if restocks is not None:
        opening = inventory.select(*STOCK_KEY, F.col("quantity_available").alias("_avail0"), F.col("quantity_reserved").alias("_res0"))
        restocks = (restocks.select(*STOCK_KEY, "seq", *order_cols, "quantity").join(opening, STOCK_KEY)
                    .filter(F.col("quantity").isNotNull() & F.col("_avail0").isNotNull() & F.col("_res0").isNotNull()))
    single, repeated = _settle(eligible, restocks, rounds_dir, order_cols)
    log.info("allocation settled in %.2f s", time.monotonic() - started)

    stock = ["_threshold", "_avail0", "_res0"]
    judged = (F.when(F.col("_duplicate"), F.lit(S.DUPLICATE))
              .when(F.col("accepted") & F.col("_threshold").isNotNull(), F.lit(S.SHIPPED))
              .when(F.col("accepted"), F.lit(S.ERROR))
              .otherwise(F.lit(S.INSUFFICIENT_STOCK)))
    verdicts = single.unionByName(repeated).select(
        "seq", judged.alias("status"), F.col("accepted").alias("committed"),
        F.when(~F.col("_duplicate"), F.col("available_before")).alias("available_before"), "remaining", *stock)
    # Open rows that never entered the fold are duplicates once their id was accepted.
    late = F.coalesce(F.col("_accepted_at") < _order(order_cols), F.lit(False))
    others = (F.when(F.col("_in_ledger") | late, F.lit(S.DUPLICATE))
              .when(~F.col("_has_stock"), F.lit(S.NO_INVENTORY_RECORD))
              .otherwise(F.lit(S.ERROR)))
    unfolded = (rows.filter(~F.col("_eligible")).join(_first_accepted(repeated, order_cols), "order_id", "left")
                .select("seq", others.alias("status"), F.lit(False).alias("committed"), *stock))
    verdicts = verdicts.unionByName(unfolded, allowMissingColumns=True)
    # Only invalid orders have no verdict.  Each seq has one, so they are hashed and the wide orders need no sort.
    combined = (feed.join(verdicts.hint("shuffle_hash"), "seq", "left")
                .withColumn("status", F.coalesce("status", F.lit(S.INVALID)))
                .withColumn("committed", F.coalesce("committed", F.lit(False))))
    status = F.col("status")
    error_message = (
        F.when(status == S.INVALID, F.array_join(validation_messages(), "; "))
        .when(status == S.NO_INVENTORY_RECORD, F.lit(S.MSG_NO_INVENTORY))
        .when(status == S.INSUFFICIENT_STOCK,
              F.concat(F.lit("Available: "), F.col("available_before").cast("string"),
                       F.lit(", Requested: "), F.col("quantity").cast("string")))
        .when(status == S.ERROR, F.concat(F.lit(S.MSG_UNEXPECTED_PREFIX), _null_stock_column(), F.lit(" is null"))))
    messages = (F.when(status == S.INVALID, validation_messages())
                .when(status == S.DUPLICATE, F.array(F.lit(S.MSG_DUPLICATE)))
                .when(status == S.NO_INVENTORY_RECORD, F.array(F.lit("No inventory record")))
                .when(status == S.INSUFFICIENT_STOCK, F.array(F.lit("Insufficient stock")))
                .when(status == S.ERROR, F.array(error_message))
                .otherwise(F.array().cast("array<string>")))
    outcomes = combined.select(
        *feed_cols,
        order_total(F.col("quantity"), F.col("unit_price")).alias("total_amount"),
        status.alias("status"),
        S.result_of(status).alias("result"),
        error_message.alias("error_message"),
        messages.alias("messages"),
        F.col("committed"),
        F.col("available_before").cast("int").alias("available_before"),
        F.col("remaining").cast("int").alias("remaining_stock"),
        F.col("_threshold").alias("reorder_threshold"),
        F.col("_avail0").alias("quantity_available"),
        F.col("_res0").alias("quantity_reserved"),
    )
    if partition_by:
        replace_partitions(outcomes, output, partition_by)
    else:
        outcomes.write.mode("overwrite").parquet(output)
    log.info("outcomes written after %.2f s", time.monotonic() - started)
    remove_own_folder(spark, rounds_dir)
    return spark.read.parquet(output)


def closing_inventory(inventory: DataFrame, outcomes: DataFrame,
                      run_ts: dt.datetime | None = None) -> DataFrame:
    """Stock after a run: available lowered by the units of committed rows,
    reserved cleared to max(0, reserved) on keys that shipped anything.

    Units are summed per key before the join, so the join sees one row per
    key on each side.  Keys that shipped get ``last_updated = run_ts`` when a
    run time is given.
    """
    shipped = (outcomes.filter(F.col("committed"))
               .groupBy(*STOCK_KEY).agg(F.sum(F.col("quantity").cast("long")).alias("units_shipped")))
    stock = inventory.select(*STOCK_KEY, "quantity_available", "quantity_reserved", "reorder_threshold",
                             *[c for c in ("last_updated",) if c in inventory.columns])
    if "last_updated" not in stock.columns:
        stock = stock.withColumn("last_updated", F.lit(None).cast("timestamp_ntz"))
    joined = stock.join(shipped, STOCK_KEY, "left")
    moved = F.col("units_shipped").isNotNull()
    available = (F.when(moved, F.col("quantity_available") - F.col("units_shipped"))
                 .otherwise(F.col("quantity_available")).cast("int"))
    reserved = (F.when(moved & F.col("quantity_reserved").isNotNull(), F.greatest(F.lit(0), F.col("quantity_reserved")))
                .otherwise(F.col("quantity_reserved")).cast("int"))
    stamped = F.col("last_updated") if run_ts is None else F.when(
        moved, ntz(run_ts)).otherwise(F.col("last_updated"))
    return joined.select(
        inventory_id(F.col("product_id"), F.col("warehouse_id")).alias("inventory_id"),
        *STOCK_KEY,
        available.alias("quantity_available"),
        reserved.alias("quantity_reserved"),
        (available - reserved).alias("effective_available"),
        "reorder_threshold",
        stamped.alias("last_updated"),
        F.coalesce(F.col("units_shipped"), F.lit(0)).cast("long").alias("units_shipped"),
    )


def reorder_alerts(outcomes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One alert per shipment that leaves effective stock at or below the
    reorder threshold; alerts repeat on every such shipment.  ``keep`` names
    extra columns to carry along."""
    return (outcomes.filter((F.col("status") == S.SHIPPED)
                            & (F.col("remaining_stock") <= F.col("reorder_threshold")))
            .select("seq", *STOCK_KEY, "remaining_stock", *keep))


def ledger_of(outcomes: DataFrame) -> DataFrame:
    """Accepted rows of a run: one per accepted order id."""
    return outcomes.filter(F.col("committed"))
