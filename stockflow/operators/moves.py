"""Stock movements replayed in order per stock key.

Move types (exact, case-sensitive):

* RESTOCK adds its quantity to available.
* RESERVE is all or nothing: granted when available - reserved >= quantity,
  and then reserved grows by quantity; a refusal changes nothing, so a later
  smaller request can still be granted.
* FULFIL lowers available without any check and sets reserved to
  max(0, reserved - quantity).

Other or null types and null quantities are ignored, and a key whose
available or reserved is null never changes.  Granting depends on every
earlier move of the key, so the replay is a fold: moves are hash-partitioned
by stock key, sorted by (key, move_id) and scanned by ``mapInArrow``, with
the current key's state carried across Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.operators.inventory import effective
from stockflow.operators.stock_fold import together
from stockflow.schemas import STOCK_KEY

MOVE_TYPES = ["RESTOCK", "RESERVE", "FULFIL"]

_FOLD_OUT = [
    T.StructField("granted", T.BooleanType()),
    T.StructField("available_after", T.LongType()),
    T.StructField("reserved_after", T.LongType()),
]


def _moves_fold() -> Callable[[Iterator], Iterator]:
    """Build the fold; created in a factory so executors receive it by value."""
    out_names = [f.name for f in _FOLD_OUT]

    def fold(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        cur = None
        avail = res = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            names = batch.schema.names
            product = batch.column(names.index("product_id"))
            warehouse = batch.column(names.index("warehouse_id"))
            kind = batch.column(names.index("move_type")).to_pylist()
            qty = batch.column(names.index("quantity")).to_pylist()
            has = batch.column(names.index("_has_record")).to_pylist()
            a0 = batch.column(names.index("_avail0")).to_pylist()
            r0 = batch.column(names.index("_res0")).to_pylist()
            if n > 1:
                changed = pc.or_(pc.not_equal(product.slice(1), product.slice(0, n - 1)),
                                 pc.not_equal(warehouse.slice(1), warehouse.slice(0, n - 1))).to_pylist()
            else:
                changed = []
            first_key = (product[0].as_py(), warehouse[0].as_py())
            starts = [first_key != cur] + changed
            granted = [None] * n
            avail_after = [None] * n
            res_after = [None] * n
            for i in range(n):
                if starts[i]:
                    avail, res = a0[i], r0[i]
                q = qty[i]
                if has[i] and avail is not None and res is not None and q is not None:
                    k = kind[i]
                    if k == "RESTOCK":
                        avail += q
                    elif k == "RESERVE":
                        if avail - res >= q:
                            res += q
                            granted[i] = True
                        else:
                            granted[i] = False
                    elif k == "FULFIL":
                        avail -= q
                        res = max(0, res - q)
                avail_after[i] = avail
                res_after[i] = res
            cur = (product[n - 1].as_py(), warehouse[n - 1].as_py())
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [pa.array(granted, pa.bool_()), pa.array(avail_after, pa.int64()),
                                       pa.array(res_after, pa.int64())],
                names=names + out_names)

    return fold


def replay_moves(moves: DataFrame, inventory: DataFrame) -> DataFrame:
    """Fold ``moves`` over opening ``inventory``; one output row per move with
    ``granted`` (RESERVE only; null when nothing could be judged) and the
    key's available and reserved after the move."""
    stock = inventory.select(*STOCK_KEY, F.col("quantity_available").alias("_avail0"),
                             F.col("quantity_reserved").alias("_res0"), F.lit(True).alias("_has_record"))
    rows = (moves.select("move_id", *STOCK_KEY, "move_type", "quantity")
            .join(stock, STOCK_KEY, "left")
            .withColumn("_has_record", F.coalesce("_has_record", F.lit(False))))
    out_schema = T.StructType(list(rows.schema.fields) + _FOLD_OUT)
    return together(rows, "move_id").mapInArrow(_moves_fold(), out_schema)


def stock_reserve(moves: DataFrame, inventory: DataFrame) -> DataFrame:
    """Reservation requests (exact 'RESERVE' moves) applied in order per key:
    which were granted and the reserved units after each."""
    reserves = moves.filter(F.col("move_type") == "RESERVE")
    replayed = replay_moves(reserves, inventory)
    return replayed.select("move_id", "granted",
                           F.when(F.col("granted").isNotNull(), F.col("reserved_after")).cast("int")
                           .alias("reserved_after"))


def apply_stock_moves(moves: DataFrame, inventory: DataFrame, refused_before: DataFrame | None = None) -> DataFrame:
    """Closing stock per current record after replaying every move in order,
    with the number of refused reservations.

    ``refused_before`` (product, warehouse, refused_reservations) carries
    refusals of earlier replays when moves arrive in several parts.
    """
    relevant = moves.filter(F.col("move_type").isin(MOVE_TYPES) & F.col("quantity").isNotNull())
    keyed = relevant.join(inventory.select(*STOCK_KEY), STOCK_KEY, "left_semi")
    replayed = replay_moves(keyed, inventory)
    last = (replayed.groupBy(*STOCK_KEY).agg(
        F.max_by(F.struct(F.col("available_after").alias("a"), F.col("reserved_after").alias("r")),
                 F.col("move_id")).alias("_last"),
        F.count_if(F.col("granted") == F.lit(False)).cast("long").alias("_refused")))
    joined = inventory.select(*STOCK_KEY, "quantity_available", "quantity_reserved").join(last, STOCK_KEY, "left")
    if refused_before is not None:
        joined = joined.join(refused_before.select(*STOCK_KEY, F.col("refused_reservations").alias("_prior")),
                             STOCK_KEY, "left")
    else:
        joined = joined.withColumn("_prior", F.lit(0).cast("long"))
    moved = F.col("_last").isNotNull()
    available = F.when(moved, F.col("_last.a")).otherwise(F.col("quantity_available")).cast("int")
    reserved = F.when(moved, F.col("_last.r")).otherwise(F.col("quantity_reserved")).cast("int")
    return joined.select(
        *STOCK_KEY,
        available.alias("quantity_available"),
        reserved.alias("quantity_reserved"),
        effective(available, reserved).alias("effective_available"),
        (F.coalesce(F.col("_refused"), F.lit(0)) + F.coalesce(F.col("_prior"), F.lit(0)))
        .cast("long").alias("refused_reservations"),
    )
