"""Greedy allocation of stock to events in order, with hot stock keys split over tasks.

An order takes its quantity if that much is free, and nothing otherwise.  A
restock adds its quantity.  So each verdict depends on all earlier events of
the key, and a key with a large share of all orders must not be one task's work.

1. Events of a key with more than ``SEGMENT`` of them are cut into segments, each
   a range of the processing order.  Other keys are one segment.
2. Each segment of a cut key is summed up, all at once, for every k: if just the
   orders below 2**k units ship, how much free stock does that need, from how much
   would another order ship too, and how much is left?
3. The summaries are walked in order, a few numbers a segment.  If one k fits the
   free stock, it gives the stock that the next segment finds.  Otherwise the
   segment is read once for its closing stock.  Without restocks that happens at
   most once for each halving of the stock, about 30 times.
4. Now every segment knows its opening stock, and all are judged at once.

The result is that of a single pass in order, whatever the size of a segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.schemas import STOCK_KEY

# Events of one stock key that a task takes at a time.
SEGMENT = 500_000
# Quantities are below 2**31.
LEVELS = 32

VERDICT = [
    T.StructField("accepted", T.BooleanType()),
    T.StructField("available_before", T.LongType()),
    T.StructField("remaining", T.LongType()),
]
# Columns that only the fold needs.
INNER = ("_segment", "_late")
_SEGMENT = T.StructType([T.StructField("product_id", T.StringType()), T.StructField("warehouse_id", T.StringType()), T.StructField("_segment", T.IntegerType())])


def together(events: DataFrame, *order: str) -> DataFrame:
    """Bring the events of each segment into one partition, in order.

    Partitioning by a hash of the columns, not by the columns themselves, keeps
    this exchange apart from that of a join on the key.  Spark would otherwise
    drop it after such a join, and could then split a segment over several tasks.
    """
    keys = [*STOCK_KEY, *[c for c in ("_segment",) if c in events.columns]]
    # Sorted by the hash first, as numbers are compared faster than ids that begin alike.
    return events.withColumn("_hash", F.xxhash64(*keys)).repartition("_hash").sortWithinPartitions("_hash", *keys, *order).drop("_hash")


def _walk(opening: dict, closing_only: bool) -> Callable[[Iterator], Iterator]:
    """Build the pass over sorted segments.

    ``opening`` gives (available, reserved) for segments that don't open with the
    key's own stock.  The pass returns all rows with their verdicts, or only the
    closing stock of each segment.  It is made in a factory so that executors get
    it by value; the state outlives Arrow batches, so memory stays at one batch.
    """
    names_out, inner = [f.name for f in VERDICT], INNER

    def walk(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        current, avail, res = None, 0, 0

        def closed(ended: list) -> pa.RecordBatch:
            columns = list(zip(*ended, strict=True)) or [[]] * 5
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()], strict=True)],
                                              ["product_id", "warehouse_id", "_segment", "available", "reserved"])

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            key = [batch.column(c) for c in ("product_id", "warehouse_id", "_segment")]
            quantity, restock, avail0, res0 = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("quantity", "_restock", "_avail0", "_res0"))
            first = tuple(c[0].as_py() for c in key)
            starts = np.full(n, first != current)
            changed = [pc.not_equal(c.slice(1), c.slice(0, n - 1)).to_numpy(zero_copy_only=False) for c in key]
            starts[1:] = np.logical_or.reduce(changed)
            # From row i on, the next row that can raise the free stock.
            stops = np.where(starts | restock.astype(bool), np.arange(n), n)
            raises = [*np.minimum.accumulate(stops[::-1])[::-1].tolist(), n]
            # Plain lists are faster than arrays where single values are read.
            quantity, restock, starts = quantity.tolist(), restock.tolist(), starts.tolist()
            accepted, before, remaining, ended = [False] * n, [0] * n, [None] * n, []
            i = 0
            while i < n:
                if starts[i]:
                    if current is not None:
                        ended.append((*current, avail, res))
                    current = tuple(c[i].as_py() for c in key)
                    avail, res = opening.get(current, (int(avail0[i]), int(res0[i])))
                free, q = avail - res, quantity[i]
                if restock[i]:
                    avail += q
                elif free <= 0:
                    # Every order asks for at least one unit: all are refused until stock arrives.
                    end = raises[i + 1]
                    before[i:end] = [free] * (end - i)
                    i = end
                    continue
                else:
                    before[i] = free
                    if free >= q:
                        avail, res, accepted[i] = avail - q, max(res, 0), True
                        remaining[i] = avail - res
                i += 1
            if closing_only:
                yield closed(ended)
            else:
                kept = [c for c in batch.schema.names if c not in inner]
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(accepted, pa.bool_()), pa.array(before, pa.int64()), pa.array(remaining, pa.int64())],
                                                 [*kept, *names_out])
        if closing_only and current is not None:
            yield closed([(*current, avail, res)])

    return walk


def _summary(levels: int) -> Callable[[Iterator], Iterator]:
    """Build the pass that sums up segments: for each k, with p the units taken
    before an order (less those restocked), ``needs`` = max(p + q) over orders that
    ship, ``limit`` = min(p + q) over the others, and ``taken`` in all."""

    def run(batches: Iterator) -> Iterator:
        import itertools

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        bounds = [1 << k for k in range(levels)]
        far = 1 << 62
        current = taken = needs = limit = None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current[0]], pa.string()), pa.array([current[1]], pa.string()), pa.array([current[2]], pa.int32()),
                                               *[pa.array([x.tolist()], pa.list_(pa.int64())) for x in (taken, needs, limit)]],
                                              ["product_id", "warehouse_id", "_segment", "taken", "needs", "limit"])

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            key = [batch.column(c) for c in ("product_id", "warehouse_id", "_segment")]
            changed = [pc.not_equal(c.slice(1), c.slice(0, n - 1)).to_numpy(zero_copy_only=False) for c in key]
            edges = [0, *(np.flatnonzero(np.logical_or.reduce(changed)) + 1).tolist(), n]
            q = batch.column("quantity").to_numpy(zero_copy_only=False).astype(np.int64)
            restock = batch.column("_restock").to_numpy(zero_copy_only=False).astype(bool)
            for a, b in itertools.pairwise(edges):
                segment = tuple(c[a].as_py() for c in key)
                if segment != current:
                    if current is not None:
                        yield row()
                    current = segment
                    taken, needs, limit = np.zeros(levels, np.int64), np.full(levels, -far), np.full(levels, far)
                units, orders = q[a:b], ~restock[a:b]
                for k, bound in enumerate(bounds):
                    ships = orders & (units < bound)
                    change = np.where(ships, units, np.where(orders, 0, -units))
                    reach = taken[k] + np.cumsum(change) - change + units
                    needs[k] = max(needs[k], reach[ships].max(initial=-far))
                    limit[k] = min(limit[k], reach[orders & ~ships].min(initial=far))
                    taken[k] += change.sum()
        if current is not None:
            yield row()

    return run


def _chain(hot: DataFrame, order: tuple[str, ...]) -> dict:
    """(available, reserved) that each segment of the cut keys opens with.

    The driver holds one row of 96 numbers for each segment, never events.  All
    segments are summed up in one job, as each further job would wait for the last.
    """
    numbers = [T.StructField(c, T.ArrayType(T.LongType())) for c in ("taken", "needs", "limit")]
    summaries: dict = {}
    for r in together(hot, *order).mapInArrow(_summary(LEVELS), T.StructType(_SEGMENT.fields + numbers)).collect():
        summaries.setdefault((r[0], r[1]), []).append((r[2], r["taken"], r["needs"], r["limit"]))
    stock = {(r[0], r[1]): (r[2], r[3]) for r in hot.groupBy(*STOCK_KEY).agg(F.any_value("_avail0"), F.any_value("_res0")).collect()}
    opening, left = {}, {key: sorted(found)[::-1] for key, found in summaries.items()}
    while left:
        unclear = []
        for key in list(left):
            while left[key]:
                segment, taken, needs, limit = left[key][-1]
                avail, res = opening[(*key, segment)] = stock[key]
                left[key].pop()
                if not left[key]:
                    break
                free = avail - res
                # A negative reservation is cleared by the first shipment, so only "nothing ships" is simple then.
                fits = next((k for k in range(LEVELS if res >= 0 else 1) if needs[k] <= free < limit[k]), None)
                if fits is None:
                    unclear.append((*key, segment))
                    break
                stock[key] = (avail - taken[fits], res)
            if not left[key]:
                del left[key]
        if unclear:
            wanted = hot.sparkSession.createDataFrame(unclear, _SEGMENT)
            closing = T.StructType([*_SEGMENT.fields, T.StructField("available", T.LongType()), T.StructField("reserved", T.LongType())])
            read = together(hot.join(wanted, _SEGMENT.names, "left_semi"), *order).mapInArrow(_walk({s: opening[s] for s in unclear}, True), closing)
            stock |= {(r[0], r[1]): (r["available"], r["reserved"]) for r in read.collect()}
    return opening


def fold_stock(events: DataFrame, folder: str, order_cols: tuple[str, ...] = (), segment: int | None = None) -> DataFrame:
    """``events`` with a verdict for each order: ``accepted``, free stock
    ``available_before`` it, and what ``remaining`` after an accepted one.

    Events have the stock key, ``quantity``, the key's opening ``_avail0`` and
    ``_res0``, a unique ``seq`` and, where restocks take part, ``_restock``.  They
    are taken by ``order_cols``, then restocks before orders, then ``seq``.  ``events``
    are read several times, so they should come from storage.  The cut keys and their
    events are written once below ``folder``.
    """
    if "_restock" not in events.columns:
        events = events.withColumn("_restock", F.lit(False))
    segment = segment or SEGMENT
    events = events.withColumn("_late", ~F.col("_restock"))
    order = (*order_cols, "_late", "seq")
    sizes = events.groupBy(*STOCK_KEY).agg(F.count("*").alias("_n")).where(F.col("_n") > segment)
    sizes.write.parquet(f"{folder}/hot-keys")
    sizes = events.sparkSession.read.schema(sizes.schema).parquet(f"{folder}/hot-keys")
    total = sizes.agg(F.sum("_n")).first()[0]
    opening: dict = {}
    rows = events.withColumn("_segment", F.lit(0))
    if total:
        cut = events.join(sizes.select(*STOCK_KEY), STOCK_KEY, "left_semi").repartitionByRange(-(-total // segment), *STOCK_KEY, *order)
        cut = cut.withColumn("_segment", F.spark_partition_id())
        cut.write.parquet(f"{folder}/hot-events")
        cut = events.sparkSession.read.schema(cut.schema).parquet(f"{folder}/hot-events")
        opening = _chain(cut, order)
        rows = rows.join(sizes.select(*STOCK_KEY), STOCK_KEY, "left_anti").unionByName(cut)
    schema = T.StructType([f for f in rows.schema.fields if f.name not in INNER] + VERDICT)
    return together(rows, *order).mapInArrow(_walk(opening, False), schema)
