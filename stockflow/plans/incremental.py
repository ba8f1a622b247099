"""Stateful fulfilment across intake batches or stream epochs, with resume.

State lives in a folder shared by all executors, one table per kind, each
partitioned by ``step`` (an intake batch number or a stream epoch):

    <state>/outcomes/step=<n>        one row per order of the step
    <state>/ledger/step=<n>          ids accepted in the step
    <state>/stock_changes/step=<n>   stock of the keys the step changed
    <state>/alerts/step=<n>, <state>/errors/step=<n>
    <state>/audit/step=<n>           one run audit row per step
    <state>/closing/step=<n>         full stock snapshot after the last step of a run
    <state>/merged_ledger/upto-<n>   ids of many steps together, in buckets by hash
    <state>/commits/from-<n>         marker rows of a run that began at step n, written last,
                                     with the schemas of the tables and the merged ledgers in use

A run takes up to ``GROUP`` pending steps at once.  It opens the closing stock of the
last committed step (or the opening inventory) and the ledger of all
committed steps, and fulfils the pending orders in (step, seq) order in a
single allocation pass: processing the steps one after another, each
starting from the stock and accepted ids the earlier ones left, is exactly
this order.  Per-step tables are then written (replacing only the pending
steps' partitions) and the commit markers last.  After a stop, a rerun
starts again at the first step without a marker; committed steps are never
redone or counted twice.  The stock after any step is the last snapshot
before it overlaid with the later ``stock_changes``.

Accepted ids are never forgotten, so the ledger only grows.  A run reads the ids
of the last few steps whole.  Those of older steps are merged: ``MERGE`` steps
make a merged ledger, ``MERGE`` of these a larger one, and so on, so an id is
rewritten once for each such level.  A merged ledger is cut into buckets
by the hash of the id, about ``BUCKET_IDS`` in each, and a run opens only those
that its own orders' ids fall into.
"""

from __future__ import annotations

import datetime as dt
import functools
import json
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.functions import ntz
from stockflow.functions import status as S
from stockflow.operators import allocation, audit
from stockflow.schemas import STOCK_KEY
from stockflow.session import replace_partitions

STEP = "step"
# Intake batches fulfilled and committed together; a stop costs this many at most.
GROUP = 10
# Steps, or merged ledgers of one level, that are merged into one.
MERGE = 8
# Accepted ids in a bucket of a merged ledger, at most, on average.
BUCKET_IDS = 250_000


_MARKS = f"{STEP} long, schemas string, merged string"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def _write_steps(df: DataFrame, path: str) -> None:
    """Replace only the step partitions present in ``df``."""
    replace_partitions(df, path, STEP)


class FulfilmentState:
    """Stock and accepted ids carried from one fulfilment step to the next."""

    def __init__(self, spark: SparkSession, state_dir: str, opening_inventory: DataFrame,
                 opening_ledger: DataFrame | None = None,
                 tables: tuple[str, ...] = ("ledger", "stock_changes", "alerts", "errors", "audit")):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.opening_inventory = opening_inventory
        self.opening_ledger = opening_ledger
        self.tables = tables
        self._committed: list[int] | None = None
        self._schemas: dict[str, StructType] = {}
        # Merged ledgers in use, oldest first: the last step of each, its level and number of buckets.
        self._merged: list[dict[str, int]] = []

    def path(self, table: str) -> str:
        return f"{self.state_dir}/{table}"

    def committed_steps(self) -> list[int]:
        """Numbers of the finished steps, ascending (a small list).

        Read from the commit markers once; steps committed by this object are
        added as they finish.
        """
        if self._committed is None:
            try:
                marks = self.spark.read.schema(_MARKS).parquet(f"{self.path('commits')}/*").collect()
            except AnalysisException:
                marks = []
            self._committed = sorted({r[STEP] for r in marks})
            for r in sorted(marks, key=lambda r: r[STEP]):
                self._schemas |= {name: StructType.fromJson(s) for name, s in json.loads(r["schemas"]).items()}
                self._merged = json.loads(r["merged"] or "null") or self._merged
        return list(self._committed)

    def table(self, name: str) -> DataFrame:
        """Rows of table ``name`` from committed steps only."""
        steps = self.committed_steps()
        if not steps:
            raise ValueError("no committed steps yet")
        return self._steps(name, steps)

    def _steps(self, name: str, steps: list[int]) -> DataFrame:
        # A table that got no rows yet has no files, maybe no folder, to take a schema from.
        schema = self._schemas[name]
        try:
            return self.spark.read.schema(schema).parquet(self.path(name)).filter(F.col(STEP).isin(steps))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def write(self, name: str, df: DataFrame) -> None:
        """Write the steps of ``df`` to table ``name``; the next commit names its schema."""
        self._schemas[name] = df.schema
        _write_steps(df, self.path(name))

    def latest_stock(self) -> DataFrame:
        """Stock after the last committed step (opening stock if none)."""
        steps = self.committed_steps()
        if not steps:
            return self.opening_inventory
        return (self.spark.read.parquet(f"{self.path('closing')}/{STEP}={steps[-1]}")
                .drop("units_shipped"))

    def stock_after(self, step: int) -> DataFrame:
        """Stock after committed step ``step``: opening stock overlaid with
        the latest change of each key up to that step."""
        changes = self.table("stock_changes").filter(F.col(STEP) <= step)
        latest = (changes.groupBy(*STOCK_KEY).agg(
            F.max_by(F.struct("quantity_available", "quantity_reserved", "last_updated"), F.col(STEP)).alias("c")))
        base = self.opening_inventory
        joined = base.join(latest, STOCK_KEY, "left")
        moved = F.col("c").isNotNull()
        return joined.select(
            *STOCK_KEY,
            F.when(moved, F.col("c.quantity_available")).otherwise(F.col("quantity_available")).alias(
                "quantity_available"),
            F.when(moved, F.col("c.quantity_reserved")).otherwise(F.col("quantity_reserved")).alias(
                "quantity_reserved"),
            "reorder_threshold")

    def ledger_for(self, orders: DataFrame) -> DataFrame | None:
        """Ids accepted in committed steps, or before the first: all those that ``orders`` may repeat."""
        steps = self.committed_steps()
        recent = [s for s in steps if not self._merged or s > self._merged[-1]["last"]]
        parts = [self._steps("ledger", recent).select("order_id")] if recent else []
        if self.opening_ledger is not None and not self._merged:
            parts.append(self.opening_ledger.select("order_id"))
        most = max((m["buckets"] for m in self._merged), default=1)
        # Numbers of buckets are powers of 2, so the bucket in the finest ledger tells those in all others.
        wanted = {r[0] for r in orders.select(_bucket(most)).distinct().collect()} if most > 1 else {0}
        parts += [self._read_merged(m, {w % m["buckets"] for w in wanted}) for m in self._merged]
        return functools.reduce(DataFrame.unionByName, parts) if parts else None

    def _read_merged(self, merged: dict[str, int], buckets: set[int] | None = None) -> DataFrame:
        ids = self.spark.read.schema("order_id string, bucket int").parquet(f"{self.path('merged_ledger')}/upto-{merged['last']}")
        if buckets is not None and len(buckets) < merged["buckets"]:
            ids = ids.filter(F.col("bucket").isin(sorted(buckets)))
        return ids.select("order_id")

    def _merge_ledger(self, steps: list[int]) -> list[dict[str, int]]:
        """Merge the ledger up to the last of ``steps`` if enough of them wait; returns the merged ledgers then in use."""
        merged = list(self._merged)
        recent = [s for s in steps if not merged or s > merged[-1]["last"]]
        if len(recent) < MERGE:
            return merged
        parts, level = [self._steps("ledger", recent).select("order_id")], 1
        if self.opening_ledger is not None and not merged:
            parts.append(self.opening_ledger.select("order_id"))
        while len(same := [m for m in merged if m["level"] == level]) >= MERGE - 1:
            parts += [self._read_merged(m) for m in same]
            merged = merged[:-len(same)]
            level += 1
        ids = functools.reduce(DataFrame.unionByName, parts).filter(F.col("order_id").isNotNull())
        buckets = 1 << (ids.count() // BUCKET_IDS).bit_length()
        (ids.withColumn("bucket", _bucket(buckets)).repartition("bucket").write.mode("overwrite")
         .partitionBy("bucket").parquet(f"{self.path('merged_ledger')}/upto-{recent[-1]}"))
        return [*merged, {"last": recent[-1], "level": level, "buckets": buckets}]

    def run(self, orders: DataFrame, step: Column, *, run_id: Column, run_ts: dt.datetime,
            pending: list[int], error_run_id: str | None = None,
            before_commit: Callable[[], None] | None = None) -> None:
        """Fulfil ``orders`` of the ``pending`` steps (given by ``step``) in one
        pass and commit them.  Steps already committed are filtered out.
        ``before_commit`` writes extra per-step tables ahead of the markers."""
        todo = [s for s in pending if s not in set(self.committed_steps())]
        if not todo:
            return
        started = time.monotonic()
        feed = orders.withColumn(STEP, step.cast("long")).filter(F.col(STEP).isin(todo))
        opening = self.latest_stock()
        allocation.process_orders(feed, opening, self.ledger_for(feed), work_dir=f"{self.state_dir}/_work/{todo[0]}",
                                  output=self.path("outcomes"), partition_by=STEP,
                                  order_cols=(STEP,) if len(todo) > 1 else ())
        outcomes = self.spark.read.parquet(self.path("outcomes")).filter(F.col(STEP).isin(todo))
        self._schemas["outcomes"] = outcomes.schema
        if "ledger" in self.tables:
            self.write("ledger", allocation.ledger_of(outcomes).select("order_id", STEP))
        if "alerts" in self.tables:
            self.write("alerts", allocation.reorder_alerts(outcomes, keep=(STEP,)))
        if "errors" in self.tables:
            self.write("errors", audit.error_log(outcomes, error_run_id or "", run_ts, keep=(STEP,)))
        changes = step_stock_changes(opening, outcomes, run_ts)
        self.write("stock_changes", changes)
        closing = allocation.closing_inventory(opening, outcomes, run_ts).withColumn(STEP, F.lit(todo[-1]).cast("long"))
        self.write("closing", closing)
        if "audit" in self.tables:
            elapsed_ms = int((time.monotonic() - started) * 1000)
            self.write("audit", step_audit(outcomes, run_id, run_ts, elapsed_ms))
        if before_commit is not None:
            before_commit()
        self.commit(todo)

    def commit(self, todo: list[int]) -> None:
        """Mark the steps ``todo`` as finished, once all their tables are written."""
        steps = sorted(set(self.committed_steps()) | set(todo))
        merged = self._merge_ledger(steps) if "ledger" in self.tables else []
        schemas = json.dumps({name: schema.jsonValue() for name, schema in self._schemas.items()})
        # One file names all steps of the pass, so that they commit together or not at all.
        marks = self.spark.createDataFrame([(s, schemas, json.dumps(merged)) if s == todo[-1] else (s, "{}", None) for s in todo], _MARKS)
        marks.coalesce(1).write.mode("overwrite").parquet(f"{self.path('commits')}/from-{todo[0]}")
        self._committed, self._merged = steps, merged


def step_stock_changes(opening: DataFrame, outcomes: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Stock of each key after every step in which it shipped something.

    Units are summed per (key, step) and accumulated over steps per key; the
    window runs over one row per key and step, not per order.
    """
    per_step = (outcomes.filter(F.col("committed"))
                .groupBy(*STOCK_KEY, STEP).agg(F.sum(F.col("quantity").cast("long")).alias("_units")))
    upto = Window.partitionBy(*STOCK_KEY).orderBy(STEP).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = per_step.withColumn("_cum", F.sum("_units").over(upto))
    return (cumulative.join(opening.select(*STOCK_KEY, "quantity_available", "quantity_reserved"), STOCK_KEY)
            .select(*STOCK_KEY, STEP,
                    (F.col("quantity_available") - F.col("_cum")).cast("int").alias("quantity_available"),
                    F.greatest(F.lit(0), F.col("quantity_reserved")).cast("int").alias("quantity_reserved"),
                    ntz(run_ts).alias("last_updated")))


def step_audit(outcomes: DataFrame, run_id: Column, run_ts: dt.datetime, elapsed_ms: int) -> DataFrame:
    """One audit row per step.  ``elapsed_ms`` is the measured time of the pass that
    took the step; steps of one pass start and end together, so each took that long."""
    result = F.col("result")
    counts = outcomes.groupBy(STEP).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(result == S.SUCCESS).cast("int").alias("total_success"),
        F.count_if(result == S.FAILED).cast("int").alias("total_failed"),
        F.count_if(result == S.SKIPPED).cast("int").alias("total_skipped"))
    return counts.select(
        run_id.cast("string").alias("run_id"),
        ntz(run_ts).alias("run_timestamp"),
        F.col("_n").cast("int").alias("total_input"),
        "total_success", "total_failed", "total_skipped",
        F.lit(elapsed_ms).cast("int").alias("duration_ms"),
        S.run_status(F.col("total_success"), F.col("total_failed")).alias("status"),
        F.lit(None).cast("string").alias("notes"),
        STEP)


def run_incremental(spark: SparkSession, feed: DataFrame, inventory: DataFrame, state_dir: str, *,
                    run_ts: dt.datetime, ledger_ids: DataFrame | None = None,
                    batches: list[int] | None = None) -> FulfilmentState:
    """Fulfil ``feed`` intake batch after intake batch (``batch_no`` order).

    Every batch without a commit marker is processed, ``GROUP`` of them in a pass,
    starting from the stock and ids the committed batches left; ``batches`` limits
    the run to those batch numbers (for runs as batches arrive).  Re-running
    with the same ``state_dir`` resumes at the first unfinished batch.
    """
    state = FulfilmentState(spark, state_dir, inventory, ledger_ids, tables=("ledger", "stock_changes", "audit"))
    if batches is None:
        batches = sorted(r[0] for r in feed.select("batch_no").distinct().collect())
    done = set(state.committed_steps())
    pending = [b for b in sorted(batches) if b not in done]
    if pending and done and pending[0] < max(done):
        raise ValueError("batches must be processed in order; an earlier batch arrived late")
    for first in range(0, len(pending), GROUP):
        state.run(feed, F.col("batch_no"), run_id=F.concat(F.lit("batch-"), F.col(STEP).cast("string")),
                  run_ts=run_ts, pending=pending[first:first + GROUP])
    return state
