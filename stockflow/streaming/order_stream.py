"""Fulfilment of the raw order stream.

The stream is read with the declared order feed schema and each micro-batch
is fulfilled by ``foreachBatch`` as one step of a ``FulfilmentState``: it
starts from the closing stock and all accepted ids of the committed earlier
micro-batches and commits its own tables under its epoch id.  A keyed
stateful operator cannot do this job, because the state has two keys (stock
per product and warehouse, acceptance per order id) that feed each other.

Exactly-once output comes from two checkpoints working together: the
streaming checkpoint records which files each epoch read, and the state
folder records which epochs committed.  After a stop, Spark replays the
last unfinished epoch with the same rows; a committed epoch is skipped and
an uncommitted one overwrites its own folder, so no row is processed twice
and no stock is taken twice.  Results equal the batch job when micro-batches
arrive in seq order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.numeric import ratio_pct
from stockflow.operators import audit
from stockflow.plans.incremental import STEP, FulfilmentState
from stockflow.schemas import ORDER_FEED


def read_order_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet order files arriving in ``folder`` as a stream.

    For a stored table, which may be a single file, see ``tables.stream_path``.
    """
    reader = spark.readStream.schema(ORDER_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _step_summaries(state: FulfilmentState, epoch: int) -> None:
    """Per-epoch partial summaries the stream keeps: counts per intake batch
    and shipped revenue per order day.  Summing them over epochs gives the
    totals however the stream was cut into micro-batches."""
    outcomes = state.spark.read.parquet(state.path("outcomes")).filter(F.col(STEP) == epoch)
    result = F.col("result")
    counts = outcomes.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(result == "SUCCESS").cast("long").alias("success"),
        F.count_if(result == "FAILED").cast("long").alias("failed"),
        F.count_if(result == "SKIPPED").cast("long").alias("skipped"))
    state.write("batch_counts", counts.withColumn(STEP, F.lit(epoch).cast("long")))
    by_day = audit.shipped_revenue_by_day(outcomes).withColumn(STEP, F.lit(epoch).cast("long"))
    state.write("shipped_by_day", by_day)


def start_fulfilment_stream(spark: SparkSession, stream: DataFrame, inventory: DataFrame, state_dir: str, *,
                            run_id: str, ledger_ids: DataFrame | None = None, available_now: bool = True,
                            query_name: str | None = None):
    """Start fulfilling ``stream``; returns the ``StreamingQuery``.

    ``state_dir`` holds both the streaming checkpoint and the fulfilment
    state.  Each epoch's error log rows carry that epoch's processing time.
    """
    state = FulfilmentState(spark, f"{state_dir}/state", inventory, ledger_ids)

    def process(batch: DataFrame, epoch_id: int) -> None:
        if epoch_id in state.committed_steps():
            return
        now = dt.datetime.now().replace(microsecond=0)
        # Summaries are written before the epoch's commit marker, so a
        # committed epoch always has them.
        state.run(batch, F.lit(epoch_id), run_id=F.lit(run_id), run_ts=now, pending=[epoch_id],
                  error_run_id=run_id, before_commit=lambda: _step_summaries(state, epoch_id))

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_dir}/checkpoint")
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_state(spark: SparkSession, state_dir: str, inventory: DataFrame) -> FulfilmentState:
    """Open the fulfilment state of a stream (for reading its tables)."""
    return FulfilmentState(spark, f"{state_dir}/state", inventory)


def batch_summaries(state: FulfilmentState) -> DataFrame:
    """Per intake batch summary plus lifetime counters, from the epochs'
    partial counts; an intake batch cut across micro-batches sums up."""
    counts = state.table("batch_counts").drop(STEP).groupBy("batch_no").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("total", "success", "failed", "skipped")])
    summary = counts.withColumn(
        "success_rate_pct",
        ratio_pct(F.col("success"), F.greatest(F.col("total"), F.lit(1)), 1))
    return (summary.join(audit.lifetime_counters(summary), "batch_no")
            .select("batch_no", "total", "success", "failed", "skipped", "success_rate_pct",
                    "total_processed", "total_failed", "total_skipped")
            .orderBy("batch_no"))


def shipped_by_day(state: FulfilmentState) -> DataFrame:
    """Shipped orders and revenue per order date over all epochs."""
    return (state.table("shipped_by_day").groupBy("order_date")
            .agg(F.sum("shipped_orders").cast("long").alias("shipped_orders"),
                 F.sum("shipped_revenue").cast("decimal(24,2)").alias("shipped_revenue"))
            .orderBy("order_date"))


def start_quarantine_stream(spark: SparkSession, stream: DataFrame, sink_dir: str, *, available_now: bool = True):
    """Quarantine invalid orders as they arrive (no state needed).

    Rows are validated with the same expressions as the batch job and
    appended to a Parquet sink; the file sink's own commit log makes the
    output exactly-once across restarts.
    """
    from stockflow.operators.orders import order_reject

    writer = (order_reject(stream).writeStream.format("parquet")
              .option("path", f"{sink_dir}/quarantine")
              .option("checkpointLocation", f"{sink_dir}/checkpoint")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
