"""Stock movements applied continuously as they arrive.

Each micro-batch is replayed (``operators.moves.apply_stock_moves``) over
the stock snapshot committed by the previous micro-batch, and the new
snapshot, refusal counts included, is written under the epoch id followed
by a commit marker.  A replayed epoch that already committed is skipped, so
a restart never applies a movement twice.  The snapshot equals the batch
replay when micro-batches arrive in move_id order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators.moves import apply_stock_moves
from stockflow.schemas import STOCK_MOVES


def read_moves_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet movement files arriving in ``folder`` as a stream."""
    reader = spark.readStream.schema(STOCK_MOVES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


class StockState:
    """Committed stock snapshots, one per epoch."""

    def __init__(self, spark: SparkSession, state_dir: str, opening_inventory: DataFrame):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.opening = opening_inventory

    def committed(self) -> list[int]:
        try:
            marks = self.spark.read.parquet(f"{self.state_dir}/commits")
        except AnalysisException:
            return []
        return sorted(r["epoch"] for r in marks.select("epoch").distinct().collect())

    def current(self) -> tuple[DataFrame, DataFrame | None]:
        epochs = self.committed()
        if not epochs:
            return self.opening, None
        snap = self.spark.read.parquet(f"{self.state_dir}/stock/epoch={epochs[-1]}")
        return snap, snap.select("product_id", "warehouse_id", "refused_reservations")

    def apply(self, epoch: int, moves: DataFrame) -> None:
        if epoch in self.committed():
            return
        stock, refused = self.current()
        keep = stock.select("product_id", "warehouse_id", "quantity_available", "quantity_reserved")
        closing = apply_stock_moves(moves, keep, refused)
        closing.write.mode("overwrite").parquet(f"{self.state_dir}/stock/epoch={epoch}")
        (self.spark.range(1).select(F.lit(epoch).cast("long").alias("epoch"))
         .write.mode("overwrite").parquet(f"{self.state_dir}/commits/epoch={epoch}"))


def start_moves_stream(spark: SparkSession, stream: DataFrame, inventory: DataFrame, state_dir: str, *,
                       available_now: bool = True):
    """Start applying ``stream`` to stock; returns the ``StreamingQuery``."""
    state = StockState(spark, f"{state_dir}/state", inventory)

    def process(batch: DataFrame, epoch_id: int) -> None:
        state.apply(epoch_id, batch)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_stock(spark: SparkSession, state_dir: str, inventory: DataFrame) -> DataFrame:
    """Latest committed stock of a moves stream, opening stock if none."""
    state = StockState(spark, f"{state_dir}/state", inventory)
    stock, _ = state.current()
    if "refused_reservations" not in stock.columns:
        stock = (stock.select("product_id", "warehouse_id", "quantity_available", "quantity_reserved")
                 .withColumn("effective_available", F.col("quantity_available") - F.col("quantity_reserved"))
                 .withColumn("refused_reservations", F.lit(0).cast("long")))
    return stock
