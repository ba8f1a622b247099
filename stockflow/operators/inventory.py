"""Inventory operators: current stock, stock checks and stock movements.

A stock record is keyed by the exact pair (product_id, warehouse_id); ids
are compared case- and space-sensitively.  ``effective_available`` is
``quantity_available - quantity_reserved`` and may be negative.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions import ntz
from stockflow.functions import status as S
from stockflow.functions.validation import is_valid_all_rules, sql_valid
from stockflow.schemas import STOCK_KEY

_RECORD_FIELDS = ["quantity_available", "quantity_reserved", "reorder_threshold"]

# Moves of distinct move_id ranges are summarised in parallel; this is the
# width of one range (see ``stock_fulfil``).
MOVE_CHUNK = 1 << 20


def effective(available: Column, reserved: Column) -> Column:
    """Available minus reserved; null if either is null."""
    return available - reserved


def inventory_id(product_id: Column, warehouse_id: Column) -> Column:
    """The display id of a stock record: product, '_' and warehouse joined."""
    return F.concat(product_id, F.lit("_"), warehouse_id)


def refresh_inventory(loads: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert stock load rows: per exact stock key the load with the largest
    ``load_seq`` replaces the whole record, nulls included.

    Keys that are not loaded keep their ``current`` record.  ``max_by`` is a
    mergeable aggregate, so a key loaded many times is reduced map-side
    before the shuffle on the stock key.
    """
    latest = (loads.groupBy(*STOCK_KEY)
              .agg(F.max_by(F.struct(*_RECORD_FIELDS, F.col("loaded_at").alias("last_updated")),
                            F.col("load_seq")).alias("r"))
              .select(*STOCK_KEY, "r.*"))
    if current is not None:
        kept = current.select(*STOCK_KEY, *_RECORD_FIELDS, "last_updated").join(
            latest.select(*STOCK_KEY), STOCK_KEY, "left_anti")
        latest = kept.unionByName(latest)
    return latest.select(
        inventory_id(F.col("product_id"), F.col("warehouse_id")).alias("inventory_id"),
        *STOCK_KEY,
        "quantity_available",
        "quantity_reserved",
        effective(F.col("quantity_available"), F.col("quantity_reserved")).alias("effective_available"),
        "reorder_threshold",
        "last_updated",
    )


REFRESH_INVENTORY_SQL = """
SELECT product_id || '_' || warehouse_id AS inventory_id, product_id, warehouse_id,
       quantity_available, quantity_reserved, quantity_available - quantity_reserved AS effective_available,
       reorder_threshold, loaded_at AS last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY load_seq DESC) AS rn
      FROM stock_loads) WHERE rn = 1
"""


def upsert_inventory_table(spark: SparkSession, loads: DataFrame, table_dir: str) -> DataFrame:
    """Merge stock loads into the inventory table kept under ``table_dir``.

    Parquet has no MERGE, so every merge writes a new version folder
    ``v=<n>``: loaded keys are replaced whole, other keys are copied.  Readers
    take the highest version; an unfinished write leaves no marker and is
    ignored.
    """
    versions = _inventory_versions(spark, table_dir)
    current = spark.read.parquet(f"{table_dir}/v={versions[-1]}") if versions else None
    merged = refresh_inventory(loads, current)
    version = (versions[-1] + 1) if versions else 1
    merged.write.mode("overwrite").parquet(f"{table_dir}/v={version}")
    spark.range(1).write.mode("overwrite").parquet(f"{table_dir}/_committed/v={version}")
    return spark.read.parquet(f"{table_dir}/v={version}")


def _inventory_versions(spark: SparkSession, table_dir: str) -> list[int]:
    try:
        marks = spark.read.parquet(f"{table_dir}/_committed")
    except AnalysisException:
        return []
    return sorted(r[0] for r in marks.select("v").distinct().collect())


def _valid_orders(feed: DataFrame) -> DataFrame:
    return feed.filter(is_valid_all_rules())


def inventory_lookup(feed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Valid orders whose exact stock key has no current record."""
    return (_valid_orders(feed).select("seq", *STOCK_KEY)
            .join(inventory.select(*STOCK_KEY), STOCK_KEY, "left_anti")
            .select("seq", *STOCK_KEY))


def stock_sufficient(feed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each valid order with a stock record, judged against opening stock.

    Nothing is consumed: every order sees the same opening figures.
    """
    return (_valid_orders(feed).select("seq", "quantity", *STOCK_KEY)
            .join(inventory.select(*STOCK_KEY, "quantity_available", "quantity_reserved"), STOCK_KEY, "inner")
            .select("seq",
                    effective(F.col("quantity_available"), F.col("quantity_reserved")).alias("effective_available"),
                    (effective(F.col("quantity_available"), F.col("quantity_reserved")) >= F.col("quantity"))
                    .alias("sufficient")))


def reorder_candidates(inventory: DataFrame) -> DataFrame:
    """Stock records at or below their reorder threshold; nulls never qualify."""
    eff = effective(F.col("quantity_available"), F.col("quantity_reserved"))
    return (inventory.filter(eff <= F.col("reorder_threshold"))
            .select(*STOCK_KEY, eff.alias("effective_available"), "reorder_threshold"))


def pending_demand(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """PENDING orders (not units) per stock record, zero when none.

    Orders are counted per key before the join, so the join meets one row
    per key on each side.
    """
    return _with_pending(inventory.select(*STOCK_KEY), orders)


def _with_pending(inventory: DataFrame, orders: DataFrame) -> DataFrame:
    pending = (orders.filter(F.col("status") == S.PENDING)
               .groupBy(*STOCK_KEY).agg(F.count(F.lit(1)).alias("pending_orders")))
    return (inventory.join(pending, STOCK_KEY, "left")
            .withColumn("pending_orders", F.coalesce("pending_orders", F.lit(0)).cast("long")))


PENDING_DEMAND_SQL = f"""
WITH waiting AS (
  SELECT product_id, warehouse_id, count(*) AS n FROM order_master WHERE status = 'PENDING' GROUP BY ALL
)
SELECT product_id, warehouse_id, coalesce(n, 0)::BIGINT AS pending_orders
FROM ({REFRESH_INVENTORY_SQL}) LEFT JOIN waiting USING (product_id, warehouse_id)
"""


def inventory_health(inventory: DataFrame, orders: DataFrame) -> DataFrame:
    """Every stock record classified by effective stock against its reorder
    threshold, with its pending order count; lowest stock first."""
    eff = effective(F.col("quantity_available"), F.col("quantity_reserved"))
    return (_with_pending(inventory, orders)
            .select(*STOCK_KEY, "quantity_available", "quantity_reserved",
                    eff.alias("effective_available"), "reorder_threshold",
                    S.stock_health(eff, F.col("reorder_threshold")).alias("stock_health"),
                    "pending_orders")
            .orderBy(F.asc_nulls_last("effective_available"), *STOCK_KEY))


INVENTORY_HEALTH_SQL = f"""
WITH stock AS (
  SELECT *, quantity_available - quantity_reserved AS free FROM ({REFRESH_INVENTORY_SQL})
)
SELECT product_id, warehouse_id, quantity_available, quantity_reserved, free AS effective_available, reorder_threshold,
       CASE WHEN free = 0 THEN 'OUT_OF_STOCK' WHEN free <= reorder_threshold THEN 'REORDER_NOW'
            WHEN free <= 2 * reorder_threshold THEN 'LOW_STOCK' ELSE 'HEALTHY' END AS stock_health,
       pending_orders
FROM stock JOIN ({PENDING_DEMAND_SQL}) USING (product_id, warehouse_id)
ORDER BY free NULLS LAST, product_id, warehouse_id
"""


def health_by_warehouse(stock: DataFrame) -> DataFrame:
    """Stock records per warehouse and health class (classes that occur)."""
    eff = effective(F.col("quantity_available"), F.col("quantity_reserved"))
    return (stock.withColumn("stock_health", S.stock_health(eff, F.col("reorder_threshold")))
            .groupBy("warehouse_id", "stock_health").agg(F.count(F.lit(1)).alias("n_records"))
            .orderBy("warehouse_id", "stock_health"))


def _restocks(moves: DataFrame) -> DataFrame:
    return moves.filter((F.col("move_type") == "RESTOCK") & F.col("quantity").isNotNull())


def restock_events(moves: DataFrame) -> DataFrame:
    """Exact 'RESTOCK' moves as events of a fulfilment run: stock key, quantity,
    the time they arrive and their place among events of that time."""
    return (_restocks(moves)
            .select(*STOCK_KEY, "quantity", F.col("moved_at").alias("received_at"), F.col("move_id").alias("seq")))


def add_restocks(inventory: DataFrame, restocks: DataFrame) -> DataFrame:
    """``inventory`` with the quantities of ``restocks`` added to available stock.

    Restocks commute, so the per-key sum is reduced map-side; keys without a
    record are dropped by the join, and unknown stock stays unknown.
    """
    added = restocks.groupBy(*STOCK_KEY).agg(F.sum("quantity").alias("_added"))
    total = (F.col("quantity_available") + F.coalesce("_added", F.lit(0))).cast("int")
    return (inventory.join(added, STOCK_KEY, "left").withColumn("quantity_available", total)
            .select(*inventory.columns))


def stock_restock(inventory: DataFrame, moves: DataFrame) -> DataFrame:
    """Opening stock plus restocked units per key (exact 'RESTOCK' moves)."""
    return add_restocks(inventory, _restocks(moves)).select(*STOCK_KEY, "quantity_available", "quantity_reserved")


STOCK_RESTOCK_SQL = f"""
WITH inv AS ({REFRESH_INVENTORY_SQL}),
add AS (SELECT product_id, warehouse_id, sum(quantity) AS added FROM stock_moves
        WHERE move_type = 'RESTOCK' AND quantity IS NOT NULL GROUP BY ALL)
SELECT i.product_id, i.warehouse_id, (i.quantity_available + coalesce(a.added, 0))::INTEGER AS quantity_available,
       i.quantity_reserved
FROM inv i LEFT JOIN add a ON i.product_id = a.product_id AND i.warehouse_id = a.warehouse_id
"""


def stock_fulfil(inventory: DataFrame, moves: DataFrame, chunk: int = MOVE_CHUNK) -> DataFrame:
    """Apply exact 'FULFIL' moves in move_id order without any check.

    Each move lowers available by q and sets reserved to max(0, reserved - q).
    After moves q1..qn with prefix sums Q1..Qn the closed form is
    available - Qn and max(reserved, max_k Qk) - Qn, so only the total and the
    largest prefix sum per key are needed.  (total, max prefix) pairs combine
    associatively in order, so each key is cut into move_id ranges that are
    summarised in parallel, and only one row per range is combined per key:
    a key holding a large share of all moves is not funnelled into one task.
    """
    fulfil = (moves.filter((F.col("move_type") == "FULFIL") & F.col("quantity").isNotNull())
              .select(*STOCK_KEY, "move_id", F.col("quantity").cast("long").alias("q"))
              .withColumn("_chunk", F.floor(F.col("move_id") / F.lit(chunk))))
    in_chunk = Window.partitionBy(*STOCK_KEY, "_chunk").orderBy("move_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    chunks = (fulfil.withColumn("_run", F.sum("q").over(in_chunk))
              .groupBy(*STOCK_KEY, "_chunk").agg(F.sum("q").alias("_s"), F.max("_run").alias("_m")))
    earlier = Window.partitionBy(*STOCK_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    per_key = (chunks.withColumn("_p", F.coalesce(F.sum("_s").over(earlier), F.lit(0)))
               .groupBy(*STOCK_KEY).agg(F.sum("_s").alias("_total"), F.max(F.col("_p") + F.col("_m")).alias("_maxp")))
    joined = inventory.select(*STOCK_KEY, "quantity_available", "quantity_reserved").join(per_key, STOCK_KEY, "left")
    moved = F.col("_total").isNotNull()
    return joined.select(
        *STOCK_KEY,
        F.when(moved, F.col("quantity_available") - F.col("_total")).otherwise(F.col("quantity_available"))
        .cast("int").alias("quantity_available"),
        # greatest() skips nulls, so a null opening reservation is kept apart.
        F.when(moved & F.col("quantity_reserved").isNotNull(),
               F.greatest(F.col("quantity_reserved").cast("long"), F.col("_maxp")) - F.col("_total"))
        .otherwise(F.col("quantity_reserved")).cast("int").alias("quantity_reserved"),
    )


INVENTORY_LOOKUP_SQL = f"""
WITH inv AS ({REFRESH_INVENTORY_SQL})
SELECT f.seq, f.product_id, f.warehouse_id FROM order_feed f
WHERE {sql_valid('f.')}
  AND NOT EXISTS (SELECT 1 FROM inv i WHERE i.product_id = f.product_id AND i.warehouse_id = f.warehouse_id)
"""

STOCK_SUFFICIENT_SQL = f"""
WITH inv AS ({REFRESH_INVENTORY_SQL})
SELECT f.seq, i.quantity_available - i.quantity_reserved AS effective_available,
       i.quantity_available - i.quantity_reserved >= f.quantity AS sufficient
FROM order_feed f JOIN inv i ON i.product_id = f.product_id AND i.warehouse_id = f.warehouse_id
WHERE {sql_valid('f.')}
"""

REORDER_CANDIDATES_SQL = f"""
WITH inv AS ({REFRESH_INVENTORY_SQL})
SELECT product_id, warehouse_id, effective_available, reorder_threshold FROM inv
WHERE effective_available <= reorder_threshold
"""

KEY_CONSTRAINTS_SQL = f"""
WITH inv AS ({REFRESH_INVENTORY_SQL})
SELECT 'order_id' AS key_kind, order_id AS key_value, count(*)::BIGINT AS n_rows
FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
UNION ALL
SELECT 'inventory_id', inventory_id, count(*)::BIGINT FROM inv GROUP BY inventory_id HAVING count(*) >= 2
"""


def inventory_init(stock: DataFrame, run_ts) -> DataFrame:
    """New stock records from (product_id, warehouse_id, quantity_available,
    reorder_threshold): nothing reserved yet, stamped with ``run_ts``."""
    return stock.select(
        inventory_id(F.col("product_id"), F.col("warehouse_id")).alias("inventory_id"),
        *STOCK_KEY,
        F.col("quantity_available").cast("int").alias("quantity_available"),
        F.lit(0).alias("quantity_reserved"),
        F.col("reorder_threshold").cast("int").alias("reorder_threshold"),
        ntz(run_ts).alias("last_updated"))
