"""Distributed running totals.

A running sum over a global order written as one window moves every row of
a window partition into one task.  ``running_totals`` instead cuts the order
into coarse buckets (for example days, or seq ranges), sums each bucket in
parallel, takes the prefix over the bucket totals (one row per bucket) and
adds it to a running sum computed inside each bucket.  Only bucket totals
are ever gathered, and their number is set by the bucket width, not by the
row count, so a hot partition key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, bucket: Column, order_cols: list[str],
                   sums: dict[str, Column], partition_cols: list[str] | None = None) -> DataFrame:
    """Add running sums of ``sums`` (name -> long expression) in the order
    (bucket, *order_cols) within each ``partition_cols`` group.

    ``bucket`` must be non-decreasing in that order.  Each sum includes the
    current row.
    """
    parts = list(partition_cols or [])
    names = list(sums)
    staged = df.withColumn("_bucket", bucket)
    for name, expr in sums.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    totals = staged.groupBy(*parts, "_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_bucket",
                            *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in names])
    inside = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = staged
    for n in names:
        local = local.withColumn(f"_l_{n}", F.sum(f"_v_{n}").over(inside))
    joined = local.join(offsets, [*parts, "_bucket"], "left")
    for n in names:
        joined = joined.withColumn(n, (F.col(f"_l_{n}") + F.col(f"_o_{n}")).cast("long"))
    drop = ["_bucket"] + [f"_{p}_{n}" for n in names for p in ("v", "l", "o")]
    return joined.drop(*drop)
