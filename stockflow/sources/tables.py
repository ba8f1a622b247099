"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions import ntz
from stockflow import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` for reading it as a stream.

    A table is one Parquet file or a folder of them.  A stream takes a single
    file only by a pattern, and this one matches the table either way.
    """
    return table_path(base_dir, f"{{{name}}}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the six stored tables with its declared schema.

    The schema is given, never inferred, so a file with a drifted column type
    fails loudly instead of silently changing the meaning of a report.
    Parquet column pruning and filter pushdown still apply downstream.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_feed")


def stock_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stock_loads")


def stock_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stock_moves")


def order_master(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_master")


def order_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_errors")


def etl_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "etl_runs")


# Defaults of the stored tables for columns a writer leaves out.  ``None``
# stands for the run time.
DEFAULTS = {
    "orders": {"status": "PENDING", "order_date": None, "created_at": None, "updated_at": None},
    "inventory": {"quantity_available": 0, "quantity_reserved": 0, "reorder_threshold": 50, "last_updated": None},
    "pipeline_runs": {"run_timestamp": None},
    "order_errors": {"occurred_at": None, "resolved": False},
}


def with_defaults(df: DataFrame, table: str, schema, run_ts) -> DataFrame:
    """Add the columns of ``schema`` that ``df`` omits: the table's default
    where it has one (the run time for time columns), null otherwise.
    Explicit nulls in columns that are present are kept."""
    out = df
    for field in schema.fields:
        if field.name in df.columns:
            continue
        default = DEFAULTS.get(table, {}).get(field.name, "__none__")
        if default == "__none__":
            value = F.lit(None)
        elif default is None:
            value = ntz(run_ts)
        else:
            value = F.lit(default)
        out = out.withColumn(field.name, value.cast(field.dataType))
    return out.select(*[f.name for f in schema.fields])


def create_if_absent(spark: SparkSession, path: str, schema) -> DataFrame:
    """Open the Parquet table at ``path``, creating it empty with ``schema``
    when nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        return spark.read.schema(schema).parquet(path)
