"""The store's four tables in the catalog, with declared column defaults.

Spark keeps a column's default with the table.  Statements that leave the column
out get it, and ``fill_omitted`` applies it to rows that carry a null instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from stockflow.functions import ntz
from stockflow.schemas import ETL_RUNS, INVENTORY, ORDER_ERRORS, ORDER_MASTER

NOW = "localtimestamp()"
TABLES = {
    "orders": (ORDER_MASTER, {"status": "'PENDING'", "order_date": NOW, "created_at": NOW, "updated_at": NOW}),
    "inventory": (INVENTORY, {"quantity_available": "0", "quantity_reserved": "0", "reorder_threshold": "50", "last_updated": NOW}),
    "pipeline_runs": (ETL_RUNS, {"run_timestamp": NOW}),
    "order_errors": (ORDER_ERRORS, {"occurred_at": NOW, "resolved": "false"}),
}


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the tables of ``database`` that are not there yet; others keep their rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, (schema, defaults) in TABLES.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" + (f" DEFAULT {defaults[f.name]}" if f.name in defaults else "") for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet")


def fill_omitted(rows: DataFrame, table: StructType, run_ts: dt.datetime) -> DataFrame:
    """``rows`` with the columns of ``table``; a null or missing value takes the column's declared default.

    Times default to ``run_ts``.  Columns without a default stay null.
    """
    def value(field):
        given = F.col(field.name) if field.name in rows.columns else F.lit(None)
        default = field.metadata.get("CURRENT_DEFAULT")
        if default is not None:
            given = F.coalesce(given, ntz(run_ts) if isinstance(field.dataType, TimestampNTZType) else F.expr(default))
        return given.cast(field.dataType).alias(field.name)

    return rows.select(*[value(field) for field in table.fields])


def append_rows(rows: DataFrame, database: str, name: str, run_ts: dt.datetime) -> DataFrame:
    """Append ``rows`` to a table of ``database``, defaults filled in, and return the table."""
    spark = rows.sparkSession
    fill_omitted(rows, spark.table(f"{database}.{name}").schema, run_ts).write.insertInto(f"{database}.{name}")
    return spark.table(f"{database}.{name}")
