"""Raw order CSV drops.

Files are UTF-8 CSV with a header row, comma separators, strings in double
quotes with inner quotes doubled, and a null written as an empty unquoted
field.  They are read with the declared order feed schema, never inferred.

Blank, padded, tab, U+2003 and U+00A0 strings survive unchanged, and a
quoted empty string stays an empty string.  Spark maps any field equal to
``nullValue`` to null, so ``nullValue`` is set to a NUL character (which
never appears in order text) and only truly empty unquoted fields, which the
parser reports as null, become null.  A field that does not parse as its
column type (say, a quantity of "ten") is read as null, so the order later
fails validation instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.schemas import ORDER_FEED

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed raw orders from the CSV files under ``path``."""
    return spark.read.schema(ORDER_FEED).options(**CSV_OPTIONS).csv(path)
