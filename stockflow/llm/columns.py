"""Adding columns that numpy code computes from a text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockflow.session import new_work_dir, remove_own_folder


def id_bucket(column: str, n: int) -> Column:
    """A stable bucket from 0 to n - 1: the CRC-32 of the id written as text, modulo n."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


def with_text_columns(docs: DataFrame, text: str, added: str,
                      compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """All columns of ``docs`` and those that ``compute`` makes of the text column.

    ``added`` names the new columns as DDL.  A column of ``docs`` with one of
    these names is replaced.  Rows keep their partitions; nothing is shuffled.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in docs.schema.fields if f.name not in new.names]
    source = docs.select(*[docs[f.name] for f in kept], docs[text].cast("string").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns[:-1] + compute(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + new.names)

    return source.mapInArrow(run, StructType(kept + new.fields))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in a new folder below the shared checkpoint folder.

    Whatever follows reads the table, so a lost executor costs no work that
    came before, and a result used twice is computed once.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkTables:
    """Tables that one job needs on its way, in a new folder of their own.

    Each cuts the lineage as ``written`` does.  ``last`` stores the result and
    removes all others, since nothing reads them any more.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose = spark, purpose
        self.folder, self.count = new_work_dir(spark, purpose), 0

    def written(self, df: DataFrame, name: str) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def last(self, df: DataFrame) -> DataFrame:
        result = written(df, self.purpose)
        remove_own_folder(self.spark, self.folder)
        return result


def hash_filter(hashes: DataFrame, cells: int) -> np.ndarray:
    """Bits that say which values of the column ``hash`` may occur, modulo ``cells`` (a power of 2 from 32,768).

    Spark puts the bits together in blocks of 4 KB, so the driver gets
    ``cells / 8`` bytes at most, however many rows there are.
    """
    cell = F.pmod("hash", F.lit(cells)) + 1  # the bitmap functions count from 1
    blocks = hashes.groupBy(F.bitmap_bucket_number(cell).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    out = np.zeros(cells // 8, np.uint8)
    for row in blocks.collect():
        out[(row["block"] - 1) * 4096:row["block"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return out


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the filter may hold; false is certain."""
    cell = (hashes.view(np.uint64) & np.uint64(len(bits) * 8 - 1)).astype(np.int64)
    return (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1


def most_frequent(counts: DataFrame, value: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Values and counts ``n`` of at most ``most`` rows: all those above the lowest count that leaves so few."""
    rows = counts.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect()
    least, held = 10_001, 0
    for row in rows:
        held += row["count"]
        if held > most:
            break
        least = row["n"]
    found = counts.where(F.col("n") >= least).select(value, "n").toArrow()
    return found[value].to_numpy(), found["n"].to_numpy()
