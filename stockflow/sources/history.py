"""Lasting tables that change together.

A ``History`` is a folder with several tables.  Each table is a list of parts,
Parquet folders that are never changed.  A version says which parts each table
has; it is one small file, so that all tables move to the next version together
or not at all:

    <folder>/parts/<random name>     rows
    <folder>/versions/<n>            table, part and schema of version n

Parts that a stopped writer left without a version are never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = "version long, name string, part string, format string"


class History:
    """One writer at a time; readers keep the version they opened."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        try:
            marks = spark.read.schema(_VERSION).parquet(f"{self.folder}/versions/*")
            latest = marks.join(marks.agg(F.max("version").alias("version")), "version").collect()
        except AnalysisException:
            latest = []
        self.version = latest[0]["version"] if latest else 0
        self.parts: dict[str, list[tuple[str, StructType]]] = {}
        for row in latest:
            self.parts.setdefault(row["name"], []).append((row["part"], StructType.fromJson(json.loads(row["format"]))))

    def table(self, name: str) -> DataFrame:
        """Rows of a table in this version."""
        return self._read(self.parts[name])

    def _read(self, parts: list[tuple[str, StructType]]) -> DataFrame:
        return self.spark.read.schema(parts[0][1]).parquet(*[path for path, _ in parts])

    def write_part(self, rows: DataFrame) -> tuple[str, StructType]:
        """Store ``rows`` as a part that no version names yet."""
        path = f"{self.folder}/parts/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return path, rows.schema

    def commit(self, parts: dict[str, list[tuple[str, StructType]]]) -> None:
        """Make ``parts`` the content of the tables it names; others stay."""
        after = {**self.parts, **parts}
        rows = [(self.version + 1, name, path, schema.json()) for name, held in after.items() for path, schema in held]
        self.spark.createDataFrame(rows, _VERSION).coalesce(1).write.parquet(f"{self.folder}/versions/{self.version + 1}")
        self.version, self.parts = self.version + 1, after

    def without(self, name: str, keys: DataFrame) -> list[tuple[str, StructType]]:
        """Parts of table ``name`` without rows that have one of ``keys`` (in all its columns).

        Only parts that hold such rows are written anew.
        """
        held = self.parts.get(name, [])
        if not held:
            return []
        placed = self._read(held).select(*keys.columns, F.regexp_extract(F.input_file_name(), r"([^/]+)/[^/]+$", 1).alias("part")).distinct()
        hit = placed.join(keys, keys.columns, "left_semi").select("part").distinct()
        touched = {row["part"] for row in hit.collect()}
        return [self.write_part(self._read([part]).join(keys, keys.columns, "left_anti")) if part[0].rsplit("/", 1)[-1] in touched else part for part in held]
