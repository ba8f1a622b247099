"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and works on all that the stage before
it kept.  ``run`` writes every stage as a table, so a restart or a lost executor
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import contamination, language, neardup, packing, privacy
from stockflow.llm.columns import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without any letter; all others have a language, predicted where none is given."""
    found = language.identify(docs, language.train(docs))
    return found.where(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; rows with equal id and text become one."""
    groups = neardup.near_duplicates(docs)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contamination.find_contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts and bring their lengths up to date."""
    return privacy.redact(privacy.sanitise(docs)).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("PII", redact_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.lower().replace(" ", "-"))
    return docs
