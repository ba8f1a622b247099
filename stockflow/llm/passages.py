"""Removing passages that occur more than once in a corpus.

A window of ``length`` words that also starts anywhere else, in the same text or
another, is repeated; every word that a repeated window covers is removed.

Automata of reference texts can't be sent to every document when the reference
is the corpus itself: their number grows with it, and each would see all texts.
So windows meet through their hashes instead, in two steps:

1. Each window is led by the smallest hash among its runs of ``ANCHOR`` words.
   Neighbouring windows share it, so there are few anchors, and equal windows
   have equal ones.  Windows whose anchor occurs once are unique.
2. Only the other windows are counted by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.columns import hash_filter, may_hold
from stockflow.llm.words import TextSlice, range_hashes, slices

LENGTH = 35
ANCHOR = 20
# Cells of the filter for repeated anchors (8 MB).  When a corpus fills it, more windows are counted; results stay the same.
FILTER_CELLS = 1 << 26


def _slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """choose() over values[i:i + width] for each i that has so many."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:len(values) - step], values[step:])
        done += step
    return values


def anchors(part: TextSlice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, the anchor of each, and the anchors by place, each place once."""
    size, first = min(ANCHOR, length), part.windows(length)
    if not len(first):
        return first, *np.zeros((2, 0), np.uint64)
    hashes = part.hashes()
    at = np.arange(len(hashes) - size + 1)
    runs = np.maximum(range_hashes(hashes, at, at + size), np.uint64(1))
    least = _slide(runs, length - size + 1, np.minimum)
    # A place is an anchor if some window that holds it has nothing smaller.
    own = np.zeros(len(runs) + length - size, np.uint64)
    own[first + length - size] = least[first]
    return first, least[first], runs[_slide(own, length - size + 1, np.maximum) == runs]


def _counts(docs: DataFrame, length: int, repeated: np.ndarray | None) -> DataFrame:
    """``hash`` and ``n`` of everything that occurs more than once: anchors, or windows whose anchor is ``repeated``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for part in slices(batch.column(0)):
                first, lead, places = anchors(part, length)
                found.append(places if repeated is None else _hashes(part, first[may_hold(repeated, lead)], length))
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["hash", "n"])

    return docs.select("__text").mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1")


def _hashes(part: TextSlice, first: np.ndarray, length: int) -> np.ndarray:
    return range_hashes(part.hashes(), first, first + length)


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``row`` and first word ``at`` of every repeated window of ``docs`` (row, __text)."""
    bits = hash_filter(_counts(docs, length, None), FILTER_CELLS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                first, lead, _ = anchors(part, length)
                first = first[may_hold(bits, lead)]
                text = np.searchsorted(part.word_at, first, "right") - 1
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(part.first + text)), pa.array((first - part.word_at[text]).astype(np.int32)),
                                                  pa.array(_hashes(part, first, length).view(np.int64))], ["row", "at", "hash"])

    return docs.select("row", "__text").mapInArrow(run, "row long, at int, hash long").join(_counts(docs, length, bits).select("hash"), "hash").select("row", "at")


def remove_repeated(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    ``kept_text`` joins the words that stay by one space.  Null and empty texts,
    and those shorter than a window, lose nothing.  All copies of a passage go,
    also those in equal rows.
    """
    # Equal rows may share a number: the same of their windows are repeated.
    marked = docs.drop("kept_text", "n_words", "n_removed").withColumn("__text", F.coalesce(F.col(text).cast("string"), F.lit("")))
    marked = marked.withColumn("__row", F.xxhash64("__text"))
    places = repeated_windows(marked.select(F.col("__row").alias("row"), "__text"), length).groupBy(F.col("row").alias("__row")).agg(F.collect_set("at").alias("__at"))
    joined = marked.join(places, "__row", "left")
    kept = [c for c in marked.columns if c not in ("__row", "__text")]
    schema = marked.select(*kept).schema.add("kept_text", "string").add("n_words", "long").add("n_removed", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(len(kept) + 1)
            texts, totals, removed = [], [], []
            for part in slices(batch.column(len(kept))):
                own = places.slice(part.first, len(part))
                change = np.zeros(len(part.starts) + 1, np.int64)
                at = own.flatten().to_numpy(zero_copy_only=False) + np.repeat(part.word_at[:-1], own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                np.add.at(change, at, 1)
                np.add.at(change, at + length, -1)
                stays = np.cumsum(change)[:-1] == 0
                raw = part.data.tobytes()
                for a, b in zip(part.word_at[:-1].tolist(), part.word_at[1:].tolist(), strict=True):
                    left = np.flatnonzero(stays[a:b]) + a
                    texts.append(b" ".join([raw[x:y] for x, y in zip(part.starts[left].tolist(), part.ends[left].tolist(), strict=True)]))
                    totals.append(b - a)
                    removed.append(b - a - len(left))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], schema.names)

    return joined.select(*kept, "__text", "__at").mapInArrow(run, schema)


def unrepeated_documents(spark, base_dir: str) -> DataFrame:
    """Word counts of every document and the hash of what is left without repeated passages."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
