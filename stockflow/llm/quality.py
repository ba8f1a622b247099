"""Document quality from histogram gradient-boosted trees over text statistics.

Statistics of whole texts are computed once, for all documents.  The trees are
trained in numpy on a bounded sample of labelled rows (``most_rows``) and kept
as flat arrays: node i of a tree has the children 2i + 1 and 2i + 2, so all
documents walk down a tree together, one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.columns import id_bucket, with_text_columns, written
from stockflow.llm.words import mix, range_hashes, slices

STATISTICS = ["words", "bytes_per_word", "lower", "upper", "digit", "mark", "symbol", "other", "distinct_words",
              "repeated_triples", "repeated_lines", "words_per_line"]

_CLASS = np.full(256, 5)  # 0 lower, 1 upper, 2 digit, 3 punctuation mark, 4 symbol, 5 other, 6 space
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2
_CLASS[list(b".,;:!?'\"()-")], _CLASS[list(b"#*$%&|<>{}[]=+/\\_~^@`")], _CLASS[list(b" \t\n\v\f\r")] = 3, 4, 6


def _distinct(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each text has."""
    own = np.sort(mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64((1 << 44) - 1) | (text.astype(np.uint64) << np.uint64(44)))
    new = own[np.flatnonzero(np.r_[True, own[1:] != own[:-1]])] if len(own) else own
    return np.bincount((new >> np.uint64(44)).astype(np.int64), minlength=n)


def statistics(column: pa.Array) -> np.ndarray:
    """The named statistics of each text, (texts, statistics); all 0 for null or empty."""
    out = np.zeros((len(column), len(STATISTICS)), np.float32)
    for part in slices(column):
        n, words = len(part), np.maximum(part.n_words(), 1)
        size = np.diff(part.text_at)
        text = np.repeat(np.arange(n), size)
        kinds = np.bincount(text * 7 + _CLASS[part.data], minlength=7 * n).reshape(n, 7)
        hashes, of_word, triple = part.hashes(), part.text_of_word(), part.windows(3)
        triples = mix(hashes[triple] * np.uint64(3) + hashes[triple + 1] * np.uint64(5) + hashes[triple + 2])
        cut = np.unique(np.concatenate([part.text_at, np.flatnonzero(part.data == 10) + 1]))
        lines = range_hashes(part.data.astype(np.uint64) + np.uint64(1), cut[:-1], cut[1:] - (part.data[cut[1:] - 1] == 10))
        of_line = np.searchsorted(part.text_at, cut[:-1], "right") - 1
        n_lines, n_triples = np.bincount(of_line, minlength=n), np.bincount(of_word[triple], minlength=n)
        filled = np.maximum(size, 1)[:, None]
        out[part.first:part.first + n] = np.column_stack([
            np.log1p(part.n_words()), (size - kinds[:, 6]) / words, kinds[:, :6] / filled,
            _distinct(hashes, of_word, n) / words, 1 - _distinct(triples, of_word[triple], n) / np.maximum(n_triples, 1),
            1 - _distinct(lines, of_line, n) / np.maximum(n_lines, 1), np.log1p(words / np.maximum(n_lines, 1))])
        out[part.first:part.first + n][size == 0] = 0
    return out


@dataclass
class Trees:
    """``feature`` and ``limit`` (trees, nodes), ``leaf`` (trees, leaves), in log odds."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        odds, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            odds += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-odds))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, least: float = 5.0) -> Trees:
    """Boost trees on the logistic loss; splits are sought among ``bins`` quantiles.

    Without rows the result scores every text 0.5; with one label only, close to it.
    """
    n, k = x.shape
    mean = (y.sum() + 1) / (n + 2)
    model = Trees(float(np.log(mean / (1 - mean))), np.zeros((trees, 2 ** depth - 1), np.int64),
                  np.full((trees, 2 ** depth - 1), np.inf, np.float32), np.zeros((trees, 2 ** depth)))
    if n == 0:
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for f in range(k)]
    binned = [np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)]
    odds = np.full(n, model.start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, bend, node = p - y, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            width, base = 2 ** level, 2 ** level - 1
            best = np.full(width, 1e-6)
            for f in range(k):
                at = (node - base) * bins + binned[f]
                g, h = (np.bincount(at, v, width * bins).reshape(width, bins).cumsum(1) for v in (slope, bend))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g ** 2 / (h + 1) + rest_g ** 2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = np.where((h >= least / 4) & (rest_h >= least / 4), gain, 0)[:, :len(edges[f])]
                where = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(width), where] > best)
                best[better] = gain[better, where[better]]
                model.feature[tree, base + better], model.limit[tree, base + better] = f, edges[f][where[better]]
            node = 2 * node + 1 + (x[np.arange(n), model.feature[tree][node]] > model.limit[tree][node])
        leaf = node - (2 ** depth - 1)
        g, h = (np.bincount(leaf, v, 2 ** depth) for v in (slope, bend))
        model.leaf[tree] = -rate * g / (h + 1)
        odds += model.leaf[tree][leaf]
    return model


def train(measured: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", most_rows: int = 20000) -> Trees:
    """Learn from measured documents that have a label: the ``most_rows`` with the smallest key hash.

    Rows whose label is null are left out; a key that is labelled twice counts twice.
    """
    rows = measured.join(labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("__label")), key)
    n = rows.count()
    if n > 1.5 * most_rows:
        # Only the lower end of the hashes is put in order, or each task would send its own ``most_rows``.
        rows = rows.where(F.xxhash64(key) < F.lit(int(1.25 * most_rows / n * 2 ** 64) - 2 ** 63))
    sample = rows.orderBy(F.xxhash64(key), key, "__label").limit(most_rows).select("__label", *STATISTICS).toPandas()
    return fit(sample[STATISTICS].to_numpy(np.float32), sample["__label"].to_numpy(np.float64))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the statistics of its whole texts as columns."""
    return with_text_columns(docs, text, ", ".join(f"{x} float" for x in STATISTICS),
                             lambda column: [pa.array(x) for x in statistics(column).T.copy()])


def score(measured: DataFrame, model: Trees) -> DataFrame:
    """Measured documents with ``score``, the probability of label 1, in place of the statistics."""
    kept = [f for f in measured.schema.fields if f.name not in [*STATISTICS, "score"]]

    def run(batches):
        for batch in batches:
            x = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(len(kept), batch.num_columns)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(model.score(x))], [*(f.name for f in kept), "score"])

    ddl = measured.select(*[f.name for f in kept], F.lit(0.0).cast("double").alias("score")).schema
    return measured.select(*[f.name for f in kept], *STATISTICS).mapInArrow(run, ddl)


def document_quality(spark, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    measured = written(measure(docs.select("doc_id", (id_bucket("doc_id", 5) == 0).alias("held_out"), "text")).drop("text"), "text-statistics")
    model = train(measured.where(~F.col("held_out")), spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score(measured, model).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
