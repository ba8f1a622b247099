"""Scoring texts with a word-pair language model by deleted interpolation.

The probability of a word mixes three estimates: its share among the words seen
after the word before it, its share of all words, and an even share, which is
all that a word has that training never saw.  The weights depend on how often the
word before was seen; expectation-maximisation learns them on texts whose counts
were held out.  Scores then use the counts of all training texts.

Every word and every pair is counted, under a hash of its own.  The end of a text
is a word too, and the one before the first, so a word is followed by another as
often as it occurs: its own count is the total of its pairs.

Texts are worked on in chunks.  A chunk asks for each of its different words and
pairs once, in blocks of sorted hashes by range; one task per range adds up what all
chunks say and answers each in the order it asked.  The answers then meet the
chunk's texts.  A frequent word is one entry of a block like any other, so no task
gets more for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.columns import id_bucket, written
from stockflow.llm.words import mix, slices

CHUNK_BYTES = 1 << 23
# Text for each range of hashes, so that a range fits into a task's memory; few texts still use all tasks.
RANGE_BYTES = 1 << 25
LEAST_RANGES = 64
BUCKETS = 16
STEPS = 8  # quantisation of logarithms in the histogram that sets the weights, per factor of 2
NEVER = 1  # stands for the logarithm of 0 there; shares have none above 0

HELD_OUT, TUNING, COUNTED = range(3)  # fold 0, fold 1, all others
_END, _ONE = np.uint64(1 << 40), np.uint64(1)
_AFTER = np.uint64(0xD6E8FEB86659FD93)
_KEY_BYTES = 6  # what a range's hashes are told apart by, besides the range
_ZSTD = "zstd"


@dataclass
class Model:
    """Counts for every chunk, sums over all words, and the weights of the estimates by how often the word before was seen."""

    counts: DataFrame
    ranges: int
    total: int
    distinct: int
    weights: np.ndarray = field(default_factory=lambda: np.full((BUCKETS, 3), 1 / 3))


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Whole texts of one kind, about CHUNK_BYTES at most."""
    kinds = np.minimum(pc.fill_null(batch.column("fold"), HELD_OUT).to_numpy(), COUNTED)
    for kind in np.unique(kinds):
        rows = batch.filter(pa.array(kinds == kind))
        size = np.cumsum(pc.fill_null(pc.binary_length(rows.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(size // CHUNK_BYTES)) + 1, [len(rows)]])
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            yield int(kind), rows.slice(first, last - first)


def _keys(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Text of every token, and the hashes of all tokens followed by those of the pairs they end; words are even, pairs odd."""
    texts, words, pairs = [], [], []
    for part in slices(chunk.column("text"), 1 << 20):
        hashes, of_word = part.hashes(lower=True), part.text_of_word()
        now = np.full(len(hashes) + len(part), _END)
        now[np.arange(len(hashes)) + of_word] = hashes
        before = np.concatenate([[_END], now[:-1]])
        texts.append(part.first + np.repeat(np.arange(len(part)), part.n_words() + 1))
        words.append(mix(now) & ~_ONE)
        pairs.append(mix(before * _AFTER + now) | _ONE)
    return np.concatenate(texts), np.concatenate(words + pairs)


def _name(keys: np.ndarray) -> int:
    """Names a chunk by what it asks, so texts that are read again find their answers."""
    return int.from_bytes(hashlib.blake2b(keys.tobytes(), digest_size=8).digest(), "little", signed=True)


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype(np.int64).tobytes(), _ZSTD, asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * 8, _ZSTD), np.int64)


def _asked(docs: DataFrame, ranges: int) -> DataFrame:
    """What each chunk asks of each range: its different hashes, and how often it holds them."""
    shift = np.uint64(64 - (ranges.bit_length() - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, chunk in _chunks(batch):
                keys, n = np.unique(_keys(chunk)[1], return_counts=True)
                at = np.searchsorted(keys >> shift, np.arange(ranges + 1, dtype=np.uint64))
                short = np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES])
                used = np.flatnonzero(np.diff(at))
                yield pa.RecordBatch.from_arrays([
                    pa.array(used.astype(np.int32)), pa.array(np.full(len(used), _name(keys))), pa.array(np.full(len(used), kind, np.int32)),
                    pa.array([short[at[i]:at[i + 1]].tobytes() for i in used], pa.binary()),
                    pa.array([_packed(n[at[i]:at[i + 1]]) for i in used], pa.binary())], ["range", "chunk", "kind", "keys", "n"])

    return docs.mapInArrow(run, "range int, chunk long, kind int, keys binary, n binary")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows with the same first column, which stand together."""
    held: list[dict] = []
    for batch in batches:
        name = batch.schema.names[0]
        for i in range(len(batch)):
            row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
            if held and held[0][name] != row[name]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _answers(asked: DataFrame) -> DataFrame:
    """For each question the counts over all training texts (``n``) and, for tuning, without the tuning texts (``rest``).

    The sums over the words of a range stand in its first row.
    """
    names = ["range", "chunk", "kind", "n", "rest", "total", "distinct", "rest_total", "rest_distinct"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            sizes = [len(r["keys"]) // _KEY_BYTES for r in rows]
            at = np.concatenate([[0], np.cumsum(sizes)])
            wide = np.zeros((at[-1], 8), np.uint8)
            wide[:, :_KEY_BYTES] = np.frombuffer(b"".join(r["keys"] for r in rows), np.uint8).reshape(-1, _KEY_BYTES)
            keys, place = np.unique(wide.view(np.uint64).ravel(), return_inverse=True)
            counts = np.zeros((3, len(keys)), np.int64)
            for i, r in enumerate(rows):
                counts[r["kind"], place[at[i]:at[i + 1]]] += _unpacked(r["n"], sizes[i])  # a question has each hash once
            rest = counts[COUNTED]
            n, word = rest + counts[TUNING], keys & _ONE == 0
            sums = [n[word].sum(), (n[word] > 0).sum(), rest[word].sum(), (rest[word] > 0).sum()]
            told = []
            for i, r in enumerate(rows):
                mine = place[at[i]:at[i + 1]]
                told.append([r["range"], r["chunk"], r["kind"], _packed(n[mine]), _packed(rest[mine]) if r["kind"] == TUNING else None, *(int(x) * (i == 0) for x in sums)])
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*told, strict=True), types, strict=True)], names)

    types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 4]
    return asked.repartition("range").sortWithinPartitions("range").mapInArrow(
        run, "range int, chunk long, kind int, n binary, rest binary, total long, distinct long, rest_total long, rest_distinct long")


def _with_counts(docs: DataFrame, answers: DataFrame, ranges: int, kinds: list[int], schema: str, make) -> DataFrame:
    """Rows that ``make(chunk, text, pair, before, now)`` gives: the text of every token, and the counts of its pair, the word before and itself.

    ``answers`` has chunk, range and data.
    """
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, chunk in _chunks(batch):
                if kind in kinds:
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, chunk.schema, options=pa.ipc.IpcWriteOptions(compression=_ZSTD)) as stream:
                        stream.write_batch(chunk)
                    name = _name(np.unique(_keys(chunk)[1]))
                    yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([ranges], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["chunk", "range", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            told = {r["range"]: r["data"] for r in rows if r["range"] < ranges}  # equal chunks have equal answers
            for r in rows:
                if r["range"] < ranges:
                    continue
                chunk = pa.ipc.open_stream(r["data"]).read_next_batch()
                text, keys = _keys(chunk)
                keys, place = np.unique(keys, return_inverse=True)
                at = np.searchsorted(keys >> shift, np.arange(ranges + 1, dtype=np.uint64))
                used = np.flatnonzero(np.diff(at))
                if set(used.tolist()) != set(told):
                    raise RuntimeError("the texts were read in another order than when they were counted; store them as a table first")
                n = np.concatenate([_unpacked(told[i], at[i + 1] - at[i]) for i in used])[place]
                now, pair = n[:len(text)], n[len(text):]
                end = n[np.flatnonzero(np.diff(text, append=-1))[0]]  # the last token of a text is its end
                yield pa.RecordBatch.from_arrays(make(chunk, text, pair, np.concatenate([[end], now[:-1]]), now), names)

    shift = np.uint64(64 - (ranges.bit_length() - 1))
    names = [x.split()[0] for x in schema.split(", ")]
    both = docs.mapInArrow(texts, "chunk long, range int, data binary").unionByName(answers)
    return both.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(run, schema)


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(before + 1).astype(np.int64), BUCKETS - 1)


def learn_weights(docs: DataFrame, answers: DataFrame, ranges: int, total: int, distinct: int, rounds: int = 50) -> np.ndarray:
    """Mixture weights by bucket of the word before, from expectation-maximisation over all tokens of the tuning texts.

    Tokens are counted by bucket and by both estimates on a logarithmic scale, so
    the driver sees a histogram of bounded size however many texts there are.
    """
    def step(share: np.ndarray) -> np.ndarray:
        return np.where(share > 0, np.maximum(np.round(np.log2(np.where(share > 0, share, 1)) * STEPS), -40 * STEPS), NEVER).astype(np.int64)

    def make(chunk, text, pair, before, now):
        cells = np.stack([_bucket(before), step(pair / np.maximum(before, 1)), step(now / max(total, 1))])
        code, n = np.unique((cells[0] * 1024 + cells[1] + 512) * 1024 + cells[2] + 512, return_counts=True)
        return [pa.array(code), pa.array(n)]

    table = _with_counts(docs, answers, ranges, [TUNING], "code long, n long", make).groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    code, n = table["code"].to_numpy().astype(np.int64), table["n"].to_numpy().astype(float)
    bucket, steps = code >> 20, np.stack([(code >> 10 & 1023) - 512, (code & 1023) - 512], 1)
    odds = np.column_stack([np.where(steps == NEVER, 0, np.exp2(steps / STEPS)), np.full(len(code), 1 / (distinct + 1))])
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        part = weights[bucket] * odds
        part *= (n / part.sum(1))[:, None]
        # One token for each estimate keeps buckets without data even.
        weights = np.column_stack([np.bincount(bucket, part[:, i], BUCKETS) for i in range(3)]) + 1
        weights /= weights.sum(1, keepdims=True)
    weights[0, 0] = 0  # nothing was seen after a word that was never seen
    return weights / weights.sum(1, keepdims=True)


def learn(docs: DataFrame) -> Model:
    """The model from ``docs`` (id, fold, text), which are read again in the same order: a stored table, say."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = max(LEAST_RANGES, 1 << (size // RANGE_BYTES).bit_length())
    answers = written(_answers(_asked(docs, ranges)), "word-pairs")
    sums = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct", "rest_total", "rest_distinct")]).first()
    tuning = answers.where(F.col("kind") == TUNING).select("chunk", "range", F.col("rest").alias("data"))
    return Model(answers.select("chunk", "range", F.col("n").alias("data")), ranges, sums[0], sums[1], learn_weights(docs, tuning, ranges, sums[2], sums[3]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``id``, ``fold``, token counts, ``base_score`` and ``score`` (log10 probabilities) of every text the model was learned with."""
    total, distinct, weights = model.total, model.distinct, model.weights

    def make(chunk, text, pair, before, now):
        weight, size = weights[_bucket(before)], len(chunk)
        odds = weight[:, 0] * pair / np.maximum(before, 1) + weight[:, 1] * now / max(total, 1) + weight[:, 2] / (distinct + 1)
        base = np.log10((now + 0.1) / (total + 0.1 * (distinct + 1)))
        return [chunk.column("id"), chunk.column("fold"), pa.array(np.bincount(text, minlength=size)), pa.array(np.bincount(text, now > 0, size).astype(np.int64)),
                pa.array(np.bincount(text, base, size)), pa.array(np.bincount(text, np.log10(odds), size))]

    kind = docs.select("id").schema["id"].dataType.simpleString()
    return _with_counts(docs, model.counts, model.ranges, [HELD_OUT, TUNING, COUNTED], f"id {kind}, fold int, n_tokens long, n_known long, base_score double, score double", make)


def document_scores(spark, base_dir: str) -> DataFrame:
    """Log10 probability of every document, under the model and under smoothed word frequencies alone."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    docs = docs.select(F.col("doc_id").alias("id"), id_bucket("doc_id", 10).cast("int").alias("fold"), F.coalesce("text", F.lit("")).alias("text"))
    model = learn(docs)
    return score(docs, model).select(
        F.col("id").alias("doc_id"), (F.col("fold") == 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
