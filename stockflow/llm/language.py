"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of a text's UTF-8 bytes in both directions, gives
every byte a probability for each language, and a document the mean over all
its bytes.  It is small on purpose: its weights are a few kilobytes, so they
travel with the task, and one pass costs a few hundred operations a byte.

Training runs in numpy by backpropagation through time on a bounded sample of
passages (``passages_per_language``); labelling covers every byte of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.columns import id_bucket, with_text_columns
from stockflow.llm.words import slices

UNKNOWN = "und"
HIDDEN = 8
WINDOW = 128
# Windows that one pass labels together.
BATCH = 2048
PASSAGE_BYTES = 64


def _softmax(x: np.ndarray, axis: int) -> np.ndarray:
    x = np.exp(x - x.max(axis, keepdims=True))
    return x / x.sum(axis, keepdims=True)


@dataclass
class LanguageModel:
    """Weights, with direction (left to right, right to left) as the first axis.

    ``inputs`` (2, 3H, 256) holds what each byte adds to the update gate, the
    reset gate and the candidate state; ``recurrent`` (2, 3H, H) what the state
    before adds; ``outputs`` (2, K, H) and ``bias`` (K, 1) give the languages.
    """

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    def _trace(self, data: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """Each step's values over windows (steps, windows), as training needs them."""
        hidden, steps, trace = self.recurrent.shape[2], len(data), []
        state = np.zeros((2, hidden, data.shape[1]), np.float32)
        for t in range(steps):
            given = np.stack([self.inputs[0].take(data[t], 1), self.inputs[1].take(data[steps - 1 - t], 1)])
            past = self.recurrent @ state
            gates = 0.5 * np.tanh(0.5 * (given[:, :2 * hidden] + past[:, :2 * hidden])) + 0.5
            candidate = np.tanh(given[:, 2 * hidden:] + gates[:, hidden:] * past[:, 2 * hidden:])
            before, state = state, candidate + gates[:, :hidden] * (state - candidate)
            trace.append((before, gates, candidate, past[:, 2 * hidden:], state))
        return trace

    def label_windows(self, data: np.ndarray) -> np.ndarray:
        """Probabilities (steps, languages, windows) of every byte of ``data`` (steps, windows).

        The same recurrence as in training, on arrays that are made once.
        """
        steps, n = data.shape
        h = self.recurrent.shape[2]
        half = np.repeat(np.float32([0.5, 1]), [2 * h, h])[:, None]  # a sigmoid is a tanh of half its input
        inputs, recurrent = self.inputs * half, self.recurrent * half
        scores = np.empty((steps, len(self.languages), n), np.float32)
        scores[:] = self.bias
        state, given, past = np.zeros((2, h, n), np.float32), *np.empty((2, 2, 3 * h, n), np.float32)
        gates, candidate, before = given[:, :2 * h], given[:, 2 * h:], past[:, 2 * h:]
        for t in range(steps):
            for way, at in enumerate((t, steps - 1 - t)):
                np.take(inputs[way], data[at], axis=1, out=given[way], mode="clip")
            np.matmul(recurrent, state, out=past)
            gates += past[:, :2 * h]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            before *= gates[:, h:]
            candidate += before
            np.tanh(candidate, out=candidate)
            state -= candidate
            state *= gates[:, :h]
            state += candidate
            for way, at in enumerate((t, steps - 1 - t)):
                scores[at] += self.outputs[way] @ state[way]
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def label_texts(self, column: pa.Array) -> np.ndarray:
        """Mean language probabilities over all bytes of each text, (texts, languages)."""
        pooled = np.zeros((len(column), len(self.languages)))
        for part in slices(column, 1 << 19):
            size = np.diff(part.text_at)
            windows = -(-size // WINDOW)
            text = np.repeat(np.arange(len(part)), windows)
            nth = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
            start = part.text_at[text] + nth * WINDOW
            length = np.minimum(part.text_at[text + 1] - start, WINDOW)
            for a in range(0, len(text), BATCH):
                begin, own = start[a:a + BATCH], length[a:a + BATCH]
                step = np.arange(own.max())[:, None]
                # A window that the text does not fill repeats it; repeats do not count.
                odds = self.label_windows(part.data[begin + step % own].astype(np.intp))
                odds *= (step < own)[:, None]
                np.add.at(pooled, part.first + text[a:a + BATCH], odds.sum(0).T)
            pooled[part.first:part.first + len(part)] /= np.maximum(size, 1)[:, None]
        return pooled


def fit(data: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 400,
        batch: int = 256, rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Train on passages ``data`` (bytes, passages), each wholly in language ``labels``."""
    rng = np.random.default_rng(seed)
    k, h = len(languages), HIDDEN
    near = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = LanguageModel(languages, near(2, 3 * h, 256), near(2, 3 * h, h), near(2, k, h), np.zeros((k, 1), np.float32))
    weights = [model.inputs, model.recurrent, model.outputs, model.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    per_language = [np.flatnonzero(labels == i) for i in range(k)]
    for step in range(1, steps + 1):
        # Every language weighs the same, however many passages it has.
        picked = np.concatenate([rng.choice(x, max(1, batch // k)) for x in per_language])
        grads = _gradients(model, data[:, picked], labels[picked])
        pace = rate * (1 - step / (steps + 1))
        for w, g, m, v in zip(weights, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def _gradients(model: LanguageModel, data: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, back through time."""
    steps, n = data.shape
    h = model.recurrent.shape[2]
    trace = model._trace(data)
    scores = np.zeros((steps, len(model.languages), n), np.float32) + model.bias
    for t in range(steps):
        scores[t] += model.outputs[0] @ trace[t][4][0]
        scores[steps - 1 - t] += model.outputs[1] @ trace[t][4][1]
    wrong = _softmax(scores, 1)
    wrong[:, labels, np.arange(n)] -= 1
    wrong /= steps * n
    inputs, recurrent, outputs = (np.zeros_like(w) for w in (model.inputs, model.recurrent, model.outputs))
    later = np.zeros((2, h, n), np.float32)
    for t in reversed(range(steps)):
        before, gates, candidate, past, state = trace[t]
        here = np.stack([wrong[t], wrong[steps - 1 - t]])
        outputs += here @ state.transpose(0, 2, 1)
        d_state = later + model.outputs.transpose(0, 2, 1) @ here
        update, reset = gates[:, :h], gates[:, h:]
        d_candidate = d_state * (1 - update) * (1 - candidate ** 2)
        d_gates = np.concatenate([d_state * (before - candidate), d_candidate * past], 1) * gates * (1 - gates)
        d_past = np.concatenate([d_gates, d_candidate * reset], 1)
        d_given = np.concatenate([d_gates, d_candidate], 1)
        recurrent += d_past @ before.transpose(0, 2, 1)
        for way, read in ((0, data[t]), (1, data[steps - 1 - t])):
            order = np.argsort(read, kind="stable")
            values, at = np.unique(read[order], return_index=True)
            inputs[way][:, values] += np.add.reduceat(d_given[way][:, order], at, axis=1)
        later = d_state * update + model.recurrent.transpose(0, 2, 1) @ d_past
    return [inputs, recurrent, outputs, wrong.sum((0, 2))[:, None]]


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          passages_per_language: int = 1500) -> LanguageModel:
    """Learn the languages of ``labelled``, from a bounded sample of its passages.

    Rows without text or language are left out.  Per language, the
    ``passages_per_language`` rows with the smallest hash of ``key`` give one
    passage each, from a place in the text that the hash picks.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    rows = rows.select(F.col(lang).alias("lang"), F.xxhash64(F.col(key), F.length(text)).alias("hash"), F.col(text).alias("text"))
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"))
    share = (F.col("hash").cast("double") / 2.0 ** 64 + 0.5) * F.col("n")
    passage = F.substring("text", F.pmod("hash", F.greatest(F.length("text") - PASSAGE_BYTES, F.lit(1))).cast("int") + 1, F.lit(PASSAGE_BYTES))
    # Passages are cut out first, so that the join never moves whole texts.
    passages = rows.select("lang", "hash", passage.alias("text"))
    few = passages.join(counts, "lang").where(share < 1.3 * passages_per_language + 50).select("lang", "hash", "text")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    sample = few.withColumn("rank", rank).where(F.col("rank") <= passages_per_language).orderBy("lang", "rank").toPandas()
    languages = sorted(set(sample["lang"]))
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((2, 3 * HIDDEN, 256), np.float32), np.zeros((2, 3 * HIDDEN, HIDDEN), np.float32),
                             np.zeros((2, 1, HIDDEN), np.float32), np.zeros((1, 1), np.float32))
    # Short passages repeat, so that a passage is text from end to end.
    data = np.stack([np.resize(np.frombuffer(x.encode() + b" ", np.uint8), PASSAGE_BYTES) for x in sample["text"]], 1)
    return fit(data, np.searchsorted(languages, sample["lang"]), languages)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's mean probability over the text.

    A text that is null, empty or without any letter gets ``und`` and 0.  Equal
    probabilities go to the language that sorts first.  Rows are neither
    dropped nor merged; columns with these two names are replaced.
    """
    names = pa.array(model.languages + [UNKNOWN])

    def label(column: pa.Array) -> list[pa.Array]:
        pooled = model.label_texts(column)
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best = np.where(lettered, pooled.argmax(1), len(model.languages))
        return [names.take(pa.array(best)), pa.array(np.where(lettered, np.clip(pooled.max(1), 0, 1), 0.0))]

    return with_text_columns(docs, text, "lang_pred string, score double", label)


def document_languages(spark, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = id_bucket("doc_id", 4) == 2
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")
