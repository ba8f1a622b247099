"""Benchmark questions in training text, even with other numbers, names or units.

Texts are turned into templates: a number, a name (a capitalised word) or a unit
after a number becomes a slot that keeps its type only.  Windows of template words
are hashed and joined.  The first word of a sentence has a capital either way, so
windows with one are hashed twice, with the word as it is and as a name.

Slots must be consistent: where a question repeats a value, the copy must repeat
its own, and where values differ they must differ.  A slot is therefore written
as the distance to the slot before it, in the same window, with the same value.
Two windows are then equal exactly when one becomes the other by renaming values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.columns import hash_filter, may_hold
from stockflow.llm.words import TextSlice, mix, range_hashes, slices

WINDOW = 8
# Windows must hold at least this many words that are no slots.
LEAST_WORDS = 5
LEAST_SHARE = 0.5
UNITS = """
% $ € £ °C °F cm cents centimeters days dollars euros feet ft g grams h hours inches kg kilograms kilometers km kmh km/h
L lb lbs liters m meters miles min minutes ml mm months mph pounds s seconds weeks yards years
""".split()
# Cells of the filter that says which windows a benchmark may hold; its size never grows.
FILTER_CELLS = 1 << 20

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b".,;:!?'\"()[]{}*_")] = True
_CAPITAL, _DIGIT, _LETTER, _STOP = (np.zeros(256, bool) for _ in range(4))
_CAPITAL[65:91] = _DIGIT[48:58] = _LETTER[97:123] = _LETTER[65:91] = _LETTER[128:] = True
_STOP[list(b".!?:\"")] = True
_NAME, _NUMBER, _UNIT, _LITERAL = mix(np.array([101, 102, 103, 104], np.uint64))


def _within(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many bytes of each range have the flag."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[ends] - sums[starts]


def _unit_hashes() -> np.ndarray:
    return np.concatenate([x.hashes() for x in slices(pa.array([" ".join(UNITS)]))])


def templates(part: TextSlice, names_open: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its template code (with ``names_open``, capitalised first words of sentences are names), for slots the distance to the same value before (0 if none, -1 for other words), and its own hash."""
    data, starts, ends = part.data, part.starts.copy(), part.ends.copy()
    for _ in range(3):  # marks around a word do not count
        longer = ends - starts > 1
        starts += longer & _PUNCTUATION[data[starts]]
        longer = ends - starts > 1
        ends -= longer & _PUNCTUATION[data[ends - 1]]
    bare = TextSlice.__new__(TextSlice)
    bare.data, bare.starts, bare.ends = data, starts, ends
    words, values = bare.hashes(lower=True), bare.hashes()
    letters = _within(_LETTER[data], starts, ends)
    number = (letters == 0) & (_within(_DIGIT[data], starts, ends) > 0)
    opens = np.ones(len(starts), bool)  # the first word of a text or sentence
    opens[1:] = _STOP[data[part.ends[:-1] - 1]]
    opens[part.word_at[:-1][part.n_words() > 0]] = True
    opens |= data[np.maximum(part.starts - 1, 0)] == 10
    name = _CAPITAL[data[starts]] & (_within(_CAPITAL[data], starts, ends) == 1) & (letters > 1) & (~opens | names_open)
    unit = np.isin(values, _unit_hashes())
    unit[1:] &= number[:-1]
    unit[:1] = False
    codes = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, words)))
    slots = np.flatnonzero(number | name | unit)
    same = slots[np.lexsort((slots, values[slots]))]
    back = np.zeros(len(starts), np.int64)
    again = values[same[1:]] == values[same[:-1]]
    back[same[1:][again]] = (same[1:] - same[:-1])[again]
    return codes, np.where(np.isin(np.arange(len(starts)), slots), back, -1), words


def template_windows(part: TextSlice, made: tuple[np.ndarray, np.ndarray, np.ndarray], size: int, literal: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the template windows of ``size`` words that hold enough plain words.

    ``made`` is what ``templates`` gives.  With ``literal``, windows of the words themselves, all of them.
    """
    codes, back, words = made
    first = part.windows(size)
    if literal:
        return first, range_hashes(words, first, first + size) ^ _LITERAL
    plain = np.concatenate([[0], np.cumsum(back < 0)])
    first = first[plain[first + size] - plain[first] >= min(size, LEAST_WORDS)]
    total = range_hashes(codes, first, first + size)
    for step in np.arange(size) if (back > 0).any() else []:
        distance = back[first + step]
        total += np.where((distance > 0) & (distance <= step), mix((distance * size + step).astype(np.uint64)), np.uint64(0))
    return first, total


def both_readings(part: TextSlice, made: tuple, named: tuple, size: int, literal: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The windows of ``made`` and those of ``named``, the same words with names at sentence starts, that differ from them."""
    first, hashes = template_windows(part, made, size, literal)
    if literal:
        return first, hashes
    other, more = template_windows(part, named, size)
    changed = np.concatenate([[0], np.cumsum(made[0] != named[0])])
    differs = changed[other + size] > changed[other]
    return np.concatenate([first, other[differs]]), np.concatenate([hashes, more[differs]])


def _item_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """Rows (id, at, size, literal, hash): what a text must hold to hold the item; one hash for each reading of the window ``at`` a word.

    An item with too few plain words in every window is one long template, or its
    words as they are if it has too few in all.
    """
    fields = benchmark.select(F.col(item).alias("id")).schema.add("at", "long").add("size", "integer").add("literal", "boolean").add("hash", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part = next(slices(batch.column(1).slice(i, 1)))
                n = int(part.n_words()[0])
                if not n:
                    continue
                made, named = templates(part), templates(part, True)
                shapes = [(min(n, window), False), (n, False)] if n >= LEAST_WORDS else []
                for size, literal in (*shapes, (n, True)):
                    first, hashes = both_readings(part, made, named, size, literal)
                    if len(hashes):
                        break
                same = np.zeros(len(hashes), np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(same + i)), pa.array(first), pa.array(same + np.int32(size)), pa.array(same + literal == 1),
                                                  pa.array(hashes.view(np.int64))], ["id", "at", "size", "literal", "hash"])

    return benchmark.select(F.col(item), F.col(text).cast("string").alias("__text")).mapInArrow(run, fields)


def _text_windows(texts: DataFrame, key: str, text: str, shapes: list[tuple[int, bool]], wanted: np.ndarray) -> DataFrame:
    """Rows (id, hash) of the windows of each size and kind, if ``wanted`` has the hash's cell."""
    fields = texts.select(F.col(key).alias("id")).schema.add("hash", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                if not len(part.starts):
                    continue
                of_word, made, named = part.text_of_word(), templates(part), templates(part, True)
                for size, literal in shapes:
                    first, hashes = both_readings(part, made, named, size, literal)
                    hit = may_hold(wanted, hashes)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(part.first + of_word[first[hit]])), pa.array(hashes[hit].view(np.int64))], ["id", "hash"])

    return texts.select(F.col(key), F.col(text).cast("string").alias("__text")).mapInArrow(run, fields)


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold a benchmark item: ``key``, ``item``, matching windows and their share of the item.

    One row for each document and item of which at least ``least_share`` of the
    template windows occur in the document.  Items of 5 to 7 words match as a
    whole, as do those made up mostly of numbers, names and units; shorter ones match
    word for word.  Texts that are null or empty match nothing.
    """
    windows = _item_windows(benchmark, item, item_text, window)
    shapes = sorted((r["size"], r["literal"]) for r in windows.select("size", "literal").distinct().collect())  # one for each length of an item, at most
    asked = windows.select(F.col("id").alias("__item"), "at", "hash").distinct()
    wanted = hash_filter(asked, FILTER_CELLS)
    total = asked.groupBy("__item").agg(F.count_distinct("at").alias("__of"))
    found = _text_windows(docs, key, text, shapes, wanted).distinct().join(asked, "hash")
    found = found.groupBy("id", "__item").agg(F.count_distinct("at").alias("n_windows")).join(total, "__item")
    return found.select(F.col("id").alias(key), F.col("__item").alias(item), "n_windows", (F.col("n_windows") / F.col("__of")).alias("share")).where(F.col("share") >= least_share)


def contaminated_documents(spark, base_dir: str) -> DataFrame:
    """Documents of the table that hold an item of the benchmark table."""
    return find_contamination(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
