"""Packing token sequences with best-two-fit.

Documents are cut into pieces of at most ``capacity`` tokens.  Pieces of the
same length are alike to a packer, so only their number per length is packed:
the packer sees at most ``capacity`` counts, whatever the size of the corpus,
and answers with patterns (a list of lengths, and how many sequences repeat it).
Pieces then take their places by their rank among pieces of the same length.

A pattern is first filled greedily, each time with the longest length that fits.
Then its shortest piece gives way to two others wherever these fill the gap
more tightly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.columns import written
from stockflow.llm.pieces import read_special, read_vocabulary
from stockflow.llm.words import range_hashes, slices

CAPACITY = 1024
END = 2
# How byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space beyond ASCII, next to ASCII white space: there a cut before the latter would change the tokens.
WIDE_SPACE = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][ \t-\r]"


class Encoder:
    """Byte-level tokens of whole columns; each different word of a slice is encoded once.

    Tokens never reach from a word into the white space after it, so a text's
    tokens are those of its words, each with the white space before it.  A text that
    spells out a ``special`` token gets its id there, and is encoded whole.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None):
        import tiktoken

        self.special = special or {}
        self.coder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Each text's row in the column and its token ids, in order."""
        column = pc.fill_null(column, "")
        whole = pc.match_substring_regex(column, WIDE_SPACE).to_numpy(zero_copy_only=False)
        for token in self.special:
            whole = whole | pc.match_substring(column, token).to_numpy(zero_copy_only=False)
        for part in slices(column, 1 << 22):
            # Words with the space before them; what follows the last word of a text is one more.
            tail = part.text_at[1:]
            last = np.where(part.n_words() > 0, part.ends[np.maximum(part.word_at[1:] - 1, 0)] if len(part.ends) else 0, part.text_at[:-1])
            ends = np.sort(np.concatenate([part.ends, tail[last < tail]]))
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            of_text = np.searchsorted(ends, part.text_at[1:], "right")
            _, first, again = np.unique(range_hashes(part.data.astype(np.uint64) + np.uint64(1), starts, ends), return_index=True, return_inverse=True)
            raw = part.data.tobytes()
            tokens = [self.coder.encode_ordinary(raw[a:b].decode()) for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            size = np.fromiter(map(len, tokens), np.int64, len(tokens))
            flat, at = np.array([x for t in tokens for x in t], np.uint32), np.cumsum(size) - size
            each = size[again]
            to = np.cumsum(each)
            ids = flat[np.arange(each.sum()) + np.repeat(at[again] - (to - each), each)]
            bounds = np.concatenate([[0], to])[np.concatenate([[0], of_text])]
            for i in range(len(part)):
                row = part.first + i
                yield row, np.array(self.coder.encode(column[row].as_py(), allowed_special="all"), np.uint32) if whole[row] else ids[bounds[i]:bounds[i + 1]]


def cut(docs: DataFrame, vocabulary: dict[bytes, int], key: str = "doc_id", text: str = "text",
        capacity: int = CAPACITY, end: int = END, special: dict[str, int] | None = None) -> DataFrame:
    """The pieces of every document: its tokens and ``end``, cut only where longer than ``capacity``.

    Of a longer document, the first piece takes what the full ones leave over.
    A null or empty text is one piece with the end token.  ``ids_crc32`` is the
    CRC-32 of the ids as little-endian 32-bit numbers.
    """
    fields = docs.select(F.col(key)).schema.simpleString()[7:-1] + ", piece int, start long, length long, ids_crc32 long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, special)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, ids in encoder.encode(batch.column(1)):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                rows += [(row, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))],
                                             [key, "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(key), F.col(text).cast("string").alias("__text")).mapInArrow(run, fields)


def best_two_fit(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Patterns of lengths, with the number of sequences each fills, for counts[length] pieces."""
    left, patterns = counts.astype(np.int64).copy(), []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            pattern, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap and len(fits := np.flatnonzero(left[:gap + 1])):
                pattern.append(int(fits[-1]))
                left[fits[-1]] -= 1
                gap -= int(fits[-1])
            if gap and len(pattern) > 1:
                room = gap + pattern[-1]
                one = np.flatnonzero(left[:room])
                if len(one):
                    # For each length, the longest partner that still fits; a length can be its own partner if it has two pieces.
                    at = np.searchsorted(one, room - one, "right") - 1
                    at -= (at >= 0) & (one[at] == one) & (left[one] < 2)
                    both = np.where(at >= 0, one + one[at], 0)
                    best = int(both.argmax())
                    if both[best] > pattern[-1]:
                        left[pattern.pop()] += 1
                        pattern += sorted((int(one[best]), int(one[at[best]])), reverse=True)
                        left[pattern[-1]] -= 1
                        left[pattern[-2]] -= 1
            used = np.bincount(pattern, minlength=len(left))
            held = np.flatnonzero(used)
            more = int((left[held] // used[held]).min())
            left[held] -= more * used[held]
            patterns.append((pattern, more + 1))
    return patterns


def pack(pieces: DataFrame, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence that holds each and its offset there.

    ``pieces`` should be a stored table, as it is read more than once.  Sequences
    are filled from offset 0 without gaps.  Equal rows are places for each other,
    so a task that runs again may swap them without harm.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each possible length
        counts[row["length"]] = row["count"]
    slots, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for pattern, repeats in best_two_fit(counts, capacity):
        offset = 0
        for length in pattern:
            slots.append((length << 48 | int(taken[length]), sequence, offset))
            taken[length] += repeats
            offset += length
        sequence += repeats
    first, start, place = np.array(sorted(slots), np.int64).reshape(-1, 3).T

    # Ranks among pieces of one length, counted in shares of about 100,000 rows so that no length meets in one task.
    shares = int(counts.sum()) // 100_000 + 1
    shared = pieces.withColumn("__share", F.pmod(F.xxhash64(key, "piece"), F.lit(shares)))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("__share").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shared.groupBy("length", "__share").agg(F.count("*").alias("n")).withColumn("__before", F.coalesce(before, F.lit(0))).drop("n")
    own = F.row_number().over(Window.partitionBy("length", "__share").orderBy(key, "piece", "ids_crc32"))
    ranked = shared.withColumn("__own", own).join(offsets, ["length", "__share"])
    ranked = ranked.select(*pieces.columns, (F.col("__own") - 1 + F.col("__before")).alias("__rank"))

    def place_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            want = (batch.column("length").to_numpy() << 48) | batch.column("__rank").to_numpy()
            at = np.searchsorted(first, want, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(start[at] + want - first[at]), pa.array(place[at])],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    return ranked.mapInArrow(place_all, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Cut and pack whole documents.

    ``vocabulary`` is the tokenizer file, by default ``byte_bpe_50k.json`` in $TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(written(cut(docs, read_vocabulary(path), special=read_special(path)), "token-pieces"))


def packed_documents(spark, base_dir: str) -> DataFrame:
    """Every document of the table, packed into sequences of at most 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
