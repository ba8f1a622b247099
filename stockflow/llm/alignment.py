"""Links between the tokens that two tokenizers make of the same text.

Each tokenizer cuts a text's bytes into tokens: a matrix with a row per token and a
column per byte.  With the byte-level tokens in A and the pieces in B, the product
A * transposed(B) holds, for each pair of tokens, the bytes that both cover; its
nonzero places are the links.  Where tokens of both end, a group ends; token-group
matrices of both give the pairs that share a group in the same way.

No token reaches from a word into the white space after it.  So texts are cut
there, each different word of a slice is aligned once, and a text adds up its words.
Texts in which that does not hold are one word.

A pair of token ids is as sure as the number of documents that link it.  These
counts are made over all documents.  The most frequent pairs go to every task, in a
list of bounded size; links of all others meet their counts in a join.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.columns import WorkTables, most_frequent
from stockflow.llm.packing import SPLIT, WIDE_SPACE
from stockflow.llm.pieces import read_vocabulary
from stockflow.llm.words import range_hashes, slices

# The list of frequent pairs is bounded (16 MB); rarer ones are joined.
MOST_PAIRS = 1 << 20
SLICE = 1 << 21


def _last(values: np.ndarray) -> np.ndarray:
    """Whether each value is the last of a run of equal ones."""
    ends = np.ones(len(values), bool)
    ends[:-1] = values[1:] != values[:-1]
    return ends


def _different(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    values = np.sort(values)
    return values[_last(values)]


@dataclass
class Matrix:
    """A sparse matrix by rows: row i has ``values`` at ``columns``, both from ``start[i]`` to ``start[i + 1]``."""

    start: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_owners(cls, owner: np.ndarray, rows: int) -> Matrix:
        """Ones at (owner[k], k); ``owner`` never decreases."""
        return cls(np.searchsorted(owner, np.arange(rows + 1)), np.arange(len(owner)), np.ones(len(owner), np.int64), len(owner))

    def row_of_value(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.start) - 1), np.diff(self.start))

    def transposed(self) -> Matrix:
        order = np.argsort(self.columns, kind="stable")
        return Matrix(np.searchsorted(self.columns[order], np.arange(self.width + 1)), self.row_of_value()[order], self.values[order], len(self.start) - 1)

    def times(self, other: Matrix) -> Matrix:
        """Row by row: each value of a row brings along the other matrix's row of its column, and equal places add up."""
        size = np.diff(other.start)[self.columns]
        ends = np.cumsum(size)
        at = np.arange(size.sum()) + np.repeat(other.start[self.columns] - (ends - size), size)
        place = np.repeat(self.row_of_value(), size) * other.width + other.columns[at]
        places, which = np.unique(place, return_inverse=True)
        values = np.bincount(which, np.repeat(self.values, size) * other.values[at], len(places)).astype(np.int64)
        return Matrix(np.searchsorted(places, np.arange(len(self.start)) * other.width), places % max(other.width, 1), values, other.width)


class Tokens:
    """Ids of many words one after the other; ``ends`` are byte positions, ``word`` says whose they are."""

    def __init__(self, ids: list[list[int]], sizes: np.ndarray, lengths: np.ndarray, starts: np.ndarray):
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids = np.array([x for word in ids for x in word], np.int64)
        self.word = np.repeat(np.arange(len(ids)), count)
        size = sizes[self.ids] if len(self.ids) else np.zeros(0, np.int64)
        total = np.concatenate([[0], np.cumsum(size)])
        first = np.concatenate([[0], np.cumsum(count)])
        self.covered = total[first[1:]] - total[first[:-1]] == lengths
        self.ends = total[1:] - total[first[:-1]][self.word] + starts[self.word]
        self.size = size


class Aligner:
    """Aligns the texts of Arrow columns; it holds both tokenizers, so each task makes its own."""

    def __init__(self, vocabulary: dict[bytes, int], pieces: bytes):
        import sentencepiece
        import tiktoken

        self.bytes_coder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.piece_coder = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.piece_coder.id_to_piece(i) for i in range(self.piece_coder.vocab_size())]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", x) else x.replace("▁", " ").encode() for x in names]
        self.a_size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for piece, i in vocabulary.items():
            self.a_size[i] = len(piece)
        self.b_size = np.array([len(x) for x in self.b_bytes])
        self.blank = self.piece_coder.piece_to_id("▁")
        # Each id with a comma, or with what ends its half of a group.
        self.written = [f"{i}{end}" for ids, close in ((self.a_size, "|"), (self.b_size, ";")) for i in range(len(ids)) for end in (",", close)]
        # White space that is part of longer pieces could be joined to the word before it.
        inner = {c for x in names for c in x if c in "\t\n\v\f\r"}
        self.odd = WIDE_SPACE + ("|[" + "".join(f"\\x{ord(c):02x}" for c in sorted(inner)) + "]" if inner else "")

    def piece_ids(self, words: list[str]) -> list[list[int]]:
        """The pieces of each word.  The tokenizer puts a space before what it reads: that is the word's own, or it goes."""
        found = self.piece_coder.encode([w[1:] if w[0] == " " else w for w in words], num_threads=1)
        return [[self.blank] if w == " " else ids if w[0] == " " else ids[1:] if ids[0] == self.blank else [] for w, ids in zip(words, found, strict=True)]

    def slices(self, column: pa.Array) -> Iterator[Alignment]:
        """``column`` in slices of whole texts; null and empty ones have no words."""
        filled = pc.fill_null(column, "")
        empty = pc.equal(filled, "").to_numpy(zero_copy_only=False)
        column = pc.if_else(pa.array(empty), filled, pc.binary_join_element_wise(pa.scalar("", column.type), filled, pa.scalar(" ", column.type)))
        whole = pc.match_substring_regex(column, self.odd).to_numpy(zero_copy_only=False)
        for part in slices(column, SLICE):
            yield Alignment(self, part, whole[part.first:part.first + len(part)])


class Alignment:
    """The different words of a slice, aligned, and the words of each text."""

    def __init__(self, aligner: Aligner, part, whole: np.ndarray):
        self.first, self.n_texts, self.first_b = part.first, len(part), len(aligner.a_size)
        tail = part.text_at[1:]
        last = np.where(part.n_words() > 0, part.ends[np.maximum(part.word_at[1:] - 1, 0)] if len(part.ends) else 0, part.text_at[:-1])
        inside = part.ends[~whole[part.text_of_word()]]
        ends = _different(np.concatenate([inside, tail[(last < tail) | whole]]))
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        _, first, self.again = np.unique(range_hashes(part.data.astype(np.uint64) + np.uint64(1), starts, ends), return_index=True, return_inverse=True)
        self.text = np.searchsorted(part.text_at, ends, "left") - 1
        raw = part.data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        texts = [w.decode() for w in words]
        lengths = np.array([len(w) for w in words], np.int64)
        begin = np.cumsum(lengths) - lengths
        b_ids = aligner.piece_ids(texts)
        self.a = Tokens([aligner.bytes_coder.encode_ordinary(t) for t in texts], aligner.a_size, lengths, begin)
        self.b = Tokens(b_ids, aligner.b_size, lengths, begin)
        same = np.fromiter((b"".join([aligner.b_bytes[i] for i in ids]) == w for ids, w in zip(b_ids, words, strict=True)), bool, len(words))
        self.right = same & self.a.covered
        if not self.right.all():
            self._leave_out(~self.right)
        self.n_words = len(words)
        # A text with a word that one tokenizer does not give back has no tokens.
        self.whole_texts = np.bincount(self.text[~self.right[self.again]], minlength=self.n_texts) == 0
        used = self.whole_texts[self.text]
        self.text, self.again = self.text[used], self.again[used]
        self._link(int(lengths.sum()))

    def _leave_out(self, wrong: np.ndarray) -> None:
        for tokens in (self.a, self.b):
            stays = ~wrong[tokens.word]
            tokens.ids, tokens.word, tokens.ends, tokens.size = tokens.ids[stays], tokens.word[stays], tokens.ends[stays], tokens.size[stays]

    def _bytes(self, tokens: Tokens) -> Matrix:
        """Ones at (token, byte)."""
        at = np.cumsum(tokens.size)
        columns = np.arange(tokens.size.sum()) + np.repeat(tokens.ends - at, tokens.size)
        return Matrix(np.concatenate([[0], at]), columns, np.ones(len(columns), np.int64), self.width)

    def _link(self, width: int) -> None:
        self.width = width
        links = self._bytes(self.a).times(self._bytes(self.b).transposed())
        of_a = links.row_of_value()
        self.pairs = self.a.ids[of_a] << 32 | self.b.ids[links.columns]
        self.pair_word = self.a.word[of_a]
        both = np.intersect1d(self.a.ends, self.b.ends, assume_unique=True)
        self.group_a, self.group_b = np.searchsorted(both, self.a.ends), np.searchsorted(both, self.b.ends)
        in_a, in_b = Matrix.of_owners(self.group_a, len(both)), Matrix.of_owners(self.group_b, len(both))
        shared = in_a.transposed().times(in_b)
        self.shared_word = self.a.word[shared.row_of_value()]
        self.group_word = self.a.word[in_a.start[:-1]]
        self.in_a, self.in_b = in_a, in_b

    def per_text(self, of_word: np.ndarray) -> np.ndarray:
        """Sum over each text's words of a number that each word has."""
        return np.bincount(self.text, of_word[self.again], self.n_texts).astype(np.int64)

    def count(self, word: np.ndarray) -> np.ndarray:
        return self.per_text(np.bincount(word, minlength=self.n_words))

    def pairs_of_texts(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, place in ``pairs``, and times for each different word of a text and each of the word's ``chosen`` pairs."""
        words, times = np.unique(self.text * self.n_words + self.again, return_counts=True)
        at = np.searchsorted(self.pair_word[chosen], np.arange(self.n_words + 1))
        size = np.diff(at)[words % self.n_words] if self.n_words else words
        ends = np.cumsum(size)
        links = np.arange(size.sum()) + np.repeat(at[words % max(self.n_words, 1)] - (ends - size), size)
        return np.repeat(words // max(self.n_words, 1), size), chosen[links], np.repeat(times, size)

    def group_names(self, written: list[str]) -> list[str]:
        """For each word, its groups as text: ids of one tokenizer, a bar, ids of the other, a semicolon.

        ``written`` has each id with what follows it (see ``Aligner.written``).
        """
        last_a, last_b = _last(self.group_a), _last(self.group_b)
        codes = np.zeros(len(last_a) + len(last_b), np.int64)
        codes[np.arange(len(last_a)) + self.in_b.start[self.group_a]] = 2 * self.a.ids + last_a
        codes[np.arange(len(last_b)) + self.in_a.start[self.group_b + 1]] = 2 * (self.b.ids + self.first_b) + last_b
        ends = np.cumsum(np.bincount(self.a.word, minlength=self.n_words) + np.bincount(self.b.word, minlength=self.n_words)).tolist()
        names = [written[c] for c in codes.tolist()]
        return ["".join(names[i:j]) for i, j in zip([0, *ends[:-1]], ends, strict=True)] if ends else []


def _counted_pairs(docs: DataFrame, vocabulary: dict[bytes, int], pieces: bytes) -> DataFrame:
    """``pair`` and number ``n`` of documents that hold it linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary, pieces)
        for batch in batches:
            for part in aligner.slices(batch.column(0)):
                different, number = np.unique(part.pairs, return_inverse=True)
                text, link, _ = part.pairs_of_texts(np.arange(len(part.pairs)))
                held = _different(text * max(len(different), 1) + number[link])
                counts = np.bincount(held % max(len(different), 1), minlength=len(different))
                yield pa.RecordBatch.from_arrays([pa.array(different[counts > 0]), pa.array(counts[counts > 0])], ["pair", "n"])

    return docs.select("__text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align(docs: DataFrame, vocabulary: dict[bytes, int], pieces: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``, ``n_shared``.

    ``n_best`` counts links whose pair no other piece beats for their byte-level
    token, ``count_sum`` adds up the documents of each link's pair, ``n_shared`` counts
    pairs of tokens in one group.  Null and empty texts, and those that a
    tokenizer does not give back byte for byte, have zeros and an empty hash.
    Equal rows come back as often as they came; rows with a null key are kept.
    """
    tables = WorkTables(docs.sparkSession, "token-links")
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("__text"))
    counts = tables.written(_counted_pairs(rows, vocabulary, pieces), "pair-counts")
    token = F.shiftright("pair", 32)
    highest = counts.groupBy(token.alias("a")).agg(F.max("n").alias("most"))  # one row for each id of the vocabulary at most
    judged = tables.written(counts.join(highest, token == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "judged-pairs")
    # A pair and its verdict in one number, since pairs need 31 + 32 bits.
    known, number = most_frequent(judged.select((F.col("pair") * 2 + F.col("best").cast("long")).alias("pair"), "n"), "pair", MOST_PAIRS)
    order = np.argsort(known)
    known, number = known[order], number[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary, pieces)
        for batch in batches:
            for part in aligner.slices(batch.column(1)):
                at = np.minimum(np.searchsorted(known >> 1, part.pairs), max(len(known) - 1, 0))
                common = known[at] >> 1 == part.pairs if len(known) else np.zeros(len(part.pairs), bool)
                worth = np.where(common, number[at], 0) if len(known) else np.zeros(len(part.pairs), np.int64)
                best = common & (known[at] & 1 == 1) if len(known) else common
                names = np.array(part.group_names(aligner.written), object)
                bounds = np.searchsorted(part.text, np.arange(part.n_texts + 1))
                hashes = [hashlib.sha256("".join(names[part.again[a:b]])[:-1].encode()).hexdigest() if b > a else "" for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                sums = [part.per_text(np.bincount(part.pair_word, weights, part.n_words)) for weights in (best, worth)]
                of, link, times = part.pairs_of_texts(np.flatnonzero(~common))
                ends = np.searchsorted(of, np.arange(part.n_texts + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (part.pairs[link], times)]
                numbers = [part.count(part.a.word), part.count(part.b.word), part.count(part.group_word), part.count(part.pair_word), *sums, part.count(part.shared_word)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.n_texts), *map(pa.array, numbers), pa.array(hashes), *lists],
                                                 ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "n_shared", "groups_sha256", "rare", "times"])

    fields = rows.select("id").schema.simpleString()[7:-1]
    aligned = rows.mapInArrow(run, f"{fields}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, n_shared long, groups_sha256 string, rare array<long>, times array<long>")
    aligned = tables.written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.where(F.size("rare") > 0).select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("pair"), "x.times")
    more = links.join(judged, "pair").groupBy("row").agg(F.sum(F.col("n") * F.col("times")).alias("more"), F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"))
    total = lambda own, added: (F.col(own) + F.coalesce(added, F.lit(0))).alias(own)
    return tables.last(aligned.drop("rare", "times").join(more, "row", "left").select(
        F.col("id").alias(key), "n_a", "n_b", "n_groups", "n_links", total("n_best", "more_best"), total("count_sum", "more"), "groups_sha256", "n_shared"))


def aligned_documents(spark, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of all documents between byte_bpe_50k.json and piece_bpe_32k.model in ``tokenizers`` (by default TOKENIZER_DIR)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return align(spark.read.parquet(f"{base_dir}/documents.parquet"), read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), pieces)
