"""Greedy word-piece counts from a linear-time automaton.

A word, with the space before it, is cut from the left into the longest pieces
that a vocabulary has.  The vocabulary's trie gets failure links: when no edge
fits the next byte, the automaton knows how many pieces the bytes behind it
make, and in which state the rest continues.  So each byte is read once, and
lengths come out without building any piece.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockflow.llm.columns import with_text_columns
from stockflow.llm.words import slices


def read_special(path: str) -> dict[str, int]:
    """Special tokens of a tokenizer file, as they are spelled in texts, with their ids."""
    with open(path, encoding="utf-8") as file:
        return {x["content"]: x["id"] for x in json.load(file).get("added_tokens", [])}


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Pieces of a byte-level tokenizer file, as bytes, with their ids; special tokens are left out.

    Such files write a byte as a printable character: itself where Latin-1 has
    one that is visible, otherwise the next of those from code 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {x["content"] for x in content.get("added_tokens", [])}
    return {bytes(byte[c] for c in piece): i for piece, i in content["model"]["vocab"].items() if piece not in special}


@dataclass
class PieceAutomaton:
    """``edges`` holds state * 256 + byte, sorted, and ``target`` where each leads.

    Where no edge fits, ``popped`` pieces are complete and ``failure`` is the
    state to go on from; ``final`` counts the pieces of what a state has read
    when the word ends there.  State 0 has an edge for every byte.
    """

    edges: np.ndarray
    target: np.ndarray
    failure: np.ndarray
    popped: np.ndarray
    final: np.ndarray

    @classmethod
    def build(cls, vocabulary: Iterable[bytes]) -> PieceAutomaton:
        """Bytes that the vocabulary lacks count as pieces of their own."""
        known = {*vocabulary, *(bytes([b]) for b in range(256))} - {b""}
        states, edge = {b"": 0}, {}
        for piece in sorted(known, key=lambda x: (len(x), x)):
            for end in range(1, len(piece) + 1):
                if piece[:end] not in states:
                    states[piece[:end]] = len(states)
                    edge[states[piece[:end - 1]] * 256 + piece[end - 1]] = states[piece[:end]]
        failure, popped, final = np.zeros((3, len(states)), np.int64)
        for read, state in sorted(states.items(), key=lambda x: len(x[0])):
            if not read:
                continue
            if read in known:
                failure[state], popped[state] = 0, 1
            else:
                behind = states[read[:-1]]
                at, count = failure[behind], popped[behind]
                while at * 256 + read[-1] not in edge:
                    at, count = failure[at], count + popped[at]
                failure[state], popped[state] = edge[at * 256 + read[-1]], count
            final[state] = popped[state] + final[failure[state]]
        edges = np.array(sorted(edge), np.int64)
        return cls(edges, np.array([edge[x] for x in edges.tolist()], np.int64), failure, popped, final)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word data[start:end], all words advancing one byte at a time."""
        order = np.argsort(starts - ends, kind="stable")
        begin, length = starts[order], (ends - starts)[order]
        still = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        state = np.full(len(begin), self.target[32])
        pieces = np.zeros(len(begin), np.int64)
        for step, n in enumerate(still):
            byte, left = data[begin[:n] + step].astype(np.int64), np.arange(n)
            while len(left):
                key = state[left] * 256 + byte[left]
                at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
                fits = self.edges[at] == key
                state[left[fits]] = self.target[at[fits]]
                left = left[~fits]
                pieces[left] += self.popped[state[left]]
                state[left] = self.failure[state[left]]
        out = np.empty(len(begin), np.int64)
        out[order] = pieces + self.final[state]
        return out


def count_pieces(docs: DataFrame, vocabulary: Iterable[bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_pieces`` of each whole text.

    Null and empty texts have 0 of both.  Columns with these names are replaced.
    """
    automaton = PieceAutomaton.build(vocabulary)

    def count(column: pa.Array) -> list[pa.Array]:
        words, pieces = np.zeros((2, len(column)), np.int64)
        for part in slices(column, 1 << 22):
            # A word that occurs again has the same length: only different words are read.
            _, first, again = np.unique(part.hashes(), return_index=True, return_inverse=True)
            each = automaton.count(part.data, part.starts[first], part.ends[first])[again]
            rows = slice(part.first, part.first + len(part))
            words[rows] = part.n_words()
            pieces[rows] = np.bincount(part.text_of_word(), each, len(part))
        return [pa.array(words), pa.array(pieces)]

    return with_text_columns(docs, text, "n_words long, n_pieces long", count)


def document_pieces(spark, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Word and piece counts of every document.

    ``vocabulary`` is the tokenizer file, by default ``byte_bpe_50k.json`` in $TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return count_pieces(docs, read_vocabulary(path)).drop("text")
