"""Words and word sequences of many texts at once, as numpy arrays.

A word is a longest run of characters other than ASCII white space (space and
the codes 9 to 13).  In UTF-8 these are single bytes that occur in no other
character, so words are found and hashed on the bytes of an Arrow string column
without making a Python object per word.

Hashes have 64 bits and depend only on the word, never on the process, so they
can be joined across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once: the arrays of one slice stay in the CPU's cache.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


def _power(n: int, up: bool) -> np.ndarray:
    """The first n powers of the base, or of its inverse."""
    if len(_powers[up]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if up else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[up] = np.multiply.accumulate(steps)
    return _powers[up][:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair; equal ranges have equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(len(values), True), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(len(values) + 1, False)[starts])


class TextSlice:
    """The words of some consecutive texts of a column.

    ``first`` is the row of the first text in the column.  Word arrays hold all
    texts one after the other: words of text i are ``word_at[i]:word_at[i + 1]``.
    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    def __init__(self, data: np.ndarray, text_at: np.ndarray, first: int):
        self.data, self.text_at, self.first = data, text_at, first
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = False
        edge[text_at] = True
        inside = ~_SPACE[data]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        self.starts = np.flatnonzero(inside & (edge[:-1] | ~before))
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        self.ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
        self.word_at = np.searchsorted(self.starts, text_at)

    def __len__(self) -> int:
        return len(self.text_at) - 1

    def n_words(self) -> np.ndarray:
        return np.diff(self.word_at)

    def text_of_word(self) -> np.ndarray:
        """For each word, the text in this slice that holds it."""
        return np.repeat(np.arange(len(self)), self.n_words())

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash of each word; with ``lower``, A to Z count as a to z."""
        return range_hashes((_BYTE_LOWER if lower else _BYTE)[self.data], self.starts, self.ends)

    def windows(self, n: int) -> np.ndarray:
        """First words of all runs of n words that lie within one text."""
        last = np.repeat(self.word_at[1:], self.n_words())
        return np.flatnonzero(np.arange(len(last)) + n <= last)


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole texts; null counts as empty.

    A text longer than ``most_bytes`` is a slice of its own.
    """
    column = pc.fill_null(column, "")
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        column, kind = column.cast(pa.string()), np.int32
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most_bytes, "right")) - 1)
        last = min(last, len(column))
        yield TextSlice(data[at[first]: at[last]], at[first: last + 1] - at[first], first)
        first = last
