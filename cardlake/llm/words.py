"""Words and word n-grams of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space and the five control
characters from tab to carriage return. Texts are handled as UTF-8 in one
buffer per slice of an Arrow batch, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any part of the bits can serve as a hash."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    table = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if lower:
        table[65:91] = table[97:123]
    return table


_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base modulo 2**64, and of its inverse."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        for name, base in (("up", int(_ODD)), ("down", pow(int(_ODD), -1, 1 << 64))):
            line = np.full(size, base, dtype=np.uint64)
            line[0] = 1
            _powers[name] = np.multiply.accumulate(line)
    return _powers["up"][:n], _powers["down"][:n]


def rolling(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Prefix sums from which `span_hash` takes the hash of any run of bytes."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values(lower)[data] * powers(len(data))[0], out=out[1:])
    return out


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs [start, end)."""
    down = powers(len(sums))[1]
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64) * _ODD)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text in them; a null is an empty text."""
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        kind = np.int32
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of the batches with a bounded number of text bytes each; a longer text comes alone."""
    for batch in batches:
        at = buffers(batch.column(column))[1]
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(at, at[start] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


class Words:
    """The words of a column of texts.

    start, end: byte positions in `data`; text: index of each word's text;
    first: index of each text's first word, and the number of words at its end.
    member: for each of the 256 bytes whether it belongs to words, where they are not runs between white space.
    """

    def __init__(self, column: pa.Array, lower: bool = False, member: np.ndarray | None = None):
        self.data, self.offsets = buffers(column)
        self.lower = lower
        data = self.data
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = (data != 32) & ((data < 9) | (data > 13)) if member is None else member[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[self.offsets] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.count)), self.count)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hash(rolling(self.data, self.lower), self.start, self.end)

    def ngrams(self, n: int, whole_short_texts: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of n words within a text.

        With `whole_short_texts` a text of fewer words gives its whole sequence as one run.
        """
        return ngrams(self.hashes(), self.first, n, whole_short_texts)


def ngrams(words: np.ndarray, first: np.ndarray, n: int, whole_short_texts: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of n words; `first` as in `Words`."""
    up = powers(n + 1)[0]
    count = np.diff(first)
    total = max(0, len(words) - n + 1)
    out = np.zeros(total, dtype=np.uint64)
    for k in range(n):
        out += words[k : k + total] * up[k + 1]
    room = np.repeat(first[1:], count)[:total] - np.arange(total) >= n
    at = np.flatnonzero(room)
    out = mixed(out[at] + np.uint64(n))
    if whole_short_texts and (short := np.flatnonzero((count > 0) & (count < n))).size:
        own = np.zeros(len(short), dtype=np.uint64)
        for k in range(n - 1):
            has = count[short] > k
            own[has] += words[first[short[has]] + k] * up[k + 1]
        own = mixed(own + count[short].astype(np.uint64))
        at = np.concatenate([at, first[short]])
        out = np.concatenate([out, own])
        order = np.argsort(at, kind="stable")
        at, out = at[order], out[order]
    return out, at
