"""Words of whole texts as numpy arrays, hashed for many documents at once.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r; A-Z count as
a-z unless case is kept. Texts arrive as Arrow strings, whose bytes are read in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, to bound memory.
SLICE_BYTES = 1 << 21

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


@dataclass
class Texts:
    """Some whole texts: their bytes, and where each begins (n + 1 offsets)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in slices of about ``limit`` bytes;
    a longer text is a slice of its own. Null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """The words of some texts in order: byte range, text number and hash;
    ``per_text`` counts the words of each text."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    per_text: np.ndarray
    hash: np.ndarray


def words_of(texts: Texts, fold_case: bool = True) -> Words:
    """Find and hash all words of the texts."""
    n = len(texts.data)
    visible = np.zeros(n + 1, dtype=bool)
    visible[:n] = ~_IS_SPACE[texts.data]
    begins = visible[:n].copy()
    begins[1:] &= ~visible[:n - 1] if n else begins[1:]
    edges = texts.offsets[:-1][texts.offsets[:-1] < texts.offsets[1:]]
    begins[edges] = visible[edges]
    ends = visible[:n] & ~visible[1:]
    ends[edges[1:] - 1] = visible[edges[1:] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    per_text = np.searchsorted(start, texts.offsets[1:]) - np.searchsorted(start, texts.offsets[:-1])
    sums = np.zeros(n + 1, dtype=np.uint64)
    data = _LOWER[texts.data] if fold_case else texts.data
    np.cumsum(_BYTE_VALUE[data] * _power(_BASE, n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _power(_INVERSE, n + 1)[start] + (end - start).astype(np.uint64))
    return Words(start, end, np.repeat(np.arange(len(texts)), per_text), per_text, hashes)


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and each run's
    first word."""
    n = len(words.hash) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    first = np.flatnonzero(words.text[:n] == words.text[length - 1:])
    value = np.zeros(len(first), dtype=np.uint64)
    for k in range(length):
        value = mix(value + words.hash[first + k])
    return value, first


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word shingles with repeats, and where each text's
    shingles begin (n + 1 offsets). A text of fewer words than ``length`` has
    its whole sequence as its one shingle; a text without words has none."""
    value, first = runs(words, length)
    count = np.maximum(words.per_text - length + 1, 0)
    short = np.flatnonzero((words.per_text > 0) & (words.per_text < length))
    if len(short):
        begin = np.cumsum(words.per_text) - words.per_text
        whole = np.empty(len(short), dtype=np.uint64)
        for i, t in enumerate(short):
            one = np.uint64(words.per_text[t])
            for h in words.hash[begin[t]:begin[t] + words.per_text[t]]:
                one = mix(np.array([one ^ h], dtype=np.uint64))[0]
            whole[i] = one
        value = np.insert(value, (np.cumsum(count) - count)[short], whole)
        count[short] = 1
    return value, np.concatenate([[0], np.cumsum(count)])


def sums_per_text(words: Words, values: np.ndarray) -> np.ndarray:
    """The sum of a value of each word, per text."""
    return np.bincount(words.text, weights=values, minlength=len(words.per_text))
