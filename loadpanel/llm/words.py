"""Words of many texts at once.

The functions here cut whole Arrow string columns into words and hash every
word with numpy, so that a task never loops over words in Python.  They work
on slices of about a megabyte; memory follows the longest single text, not
the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base**0 .. base**(count-1)`` modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        size = max(count, SLICE_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHashes:
    """64-bit hashes of parts of an array, equal for equal parts wherever they stand."""

    def __init__(self, values: np.ndarray):
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(BASE, len(values)), out=self.total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * powers(BASE_INVERSE, len(self.total))[start] + (end - start).astype(np.uint64))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return RangeHashes(values).of(start, end)


class Alphabet:
    """Which bytes separate words, and which bytes count as equal."""

    def __init__(self, separators: bytes, lower: bool = False, seed: int = 7):
        self.separates = np.zeros(256, bool)
        self.separates[list(separators)] = True
        self.value = np.random.default_rng(seed).integers(1, 1 << 63, 256, np.uint64)
        if lower:
            self.value[65:91] = self.value[97:123]

    def hash(self, strings: list[str] | pa.ChunkedArray) -> np.ndarray:
        """The hash that each string has as a word."""
        column = strings.combine_chunks() if isinstance(strings, pa.ChunkedArray) else pa.array(strings, pa.large_string())
        offsets, data = text_buffer(column)
        return range_hashes(self.value[data], offsets[:-1], offsets[1:])


#: Words are runs of anything but white space.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Words are runs of digits, ASCII letters and everything beyond ASCII.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Words are runs of ASCII letters and everything beyond ASCII; NO_LETTERS_SQL splits a text alike.
NO_LETTERS = PUNCTUATION + b"0123456789"
NO_LETTERS_SQL = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass
class Words:
    """Words of a slice of rows; ``first[r]:first[r + 1]`` are those of row r, whose bytes ``bounds`` delimit alike."""

    rows: slice
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray
    parts: RangeHashes
    bounds: np.ndarray

    def characters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each character of the slice starts, and each word's first and last character, the last excluded."""
        leads = (self.text & 0xC0) != 0x80
        before = np.zeros(len(self.text) + 1, np.int64)
        np.cumsum(leads, out=before[1:])
        return np.append(np.flatnonzero(leads), len(self.text)), before[self.start], before[self.end]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows holding up to ``limit`` bytes together, or one longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield slice(row, min(stop, rows))
        row = stop


def split_words(column: pa.Array, alphabet: Alphabet) -> Iterator[Words]:
    """Cut a string column into words, slice by slice."""
    offsets, data = text_buffer(column)
    for rows in row_slices(offsets):
        bounds = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
        text = data[offsets[rows.start] : offsets[rows.stop]]
        inside = np.zeros(len(text) + 2, bool)
        inside[1:-1] = ~alphabet.separates[text]
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        cut = bounds[1:-1]
        touching = cut[inside[cut] & inside[cut + 1]]  # a text ends in a word and the next begins with one
        begins[touching] = True
        ends[touching] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        parts = RangeHashes(alphabet.value[text])
        yield Words(rows, text, start, end, np.searchsorted(start, bounds), parts.of(start, end), parts, bounds)


def find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)
