"""Word, shingle and window hashes of a text column, computed for many rows at once.

Arrow hands a map function the UTF-8 bytes of a whole batch as one array. The
helpers here work on those bytes with numpy, so no Python object is made per
word. A hash of any byte range costs one subtraction and one multiplication,
because running sums of ``value(byte) * base**position`` are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked through in blocks of about this many bytes, which bounds
# memory and keeps the arrays in cache. A longer text is a block of its own.
BLOCK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    if base not in _tables or len(_tables[base]) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _tables[base] = np.cumprod(table, dtype=np.uint64)
    return _tables[base][:n]


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
# The same, with A-Z read as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

# Words as runs of anything but white space (space, tab, line breaks).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
# Words as runs of letters and digits; every character beyond ASCII counts as a letter.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


@dataclass
class TextBlock:
    """Some rows of a batch: their UTF-8 bytes, and where each row begins (and the last ends)."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, values: np.ndarray = BYTE_VALUES) -> RangeHashes:
        return RangeHashes(values[self.data])

    def words(self, inside: np.ndarray, values: np.ndarray = BYTE_VALUES) -> Words:
        """Runs of bytes for which ``inside`` holds; none crosses a row."""
        return self.runs(inside[self.data], values)

    def runs(self, mask: np.ndarray, values: np.ndarray = BYTE_VALUES) -> Words:
        """Runs of flagged bytes; none crosses a row."""
        flags = np.zeros(len(self.data) + 2, dtype=bool)
        flags[1:-1] = mask
        opens, closes = mask & ~flags[:-2], mask & ~flags[2:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        opens[edges] = mask[edges]
        closes[edges - 1] = mask[edges - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        first = np.searchsorted(starts, self.offsets)
        return Words(starts, ends, self.hashes(values).of(starts, ends), first)


class RangeHashes:
    """Hashes of ranges of a sequence, given a 64-bit value for each of its items.

    Equal ranges give equal hashes wherever they stand.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = _powers(_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a block in order; those of row r are first[r] .. first[r + 1] - 1."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside a row, and each run's first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        at = np.flatnonzero(np.arange(n) + size <= np.repeat(self.first[1:], self.counts)[:n])
        total = np.full(len(at), size, dtype=np.uint64)
        for k in range(size):
            total = mix(total * np.uint64(_BASE) + self.hashes[at + k])
        return total, at


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut Arrow batches into blocks of whole rows, of about ``size`` bytes. A NULL text counts as empty."""
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
        texts = texts.cast(pa.large_binary())
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield TextBlock(batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to


def count_by_row(rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, minlength=n).astype(np.int64)


def to_signed(hashes: np.ndarray) -> np.ndarray:
    """Spark has no unsigned integers; the bits stay as they are."""
    return hashes.view(np.int64)


def sum_by_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each row are flagged."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and did it occur before?"""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    often, again = np.empty(len(keys), dtype=bool), np.empty(len(keys), dtype=bool)
    often[order], again[order] = same[1:] | same[:-1], same[:-1]
    return often, again


def covered_by_row(starts: np.ndarray, rows: np.ndarray, size: int, n: int) -> np.ndarray:
    """Per row, the positions covered by runs of ``size`` positions with the given ascending starts."""
    if not len(starts):
        return np.zeros(n, dtype=np.int64)
    room = np.full(len(starts), size, dtype=np.int64)
    room[:-1] = np.where(rows[1:] == rows[:-1], np.minimum(size, np.diff(starts)), size)
    return np.bincount(rows, weights=room, minlength=n).astype(np.int64)
