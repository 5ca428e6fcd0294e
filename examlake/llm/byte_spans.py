"""Texts of an Arrow batch as one byte array, with word bounds and hashes of byte spans.

All per-text Python work of this package goes through here: a slice of rows is
one ``uint8`` array, words are spans of it, and the 64-bit hash of any span costs
two lookups in a running sum, so a whole slice is hashed without a Python loop.

Words are maximal runs of bytes other than space and 0x09 to 0x0D. A null text
counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A regular expression for the same words in Spark's expressions.
WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20_230_501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: int, n: int) -> np.ndarray:
    if len(_powers.get(name, ())) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table)
        if n > 4 * SLICE_BYTES:  # do not keep the table of a rare huge text
            return table[:n]
        _powers[name] = table
    return _powers[name][:n]


class Texts:
    """Rows ``0..n-1`` of a string column; ``bounds[i]:bounds[i+1]`` is the span of row i."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        if lower:
            self.data = _LOWER[self.data]
        self.bounds = bounds - bounds[0]
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, separator: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the index of each row's first word (n + 1 values).

        ``separator`` says for each byte value whether it parts words.
        """
        n = len(self.data)
        solid = ~separator[self.data]
        cut = np.zeros(n + 1, bool)
        cut[self.bounds] = True
        before = np.concatenate([[False], solid[:-1]]) if n else solid
        after = np.concatenate([solid[1:], [False]]) if n else solid
        start = np.flatnonzero(solid & (~before | cut[:n]))
        end = np.flatnonzero(solid & (~after | cut[1:])) + 1
        return start, end, np.searchsorted(start, self.bounds)

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Start of every code point, and the index of each row's first one (n + 1 values)."""
        start = np.flatnonzero((self.data & 0xC0) != 0x80)
        return start, np.searchsorted(start, self.bounds)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hash of each span; equal bytes give equal hashes wherever they stand."""
        n = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_CODES[self.data] * _power("up", _BASE, n), out=self._sums[1:])
        back = _power("down", pow(_BASE, -1, 2**64), n + 1)
        return mix((self._sums[end] - self._sums[start]) * back[start])


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of every item, from the index of each row's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(total):
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to
