"""Vectorised text primitives for code that runs on Arrow batches.

A :class:`TextBlock` holds the UTF-8 bytes of some consecutive rows in one
numpy array, so words, lines and byte n-grams of many documents are found and
hashed with array operations instead of per-word Python calls. Blocks are cut
at about ``BLOCK_BYTES``; one longer text makes a block of its own, so memory
follows the longest single text and not the batch.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text reads as the empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER_BYTES = LOWER.tobytes()

# One random 64-bit value per byte value, and the odd base of the rolling hash
# with its inverse modulo 2^64.
BYTE_CODE = np.random.Generator(np.random.PCG64(20)).integers(0, 2**64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
MIX_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``n``, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if len(known) <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can pick a bucket."""
    values = (values ^ (values >> np.uint64(32))) * MIX_FACTOR
    values = (values ^ (values >> np.uint64(29))) * MIX_FACTOR
    return values ^ (values >> np.uint64(32))


class TextBlock:
    """The bytes of consecutive rows: row ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first_row: int):
        self.data, self.bounds, self.first_row = data, bounds, first_row
        self.rows = len(bounds) - 1
        self._sums: np.ndarray | None = None

    def lowered(self) -> TextBlock:
        """The block with A to Z lower-cased."""
        return TextBlock(LOWER[self.data], self.bounds, self.first_row)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the word count before each row (rows + 1 values)."""
        n = len(self.data)
        if n == 0:
            none = np.zeros(0, dtype=np.int64)
            return none, none, np.zeros(self.rows + 1, dtype=np.int64)
        solid = ~SPACE[self.data]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        edges = self.bounds[(self.bounds > 0) & (self.bounds < n)]
        begins[edges] |= solid[edges]
        ends[edges - 1] |= solid[edges - 1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.bounds)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every line (split at line feeds), and the line count before each row."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.bounds[:-1], feeds + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.bounds[1:], feeds]), kind="stable")
        before = np.searchsorted(feeds, self.bounds) + np.arange(self.rows + 1)
        return starts, ends, before

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal spans have equal hashes wherever they stand."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum(BYTE_CODE[self.data] * powers(BASE, len(self.data)), out=self._sums[1:])
        return mixed((self._sums[ends] - self._sums[starts]) * powers(BASE_INVERSE, len(self.data) + 1)[starts])


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut an Arrow string column into blocks of whole rows."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, len(column))
        yield TextBlock(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], row)
        row = end


def per_row(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Sum ``values`` over the items of each row; ``before`` counts the items before each row."""
    sums = np.zeros(len(values) + 1, dtype=values.dtype if values.dtype != bool else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[before[1:]] - sums[before[:-1]]
