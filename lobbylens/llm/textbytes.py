"""Words and word sequences of whole Arrow text columns as numpy arrays.

Operators that compare texts hash every word once and then work on the hashes.
A word is a run of bytes other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time, which bounds the per-byte arrays. A longer text is hashed alone.
SEGMENT_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over all output bits."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (one offset more than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def segments(offsets: np.ndarray, most: int = SEGMENT_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``most`` bytes each, or one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def _power_table(base: int, length: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < length:
        table = np.full(max(length, SEGMENT_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:length]


@dataclass
class Words:
    """The words of a column: a hash each, and where each text's words begin."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``length`` consecutive words by first word, and whether they lie in one text.

        There is an entry for every word; those too near the column's end are not valid.
        """
        n = len(self.hashes)
        out = np.zeros(n, np.uint64)
        valid = np.zeros(n, bool)
        if n >= length:
            row, whole = self.rows(), n - length + 1
            for k in range(length):
                out[:whole] *= np.uint64(0xF1357AEA2E62A9C5)
                out[:whole] += self.hashes[k : k + whole]
            valid[:whole] = row[:whole] == row[length - 1 :]
        return mixed(out), valid


def words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Hash every word of a text column; ``lower`` folds A-Z first. Null and empty texts have no words."""
    data, offsets = text_buffer(column)
    hashes, bounds = [], [np.zeros(1, np.int64)]
    total = 0
    for first, last in segments(offsets):
        part = data[offsets[first] : offsets[last]]
        begins = offsets[first : last + 1] - offsets[first]
        if lower:
            part = _LOWER[part]
        n = len(part)
        inside = np.zeros(n + 1, bool)
        inside[:n] = ~_SPACE[part]
        text_start = np.zeros(n + 1, bool)
        text_start[begins] = True
        starts = inside[:n] & text_start[:n]
        starts[1:] |= inside[1:n] & ~inside[: n - 1]
        ends = inside[:n] & (~inside[1:] | text_start[1:])
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * _power_table(_BASE, n), out=sums[1:])
        own = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, n + 1)[starts]
        hashes.append(mixed(own + (ends - starts).astype(np.uint64)))
        bounds.append(total + np.searchsorted(starts, begins[1:]))
        total += len(starts)
    return Words(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.concatenate(bounds))
