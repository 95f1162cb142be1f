"""Words of whole texts as numpy arrays: the shared first step of the text operators.

A word is a run of bytes other than space and tab to carriage return
(``[^\\x20\\x09-\\x0D]+``). Texts stay in their Arrow buffers; words are byte ranges
plus a 64-bit hash, so no Python object is made for a word. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is still handled whole, by itself.
CHUNK_BYTES = 2_000_000
_HASH_SPAN = 1_000_000

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(_STEP, -1, 1 << 64)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_BYTE_VALUES_LOWER = _BYTE_VALUES[_LOWER]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, grown by doubling and kept."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.ones(1, dtype=np.uint64)
        while len(table) < size:
            factor = np.uint64(pow(base, len(table), 1 << 64))
            table = np.concatenate([table, table * factor])
        _powers[base] = table
    return table


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """64-bit hash of each byte range; equal ranges get equal hashes wherever they stand."""
    out = np.empty(len(starts), dtype=np.uint64)
    values = _BYTE_VALUES_LOWER if lower else _BYTE_VALUES
    at = 0
    while at < len(starts):
        origin = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(starts, origin + _HASH_SPAN)))
        size = int(ends[stop - 1]) - origin
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(
            values[data[origin : origin + size]] * _power_table(_STEP, size)[:size], out=sums[1:]
        )
        first, last = starts[at:stop] - origin, ends[at:stop] - origin
        out[at:stop] = (sums[last] - sums[first]) * _power_table(_INVERSE, size + 1)[first]
        at = stop
    return mix(out)


@dataclass
class Words:
    """Words of the texts ``row`` .. ``row + rows`` of an Arrow batch."""

    row: int
    rows: int
    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text (0-based inside this chunk) that each word belongs to."""
        return np.repeat(np.arange(self.rows), self.counts)


def text_buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than texts) and UTF-8 bytes of a text column; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return offsets, data


def word_ranges(
    data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _SEPARATOR
) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of the texts that ``offsets`` cuts ``data`` into.

    ``separator`` says for each of the 256 byte values whether it parts words.
    """
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    inside = ~separator[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def read_words(
    column: pa.Array | pa.ChunkedArray, lower: bool = True, chunk_bytes: int = CHUNK_BYTES,
    separator: np.ndarray = _SEPARATOR,
) -> Iterator[Words]:
    """The words of every text of a column, a bounded number of bytes at a time."""
    offsets, data = text_buffers(column)
    row, total = 0, len(offsets) - 1
    while row < total:
        stop = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), total)
        lo, hi = int(offsets[row]), int(offsets[stop])
        part, cuts = data[lo:hi], offsets[row : stop + 1] - lo
        start, end = word_ranges(part, cuts, separator)
        yield Words(
            row, stop - row, part, cuts, start, end,
            hash_ranges(part, start, end, lower), np.searchsorted(start, cuts),
        )
        row = stop


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values (order matters); shorter by size - 1."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out *= np.uint64(_STEP)
        out += hashes[k : k + n]
    return mix(out)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of consecutive values; equal spans get equal hashes."""
    size = len(values)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_STEP, size)[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, size + 1)[starts])


def full_runs(words: Words, size: int) -> np.ndarray:
    """Start words of the runs of ``size`` words that stay inside one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    text = words.text_of()
    return np.flatnonzero(text[:n] == text[size - 1 :])
