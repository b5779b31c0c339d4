"""Word hashes of whole Arrow text columns, computed on the column's bytes without a Python loop over words.

A word is a maximal run of bytes other than the six ASCII white-space characters; ``A-Z`` count as
``a-z``.  A word's hash is a polynomial in its bytes modulo 2**64, read off
one running sum over the column, so it costs a few array operations per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once: intermediate arrays take about 40 times as much memory.
BLOCK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20250117)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
#: Bytes inside words: all but white space; or letters, digits and bytes of other scripts.
NO_SPACE = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTERS = np.array([i > 127 or chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``size`` of each."""
    global _powers, _inverse_powers
    if len(_powers) < size:
        for_base, for_inverse = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        for_base[0] = for_inverse[0] = 1
        _powers, _inverse_powers = np.cumprod(for_base), np.cumprod(for_inverse)
    return _powers, _inverse_powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; different inputs stay different."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows: (first row, UTF-8 bytes, row offsets into them).

    A null counts as an empty text.  A run holds ``block_bytes`` at most, or one longer text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, in order, and for each row the offset of its first word (one more at the end)."""
    hashes, at = hashed_runs(data, offsets, NO_SPACE)
    return hashes[0], at


def hashed_runs(
    data: np.ndarray, offsets: np.ndarray, inside_words: np.ndarray, stem_bytes: tuple[int, ...] = ()
) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the runs of bytes marked in ``inside_words``, and of their first bytes, as many as ``stem_bytes`` says.

    Returns one array for the whole runs and one for each stem length; then row offsets as ``word_hashes`` does.
    """
    if not len(data):
        return [np.zeros(0, np.uint64)] * (1 + len(stem_bytes)), np.zeros(len(offsets), np.int64)
    inside = inside_words[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[0] = after[-1] = False
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    powers, inverse_powers = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[data]] * powers[: len(data)], out=sums[1:])
    stops = [ends, *(np.minimum(ends, starts + size) for size in stem_bytes)]
    return [mix((sums[stop] - sums[starts]) * inverse_powers[starts]) for stop in stops], np.searchsorted(starts, offsets)
