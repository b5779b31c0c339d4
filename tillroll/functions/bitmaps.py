"""Bitmaps of the lists that hold an item, for finding and counting the lists that hold whole sets of items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sets looked up at a time, so that their bitmaps stay in the processor's cache.
SETS_AT_A_TIME = 1_024


def item_bitmaps(lists: pa.ListArray, items: pa.Array) -> np.ndarray:
    """A row of 64-bit words per item, with one bit for every list that holds it.

    The last row has the bits of all lists: sets of different sizes are filled up with item -1.
    """
    held = np.zeros((len(items) + 1, -(-len(lists) // 64) * 64), bool)
    code = pc.index_in(lists.flatten(), value_set=items)
    known = code.is_valid()
    held[code.filter(known).to_numpy(), pc.list_parent_indices(lists).filter(known).to_numpy()] = True
    held[-1, : len(lists)] = True
    return np.packbits(held, axis=1, bitorder="little").view(np.uint64)


def lists_with_all(bitmaps: np.ndarray, sets: np.ndarray) -> Iterator[np.ndarray]:
    """For each row of item numbers in ``sets`` the bitmap of the lists that hold all of them, some rows at a time."""
    for start in range(0, len(sets), SETS_AT_A_TIME):
        some = sets[start : start + SETS_AT_A_TIME]
        common = bitmaps[some[:, 0]]
        for others in some.T[1:]:
            common &= bitmaps[others]
        yield common
