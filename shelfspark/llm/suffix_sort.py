"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for one bucket of a suffix array.

Multikey quicksort orders the suffixes by their leading bytes, which separates most of them. Each
group that is still tied has a long common prefix and is sorted with a blind trie, which inspects
only the bits where its members differ. Both steps process all groups together, one level at a time,
so the work is vectorized in NumPy.

Each suffix is a row of a byte matrix, truncated to the comparison depth and padded to a multiple
of 8 bytes.
"""

from __future__ import annotations

import numpy as np

from shelfspark.llm.batches import sizes_to_offsets, concat_ranges

SHALLOW_BYTES = 16

_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def deep_shallow_order(
    suffixes: np.ndarray, shallow_bytes: int = SHALLOW_BYTES
) -> np.ndarray:
    """Return the suffix array: the indices that sort the rows lexicographically."""
    prefixes = (
        np.ascontiguousarray(suffixes[:, :shallow_bytes]).view(">u8").astype(np.uint64)
    )
    order, starts, sizes = _multikey_quicksort(prefixes)
    tied_positions = concat_ranges(starts, sizes)
    tied_rows = order[tied_positions]
    order[tied_positions] = tied_rows[_BlindTries(suffixes[tied_rows], sizes).order()]
    return order


def _multikey_quicksort(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order, and the start and size within it of each group of equal rows.

    Each partition is split three ways around a pivot word from a random row. Only the rows equal to
    the pivot advance to the next word (Bentley and Sedgewick, 1997).
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(words))
    starts, sizes, depths = np.array([[0], [len(words)], [0]])
    tied_starts, tied_sizes = [], []
    while len(starts):
        tied = (sizes > 1) & (depths == words.shape[1])
        tied_starts.append(starts[tied])
        tied_sizes.append(sizes[tied])
        unsorted = (sizes > 1) & ~tied
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]

        rows = order[concat_ranges(starts, sizes)]
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        keys = words[rows, depths[partition_ids]]
        pivots = words[order[starts + rng.integers(sizes)], depths][partition_ids]
        sides = (keys >= pivots).astype(np.int8) + (keys > pivots)
        sizes = np.bincount(
            3 * partition_ids + sides, minlength=3 * len(starts)
        ).reshape(-1, 3)
        starts = starts[:, None] + np.cumsum(sizes, axis=1) - sizes
        for side in range(3):
            order[concat_ranges(starts[:, side], sizes[:, side])] = rows[sides == side]
        starts = starts.ravel()
        sizes = sizes.ravel()
        depths = (depths[:, None] + (0, 1, 0)).ravel()
    return order, np.concatenate(tied_starts), np.concatenate(tied_sizes)


class _BlindTries:
    """One blind trie for each group of consecutive rows.

    A node stores only the index of the bit it branches on. ``_links`` has one slot per root and two
    per node. Each slot holds the index of a node's first slot, or ``~row`` for a leaf.
    """

    def __init__(self, rows: np.ndarray, group_sizes: np.ndarray):
        self._rows = rows
        self._groups = self._used = len(group_sizes)
        self._root = np.repeat(np.arange(self._groups), group_sizes)
        self._links = np.empty(self._groups + 2 * len(rows), np.int64)
        self._branch_bit = np.empty_like(self._links)
        self._leaf = np.arange(len(rows))

        group_starts = sizes_to_offsets(group_sizes)[:-1]
        self._links[: self._groups] = ~group_starts
        pending = np.delete(self._leaf, group_starts)
        while len(pending):
            pending = self._insert(pending)

    def order(self) -> np.ndarray:
        """Return the row indices sorted by group, then by leaf order in the group's trie."""
        level = self._links[: self._groups]
        while (is_internal := level >= 0).any():
            children = self._links[(level[is_internal, None] + (0, 1)).ravel()]
            level = np.repeat(level, 1 + is_internal)
            level[level >= 0] = children
        rank = np.empty(len(self._rows), np.int64)
        rank[~level] = np.arange(len(level))
        return np.argsort(rank[self._leaf], kind="stable")

    def _insert(self, rows: np.ndarray) -> np.ndarray:
        """Insert at most one row per link, and return the rows deferred to the next pass.

        Each row is compared in full only with the leaf reached by following its bits.
        """
        bit_limits = np.full(len(rows), 8 * self._rows.shape[1])
        leaves = ~self._links[self._descend(rows, bit_limits)]
        diff = self._rows[rows] ^ self._rows[leaves]
        byte_idx = (diff != 0).argmax(axis=1)
        diff_byte = diff[np.arange(len(rows)), byte_idx]
        is_duplicate = diff_byte == 0
        self._leaf[rows[is_duplicate]] = leaves[is_duplicate]
        rows = rows[~is_duplicate]
        bits = (8 * byte_idx + _LEADING_ZEROS[diff_byte])[~is_duplicate]

        slots, selected = np.unique(self._descend(rows, bits), return_index=True)
        nodes = self._used + 2 * np.arange(len(slots))
        self._used += 2 * len(slots)
        sides = self._bit(rows[selected], bits[selected])
        self._branch_bit[nodes] = bits[selected]
        self._links[nodes + sides] = ~rows[selected]
        self._links[nodes + 1 - sides] = self._links[slots]
        self._links[slots] = nodes
        return np.delete(rows, selected)

    def _descend(self, rows: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the slot each row reaches by following nodes that branch before its bit limit."""
        slots = self._root[rows]
        active = np.arange(len(rows))
        while len(active):
            active = active[self._links[slots[active]] >= 0]
            nodes = self._links[slots[active]]
            bits = self._branch_bit[nodes]
            within_limit = bits < bit_limits[active]
            active = active[within_limit]
            slots[active] = nodes[within_limit] + self._bit(
                rows[active], bits[within_limit]
            )
        return slots

    def _bit(self, rows: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._rows[rows, bits >> 3] >> (7 - (bits & 7)) & 1
