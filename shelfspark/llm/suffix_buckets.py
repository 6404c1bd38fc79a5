"""Partition suffixes into the buckets of a distributed suffix array and find duplicates in each.

Duplicate detection uses only the first ``width`` bytes of a suffix, called its window. A window's
partition key is its minimizer, the minimum hash of its short substrings, so equal windows always
share a key and adjacent ones usually do. Adjacent windows with the same key form a run and share
their bytes, so a text's suffixes take about three times its size instead of ``width`` times.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfspark.llm.batches import (
    BATCH_BYTES,
    from_flat_bytes,
    to_flat_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from shelfspark.llm.suffix_sort import deep_shallow_order

ANCHOR_BYTES = 12

_NO_WINDOW = np.iinfo(np.uint64).max
# Block sizes, in bytes and in runs, that keep the working arrays in the CPU cache.
_CACHE_BLOCK_BYTES = 1 << 15
_CACHE_BLOCK_RUNS = 1 << 10
_LOCATION_DTYPE = np.dtype(
    [("doc", "<i8"), ("variant", "<u4"), ("offset", "<i4"), ("length", "<i8")]
)


@dataclass(frozen=True)
class ByteWindows:
    """Operations on runs of byte windows of a fixed ``width``.

    A run is a record with a ``doc`` id, a ``variant`` that distinguishes texts sharing an id, its
    ``offset`` and ``length`` in the text, and its ``bytes``. The bytes are zero-padded and end with
    the length, so comparing rows is equivalent to comparing strings.
    """

    width: int

    @property
    def per_run(self) -> int:
        """Maximum windows per run. This is less than the width, so all windows in a run overlap."""
        return self.width - ANCHOR_BYTES + 1

    @property
    def record(self) -> np.dtype:
        row_size = _row_size(self.width + self.per_run - 1)
        return np.dtype([*_LOCATION_DTYPE.descr, ("bytes", "u1", row_size)])

    def runs(
        self,
        batch: pa.RecordBatch,
        key_filter: Callable[[np.ndarray], np.ndarray | bool],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the batch's runs and keys that pass ``key_filter``, in blocks of bounded size."""
        data, offsets = to_flat_bytes(batch["text"])
        doc_ids = batch["doc"].to_numpy()
        variants = batch["variant"].to_numpy()
        for block_start in range(0, len(data) - self.width + 1, 2 * BATCH_BYTES):
            block = data[block_start : block_start + 2 * BATCH_BYTES + self.width - 1]
            keys = self._keys(block)
            bounds = offsets - block_start
            mask_starts = np.clip(bounds - self.width + 1, 0, len(keys))
            keys[
                concat_ranges(mask_starts, np.clip(bounds, 0, len(keys)) - mask_starts)
            ] = _NO_WINDOW

            edges = np.flatnonzero(
                np.concatenate(([True], keys[1:] != keys[:-1], [True]))
            )
            selected = (keys[edges[:-1]] != _NO_WINDOW) & key_filter(keys[edges[:-1]])
            run_counts = -(-np.diff(edges) // self.per_run) * selected
            starts = np.repeat(edges[:-1], run_counts) + self.per_run * concat_ranges(
                0, run_counts
            )
            n_windows = np.minimum(
                np.repeat(edges[1:], run_counts) - starts, self.per_run
            )
            text_idx = np.searchsorted(bounds, starts, side="right") - 1

            runs = np.empty(len(starts), self.record)
            runs["doc"], runs["variant"] = doc_ids[text_idx], variants[text_idx]
            runs["offset"], runs["length"] = (
                starts - bounds[text_idx],
                n_windows + self.width - 1,
            )
            self._fill(runs, block, starts)
            yield runs, keys[starts]

    def split(self, runs: np.ndarray) -> np.ndarray:
        """Split the runs into one run per window."""
        run_idx, offsets = self._windows_of(runs)
        windows = runs.take(run_idx)
        windows["offset"] += offsets
        windows["length"] = self.width
        self._fill(
            windows, runs["bytes"].ravel(), run_idx * runs["bytes"].shape[1] + offsets
        )
        return windows

    def repeated_parts(self, runs: np.ndarray, canonical_idx: np.ndarray) -> np.ndarray:
        """Return the span of each run covered by windows that also occur in earlier documents.

        ``canonical_idx`` maps each run to one representative of its group of equal runs. All runs
        in a group must belong to the same document.
        """
        unique_idx = np.flatnonzero(canonical_idx == np.arange(len(runs)))
        unique_runs = runs.take(unique_idx)
        cumulative_counts = np.cumsum(unique_runs["length"] - self.width + 1)
        candidates = _find_repeated_hashes(self._window_fingerprints(unique_runs))
        run_idx = np.searchsorted(cumulative_counts, candidates, side="right")
        offsets = candidates - np.concatenate(([0], cumulative_counts))[run_idx]

        doc_ids = unique_runs["doc"][run_idx]
        starts = run_idx * unique_runs["bytes"].shape[1] + offsets
        suffixes = _rows(
            unique_runs["bytes"].ravel(), starts, self.width, _row_size(self.width)
        )
        is_repeat = doc_ids > doc_ids[_find_earliest_equal_suffixes(suffixes, doc_ids)]
        span_start = np.full(len(runs), self.per_run)
        span_end = np.zeros(len(runs), np.int64)
        np.minimum.at(span_start, unique_idx[run_idx[is_repeat]], offsets[is_repeat])
        np.maximum.at(
            span_end, unique_idx[run_idx[is_repeat]], offsets[is_repeat] + self.width
        )
        repeated_idx = np.flatnonzero(span_end[canonical_idx])
        spans = runs.take(repeated_idx)
        spans["offset"] += span_start[canonical_idx[repeated_idx]]
        spans["length"] = (span_end - span_start)[canonical_idx[repeated_idx]]
        return spans

    def pack(self, runs: np.ndarray, location_only: np.ndarray) -> pa.Array:
        """Serialize each run without padding, omitting its bytes where ``location_only`` is set."""
        sizes = _LOCATION_DTYPE.itemsize + runs["length"] * ~location_only
        mask = np.tri(runs.itemsize, k=-1, dtype=bool).take(sizes, axis=0)
        return from_flat_bytes(
            runs.view(np.uint8)[mask.ravel()], sizes_to_offsets(sizes)
        ).cast(pa.binary())

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize the output of ``pack`` into runs and their location-only mask."""
        data, offsets = to_flat_bytes(packed)
        runs = _extract_substrings(data, offsets[:-1], self.record.itemsize).view(
            self.record
        )[:, 0]
        _write_row_lengths(runs["bytes"], runs["length"])
        return runs, np.diff(offsets) == _LOCATION_DTYPE.itemsize

    def _keys(self, data: np.ndarray) -> np.ndarray:
        """Compute each window's key as a sliding minimum of hashes, doubling the span each pass."""
        keys = np.empty(len(data) - self.width + 1, np.uint64)
        mult1, mult2 = _hash_multipliers(2)
        for start in range(0, len(keys), _CACHE_BLOCK_BYTES):
            block = data[start : start + _CACHE_BLOCK_BYTES + self.width - 1]
            words = np.ndarray(len(block) - 7, "<u8", block, strides=(1,)).copy()
            hashes = words[: 8 - ANCHOR_BYTES] * mult1
            hashes = ((hashes ^ hashes >> 32) + words[ANCHOR_BYTES - 8 :]) * mult2 >> 1
            span = 1
            while step := min(span, self.per_run - span):
                hashes = np.minimum(hashes[:-step], hashes[step:])
                span += step
            keys[start : start + len(hashes)] = hashes
        return keys

    def _windows_of(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's run index and its offset within that run."""
        counts = runs["length"] - self.width + 1
        return np.repeat(np.arange(len(runs)), counts), concat_ranges(0, counts)

    def _window_fingerprints(self, runs: np.ndarray) -> np.ndarray:
        """Compute a fast hash of each window from the 8-byte words that cover it."""
        counts = runs["length"] - self.width + 1
        offsets = sizes_to_offsets(counts)
        hashes = np.empty(offsets[-1], np.uint64)
        word_offsets = [*range(0, self.width - 8, 8), self.width - 8]
        for start in range(0, len(runs), _CACHE_BLOCK_RUNS):
            end = min(start + _CACHE_BLOCK_RUNS, len(runs))
            rows = runs["bytes"][start:end].copy()
            shape = rows.shape[1] - 7, len(rows)
            words = np.ndarray(shape, "<u8", rows, strides=(1, rows.shape[1])).copy()
            block_hashes = np.zeros((self.per_run, len(rows)), np.uint64)
            for word_offset, multiplier in zip(
                word_offsets, _hash_multipliers(len(word_offsets))
            ):
                block_hashes += (
                    words[word_offset : word_offset + self.per_run] * multiplier
                )
            is_valid = np.arange(self.per_run) < counts[start:end, None]
            hashes[offsets[start] : offsets[end]] = block_hashes.T[is_valid]
        return hashes

    def _fill(self, runs: np.ndarray, data: np.ndarray, starts: np.ndarray) -> None:
        runs["bytes"] = _rows(data, starts, runs["length"], runs["bytes"].shape[1])


def find_first_occurrences(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each run's first occurrence and whether it is in an earlier document."""
    first_idx = np.arange(len(runs))
    candidates = _find_repeated_hashes(hash_rows(runs["bytes"]))
    first_idx[candidates] = candidates[
        _find_earliest_equal_suffixes(
            runs["bytes"][candidates], runs["doc"][candidates]
        )
    ]
    return first_idx, runs["doc"] > runs["doc"][first_idx]


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a fast hash of each row. The high bits are the best distributed.

    Used only for partitioning and prefiltering, never to establish equality.
    """
    words = rows.view(np.uint64)
    return words @ _hash_multipliers(words.shape[1])


def _find_repeated_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of repeated hashes. All other suffixes are unique and need no sorting."""
    index_bits = np.uint64(len(hashes).bit_length())
    hashes >>= index_bits
    hashes <<= index_bits
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    hashes.sort()
    matches_prev = np.zeros(len(hashes) + 1, bool)
    matches_prev[1:-1] = (hashes[1:] ^ hashes[:-1]) < (1 << index_bits)
    return (hashes[matches_prev[1:] | matches_prev[:-1]] % (1 << index_bits)).astype(
        np.int64
    )


def _find_earliest_equal_suffixes(
    suffixes: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """For each suffix, return the index of an equal suffix with the smallest document id."""
    order = deep_shallow_order(suffixes)
    words = suffixes.view(np.uint64)[order]
    doc_ids = doc_ids[order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (words[1:] != words[:-1]).any(axis=1)
    group_ids = np.cumsum(is_group_start) - 1
    is_earliest = (
        doc_ids
        == np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[group_ids]
    )
    first_by_group = np.empty_like(order)
    first_idx = np.empty_like(order)
    first_by_group[group_ids[is_earliest]] = order[is_earliest]
    first_idx[order] = first_by_group[group_ids]
    return first_idx


def _rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, size: int
) -> np.ndarray:
    """Extract substrings as zero-padded rows of ``size`` bytes, each ending with its length."""
    rows = _extract_substrings(data, starts, size)
    _write_row_lengths(rows, lengths)
    return rows


def _extract_substrings(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    padded = np.concatenate((data, np.zeros(size, np.uint8)))
    sliding_view = np.ndarray(len(data) + 1, f"V{size}", padded, strides=(1,))
    return sliding_view[starts].view(np.uint8).reshape(-1, size)


def _write_row_lengths(rows: np.ndarray, lengths: np.ndarray | int) -> None:
    masks = (np.tri(rows.shape[1], k=-1, dtype=np.uint8) * 255).view(np.uint64)
    rows.view(np.uint64)[:] &= masks.take(lengths, axis=0)
    rows.view(">u2")[:, -1] = lengths


def _row_size(max_length: int) -> int:
    return (max_length + 2 + 7) // 8 * 8


def _hash_multipliers(count: int) -> np.ndarray:
    """Return powers of an odd constant with well-mixed bits: 2**64 divided by the golden ratio."""
    return np.cumprod(np.full(count, 0x9E3779B97F4A7C15, np.uint64))
