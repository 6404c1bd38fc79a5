"""Exact substring deduplication across documents, using a distributed suffix array.

The suffixes of all texts are partitioned into fixed-size buckets, co-locating those with the same
leading bytes. Deep-shallow sorting then makes them adjacent within each bucket, and matches are
joined back to the documents as byte ranges. The buckets are filled in a few passes (waves), so
only part of the array is on disk at a time.

Frequent text cannot overload a bucket. A passage shared by many documents is combined map-side and
shuffled once per batch. A frequent phrase in varying contexts is detected as a hot key by sampling,
and its suffixes are partitioned by a hash of all their leading bytes. Sampling only mitigates skew:
the result is exact regardless of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.frames import get_shuffle_partitions, union_all
from shelfspark.llm.batches import (
    from_flat_bytes,
    to_flat_bytes,
    map_batches,
    sizes_to_offsets,
)
from shelfspark.llm.documents import select_id_and_text, workspace
from shelfspark.llm.suffix_buckets import (
    ANCHOR_BYTES,
    ByteWindows,
    hash_rows,
    find_first_occurrences,
)
from shelfspark.sources.scratch import materialize

_LAST_ID = (1 << 63) - 1
_LENGTH_BITS = 16
# A key is hot if it has at least this many distinct runs in the sample.
_HOT_SIGHTINGS = 64
_MAX_HOT_KEYS = 1_000_000
_HOT_RUNS_AT_ONCE = 10_000
_RUNS_BEFORE_COMBINING = 500_000
_TASKS_PER_PARTITION = 4


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 4 << 20,
    num_waves: int = 3,
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ``doc_id``.

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that occurs in such
    a document's original text. Repeats within one document are kept. For every input row, returns
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets (``end`` exclusive), and
    the ``kept`` bytes. ``kept`` is binary because a span may split a multi-byte character.

    ``bucket_bytes`` is the amount of text per sort. A task needs about 50 times that in memory.
    Each of the ``num_waves`` passes scans all texts, and the total shuffle is about four times the
    text size.

    Null text is treated as empty, and a null id sorts last. Rows with the same id are not
    deduplicated against each other. Empty input produces empty output.
    """
    if not ANCHOR_BYTES <= min_bytes <= 1000 or min(bucket_bytes, num_waves) < 1:
        raise ValueError(
            f"min_bytes must lie between {ANCHOR_BYTES} and 1000, the others above 0"
        )
    windows = ByteWindows(min_bytes)
    texts = select_id_and_text(docs).withColumns(
        {"doc": F.coalesce("doc_id", F.lit(_LAST_ID)), "variant": F.crc32("text")}
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        total_bytes // (num_waves * bucket_bytes) + 1, get_shuffle_partitions(docs)
    )
    num_tasks = min(num_buckets, _TASKS_PER_PARTITION * get_shuffle_partitions(docs))
    with workspace(docs.sparkSession):
        hot_keys = _find_hot_keys(
            texts, windows, total_bytes // (num_waves * num_buckets)
        )
        wave_marks = []
        for wave in range(num_waves):
            bucketed = _bucket_runs(
                texts, windows, hot_keys, wave, num_waves, num_buckets
            )
            marks = _find_repeated_ranges(
                bucketed.repartitionById(num_tasks, "bucket"), windows
            )
            wave_marks.append(materialize(marks))
    marks = (
        union_all(wave_marks)
        .groupBy("doc", "variant")
        .agg(F.collect_list("mark").alias("marks"))
    )
    marked = texts.join(marks, ["doc", "variant"], "left").select(
        "doc_id", "text", "marks"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(marked, _remove_marked_spans, schema)


def _find_hot_keys(
    texts: DataFrame, windows: ByteWindows, bucket_bytes: int
) -> np.ndarray:
    """Return the sorted keys whose distinct runs are estimated to fill at least half a bucket."""

    def hash_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for runs, keys in windows.runs(batch, lambda _: True):
            hashes = hash_rows(runs["bytes"])
            yield pa.record_batch(
                {"key": keys.view(np.int64), "run": hashes.view(np.int64)}
            )

    sample_modulus = max(bucket_bytes // windows.per_run // _HOT_SIGHTINGS, 1)
    sample = texts.filter(F.xxhash64("doc") % sample_modulus == 0)
    counts = (
        map_batches(sample, hash_runs, "key long, run long")
        .distinct()
        .groupBy("key")
        .count()
    )
    hot_keys = counts.filter(F.col("count") >= _HOT_SIGHTINGS).orderBy(
        F.desc("count"), "key"
    )
    return np.sort(
        hot_keys.limit(_MAX_HOT_KEYS).toArrow()["key"].to_numpy().view(np.uint64)
    )


def _bucket_runs(
    texts: DataFrame,
    windows: ByteWindows,
    hot_keys: np.ndarray,
    wave: int,
    num_waves: int,
    num_buckets: int,
) -> DataFrame:
    """Assign a ``bucket`` to each ``run`` whose key belongs to the given wave.

    A run that duplicates another in its batch is already resolved. Only its position is shuffled,
    to a bucket derived from its document.
    """
    hot_bc = texts.sparkSession.sparkContext.broadcast(hot_keys)

    def build_batch(
        runs: np.ndarray, bucket_keys: np.ndarray, is_dup: np.ndarray
    ) -> pa.RecordBatch:
        bucket_keys = np.where(
            is_dup, runs["doc"].astype(np.uint64) + runs["variant"], bucket_keys
        )
        bucket = (bucket_keys % num_buckets).astype(np.int32)
        return pa.record_batch({"bucket": bucket, "run": windows.pack(runs, is_dup)})

    def assign_buckets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for runs, keys in windows.runs(
            batch, lambda keys: (keys >> 20) % num_waves == wave
        ):
            _, is_dup = find_first_occurrences(runs)
            is_hot = hot_bc.value.searchsorted(
                keys, "left"
            ) < hot_bc.value.searchsorted(keys, "right")
            unsplit = is_dup | ~is_hot
            yield build_batch(
                runs.compress(unsplit),
                (keys[unsplit] >> 20) // num_waves,
                is_dup[unsplit],
            )
            hot_runs = runs.compress(~unsplit)
            for start in range(0, len(hot_runs), _HOT_RUNS_AT_ONCE):
                split_runs = windows.split(hot_runs[start : start + _HOT_RUNS_AT_ONCE])
                yield build_batch(
                    split_runs,
                    hash_rows(split_runs["bytes"]) >> 32,
                    find_first_occurrences(split_runs)[1],
                )

    return map_batches(texts, assign_buckets, "bucket int, run binary")


def _find_repeated_ranges(bucketed: DataFrame, windows: ByteWindows) -> DataFrame:
    """Return a ``mark`` per repeated byte range: offset in the high bits, length in the low."""

    def deduplicate(
        buffer: list[np.ndarray],
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        runs = np.concatenate(buffer)
        buffer.clear()
        first_index, is_dup = find_first_occurrences(runs)
        new_index = np.cumsum(~is_dup) - 1
        return (
            _marks(runs.compress(is_dup)),
            runs.compress(~is_dup),
            new_index[first_index[~is_dup]],
        )

    def search_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = [np.empty(0, windows.record)]
        num_pending = 0
        for batch in batches:
            runs, is_dup = windows.unpack(batch["run"])
            yield _marks(runs.compress(is_dup))
            buffer.append(runs.compress(~is_dup))
            num_pending += len(buffer[-1])
            # Every input batch may emit the same run, so deduplicate the buffer periodically.
            if num_pending > max(len(buffer[0]), _RUNS_BEFORE_COMBINING):
                marks, runs, _ = deduplicate(buffer)
                buffer, num_pending = [runs], 0
                yield marks
        marks, runs, first_index = deduplicate(buffer)
        yield marks
        yield _marks(windows.repeated_parts(runs, first_index))

    return bucketed.groupBy("bucket").applyInArrow(
        search_bucket, "doc long, variant long, mark long"
    )


def _marks(runs: np.ndarray) -> pa.RecordBatch:
    doc, variant, offset = (
        runs[name].astype(np.int64) for name in ("doc", "variant", "offset")
    )
    mark = offset << _LENGTH_BITS | runs["length"]
    return pa.record_batch({"doc": doc, "variant": variant, "mark": mark})


def _remove_marked_spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Merge each text's overlapping or adjacent marks into spans and remove those bytes."""
    data, offsets = to_flat_bytes(batch["text"])
    marks = batch["marks"].flatten().to_numpy()
    row_ids = batch["marks"].value_parent_indices().to_numpy()
    order = np.argsort(offsets[row_ids] + (marks >> _LENGTH_BITS))
    marks, row_ids = marks[order], row_ids[order]
    starts = offsets[row_ids] + (marks >> _LENGTH_BITS)
    max_ends = np.maximum.accumulate(starts + marks % (1 << _LENGTH_BITS))

    is_boundary = np.ones(len(marks) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (row_ids[1:] != row_ids[:-1])
    starts = starts[is_boundary[:-1]]
    ends = max_ends[is_boundary[1:]]
    row_ids = row_ids[is_boundary[:-1]]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_ids], ends - offsets[row_ids]], ["start", "end"]
    )
    span_offsets = np.searchsorted(row_ids, np.arange(len(offsets)))

    segment_sizes = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    kept = from_flat_bytes(
        data[keep_mask], offsets - sizes_to_offsets(ends - starts)[span_offsets]
    )
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": kept.cast(pa.binary()),
        }
    )
