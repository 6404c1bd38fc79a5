"""A naive Bayes language classifier over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.batches import (
    to_flat_bytes,
    limit_arrow_batch_size,
    map_batches,
    batch_slices,
)
from shelfspark.llm.documents import text_or_empty

MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
_SMOOTHING = 0.1
# Keep ASCII letters and all non-ASCII bytes; map every other byte to 0, a word boundary.
_LETTER_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else 0 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class TrigramModel:
    """Trigram log-likelihood ratios against random bytes, as ``log_ratios[language, feature]``."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, examples_per_language: int = 20_000
    ) -> TrigramModel:
        """Fit on the full ``text`` of about ``examples_per_language`` rows per ``lang``.

        Rows are sampled by hash, and those without a label or text are ignored. If there are no
        labelled rows, the model has no languages.
        """
        docs = docs.filter("lang IS NOT NULL")
        doc_counts = dict(
            docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        languages = sorted(doc_counts)
        counts = np.full((len(languages), _FEATURES), _SMOOTHING)
        if languages:
            label = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
            doc_count = F.get(
                F.lit([doc_counts[language] for language in languages]), label
            )
            is_sampled = (
                F.pmod(F.xxhash64("doc_id", "text"), doc_count) < examples_per_language
            )
            examples = docs.filter(is_sampled).select(
                label.alias("label"), text_or_empty()
            )
            partial_counts = map_batches(
                examples, _count_features, "cell long, seen long"
            )
            totals = (
                partial_counts.groupBy("cell")
                .agg(F.sum("seen").alias("seen"))
                .toArrow()
            )
            counts.ravel()[totals["cell"].to_numpy()] += totals["seen"].to_numpy()
        probabilities = counts / counts.sum(axis=1, keepdims=True)
        return cls(
            tuple(languages), np.log(probabilities * _FEATURES).astype(np.float32)
        )

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return the full text's log-likelihood ratio against random bytes for each language.

        Each letter appears in three trigrams, so the sum is divided by three. Text with no letters
        scores zero for every language.
        """
        limit_arrow_batch_size(spark)
        broadcast_ratios = spark.sparkContext.broadcast(self.log_ratios)

        def score(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(broadcast_ratios.value)))
            for batch_slice in batch_slices(texts):
                features, offsets = _hash_trigrams(texts[batch_slice])
                nonempty_idx = np.flatnonzero(np.diff(offsets))
                for language_idx, ratios in enumerate(broadcast_ratios.value):
                    totals = np.add.reduceat(ratios[features], offsets[nonempty_idx])
                    scores[batch_slice.start + nonempty_idx, language_idx] = totals
            list_offsets = np.arange(len(texts) + 1, dtype=np.int32) * scores.shape[1]
            return pa.ListArray.from_arrays(list_offsets, scores.ravel() / 3)

        return F.arrow_udf(score, "array<double>")(text)


def _count_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for batch_slice in batch_slices(batch["text"]):
        features, offsets = _hash_trigrams(batch["text"][batch_slice])
        labels = np.repeat(batch["label"][batch_slice].to_numpy(), np.diff(offsets))
        counts = np.bincount(labels * _FEATURES + features)
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_idx, "seen": counts[nonzero_idx]})


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the trigrams centred on each lowercased letter byte, and text offsets."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    padded = pc.binary_join_element_wise(empty, pc.utf8_lower(texts), empty, space)
    data, offsets = to_flat_bytes(padded)
    letters = _LETTER_TABLE[data].astype(np.uint32)
    centres = np.flatnonzero(letters[1:-1] != 0)
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[centres]
    features = trigrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
    return features.astype(np.int64), np.searchsorted(centres, offsets)
