"""Convert texts to sets of word shingles, each represented as a 64-bit hash."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfspark.llm.batches import sizes_to_offsets

# Any odd number with well-mixed bits works; this is 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words yields one shingle of all its words. Null or blank text yields an empty set.
    """
    word_hashes, offsets = _hash_words(texts)
    shingles = _hash_shingles(word_hashes, width)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start < width:
            sets.append(_hash_shingles(word_hashes[start:end], max(end - start, 1)))
        else:
            ordered = np.sort(shingles[start : end - width + 1])
            sets.append(ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))])
    return sets


def fold(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each running 64-bit hash."""
    state = (state ^ values) * _HASH_MULTIPLIER
    return state ^ (state >> np.uint64(32))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    codes = encoded.indices.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    return hashes[codes[is_word]], sizes_to_offsets(is_word)[words.offsets.to_numpy()]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive words."""
    state = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        state = fold(state, word_hashes[offset : offset + len(state)])
    return state
