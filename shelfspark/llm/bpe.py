"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two bytes that are never adjacent in a vocabulary token cannot be merged, which forces a token
boundary between them. Texts are split at these boundaries and at the pre-tokenizer's word
boundaries. The resulting fragments are independent, so merges are vectorized across all fragments
in a batch and their tokens are concatenated.
"""

from __future__ import annotations

import json
import re
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from shelfspark.llm.batches import (
    from_flat_bytes,
    to_flat_bytes,
    limit_arrow_batch_size,
    sizes_to_offsets,
    batch_slices,
    concat_ranges,
)

# Contraction suffixes that the pre-tokenizer regex splits off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# A sample letter, digit and symbol. A character that forms a word with none of them is whitespace.
_CHAR_CLASS_SAMPLES = "a1."
_WHITESPACE_CLASS = len(_CHAR_CLASS_SAMPLES)
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """Lookup tables for a byte-level BPE tokenizer."""

    token_bytes: np.ndarray
    token_offsets: np.ndarray
    byte_ids: np.ndarray
    joinable: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added_ids: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raises ValueError for unsupported tokenizers."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        ids = spec["model"]["vocab"]
        byte_map = _unicode_to_bytes()
        added_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(byte_map.get, token))
            for token, token_id in ids.items()
            if token.encode() not in added_ids
        }
        joinable = np.zeros((256, 256), bool)
        for pair in {
            pair for token in id_to_bytes.values() for pair in pairwise(token)
        }:
            joinable[pair] = True

        id_to_bytes |= {token_id: content for content, token_id in added_ids.items()}
        tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        pairs = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        return cls(
            *to_flat_bytes(pa.array(tokens)),
            byte_ids=np.array(
                [ids[char] for char in sorted(byte_map, key=byte_map.get)], np.int32
            ),
            joinable=joinable,
            sorted_pairs=np.append(np.sort(pairs), np.iinfo(np.int64).max),
            pair_ranks=np.append(np.argsort(pairs), _NO_MERGE).astype(np.int32),
            merged_ids=np.array(
                [ids[left + right] for left, right in merges], np.int32
            ),
            added_ids=added_ids,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as token ids. Each distinct word in the batch is encoded only once."""
        data, offsets = to_flat_bytes(texts)
        bounds = self._word_cuts(data, offsets)
        words = from_flat_bytes(data, bounds).dictionary_encode()
        ids, id_offsets = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        counts = np.diff(id_offsets)[codes]
        text_offsets = sizes_to_offsets(counts)[
            np.searchsorted(bounds, offsets)
        ].astype(np.int32)
        return pa.ListArray.from_arrays(
            text_offsets, ids[concat_ranges(id_offsets[codes], counts)]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of ids. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        tokens = from_flat_bytes(self.token_bytes, self.token_offsets)
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        data, ends = to_flat_bytes(
            tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        )
        offsets = ends[
            sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = from_flat_bytes(data, offsets).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode texts in chunks, returning ``token_ids`` and ``decoded`` for each."""
        ids = [self.encode(texts[chunk]) for chunk in batch_slices(texts)]
        columns = [pa.concat_arrays(ids), pa.concat_arrays(map(self.decode, ids))]
        return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    def forced_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that must start a token, given the preceding byte."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = ~self.joinable[data[:-1], data[1:]]
        return is_boundary

    def _word_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return word boundaries as byte offsets. Added tokens stay whole and split the text."""
        raw = data.tobytes()
        text_spans = pairwise(offsets.tolist())
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        added_regex = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        spans = [
            match.span()
            for span in text_spans
            for match in added_regex.finditer(raw, *span)
        ]
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        starts, ends = np.searchsorted(
            char_offsets, np.array(spans, np.int64).reshape(-1, 2).T
        )
        is_boundary = np.zeros(len(char_offsets), bool)
        is_boundary[
            np.concatenate((np.searchsorted(char_offsets, offsets), starts, ends))
        ] = True
        mask = _word_start_mask(
            np.frombuffer(raw.decode().encode("utf-32-le"), np.int32), is_boundary
        )
        mask[concat_ranges(starts + 1, ends - starts - 1)] = False
        return char_offsets[mask]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the per-word offsets."""
        data, offsets = to_flat_bytes(words)
        is_start = self.forced_boundaries(data)
        is_start[offsets[:-1]] = True
        id_at_byte = self._merge_fragments(data, is_start)
        for content, token_id in self.added_ids.items():
            if (
                word_index := pc.index(words, pa.scalar(content, words.type)).as_py()
            ) >= 0:
                id_at_byte[offsets[word_index] : offsets[word_index + 1]] = -1
                id_at_byte[offsets[word_index]] = token_id
        return id_at_byte[id_at_byte >= 0], sizes_to_offsets(id_at_byte >= 0)[offsets]

    def _merge_fragments(self, data: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the id of the token starting at each byte, or -1 if none.

        Each iteration merges the lowest-ranked pair in every fragment. Fragments with no merges
        left are removed from the active set.
        """
        id_at_byte = np.full(len(data), -1, np.int32)
        ids = self.byte_ids[data]
        offsets = np.arange(len(data), dtype=np.int32)
        # Merge rank of each symbol paired with its predecessor.
        ranks = np.full(len(data), _NO_MERGE, np.int32)
        stale = ~is_start
        while len(ids):
            changed = np.flatnonzero(stale)
            ranks[changed] = self._ranks(ids[changed - 1], ids[changed])
            starts = np.flatnonzero(is_start)
            min_rank = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            active = min_rank != _NO_MERGE
            finished = np.flatnonzero(~active)
            id_at_byte[offsets[finished]] = ids[finished]

            right = np.flatnonzero((ranks == min_rank) & active)
            # When pairs overlap, as in "aaa", merge alternate pairs starting from the left.
            run_start = np.maximum.accumulate(
                np.where(np.diff(right, prepend=-1) > 1, right, 0)
            )
            right = right[(right - run_start) & 1 == 0]
            ids[right - 1] = self.merged_ids[ranks[right]]
            active[right] = False
            stale = np.zeros(len(ids) + 1, bool)
            stale[right - 1] = stale[right + 1] = True
            keep = np.flatnonzero(active)
            ids = ids[keep]
            offsets = offsets[keep]
            ranks = ranks[keep]
            is_start = is_start[keep]
            stale = stale[keep] & ~is_start
        return id_at_byte

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        encoded = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        pairs = encoded.dictionary.to_numpy()
        indices = np.searchsorted(self.sorted_pairs, pairs)
        ranks = np.where(
            self.sorted_pairs[indices] == pairs, self.pair_ranks[indices], _NO_MERGE
        )
        return ranks[encoded.indices.to_numpy()]


class Tokenizer:
    """Column functions for BPE encoding and decoding that match the ``tokenizers`` library.

    The tokenizer file is read only on the driver. Special tokens are not added, but are recognized
    if they appear in the text. No truncation or padding is applied, regardless of text length.
    """

    def __init__(self, spark: SparkSession, path: str):
        limit_arrow_batch_size(spark)
        vocab_bc = spark.sparkContext.broadcast(tuple(Vocabulary.read(path)))
        encode = F.arrow_udf(
            lambda texts: Vocabulary(*vocab_bc.value).encode(texts), "array<int>"
        )
        # Prevent Spark from re-evaluating the UDF for every downstream expression using the ids.
        self._encode = encode.asNondeterministic()
        self._decode = F.arrow_udf(
            lambda ids: Vocabulary(*vocab_bc.value).decode(ids), "string"
        )
        self._round_trip = F.arrow_udf(
            lambda texts: Vocabulary(*vocab_bc.value).round_trip(texts),
            "struct<token_ids: array<int>, decoded: string>",
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text yields an empty array."""
        return self._encode(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Null yields an empty string."""
        return self._decode(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and ``decoded`` text using a single Python worker."""
        return self._round_trip(text)


def _word_start_mask(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of word starts. ``is_boundary`` marks text boundaries and the end of input.

    A word is a contraction, a run of one character class with an optional leading space, or a
    run of whitespace, excluding its last character if another word follows.
    """
    classes = _classify_code_points(code_points)
    mask = is_boundary.copy()
    mask[1:-1] |= classes[1:] != classes[:-1]
    leading = np.flatnonzero(
        (classes[:-1] == _WHITESPACE_CLASS)
        & (classes[1:] != _WHITESPACE_CLASS)
        & ~is_boundary[1:-1]
    )
    mask[leading] = True
    mask[leading[code_points[leading] == ord(" ")] + 1] = False
    apostrophes = np.flatnonzero((code_points == ord("'")) & mask[:-1])
    for suffix in _CONTRACTIONS:
        pos = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, char in enumerate(suffix, 1):
            pos = pos[
                (code_points[pos + offset] == ord(char)) & ~is_boundary[pos + offset]
            ]
        mask[pos + 1], mask[pos + 1 + len(suffix)] = False, True
    return mask


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class, using the Unicode version of ``tokenizers``."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    classes = np.zeros(code_points.max(initial=0) + 1, np.int8)
    classes[code_points] = _WHITESPACE_CLASS
    for code_point in np.flatnonzero(classes).tolist():
        for char_class, sample in enumerate(_CHAR_CLASS_SAMPLES):
            if len(pre_tokenize(sample + chr(code_point))) == 1:
                classes[code_point] = char_class
    return classes[code_points]


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Non-printing bytes use code points above U+00FF."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or further options is supported"
        )
