from __future__ import annotations

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm import queries, recipe
from shelfspark.llm.bpe import Vocabulary
from tests.llm.corpus import documents, make_edge_case_rows, count_by_columns

EDGE_CASE_FRAGMENTS = [
    *"'stmd a1.\n\t\u00a0\x1c\x85é漢😀\u0558",
    "re",
    "ve",
    "ll",
    "  ",
    "aaaa",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / recipe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def vocabulary(path) -> Vocabulary:
    return Vocabulary.read(path)


@pytest.fixture(scope="module")
def library(path) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(path)


def encode_with_reference(
    tokenizer: tokenizers.Tokenizer, text: str | None
) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=400)
@given(texts=st.lists(TEXTS | st.none(), max_size=6))
def test_encode_matches_reference_tokenizer(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]
    assert vocabulary.decode(encoded).to_pylist() == [text or "" for text in texts]


@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_000, 50_300), max_size=12))
def test_decode_arbitrary_ids_matches_reference_tokenizer(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([ids, None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False), ""]


def test_forced_boundaries_split_words_but_not_tokens(vocabulary, library):
    text = "thejqzxwvQZXjkqthe"
    boundaries = np.flatnonzero(
        vocabulary.forced_boundaries(np.frombuffer(text.encode(), np.uint8))
    )
    assert len(boundaries) > 2
    assert set(boundaries) <= {start for start, _ in library.encode(text).offsets}


def test_encodes_edge_case_rows_without_truncation(spark, library):
    rows = [*make_edge_case_rows(), (9, "a" * 100_001), (10, "thereinto" * 20_000)]
    tokenizer = recipe.standard_tokenizer(spark)
    ids = tokenizer.encode("text")
    encoded = (
        documents(spark, rows)
        .select("text", ids, tokenizer.round_trip("text"))
        .collect()
    )
    assert len(encoded) == len(rows)
    assert all(
        actual_ids == encode_with_reference(library, text)
        for text, actual_ids, _ in encoded
    )
    assert all(
        tuple(round_trip) == (actual_ids, text or "")
        for text, actual_ids, round_trip in encoded
    )
    assert documents(spark, []).select(ids).collect() == []


def test_round_trip_report_hashes_ids_and_decoded_text(
    spark, sample_dir, sample_docs, library
):
    def build_expected_row(doc: dict) -> tuple:
        ids = np.array(encode_with_reference(library, doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        return doc["doc_id"], len(ids), *digests

    report = queries.token_round_trip(spark, sample_dir)
    assert count_by_columns(report, *report.columns) == Counter(
        map(build_expected_row, sample_docs)
    )


def test_text_is_encoded_once_when_ids_are_reused(spark, sample_dir, capsys):
    queries.token_round_trip(spark, sample_dir).explain()
    assert capsys.readouterr().out.count("(text#") == 1


def test_rejects_non_byte_level_tokenizer(path):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(str(Path(path).with_name("word_bpe_49k.json")))
