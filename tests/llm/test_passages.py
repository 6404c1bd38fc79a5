from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm import passages, queries
from shelfspark.llm.passages import remove_repeated_passages
from shelfspark.llm.suffix_sort import deep_shallow_order
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    count_by_columns,
)


def deduplicate_passages_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    ranked_docs = [
        (n, math.inf if n is None else n, (text or "").encode()) for n, text, *_ in rows
    ]
    min_rank_by_window: dict[bytes, float] = {}
    for _, rank, text in sorted(ranked_docs, key=lambda doc: doc[1]):
        for start in range(len(text) - width + 1):
            min_rank_by_window.setdefault(text[start : start + width], rank)
    results = []
    for doc_id, rank, text in ranked_docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if min_rank_by_window[text[start : start + width]] < rank:
                removal_mask[start : start + width] = b"\1" * width
        removed_runs = (
            list(run)
            for masked, run in groupby(range(len(text)), removal_mask.__getitem__)
            if masked
        )
        spans = tuple((run[0], run[-1] + 1) for run in removed_runs)
        retained_bytes = bytes(
            byte for byte, masked in zip(text, removal_mask) if not masked
        )
        results.append((doc_id, len(text), spans, retained_bytes))
    return results


def removed(spark, rows: list[tuple], **options) -> Counter:
    results = remove_repeated_passages(documents(spark, rows), **options).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in results
    )


@settings(deadline=None, database=None)
@given(
    st.integers(0, 400),
    st.floats(0, 0.3),
    st.sampled_from([8, 16, 40]),
    st.integers(0, 99),
)
def test_deep_shallow_sort_returns_lexicographic_order(
    num_rows, noise_rate, shallow_depth, seed
):
    rng = np.random.default_rng(seed)
    values = rng.choice(np.array([0, 1, 97, 128, 255], np.uint8), (num_rows, 40))
    rows = np.where(rng.random((num_rows, 40)) < noise_rate, values, np.uint8(97))
    order = deep_shallow_order(rows, shallow_depth)
    assert sorted(order) == list(range(num_rows))
    assert [bytes(row) for row in rows[order]] == sorted(map(bytes, rows))


@pytest.mark.parametrize("width", [12, 50])
def test_passage_removal_matches_brute_force(wide_spark, monkeypatch, width):
    monkeypatch.setattr(passages, "_RUNS_BEFORE_COMBINING", 20)
    rng = random.Random(width)
    source = generate_text(150, seed=1) + "é😀\x00" * 30
    phrase = generate_text(14, seed=2)

    def generate_fragment() -> str:
        start = rng.randrange(len(source))
        excerpt = source[start : start + width + rng.randint(-2, 40)]
        periodic = rng.choice(["a", "ab", "\x00"]) * rng.randint(1, 130)
        return rng.choice(
            [excerpt, periodic, phrase, generate_text(rng.randint(0, 9), start)]
        )

    rows = [
        (rng.randrange(-50, 900), "".join(generate_fragment() for _ in range(n % 7)))
        for n in range(600)
    ]
    actual = removed(wide_spark, rows, min_bytes=width, bucket_bytes=2000)
    assert actual == Counter(deduplicate_passages_brute_force(rows, width))


def test_match_requires_full_window_within_one_document(spark):
    text = generate_text(30, seed=9)
    rows = [
        (1, text[:30]),
        (2, text[30:79]),
        (3, text),
        (4, f"<{text[5:55]}>"),
        (5, text[5:54]),
    ]
    assert {row[0]: row[2] for row in removed(spark, rows) if row[2]} == {4: ((1, 51),)}


def test_handles_edge_case_rows_and_texts_longer_than_a_block(spark):
    assert removed(spark, make_edge_case_rows()) == Counter(
        deduplicate_passages_brute_force(make_edge_case_rows(), 50)
    )
    long_text = (
        np.random.default_rng(0)
        .integers(97, 123, 9_000_000, np.uint8)
        .tobytes()
        .decode()
    )
    actual = removed(
        spark,
        [
            (1, long_text),
            (2, f"<{long_text[8_300_000:8_500_000]}>"),
            (3, "-" * 999_999),
        ],
    )
    assert {row[0]: row[2] for row in actual} == {1: (), 2: ((1, 200_001),), 3: ()}
    assert not removed(spark, [])


def test_report_includes_digest_of_retained_bytes(spark, sample_dir, sample_docs):
    expected = deduplicate_passages_brute_force(
        [(doc["doc_id"], doc["text"]) for doc in sample_docs], 50
    )
    report_df = queries.repeated_passages(spark, sample_dir)
    assert count_by_columns(report_df, *report_df.columns) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected
    )
