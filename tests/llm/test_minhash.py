from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfspark.llm.minhash import (
    LSHConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from shelfspark.llm.set_links import find_cross_component_links
from shelfspark.llm.shingles import shingle_sets
from shelfspark.sources.scratch import Workspace
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    count_by_columns,
    generate_words,
)
from tests.measuring import record_writes, iter_plan_nodes


def get_shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, threshold: Fraction
) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def cluster_brute_force(texts: list[str], config: LSHConfig) -> Counter:
    shingles = [get_shingles(text, config.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            shingles[i], shingles[j], config.threshold
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return Counter(
        (n, len(shingles[n]), labels[n], labels[n] == n) for n in range(len(texts))
    )


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate near-threshold variants, a long edit chain, and short texts sharing a header."""
    rng = random.Random(seed)

    def apply_random_edits(original: list[str], num_edits: int) -> list[str]:
        edited = list(original)
        for _ in range(num_edits):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 3)] = generate_words(
                rng.randint(0, 2), rng.getrandbits(30)
            )
        return edited

    base_words = generate_words(120, seed)
    edit_chain = [generate_words(150, seed + 1)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2))
    variants = [apply_random_edits(base_words, rng.randint(1, 6)) for _ in range(260)]
    shared_header_docs = [
        generate_words(30, seed + 2) + generate_words(n % 9, n) for n in range(60)
    ]
    texts = [
        " ".join(words)
        for words in variants + edit_chain + shared_header_docs + variants[:20]
    ]
    texts += ["a b", "A\tB ", "b a", "É", "é", "", None, "a\u00a0b"]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "banding", [LSHConfig(), LSHConfig(3, Fraction(85, 100))], ids=["5", "3"]
)
def test_groups_match_brute_force_clustering(wide_spark, banding):
    texts = generate_near_duplicates(banding.shingle_words)
    groups_df = near_duplicate_groups(documents(wide_spark, enumerate(texts)), banding)
    expected = cluster_brute_force(texts, banding)
    assert 10 < sum(is_kept for *_, is_kept in expected) < len(texts) - 100
    assert (
        count_by_columns(groups_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_multi_component_candidate_group_is_not_repeated_per_bucket(
    wide_spark, monkeypatch
):
    def get_bucket_join_row_counts(df) -> list[int]:
        return [
            node.metrics().apply("numOutputRows").value()
            for node in iter_plan_nodes(df)
            if re.search(r"Join \[bucket.*LeftSemi", node.simpleString(9))
        ]

    texts = [
        " ".join(generate_words(100, 0) + generate_words(2 if n % 20 else 30, n + 1))
        for n in range(200)
    ]
    join_row_counts = record_writes(monkeypatch, get_bucket_join_row_counts)
    groups_df = near_duplicate_groups(documents(wide_spark, enumerate(texts)))
    expected = cluster_brute_force(texts, LSHConfig())
    assert (
        count_by_columns(groups_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )
    assert 0 < sum(join_row_counts) < 2 * len(texts)


def test_finds_all_cross_component_links_including_at_threshold(wide_spark):
    rng, threshold = random.Random(5), Fraction(3, 4)
    shingles = [
        frozenset(rng.sample(range(12), rng.randint(1, 10))) for _ in range(150)
    ]
    rows = [
        (node, node % 7 if node % 2 else 0, sorted(shingle_set))
        for node, shingle_set in enumerate(shingles)
    ]
    nodes_df = wide_spark.createDataFrame(
        rows, "node long, component long, shingles array<long>"
    )
    with Workspace(wide_spark) as workspace:
        links = find_cross_component_links(
            workspace.store(nodes_df), threshold, workspace
        ).collect()
    assert {tuple(sorted(link)) for link in links} == {
        (left[0], right[0])
        for left, right in combinations(rows, 2)
        if left[1] != right[1]
        and meets_jaccard_threshold(shingles[left[0]], shingles[right[0]], threshold)
    }


def test_half_key_collision_rate_matches_expected_probability():
    config = LSHConfig()
    rng = np.random.default_rng(1)
    hashes = rng.integers(1 << 63, size=(500, 100)).astype(np.uint64)
    collisions = config.half_keys(list(hashes[:, :90])) == config.half_keys(
        list(hashes[:, 10:])
    )
    assert collisions.mean() == pytest.approx(0.8**config.half_key_minhashes, abs=0.015)
    assert collisions.reshape(500, 2, -1).any(axis=2).all()


def test_shingles_do_not_cross_document_boundaries():
    texts = ["x a b", "c", None, " a  B\vc\r", "a b c a b c", ""]
    shingles = shingle_sets(pa.array(texts)[1:], 3)
    assert [len(shingle_set) for shingle_set in shingles] == [1, 0, 1, 3, 0]
    assert set(shingles[2]) < set(shingles[3])


def test_keeps_one_full_row_per_group_for_edge_case_rows(spark):
    docs = documents(
        spark,
        [*make_edge_case_rows(), (7, generate_text(200_000, seed=4) + " and more")],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_by_columns(deduplicated_df, "doc_id") == Counter(
        (n,) for n in (1, 2, 3, 4, 4, None, -5, 7)
    )


def test_keeps_all_distinct_texts_tied_for_min_id(spark):
    text = generate_text(100, seed=6)
    docs = documents(
        spark, [(1, text), (1, text), (1, f"{text} more"), (2, f"{text} else")]
    )
    assert count_by_columns(drop_near_duplicates(docs), "text") == {
        (text,): 1,
        (f"{text} more",): 1,
    }


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="between 0 and 1"):
        LSHConfig(threshold=Fraction(3, 2))
