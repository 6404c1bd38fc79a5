from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfspark.llm.exact_dedup import (
    exact_duplicate_groups,
    drop_exact_duplicates,
    sha256,
)
from tests.llm.corpus import documents, make_edge_case_rows, count_by_columns


def deduplicate_brute_force(rows: list[tuple]) -> Counter:
    results = []
    for doc_id, text, *_ in rows:
        matching_ids = [other[0] for other in rows if (other[1] or "") == (text or "")]
        keep_id = max(
            (match_id for match_id in matching_ids if match_id is not None),
            default=None,
        )
        results.append((doc_id, keep_id, len(matching_ids), doc_id == keep_id))
    return Counter(results)


@pytest.mark.parametrize("digest", [sha256, F.length], ids=["sha256", "colliding"])
def test_groups_by_full_text_regardless_of_hash_collisions(wide_spark, digest):
    rows = make_edge_case_rows() + [
        (n, "hot" if n % 3 else f"t{n % 50}") for n in range(10, 700)
    ]
    rows += [(800, "HOT"), (801, "hot ")]
    groups_df = exact_duplicate_groups(
        documents(wide_spark, rows, partitions=7), digest, salts=3
    )
    assert count_by_columns(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == deduplicate_brute_force(rows)


def test_keeps_one_full_row_per_distinct_text(wide_spark):
    docs = documents(wide_spark, make_edge_case_rows())
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert count_by_columns(deduplicated_df, "doc_id") == Counter(
        (n,) for n in (2, 3, 4, 4, None, -5, 2**62)
    )


def test_empty_input_has_no_groups(spark):
    assert exact_duplicate_groups(documents(spark, [])).isEmpty()
