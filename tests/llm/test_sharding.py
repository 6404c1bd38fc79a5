from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfspark.llm import queries
from shelfspark.llm.sharding import assign_shards, text_size, write_shards
from tests.llm.corpus import documents, make_edge_case_rows, count_by_columns


def group_by_shard(assignment_df) -> dict[int, list]:
    """Return each shard's rows in slot order, asserting that slots are consecutive from 0."""
    shards = defaultdict(list)
    for row in assignment_df.orderBy("shard", "slot").collect():
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def get_shard_sizes(shards: dict[int, list]) -> list[int]:
    return [sum(row.size for row in rows) for rows in shards.values()]


def test_splitting_on_widest_dimension_partitions_grid_into_squares(spark):
    docs = documents(spark, [(n, f"{n:03}") for n in range(256)])
    dimensions = [F.col("doc_id") % 16, F.expr("doc_id DIV 16")]
    shards = group_by_shard(assign_shards(docs, dimensions, target_bytes=64))
    squares = [
        {(r.doc_id % 16 // 4, r.doc_id // 64) for r in rows} for rows in shards.values()
    ]
    assert get_shard_sizes(shards) == [64] * 16
    assert all(len(square) == 1 for square in squares)


def test_splits_at_byte_weighted_median_and_writes_in_slot_order(spark, tmp_path):
    docs = documents(
        spark, [(n, str(n) * size) for n, size in enumerate([9, 9, 9, 9, 9, 49])]
    )
    write_shards(docs, assign_shards(docs, ["doc_id"], 2), str(tmp_path / "out"))
    shard_files = (
        sorted(map(str, tmp_path.glob(f"out/shard={shard}/part-*")))
        for shard in range(2)
    )
    written_ids = [
        pq.read_table(part_files)["doc_id"].to_pylist() for part_files in shard_files
    ]
    assert written_ids == [[0, 1, 2, 3, 4], [5]]


def test_skewed_source_and_text_are_split_but_small_groups_are_not(wide_spark):
    rng = random.Random(4)
    texts = [
        "hot " * 20 if n % 3 == 0 else f"{n // 6} " * (n // 6 % 30 + 1)
        for n in range(6000)
    ]
    rows = [
        (n, text, "en", rng.choice([*"aaab", None])) for n, text in enumerate(texts)
    ]
    dimensions = ["source", "lang", text_size()]
    shards = group_by_shard(assign_shards(documents(wide_spark, rows), dimensions, 7))
    assert list(shards) == list(range(7))
    assert max(get_shard_sizes(shards)) < 1.02 * min(get_shard_sizes(shards))
    shards_per_text = Counter(
        text for text, _ in {(texts[r.doc_id], s) for s in shards for r in shards[s]}
    )
    assert shards_per_text.pop(texts[0]) > 1
    assert set(shards_per_text.values()) == {1}


def test_edge_case_rows_are_all_assigned_and_written(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    doc_id_with_nan = F.when(F.col("doc_id") == 2, float("nan")).otherwise(
        F.col("doc_id")
    )
    assignment_df = assign_shards(
        docs, ["source", doc_id_with_nan, F.lit(None).cast("int")], 16
    )
    assert sum(map(len, group_by_shard(assignment_df).values())) == len(
        make_edge_case_rows()
    )
    write_shards(docs, assignment_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert count_by_columns(written_df, "doc_id", "shard") == count_by_columns(
        assignment_df, "doc_id", "shard"
    )
    assert count_by_columns(written_df, "text", "row") == count_by_columns(
        docs, "text", "row"
    )
    assert assign_shards(documents(spark, []), ["source"], 4).collect() == []
    with pytest.raises(ValueError, match="dimension"):
        assign_shards(docs, [])


def test_manifest_lists_every_document_in_balanced_shards(
    spark, sample_dir, sample_docs
):
    manifest_df = queries.shard_manifest(spark, sample_dir)
    encoded_texts = {doc["doc_id"]: doc["text"].encode() for doc in sample_docs}
    assert count_by_columns(manifest_df, "doc_id", "size", "text_crc32") == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    )
    shard_sizes = get_shard_sizes(group_by_shard(manifest_df))
    assert len(shard_sizes) == 16
    assert max(shard_sizes) - min(shard_sizes) <= max(map(len, encoded_texts.values()))
