"""Tests that store commits are atomic and preserve previously published versions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from shelfspark import Store
from shelfspark.session import run_in_parallel
from shelfspark.sources.files import Folder
from shelfspark.sources.scratch import (
    CHECKPOINT_DIR_CONFIG_KEY,
    Workspace,
    get_checkpoint_root,
)
from tests.shop import rows

INITIAL_ROWS = [(0, "0"), (1, "1"), (2, "0"), (3, "1")]


@pytest.fixture
def numbers(spark):
    return lambda *range_args: spark.range(*range_args).selectExpr(
        "id", "string(id % 2) AS part"
    )


@pytest.fixture
def location(spark, numbers, tmp_path) -> str:
    location = str(tmp_path / "not yet" / "there")
    with Store(spark, location).transaction() as store:
        store.write("t", numbers(4), "part")
        store.notes["note"] = "é"
    return location


def test_writes_are_invisible_until_commit(spark, numbers, location):
    with Store(spark, location).transaction() as store:
        store.write("t", numbers(9, 10))
        store.write("u", numbers(1))
        before_commit = Store(spark, location)
        assert (
            before_commit.names == ["t"]
            and rows(before_commit.read("t")) == INITIAL_ROWS
        )
    after_commit = Store(spark, location)
    assert after_commit.names == ["t", "u"] and after_commit.notes == {"note": "é"}
    assert rows(after_commit.read("t")) == [(9, "1")]
    assert rows(Store(spark, location, version=1).read("t")) == INITIAL_ROWS


def test_published_tables_use_zstd_compression(location):
    footers = map(pq.read_metadata, Path(location).rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_failed_transaction_leaves_files_unchanged(spark, numbers, location):
    original_files = set(Path(location).rglob("*"))
    store = Store(spark, location)
    with pytest.raises(ValueError, match="outside"), store.transaction():
        store.replace_partitions("t", numbers(10, 12), ["0"])
    assert set(Path(location).rglob("*")) == original_files
    assert (
        rows(store.read("t")) == rows(Store(spark, location).read("t")) == INITIAL_ROWS
    )


def test_error_is_raised_only_after_concurrent_writes_finish(spark, numbers, location):
    with pytest.raises(ZeroDivisionError), Store(
        spark, location
    ).transaction() as store:
        run_in_parallel(spark, lambda: 1 / 0, lambda: store.write("slow", numbers(4)))
    assert list(Path(location, "slow").iterdir()) == []


def test_replace_partitions_preserves_other_partitions(spark, numbers, location):
    with Store(spark, location).transaction() as store:
        unchanged_folders = store.partitions("t")["1"]
        store.replace_partitions("t", numbers(8, 9), ["0"])
        assert rows(store.read("t")) == [(1, "1"), (3, "1"), (8, "0")]
        store.replace_partitions("t", numbers(0), ["0"])
    assert Store(spark, location).partitions("t") == {"1": unchanged_folders}


def test_only_folders_unreferenced_by_retained_versions_are_superseded(
    spark, numbers, location
):
    with Store(spark, location).transaction() as store:
        (replaced_folder,) = store.partitions("t")["0"]
        store.replace_partitions("t", numbers(8, 9), ["0"])
    assert store.superseded_folders(keep_from=1) == []
    assert store.superseded_folders(keep_from=2) == [
        f"file:{location}/{replaced_folder}"
    ]


def test_store_opens_latest_version(spark, tmp_path):
    for version in range(10):
        with Store(spark, str(tmp_path)).transaction() as store:
            assert store.version == version
            store.notes["turn"] = version


def test_compaction_merges_small_folders_and_skips_large_folder(
    spark, numbers, location
):
    with Store(spark, location).transaction() as store:
        store.append("t", numbers(100, 200_000, 2))
        large_folder = store.partitions("t")["0"][-1]
        for row_id in (4, 6, 8):
            store.append("t", numbers(row_id, row_id + 1))
        expected_rows = rows(store.read("t"))
        store.compact("t", max_folders=4)
    assert sorted(map(len, store.partitions("t").values())) == [1, 2]
    assert large_folder in store.partitions("t")["0"]
    assert rows(store.read("t")) == expected_rows


def test_workspace_deletes_tables_on_release_or_exit(spark, numbers):
    def exists(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    with pytest.raises(ZeroDivisionError), Workspace(spark) as workspace:
        released_df = workspace.store(numbers(2))
        retained_df = workspace.store(numbers(2))
        workspace.release(released_df)
        assert exists(retained_df) and not exists(released_df)
        raise ZeroDivisionError
    assert not exists(retained_df)


def test_stale_writer_fails_on_commit_conflict(spark, location):
    stale_writer = Store(spark, location)
    with Store(spark, location).transaction() as concurrent_writer:
        concurrent_writer.notes["note"] = "fast"
    with pytest.raises(FileExistsError), stale_writer.transaction():
        stale_writer.notes["note"] = "slow"
    assert Store(spark, location).notes["note"] == "fast"


def test_only_reserved_names_can_be_removed(spark, location):
    with pytest.raises(KeyError):
        Folder(spark, location).release("t")
    assert rows(Store(spark, location).read("t")) == INITIAL_ROWS


def test_cluster_requires_configured_checkpoint_dir():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=yarn_context, conf={CHECKPOINT_DIR_CONFIG_KEY: "hdfs:///shared"}
    )
    assert get_checkpoint_root(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        get_checkpoint_root(SimpleNamespace(sparkContext=yarn_context, conf={}))
