"""Tests for published releases as read by a consumer with a standard JSON parser."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from shelfspark.plans import releasing
from tests.shop import ShopBuilder, rows

# Synthetic name containing characters that require JSON escaping.
SOURCE_NAME = ' "final"\tcopy\né😀\\ '


def read_json_lines(directory: Path | str) -> list[dict]:
    files = sorted(Path(directory).glob("*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


@pytest.fixture(scope="module")
def released(spark, tmp_path_factory) -> tuple[str, str]:
    """Publish an 8-order draft and a 9-order final release; return the input and output paths."""
    output_dir = f"{tmp_path_factory.mktemp('output')}/not/there/yet"
    for source_name, order_count in (("draft", 8), (SOURCE_NAME, 9)):
        shop = (
            ShopBuilder()
            .supplier("s")
            .product("p")
            .demand([0] * order_count)
            .count(order_count, 1)
        )
        data_dir = shop.write(tmp_path_factory.mktemp("input"))
        releasing.publish_release(
            spark, data_dir, output_dir, source_name, {"extract": order_count}
        )
    return data_dir, output_dir


def test_artifact_locations_contain_only_latest_release(spark, released):
    _, output_dir = released
    artifacts = releasing.describe_release(spark, output_dir).collect()
    records_by_artifact = {
        row.artifact: read_json_lines(row.location) for row in artifacts
    }
    assert len(records_by_artifact) == 7
    for row in artifacts:
        assert row.location.startswith(f"{output_dir}/")
        assert row.row_count == len(records_by_artifact[row.artifact])
        assert (row.source_name, row.order_count, row.history_end) == (
            SOURCE_NAME,
            9,
            "2025-12-09",
        )
    assert records_by_artifact["evaluation_manifest"][0]["order_count"] == 9
    assert records_by_artifact["inventory_dashboard"][0]["history_end"] == "2025-12-09"
    assert records_by_artifact["supplier_ranking"] == []
    scores = [
        (score["position"], score["wape"])
        for score in records_by_artifact["evaluation_export"]
    ]
    assert scores == [(1, None), (2, None), (3, None), (4, None)]


@pytest.mark.parametrize("provenance", [{"share": float("nan")}, {"order_count": 1}])
def test_invalid_provenance_is_rejected_before_any_write(spark, released, provenance):
    before = sorted(Path(released[1]).rglob("*"))
    with pytest.raises(ValueError, match=next(iter(provenance))):
        releasing.publish_release(spark, *released, "unsound", provenance)
    assert sorted(Path(released[1]).rglob("*")) == before


def test_partial_publish_failure_preserves_previous_release(
    spark, released, monkeypatch
):
    before = rows(releasing.describe_release(spark, released[1]))
    original_write = releasing.Store.write

    def fail_on_action_mix(store, name, *args, **kwargs):
        if name == "action_mix":
            raise OSError("disk full")
        return original_write(store, name, *args, **kwargs)

    monkeypatch.setattr(releasing.Store, "write", fail_on_action_mix)
    with pytest.raises(OSError, match="disk full"):
        releasing.publish_release(spark, *released, "broken")
    assert rows(releasing.describe_release(spark, released[1])) == before
