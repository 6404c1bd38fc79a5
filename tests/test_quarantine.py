"""Tests for the quarantine report, using synthetic invalid records."""

from __future__ import annotations

import pytest

from shelfspark import Store
from shelfspark.plans import building, loading, monitoring
from shelfspark.sources.schema import LINES
from tests.shop import OrderLine, ShopBuilder, day, make_timestamp, rows

EXPECTED_AGING_ROWS = [
    ("fact_order_line", "failed_check", 2, 1, make_timestamp(8), 1, 0),
    ("fact_order_line", "missing_value", 2, 1, make_timestamp(8), 0, 0),
    ("fact_order_line", "orphan", 1, 1, make_timestamp(9, 1439), 0, 1),
    ("fact_order_line", "orphan", 5, 2, make_timestamp(5), 0, 2),
]


@pytest.fixture
def damaged(shop) -> ShopBuilder:
    shop.order(0, OrderLine())
    shop.send(LINES, "lost", 1, *OrderLine("lost"), at=make_timestamp(5))
    shop.send(LINES, "lost", 2, *OrderLine(), at=make_timestamp(5, 30))
    shop.send(LINES, "lost", 3, *OrderLine(), at=make_timestamp(9, 1439))
    shop.send(LINES, "o0", None, *OrderLine(), at=make_timestamp(8))
    shop.send(LINES, "o0", 2, *OrderLine(quantity=0), at=make_timestamp(8))
    shop.send(LINES, "o0", 2, *OrderLine(), at=make_timestamp(10))
    shop.records[LINES] *= 2
    return shop


def test_reports_quarantine_aging_and_missing_parents(spark, damaged, new_dir):
    data_dir = damaged.write(new_dir())
    output_dir = new_dir()
    assert (
        rows(monitoring.report_quarantine(spark, data_dir, data_dir, output_dir))
        == EXPECTED_AGING_ROWS
    )
    assert rows(Store(spark, output_dir).read(monitoring.MISSING_PARENTS)) == [
        ("dim_product", "lost", 1, 5),
        ("fact_order", "lost", 3, 5),
    ]


def test_records_stay_quarantined_after_feed_is_loaded_and_emptied(
    spark, damaged, new_dir
):
    warehouse_dir = new_dir()
    empty_feed_dir = damaged.without_records().write(new_dir())
    building.store_warehouse(damaged.warehouse(spark), warehouse_dir)
    loading.load_feeds(spark, damaged.write(new_dir()), warehouse_dir, [LINES])
    aging = monitoring.report_quarantine(
        spark, empty_feed_dir, warehouse_dir, new_dir(), day(10)
    )
    assert rows(aging) == EXPECTED_AGING_ROWS
