"""Tests for customer segments and cohorts against hand-computed results."""

from __future__ import annotations

from shelfspark.operators import cohorts, segments
from tests.shop import OrderLine, day, rows

RFM_SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score")


def test_rfm_breaks_ties_by_customer_id_with_larger_quintiles_first(wide_spark, shop):
    for i in range(7):
        shop.order(0, OrderLine(), customer=f"c{i}")
    rfm = segments.customer_rfm(shop.warehouse(wide_spark))
    assert [
        row[1:]
        for row in rows(rfm, "customer_id", *RFM_SCORE_COLUMNS, "customer_segment")
    ] == [
        (5, 1, 1, "new_or_promising"),
        (5, 1, 1, "new_or_promising"),
        (4, 2, 2, "new_or_promising"),
        (4, 2, 2, "new_or_promising"),
        (3, 3, 3, "standard"),
        (2, 4, 4, "at_risk"),
        (1, 5, 5, "at_risk"),
    ]


def test_first_matching_segment_takes_precedence(spark):
    scores = spark.sql(
        f"SELECT * FROM VALUES (2, 5, 5), (3, 4, 5), (4, 4, 4), (5, 1, 4) AS t({', '.join(RFM_SCORE_COLUMNS)})"
    )
    segment_names = [
        row[3] for row in rows(scores.withColumn("segment", segments.segment()))
    ]
    assert segment_names == ["at_risk", "loyal", "champions", "big_spenders"]


def test_order_without_lines_sets_as_of_date_but_adds_no_rfm_customer(spark, shop):
    shop.order(0, OrderLine(), OrderLine()).order(4).order(9, customer="browser")
    rfm = segments.customer_rfm(shop.warehouse(spark))
    assert rows(rfm) == [("a", day(0), 1, 2, 400, 200, 9, 5, 1, 1, "new_or_promising")]


def test_cohorts_age_by_calendar_month_and_retention_omits_inactive_months(spark, shop):
    shop.order(30, OrderLine()).order(62, OrderLine()).order(
        0, OrderLine(), customer="b"
    )
    warehouse = shop.warehouse(spark)
    retention = rows(
        cohorts.customer_cohort(warehouse), "cohort_age_months", "retention_rate"
    )
    assert retention == [(0, 1.0), (2, 0.5)]
    assert rows(cohorts.cohort_cumulative_margin(warehouse)) == [
        (day(0), 0, 2, 200, 0, 100.0, 0.0),
        (day(0), 1, 2, 200, 0, 100.0, 0.0),
        (day(0), 2, 2, 300, 1, 150.0, 0.5),
    ]


def test_order_without_lines_assigns_cohort_but_does_not_count_as_activity(spark, shop):
    shop.order(0).order(40, OrderLine()).order(0, OrderLine(), customer="b")
    cohort = cohorts.customer_cohort(shop.warehouse(spark))
    assert rows(cohort, "cohort_age_months", "cohort_customers", "retention_rate") == [
        (0, 2, 0.5),
        (1, 2, 0.5),
    ]


def test_customer_is_overdue_after_more_than_twice_median_interval(spark, shop):
    for order_day in (1, 1, 3, 8):
        shop.order(order_day).order(order_day - 1, customer="b")
    shop.order(15, customer="once")
    assert rows(cohorts.repeat_purchase_intervals(shop.warehouse(spark))) == [
        ("a", 3, 3.5, 5, 7, False),
        ("b", 3, 3.5, 5, 8, True),
    ]


def test_repeat_purchase_lowers_recency_quintile_of_other_customers(spark, shop):
    for customer in "abcde":
        shop.order(0, OrderLine(), customer=customer)
    migrations = segments.rfm_segment_migration(
        shop.order(40, OrderLine(), customer="e").warehouse(spark)
    )
    assert [(row[0].isoformat(), *row[1:]) for row in rows(migrations)] == [
        ("2025-10-01", "none", "at_risk", 2),
        ("2025-10-01", "none", "new_or_promising", 2),
        ("2025-10-01", "none", "standard", 1),
        ("2026-01-01", "at_risk", "at_risk", 1),
        ("2026-01-01", "at_risk", "champions", 1),
        ("2026-01-01", "new_or_promising", "new_or_promising", 1),
        ("2026-01-01", "new_or_promising", "standard", 1),
        ("2026-01-01", "standard", "at_risk", 1),
    ]


def test_segment_sales_are_grouped_by_promotion(spark, shop):
    shop.order(0, OrderLine()).order(
        1, OrderLine(quantity=3, returned=1), promotion="NO_PROMOTION"
    )
    shop.order(2, OrderLine(price=50), OrderLine(price=150), promotion="X").order(
        2, promotion="unused"
    )
    assert rows(segments.segment_promotion_margin(shop.warehouse(spark))) == [
        ("new_or_promising", "NO_PROMOTION", 1, 2, 600, 300, 0.25, 0.75),
        ("new_or_promising", "X", 1, 1, 200, 0, 0.0, 0.25),
    ]
