"""Tests that each constraint and audit rule detects its violation, using synthetic invalid data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfspark import MARTS, Warehouse, register_views, run_sql
from shelfspark.operators import quality
from shelfspark.operators.audit import mart_reconciliation
from shelfspark.sources.schema import (
    LINES,
    ORDERS,
    PRODUCTS,
    PURCHASE_ORDERS,
    SNAPSHOTS,
    SUPPLIERS,
    TABLES,
)
from tests.shop import OrderLine, day, rows


def test_each_constraint_reports_exactly_one_violation(spark, shop):
    shop.order(0, OrderLine()).count(0, 1).purchase(0, 1, None)
    for table in TABLES:
        shop.add(table, *shop.tables[table][0]).add(table, *[None] * len(table.columns))
    shop.add(SUPPLIERS, "t", "Supplier", 0)
    shop.add(PRODUCTS, "q", "Product", "c", "S", 0, 0)
    shop.add(LINES, "o0 ", 0, "P", 0, 1, 0, 0)
    shop.add(SNAPSHOTS, day(0), "", -1, -1, -1, -1)
    shop.add(PURCHASE_ORDERS, "b9", "S", "P", day(1), day(0), day(0), 0)
    result = rows(quality.constraint_violations(shop.warehouse(spark)))
    assert [violations for _, _, violations in result] == [1] * 58


def test_row_rule_with_null_operand_fails_only_if_it_evaluates_to_false(spark, shop):
    shop.send(LINES, "o", 1, "p", None, 5, 1, 1).send(
        LINES, "o", 2, "p", None, -1, 1, 1
    )
    shop.records[LINES] *= 2
    failed_rules = quality.check_row_rules(shop.feeds(spark)).filter("violations > 0")
    assert rows(failed_rules) == [("fact_order_line", "returned_qty", 1)]


def test_nulls_are_counted_once_per_record_and_column(spark, shop):
    shop.send(ORDERS, None, None, "", None).send(ORDERS, "o", None, " ", None)
    shop.records[ORDERS] *= 2
    result = quality.check_not_null(shop.feeds(spark))
    assert result.count() == 31
    assert rows(
        result.filter("records > 0"), "column_name", "records", "violations"
    ) == [
        ("customer_id", 2, 0),
        ("order_date", 2, 2),
        ("order_id", 2, 1),
    ]


def test_primary_key_check_flags_warehouse_and_feed_conflicts_but_not_redeliveries(
    spark, shop
):
    shop.order(0, OrderLine()).send(LINES, "o0", 1, *OrderLine()).send(
        LINES, "O0", 1, *OrderLine()
    )
    for product in ("p", "p", "p", None, None):
        shop.send(SNAPSHOTS, day(0), product, 1, 1, 1, 1)
    shop.records[LINES] *= 2
    assert rows(
        quality.check_primary_keys(shop.warehouse(spark), shop.feeds(spark))
    ) == [
        ("fact_inventory_snapshot", "2025-12-01", "p", 3, False, 2),
        ("fact_order_line", "o0", "1", 1, True, 1),
    ]


def test_foreign_key_check_accepts_parent_in_warehouse_or_feed_even_if_invalid(
    spark, shop
):
    shop.order(0).send(ORDERS, "sent", None, None, None)
    for order_id in ("o0", "sent", "o0 ", "o0 ", "gone", None):
        shop.send(LINES, order_id, 1, *OrderLine())
    shop.records[LINES] *= 2
    result = quality.check_foreign_keys(shop.warehouse(spark), shop.feeds(spark))
    assert result.count() == 6
    assert rows(result.filter("checked > 0")) == [
        ("fact_order_line", "order_id", "fact_order", 5, 3, 2),
        ("fact_order_line", "product_id", "dim_product", 6, 0, 0),
    ]


def test_reconciliation_detects_violations_in_supplied_marts(spark, shop):
    shop.demand([2] * 8).count(7, 1).purchase(0, 1, 1)
    warehouse = shop.warehouse(spark)
    invalid_exprs = {
        "mart_product_daily": {"cogs_minor": "1", "gross_margin_rate": "-1"},
        "mart_promotion_margin": {"net_sales_minor": "1", "unit_return_rate": "2"},
        "mart_supplier_reliability": {"on_time_delivery_rate": "-1"},
        "mart_customer_rfm": {
            "monetary_score": "6",
            "customer_id": "upper(customer_id)",
        },
        "mart_customer_cohort": {"retention_rate": "2"},
        "mart_inventory_action": {"reorder_gap_qty": "-1"},
        "mart_demand_daily": {"absolute_forecast_error": "-1"},
        "mart_forecast_evaluation": {"actual_units": "length(evaluation_grain)"},
        "mart_replenishment_recommendation": {
            "snapshot_date": "snapshot_date - 1",
            "product_id": "upper(product_id)",
        },
    }
    invalid_marts = {
        name: MARTS[name](warehouse).withColumns(
            {c: F.expr(expr) for c, expr in column_exprs.items()}
        )
        for name, column_exprs in invalid_exprs.items()
    }
    audit = rows(mart_reconciliation(warehouse, invalid_marts), "checked", "violations")
    assert len(audit) == 14 and all(
        0 < checked == violations for checked, violations in audit
    )


def test_dataframes_are_bound_by_name_and_cast_to_schema(spark):
    input_df = spark.sql(
        "SELECT 5L lead_time_days, 0 extra, 'n' supplier_name, 's' supplier_id"
    )
    warehouse = Warehouse.of(spark, dim_supplier=input_df)
    assert dict(warehouse.suppliers.dtypes) == SUPPLIERS.types
    assert rows(warehouse.suppliers) == [("s", "n", 5)]
    assert warehouse.orders.columns == ORDERS.columns and warehouse.orders.isEmpty()
    with pytest.raises(ValueError, match="suppliers"):
        Warehouse.of(spark, suppliers=input_df)


def test_sql_parameters_are_bound_as_literals(spark, shop):
    # Synthetic SQL injection string that would bypass the filter if interpolated into the query.
    injection = "x' OR '1' = '1"
    warehouse = (
        shop.product("q", name=injection)
        .order(0, OrderLine("p"), OrderLine("q"))
        .warehouse(spark)
    )
    named_sql = "SELECT product_id FROM MART_PRODUCT_DAILY WHERE product_name = :name"
    assert rows(run_sql(warehouse, named_sql, {"name": injection})) == [("q",)]
    positional_sql = "SELECT count(*) AS orders FROM fact_order WHERE order_date = ?"
    assert rows(run_sql(warehouse, positional_sql, [day(0)])) == [(1,)]


def test_sql_resolves_dynamic_table_identifiers_against_given_warehouse(spark, shop):
    session = spark.newSession()
    small_warehouse = shop.order(0, OrderLine()).warehouse(session)
    large_warehouse = (
        shop.order(1, OrderLine()).order(2, OrderLine()).warehouse(session)
    )
    register_views(small_warehouse, ["fact_order"])
    count_sql = "SELECT count(*) FROM IDENTIFIER(:table)"
    assert run_sql(large_warehouse, count_sql, {"table": "fact_order"}).first()[0] == 3
    assert (
        run_sql(
            large_warehouse, "SELECT count(*) FROM IDENTIFIER('fact_' || 'order')"
        ).first()[0]
        == 3
    )
    assert session.table("fact_order").count() == 1
    assert not session.catalog.tableExists("fact_order_line")
