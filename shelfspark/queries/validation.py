"""Data quality checks for feeds, warehouse tables and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import audit, quality
from shelfspark.queries import (
    customers,
    forecasting,
    margins,
    planning,
    purchasing,
    stock,
)
from shelfspark.sources.feeds import read_feeds
from shelfspark.sources.schema import TABLES, Table
from shelfspark.sources.warehouse import Warehouse


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values in each required feed column."""
    return quality.check_not_null(read_feeds(spark, data_dir))


CHECK_NOT_NULL_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name,
           count(DISTINCT record_id) AS records,
           count(DISTINCT record_id) FILTER ({column} IS NULL) AS violations
    FROM {table.feed_name}
    """ for table in TABLES for column in table.required)


def check_row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed records that violate each of the 15 range and cross-column checks."""
    tables_with_checks = [table for table in TABLES if table.checks]
    return quality.check_row_rules(read_feeds(spark, data_dir, tables_with_checks))


CHECK_ROW_RULES_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name,
           count(DISTINCT record_id) AS violations
    FROM {table.feed_name} WHERE NOT ({check})
    """ for table in TABLES for column, check in table.checks.items())


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would be duplicated by appending the raw feeds."""
    return quality.check_primary_keys(
        Warehouse.open(spark, data_dir), read_feeds(spark, data_dir)
    )


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, {table.key[0]}::TEXT AS key_value,
           {(*table.key, "''")[1]}::TEXT AS key_detail, count(record_id) AS feed_records,
           bool_or(record_id IS NULL) AS in_warehouse, count(*) - 1 AS violations
    FROM (FROM {table.name} UNION BY NAME FROM {table.feed_name})
    WHERE key_value IS NOT NULL AND key_detail IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
    """ for table in TABLES)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed records whose parent key is in neither the warehouse nor the feeds."""
    return quality.check_foreign_keys(
        Warehouse.open(spark, data_dir), read_feeds(spark, data_dir)
    )


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{parent.name}' AS parent_table,
           count(DISTINCT record_id) AS checked,
           count(DISTINCT record_id) FILTER (found IS NOT TRUE) AS violations,
           count(DISTINCT {column}) FILTER (found IS NOT TRUE) AS missing_keys
    FROM (
        SELECT *, {column} IN (
            SELECT {column} FROM {parent.name} UNION SELECT {column} FROM {parent.feed_name}
        ) AS found
        FROM {table.feed_name} WHERE {column} IS NOT NULL
    )
    """ for table in TABLES for column, parent in table.foreign_keys.items())


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each of the 58 constraints on the six warehouse tables."""
    return quality.constraint_violations(Warehouse.open(spark, data_dir))


def _violation_conditions(table: Table) -> dict[str, str]:
    """Map each of a table's constraints to a SQL predicate that is true once per violation."""
    key_columns = ", ".join(table.key)
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in table.key)
    orphan_conditions = {
        f"foreign_key:{column}": f"""{column} IS NOT NULL
            AND ({column} IN (SELECT {column} FROM {parent.name})) IS NOT TRUE"""
        for column, parent in table.foreign_keys.items()
    }
    return {
        **{f"not_null:{column}": f"{column} IS NULL" for column in table.required},
        **{
            f"check:{column}": f"NOT ({check})"
            for column, check in table.checks.items()
        },
        "primary_key": f"{key_not_null} AND row_number() OVER (PARTITION BY {key_columns}) > 1",
        **orphan_conditions,
    }


CHECK_WAREHOUSE_CONSTRAINTS_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{rule}' AS rule, count(*) FILTER (offends) AS violations
    FROM (SELECT {condition} AS offends FROM {table.name})
    """ for table in TABLES for rule, condition in _violation_conditions(table).items())


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the nine marts with the fact tables and check their invariants."""
    return audit.mart_reconciliation(Warehouse.open(spark, data_dir))


MARTS = f"""
mart_product_daily AS ({margins.PRODUCT_DAILY_SQL}),
mart_promotion_margin AS ({margins.PROMOTION_MARGIN_SQL}),
mart_supplier_reliability AS ({purchasing.SUPPLIER_RELIABILITY_SQL}),
mart_customer_rfm AS ({customers.CUSTOMER_RFM_SQL}),
mart_customer_cohort AS ({customers.CUSTOMER_COHORT_SQL}),
mart_inventory_action AS ({stock.INVENTORY_ACTION_SQL}),
mart_demand_daily AS ({forecasting.DEMAND_DAILY_SQL}),
mart_forecast_evaluation AS ({forecasting.FORECAST_EVALUATION_SQL}),
mart_replenishment_recommendation AS ({planning.REPLENISHMENT_RECOMMENDATION_SQL})"""

# Each rule maps to a query fragment that returns one boolean per checked row.
_ERROR_RULES = {
    "margin_identity": "gross_margin_minor + cogs_minor = net_sales_minor FROM mart_product_daily",
    "promotion_total": """sum(net_sales_minor) IS NOT DISTINCT FROM
        (SELECT sum(unit_price_minor * (quantity - returned_qty)) FROM fact_order_line)
        FROM mart_promotion_margin""",
    "return_rate": "unit_return_rate BETWEEN 0 AND 1 FROM mart_promotion_margin",
    "on_time_rate": "on_time_delivery_rate BETWEEN 0 AND 1 FROM mart_supplier_reliability",
    "retention_rate": "retention_rate BETWEEN 0 AND 1 FROM mart_customer_cohort",
    "rfm_range": """recency_days >= 0
        AND list_has_all(range(1, 6), [recency_score, frequency_score, monetary_score])
        FROM mart_customer_rfm""",
    "reorder_gap": "reorder_gap_qty >= 0 FROM mart_inventory_action",
    "forecast_error": "absolute_forecast_error >= 0 FROM mart_demand_daily",
    "category_pooling": """(evaluated_sku_days, actual_units) = (
            SELECT (sum(evaluated_sku_days), sum(actual_units)) FROM mart_forecast_evaluation
            WHERE product_id IS NOT NULL AND category = pool.category AND baseline = pool.baseline
        ) FROM mart_forecast_evaluation AS pool WHERE product_id IS NULL""",
    "policy_cutoff": "policy_demand_date <= snapshot_date FROM mart_replenishment_recommendation",
}
_WARNING_RULES = {
    "margin_sign": "gross_margin_rate >= 0 FROM mart_product_daily",
    "customer_coverage": """customer_id IN (SELECT customer_id FROM mart_customer_rfm)
        FROM fact_order GROUP BY customer_id""",
    "cohort_complete": "retention_rate = 1 FROM mart_customer_cohort WHERE cohort_age_months = 0",
    "product_coverage": """product_id IN (SELECT product_id FROM mart_replenishment_recommendation)
        FROM dim_product""",
}

MART_RECONCILIATION_SQL = f"WITH {MARTS}" + " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, '{severity}' AS severity, count(*) AS checked,
           count(*) FILTER (NOT holds) AS violations
    FROM (SELECT {rule_sql}) AS examined (holds)
    """
    for severity, rules in {"error": _ERROR_RULES, "warning": _WARNING_RULES}.items()
    for rule, rule_sql in rules.items()
)
