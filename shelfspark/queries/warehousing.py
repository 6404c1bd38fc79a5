"""Warehouse builds, feed loads and ad hoc SQL queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import quality
from shelfspark.operators.marts import RELATIONS, run_sql
from shelfspark.operators.sales import recent_sales
from shelfspark.plans import (
    appending,
    building,
    loading,
    monitoring,
    nightly,
    refreshing,
)
from shelfspark.queries.planning import REPLENISHMENT_RECOMMENDATION_SQL
from shelfspark.queries.shared_sql import (
    ORDER_BY_LATEST,
    FEED_RECORD_CTES,
    SALES_CTE,
    LATEST_STOCK_CTE,
)
from shelfspark.queries.validation import MARTS
from shelfspark.sources.schema import (
    LINES,
    PURCHASE_ORDERS,
    TABLES,
    Table,
    with_ancestors,
)
from shelfspark.sources.scratch import create_scratch_dir
from shelfspark.sources.store import Store
from shelfspark.sources.warehouse import Warehouse

_RECORD_CTE_BY_TABLE = {
    "dim_supplier": "supplier_record",
    "dim_product": "product_record",
    "fact_order": "order_record",
    "fact_order_line": "line_record",
    "fact_inventory_snapshot": "snapshot_record",
    "fact_purchase_order": "purchase_record",
}

# One CTE per table, with its loadable feed records upserted.
_MERGED_CTES = f"{FEED_RECORD_CTES}," + ",".join(f"""
    merged_{table.name} AS (
        SELECT DISTINCT ON ({", ".join(table.key)}) {", ".join(table.columns)}, record_id
        FROM (FROM {table.name} UNION ALL BY NAME FROM {_RECORD_CTE_BY_TABLE[table.name]} WHERE loadable)
        {ORDER_BY_LATEST}
    )""" for table in TABLES)

# Shadows each source table with its merged version. Requires _MERGED_CTES in an enclosing query.
_POST_MERGE_CTES = ",".join(
    f"{table.name} AS (FROM merged_{table.name})" for table in TABLES
)

# Spark SQL, with the parameters :excluded_action and :days.
RECENT_SALES_BY_STOCK_ACTION = """
SELECT stock.product_id, stock.inventory_action,
       coalesce(sum(recent.net_units), 0) AS net_units,
       coalesce(sum(recent.net_sales_minor), 0) AS net_sales_minor,
       count(recent.metric_date) AS selling_days
FROM mart_inventory_action AS stock
LEFT JOIN (
    SELECT * FROM mart_product_daily
    WHERE metric_date > (SELECT date_sub(max(order_date), :days) FROM fact_order)
) AS recent ON recent.product_id = stock.product_id
WHERE stock.inventory_action != :excluded_action
GROUP BY stock.product_id, stock.inventory_action
"""


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six tables with their fixed schemas and profile every column."""
    return quality.column_profile(Warehouse.open(spark, data_dir))


WAREHOUSE_LOAD_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
           count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS null_count,
           min({column})::TEXT AS min_value, max({column})::TEXT AS max_value
    FROM {table.name}
    """ for table in TABLES for column, data_type in table.types.items())


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and persist the six tables, define the nine marts, and return their row counts."""
    building.build_warehouse(spark, data_dir, create_scratch_dir(spark))
    return building.relation_sizes(spark)


WAREHOUSE_BUILD_SQL = f"WITH {MARTS}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS relation_name, if('{name}' ^@ 'mart', 'mart', 'table') AS kind,
           count(*) AS row_count
    FROM {name}
    """ for name in RELATIONS)


def warehouse_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly partitions, overwrite each fact's latest one, and return partition counts."""
    source = Warehouse.open(spark, data_dir)
    warehouse_dir = _create_warehouse_copy(spark, data_dir, TABLES)
    building.replace_months(
        source, warehouse_dir, building.latest_months(spark, warehouse_dir)
    )
    return building.month_sizes(spark, warehouse_dir)


WAREHOUSE_PERSIST_SQL = f"""
WITH {SALES_CTE},
filed (table_name, filed_on, product_id) AS (
    SELECT 'dim_supplier', NULL::DATE, NULL::TEXT FROM dim_supplier
    UNION ALL SELECT 'dim_product', NULL, product_id FROM dim_product
    UNION ALL SELECT 'fact_order', order_date, NULL FROM fact_order
    UNION ALL SELECT 'fact_order_line', order_date, product_id FROM sale
    UNION ALL SELECT 'fact_inventory_snapshot', snapshot_date, product_id
        FROM fact_inventory_snapshot
    UNION ALL SELECT 'fact_purchase_order', ordered_date, product_id FROM fact_purchase_order
)
SELECT table_name, ifnull(strftime(filed_on, '%Y-%m'), 'all') AS stored_month,
       count(*) AS row_count, nullif(count(DISTINCT product_id), 0) AS products
FROM filed GROUP BY ALL
"""


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the last four weeks of sales in SQL for products that need an inventory action."""
    parameters = {"excluded_action": "healthy", "days": 28}
    warehouse = recent_sales(Warehouse.open(spark, data_dir), parameters["days"])
    return run_sql(warehouse, RECENT_SALES_BY_STOCK_ACTION, parameters)


WAREHOUSE_SQL_SQL = f"""
WITH {SALES_CTE}, {LATEST_STOCK_CTE}
SELECT product_id, inventory_action, ifnull(sum(kept), 0)::BIGINT AS net_units,
       ifnull(sum(revenue), 0)::BIGINT AS net_sales_minor,
       count(DISTINCT order_date) AS selling_days
FROM stock
LEFT JOIN (FROM sale WHERE order_date + 28 > (SELECT max(order_date) FROM fact_order))
    USING (product_id)
WHERE inventory_action != 'healthy' GROUP BY ALL
"""


def validated_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed batches to a warehouse copy, accepting or rejecting each batch atomically."""
    return appending.append_batches(
        spark, data_dir, _create_warehouse_copy(spark, data_dir, TABLES)
    )


VALIDATED_APPEND_SQL = """
WITH {records}, assessed AS ({assessments})
SELECT batch_id, count(*) AS records, count(*) FILTER (NOT good) AS bad_records,
       bool_and(good) AS accepted
FROM assessed GROUP BY ALL
""".format(
    records=FEED_RECORD_CTES,
    assessments=" UNION ALL ".join(
        f"""
        SELECT batch_id, valid
            AND record_id = min(record_id) OVER (PARTITION BY {", ".join(table.key)})
            AND NOT EXISTS (
                FROM {table.name} WHERE {" AND ".join(f"{c} = sent.{c}" for c in table.key)}
            )
        """
        + "".join(f"""
            AND (EXISTS (FROM {parent.name} WHERE {column} = sent.{column}) OR EXISTS (
                FROM {parent.feed_name} WHERE {column} = sent.{column} AND batch_id = sent.batch_id
            ))
            """ for column, parent in table.foreign_keys.items())
        + f"AS good FROM {_RECORD_CTE_BY_TABLE[table.name]} AS sent"
        for table in TABLES
    ),
)


def feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six feeds into a warehouse copy and return each record's load outcome."""
    return loading.load_feeds(
        spark, data_dir, _create_warehouse_copy(spark, data_dir, TABLES)
    )


FEED_LOAD_SQL = f"WITH {_MERGED_CTES}" + " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, record_id,
           CASE WHEN missing THEN 'missing_value'
                WHEN NOT valid THEN 'failed_check'
                WHEN NOT loadable THEN 'orphan'
                WHEN NOT EXISTS (FROM merged_{table.name} WHERE record_id = sent.record_id)
                    THEN 'superseded'
                WHEN held.{table.key[0]} IS NULL THEN 'inserted'
                WHEN {" OR ".join(f"sent.{c} IS DISTINCT FROM held.{c}" for c in table.attributes)}
                    THEN 'updated'
                ELSE 'unchanged'
           END AS outcome
    FROM {_RECORD_CTE_BY_TABLE[table.name]} AS sent
    LEFT JOIN {table.name} AS held USING ({", ".join(table.key)})
    """ for table in TABLES)


def quarantine_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of quarantined feed records by table and rejection reason."""
    return monitoring.report_quarantine(
        spark, data_dir, data_dir, create_scratch_dir(spark)
    )


def _missing_parents_sql(table: Table) -> str:
    """Build a SQL expression that lists a record's unresolved foreign keys."""
    missing_key_exprs = (
        f"if({column} IN (FROM known_{column.removesuffix('_id')}), NULL, '{column} ' || {column})"
        for column in table.foreign_keys
    )
    return f"[{', '.join(missing_key_exprs)}]::VARCHAR[]"


_VALIDATED_RECORDS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, recorded_at, {_missing_parents_sql(table)} AS lacking,
           CASE WHEN missing THEN 'missing_value'
                WHEN NOT valid THEN 'failed_check'
                WHEN NOT loadable THEN 'orphan'
           END AS reason,
           EXISTS (
               FROM {_RECORD_CTE_BY_TABLE[table.name]}
               WHERE loadable AND {" AND ".join(f"{c} = sent.{c}" for c in table.key)}
                   AND (recorded_at, record_id) > (sent.recorded_at, sent.record_id)
           ) AS replaced
    FROM {_RECORD_CTE_BY_TABLE[table.name]} AS sent
    """ for table in TABLES)

QUARANTINE_AGING_SQL = f"""
WITH {FEED_RECORD_CTES},
waiting AS (
    SELECT *, max(recorded_at::DATE) OVER () - recorded_at::DATE AS waited_days FROM ({_VALIDATED_RECORDS})
)
SELECT table_name, reason, waited_days, count(*) AS records, min(recorded_at) AS oldest_recorded_at,
       count(*) FILTER (replaced) AS replaced_records,
       if(reason = 'orphan', list_unique(flatten(list(lacking))), 0)::BIGINT AS missing_parents
FROM waiting WHERE reason IS NOT NULL GROUP BY table_name, reason, waited_days
"""


def order_line_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new lines, corrections and returns into a warehouse copy and return the full table."""
    warehouse_dir = _create_warehouse_copy(spark, data_dir, [LINES])
    loading.load_feeds(spark, data_dir, warehouse_dir, [LINES])
    lines_df = Store(spark, warehouse_dir).read(LINES.name)
    return lines_df.selectExpr(*LINES.columns, "record_id AS source_record_id")


ORDER_LINE_UPSERT_SQL = f"""
WITH {_MERGED_CTES} SELECT * RENAME (record_id AS source_record_id) FROM merged_fact_order_line
"""


def purchase_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert purchase orders into a warehouse copy, preserving each original expected date."""
    warehouse_dir = _create_warehouse_copy(spark, data_dir, [PURCHASE_ORDERS])
    return loading.load_purchase_orders(spark, data_dir, warehouse_dir)


PURCHASE_ORDER_UPSERT_SQL = f"""
WITH {_MERGED_CTES},
promised AS (
    SELECT purchase_order_id, list(expected_date {ORDER_BY_LATEST}) AS dates
    FROM (FROM fact_purchase_order UNION ALL BY NAME FROM purchase_record WHERE loadable)
    GROUP BY ALL
)
SELECT * EXCLUDE (record_id, dates), dates[-1] AS first_expected_date,
       len([n FOR n IN range(1, len(dates)) IF dates[n] != dates[n + 1]]) AS reschedules
FROM merged_fact_purchase_order JOIN promised USING (purchase_order_id)
"""


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the SCD Type 2 history of product attributes."""
    return loading.write_product_history(
        spark, data_dir, data_dir, create_scratch_dir(spark)
    )


PRODUCT_VERSION_HISTORY_SQL = f"""
WITH {FEED_RECORD_CTES},
opening AS (
    SELECT *, (product_name, category, supplier_id, unit_cost_minor, list_price_minor) AS state
    FROM (
        FROM dim_product UNION ALL BY NAME
        (SELECT DISTINCT ON (product_id, recorded_at) * FROM product_record
         WHERE valid {ORDER_BY_LATEST})
    )
    QUALIFY state IS DISTINCT FROM lead(state) OVER (PARTITION BY product_id {ORDER_BY_LATEST})
)
SELECT product_id, row_number() OVER in_turn::INT AS version_no, product_name, category,
       supplier_id, unit_cost_minor, list_price_minor, recorded_at AS valid_from,
       lead(recorded_at) OVER in_turn AS valid_to, valid_to IS NULL AS is_current
FROM opening WINDOW in_turn AS (PARTITION BY product_id ORDER BY recorded_at NULLS FIRST)
"""


def product_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily product mart, load the feeds, refresh the mart and return changed rows."""
    warehouse_dir = _create_warehouse_copy(spark, data_dir, [LINES])
    refreshing.refresh_product_daily(spark, warehouse_dir)
    loading.load_feeds(spark, data_dir, warehouse_dir, [LINES])
    return refreshing.refresh_product_daily(spark, warehouse_dir)


_PRODUCT_DAILY_TOTALS = f"""{SALES_CTE}
SELECT order_date AS metric_date, product_id,
       [sum(kept), sum(revenue), sum(margin), count(DISTINCT order_id)]::BIGINT[] AS totals
FROM sale GROUP BY ALL"""

PRODUCT_DAILY_REFRESH_SQL = f"""
WITH {_MERGED_CTES}
SELECT metric_date, product_id,
       if(old.totals IS NULL, 'added', if(new.totals IS NULL, 'removed', 'restated'))
           AS change_kind,
       ifnull(new.totals[1], 0) AS net_units, ifnull(new.totals[2], 0) AS net_sales_minor,
       ifnull(new.totals[3], 0) AS gross_margin_minor, ifnull(new.totals[4], 0) AS orders,
       net_sales_minor - ifnull(old.totals[2], 0) AS net_sales_change_minor
FROM (WITH {_PRODUCT_DAILY_TOTALS}) AS old
FULL JOIN (WITH {_POST_MERGE_CTES}, {_PRODUCT_DAILY_TOTALS}) AS new USING (metric_date, product_id)
WHERE old.totals IS DISTINCT FROM new.totals
"""


def nightly_replenishment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on a warehouse copy and compare previous and new recommendations."""
    warehouse_dir = _create_warehouse_copy(spark, data_dir, nightly.POLICY_TABLES)
    return nightly.refresh_replenishment(
        spark, data_dir, warehouse_dir, create_scratch_dir(spark)
    )


NIGHTLY_REPLENISHMENT_REFRESH_SQL = f"""
WITH {_MERGED_CTES}
SELECT product_id, old.recommended_action AS previous_action,
       old.recommended_reorder_qty AS previous_reorder_qty, new.snapshot_date,
       new.policy_demand_date, new.recommended_safety_stock_qty, new.recommended_reorder_point_qty,
       new.recommended_reorder_qty, new.recommended_action
FROM ({REPLENISHMENT_RECOMMENDATION_SQL}) AS old
FULL JOIN (WITH {_POST_MERGE_CTES} FROM ({REPLENISHMENT_RECOMMENDATION_SQL})) AS new USING (product_id)
"""


def _create_warehouse_copy(
    spark: SparkSession, data_dir: str, tables: Iterable[Table]
) -> str:
    warehouse_dir = create_scratch_dir(spark)
    building.copy_warehouse(
        Warehouse.open(spark, data_dir), warehouse_dir, with_ancestors(*tables)
    )
    return warehouse_dir
