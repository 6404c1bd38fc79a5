"""Replenishment planning queries for the current policy and alternative scenarios."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.models.demand import score_lead_time_demand, train_lead_time_demand
from shelfspark.operators import backtest, replenishment, reports
from shelfspark.plans.publishing import publish_dashboard
from shelfspark.plans.releasing import publish_release
from shelfspark.queries.forecasting import EVALUATION_CTES
from shelfspark.queries.purchasing import SUPPLIER_ON_TIME_KPI_SQL
from shelfspark.queries.shared_sql import DEMAND_STATS_CTES, RELIABILITY_CTE
from shelfspark.sources.scratch import create_scratch_dir
from shelfspark.sources.warehouse import Warehouse

# Recommendations for every snapshot (`past_advice`) and each product's latest snapshot (`advice`).
# Requires DEMAND_STATS_CTES.
_RECOMMENDATION_CTES = """
past_advice AS (
    SELECT *, 1.645 * stddev_28d * sqrt(lead_time_days) AS buffer,
           ceil(buffer)::INT AS recommended_safety_stock_qty,
           ceil(mean_7d * lead_time_days + buffer)::INT AS recommended_reorder_point_qty,
           on_hand_qty::BIGINT + on_order_qty AS covered,
           greatest(recommended_reorder_point_qty - covered, 0)::INT AS recommended_reorder_qty,
           if(on_hand_qty = 0, 'stockout', if(recommended_reorder_qty > 0, 'reorder',
               if(on_hand_qty < buffer, 'watch', 'healthy'))) AS recommended_action
    FROM (
        SELECT *, least(snapshot_date, (SELECT last_day FROM span)) AS metric_date
        FROM fact_inventory_snapshot
    )
    JOIN outlook USING (product_id, metric_date)
    JOIN dim_supplier USING (supplier_id)
    JOIN (SELECT product_id, unit_cost_minor FROM dim_product) USING (product_id)
    WHERE days_before >= 7
),
advice AS (SELECT DISTINCT ON (product_id) * FROM past_advice ORDER BY snapshot_date DESC)"""


def replenishment_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's safety stock, reorder point, order quantity and action.

    Recommendations target a 95% service level.
    """
    return replenishment.replenishment_recommendation(Warehouse.open(spark, data_dir))


REPLENISHMENT_RECOMMENDATION_SQL = f"""
WITH {DEMAND_STATS_CTES}, {_RECOMMENDATION_CTES}
SELECT snapshot_date, product_id, product_name, category, supplier_id, supplier_name,
       lead_time_days, on_hand_qty, on_order_qty, metric_date AS policy_demand_date,
       mean_7d AS policy_demand_mean_7d, 7::BIGINT AS policy_history_days,
       stddev_28d AS demand_stddev_28d, DOUBLE '0.95' AS target_service_level,
       DOUBLE '1.645' AS service_level_z, recommended_safety_stock_qty,
       recommended_reorder_point_qty, covered::INT AS inventory_position_qty,
       recommended_reorder_qty, recommended_action
FROM advice
"""


def demand_asof_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest snapshot with the demand mean and stddev as of that date."""
    return replenishment.demand_asof_snapshot(Warehouse.open(spark, data_dir))


DEMAND_ASOF_SNAPSHOT_SQL = f"""
SELECT * EXCLUDE (target_service_level, service_level_z, recommended_safety_stock_qty,
                  recommended_reorder_point_qty, inventory_position_qty, recommended_reorder_qty,
                  recommended_action)
FROM ({REPLENISHMENT_RECOMMENDATION_SQL})
"""


def stock_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's safety stock and reorder point, along with their inputs."""
    decision_cols = (
        "inventory_position_qty",
        "recommended_reorder_qty",
        "recommended_action",
    )
    return replenishment_recommendation(spark, data_dir).drop(*decision_cols)


STOCK_POLICY_SQL = f"""
SELECT * EXCLUDE (inventory_position_qty, recommended_reorder_qty, recommended_action)
FROM ({REPLENISHMENT_RECOMMENDATION_SQL})
"""


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full reorder list for buyers, ranked by descending order quantity."""
    return reports.reorder_list(replenishment_recommendation(spark, data_dir))


REORDER_LIST_SQL = f"""
WITH {DEMAND_STATS_CTES}, {_RECOMMENDATION_CTES}
SELECT row_number() OVER (ORDER BY recommended_reorder_qty DESC, product_id) AS position,
       product_id, recommended_action, recommended_reorder_qty
FROM advice
"""


def action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by recommended action."""
    return reports.action_mix(replenishment_recommendation(spark, data_dir))


ACTION_MIX_SQL = f"""
WITH {DEMAND_STATS_CTES}, {_RECOMMENDATION_CTES}
SELECT row_number() OVER (ORDER BY products DESC, recommended_action) AS position, *
FROM (SELECT recommended_action, count(*) AS products FROM advice GROUP BY ALL)
"""


def replenishment_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most urgent products with forecast metrics as of their snapshot date."""
    warehouse = Warehouse.open(spark, data_dir)
    recommendations = replenishment.replenishment_recommendation(warehouse)
    return reports.replenishment_queue(warehouse, recommendations)


REPLENISHMENT_QUEUE_SQL = f"""
WITH {EVALUATION_CTES}, {_RECOMMENDATION_CTES}
SELECT row_number() OVER (
           ORDER BY list_position(['stockout', 'reorder', 'watch', 'healthy'], recommended_action),
                    recommended_reorder_qty DESC, product_name, advice.product_id
       ) AS position,
       advice.product_id, product_name, category, supplier_name, on_hand_qty, on_order_qty,
       mean_7d AS policy_demand_mean_7d, stddev_28d AS demand_stddev_28d,
       recommended_safety_stock_qty, recommended_reorder_point_qty, recommended_reorder_qty,
       recommended_action, evidence.* EXCLUDE (product_id, evidence_end)
FROM advice LEFT JOIN evidence ON evidence.product_id = advice.product_id AND days_after = 0
QUALIFY position <= 15
"""


def replenishment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products with a recommendation, urgent products and total units to order."""
    return reports.replenishment_kpis(replenishment_recommendation(spark, data_dir))


REPLENISHMENT_KPIS_SQL = f"""
WITH {DEMAND_STATS_CTES}, {_RECOMMENDATION_CTES}
SELECT count(*) AS products,
       count(*) FILTER (on_hand_qty = 0 OR recommended_reorder_qty > 0) AS urgent_products,
       ifnull(sum(recommended_reorder_qty), 0)::BIGINT AS recommended_units
FROM advice
"""


def evidence_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand history date range and the inventory and forecast evaluation cutoffs."""
    warehouse = Warehouse.open(spark, data_dir)
    return reports.evidence_cutoffs(
        warehouse, replenishment.demand_asof_snapshot(warehouse)
    )


EVIDENCE_CUTOFFS_SQL = f"""
WITH {DEMAND_STATS_CTES}, {_RECOMMENDATION_CTES}
SELECT min(metric_date) AS history_start, max(metric_date) AS history_end,
       (SELECT max(snapshot_date) FROM advice) AS inventory_cutoff,
       max(metric_date) FILTER (days_before >= 7) AS evaluation_cutoff
FROM demand
"""


def inventory_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard panels in one run and return the cutoff dates and KPIs."""
    return publish_dashboard(spark, data_dir, create_scratch_dir(spark))


INVENTORY_DASHBOARD_SQL = f"""
SELECT * FROM ({EVIDENCE_CUTOFFS_SQL})
POSITIONAL JOIN ({REPLENISHMENT_KPIS_SQL})
POSITIONAL JOIN ({SUPPLIER_ON_TIME_KPI_SQL})
"""


def evidence_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a draft and then a final release of the forecast report and dashboard.

    Return a listing of the final release's contents.
    """
    output_dir = create_scratch_dir(spark)
    publish_release(spark, data_dir, output_dir, "draft")
    return publish_release(spark, data_dir, output_dir, "final")


def replenishment_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the replenishment policy and return service, inventory and purchasing metrics."""
    return backtest.replenishment_policy_backtest(Warehouse.open(spark, data_dir))


REPLENISHMENT_POLICY_BACKTEST_SQL = f"""
WITH RECURSIVE {DEMAND_STATS_CTES},
morning AS MATERIALIZED (
    SELECT product_id, days_before AS today, lead_time_days, net_units,
           ceil(mean_7d * lead_time_days + 1.645 * stddev_28d * sqrt(lead_time_days))::BIGINT
               AS point
    FROM outlook JOIN dim_supplier USING (supplier_id) WHERE days_before >= 7
),
evening AS (
    SELECT product_id, today AS tomorrow, []::BIGINT[] AS bought, point AS opening,
           0::BIGINT AS wanted, 0::BIGINT AS ordered, point AS closing
    FROM morning WHERE today = 7
    UNION ALL
    SELECT morning.product_id, today + 1, [ordered] || bought[:lead_time_days - 1] AS recent,
           closing + ifnull(recent[lead_time_days], 0) AS shelf, net_units,
           greatest(point - closing - list_sum(recent), 0), greatest(shelf - net_units, 0)
    FROM evening JOIN morning ON morning.product_id = evening.product_id AND today = tomorrow
)
SELECT product_id, sum(wanted)::BIGINT AS demand_units,
       sum(greatest(wanted - opening, 0))::BIGINT AS lost_units,
       (demand_units - lost_units) / nullif(demand_units, 0) AS fill_rate,
       count(*) FILTER (wanted > opening) AS short_days,
       count(*) FILTER (ordered > 0) AS purchase_orders, sum(ordered)::BIGINT AS ordered_units,
       avg(closing) AS mean_on_hand_qty
FROM evening WHERE tomorrow > 7 GROUP BY product_id
"""


def replenishment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommendation for every historical snapshot with its stored thresholds."""
    return replenishment.replenishment_history(Warehouse.open(spark, data_dir))


REPLENISHMENT_HISTORY_SQL = f"""
WITH {DEMAND_STATS_CTES}, {_RECOMMENDATION_CTES}
SELECT snapshot_date, product_id, recommended_safety_stock_qty, recommended_reorder_point_qty,
       recommended_reorder_point_qty - reorder_point_qty AS reorder_point_drift_qty,
       recommended_reorder_qty, recommended_action
FROM past_advice
"""


def safety_stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each product's reorder point would have covered lead-time demand."""
    return replenishment.safety_stock_coverage(Warehouse.open(spark, data_dir))


# Each day's reorder point and the actual demand over the lead time starting that day.
# Requires DEMAND_STATS_CTES.
_COVERAGE_BACKTEST_CTE = """
trial AS (
    SELECT *, ceil(mean_7d * lead_time_days + 1.645 * stddev_28d * sqrt(lead_time_days))::BIGINT
               AS point,
           sum(net_units) OVER (
               PARTITION BY product_id ORDER BY metric_date
               ROWS BETWEEN CURRENT ROW AND lead_time_days - 1 FOLLOWING
           )::BIGINT AS needed
    FROM outlook JOIN dim_supplier USING (supplier_id)
)"""

SAFETY_STOCK_COVERAGE_SQL = f"""
WITH {DEMAND_STATS_CTES}, {_COVERAGE_BACKTEST_CTE}
SELECT product_id, lead_time_days, count(*) AS tested_days,
       count(*) FILTER (needed <= point) AS covered_days,
       covered_days / tested_days AS coverage_rate,
       sum(if(needed > point, needed - point, 0))::BIGINT AS shortfall_units
FROM trial WHERE days_before >= 7 AND days_after >= lead_time_days - 1
GROUP BY product_id, lead_time_days
"""


def service_level_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the required safety stock and purchasing cost at four target service levels."""
    return replenishment.service_level_scenarios(Warehouse.open(spark, data_dir))


SERVICE_LEVEL_SCENARIOS_SQL = f"""
WITH {DEMAND_STATS_CTES}, {_RECOMMENDATION_CTES},
scenario AS (
    SELECT *, z * stddev_28d * sqrt(lead_time_days) AS safety,
           greatest(ceil(mean_7d * lead_time_days + safety)::BIGINT - covered, 0) AS units
    FROM (
        SELECT *, unnest([90, 95, 98, 99]) AS service_level_pct,
               unnest([1.282, 1.645, 2.054, 2.326]) AS z
        FROM advice
    )
)
SELECT service_level_pct, category, sum(ceil(safety))::BIGINT AS safety_stock_units,
       sum(units)::BIGINT AS reorder_units, count(*) FILTER (units > 0) AS products_to_order,
       sum(units * unit_cost_minor)::BIGINT AS reorder_cost_minor
FROM scenario GROUP BY ALL
"""


def lead_time_variability_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute safety stock and reorder points from observed rather than contracted lead times."""
    return replenishment.lead_time_variability_policy(Warehouse.open(spark, data_dir))


LEAD_TIME_VARIABILITY_POLICY_SQL = f"""
WITH {DEMAND_STATS_CTES}, {_RECOMMENDATION_CTES},
observed AS (
    SELECT supplier_id, avg(received_date - ordered_date) AS mean_days,
           stddev_samp(received_date - ordered_date) AS stddev_days
    FROM fact_purchase_order GROUP BY ALL HAVING count(received_date) >= 2
)
SELECT product_id, a AS lead_mean_days, v AS lead_stddev_days,
       ceil(safety)::INT AS safety_stock_qty, ceil(mean_7d * a + safety)::INT AS reorder_point_qty,
       greatest(ceil(mean_7d * a + safety) - covered, 0)::INT AS reorder_qty
FROM (
    SELECT *, ifnull(mean_days, lead_time_days) AS a, ifnull(stddev_days, 0) AS v,
           1.645 * sqrt(a * stddev_28d * stddev_28d + mean_7d * mean_7d * v * v) AS safety
    FROM advice LEFT JOIN observed USING (supplier_id)
)
"""


def order_quantity_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's purchase plan at several order sizes, with its on-time rate."""
    return replenishment.order_quantity_scenarios(Warehouse.open(spark, data_dir))


ORDER_QUANTITY_SCENARIOS_SQL = f"""
WITH {DEMAND_STATS_CTES}, {_RECOMMENDATION_CTES}, {RELIABILITY_CTE},
scenario AS (
    SELECT *, recommended_reorder_qty + round(extra_cover_days * mean_7d)::BIGINT AS units
    FROM (SELECT *, unnest([0, 7, 14, 28]) AS extra_cover_days FROM advice)
    WHERE recommended_reorder_qty > 0
)
SELECT supplier_id, extra_cover_days, count(*) AS products,
       count(*) FILTER (on_hand_qty = 0) AS stockout_products, sum(units)::BIGINT AS order_units,
       sum(units * unit_cost_minor)::BIGINT AS order_cost_minor, on_time_delivery_rate
FROM scenario LEFT JOIN reliability USING (supplier_id)
GROUP BY ALL
"""


def expedite_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products projected to stock out within their lead time, given scheduled receipts."""
    return replenishment.expedite_list(Warehouse.open(spark, data_dir))


EXPEDITE_LIST_SQL = f"""
WITH {DEMAND_STATS_CTES}, {_RECOMMENDATION_CTES},
unreceived AS (
    SELECT product_id, greatest(expected_date, snapshot_date + 1) AS due, quantity,
           snapshot_date - expected_date AS days_overdue
    FROM advice JOIN fact_purchase_order USING (product_id)
    WHERE ordered_date <= snapshot_date AND ifnull(received_date, 'infinity') > snapshot_date
),
inbound AS (FROM unreceived WHERE days_overdue <= 14),
short AS (
    SELECT product_id, snapshot_date, on_hand_qty, snapshot_date + ahead AS stockout_date,
           min(due) FILTER (due > snapshot_date + ahead) AS next_receipt_date
    FROM (SELECT *, unnest(range(1, lead_time_days))::INT AS ahead FROM advice)
    LEFT JOIN inbound USING (product_id)
    GROUP BY product_id, snapshot_date, on_hand_qty, ahead, week_units
    HAVING 7 * (on_hand_qty + sum(if(due <= snapshot_date + ahead, quantity, 0)))
        < week_units * ahead
)
SELECT DISTINCT ON (product_id) *, (
    SELECT ifnull(sum(quantity), 0)::BIGINT FROM unreceived
    WHERE product_id = short.product_id AND days_overdue > 0
) AS overdue_units
FROM short ORDER BY stockout_date
"""


def lead_time_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model and formula reorder points, holding out the last lead time of history."""
    warehouse = Warehouse.open(spark, data_dir)
    calendar = warehouse.calendar
    max_lead_time_days = (
        warehouse.suppliers.agg(F.max("lead_time_days")).first()[0] or 0
    )
    model_dir = create_scratch_dir(spark)
    cutoff = calendar.last - timedelta(days=min(max_lead_time_days, calendar.days))
    train_lead_time_demand(warehouse, cutoff, model_dir)
    return score_lead_time_demand(warehouse, model_dir)


LEAD_TIME_DEMAND_MODEL_FACTS_SQL = f"""
WITH {DEMAND_STATS_CTES}, {_COVERAGE_BACKTEST_CTE}
SELECT product_id, needed AS actual_units, point AS policy_point_qty FROM trial
WHERE days_after + 1 = (SELECT max(lead_time_days) FROM dim_supplier) AND days_before >= 28
"""
