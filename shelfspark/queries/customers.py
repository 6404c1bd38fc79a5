"""Customer analytics queries: RFM segmentation, cohorts, purchase behaviour and lifetime value."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfspark.models import customers, lifetime, next_purchase, risk
from shelfspark.operators import cohorts, segments, sketches
from shelfspark.plans.publishing import publish_buyer_sketches
from shelfspark.queries.shared_sql import SALES_CTE
from shelfspark.sources.scratch import materialize, create_scratch_dir
from shelfspark.sources.warehouse import Warehouse

# RFM metrics, scores and segments as of each quarter end; `rfm` keeps only the latest quarter.
_RFM_CTES = f"""{SALES_CTE},
quarters AS (
    SELECT quarter_start,
           (SELECT max(order_date) FROM fact_order
            WHERE order_date < quarter_start + INTERVAL 3 MONTH) AS today
    FROM (
        SELECT unnest(generate_series(
            date_trunc('quarter', min(order_date)), max(order_date), INTERVAL 3 MONTH
        ))::DATE AS quarter_start
        FROM fact_order
    )
),
valued AS (
    SELECT quarter_start, customer_id, max(order_date) AS last_order_date,
           count(DISTINCT order_id) AS orders, sum(kept)::BIGINT AS net_units,
           sum(revenue)::BIGINT AS net_sales_minor, sum(margin)::BIGINT AS gross_margin_minor,
           min(today - order_date) AS recency_days
    FROM quarters JOIN sale ON order_date <= today GROUP BY ALL
),
quarterly_rfm AS (
    SELECT * EXCLUDE (r, f, m), r AS recency_score, f AS frequency_score, m AS monetary_score,
           CASE WHEN least(r, f, m) >= 4 THEN 'champions' WHEN r <= 2 AND f >= 3 THEN 'at_risk'
                WHEN f >= 4 THEN 'loyal' WHEN m >= 4 THEN 'big_spenders'
                WHEN r >= 4 AND f <= 2 THEN 'new_or_promising' ELSE 'standard'
           END AS customer_segment
    FROM (
        SELECT *, 6 - ntile(5) OVER (peers ORDER BY recency_days, customer_id) AS r,
               ntile(5) OVER (peers ORDER BY orders, customer_id) AS f,
               ntile(5) OVER (peers ORDER BY net_sales_minor, customer_id) AS m
        FROM valued WINDOW peers AS (PARTITION BY quarter_start)
    )
),
rfm AS (
    SELECT * EXCLUDE (quarter_start) FROM quarterly_rfm
    WHERE quarter_start = (SELECT max(quarter_start) FROM quarters)
)"""

_COHORT_CTES = f"""{SALES_CTE},
member AS (
    SELECT DISTINCT ON (customer_id)
           customer_id, date_trunc('month', order_date)::DATE AS cohort_month
    FROM fact_order ORDER BY order_date
),
cohort AS (SELECT cohort_month, count(*) AS cohort_customers FROM member GROUP BY ALL)"""

_ACTIVITY_AGGREGATES = """count(DISTINCT order_id) AS orders,
    sum(revenue)::BIGINT AS net_sales_minor, sum(margin)::BIGINT AS gross_margin_minor"""


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last order date, order count, units, sales, margin and recency."""
    return segments.customer_value(Warehouse.open(spark, data_dir))


CUSTOMER_VALUE_SQL = f"""
WITH {_RFM_CTES}
SELECT * EXCLUDE (recency_score, frequency_score, monetary_score, customer_segment) FROM rfm
"""


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) quintile scores."""
    return segments.rfm_scores(Warehouse.open(spark, data_dir))


RFM_SCORES_SQL = f"WITH {_RFM_CTES} SELECT * EXCLUDE (customer_segment) FROM rfm"


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's value metrics, RFM scores and segment."""
    return segments.customer_rfm(Warehouse.open(spark, data_dir))


CUSTOMER_RFM_SQL = f"WITH {_RFM_CTES} SELECT * FROM rfm"


def segment_promotion_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, margin and returns by customer segment and promotion code."""
    return segments.segment_promotion_margin(Warehouse.open(spark, data_dir))


SEGMENT_PROMOTION_MARGIN_SQL = f"""
WITH {_RFM_CTES}
SELECT customer_segment, promotion_code, count(DISTINCT customer_id) AS customers, {_ACTIVITY_AGGREGATES},
       sum(returned_qty) / sum(quantity) AS unit_return_rate,
       sum(revenue) / nullif(sum(sum(revenue)) OVER (PARTITION BY customer_segment), 0)
           AS segment_sales_share
FROM sale JOIN rfm USING (customer_id)
GROUP BY customer_segment, promotion_code
"""


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarter-over-quarter customer transitions between RFM segments."""
    return segments.rfm_segment_migration(Warehouse.open(spark, data_dir))


RFM_SEGMENT_MIGRATION_SQL = f"""
WITH {_RFM_CTES}
SELECT later.quarter_start, ifnull(earlier.customer_segment, 'none') AS from_segment,
       later.customer_segment AS to_segment, count(*) AS customers
FROM quarterly_rfm AS later LEFT JOIN quarterly_rfm AS earlier
    ON earlier.customer_id = later.customer_id
    AND earlier.quarter_start + INTERVAL 3 MONTH = later.quarter_start
GROUP BY ALL
"""


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers acquired in each month."""
    return cohorts.cohort_sizes(Warehouse.open(spark, data_dir))


COHORT_SIZES_SQL = f"WITH {_COHORT_CTES} SELECT * FROM cohort"


def customer_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cohort and monthly orders, sales and margin."""
    return cohorts.customer_monthly_activity(Warehouse.open(spark, data_dir))


CUSTOMER_MONTHLY_ACTIVITY_SQL = f"""
WITH {_COHORT_CTES}
SELECT customer_id, cohort_month, order_month AS activity_month, {_ACTIVITY_AGGREGATES}
FROM sale JOIN member USING (customer_id) GROUP BY ALL
"""


def customer_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention, orders, sales and margin by monthly cohort and cohort age."""
    return cohorts.customer_cohort(Warehouse.open(spark, data_dir))


CUSTOMER_COHORT_SQL = f"""
WITH {_COHORT_CTES}
SELECT cohort_month, order_month AS activity_month,
       date_sub('month', cohort_month, order_month) AS cohort_age_months, cohort_customers,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_customers AS retention_rate, {_ACTIVITY_AGGREGATES}
FROM sale JOIN member USING (customer_id) JOIN cohort USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_customers
"""


def cohort_cumulative_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative margin per acquired customer and repeat rate by cohort and age."""
    return cohorts.cohort_cumulative_margin(Warehouse.open(spark, data_dir))


COHORT_CUMULATIVE_MARGIN_SQL = f"""
WITH {_COHORT_CTES},
standing AS (
    SELECT cohort_month, age, customer_id, count(DISTINCT order_id) AS placed, sum(margin) AS margin
    FROM (
        SELECT *, unnest(generate_series(
            date_sub('month', cohort_month, (SELECT max(order_date) FROM fact_order))
        )) AS age
        FROM member
    )
    JOIN fact_order USING (customer_id)
    LEFT JOIN (SELECT order_id, margin FROM sale) USING (order_id)
    WHERE date_sub('month', cohort_month, order_date) <= age
    GROUP BY ALL
)
SELECT cohort_month, age AS cohort_age_months, count(*) AS cohort_customers,
       ifnull(sum(margin), 0)::BIGINT AS cumulative_margin_minor,
       count(*) FILTER (placed >= 2) AS repeat_customers,
       cumulative_margin_minor / cohort_customers AS margin_per_customer_minor,
       repeat_customers / cohort_customers AS repeat_rate
FROM standing GROUP BY cohort_month, age
"""


def repeat_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase interval statistics and an overdue flag for each repeat customer."""
    return cohorts.repeat_purchase_intervals(Warehouse.open(spark, data_dir))


REPEAT_PURCHASE_INTERVALS_SQL = """
SELECT customer_id, count(*) AS order_days, median(gap)::DOUBLE AS median_gap_days,
       max(gap) AS longest_gap_days, min(age) AS recency_days,
       min(age) > 2 * median(gap) AS is_overdue
FROM (
    SELECT customer_id, max(order_date) OVER () - order_date AS age,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM fact_order)
)
GROUP BY customer_id HAVING count(*) >= 2
"""


def approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by category and month, with all subtotals, from stored sketches."""
    return publish_buyer_sketches(spark, data_dir, create_scratch_dir(spark))


EXACT_CATEGORY_BUYERS_SQL = f"""
WITH {SALES_CTE}
SELECT if(category IS NULL, if(order_month IS NULL, 'total', 'month'),
          if(order_month IS NULL, 'category', 'category_month')) AS grain,
       category, order_month, count(*) AS order_lines, count(DISTINCT customer_id) AS buyers
FROM sale GROUP BY CUBE (category, order_month)
"""


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers for each day over trailing 7-, 28- and 90-day windows."""
    return sketches.approx_active_customers(Warehouse.open(spark, data_dir))


EXACT_ACTIVE_CUSTOMERS_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS metric_date
    FROM fact_order
)
SELECT metric_date, window_days, count(order_id) AS orders,
       count(DISTINCT customer_id) AS active_customers
FROM (SELECT *, unnest([7, 28, 90]) AS window_days FROM days)
LEFT JOIN fact_order ON order_date > metric_date - window_days AND order_date <= metric_date
GROUP BY ALL
"""


def approx_rfm_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quintile boundaries of recency, frequency and monetary value."""
    return sketches.approx_rfm_boundaries(Warehouse.open(spark, data_dir))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat purchases in the last 60 days with a model trained on earlier orders."""
    warehouse = Warehouse.open(spark, data_dir)
    model_dir = create_scratch_dir(spark)
    cutoff = warehouse.calendar.last - timedelta(days=60)
    customers.train_repeat_purchase(warehouse, cutoff, model_dir)
    return customers.score_repeat_purchase(warehouse, model_dir)


REPEAT_PURCHASE_MODEL_FACTS_SQL = """
SELECT customer_id, count(*) FILTER (age >= 0) AS prior_orders,
       min(age) FILTER (age >= 0) AS recency_days, bool_or(age < 0) AS ordered_again
FROM (SELECT *, max(order_date) OVER () - 60 - order_date AS age FROM fact_order)
GROUP BY ALL HAVING prior_orders > 0
"""


def next_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each customer's top ten products and flag those ordered in the 60-day holdout."""
    warehouse = Warehouse.open(spark, data_dir)
    model_dir = create_scratch_dir(spark)
    cutoff = warehouse.calendar.last - timedelta(days=60)
    next_purchase.train_next_purchase(warehouse, cutoff, model_dir)
    return next_purchase.score_next_purchase(warehouse, model_dir)


NEXT_PURCHASE_MODEL_FACTS_SQL = f"""
WITH {SALES_CTE}
SELECT customer_id,
       unnest(generate_series(1, (SELECT least(count(*), 10) FROM dim_product)))::INT AS position
FROM (
    SELECT DISTINCT customer_id FROM sale
    WHERE order_date <= (SELECT max(order_date) - 60 FROM fact_order)
)
"""


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict returns for the last 90 days' order lines with a model trained on earlier lines."""
    warehouse = Warehouse.open(spark, data_dir)
    model_dir = create_scratch_dir(spark)
    risk.train_return_risk(
        warehouse, warehouse.calendar.last - timedelta(days=90), model_dir
    )
    return risk.score_return_risk(warehouse, model_dir)


RETURN_RISK_MODEL_FACTS_SQL = f"""
WITH {SALES_CTE}
SELECT order_id, line_no, returned_qty > 0 AS was_returned FROM sale
WHERE order_date > (SELECT max(order_date) - 90 FROM fact_order)
"""


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to six clusters based on recency, frequency and monetary value."""
    customer_value_df = materialize(customer_value(spark, data_dir))
    model_dir = create_scratch_dir(spark)
    customers.train_customer_clusters(customer_value_df, model_dir)
    return customers.assign_customer_clusters(customer_value_df, model_dir)


CUSTOMER_CLUSTERS_FACTS_SQL = f"""
WITH {_RFM_CTES} SELECT customer_id, recency_days, orders, net_sales_minor FROM rfm
"""


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's lifetime value as expected discounted future margin."""
    return lifetime.customer_lifetime_value(Warehouse.open(spark, data_dir))


CUSTOMER_LIFETIME_VALUE_FACTS_SQL = f"""
WITH {_RFM_CTES} SELECT customer_id, orders, gross_margin_minor FROM rfm
"""
