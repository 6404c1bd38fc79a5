"""Customer value and recency, frequency and monetary (RFM) segmentation.

Scores are quintiles of the current population, so segments are relative rankings rather than
absolute measures. Orders without lines are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.calendar import explode_months
from shelfspark.functions.frames import sum_columns
from shelfspark.functions.money import SALES_AND_MARGIN, promotion, return_rate
from shelfspark.operators.ordering import ntile_boundaries
from shelfspark.operators.sales import order_totals
from shelfspark.sources.scratch import materialize
from shelfspark.sources.warehouse import Warehouse

QUINTILES = 5
RFM_MEASURES = ("recency_days", "orders", "net_sales_minor")

# The six segments and the scores that qualify for them, in order of precedence.
SEGMENT_RULES = {
    "champions": "least(recency_score, frequency_score, monetary_score) >= 4",
    "at_risk": "recency_score <= 2 AND frequency_score >= 3",
    "loyal": "frequency_score >= 4",
    "big_spenders": "monetary_score >= 4",
    "new_or_promising": "recency_score >= 4 AND frequency_score <= 2",
    "standard": "true",
}


def customer_value(warehouse: Warehouse) -> DataFrame:
    """Return each customer's last order date, totals and recency as of the latest order overall."""
    return _with_recency(
        warehouse, _customer_totals(order_totals(warehouse), [], "net_units")
    )


def rfm_scores(warehouse: Warehouse) -> DataFrame:
    """Return ``customer_value`` with the three RFM scores, from 1 (worst) to 5 (best)."""
    return with_rfm_scores(customer_value(warehouse))


def customer_rfm(warehouse: Warehouse) -> DataFrame:
    """Return ``rfm_scores`` with each customer assigned to one of six segments."""
    return rfm_scores(warehouse).withColumn("customer_segment", segment())


def with_rfm_scores(customers: DataFrame, population: str | None = None) -> DataFrame:
    """Score ``RFM_MEASURES`` in exact quintiles, with ties broken by customer id.

    A single range-partitioned sort finds the four quintile boundaries of each measure, and every
    customer is scored against them. ``population`` optionally names a calendar period column; each
    period is then scored separately.
    """
    period = F.col(population) if population else F.lit(0)
    customers = materialize(customers.withColumn("period", period))
    unpivoted = customers.select(
        "period",
        "customer_id",
        F.posexplode(F.array(*RFM_MEASURES)).alias("measure", "value"),
    )
    boundary_exprs = (
        f"collect_list(struct(value, customer_id)) FILTER (WHERE measure = {index}) AS {name}_ends"
        for index, name in enumerate(RFM_MEASURES)
    )
    period_boundaries = (
        ntile_boundaries(
            unpivoted, ["period", "measure"], ["value", "customer_id"], QUINTILES
        )
        .groupBy("period")
        .agg(*map(F.expr, boundary_exprs))
    )

    def quintile(measure: str) -> Column:
        sort_key = f"struct({measure} AS value, customer_id)"
        return F.expr(f"1L + size(filter({measure}_ends, last -> last < {sort_key}))")

    return customers.join(F.broadcast(period_boundaries), "period").select(
        *customers.drop("period").columns,
        (QUINTILES + 1 - quintile("recency_days")).alias("recency_score"),
        quintile("orders").alias("frequency_score"),
        quintile("net_sales_minor").alias("monetary_score"),
    )


def segment() -> Column:
    """Return the first segment whose rule matches the row's RFM scores."""
    return F.coalesce(
        *(F.when(F.expr(rule), name) for name, rule in SEGMENT_RULES.items())
    )


def segment_promotion_margin(warehouse: Warehouse) -> DataFrame:
    """Report usage, margin and return rate per segment and promotion. Descriptive, not causal."""
    unit_columns = ("units_ordered", "returned_units")
    promotion_totals = materialize(
        _customer_totals(
            order_totals(warehouse),
            [promotion().alias("promotion_code")],
            *unit_columns,
        )
    )
    customers = promotion_totals.groupBy("customer_id").agg(
        F.max("last_order_date").alias("last_order_date"),
        *sum_columns("orders", "net_sales_minor"),
    )
    segments = with_rfm_scores(_with_recency(warehouse, customers)).select(
        "customer_id", segment().alias("customer_segment")
    )
    usage = materialize(
        promotion_totals.join(segments, "customer_id")
        .groupBy("customer_segment", "promotion_code")
        .agg(
            F.count("*").alias("customers"),
            *sum_columns("orders", *SALES_AND_MARGIN, *unit_columns),
        )
    )
    segment_totals = usage.groupBy("customer_segment").agg(
        F.sum("net_sales_minor").alias("sales")
    )
    return (
        usage.join(F.broadcast(segment_totals), "customer_segment")
        .select("*", return_rate())
        .withColumn("segment_sales_share", F.try_divide("net_sales_minor", "sales"))
        .drop("sales", *unit_columns)
    )


def rfm_segment_migration(warehouse: Warehouse) -> DataFrame:
    """Count customers per segment transition between consecutive quarter ends.

    Each quarter is segmented point-in-time, ignoring later orders. The fact tables are read once:
    running totals are computed per customer, and all quarters share one sort.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("quarter_start")
    last_quarter = F.trunc(F.lit(warehouse.calendar.last), "quarter")
    quarter = F.trunc("order_date", "quarter").alias("quarter_start")
    snapshots = (
        _customer_totals(order_totals(warehouse), [quarter])
        .select(
            "customer_id",
            "quarter_start",
            "last_order_date",
            F.sum("orders").over(customer_window).alias("orders"),
            F.sum("net_sales_minor").over(customer_window).alias("net_sales_minor"),
            F.add_months(F.lead("quarter_start").over(customer_window), -3).alias(
                "until"
            ),
        )
        .withColumn(
            "quarter_start",
            explode_months("quarter_start", F.nvl("until", last_quarter), 3),
        )
    )
    # Recency is only used for ranking, so any later reference date gives the same scores.
    scored = with_rfm_scores(
        _with_recency(warehouse, snapshots).select(
            "customer_id", "quarter_start", *RFM_MEASURES
        ),
        population="quarter_start",
    )
    return (
        scored.withColumn("to_segment", segment())
        .withColumn(
            "from_segment", F.lag("to_segment", default="none").over(customer_window)
        )
        .groupBy("quarter_start", "from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
    )


def _customer_totals(
    orders: DataFrame, group_columns: list[Column], *measures: str
) -> DataFrame:
    return orders.groupBy("customer_id", *group_columns).agg(
        F.max("order_date").alias("last_order_date"),
        F.count("*").alias("orders"),
        *sum_columns(*measures, *SALES_AND_MARGIN),
    )


def _with_recency(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    as_of_date = F.lit(warehouse.calendar.last)
    return customers.withColumn(
        "recency_days", F.datediff(as_of_date, "last_order_date").cast("long")
    )
