"""Sales, margin and returns by product, promotion, category and supplier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.calendar import month_start, week_start
from shelfspark.functions.frames import in_portions, sum_columns
from shelfspark.functions.joins import join_aggregate
from shelfspark.functions.money import (
    LINE_MEASURES,
    SALES_AND_MARGIN,
    line_totals,
    margin_rate,
    promotion,
    return_rate,
)
from shelfspark.operators.inventory import latest_inventory
from shelfspark.operators.ordering import (
    top_n_per_group,
    global_row_number,
    range_partition_and_sort,
    with_preceding_sum,
)
from shelfspark.operators.sales import enriched_order_lines, with_product_attributes
from shelfspark.sources.scratch import materialize
from shelfspark.sources.warehouse import Warehouse

# Sums of squares below this are floating-point noise rather than variation.
_VARIATION_EPSILON = 1e-9

_CUBE_DIMENSION_LABELS = {
    "order_month": "month",
    "category": "category",
    "supplier_id": "supplier",
}

# Every subset of the dimensions that vary within an order or customer is a prefix of a sort key.
_ORDER_SORT_KEYS = (("category", "supplier_id"), ("supplier_id",))
_CUSTOMER_SORT_KEYS = (
    tuple(_CUBE_DIMENSION_LABELS),
    ("category", "supplier_id"),
    ("supplier_id", "order_month"),
)


def product_day_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate line measures and distinct orders for each day and product with order lines.

    The partition count scales with the line count to bound task size. If the join with orders has
    already co-located each order's lines, they are pre-aggregated to avoid reshuffling order ids.
    """
    lines = enriched_order_lines(warehouse)
    group_cols = ["order_date", "product_id"]
    if warehouse.filed_lines is None and not warehouse.bulk_orders:
        lines = lines.groupBy("order_id", *group_cols).agg(*line_totals())
        agg_exprs = [*sum_columns(*LINE_MEASURES), F.count("*").alias("orders")]
    else:
        agg_exprs = [*line_totals(), F.count_distinct("order_id").alias("orders")]
    return (
        in_portions(lines, warehouse.line_count, *group_cols)
        .groupBy(F.col("order_date").alias("metric_date"), "product_id")
        .agg(*agg_exprs)
    )


def enrich_product_day_totals(totals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add product attributes and the margin rate to ``product_day_totals``.

    Only the catalogue is repartitioned, so the totals avoid a shuffle if it can be broadcast.
    """
    products = in_portions(warehouse.products, warehouse.line_count, "product_id")
    return totals.join(products, "product_id").select(
        "metric_date",
        "product_id",
        "product_name",
        "category",
        "supplier_id",
        *LINE_MEASURES,
        margin_rate(),
        "orders",
    )


def product_daily(warehouse: Warehouse) -> DataFrame:
    """Compute units, returns, sales, cost and margin per day and product.

    Returns have no date of their own, so they are attributed to the original order date.
    """
    return enrich_product_day_totals(product_day_totals(warehouse), warehouse)


def promotion_margin(warehouse: Warehouse) -> DataFrame:
    """Compute realized sales, margin and returns per promotion code and category.

    Promotions are not randomly assigned, so differences are descriptive, not causal. An order
    that spans two categories counts in both, and the mean price is per line, not per unit.
    """
    return (
        enriched_order_lines(warehouse, product=["category"])
        .groupBy(promotion().alias("promotion_code"), "category")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            *line_totals(),
            F.expr("sum(unit_price_minor) / count(*) AS mean_price"),
        )
        .select("*", margin_rate(), return_rate())
        .withColumn("average_realized_unit_price_minor", F.col("mean_price"))
        .drop("mean_price")
    )


def margin_cube(warehouse: Warehouse) -> DataFrame:
    """Cube sales, margin, distinct orders and distinct customers by month, category and supplier.

    Each order and customer is flagged on its first row in each group of each grain. The flags are
    additive, so subtotals roll up from the finest grain without duplicating order lines. A customer
    has at most one row to flag per finest-grain group, regardless of purchase volume.
    """
    dimensions = list(_CUBE_DIMENSION_LABELS)
    per_order, order_flags = _flag_first_occurrences(
        enriched_order_lines(warehouse, product=["category", "supplier_id"])
        .withColumn("order_month", month_start("order_date"))
        .groupBy("order_id", "customer_id", *dimensions)
        .agg(*line_totals(*SALES_AND_MARGIN)),
        "order_id",
        _ORDER_SORT_KEYS,
    )
    measures = [*SALES_AND_MARGIN, *order_flags.values()]
    per_customer, customer_flags = _flag_first_occurrences(
        per_order.groupBy("customer_id", *dimensions)
        .agg(*sum_columns(*measures))
        .transform(in_portions, warehouse.line_count, "customer_id"),
        "customer_id",
        _CUSTOMER_SORT_KEYS,
    )
    agg_exprs = sum_columns(*measures, *customer_flags.values())

    def grain_label(columns: Sequence[str]) -> Column:
        labels = (
            F.when(F.grouping(column) == 0, _CUBE_DIMENSION_LABELS[column])
            for column in columns
        )
        joined = F.concat_ws("+", *labels)
        return F.when(joined == "", "total").otherwise(joined)

    def distinct_count(flag_cols: dict[str, str], grain_col: str) -> Column:
        return F.coalesce(
            *(
                F.when(F.col(grain_col) == grain, F.col(flag))
                for grain, flag in flag_cols.items()
            )
        )

    return (
        per_customer.groupBy(*dimensions)
        .agg(*agg_exprs)
        .cube(*dimensions)
        .agg(
            *agg_exprs,
            grain_label(dimensions).alias("grain"),
            grain_label(_ORDER_SORT_KEYS[0]).alias("order_grain"),
        )
        .select(
            "grain",
            *dimensions,
            *SALES_AND_MARGIN,
            margin_rate(),
            distinct_count(order_flags, "order_grain").alias("orders"),
            distinct_count(customer_flags, "grain").alias("customers"),
        )
    )


def top_products_by_margin(warehouse: Warehouse, top: int = 10) -> DataFrame:
    """Return the top products by margin per category and month, with their prior-month rank.

    To avoid ranking whole categories, top products come from a per-task top-k, and each one's prior
    rank is the count of products that sorted at or above it in that month.
    """
    group_cols = ["order_month", "category"]
    product_window = Window.partitionBy("product_id").orderBy("order_month")
    sold_last_month = F.lag("order_month").over(product_window) == F.add_months(
        "order_month", -1
    )
    totals = (
        enriched_order_lines(warehouse)
        .groupBy("product_id", month_start("order_date").alias("order_month"))
        .agg(*line_totals(*SALES_AND_MARGIN))
        .withColumn(
            "margin_before",
            F.when(sold_last_month, F.lag("gross_margin_minor").over(product_window)),
        )
    )
    monthly = materialize(with_product_attributes(warehouse, totals, "category"))

    top_products = top_n_per_group(
        monthly, top, group_cols, F.desc("gross_margin_minor"), "product_id"
    )
    next_month_top_products = (
        top_products.filter("margin_before IS NOT NULL")
        .groupBy(F.add_months("order_month", -1).alias("order_month"), "category")
        .agg(
            F.expr(
                "collect_list(struct(product_id AS leader, margin_before AS bar)) AS leaders"
            )
        )
    )
    prev_ranks = (
        join_aggregate(monthly, next_month_top_products, group_cols)
        .select("order_month", "product_id", "gross_margin_minor", F.inline("leaders"))
        .filter(
            "gross_margin_minor > bar OR (gross_margin_minor = bar AND product_id <= leader)"
        )
        .groupBy(
            F.add_months("order_month", 1).alias("order_month"),
            F.col("leader").alias("product_id"),
        )
        .agg(F.count("*").alias("previous_position"))
    )
    return top_products.join(prev_ranks, ["order_month", "product_id"], "left").select(
        *group_cols, "position", "product_id", *SALES_AND_MARGIN, "previous_position"
    )


def product_abc_classes(
    warehouse: Warehouse, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank the catalogue by net sales, assign ABC classes and attach current stock.

    A product is in class A if higher-ranked products account for under ``a_percent`` of all sales.
    """
    sales = warehouse.lines.groupBy("product_id").agg(*line_totals("net_sales_minor"))
    catalogue = (
        warehouse.products.join(sales, "product_id", "left")
        .join(latest_inventory(warehouse.snapshots), "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(net_sales_minor, 0) AS net_sales_minor",
            "on_hand_qty",
        )
    )
    ranked = range_partition_and_sort(
        catalogue, F.desc("net_sales_minor"), "product_id"
    )
    product_sales = F.col("net_sales_minor").cast("decimal(20, 0)")
    preceding_sales = F.col("sales_ahead")
    total_sales = F.col("total_sales")
    return (
        with_preceding_sum(ranked, "sales_ahead", product_sales)
        .withColumn("total_sales", ranked.agg(F.sum(product_sales)).scalar())
        .select(
            "product_id",
            "net_sales_minor",
            global_row_number(ranked).alias("position"),
            F.try_divide(
                (preceding_sales + product_sales).cast("double"), total_sales
            ).alias("cumulative_share"),
            F.when(preceding_sales * 100 < total_sales * a_percent, "A")
            .when(preceding_sales * 100 < total_sales * b_percent, "B")
            .otherwise("C")
            .alias("abc_class"),
            "on_hand_qty",
        )
    )


def price_response(warehouse: Warehouse) -> DataFrame:
    """Regress log weekly units on log realized price per category, with product fixed effects.

    Each product is centred on its own means, so price differences between products do not affect
    the slope. The fit is descriptive and does not estimate the causal effect of a price change.
    """
    weekly = (
        enriched_order_lines(warehouse)
        .groupBy("product_id", week_start("order_date"))
        .agg(*line_totals("units_ordered", "gross_sales_minor"))
        .selectExpr(
            "product_id",
            "ln(gross_sales_minor / units_ordered) AS x",
            "ln(units_ordered) AS y",
        )
    )
    centred_sums = weekly.groupBy("product_id").agg(
        F.count("*").alias("observations"),
        F.regr_sxx("y", "x").alias("xx"),
        F.regr_sxy("y", "x").alias("xy"),
        F.regr_syy("y", "x").alias("yy"),
    )
    sxx = F.col("xx")
    sxy = F.col("xy")
    syy = F.col("yy")
    fit_metrics = {
        "price_slope": F.when(sxx >= _VARIATION_EPSILON, sxy / sxx),
        "r_squared": F.when(
            F.least(sxx, syy) >= _VARIATION_EPSILON, sxy * sxy / (sxx * syy)
        ),
    }
    return (
        with_product_attributes(warehouse, centred_sums, "category")
        .groupBy("category")
        .agg(
            F.count("*").alias("products"),
            *sum_columns("observations", "xx", "xy", "yy"),
        )
        .withColumns(
            {
                name: F.when(F.abs(value) <= _VARIATION_EPSILON, 0.0).otherwise(value)
                for name, value in fit_metrics.items()
            }
        )
        .drop("xx", "xy", "yy")
    )


def _flag_first_occurrences(
    df: DataFrame, entity_col: str, sort_keys: Sequence[Sequence[str]]
) -> tuple[DataFrame, dict[str, str]]:
    """Add a flag per grain (sort key prefix): 1 on an entity's first row in a group, else 0.

    Returns the flagged DataFrame and a mapping from grain to flag column name.
    """
    flag_cols: dict[str, str] = {}
    for sort_key in sort_keys:
        window = Window.partitionBy(entity_col).orderBy(*sort_key)
        is_first = F.row_number().over(window) == 1
        flag_exprs = {}
        for prefix in (sort_key[:length] for length in range(len(sort_key) + 1)):
            if prefix:
                is_first |= (
                    ~F.lag(prefix[-1]).over(window).eqNullSafe(F.col(prefix[-1]))
                )
            labels = [
                label
                for column, label in _CUBE_DIMENSION_LABELS.items()
                if column in prefix
            ]
            if (grain := "+".join(labels) or "total") not in flag_cols:
                flag_cols[grain] = "_".join(["first", entity_col, *labels])
                flag_exprs[flag_cols[grain]] = is_first.cast("int")
        df = df.withColumns(flag_exprs)
    return df, flag_cols
