"""Version history and point-in-time views, reconstructed from the record versions in the feeds.

The number of versions per key is unbounded, so these use ``operators.ordering`` rather than
windows partitioned by the key.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.calendar import Calendar, explode_range
from shelfspark.functions.frames import spread, sum_columns, union_all
from shelfspark.functions.joins import join_aggregate, salted_join
from shelfspark.functions.money import line_totals, promotion
from shelfspark.functions.rules import is_valid
from shelfspark.functions.series import MEAN_DAYS
from shelfspark.operators.ordering import (
    range_partition_and_sort,
    with_previous_value,
    with_preceding_sum,
)
from shelfspark.operators.versions import newest, latest_valid_records
from shelfspark.sources.feeds import Feeds
from shelfspark.sources.schema import LINES, ORDERS, PRODUCTS, VERSION_COLUMNS
from shelfspark.sources.scratch import materialize
from shelfspark.sources.warehouse import Warehouse


def product_entries(existing: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge valid feed records with ``existing``, keeping the latest per product and timestamp.

    ``existing`` is either the catalogue, whose rows have no timestamp, or a previous result.
    """
    states = union_all([existing, feed.filter(is_valid(PRODUCTS))]).select(
        *PRODUCTS.columns, *VERSION_COLUMNS
    )
    return newest(states, ["product_id", "recorded_at"])


def product_version_history(entries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product history, with validity intervals, from ``product_entries``.

    Unchanged records do not create a version. ``valid_from`` is null for the catalogue row, and
    ``valid_to`` is null for the current version.
    """
    key = ["product_id"]
    attributes = F.struct(*PRODUCTS.attributes)
    entries = range_partition_and_sort(entries, *key, "recorded_at")
    changes = with_previous_value(entries, "before", attributes, key).filter(
        ~attributes.eqNullSafe(F.col("before"))
    )
    versions = materialize(
        with_preceding_sum(
            materialize(changes.drop("before")), "earlier", F.lit(1), key
        ).select(
            *key,
            F.expr("int(earlier + 1) AS version_no"),
            *PRODUCTS.attributes,
            F.col("recorded_at").alias("valid_from"),
        )
    )
    end_times = versions.selectExpr(
        *key, "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, [*key, "version_no"], "left").withColumn(
        "is_current", F.isnull("valid_to")
    )


def delivery_promises(versions: DataFrame) -> DataFrame:
    """Return each purchase order's first expected date and reschedule count.

    ``versions`` must already be deduplicated.
    """
    key = ["purchase_order_id"]
    expected_date = F.col("expected_date")
    sorted_versions = range_partition_and_sort(versions, *key, *VERSION_COLUMNS)
    return (
        with_previous_value(sorted_versions, "before", expected_date, key)
        .groupBy(*key)
        .agg(
            F.expr(
                "min(expected_date) FILTER (WHERE before IS NULL) AS first_expected_date"
            ),
            F.expr("count_if(expected_date != before) AS reschedules"),
        )
    )


def discount_against_list_price(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Compute discounts on incoming lines against the list price when their order was recorded.

    The as-of join unions lines and price changes into one timeline per product, so each line
    matches exactly one price regardless of how often its product was repriced.
    """
    orders = latest_valid_records(feeds[ORDERS], ORDERS).select(
        "order_id", "recorded_at", "order_date", promotion().alias("promotion_code")
    )
    lines = latest_valid_records(feeds[LINES], LINES).selectExpr(
        "order_id",
        "record_id AS line_record",
        "product_id",
        "quantity",
        "unit_price_minor",
    )
    timeline_key = ["product_id", "recorded_at"]
    entries = product_entries(warehouse.products, feeds[PRODUCTS])
    prices = entries.select(*timeline_key, "list_price_minor")
    sales = join_aggregate(lines, orders, "order_id").drop("order_id")
    # Price rows have a null line_record, so they sort before lines with the same timestamp.
    timeline = range_partition_and_sort(
        union_all([prices, sales]), *timeline_key, "line_record"
    )
    return (
        with_previous_value(
            timeline, "list_price", F.col("list_price_minor"), ["product_id"]
        )
        .filter("line_record IS NOT NULL AND list_price IS NOT NULL")
        .groupBy("order_date", "promotion_code")
        .agg(
            F.count("*").alias("order_lines"),
            F.expr("sum(quantity * list_price) AS list_value_minor"),
            F.expr("sum(quantity * (list_price - unit_price_minor)) AS discount_minor"),
        )
        .withColumn("discount_rate", F.expr("discount_minor / list_value_minor"))
    )


def point_in_time_demand(warehouse: Warehouse, feeds: Feeds) -> DataFrame:
    """Return the seven-day demand mean over the feed period, as known each morning and as restated.

    A line version is visible from the day after it was recorded until the next one becomes
    visible. Lines always take their date from the latest version of their order.
    """
    history_calendar = warehouse.calendar
    last_recorded_date = feeds[LINES].agg(F.max("recorded_at").cast("date")).first()[0]
    start_date = (
        history_calendar.date_of(history_calendar.days)
        if history_calendar.days
        else None
    )
    output_calendar = Calendar.spanning(start_date, last_recorded_date)
    input_calendar = Calendar.spanning(
        output_calendar.first - timedelta(days=MEAN_DAYS), output_calendar.last
    )

    feed_orders = latest_valid_records(feeds[ORDERS], ORDERS)
    feed_order_ids = (
        feeds[ORDERS].filter(is_valid(ORDERS)).select("order_id").distinct()
    )
    orders = (
        union_all(
            [feed_orders, warehouse.orders.join(feed_order_ids, "order_id", "anti")]
        )
        .filter(input_calendar.holds("order_date"))
        .select("order_id", output_calendar.to_day("order_date").alias("sold"))
    )
    day_after_recorded = output_calendar.to_day(F.col("recorded_at").cast("date")) + 1
    records = feeds[LINES].filter(is_valid(LINES))
    records = records.withColumn("known_from", F.greatest(day_after_recorded, F.lit(0)))
    # Deduplicate to one version per line and day, so the calendar bounds each window partition.
    versions = union_all([warehouse.lines, newest(records, [*LINES.key, "known_from"])])
    version_window = Window.partitionBy(*LINES.key).orderBy(
        F.asc_nulls_first("known_from")
    )
    demand = (
        salted_join(versions, orders, "order_id", warehouse.bulk_orders, "line_no")
        .transform(spread, *LINES.key)
        .withColumn("known_until", F.lead("known_from").over(version_window))
        .groupBy("product_id", "sold", "known_from", "known_until")
        .agg(*line_totals("net_units"))
        .withColumn("day", F.expr(f"explode(sequence(sold, sold + {MEAN_DAYS}))"))
        .filter(F.col("day").between(0, output_calendar.days - 1))
        .selectExpr(
            "product_id",
            "day",
            "if(day = sold OR day < known_from OR day >= known_until, 0, net_units) AS known",
            "if(day > sold AND known_until IS NULL, net_units, 0) AS final",
            "if(day = sold AND known_until IS NULL, net_units, 0) AS net_units",
        )
        .groupBy("product_id", "day")
        .agg(*sum_columns("known", "final", "net_units"))
    )
    return (
        spread(warehouse.products, "product_id")
        .select("product_id", explode_range(range(output_calendar.days)).alias("day"))
        .join(demand.hint("merge"), ["product_id", "day"], "left")
        .fillna(0)
        .select(
            output_calendar.to_date("day").alias("metric_date"),
            "product_id",
            (F.col("known") / MEAN_DAYS).alias("known_mean_7d"),
            (F.col("final") / MEAN_DAYS).alias("final_mean_7d"),
            "net_units",
        )
    )
