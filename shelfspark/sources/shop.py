"""Daily sales for the retailer's shop, whose inventory is separate from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.sources.schema import to_ddl

SHOP_SALES = "shop_sales_daily"

# One row per day and product. ``on_hand_qty`` is the closing stock, null if it was not counted.
SHOP_SALES_TYPES = {
    "sales_date": "date",
    "product_id": "string",
    "sold_qty": "int",
    "on_hand_qty": "int",
    "unit_price_minor": "bigint",
}


def read_shop_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file or directory ``shop_sales_daily.parquet`` with its fixed schema."""
    return spark.read.schema(to_ddl(SHOP_SALES_TYPES)).parquet(
        f"{data_dir}/{SHOP_SALES}.parquet"
    )
