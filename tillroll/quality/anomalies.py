"""Detect anomalies in sales that pass the cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_date

from tillroll.functions.columns import first_matching_label
from tillroll.operators.lookup import lookup
from tillroll.operators.running import exact_quantiles
from tillroll.sources.scratch import materialize


def find_price_outliers(
    fact: DataFrame, factor: float = 3.0, min_orders: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's exact median price.

    Only positive prices are considered. Products with fewer than ``min_orders`` such sales are skipped.
    """
    priced = materialize(
        fact.filter("price > 0").select("transaction_id", "product_id", "price")
    )
    medians = (
        exact_quantiles(
            priced.groupBy("product_id", "price").count(),
            ["product_id"],
            "price",
            {"median_price": 0.5},
        )
        .withColumnRenamed("value_count", "priced_orders")
        .filter(col("priced_orders") >= min_orders)
    )
    price = col("price")
    median = col("median_price")
    direction = first_matching_label(
        {"high": price > factor * median, "low": factor * price < median}
    )
    return (
        lookup(priced, medians, "product_id", spread_by="transaction_id", how="inner")
        .select(
            *priced.columns,
            "median_price",
            "priced_orders",
            direction.alias("direction")
        )
        .filter("direction IS NOT NULL")
    )


def find_suspected_duplicates(fact: DataFrame) -> DataFrame:
    """Return sales that match a sale with a smaller id on customer, product, city, day, price and quantity.

    Each duplicate is paired only with the smallest id in its group, so a group of n sales yields n - 1 rows.
    """
    day = to_date("transaction_date").alias("day")
    match_key = struct("customer_id", "product_id", "city", day, "price", "quantity")
    sales = materialize(
        fact.select("transaction_id", "revenue", match_key.alias("purchase"))
    )
    duplicate_groups = (
        sales.groupBy("purchase")
        .agg(
            F.min("transaction_id").alias("original_id"), count("*").alias("group_size")
        )
        .filter("group_size > 1")
    )
    return (
        lookup(
            sales,
            materialize(duplicate_groups),
            "purchase",
            spread_by="transaction_id",
            how="inner",
        )
        .filter("transaction_id <> original_id")
        .select("transaction_id", "original_id", "group_size", "revenue")
    )
