"""Revenue reports by region and city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tillroll.operators.cleaning import standardize_text
from tillroll.operators.dedup import dedup_keep_last
from tillroll.operators.near_text import match_nearest_name
from tillroll.reports.totals import (
    Sales,
    build_rollup_aggregates,
    share_of_total,
    aggregate_measures,
)


def get_latest_city_regions(city_regions: DataFrame) -> DataFrame:
    """Standardize and deduplicate the manually maintained region lookup, keeping the last row per city."""
    cleaned = standardize_text(city_regions, ["city", "region_name"])
    return dedup_keep_last(cleaned, "city", ["row_no"]).drop("row_no")


def revenue_by_region(sales: Sales, city_regions: DataFrame) -> DataFrame:
    """Return revenue and revenue share per region. Unmapped cities are grouped under a null region.

    Sales are aggregated by city first, so the lookup is joined to one row per city rather than to the fact table.
    """
    return (
        aggregate_measures(sales, "city")
        .join(get_latest_city_regions(city_regions), "city", "left")
        .groupBy("region_name")
        .agg(
            *build_rollup_aggregates("revenue", "orders"), count("city").alias("cities")
        )
        .transform(share_of_total, "revenue", "revenue_pct", places=2)
    )


def find_unmapped_cities(sales: Sales, city_regions: DataFrame) -> DataFrame:
    """Find cities with sales that are missing from the region lookup, and suggest fuzzy matches for likely typos."""
    region_lookup = get_latest_city_regions(city_regions)
    unmapped = (
        aggregate_measures(sales, "city")
        .filter("city IS NOT NULL")
        .join(region_lookup, "city", "left_anti")
    )
    matched = match_nearest_name(
        unmapped.select("city", "revenue", "orders"), region_lookup, "city", "city"
    )
    return matched.withColumnRenamed("match", "suggested_city")


def city_category_performance(sales: Sales) -> DataFrame:
    """Return each category's revenue, share and rank within each city. Ties share a rank."""
    rank = F.rank().over(Window.partitionBy("city").orderBy(desc("revenue")))
    return _compute_city_revenue_shares(sales, "category").withColumn("city_rank", rank)


def channel_by_city(sales: Sales) -> DataFrame:
    """Return each sales channel's revenue, orders and revenue share within each city."""
    return _compute_city_revenue_shares(sales, "purchase_location")


def _compute_city_revenue_shares(sales: Sales, group_key: str) -> DataFrame:
    totals = aggregate_measures(
        sales, "city", group_key, measures=["revenue", "orders"]
    )
    return share_of_total(totals, "revenue", "city_share_pct", within=["city"])
