"""KPI, summary and dashboard queries, computed directly from the source tables.

When given an output directory as input, they read the ledger or fact table stored there and skip curation.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries._inputs import resolve_output_dir, sales
from tillroll.reports import (
    assortment,
    categories,
    cube,
    customers,
    kpis,
    periods,
    products,
    regions,
    summaries,
)
from tillroll.sources.folder import DataFolder
from tillroll.sources.tables import StoredTable


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve headline KPIs as labelled rows."""
    return kpis.kpi_summary(sales(spark, data_dir))


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, orders, customers and average order value in one row."""
    return kpis.executive_overview(sales(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, units sold and revenue share by category."""
    return summaries.revenue_by_category(sales(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and units sold by city."""
    return summaries.revenue_by_city(sales(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and units sold by product ID, product name and category."""
    return summaries.revenue_by_product(sales(spark, data_dir))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and orders by sales channel (online, offline or any other)."""
    return summaries.revenue_by_channel(sales(spark, data_dir))


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and orders by payment method."""
    return summaries.revenue_by_payment(sales(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and orders by month."""
    return summaries.monthly_revenue(sales(spark, data_dir))


def city_category_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the pivot table of revenue by city and category, and return it unpivoted to one row per cell."""
    table = StoredTable(
        spark, resolve_output_dir(spark, output_dir), "City_Category_Matrix"
    )
    return summaries.unpivot_matrix(
        table.replace(summaries.city_category_matrix(sales(spark, data_dir)))
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with its month-over-month change and running total."""
    return periods.revenue_trend(sales(spark, data_dir))


def period_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue by city with MTD, QTD, YTD and prior-year YTD totals."""
    return periods.compute_period_to_date_revenue(sales(spark, data_dir))


def revenue_by_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down reported revenue by payment status for each month and payment method."""
    return periods.compute_revenue_by_payment_status(sales(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each cohort, defined by month of first purchase."""
    return customers.compute_customer_retention(sales(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return products.top_products(sales(spark, data_dir))


def top_products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each city and year."""
    return products.get_top_products_by_city(sales(spark, data_dir))


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total units sold and average units per order for each product."""
    return products.units_by_product(sales(spark, data_dir))


def product_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with cumulative revenue share for Pareto analysis."""
    return products.product_contribution(sales(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's totals, average order value and average discount."""
    return products.product_performance(sales(spark, data_dir))


def like_for_like_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly price index per category for products sold in consecutive months, excluding decimal errors."""
    return assortment.compute_like_for_like_price_index(sales(spark, data_dir))


def dormant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products sold for six consecutive months and then not for two, e.g. after a stockout or ID change."""
    return assortment.find_dormant_products(sales(spark, data_dir))


def category_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's percentage of revenue, orders and units sold."""
    return categories.category_contribution(sales(spark, data_dir))


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by category with prior-month and prior-year comparisons."""
    return categories.category_trends(sales(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price, new products and lost products."""
    return categories.build_revenue_bridge(sales(spark, data_dir))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share by sales region, using the manually maintained city-to-region mapping."""
    return regions.revenue_by_region(
        sales(spark, data_dir), DataFolder(spark, data_dir).city_regions()
    )


def unlisted_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities whose revenue maps to no region, with the most likely matching spelling from the mapping."""
    return regions.find_unmapped_cities(
        sales(spark, data_dir), DataFolder(spark, data_dir).city_regions()
    )


def city_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue, share and rank within each city."""
    return regions.city_category_performance(sales(spark, data_dir))


def channel_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's revenue by sales channel."""
    return regions.channel_by_city(sales(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and distinct customers for every setting of the month, category, city and channel filters."""
    return cube.build_dashboard_cube(sales(spark, data_dir))


def approx_customer_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a customer sketch per city and month, and return estimated counts by month, by year and overall."""
    table = StoredTable(
        spark, resolve_output_dir(spark, output_dir), "customer_sketches"
    )
    sketches_df = table.replace(customers.customer_sketches(sales(spark, data_dir)))
    return customers.estimate_customer_counts(sketches_df)
