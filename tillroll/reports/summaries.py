"""Summary tables and the city-by-category pivot published on every refresh."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    lit,
    map_from_arrays,
)

from tillroll.reports.totals import (
    PRODUCT_COLUMNS,
    Sales,
    AggregatedSales,
    share_of_total,
    sort_by_key,
    sort_by_revenue,
    aggregate_measures,
)
from tillroll.sources.scratch import materialize

UNKNOWN_CATEGORY = "Unknown"


def revenue_by_category(sales: Sales) -> DataFrame:
    """Return revenue, orders, units and percentage of total revenue per category, highest revenue first."""
    shares = share_of_total(
        aggregate_measures(sales, "category"), "revenue", "revenue_pct", places=2
    )
    return sort_by_revenue(shares, "category")


def revenue_by_city(sales: Sales) -> DataFrame:
    """Return revenue, orders and units per city, highest revenue first."""
    return sort_by_revenue(aggregate_measures(sales, "city"), "city")


def revenue_by_product(sales: Sales) -> DataFrame:
    """Return revenue, orders and units per product ID, name and category, highest revenue first."""
    return sort_by_revenue(
        aggregate_measures(sales, *PRODUCT_COLUMNS), *PRODUCT_COLUMNS
    )


def revenue_by_channel(sales: Sales) -> DataFrame:
    """Return revenue and orders per sales channel, sorted by channel name."""
    return sort_by_key(
        _aggregate_revenue_and_orders(sales, "purchase_location"), "purchase_location"
    )


def revenue_by_payment(sales: Sales) -> DataFrame:
    """Return revenue and orders per payment method, regardless of payment status, highest revenue first."""
    return sort_by_revenue(
        _aggregate_revenue_and_orders(sales, "payment_method"), "payment_method"
    )


def monthly_revenue(sales: Sales) -> DataFrame:
    """Return revenue and orders for each month with sales, in chronological order."""
    return sort_by_key(_aggregate_revenue_and_orders(sales, "year_month"), "year_month")


def city_category_matrix(
    sales: Sales, categories: Sequence[str] | None = None
) -> DataFrame:
    """Pivot revenue to a row per city and a column per category. Empty cells are 0; null categories are 'Unknown'.

    If ``categories`` is omitted, they are collected from the data and sorted by code point. Exceeding
    ``spark.sql.pivotMaxValues`` raises an error; `city_category_performance` returns the figures in long format.
    """
    fill_values = {"category": UNKNOWN_CATEGORY}
    filled_sales = (
        AggregatedSales(sales.rows.fillna(fill_values))
        if isinstance(sales, AggregatedSales)
        else sales.fillna(fill_values)
    )
    totals = aggregate_measures(filled_sales, "city", "category", measures=["revenue"])
    if categories is None:
        totals = materialize(totals)
        categories = _collect_categories(totals)
    # Pivot on position to keep category labels, which may contain any character, out of column expressions.
    position = array_position(
        lit(list(categories)).cast("array<string>"), col("category")
    )
    pivoted = (
        totals.withColumn("position", position)
        .groupBy("city")
        .pivot("position", range(1, len(categories) + 1))
    )
    return sort_by_key(pivoted.sum("revenue").fillna(0.0), "city").toDF(
        *_disambiguate_column_names(["city", *categories])
    )


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot a `city_category_matrix` to one row per city and category, including empty cells."""
    categories = [header.rstrip(" ") for header in matrix.columns[1:]]
    value_columns = [f"cell_{position}" for position in range(len(categories))]
    revenue_map = map_from_arrays(
        lit(categories).cast("array<string>"),
        array(*value_columns).cast("array<double>"),
    )
    return matrix.toDF("city", *value_columns).select(
        "city", explode(revenue_map).alias("category", "revenue")
    )


def _aggregate_revenue_and_orders(sales: Sales, group_key: str) -> DataFrame:
    return aggregate_measures(sales, group_key, measures=["revenue", "orders"])


def _collect_categories(df: DataFrame) -> list[str]:
    max_categories = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = df.select("category").distinct().orderBy("category").take(max_categories + 1)
    if len(rows) > max_categories:
        raise ValueError(
            f"Over {max_categories} categories do not fit a matrix; raise spark.sql.pivotMaxValues to allow it"
        )
    return [row.category for row in rows]


def _disambiguate_column_names(labels: Sequence[str]) -> list[str]:
    """Append spaces to resolve case-insensitive collisions, e.g. 'City'. Cleaned labels never end in a space."""
    headers: dict[str, str] = {}
    for label in labels:
        while label.lower() in headers:
            label += " "
        headers[label.lower()] = label
    return list(headers.values())
