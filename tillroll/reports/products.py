"""Product performance. Product cardinality grows with the data, so no report moves all products to one partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from tillroll.functions.numbers import exact, excess, percent, ratio, combine_sums
from tillroll.operators.ranking import top_n_per_group
from tillroll.operators.running import running_aggregate
from tillroll.reports.totals import (
    MAIN_MEASURES,
    PRODUCT_COLUMNS,
    Sales,
    revenue_rank_order,
    aggregate_measures,
)


def top_products(sales: Sales, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue, ranked from 1."""
    sort_columns = revenue_rank_order(*PRODUCT_COLUMNS)
    top_rows = (
        aggregate_measures(sales, *PRODUCT_COLUMNS).orderBy(*sort_columns).limit(count)
    )
    ranked = top_rows.withColumn(
        "place", row_number().over(Window.orderBy(*sort_columns))
    )
    return ranked.select("place", *PRODUCT_COLUMNS, *MAIN_MEASURES)


def get_top_products_by_city(sales: Sales, count: int = 5) -> DataFrame:
    """Return the top ``count`` product IDs by revenue for each city and year, ranked from 1."""
    product_totals = aggregate_measures(sales, "city", "year", "product_id")
    ranked = top_n_per_group(
        product_totals, ["city", "year"], revenue_rank_order("product_id"), count
    )
    return ranked.select("city", "year", "place", "product_id", "revenue", "orders")


def units_by_product(sales: Sales) -> DataFrame:
    """Return units sold and units per order for each product ID."""
    product_totals = aggregate_measures(
        sales, "product_id", measures=["units_sold", "orders"]
    )
    return product_totals.withColumn("units_per_order", ratio("units_sold", "orders"))


def product_contribution(sales: Sales) -> DataFrame:
    """Return each product's rank, revenue share and cumulative share, ranking by descending revenue."""
    sum_inputs = {
        "exact": exact("revenue"),
        "excess": excess("revenue"),
        "products": lit(1),
    }
    product_totals = aggregate_measures(
        sales, *PRODUCT_COLUMNS, measures=["revenue"]
    ).withColumns(sum_inputs)
    ranked = running_aggregate(
        product_totals,
        "sum",
        list(sum_inputs),
        order_by=revenue_rank_order(*PRODUCT_COLUMNS),
    )
    total_revenue = combine_sums("total_exact", "total_excess")
    contribution_exprs = {
        "place": col("running_products"),
        "revenue_pct": percent("revenue", total_revenue),
        "cumulative_pct": percent(
            combine_sums("running_exact", "running_excess"), total_revenue
        ),
    }
    return ranked.withColumns(contribution_exprs).select(
        *PRODUCT_COLUMNS, "revenue", *contribution_exprs
    )


def product_performance(sales: Sales) -> DataFrame:
    """Return each product's totals, average revenue per priced order and unweighted average discount."""
    averages = {
        "average_order_value": ratio("revenue", "priced_orders"),
        "average_discount": ratio("discount_sum", "orders"),
    }
    product_totals = aggregate_measures(
        sales,
        *PRODUCT_COLUMNS,
        measures=[*MAIN_MEASURES, "priced_orders", "discount_sum"]
    )
    return product_totals.withColumns(averages).select(
        *PRODUCT_COLUMNS, *MAIN_MEASURES, *averages
    )
