"""Category contribution, trend and revenue bridge reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, struct, when

from tillroll.functions.dates import month_number
from tillroll.functions.numbers import exact_total, ratio, total
from tillroll.reports.totals import Sales, share_of_total, aggregate_measures


def category_contribution(sales: Sales) -> DataFrame:
    """Return each category's percentage of total revenue, orders and units."""
    return (
        aggregate_measures(sales, "category")
        .transform(share_of_total, "revenue", "revenue_pct", places=2)
        .transform(share_of_total, "orders", "orders_pct", places=2)
        .transform(share_of_total, "units_sold", "units_pct", places=2)
    )


def category_trends(sales: Sales) -> DataFrame:
    """Return each category's monthly revenue and share, with its revenue one and twelve calendar months earlier."""
    category_window = Window.partitionBy("category").orderBy(month_number("year_month"))

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(category_window.rangeBetween(-months, -months))

    return (
        aggregate_measures(
            sales, "category", "year_month", measures=["revenue", "orders"]
        )
        .transform(share_of_total, "revenue", "month_share_pct", within=["year_month"])
        .withColumns(
            {
                "previous_month_revenue": lag_revenue(1),
                "previous_year_revenue": lag_revenue(12),
            }
        )
    )


def build_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into four additive effects.

    For products sold in both years, ``volume_effect`` is the change in units at the previous year's revenue per
    unit, and ``price_effect`` is the remainder, including discounts. Other products count toward ``new_products``
    or ``lost_products``. A category sold in only one of the years has 0 for the other, so a year's rows sum to the
    total change. A year is reported only if both it and the previous year have sales. Unpriced sales are excluded.
    """
    yearly_totals = aggregate_measures(
        sales.filter("revenue IS NOT NULL"), "category", "product_id", "year"
    )
    # Emit each product-year twice: once for its own year and once as the next year's baseline.
    years_ago = col("years_ago")
    measures = struct("revenue", "units_sold")
    year_pairs = (
        yearly_totals.withColumn("years_ago", explode(lit([0, 1])))
        .groupBy("category", "product_id", (col("year") + years_ago).alias("year"))
        .agg(
            F.max(when(years_ago == 0, measures)).alias("now"),
            F.max(when(years_ago == 1, measures)).alias("before"),
        )
    )
    current, previous = col("now"), col("before")
    volume_effect = total(
        (current.units_sold - previous.units_sold)
        * ratio(previous.revenue, previous.units_sold)
    )
    bridge = year_pairs.groupBy("category", "year").agg(
        exact_total(previous.revenue).alias("previous_revenue"),
        volume_effect.alias("volume_effect"),
        (exact_total(current.revenue - previous.revenue) - volume_effect).alias(
            "price_effect"
        ),
        exact_total(when(previous.isNull(), current.revenue)).alias("new_products"),
        exact_total(when(current.isNull(), -previous.revenue)).alias("lost_products"),
        exact_total(current.revenue).alias("revenue"),
        count(previous).alias("sold_before"),
        count(current).alias("sold_now"),
    )
    year_window = Window.partitionBy("year")
    has_both_years = (
        least(
            F.max("sold_before").over(year_window), F.max("sold_now").over(year_window)
        )
        > 0
    )
    return (
        bridge.withColumn("has_both", has_both_years)
        .filter("has_both")
        .drop("sold_before", "sold_now", "has_both")
    )
