"""Revenue over time. Windows run on monthly or daily aggregates, so their size is bounded by the date range."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, lag, month, quarter, to_date

from tillroll.functions.columns import explode_records
from tillroll.functions.numbers import exact_total, percent, round_half_even
from tillroll.reports.totals import Sales, share_of_total, aggregate_measures


def revenue_trend(sales: Sales) -> DataFrame:
    """Return monthly revenue, its change from the previous month with sales, and a running total."""
    month_window = Window.orderBy("year_month")
    prev_revenue = lag("revenue").over(month_window)
    revenue_change = round_half_even(col("revenue") - prev_revenue)
    trend_exprs = {
        "revenue_change": revenue_change,
        "change_pct": percent(revenue_change, prev_revenue),
        "running_revenue": exact_total("revenue", over=month_window),
    }
    return aggregate_measures(
        sales, "year_month", measures=["revenue", "orders"]
    ).withColumns(trend_exprs)


def compute_period_to_date_revenue(sales: DataFrame) -> DataFrame:
    """Compute daily revenue per city with month-, quarter-, year- and prior-year-to-date totals.

    Each day is emitted twice, once for its own year and once as the next year's prior-year value. A running sum
    then gives the prior-year total even if the same day had no sales that year.
    """
    dated_sales = sales.withColumn("sale_date", to_date("transaction_date"))
    year = F.year("sale_date")
    revenue = col("revenue")
    exploded = aggregate_measures(
        dated_sales, "city", "sale_date", measures=["revenue"]
    ).select(
        "city",
        "sale_date",
        quarter("sale_date").alias("quarter"),
        month("sale_date").alias("month"),
        day("sale_date").alias("day"),
        explode_records(
            [
                {"year": year, "revenue": revenue, "prior": None},
                {"year": year + 1, "revenue": None, "prior": revenue},
            ]
        ),
    )

    def sum_to_date(measure: str, *period_columns: str) -> Column:
        sort_columns = [
            part for part in ("quarter", "month", "day") if part not in period_columns
        ]
        period_window = Window.partitionBy("city", "year", *period_columns).orderBy(
            *sort_columns
        )
        return exact_total(measure, over=period_window)

    running_totals = {
        "month_to_date": sum_to_date("revenue", "quarter", "month"),
        "quarter_to_date": sum_to_date("revenue", "quarter"),
        "year_to_date": sum_to_date("revenue"),
        "prior_year_to_date": sum_to_date("prior"),
    }
    # Repartition by city and year so that all windows share one shuffle and one sort.
    with_totals = exploded.repartition("city", "year").withColumns(running_totals)
    return with_totals.filter("revenue IS NOT NULL").select(
        "city", "sale_date", "revenue", *running_totals
    )


def compute_revenue_by_payment_status(sales: DataFrame) -> DataFrame:
    """Break down revenue and orders by payment status within each month and payment method."""
    group_keys = ["year_month", "payment_method"]
    return (
        aggregate_measures(
            sales, *group_keys, "payment_status", measures=["revenue", "orders"]
        )
        .transform(share_of_total, "revenue", "revenue_pct", group_keys)
        .transform(share_of_total, "orders", "orders_pct", group_keys)
    )
