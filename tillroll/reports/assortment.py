"""Product assortment reports: like-for-like price index and dormant products.

Sales are aggregated to one row per product and month first, so window sizes are bounded by the number of months.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    lead,
    ln,
    row_number,
    to_date,
    when,
    zeroifnull,
)

from tillroll.functions.dates import month_number
from tillroll.functions.numbers import exact_total
from tillroll.operators.running import running_aggregate
from tillroll.reports.totals import build_rollup_aggregates
from tillroll.sources.scratch import materialize


def compute_like_for_like_price_index(
    sales: DataFrame, outlier_factor: float = 3.0
) -> DataFrame:
    """Compute a chained monthly price index per category that is unaffected by changes in product mix.

    A product's monthly price is the lower median of its positive prices. ``price_ratio`` is the geometric mean of
    the ratios to the previous calendar month. A change by a factor above ``outlier_factor`` is excluded as a likely
    decimal point error. The index starts at 100 and is carried forward through months without a ratio.
    """
    group_keys = ["category", "product_id", "year_month"]
    price_counts = sales.filter("price > 0").groupBy(*group_keys, "price").count()
    medians = (
        running_aggregate(
            price_counts, "sum", ["count"], order_by=["price"], group_by=group_keys
        )
        .filter("2 * running_count >= total_count")
        .groupBy(*group_keys)
        .agg(F.min("price").alias("price"))
    )
    prev_month_window = (
        Window.partitionBy("category", "product_id")
        .orderBy(month_number("year_month"))
        .rangeBetween(-1, -1)
    )
    price = col("price")
    prev_price = col("earlier")
    is_outlier = (price > outlier_factor * prev_price) | (
        prev_price > outlier_factor * price
    )
    cumulative_log_ratio = F.sum(zeroifnull("log_ratio")).over(
        Window.partitionBy("category").orderBy("year_month")
    )
    return (
        medians.withColumn("earlier", F.max("price").over(prev_month_window))
        .groupBy("category", "year_month")
        .agg(
            count_if(~is_outlier).alias("matched_products"),
            count_if(is_outlier).alias("excluded_products"),
            avg(when(~is_outlier, ln(price / prev_price))).alias("log_ratio"),
        )
        .withColumns(
            {
                "price_ratio": exp("log_ratio"),
                "price_index": 100 * exp(cumulative_log_ratio),
            }
        )
        .drop("log_ratio")
    )


def find_dormant_products(
    sales: DataFrame, min_active_months: int = 6, min_inactive_months: int = 2
) -> DataFrame:
    """Find each product's long monthly sales streaks that were followed by a gap, which may indicate a stock-out.

    Months with no sales at all are ignored, so an outage neither ends a streak nor extends a gap. ``resumed_date``
    is the date of the product's next sale, or null if it is still dormant.
    """
    sale_date = to_date("transaction_date")
    monthly_totals = materialize(
        sales.groupBy("product_id", "year_month").agg(
            count("*").alias("orders"),
            exact_total("revenue").alias("revenue"),
            F.min(sale_date).alias("first_day"),
            F.max(sale_date).alias("last_day"),
        )
    )
    # Number months backward from the latest. This unpartitioned window has only one row per month.
    months_left = row_number().over(Window.orderBy(desc("year_month"))) - 1
    months = broadcast(
        monthly_totals.select("year_month")
        .distinct()
        .withColumn("months_left", months_left)
    )
    streak_id = col("months_left") + row_number().over(
        Window.partitionBy("product_id").orderBy("year_month")
    )
    streaks = (
        monthly_totals.join(months, "year_month")
        .withColumn("run", streak_id)
        .groupBy("product_id", "run")
        .agg(
            F.min("year_month").alias("first_month"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_sale_date"),
            count("*").cast("int").alias("steady_months"),
            F.min("months_left").alias("months_left"),
            *build_rollup_aggregates("orders", "revenue"),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("first_month")
    months_from_next_streak = lead(
        col("months_left") + col("steady_months"), default=0
    ).over(product_window)
    return streaks.select(
        "product_id",
        "first_month",
        "last_sale_date",
        "steady_months",
        (col("months_left") - months_from_next_streak).alias("silent_months"),
        "orders",
        "revenue",
        lead("first_day").over(product_window).alias("resumed_date"),
    ).filter(
        (col("steady_months") >= min_active_months)
        & (col("silent_months") >= min_inactive_months)
    )
