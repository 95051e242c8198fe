"""Forecast monthly revenue per category from seasonality and growth.

Months are indexed by `month_number`. The input months for each prediction are selected once, from the monthly
totals across all categories. The prediction itself is then an aggregate over each category's months.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from tillroll.functions.columns import explode_records
from tillroll.functions.dates import month_label, month_number
from tillroll.functions.numbers import exact_total
from tillroll.reports.totals import AggregatedSales, aggregate_measures
from tillroll.sources.scratch import materialize

# Seasonality uses all prior years, with weights decaying by this factor per year.
YEARLY_DECAY = 0.8

# Number of recent months compared with the same months of prior years to estimate growth.
GROWTH_MONTHS = 6

# A category's growth is capped at this multiple of overall growth.
MAX_GROWTH_FACTOR = 3

# Months below this fraction of the order-weighted median order count are treated as data gaps or outlier dates.
GAP_THRESHOLD_RATIO = 0.1


def forecast_category_revenue(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Return a 'forecast' for the next ``horizon`` months and a 'backtest' on the last ``horizon``, per category.

    Each month is predicted from the same month of prior years, scaled by the growth since. Growth is the mean of
    category and overall growth, which stabilizes small categories. Without a comparable prior year, the prediction
    falls back to the recent monthly mean. The backtest only uses months before the backtest period.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("The horizon must be 1 to 12 months")
    monthly = materialize(
        aggregate_measures(sales, "category", "year_month").withColumn(
            "month", month_number("year_month")
        )
    )
    monthly_totals = aggregate_measures(AggregatedSales(monthly), "month").collect()
    latest_month = max((row.month for row in monthly_totals), default=0)

    predictions = []
    for kind, origin in (
        ("backtest", latest_month - horizon),
        ("forecast", latest_month),
    ):
        revenue_by_month = _get_active_month_revenue(
            [row for row in monthly_totals if row.month <= origin]
        )
        predictions += [
            {
                "month": month,
                "kind": kind,
                "actual_revenue": (
                    _sum_revenue_for_months([month]) if kind == "backtest" else None
                ),
                "predicted_revenue": greatest(
                    _build_forecast_expr(month, origin, revenue_by_month), lit(0.0)
                ),
            }
            for month in range(origin + 1, origin + horizon + 1)
        ]
    return (
        monthly.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(explode_records(predictions))
        .select(
            "category",
            month_label("month").alias("year_month"),
            "kind",
            "actual_revenue",
            "predicted_revenue",
        )
    )


def _get_active_month_revenue(monthly_totals: Sequence[Row]) -> dict[int, float]:
    """Return total revenue by month across all categories, excluding gap months."""
    counts = sorted(row.orders for row in monthly_totals)
    midpoint = sum(counts) / 2
    weighted_median = next(
        (
            count
            for count, cumsum in zip(counts, accumulate(counts))
            if cumsum >= midpoint
        ),
        0,
    )
    return {
        row.month: row.revenue
        for row in monthly_totals
        if row.orders >= GAP_THRESHOLD_RATIO * weighted_median
    }


def _sum_revenue_for_months(months: Sequence[int]) -> Column:
    return exact_total(when(col("month").isin(*months), col("revenue")))


def _weighted_revenue(weights: Mapping[int, float]) -> Column:
    weight = try_element_at(
        map_from_arrays(lit(list(weights)), lit(list(weights.values()))), "month"
    )
    return exact_total(col("revenue") * weight, places=8)


def _build_forecast_expr(
    month: int, origin: int, revenue_by_month: Mapping[int, float]
) -> Column:
    """Build the per-category forecast aggregate. ``revenue_by_month`` holds overall revenue up to ``origin``."""
    recent_months = [
        past
        for past in range(origin - GROWTH_MONTHS + 1, origin + 1)
        if past in revenue_by_month
    ]
    if not recent_months:
        return lit(0.0)
    recent_mean = _sum_revenue_for_months(recent_months) / len(recent_months)

    # Measure growth only on months that have a year-over-year comparison.
    comparable_months = [
        past for past in recent_months if past - 12 in revenue_by_month
    ]
    yearly_lags = range(12, month - min(revenue_by_month) + 1, 12)
    lags = [
        lag
        for lag in yearly_lags
        if all(past - lag in revenue_by_month for past in (*comparable_months, month))
    ]
    lag_weights = {lag: YEARLY_DECAY ** (lag // 12 - 1) for lag in lags}
    baseline_weights = {
        past - lag: weight
        for lag, weight in lag_weights.items()
        for past in comparable_months
    }
    overall_baseline = sum(
        revenue_by_month[past] * weight for past, weight in baseline_weights.items()
    )
    if overall_baseline <= 0:
        return recent_mean

    overall_growth = (
        sum(revenue_by_month[past] for past in comparable_months) / overall_baseline
    )
    baseline = _weighted_revenue(baseline_weights)
    growth = least(
        _sum_revenue_for_months(comparable_months) / baseline,
        lit(MAX_GROWTH_FACTOR * overall_growth),
    )
    same_month_revenue = _weighted_revenue(
        {month - lag: weight for lag, weight in lag_weights.items()}
    )
    seasonal_forecast = same_month_revenue * (growth + overall_growth) / 2
    return when(baseline > 0, seasonal_forecast).otherwise(recent_mean)
