"""Additive measures and aggregation helpers shared by all reports."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, isnotnull, lit, when

from tillroll.functions.columns import ColumnOrName
from tillroll.functions.numbers import exact_total, percent, total
from tillroll.sources.scratch import materialize

PRODUCT_COLUMNS = ("product_id", "product_name", "category")

Grain = tuple[str, ...]


@dataclass(frozen=True)
class AggregatedSales:
    """Fine-grained `aggregate_measures` output, used in place of the fact table so reports can share one scan."""

    rows: DataFrame


Sales = DataFrame | AggregatedSales


def _channel_revenue(channel: str) -> Column:
    return when(col("purchase_location") == channel, col("revenue"))


def _fractional_quantity() -> Column:
    """Return the fractional part of the quantity as a decimal, since ten doubles of 0.1 sum to just under 1."""
    return when(
        col("quantity") % 1 != 0,
        (col("quantity").cast("decimal(38, 18)") % 1).cast("decimal(38, 18)"),
    )


# The row-level expression to sum for each measure.
MEASURES: dict[str, Callable[[], Column]] = {
    "revenue": lambda: col("revenue"),
    "orders": lambda: lit(1),
    "units_sold": lambda: col("quantity"),
    "whole_units": lambda: col("quantity") - col("quantity") % 1,
    "unit_fractions": _fractional_quantity,
    "priced_orders": lambda: isnotnull("revenue").cast("int"),
    "discount_sum": lambda: col("discount"),
    "discount_value": lambda: col("price") * col("quantity") * col("discount"),
    "online_revenue": lambda: _channel_revenue("online"),
    "offline_revenue": lambda: _channel_revenue("offline"),
}
MAIN_MEASURES = ("revenue", "orders", "units_sold")

# The decimal scale used to sum each monetary measure exactly.
_MONEY_SCALES = {
    "revenue": 2,
    "online_revenue": 2,
    "offline_revenue": 2,
    "discount_value": 8,
}


def aggregate_measures(
    sales: Sales, *keys: str, measures: Sequence[str] = MAIN_MEASURES
) -> DataFrame:
    """Group by the keys and sum the requested `MEASURES`. Spark prunes any that a report does not use."""
    if isinstance(sales, AggregatedSales):
        return sales.rows.groupBy(*keys).agg(*build_rollup_aggregates(*measures))
    return sales.groupBy(*keys).agg(
        *[_sum(name, MEASURES[name]()) for name in measures]
    )


def build_rollup_aggregates(*measures: str) -> list[Column]:
    """Build the expressions that roll the given `aggregate_measures` columns up to a coarser grain."""
    return [_sum(name, name) for name in measures]


def materialize_aggregates(
    fact_df: DataFrame, grains: Iterable[Grain]
) -> dict[Grain, AggregatedSales]:
    """Materialize all `MEASURES` at each grain in a single scan of the fact table."""
    grains = list(dict.fromkeys(grains))
    keys = list(dict.fromkeys(key for grain in grains for key in grain))
    agg_exprs = [_sum(name, build_expr()) for name, build_expr in MEASURES.items()]
    agg_df = materialize(
        fact_df.groupingSets(grains, *keys).agg(
            F.grouping_id().alias("grain"), *agg_exprs
        ),
        split_by="grain",
    )

    def grouping_id(grain: Grain) -> int:
        return sum(2**bit for bit, key in enumerate(reversed(keys)) if key not in grain)

    return {
        grain: AggregatedSales(
            agg_df.filter(f"grain = {grouping_id(grain)}").select(*grain, *MEASURES)
        )
        for grain in grains
    }


def _sum(measure: str, expr: ColumnOrName) -> Column:
    return (
        exact_total(expr, _MONEY_SCALES[measure])
        if measure in _MONEY_SCALES
        else total(expr)
    ).alias(measure)


def share_of_total(
    summary: DataFrame,
    measure: str,
    name: str,
    within: Sequence[str] = (),
    places: int | None = None,
) -> DataFrame:
    """Add each row's percentage of the measure's total, overall or ``within`` groups; null if the total is 0.

    Intended for low-cardinality dimensions such as category. Products need a running aggregate instead.
    """
    window = Window.partitionBy(*within)
    is_monetary = measure in _MONEY_SCALES
    group_total = (
        exact_total(measure, _MONEY_SCALES[measure], window)
        if is_monetary
        else F.sum(measure).over(window)
    )
    return summary.withColumn(name, percent(measure, group_total, places))


def sort_by_key(report_df: DataFrame, *keys: str) -> DataFrame:
    """Sort by the keys in ascending order, nulls last."""
    return report_df.orderBy(*map(asc_nulls_last, keys))


def revenue_rank_order(*keys: str) -> list[Column]:
    """Return the sort order for all rankings: revenue descending, with the keys as tiebreakers, nulls last."""
    return [desc("revenue"), *map(asc_nulls_last, keys)]


def sort_by_revenue(report_df: DataFrame, *keys: str) -> DataFrame:
    """Sort by `revenue_rank_order`."""
    return report_df.orderBy(*revenue_rank_order(*keys))
