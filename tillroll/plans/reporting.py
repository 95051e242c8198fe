"""Build and publish the eight summary tables from a persisted fact table."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from tillroll.functions.numbers import exact_total
from tillroll.operators.feeds import stack
from tillroll.reports import summaries
from tillroll.reports.kpis import kpi_summary
from tillroll.reports.totals import (
    PRODUCT_COLUMNS,
    Grain,
    Sales,
    AggregatedSales,
    materialize_aggregates,
)
from tillroll.session import run_concurrently
from tillroll.sources.tables import publish_tables

KPI_TABLE = "KPI_Summary"
MATRIX_TABLE = "City_Category_Matrix"

# Aggregation grains in addition to the product grain. Each summary is derived from a single grain.
MARKET_GRAIN = ("city", "category")
TRADE_GRAIN = ("year_month", "purchase_location", "payment_method")

# Maps each table name to its report function and the grain of its input aggregate.
Reports = Mapping[str, tuple[Callable[[Sales], DataFrame], Grain]]

SUMMARIES: Reports = {
    KPI_TABLE: (kpi_summary, PRODUCT_COLUMNS),
    "Revenue_by_Category": (summaries.revenue_by_category, MARKET_GRAIN),
    "Revenue_by_City": (summaries.revenue_by_city, MARKET_GRAIN),
    "Revenue_by_Product": (summaries.revenue_by_product, PRODUCT_COLUMNS),
    "Revenue_by_Channel": (summaries.revenue_by_channel, TRADE_GRAIN),
    "Revenue_by_Payment": (summaries.revenue_by_payment, TRADE_GRAIN),
    "Monthly_Revenue": (summaries.monthly_revenue, TRADE_GRAIN),
    MATRIX_TABLE: (summaries.city_category_matrix, MARKET_GRAIN),
}

# The column used as the row label in each grouped summary.
_LABEL_COLUMNS = {
    "Revenue_by_Category": "category",
    "Revenue_by_City": "city",
    "Revenue_by_Product": "product_name",
    "Revenue_by_Channel": "purchase_location",
    "Revenue_by_Payment": "payment_method",
    "Monthly_Revenue": "year_month",
}


def aggregate_for_reports(
    fact: DataFrame, reports: Reports = SUMMARIES
) -> dict[Grain, AggregatedSales]:
    """Compute the aggregates required by the reports in one pass over a persisted fact table."""
    return materialize_aggregates(fact, (grain for _, grain in reports.values()))


def build_reports(
    aggregates: Mapping[Grain, AggregatedSales], reports: Reports = SUMMARIES
) -> dict[str, DataFrame]:
    """Build the reports from the output of `aggregate_for_reports`, keyed by table name."""
    spark = next(iter(aggregates.values())).rows.sparkSession
    return run_concurrently(
        spark,
        {
            name: partial(report, aggregates[grain])
            for name, (report, grain) in reports.items()
        },
    )


def publish_reports(fact: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite and return the eight summaries using a persisted fact table, without rereading the feeds."""
    return publish_tables(
        fact.sparkSession, build_reports(aggregate_for_reports(fact)), output_dir
    )


def union_summaries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the six grouped summaries, identifying each row by ``report`` and ``label``."""
    combined = stack(
        tables[name]
        .withColumnRenamed(label, "label")
        .withColumn("report", lit(name.lower()))
        for name, label in _LABEL_COLUMNS.items()
    )
    return combined.select(
        "report", "label", "product_id", "category", "revenue", "orders", "units_sold"
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each published table's row count and total revenue. Revenue must match across all tables that have it."""
    return stack(_compute_table_totals(name, table) for name, table in tables.items())


def _compute_table_totals(name: str, table: DataFrame) -> DataFrame:
    row_count = count("*")
    if name == KPI_TABLE:
        table = table.withColumn(
            "revenue", when(col("kpi") == "Total Revenue", col("value_num"))
        )
    elif name == MATRIX_TABLE:
        table = summaries.unpivot_matrix(table)
        row_count = count_distinct(struct("city"))
    revenue = exact_total("revenue") if "revenue" in table.columns else lit(None)
    return table.agg(
        lit(name).alias("table_name"),
        row_count.alias("row_count"),
        revenue.cast("double").alias("revenue"),
    )
