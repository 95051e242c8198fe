"""Build the dashboard's overview, product, category and regional tables from one stored fact table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillroll.functions.columns import explode_records
from tillroll.operators.feeds import stack
from tillroll.plans.reporting import Reports, build_reports, aggregate_for_reports
from tillroll.reports import categories, kpis, periods, products, regions, summaries
from tillroll.reports.totals import PRODUCT_COLUMNS
from tillroll.sources.tables import publish_tables

_LOCATION_GRAIN = ("city", "category", "purchase_location")
_MONTH_GRAIN = ("year_month", "category")

# Unique key columns of each published table.
PAGE_KEYS = {
    "kpi_summary": ("kpi",),
    "executive_overview": (),
    "revenue_trend": ("year_month",),
    "revenue_by_category": ("category",),
    "revenue_by_city": ("city",),
    "top_products": ("place",),
    "units_by_product": ("product_id",),
    "product_contribution": PRODUCT_COLUMNS,
    "product_performance": PRODUCT_COLUMNS,
    "category_contribution": ("category",),
    "category_trends": ("category", "year_month"),
    "revenue_by_region": ("region_name",),
    "city_category_performance": ("city", "category"),
    "channel_by_city": ("city", "purchase_location"),
}


def publish_pages(
    fact: DataFrame, city_regions: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Atomically replace the dashboard tables. Scans the fact table once for customers and once for everything else."""
    reports: Reports = {
        "kpi_summary": (kpis.kpi_summary, PRODUCT_COLUMNS),
        "revenue_trend": (periods.revenue_trend, _MONTH_GRAIN),
        "revenue_by_category": (summaries.revenue_by_category, _MONTH_GRAIN),
        "revenue_by_city": (summaries.revenue_by_city, _LOCATION_GRAIN),
        "top_products": (products.top_products, PRODUCT_COLUMNS),
        "units_by_product": (products.units_by_product, PRODUCT_COLUMNS),
        "product_contribution": (products.product_contribution, PRODUCT_COLUMNS),
        "product_performance": (products.product_performance, PRODUCT_COLUMNS),
        "category_contribution": (categories.category_contribution, _MONTH_GRAIN),
        "category_trends": (categories.category_trends, _MONTH_GRAIN),
        "revenue_by_region": (
            partial(regions.revenue_by_region, city_regions=city_regions),
            _LOCATION_GRAIN,
        ),
        "city_category_performance": (
            regions.city_category_performance,
            _LOCATION_GRAIN,
        ),
        "channel_by_city": (regions.channel_by_city, _LOCATION_GRAIN),
    }
    tables = build_reports(aggregate_for_reports(fact, reports), reports) | {
        "executive_overview": kpis.executive_overview(fact)
    }
    return publish_tables(fact.sparkSession, tables, output_dir)


def unpivot_pages(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the dashboard tables to one row per cell, identified by report, key (as strings) and column name."""
    return stack(
        _unpivot_table(name, tables[name], key_columns)
        for name, key_columns in PAGE_KEYS.items()
    )


def _unpivot_table(
    report_name: str, table: DataFrame, key_columns: tuple[str, ...]
) -> DataFrame:
    def build_record(name: str, data_type: str) -> dict[str, object]:
        number, text = (
            (lit(None), col(name)) if data_type == "string" else (col(name), lit(None))
        )
        return {
            "column_name": name,
            "value_num": number.cast("double"),
            "value_text": text.cast("string"),
        }

    padded_keys = [
        *map(col, key_columns),
        *[lit(None)] * (len(PRODUCT_COLUMNS) - len(key_columns)),
    ]
    return table.select(
        lit(report_name).alias("report"),
        *[
            key.cast("string").alias(f"key_{index}")
            for index, key in enumerate(padded_keys, start=1)
        ],
        explode_records(
            build_record(name, data_type)
            for name, data_type in table.dtypes
            if name not in key_columns
        ),
    )
