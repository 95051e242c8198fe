"""Headline sales KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, struct, when

from tillroll.functions.columns import explode_records, alias_columns
from tillroll.functions.numbers import (
    exact_total,
    percent,
    ratio,
    round_half_even,
    total,
)
from tillroll.reports.totals import (
    MEASURES,
    Sales,
    build_rollup_aggregates,
    aggregate_measures,
)

# Maps each published KPI label to its `compute_kpis` column, in display order.
KPI_LABELS = {
    "Total Revenue": "total_revenue",
    "Total Orders": "total_orders",
    "Average Order Value": "average_order_value",
    "Total Units Sold": "total_units",
    "Average Discount Rate": "average_discount",
    "Total Discount Value": "total_discount_value",
    "Online Revenue": "online_revenue",
    "Offline Revenue": "offline_revenue",
    "Online Revenue %": "online_revenue_pct",
    "Offline Revenue %": "offline_revenue_pct",
    "Top Selling Product": "top_product",
    "Top Product Revenue": "top_product_revenue",
}


def compute_kpis(sales: Sales) -> DataFrame:
    """Compute all KPIs in a single pass over the sales and return them as one row of typed columns.

    The top product is the product name with the highest revenue across IDs; ties are broken by ascending name.
    """
    rank_key = struct(-col("revenue"), "product_name", "revenue")
    grand_totals = aggregate_measures(
        sales, "product_name", measures=list(MEASURES)
    ).agg(
        *build_rollup_aggregates(*MEASURES),
        F.min(when(isnotnull("product_name"), rank_key)).alias("best"),
    )
    kpi_exprs = {
        "total_revenue": col("revenue"),
        "total_orders": col("orders"),
        "average_order_value": ratio("revenue", "priced_orders", places=2),
        "total_units": col("whole_units") + floor("unit_fractions"),
        "average_discount": ratio("discount_sum", "orders", places=4),
        "total_discount_value": round_half_even("discount_value"),
        "online_revenue": col("online_revenue"),
        "offline_revenue": col("offline_revenue"),
        "online_revenue_pct": percent("online_revenue", "revenue", places=2),
        "offline_revenue_pct": percent("offline_revenue", "revenue", places=2),
        "top_product": col("best.product_name"),
        "top_product_revenue": col("best.revenue"),
    }
    return grand_totals.select(*alias_columns(kpi_exprs))


def kpi_summary(sales: Sales) -> DataFrame:
    """Return the KPIs as twelve labelled rows, with the product name in ``value_text`` and numbers in ``value_num``."""

    def build_record(label: str, column: str) -> dict[str, object]:
        if column == "top_product":
            return {"kpi": label, "value_num": None, "value_text": col(column)}
        return {
            "kpi": label,
            "value_num": col(column).cast("double"),
            "value_text": None,
        }

    return compute_kpis(sales).select(
        explode_records(
            build_record(label, column) for label, column in KPI_LABELS.items()
        )
    )


def executive_overview(sales: Sales) -> DataFrame:
    """Return one row with revenue, orders, exact distinct customers and average revenue per priced order."""
    return aggregate_measures(
        sales, "customer_id", measures=["revenue", "orders", "priced_orders"]
    ).agg(
        exact_total("revenue").alias("total_revenue"),
        total("orders").alias("total_orders"),
        count("customer_id").alias("total_customers"),
        ratio(exact_total("revenue"), F.sum("priced_orders"), places=2).alias(
            "average_order_value"
        ),
    )
