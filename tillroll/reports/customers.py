"""Distinct customer counts and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
)

from tillroll.functions.dates import month_number
from tillroll.functions.numbers import percent
from tillroll.reports.totals import build_rollup_aggregates, aggregate_measures

# A HyperLogLog sketch with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14


def customer_sketches(sales: DataFrame) -> DataFrame:
    """Return the exact order count and a HyperLogLog sketch of customer IDs per city and month."""
    return sales.groupBy("city", "year_month").agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
    )


def estimate_customer_counts(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into orders and approximate distinct customers per city for each month, year and 'all'."""
    periods = array("year_month", substring("year_month", 1, 4), lit("all"))
    approx_customers = hll_sketch_estimate(hll_union_agg("customers"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("city", "period")
        .agg(
            F.sum("orders").alias("orders"), approx_customers.alias("approx_customers")
        )
    )


def compute_customer_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by month of first purchase.

    Sales are aggregated by customer and month first, so even the largest account's window has one row per month.
    """
    cohorts = (
        aggregate_measures(sales, "customer_id", "year_month", measures=["revenue"])
        .withColumn(
            "cohort_month", F.min("year_month").over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "months_since", month_number("year_month") - month_number("cohort_month")
        )
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("customers"), *build_rollup_aggregates("revenue"))
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention_pct", percent("customers", "cohort_size"))
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_size",
        "retention_pct",
        "revenue",
    )
