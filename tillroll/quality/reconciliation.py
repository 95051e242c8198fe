"""Reconcile individual transactions across source systems and later deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    nullif,
    to_date,
    when,
)

from tillroll import schemas
from tillroll.functions.columns import is_distinct_from, first_matching_label
from tillroll.functions.dates import parse_date
from tillroll.functions.text import title_case
from tillroll.operators.cleaning import standard_text
from tillroll.operators.dedup import dedup_keep_first
from tillroll.reports.totals import aggregate_measures

COMPARED_COLUMNS = sorted(
    [
        "customer_id",
        "product_id",
        "transaction_date",
        *schemas.NUMERIC_COLUMNS,
        *schemas.LABEL_COLUMNS,
    ]
)


def reconcile_feeds(first_feed: DataFrame, second_feed: DataFrame) -> DataFrame:
    """Report which feeds contain each transaction and which columns differ between their first rows for it.

    Text is compared after cleaning and dates by day, so formatting alone is not a conflict. Nulls are not imputed.
    """
    joined = _first_rows(first_feed, 1).join(
        _first_rows(second_feed, 2), "transaction_id", "full"
    )
    in_both = isnotnull("row_no_1") & isnotnull("row_no_2")
    differing_cols = concat_ws(
        ",", *[when(_has_conflict(name), name) for name in COMPARED_COLUMNS]
    )
    status = first_matching_label(
        {
            "only_feed1": isnull("row_no_2"),
            "only_feed2": isnull("row_no_1"),
            "agree": col("differing") == "",
        },
        otherwise="conflict",
    )
    return joined.withColumn("differing", when(in_both, differing_cols)).select(
        "transaction_id",
        "row_no_1",
        "row_no_2",
        status.alias("status"),
        nullif("differing", lit("")).alias("differing_columns"),
    )


def payment_settlements(fact: DataFrame, latest_deliveries: DataFrame) -> DataFrame:
    """Aggregate orders and revenue for redelivered sales in the fact table by published and latest payment status.

    ``latest_deliveries`` must have at most one raw row per transaction.
    """
    latest_statuses = latest_deliveries.select(
        "transaction_id", title_case("payment_status").alias("latest_status")
    )
    redelivered = fact.join(latest_statuses, "transaction_id")
    return aggregate_measures(
        redelivered, "payment_status", "latest_status", measures=["orders", "revenue"]
    )


def _first_rows(feed: DataFrame, suffix: int) -> DataFrame:
    deduped = dedup_keep_first(
        feed.filter("transaction_id IS NOT NULL"), "transaction_id", ["row_no"]
    )
    return deduped.select(
        "transaction_id",
        *[
            col(name).alias(f"{name}_{suffix}")
            for name in ("row_no", *COMPARED_COLUMNS)
        ],
    )


def _has_conflict(name: str) -> Column:
    """Check whether a column differs between feeds. Raw values are compared first, so only mismatches are cleaned."""
    left = col(f"{name}_1")
    right = col(f"{name}_2")
    if name == "transaction_date":
        return is_distinct_from(left, right) & is_distinct_from(
            to_date(parse_date(left)), to_date(parse_date(right))
        )
    if name in schemas.LABEL_COLUMNS:
        return is_distinct_from(left, right) & is_distinct_from(
            standard_text(name, left), standard_text(name, right)
        )
    return is_distinct_from(left, right)
