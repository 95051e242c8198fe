"""Track restatements of published figures caused by fact table changes and late-arriving sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    datediff,
    isnull,
    struct,
    to_date,
    when,
    xxhash64,
)

from tillroll import schemas
from tillroll.functions.columns import (
    explode_records,
    is_distinct_from,
    first_matching_label,
    null_bitmask,
)
from tillroll.functions.numbers import exact_total, percent
from tillroll.operators.sieve import bloom_filter_by_keys
from tillroll.reports.totals import aggregate_measures

# Business attributes of a sale. The other fact columns are derived from these or only identify the source feed.
SALE_DETAILS = sorted(
    name
    for name in schemas.SALE_SCHEMA.names
    if name not in ("transaction_id", "email", "phone")
)


def compare_facts(
    old_df: DataFrame, new_df: DataFrame, compare_columns: Sequence[str] = SALE_DETAILS
) -> DataFrame:
    """Return the 'added', 'removed' and 'changed' sales, with their old and new month and revenue.

    For a changed sale, ``changed_columns`` lists the ``compare_columns`` that differ.
    """
    sale_struct = struct(*dict.fromkeys([*compare_columns, "year_month", "revenue"]))
    joined_df = old_df.select("transaction_id", sale_struct.alias("old")).join(
        new_df.select("transaction_id", sale_struct.alias("new")),
        "transaction_id",
        "full",
    )
    change_type = first_matching_label(
        {"added": isnull("old"), "removed": isnull("new")}, otherwise="changed"
    )
    changed_columns = concat_ws(
        ",",
        *[
            when(is_distinct_from(f"old.{name}", f"new.{name}"), name)
            for name in compare_columns
        ],
    )
    return joined_df.filter(is_distinct_from("old", "new")).select(
        "transaction_id",
        change_type.alias("change"),
        when(change_type == "changed", changed_columns).alias("changed_columns"),
        col("old.year_month").alias("old_month"),
        col("new.year_month").alias("new_month"),
        col("old.revenue").alias("old_revenue"),
        col("new.revenue").alias("new_revenue"),
    )


def compare_refreshes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Run `compare_facts` on all columns of two stored fact tables, so source feed changes are detected too.

    Most sales are unchanged. They are filtered out using a 128-bit row hash, so only the remaining rows are
    shuffled in full and compared column by column.
    """
    column_renames = {"change": "status", "changed_columns": "differing_columns"}
    compare_columns = sorted(set(schemas.FACT_SCHEMA.names) - {"transaction_id"})
    changed_ids_df = _find_changed_ids(old_df, new_df, compare_columns)
    changes_df = compare_facts(
        bloom_filter_by_keys(old_df, changed_ids_df, "transaction_id"),
        bloom_filter_by_keys(new_df, changed_ids_df, "transaction_id"),
        compare_columns,
    )
    return changes_df.withColumnsRenamed(
        column_renames | {"old_month": "old_year_month", "new_month": "new_year_month"}
    )


def restated_months(changes_df: DataFrame) -> DataFrame:
    """Aggregate the output of `compare_facts` into each affected month's revenue ``net_change``, split by cause.

    Revenue is ``added`` or ``removed`` when a sale is inserted or deleted, ``moved`` in or out when a sale's
    date changes to another month, and ``corrected`` when a sale is updated within the same month.
    """
    cause = first_matching_label(
        {
            "added": col("change") == "added",
            "removed": col("change") == "removed",
            "moved": col("old_month") != col("new_month"),
        },
        otherwise="corrected",
    )
    reversal_entry = {
        "year_month": col("old_month"),
        "orders": -1,
        "amount": -col("old_revenue"),
    }
    new_entry = {
        "year_month": col("new_month"),
        "orders": 1,
        "amount": col("new_revenue"),
    }

    def sum_for_cause(name: str) -> Column:
        return exact_total(when(col("cause") == name, col("amount"))).alias(name)

    return (
        changes_df.select(
            cause.alias("cause"), explode_records([reversal_entry, new_entry])
        )
        .filter("year_month IS NOT NULL")
        .groupBy("year_month")
        .agg(
            F.sum("orders").alias("net_orders"),
            exact_total("amount").alias("net_change"),
            *map(sum_for_cause, ("added", "removed", "moved", "corrected")),
        )
    )


def delivery_delays(delivered_sales_df: DataFrame) -> DataFrame:
    """Aggregate sales by source and arrival delay in days, with the cumulative percentage of orders received.

    This shows how long to wait before treating a period's figures as final. Requires a ``received_at`` column.
    """
    days_late = datediff(to_date("received_at"), to_date("transaction_date"))
    delays_df = aggregate_measures(
        delivered_sales_df.withColumn("days_late", days_late), "source", "days_late"
    )
    source_window = Window.partitionBy("source")
    arrived_pct = percent(
        F.sum("orders").over(source_window.orderBy("days_late")),
        F.sum("orders").over(source_window),
    )
    return delays_df.select(
        "source", "days_late", "orders", "revenue", arrived_pct.alias("arrived_pct")
    )


def _find_changed_ids(
    old_df: DataFrame, new_df: DataFrame, compare_columns: Sequence[str]
) -> DataFrame:
    """Return the transaction IDs that exist in only one fact table or whose row hashes differ."""
    # Spark's hash functions skip nulls, so include a bitmask of the null columns in the hash.
    null_mask = null_bitmask(compare_columns)
    hash_high = xxhash64(null_mask, *compare_columns)
    hash_low = xxhash64(*compare_columns, null_mask)
    joined_df = old_df.select(
        "transaction_id", hash_high.alias("old_high"), hash_low.alias("old_low")
    ).join(
        new_df.select(
            "transaction_id", hash_high.alias("new_high"), hash_low.alias("new_low")
        ),
        "transaction_id",
        "full",
    )
    return joined_df.filter(
        is_distinct_from("old_high", "new_high")
        | is_distinct_from("old_low", "new_low")
    ).select("transaction_id")
