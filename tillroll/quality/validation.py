"""Data quality checks that validate a curated fact table for reporting."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    sort_array,
    to_date,
    xxhash64,
)

from tillroll.functions import contacts
from tillroll.functions.columns import (
    ColumnOrName,
    is_distinct_from,
    alias_columns,
    sum_of,
)
from tillroll.functions.contacts import (
    EMAIL_IN_TEXT,
    EMAIL_MASK,
    PHONE_IN_TEXT,
    PHONE_MASK,
)
from tillroll.functions.numbers import exact_total, ratio, total
from tillroll.operators.cleaning import has_fault
from tillroll.operators.feeds import stack
from tillroll.operators.ranking import top_n_per_group
from tillroll.sources.scratch import materialize

# A fact table passes validation if all of these counts are 0.
_FAILURE_METRICS = (
    "duplicate_ids",
    "incomplete_rows",
    "bad_quantities",
    "unmasked_emails",
    "unmasked_phones",
)

# Output columns of `validate_curated` and `value_ranges` (excluding source), respectively.
CHECK_METRICS = (
    *(
        "row_count",
        "column_count",
        "null_cells",
        "duplicate_ids",
        "bad_quantities",
        "total_revenue",
    ),
    *(
        "first_date",
        "last_date",
        "cities",
        "categories",
        "unmasked_emails",
        "unmasked_phones",
        "passed",
    ),
)
RANGE_METRICS = (
    *("orders", "first_date", "last_date", "min_quantity", "max_quantity"),
    *("total_revenue", "min_revenue", "max_revenue", "avg_revenue"),
)

# Maps a measure name to (aggregate function, row-level expression). The function must support re-aggregation.
Measures = Mapping[str, tuple[Callable[[ColumnOrName], Column], ColumnOrName]]


class ValidationError(Exception):
    """Raised when a table fails validation and is not published."""


def validate_curated(fact_df: DataFrame) -> DataFrame:
    """Return one row of validation metrics and a ``passed`` flag for any table with the fact columns.

    Validation fails on a duplicate or missing ID, a missing date, a non-positive quantity or an unmasked
    contact. Every row counts as unmasked if the table lacks a masked column or still has the raw one.
    Other nulls are counted but do not fail validation.
    """
    return describe_fact(fact_df).select(*CHECK_METRICS)


def describe_fact(fact_df: DataFrame) -> DataFrame:
    """Compute `CHECK_METRICS` and `RANGE_METRICS` as a single row, using one full scan and one ID-only scan."""
    count_exprs = {
        "null_cells": sum_of(
            isnull(f"`{name}`").cast("int") for name in fact_df.columns
        ),
        "incomplete_rows": has_fault("missing_key") | has_fault("invalid_date"),
        "bad_quantities": has_fault("invalid_quantity"),
        **_unmasked_conditions(fact_df),
    }
    measures = {
        name: (total, expr.cast("int")) for name, expr in count_exprs.items()
    } | _range_measures()
    summary_df = _aggregate_measures(fact_df, measures, "city", "category").agg(
        *_rollup_exprs(measures),
        sort_array(collect_set("city")).alias("cities"),
        sort_array(collect_set("category")).alias("categories"),
    )
    id_count_df = (
        fact_df.select("transaction_id")
        .distinct()
        .agg(count("*").alias("distinct_ids"))
    )
    derived_columns = {
        "row_count": col("orders"),
        "column_count": lit(len(fact_df.columns)),
        "duplicate_ids": col("orders") - col("distinct_ids"),
        "avg_revenue": ratio("total_revenue", "priced_orders"),
    }
    return (
        _combine_single_rows(summary_df, id_count_df)
        .withColumns(derived_columns)
        .withColumn("passed", greatest(*_FAILURE_METRICS) == 0)
    )


def count_unmasked_contacts(df: DataFrame) -> DataFrame:
    """Return one row with the total counts of unmasked emails and phone numbers."""
    return df.agg(
        *[
            count_if(is_unmasked).alias(name)
            for name, is_unmasked in _unmasked_conditions(df).items()
        ]
    )


def find_contact_leaks(fact_df: DataFrame) -> DataFrame:
    """Return sales whose customer name contains an email or phone number, with those values masked."""
    customer_name = col("customer_name")
    email_masked_name = contacts.mask_emails_in(customer_name)
    return fact_df.filter(
        customer_name.contains("@") | customer_name.rlike(PHONE_IN_TEXT)
    ).select(
        "transaction_id",
        regexp_count(customer_name, lit(EMAIL_IN_TEXT)).alias("emails_found"),
        regexp_count(email_masked_name, lit(PHONE_IN_TEXT)).alias("phones_found"),
        contacts.mask_phones_in(email_masked_name).alias("customer_name_masked"),
    )


def value_ranges(fact_df: DataFrame) -> DataFrame:
    """Compute order counts, date and quantity ranges and revenue statistics per source, plus an 'all' row."""
    measures = _range_measures()
    per_source_df = _aggregate_measures(fact_df, measures, "source")
    return (
        per_source_df.unionByName(
            per_source_df.agg(*_rollup_exprs(measures)).withColumn("source", lit("all"))
        )
        .withColumn("avg_revenue", ratio("total_revenue", "priced_orders"))
        .select("source", *RANGE_METRICS)
    )


def audit_sample(
    fact_df: DataFrame, rows_per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a sample of sales for manual review, stratified evenly by source and month.

    The sales with the smallest ID hashes are selected, so the sample is deterministic.
    """
    strata_columns = ["source", "year_month"]
    detail_columns = (
        "product_id",
        "product_name",
        "transaction_date",
        "price",
        "quantity",
        "discount",
        "revenue",
    )
    sales_df = materialize(
        fact_df.select("transaction_id", *strata_columns, *detail_columns)
    )
    stratum_sizes_df = sales_df.groupBy(*strata_columns).agg(
        count("*").alias("stratum_rows")
    )
    sample_df = top_n_per_group(
        sales_df,
        strata_columns,
        [xxhash64(lit(seed), "transaction_id"), "transaction_id"],
        rows_per_stratum,
    )
    return sample_df.join(stratum_sizes_df, strata_columns).select(
        "transaction_id", *strata_columns, "stratum_rows", *detail_columns
    )


def _range_measures() -> Measures:
    return {
        "orders": (total, lit(1)),
        "first_date": (F.min, to_date("transaction_date")),
        "last_date": (F.max, to_date("transaction_date")),
        "min_quantity": (F.min, "quantity"),
        "max_quantity": (F.max, "quantity"),
        "total_revenue": (exact_total, "revenue"),
        "min_revenue": (F.min, "revenue"),
        "max_revenue": (F.max, "revenue"),
        "priced_orders": (total, isnotnull("revenue").cast("int")),
    }


def _aggregate_measures(
    fact_df: DataFrame, measures: Measures, *group_keys: str
) -> DataFrame:
    return fact_df.groupBy(*group_keys).agg(
        *alias_columns(
            {name: agg_func(expr) for name, (agg_func, expr) in measures.items()}
        )
    )


def _rollup_exprs(measures: Measures) -> list[Column]:
    return [agg_func(name).alias(name) for name, (agg_func, _) in measures.items()]


def _unmasked_conditions(df: DataFrame) -> dict[str, Column]:
    def is_unmasked(contact_column: str, mask: str) -> Column:
        column_names = {name.lower() for name in df.columns}
        if (
            contact_column in column_names
            or f"{contact_column}_masked" not in column_names
        ):
            return lit(True)
        return is_distinct_from(f"{contact_column}_masked", lit(mask))

    return {
        "unmasked_emails": is_unmasked("email", EMAIL_MASK),
        "unmasked_phones": is_unmasked("phone", PHONE_MASK),
    }


def _combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row containing all their columns."""
    union_df = stack(single_row_dfs)
    return union_df.agg(
        *[first(name, ignorenulls=True).alias(name) for name in union_df.columns]
    )
