"""Audit the rows dropped and values imputed during cleaning. Each function takes raw rows from `union_feeds`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tillroll.functions.columns import (
    explode_records,
    is_distinct_from,
    first_matching_label,
    alias_columns,
)
from tillroll.functions.numbers import line_revenue, total
from tillroll.operators import cleaning
from tillroll.operators.catalog import fill_price, join_catalog
from tillroll.operators.cleaning import DEFAULT_RULES, FAULT_CONDITIONS, CleaningRules
from tillroll.operators.dedup import (
    count_duplicates,
    dedup_and_count,
    dedup_keep_first,
    dedup_rows,
)
from tillroll.operators.feeds import FEED_ORDER, by_source
from tillroll.sources.scratch import materialize


def first_rows_with_ids(rows: DataFrame) -> DataFrame:
    """Return each transaction's first row if it has all three ids. Dates and quantities are not validated."""
    first_rows = dedup_keep_first(
        rows.filter("transaction_id IS NOT NULL"), "transaction_id", FEED_ORDER
    )
    return cleaning.drop_missing_keys(first_rows)


def cleaning_funnel(rows: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Count the input, removed and remaining rows for each of the five steps that drop rows."""
    labeled = _parse_and_label_faults(
        rows.withColumn("date_text", col("transaction_date")), rules
    )
    dedup_cols = [
        name
        for name in labeled.columns
        if name not in ("source", *FEED_ORDER, "transaction_date", "fault")
    ]
    versions = count_duplicates(
        labeled, dedup_cols, keep=["transaction_id", "feed_no", "fault"]
    )
    distinct_rows = total("versions")
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        min_by("fault", struct(*FEED_ORDER)).alias("fault"),
    )
    removed = {
        "duplicate_row": total("copies") - distinct_rows,
        "duplicate_id": distinct_rows - count("*"),
        **{fault: count_if(col("fault") == fault) for fault in FAULT_CONDITIONS},
    }
    counts = per_id.agg(total("copies").alias("all_rows"), *alias_columns(removed))

    steps, before = [], col("all_rows")
    for step_no, step in enumerate(removed, start=1):
        after = before - col(step)
        steps.append(
            {
                "step_no": step_no,
                "step": step,
                "rows_before": before,
                "rows_removed": col(step),
                "rows_after": after,
            }
        )
        before = after
    return counts.select(explode_records(steps))


def rejected_rows(rows: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return every row dropped during curation, with its raw values, masked contacts and rejection ``reason``.

    The first row per id and per set of exact duplicates is found by aggregation and joined back on its position.
    Positions are unique join keys, so a hot id or a heavily duplicated row cannot skew the join.
    """
    position_cols = list(FEED_ORDER)
    labeled = _parse_and_label_faults(rows, rules).select(
        "transaction_id", *position_cols, "fault"
    )
    first_rows = dedup_and_count(labeled, "transaction_id", position_cols).drop(
        "transaction_id"
    )
    # Most rows are valid and have a unique id. Only the rest need a column-by-column comparison.
    is_candidate = is_distinct_from("copies", lit(1)) | isnotnull("fault")
    candidates = materialize(
        rows.join(first_rows, position_cols, "left").filter(is_candidate)
    )
    originals = dedup_rows(candidates.select(*rows.columns)).select(
        *position_cols, lit(True).alias("is_original")
    )
    duplicate_reason = first_matching_label(
        {"duplicate_row": isnull("is_original"), "duplicate_id": isnull("copies")}
    )
    return (
        candidates.join(originals, position_cols, "left")
        .select(*rows.columns, coalesce(duplicate_reason, "fault").alias("reason"))
        .filter("reason IS NOT NULL")
        .transform(by_source)
        .transform(cleaning.mask_contacts)
    )


def recoverable_transactions(
    rows: DataFrame, catalog: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the earliest valid row, if any, and its revenue for each sale rejected for an invalid first row."""
    position = struct(*FEED_ORDER)
    sale = struct("source", "row_no", "product_id", "price", "quantity", "discount")
    recoverable = (
        _parse_and_label_faults(rows.filter("transaction_id IS NOT NULL"), rules)
        .groupBy("transaction_id")
        .agg(
            min_by("fault", position).alias("reason"),
            min_by(sale, when(isnull("fault"), position)).alias("sound"),
        )
        .filter("reason IS NOT NULL AND sound IS NOT NULL")
        .select("transaction_id", "reason", "sound.*")
    )
    imputed = _impute_numeric_columns(
        join_catalog(recoverable, catalog, key_source=rows), rules
    )
    return imputed.select(
        "transaction_id", "reason", "source", "row_no", line_revenue().alias("revenue")
    )


def repair_missing_values(
    rows: DataFrame, catalog: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Impute price, discount and quantity in the output of `first_rows_with_ids`, recording each value's origin."""
    origins = {
        "price_origin": first_matching_label(
            {"feed": isnotnull("price"), "catalog": isnotnull("standard_price")}, "none"
        ),
        "discount_filled": isnull("discount"),
        "quantity_filled": isnull("quantity"),
    }
    flagged = join_catalog(
        first_rows_with_ids(rows), catalog, key_source=rows
    ).withColumns(origins)
    return _impute_numeric_columns(flagged, rules).select(
        "transaction_id",
        "product_id",
        "price",
        "price_origin",
        "discount",
        "discount_filled",
        "quantity",
        "quantity_filled",
    )


def imputation_counts(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the missing prices, discounts and quantities that `repair_missing_values` finds, imputes and leaves null.

    Nulls are counted per product first, so the catalog is joined to one row per product rather than per sale.
    """
    columns = ("price", "discount", "quantity")
    unpriced_product = when(isnull("price"), col("product_id")).alias("product_id")
    price_flags = catalog.select(
        "product_id", isnotnull("price").alias("has_list_price")
    )
    counts = (
        first_rows_with_ids(rows)
        .groupBy(unpriced_product)
        .agg(*[count_if(isnull(name)).alias(name) for name in columns])
        .join(price_flags, "product_id", "left")
        .agg(
            *[total(name).alias(name) for name in columns],
            total(when(col("has_list_price"), col("price"))).alias("list_prices"),
        )
    )
    filled_cols = {
        "price": "list_prices",
        "discount": "discount",
        "quantity": "quantity",
    }
    return counts.select(
        explode_records(
            {
                "column_name": c,
                "missing_count": col(c),
                "filled_count": col(filled_cols[c]),
            }
            for c in columns
        )
    ).withColumn("still_missing", col("missing_count") - col("filled_count"))


def _parse_and_label_faults(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    return cleaning.label_faults(cleaning.parse_dates(rows, rules.date_formats))


def _impute_numeric_columns(rows: DataFrame, rules: CleaningRules) -> DataFrame:
    priced = cleaning.fill_discount(fill_price(rows), rules.default_discount)
    return cleaning.fill_quantity(priced, rules.default_quantity)
