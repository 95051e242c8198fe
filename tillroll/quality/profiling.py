"""Profile the source tables before cleaning. Duplicate rows are included, and ``row_no`` is treated as metadata."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    isnull,
    lag,
    lit,
    size,
    struct,
    to_date,
    unix_date,
    when,
)

from tillroll import schemas
from tillroll.functions.columns import (
    explode_records,
    literal_table,
    alias_columns,
    null_bitmask,
)
from tillroll.functions.contacts import mask_emails_in, mask_phones_in
from tillroll.functions.dates import DATE_FORMATS, parse_date
from tillroll.functions.numbers import percent, total
from tillroll.operators.cleaning import mask_contacts, parse_dates, standard_text
from tillroll.operators.dedup import count_duplicates
from tillroll.operators.feeds import summarize_per_feed, union_feeds
from tillroll.operators.running import exact_quantiles

BASELINE_DAYS = 28
PREVIEW_ROW_MARGIN = 1000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def schema_report(table: DataFrame) -> dict[str, str]:
    """Return the type of each data column, keyed by column name."""
    return {name: data_type for name, data_type in table.dtypes if name != "row_no"}


def preview(table: DataFrame, num_rows: int = 3, order: str = "row_no") -> DataFrame:
    """Return the first rows for logging, masking contacts, including any embedded in customer names.

    Rows are usually numbered from 1, so predicate pushdown lets Parquet skip all but the first pages.
    """
    leading_rows = table.filter(col(order) <= num_rows + PREVIEW_ROW_MARGIN)
    masked = mask_contacts(
        leading_rows
        if len(leading_rows.select(order).take(num_rows)) == num_rows
        else table
    )
    if "customer_name" in table.columns:
        masked = masked.withColumn(
            "customer_name", mask_phones_in(mask_emails_in("customer_name"))
        )
    return masked.orderBy(order).limit(num_rows)


def audit_table(table: DataFrame, key: str) -> DataFrame:
    """Return one row with the table's row, column, null cell, duplicate row and duplicate key counts."""
    columns = list(schema_report(table))
    per_key = (
        count_duplicates(
            table.withColumn("nulls", null_bitmask(columns)),
            columns,
            keep=[key, "nulls"],
        )
        .groupBy(key)
        .agg(
            F.sum("copies").alias("all_rows"),
            count("*").alias("distinct_rows"),
            F.sum(col("copies") * bit_count("nulls")).alias("null_cells"),
        )
    )
    row_count = total("all_rows")
    return per_key.agg(
        row_count.alias("row_count"),
        lit(len(columns)).alias("column_count"),
        total("null_cells").alias("null_cells"),
        (row_count - total("distinct_rows")).alias("duplicate_rows"),
        (row_count - count("*")).alias("duplicate_keys"),
    )


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `audit_table` on each table, using ``transaction_id`` as the key if present, otherwise ``product_id``."""

    def audit(table: DataFrame) -> DataFrame:
        return audit_table(
            table,
            "transaction_id" if "transaction_id" in table.columns else "product_id",
        )

    return summarize_per_feed(tables, audit).withColumnRenamed("source", "table_name")


def audit_missing_values(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the null count and percentage per feed and column, omitting columns with no nulls.

    Blank strings do not count as null.
    """

    def count_non_nulls(feed: DataFrame) -> DataFrame:
        non_nulls = explode_records(
            {"column_name": name, "filled": count(name)} for name in schema_report(feed)
        )
        return feed.agg(count("*").alias("row_count"), non_nulls)

    missing = col("row_count") - col("filled")
    counts = {
        "missing_count": missing,
        "missing_pct": percent(missing, "row_count", places=2),
    }
    return (
        summarize_per_feed(feeds, count_non_nulls)
        .filter(missing > 0)
        .select("source", "column_name", *alias_columns(counts))
    )


def numeric_summary(
    feeds: Mapping[str, DataFrame], columns: Sequence[str] = schemas.NUMERIC_COLUMNS
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per feed and column in one scan."""
    keys = ["source", "column_name"]
    values = (
        union_feeds(feeds)
        .unpivot("source", list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
    )
    stats = exact_quantiles(
        values.groupBy(*keys, "value").count(), keys, "value", QUARTILES
    )
    all_pairs = literal_table(
        values.sparkSession,
        ({"source": f, "column_name": c} for f in feeds for c in columns),
    )
    return all_pairs.join(stats, keys, "left").fillna({"value_count": 0})


def validate_prices(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count each feed's rows, missing prices, and invalid prices, quantities and discounts."""
    price = col("price")
    counts = [
        count("*").alias("row_count"),
        count_if(price.isNull()).alias("missing_prices"),
        count_if(price == 0).alias("zero_prices"),
        count_if(price < 0).alias("negative_prices"),
        count_if(price > 0).alias("positive_prices"),
        count_if(col("quantity") <= 0).alias("bad_quantities"),
        count_if(~col("discount").between(0, 1)).alias("bad_discounts"),
    ]
    return summarize_per_feed(feeds, lambda feed: feed.agg(*counts))


def distinct_values(
    rows: DataFrame,
    columns: Sequence[str] = (
        "category",
        "purchase_location",
        "payment_method",
        "city",
    ),
    weight_col: str | None = None,
) -> DataFrame:
    """Return the distinct cleaned values of raw text columns, with the number of rows and raw spellings for each.

    Rows are aggregated by spelling first, so each spelling is cleaned once. For pre-aggregated input,
    ``weight_col`` names the column that holds the row counts.
    """
    weighted = rows.withColumn("count", col(weight_col) if weight_col else lit(1))
    unpivoted = weighted.unpivot("count", list(columns), "column_name", "raw")
    spellings = unpivoted.groupBy("column_name", "raw").agg(
        F.sum("count").alias("count")
    )
    cleaned = coalesce(
        *[
            when(col("column_name") == name, standard_text(name, col("raw")))
            for name in columns
        ]
    )
    return (
        spellings.withColumn("clean_value", cleaned)
        .groupBy("column_name", "clean_value")
        .agg(F.sum("count").alias("row_count"), count("raw").alias("spellings"))
    )


def date_format_audit(
    feeds: Mapping[str, DataFrame], formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Count the rows parsed by each date format per feed. A null format represents missing or unparseable dates.

    ``ambiguous_rows`` counts rows that parse to a different date under a later format, e.g. 03/02/2024 read month
    first. If a feed also has month-first rows, some ambiguous rows are probably assigned to the wrong month.
    """
    attempts = [
        struct(
            lit(fmt).alias("form"), parse_date("transaction_date", [fmt]).alias("day")
        )
        for fmt in formats
    ]
    is_ambiguous = size(array_distinct("readings.day")) > 1
    return (
        union_feeds(feeds)
        .groupBy("source", "transaction_date")
        .count()
        .withColumn(
            "readings",
            F.filter(array(*attempts), lambda attempt: attempt.day.isNotNull()),
        )
        .groupBy("source", get("readings.form", 0).alias("date_format"))
        .agg(
            F.sum("count").alias("row_count"),
            total(when(is_ambiguous, col("count"))).alias("ambiguous_rows"),
        )
    )


def daily_feed_health(
    feeds: Mapping[str, DataFrame],
    baseline_days: int = BASELINE_DAYS,
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Count rows and missing prices per feed and sale date, with a rolling baseline over the preceding calendar days.

    Outages show up in ``empty_days_before``, and bad loads show up as deviations from the baseline.
    """
    # Drop undated rows by filtering on the count, because filtering on the date would parse each date twice.
    daily_counts = (
        parse_dates(union_feeds(feeds), formats)
        .groupBy("source", to_date("transaction_date").alias("sale_date"))
        .agg(
            count("transaction_date").alias("row_count"),
            count_if(isnull("price")).alias("missing_prices"),
        )
        .filter("row_count > 0")
    )
    date_window = Window.partitionBy("source").orderBy(unix_date("sale_date"))
    baseline_window = date_window.rangeBetween(-baseline_days, -1)
    baseline_rows = coalesce(F.sum("row_count").over(baseline_window), lit(0))
    return daily_counts.withColumns(
        {
            "empty_days_before": datediff(
                "sale_date", lag("sale_date").over(date_window)
            )
            - 1,
            "usual_rows": baseline_rows / baseline_days,
            "usual_missing_pct": percent(
                F.sum("missing_prices").over(baseline_window), baseline_rows
            ),
        }
    )
