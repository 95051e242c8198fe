"""Queries that run individual cleaning steps to show their effect on the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators import catalog, cleaning
from tillroll.operators.dedup import dedup_and_count, dedup_rows
from tillroll.operators.feeds import FEED_ORDER
from tillroll.plans import pseudonyms
from tillroll.plans.raw_copies import publish_masked_feeds, publish_quarantine
from tillroll.quality import cleaning_effects
from tillroll.queries._inputs import (
    resolve_output_dir,
    load_raw_rows,
    load_rows_and_catalog,
    sales,
)
from tillroll.sources.folder import DataFolder

_COUNTED_ROW = ("source", "row_no", "copies", *schemas.SALE_SCHEMA.names)


def dedup_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate rows within each feed."""
    return dedup_rows(load_raw_rows(spark, data_dir)).select(*_COUNTED_ROW)


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate across both feeds by transaction ID, returning the first raw row and the row count per ID."""
    return dedup_and_count(
        load_raw_rows(spark, data_dir), "transaction_id", FEED_ORDER
    ).select(*_COUNTED_ROW)


def repair_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices, discounts and quantities for sales with IDs, and report each value's origin."""
    return cleaning_effects.repair_missing_values(
        *load_rows_and_catalog(spark, data_dir)
    )


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case and whitespace in each raw row's product, location and payment labels."""
    cleaned_df = cleaning.standardize_text(load_raw_rows(spark, data_dir))
    return cleaned_df.select("source", "row_no", *schemas.LABEL_COLUMNS)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw date into a timestamp and calendar columns, all null if parsing fails."""
    raw_dates_df = load_raw_rows(spark, data_dir).select(
        "source", "row_no", "transaction_date"
    )
    return cleaning.add_calendar(cleaning.parse_dates(raw_dates_df))


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each sale's product name and category to the catalog, flagging changed values."""
    return catalog.conform_products(sales(spark, data_dir, with_entries=True))


def attach_standard_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the catalog list price to each sale to show how the charged price differs from it."""
    return catalog.attach_standard_price(sales(spark, data_dir, with_entries=True))


def mask_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a copy of the raw feeds for analysts, with every email and phone masked."""
    return publish_masked_feeds(
        DataFolder(spark, data_dir).feeds(), resolve_output_dir(spark, output_dir)
    )


def pseudonymize_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tokenize customers and transaction IDs in the fact table; tokens persist if an output directory is given."""
    token_table = pseudonyms.token_table(spark, resolve_output_dir(spark, output_dir))
    return pseudonyms.pseudonymize_customers(sales(spark, data_dir), token_table)


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the raw rows rejected by curation and return each row's position and rejection reason."""
    quarantine_df = publish_quarantine(
        DataFolder(spark, data_dir).feeds(), resolve_output_dir(spark, output_dir)
    )
    return quarantine_df.select("source", "row_no", "transaction_id", "reason")
