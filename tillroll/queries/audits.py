"""Data quality queries for the raw feeds, the catalog and the curated sales."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import parse_dates
from tillroll.plans.curation import curate, latest_sound_deliveries
from tillroll.plans.findings import describe_sources
from tillroll.quality import (
    anomalies,
    cleaning_effects,
    customers,
    products,
    profiling,
    reconciliation,
    sketches,
    validation,
)
from tillroll.queries._inputs import (
    load_raw_rows,
    load_rows_and_catalog,
    sales,
    load_sales_and_catalog,
)
from tillroll.sources.folder import DataFolder


def audit_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source table's size, nulls and duplicates. Also log its columns and each feed's first rows."""
    sources = DataFolder(spark, data_dir).sources()
    describe_sources(sources)
    return profiling.audit_tables(sources.tables)


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feed and column before cleaning."""
    return profiling.audit_missing_values(DataFolder(spark, data_dir).feeds())


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for each feed's raw prices, quantities and discounts."""
    return profiling.numeric_summary(DataFolder(spark, data_dir).feeds())


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feed's raw prices, quantities and discounts in one scan."""
    return sketches.approx_numeric_summary(DataFolder(spark, data_dir).feeds())


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs in at least 0.5% of raw rows, such as shared accounts, best sellers or a reused transaction ID."""
    return sketches.find_frequent_keys(load_raw_rows(spark, data_dir))


def validate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or invalid prices, quantities and discounts per feed."""
    return profiling.validate_prices(DataFolder(spark, data_dir).feeds())


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's date formats and count ambiguous dates that also parse as month-first."""
    return profiling.date_format_audit(DataFolder(spark, data_dir).feeds())


def daily_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's daily row count and missing prices with the previous four weeks to detect outages."""
    return profiling.daily_feed_health(DataFolder(spark, data_dir).feeds())


def categorical_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct categories, channels, payment methods and cities, with counts of rows and raw spellings."""
    return profiling.distinct_values(
        cleaning_effects.first_rows_with_ids(load_raw_rows(spark, data_dir))
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input, dropped and output rows for each of the five cleaning steps that drop rows."""
    return cleaning_effects.cleaning_funnel(load_raw_rows(spark, data_dir))


def imputation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing prices, discounts and quantities that are imputed and those that remain null."""
    return cleaning_effects.imputation_counts(*load_rows_and_catalog(spark, data_dir))


def recoverable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales dropped for an invalid first row despite a valid later row, with the lost revenue."""
    return cleaning_effects.recoverable_transactions(
        *load_rows_and_catalog(spark, data_dir)
    )


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sale across the two source systems to expose conflicts hidden by deduplication."""
    return reconciliation.reconcile_feeds(*DataFolder(spark, data_dir).feeds().values())


def payment_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published payment statuses with later deliveries, e.g. to find pending payments that failed."""
    latest_deliveries_df = latest_sound_deliveries(
        parse_dates(DataFolder(spark, data_dir).deliveries())
    )
    return reconciliation.payment_settlements(
        sales(spark, data_dir), latest_deliveries_df
    )


def curated_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact table's order count and date, quantity and revenue ranges, per source and overall."""
    return validation.value_ranges(sales(spark, data_dir))


def contact_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails and phone numbers in customer names, which masking the contact columns does not cover."""
    return validation.find_contact_leaks(sales(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 sales per source and month for manual review."""
    return validation.audit_sample(sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced above 3x or below 1/3 of the product's median, e.g. due to a misplaced decimal point."""
    return anomalies.find_price_outliers(sales(spark, data_dir))


def suspected_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate sales with different IDs, which deduplication by ID misses."""
    return anomalies.find_suspected_duplicates(sales(spark, data_dir))


def audit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the catalog for duplicate, conflicting, incomplete and unsold entries, with their order counts."""
    sources = DataFolder(spark, data_dir).sources()
    return products.audit_catalog(
        sources.products, curate(sources.feeds, sources.products)
    )


def orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold products that are missing from the catalog, with their order counts and revenue."""
    return products.find_orphan_products(sales(spark, data_dir, with_entries=True))


def match_orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match sold products that are missing from the catalog to catalog products by name."""
    return products.match_orphan_products(
        *load_sales_and_catalog(spark, data_dir, with_entries=True)
    )


def cluster_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product name variants and pick a canonical name per cluster, without using the catalog."""
    return products.cluster_product_names(sales(spark, data_dir))


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link accounts that share an email or phone number, so each person can be counted once."""
    return customers.resolve_customer_identities(load_raw_rows(spark, data_dir))
