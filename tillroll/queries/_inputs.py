"""Helpers for loading query inputs from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.catalog import current_catalog
from tillroll.operators.feeds import union_feeds
from tillroll.plans.curation import curate_rows
from tillroll.plans.refresh import read_stored_sales
from tillroll.sources.files import Location
from tillroll.sources.folder import FEED_NAMES, DataFolder
from tillroll.sources.scratch import create_scratch_dir


def load_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the union of both raw feeds."""
    return union_feeds(DataFolder(spark, data_dir).feeds())


def load_rows_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the union of both raw feeds, along with the current catalog."""
    sources = DataFolder(spark, data_dir).sources()
    return union_feeds(sources.feeds), current_catalog(sources.products)


def load_sales_and_catalog(
    spark: SparkSession, data_dir: str, with_entries: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load the curated sales and the current catalog."""
    raw_df, catalog_df = load_rows_and_catalog(spark, data_dir)
    return curate_rows(raw_df, catalog_df, with_entries=with_entries), catalog_df


def sales(spark: SparkSession, data_dir: str, with_entries: bool = False) -> DataFrame:
    """Return the output of `curate_rows` as a lazy plan, so Spark can prune unused columns.

    If the directory contains a job's published output and no feeds, read the stored sales instead.
    """
    if (
        not with_entries
        and not Location(
            spark, DataFolder(spark, data_dir).feed_paths[FEED_NAMES[0]]
        ).exists()
    ):
        return read_stored_sales(spark, str(data_dir))
    return curate_rows(
        *load_rows_and_catalog(spark, data_dir), with_entries=with_entries
    )


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, or a temporary directory for the query's output tables."""
    return str(output_dir) if output_dir else create_scratch_dir(spark)
