"""Batch and streaming jobs that incrementally update stored tables from deliveries and catalog changes.

When rerun with the same ``output_dir``, each job resumes from the state stored there.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import catalog as catalog_steps
from tillroll.operators.catalog import current_catalog
from tillroll.operators.feeds import ARRIVAL_ORDER
from tillroll.plans import catalog_store
from tillroll.plans.backlog import split_backlog
from tillroll.plans.curation import (
    curate,
    curate_deliveries,
    curate_rows,
    first_deliveries,
    latest_sound_deliveries,
)
from tillroll.plans.ledger import SalesLedger
from tillroll.plans.live_summaries import (
    DAILY_REVENUE,
    MARKET_REVENUE,
    WEEKLY_TOP_PRODUCTS,
    IncrementalSummary,
)
from tillroll.quality import restatements
from tillroll.queries._inputs import resolve_output_dir
from tillroll.sources.folder import DataFolder
from tillroll.streaming import deliveries as streaming

# Number of batches to split a backlog into. An interruption loses at most one batch of work.
LOADS = 2

MERGED_TABLE = "merged_transactions"


def merge_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = LOADS,
) -> DataFrame:
    """Insert newly delivered sales into the fact table in batches. The result matches a full recompute."""
    folder = DataFolder(spark, data_dir)
    ledger, catalog = _initialize_ledger(folder, output_dir, MERGED_TABLE)
    for load_id, batch_df in split_backlog(
        folder.deliveries(), "received_at", loads
    ).items():
        ledger.add_new_sales(batch_df, catalog, load_id)
    return ledger.sales()


def upsert_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = LOADS,
) -> DataFrame:
    """Upsert deliveries into the fact table, keeping the latest valid version of each sale."""
    return _build_corrected_ledger(
        DataFolder(spark, data_dir), output_dir, loads
    ).sales("delivery_id")


def refresh_summaries_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = LOADS,
) -> DataFrame:
    """Refresh revenue by month, category and city after each batch of new and corrected sales."""
    ledger = _build_corrected_ledger(
        DataFolder(spark, data_dir), output_dir, loads, [MARKET_REVENUE]
    )
    return MARKET_REVENUE.read(ledger.table)


def corrected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sales that merging the deliveries would insert or update in the fact table."""
    folder = DataFolder(spark, data_dir)
    sources = folder.sources()
    delivered = curate_deliveries(
        folder.deliveries(), latest_sound_deliveries, current_catalog(sources.products)
    )
    differences = restatements.compare_facts(
        curate(sources.feeds, sources.products), delivered
    )
    # A sale that was not redelivered is unchanged, not deleted.
    return differences.filter("change <> 'removed'")


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each month's revenue caused by late-arriving sales, date changes and corrections."""
    return restatements.restated_months(corrected_sales(spark, data_dir)).drop(
        "removed"
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distribution of delivery lag in days, to show when a period's figures are final."""
    folder = DataFolder(spark, data_dir)
    delivered = curate_deliveries(
        folder.deliveries(), first_deliveries, current_catalog(folder.products())
    )
    return restatements.delivery_delays(delivered)


def upsert_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = LOADS,
) -> DataFrame:
    """Apply the change log's inserts, updates and deletes to the stored catalog in batches."""
    folder = DataFolder(spark, data_dir)
    store = catalog_store.CatalogStore(spark, resolve_output_dir(spark, output_dir))
    store.start(folder.products())
    for load_id, batch_df in split_backlog(
        folder.product_updates(), "changed_at", loads
    ).items():
        store.apply_updates(batch_df, load_id)
    return store.products()


def restate_after_catalog_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the fact table's catalog-filled values from the updated catalog and return the changed sales."""
    folder = DataFolder(spark, data_dir)
    ledger, _ = _initialize_ledger(folder, output_dir, "restated_transactions")
    return ledger.restate(
        catalog_store.apply_catalog_updates(folder.products(), folder.product_updates())
    )


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each product's name, category and price, for point-in-time reporting."""
    folder = DataFolder(spark, data_dir)
    return catalog_store.build_catalog_history(
        folder.products(), folder.product_updates()
    )


def standard_price_as_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered sale's price with the list price in effect at the time of sale."""
    folder = DataFolder(spark, data_dir)
    delivered = curate_rows(
        folder.deliveries(),
        current_catalog(folder.products()),
        ARRIVAL_ORDER,
        with_entries=True,
    )
    return catalog_steps.standard_price_as_of_sale(delivered, folder.product_updates())


def stream_curate_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Curate the delivery stream into a stored table with one row per sale."""
    return _build_streamed_ledger(DataFolder(spark, data_dir), output_dir).sales(
        "received_at"
    )


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain revenue, orders and units by sale date and channel from the delivery stream."""
    ledger = _build_streamed_ledger(
        DataFolder(spark, data_dir), output_dir, [DAILY_REVENUE]
    )
    return DAILY_REVENUE.read(ledger.table)


def stream_top_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top five products by revenue per seven-day sliding window from the delivery stream."""
    ledger = _build_streamed_ledger(
        DataFolder(spark, data_dir), output_dir, [WEEKLY_TOP_PRODUCTS]
    )
    return WEEKLY_TOP_PRODUCTS.read(ledger.table)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain counts of invalid, unpriced and late deliveries by source system and arrival date."""
    checked_table = streaming.checked_deliveries(
        spark, resolve_output_dir(spark, output_dir)
    )
    deliveries = streaming.read_delivery_stream(
        spark, DataFolder(spark, data_dir).deliveries_path
    )
    streaming.start_quality_monitor_stream(deliveries, checked_table).awaitTermination()
    return streaming.DELIVERY_QUALITY.read(checked_table)


def _initialize_ledger(
    folder: DataFolder, output_dir: str | None, name: str
) -> tuple[SalesLedger, DataFrame]:
    sources = folder.sources()
    catalog = current_catalog(sources.products)
    ledger = SalesLedger(
        folder.spark, resolve_output_dir(folder.spark, output_dir), name
    )
    ledger.start(sources.feeds, catalog)
    return ledger, catalog


def _build_corrected_ledger(
    folder: DataFolder,
    output_dir: str | None,
    loads: int,
    summaries: Sequence[IncrementalSummary] = (),
) -> SalesLedger:
    ledger, catalog = _initialize_ledger(folder, output_dir, "corrected_transactions")
    for summary in summaries:
        summary.refresh(ledger.table)
    for load_id, batch_df in split_backlog(
        folder.deliveries(), "received_at", loads
    ).items():
        ledger.apply_corrections(batch_df, catalog, load_id)
        for summary in summaries:
            summary.refresh(ledger.table)
    return ledger


def _build_streamed_ledger(
    folder: DataFolder,
    output_dir: str | None,
    summaries: Sequence[IncrementalSummary] = (),
) -> SalesLedger:
    ledger = SalesLedger(
        folder.spark,
        resolve_output_dir(folder.spark, output_dir),
        "streamed_transactions",
    )
    deliveries = streaming.read_delivery_stream(folder.spark, folder.deliveries_path)
    streaming.start_curation_stream(
        deliveries, current_catalog(folder.products()), ledger, summaries
    ).awaitTermination()
    return ledger
