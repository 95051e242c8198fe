"""Jobs that publish the fact table and its summaries from the source extracts or CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll import schemas
from tillroll.operators.catalog import current_catalog
from tillroll.operators.feeds import stack
from tillroll.plans import dashboard_pages, exports, refresh, reporting, star_schema
from tillroll.plans.curation import curate
from tillroll.plans.ledger import SalesLedger
from tillroll.quality.validation import validate_curated
from tillroll.queries import updates
from tillroll.queries._inputs import resolve_output_dir
from tillroll.sources.csv_exports import detect_schema_drift
from tillroll.sources.folder import DataFolder
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import reload_tables


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit, curate, summarise, validate and publish, then return each stored table's row count and revenue."""
    return reporting.compute_control_totals(
        _run_refresh(spark, data_dir, output_dir).tables
    )


def refresh_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full refresh and return its stored report: rows read and removed, imputed values, labels and ranges."""
    return _run_refresh(spark, data_dir, output_dir).report


def republish_dashboard_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ten tables from the extracts, then with deliveries merged, and return each run's control totals."""
    folder, output_dir = DataFolder(spark, data_dir), resolve_output_dir(
        spark, output_dir
    )
    sources = folder.sources()

    def publish(run_no: int, fact_df: DataFrame) -> DataFrame:
        refresh.republish(fact_df, sources.products, output_dir)
        published_tables = reload_tables(spark, output_dir, refresh.DASHBOARD_TABLES)
        return materialize(reporting.compute_control_totals(published_tables)).select(
            lit(run_no).alias("run_no"), "*"
        )

    ledger = SalesLedger(spark, output_dir, updates.MERGED_TABLE)
    if ledger.table.current() is None:
        # A new ledger contains only the curated extracts, so both runs can share a single curation pass.
        ledger.start(sources.feeds, current_catalog(sources.products))
        first_run_df = publish(1, ledger.sales())
    else:
        first_run_df = publish(1, curate(sources.feeds, sources.products))
    return first_run_df.unionByName(
        publish(2, updates.merge_deliveries(spark, data_dir, output_dir))
    )


def refresh_dashboard_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fourteen dashboard page tables from the stored, merged fact table and return them unpivoted."""
    output_dir = resolve_output_dir(spark, output_dir)
    city_regions_df = DataFolder(spark, data_dir).city_regions()
    fact_df = updates.merge_deliveries(spark, data_dir, output_dir)
    return dashboard_pages.unpivot_pages(
        dashboard_pages.publish_pages(fact_df, city_regions_df, output_dir)
    )


def publish_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact table with date, product, customer and city dimensions, and return sales per member."""
    folder = DataFolder(spark, data_dir)
    sources = folder.sources()
    output_dir = resolve_output_dir(spark, output_dir)
    fact_df = curate(sources.feeds, sources.products)
    return star_schema.publish_star_schema(
        fact_df, sources.products, folder.city_regions(), output_dir
    )


def curate_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the curated fact table: one deduplicated, cleaned, masked and priced row per sale."""
    sources = DataFolder(spark, data_dir).sources()
    table = refresh.fact_table(spark, resolve_output_dir(spark, output_dir))
    return table.replace(curate(sources.feeds, sources.products))


def rebuild_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the eight summaries from the stored fact table and return the union of the six grouped ones."""
    output_dir = resolve_output_dir(spark, output_dir)
    fact_df = _get_or_create_fact(spark, data_dir, output_dir)
    return reporting.union_summaries(reporting.publish_reports(fact_df, output_dir))


def validate_published_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the stored fact table for reporting and return the results in one row."""
    return validate_curated(
        _get_or_create_fact(spark, data_dir, resolve_output_dir(spark, output_dir))
    )


def ingest_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the shops' CSV lines into typed columns using each file's header, and quarantine unparseable lines."""
    lines_df = DataFolder(spark, data_dir).export_lines()
    tables = exports.ingest_exports(
        spark, lines_df, resolve_output_dir(spark, output_dir)
    )
    all_lines_df = stack(
        [
            tables[exports.RAW_TABLE].withColumn("status", lit("ok")),
            tables[exports.QUARANTINE_TABLE],
        ]
    )
    return all_lines_df.select(
        "file_name", "line_no", "status", *schemas.SALE_SCHEMA.names
    )


def curate_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the curated fact table from the shops' CSV files, treating each file as one feed."""
    return _curate_exports(spark, data_dir, output_dir)[refresh.FACT_TABLE]


def export_file_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count skipped, unreadable, dropped and kept lines per CSV file, so shops know what to resend."""
    return _curate_exports(spark, data_dir, output_dir)[exports.FILE_REPORT_TABLE]


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra, respelled and colliding columns in each CSV file's header."""
    return detect_schema_drift(DataFolder(spark, data_dir).export_lines())


def _run_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> refresh.RefreshResult:
    """Run the full refresh, tolerating unusable feeds only for temporary output, where nothing is overwritten."""
    folder = DataFolder(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    return refresh.full_refresh(
        spark,
        folder.feed_paths,
        folder.catalog_path,
        target_dir,
        allow_lost_feeds=not output_dir,
    )


def _get_or_create_fact(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Return the fact table in the output directory, curating and publishing it first if it does not exist."""
    table = refresh.fact_table(spark, output_dir)
    return (
        table.read()
        if table.current()
        else curate_transactions(spark, data_dir, output_dir)
    )


def _curate_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> dict[str, DataFrame]:
    folder = DataFolder(spark, data_dir)
    return exports.curate_exports(
        spark,
        folder.export_lines(),
        folder.products(),
        resolve_output_dir(spark, output_dir),
    )
