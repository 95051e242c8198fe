"""Streaming curation and data quality monitoring for deliveries.

Sales can arrive years late and duplicates at any time, so no watermark can safely expire an ID.
Deduplication state is therefore kept in a stored table rather than in the executors' state store.
Merging a micro-batch into that table is idempotent, so Spark can safely replay it after a restart.
"""

import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.operators.cleaning import (
    DEFAULT_RULES,
    FAULT_CONDITIONS,
    CleaningRules,
    parse_dates,
)
from tillroll.plans.ledger import SalesLedger
from tillroll.plans.live_summaries import IncrementalSummary, IncrementalTotals
from tillroll.sources.files import Location
from tillroll.sources.keyed_tables import KeyedTable
from tillroll.sources.readers import read_table

FILE_COLUMN = "delivery_file"

# Data quality conditions counted by the monitor. A delivery can match more than one.
DELIVERY_CHECKS = {
    "missing_keys": FAULT_CONDITIONS["missing_key"],
    "invalid_dates": FAULT_CONDITIONS["invalid_date"],
    "invalid_quantities": FAULT_CONDITIONS["invalid_quantity"],
    "missing_prices": "price IS NULL",
    "late_sales": "datediff(date(received_at), date(transaction_date)) > 1",
}

DELIVERY_QUALITY = IncrementalTotals(
    "delivery_quality",
    groups={"feed_name": "feed_name", "received_date": "received_date"},
    measures={"deliveries": "1"} | {name: f"int({name})" for name in DELIVERY_CHECKS},
    counter="deliveries",
)


def read_delivery_stream(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and new Parquet files from a directory. ``path`` can also be a single file.

    Each row's source path is added as `FILE_COLUMN`. A stream's schema is fixed, so a column with a variant
    spelling would be read as null. The jobs in this module therefore re-read each micro-batch's files using
    normalised column names, and fail if a column is missing from all of them.
    """
    location = Location(spark, path)
    if location.is_file():
        # The file source only accepts directories and glob patterns, so match a single file with a glob.
        parent_dir, _, filename = location.path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{filename}}}"
    reader = spark.readStream.schema(schemas.DELIVERIES_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, the file source ignores files more than a week older than the newest file.
    stream_df = reader.option("maxFileAge", "36500d").parquet(str(path))
    return stream_df.withColumn(FILE_COLUMN, col("_metadata.file_path"))


def start_curation_stream(
    deliveries_df: DataFrame,
    catalog_df: DataFrame,
    ledger: SalesLedger,
    summaries: Sequence[IncrementalSummary] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that adds each transaction's first delivery to the ledger and refreshes its summaries.

    With a trigger ``interval`` such as ``'1 minute'``, the query runs until stopped. Otherwise it terminates after
    processing all available data. In both modes, a restart resumes from the checkpoint.
    """
    return _start_streaming_query(
        deliveries_df,
        lambda batch_df: ledger.add_new_sales(batch_df, catalog_df),
        ledger.table,
        summaries,
        interval,
    )


def checked_deliveries(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of `DELIVERY_CHECKS` flags, with one row per delivery."""
    # Duplicate deliveries keep their original arrival time, so key lookups only need to scan the batch's dates.
    return KeyedTable(
        spark, output_dir, "checked_deliveries", "delivery_id", sort_by="received_date"
    )


def start_quality_monitor_stream(
    deliveries_df: DataFrame,
    checks_table: KeyedTable,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates `checked_deliveries` and `DELIVERY_QUALITY`, deduplicating by delivery ID."""

    def merge_batch(batch_df: DataFrame) -> None:
        flagged_df = parse_dates(batch_df, rules.date_formats).select(
            "delivery_id",
            "feed_name",
            to_date("received_at").alias("received_date"),
            *[
                expr(condition).eqNullSafe(True).alias(name)
                for name, condition in DELIVERY_CHECKS.items()
            ],
        )
        checks_table.upsert(
            flagged_df.dropDuplicates(["delivery_id"]),
            keep="first",
            key_source=flagged_df,
        )

    return _start_streaming_query(
        deliveries_df, merge_batch, checks_table, [DELIVERY_QUALITY], interval
    )


def _start_streaming_query(
    stream_df: DataFrame,
    merge_batch: Callable[[DataFrame], None],
    target: KeyedTable,
    summaries: Sequence[IncrementalSummary],
    interval: str | None,
) -> StreamingQuery:
    def refresh_summaries() -> None:
        for summary in summaries:
            summary.refresh(target)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if FILE_COLUMN not in batch_df.columns:
            merge_batch(batch_df)
        elif file_paths := _collect_batch_file_paths(batch_df):
            merge_batch(read_table(target.spark, file_paths, schemas.DELIVERIES_SCHEMA))
        else:
            merge_batch(target.spark.read.schema(schemas.DELIVERIES_SCHEMA).parquet())
        refresh_summaries()

    # Backfill summaries added since the last run without waiting for the next delivery.
    if target.current():
        refresh_summaries()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = target.path_of(f"{target.name}/_stream")
    projected_df = (
        stream_df.select(FILE_COLUMN) if FILE_COLUMN in stream_df.columns else stream_df
    )
    writer = projected_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).start()


def _collect_batch_file_paths(batch_df: DataFrame) -> list[str]:
    """Collect a micro-batch's file paths (at most ``files_per_batch``), escaping glob metacharacters."""
    return [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
        for (uri,) in batch_df.distinct().collect()
    ]
