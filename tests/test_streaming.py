"""Streaming results are independent of micro-batch boundaries, file arrival order and restarts."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.builders import to_arrow_table, make_delivery, table
from tests.compare import assert_matches_sql
from tillroll import schemas
from tillroll.operators.catalog import current_catalog
from tillroll.plans.ledger import SalesLedger
from tillroll.plans.live_summaries import (
    DAILY_REVENUE,
    WEEKLY_TOP_PRODUCTS,
    IncrementalTotals,
)
from tillroll.queries import updates, updates_sql
from tillroll.sources.folder import DataFolder
from tillroll.streaming import deliveries as streaming


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_inbox_file(inbox, *rows):
    """Atomically write a Parquet file of deliveries to the inbox."""
    staging_path = inbox / "_draft"
    pq.write_table(to_arrow_table(rows, schemas.DELIVERIES_SCHEMA), staging_path)
    staging_path.rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")


def write_edge_cases_out_of_order(inbox):
    rows = awkward.tables()["feed_deliveries"]
    random.Random(0).shuffle(rows)
    for file_index in range(3):
        write_inbox_file(inbox, *rows[file_index::3])


def run_with_failure_before_second_summary(start_query, monkeypatch):
    def failing_update(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(IncrementalTotals, "update", failing_update)
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_curation_stream_handles_out_of_order_data_and_restart(
    spark, awkward_dir, inbox, tmp_path, monkeypatch
):
    write_edge_cases_out_of_order(inbox)
    catalog_df = current_catalog(DataFolder(spark, awkward_dir).products())
    ledger = SalesLedger(spark, str(tmp_path / "out"))

    def start_query():
        deliveries_df = streaming.read_delivery_stream(
            spark, str(inbox), files_per_batch=1
        )
        return streaming.start_curation_stream(
            deliveries_df, catalog_df, ledger, [WEEKLY_TOP_PRODUCTS, DAILY_REVENUE]
        )

    run_with_failure_before_second_summary(start_query, monkeypatch)
    assert_matches_sql(
        ledger.sales("received_at"), updates_sql.STREAM_CURATE_TRANSACTIONS, awkward_dir
    )
    assert_matches_sql(
        DAILY_REVENUE.read(ledger.table), updates_sql.STREAM_DAILY_REVENUE, awkward_dir
    )
    assert_matches_sql(
        WEEKLY_TOP_PRODUCTS.read(ledger.table),
        updates_sql.STREAM_TOP_PRODUCTS,
        awkward_dir,
    )


def test_quality_monitor_counts_deliveries_exactly_once_after_restart(
    spark, awkward_dir, inbox, tmp_path, monkeypatch
):
    write_edge_cases_out_of_order(inbox)
    checked_table = streaming.checked_deliveries(spark, str(tmp_path / "out"))

    def start_query():
        return streaming.start_quality_monitor_stream(
            streaming.read_delivery_stream(spark, str(inbox), files_per_batch=1),
            checked_table,
        )

    run_with_failure_before_second_summary(start_query, monkeypatch)
    assert_matches_sql(
        streaming.DELIVERY_QUALITY.read(checked_table),
        updates_sql.STREAM_QUALITY_MONITOR,
        awkward_dir,
    )


def test_summaries_are_updated_after_each_micro_batch(spark, inbox, tmp_path):
    ledger = SalesLedger(spark, str(tmp_path / "out"))
    query = streaming.start_curation_stream(
        streaming.read_delivery_stream(spark, str(inbox)),
        current_catalog(table(spark, [], schemas.CATALOG_SCHEMA)),
        ledger,
        [DAILY_REVENUE, WEEKLY_TOP_PRODUCTS],
        interval="100 milliseconds",
    )

    def process_batch(*rows):
        write_inbox_file(inbox, *rows)
        # The first call may return early if a directory listing started before the file was written.
        query.processAllAvailable()
        query.processAllAvailable()
        daily_revenue = (
            DAILY_REVENUE.read(ledger.table).select("sale_date", "revenue").collect()
        )
        return daily_revenue, WEEKLY_TOP_PRODUCTS.read(ledger.table).count()

    try:
        assert process_batch(make_delivery(1, 20, 7)) == ([(date(2024, 3, 1), 10.0)], 7)
        assert process_batch(
            make_delivery(1, 20, 7), make_delivery(2, 25, 7, price=99.0)
        ) == ([(date(2024, 3, 1), 10.0)], 7)
        assert process_batch(
            make_delivery(3, 10, 7, transaction_date="1/1/2019", price=4.0)
        ) == ([(date(2019, 1, 1), 4.0)], 7)
        assert process_batch(make_delivery(4, 5, 7, quantity=0.0)) == ([], 0)
    finally:
        query.stop()


def test_stream_reads_files_with_nonstandard_column_names(spark, inbox, tmp_path):
    write_inbox_file(inbox, make_delivery(1, 5, 1))
    headers = [
        name.replace("_", " ").title() for name in schemas.DELIVERIES_SCHEMA.names
    ]
    renamed_table = to_arrow_table(
        [make_delivery(2, 5, 2)], schemas.DELIVERIES_SCHEMA
    ).rename_columns(headers)
    pq.write_table(renamed_table, inbox / "shop [2]+100%.parquet")
    ledger = SalesLedger(spark, str(tmp_path / "out"))
    catalog_df = current_catalog(table(spark, [], schemas.CATALOG_SCHEMA))
    streaming.start_curation_stream(
        streaming.read_delivery_stream(spark, str(inbox)), catalog_df, ledger
    ).awaitTermination()
    assert sorted(ledger.sales().select("transaction_id", "revenue").collect()) == [
        (1, 10.0),
        (2, 10.0),
    ]


def test_new_summary_is_backfilled_without_new_deliveries(spark, awkward_dir, tmp_path):
    updates.stream_curate_transactions(spark, awkward_dir, str(tmp_path))
    daily_revenue_df = updates.stream_daily_revenue(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(daily_revenue_df, updates_sql.STREAM_DAILY_REVENUE, awkward_dir)
