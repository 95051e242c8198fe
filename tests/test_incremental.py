"""Tests for incremental loads with arbitrary batch boundaries, out-of-order arrival, replays and interruptions."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit

from tests.builders import (
    make_delivery,
    make_df,
    product,
    count_records_read,
    sale,
    settings,
    get_shuffled_columns,
    table,
    write_source_tables,
)
from tests.compare import assert_matches_sql
from tillroll import schemas
from tillroll.operators.catalog import current_catalog
from tillroll.plans.backlog import split_backlog
from tillroll.plans.catalog_store import CatalogStore
from tillroll.plans.ledger import SalesLedger
from tillroll.plans.live_summaries import (
    MARKET_REVENUE,
    WEEKLY_TOP_PRODUCTS,
    IncrementalTotals,
)
from tillroll.queries import updates, updates_sql
from tillroll.sources.folder import DataFolder
from tillroll.sources.keyed_tables import KeyedTable


@pytest.fixture
def catalog(spark):
    return current_catalog(
        table(spark, [product(104, "pen", "stationery", 2.0)], schemas.CATALOG_SCHEMA)
    )


@pytest.fixture
def ledger(spark, tmp_path, catalog):
    sales_ledger = SalesLedger(spark, str(tmp_path))
    initial_rows = [
        sale(1),
        sale(2, quantity=-1.0),
        sale(3, price=None, category=" ", city="Delhi"),
    ]
    sales_ledger.start({"web": table(spark, initial_rows)}, catalog)
    return sales_ledger


def make_out_of_order_batches(df, id_column):
    """Split rows into three batches by ID hash, ignoring time order, and replay one of the batches."""
    return [
        df.filter(f"pmod(hash({id_column}), 3) = {bucket}") for bucket in (2, 0, 2, 1)
    ]


def test_previously_seen_id_is_not_inserted_even_if_rejected(spark, ledger, catalog):
    batch = [
        make_delivery(1, 5, 1, price=99.0),
        make_delivery(2, 5, 2),
        make_delivery(3, 5, 4, transaction_date="1/1/2020"),
    ]
    ledger.add_new_sales(table(spark, batch, schemas.DELIVERIES_SCHEMA), catalog)
    assert sorted(
        ledger.sales()
        .select("transaction_id", "source", "price", "year_month")
        .collect()
    ) == [
        (1, "web", 10.0, "2024-03"),
        (3, "web", 2.0, "2024-03"),
        (4, "shop", 10.0, "2020-01"),
    ]
    assert not {"email", "phone"} & set(ledger.table.read().columns)


def test_insert_only_ledger_rejects_corrections_after_restatement_and_compaction(
    spark, ledger, catalog
):
    batch = table(spark, [make_delivery(1, 5, 4)], schemas.DELIVERIES_SCHEMA)
    ledger.add_new_sales(batch, catalog)
    ledger.restate(catalog)
    ledger.table.compact()
    with pytest.raises(ValueError, match="keeps each key's first row"):
        ledger.apply_corrections(batch, catalog)


def test_out_of_order_inserts_match_full_refresh(spark, awkward_dir, tmp_path):
    folder = DataFolder(spark, awkward_dir)
    ledger = SalesLedger(spark, str(tmp_path))
    catalog = current_catalog(folder.products())
    ledger.start(folder.feeds(), catalog)
    for batch in make_out_of_order_batches(folder.deliveries(), "delivery_id"):
        ledger.add_new_sales(batch, catalog)
    assert_matches_sql(ledger.sales(), updates_sql.MERGE_DELIVERIES, awkward_dir)


def test_out_of_order_upserts_keep_fact_and_summary_correct(
    spark, awkward_dir, tmp_path, monkeypatch
):
    folder = DataFolder(spark, awkward_dir)
    ledger = SalesLedger(spark, str(tmp_path))
    catalog = current_catalog(folder.products())
    ledger.table.compact_after = 3
    ledger.start(folder.feeds(), catalog)
    MARKET_REVENUE.refresh(ledger.table)
    monkeypatch.setattr(
        IncrementalTotals,
        "build",
        lambda *_: pytest.fail("the history was summed again"),
    )
    for batch in make_out_of_order_batches(folder.deliveries(), "delivery_id"):
        ledger.apply_corrections(batch, catalog)
        MARKET_REVENUE.refresh(ledger.table)
    assert_matches_sql(
        ledger.sales("delivery_id"), updates_sql.UPSERT_CORRECTIONS, awkward_dir
    )
    assert_matches_sql(
        MARKET_REVENUE.read(ledger.table),
        updates_sql.REFRESH_SUMMARIES_INCREMENTALLY,
        awkward_dir,
    )


def test_summary_refresh_applies_missed_batches_exactly_once(spark, ledger, catalog):
    MARKET_REVENUE.refresh(ledger.table)
    for day, sale_date in ((5, "1/4/2024"), (6, "1/5/2024")):
        batch = table(
            spark,
            [make_delivery(day, day, 3, transaction_date=sale_date)],
            schemas.DELIVERIES_SCHEMA,
        )
        ledger.apply_corrections(batch, catalog)
    MARKET_REVENUE.refresh(ledger.table)
    MARKET_REVENUE.refresh(ledger.table)
    assert sorted(MARKET_REVENUE.read(ledger.table).collect()) == [
        ("2024-03", "Stationery", "Pune", 10.0, 1, 1.0),
        ("2024-05", "Stationery", "Pune", 10.0, 1, 1.0),
    ]


def test_extreme_quantity_is_aggregated_and_corrected_without_precision_loss(
    spark, ledger, catalog
):
    def upsert_and_get_units_sold(day: int, quantity: float) -> float:
        ledger.apply_corrections(
            table(
                spark,
                [make_delivery(day, day, 4, quantity=quantity)],
                schemas.DELIVERIES_SCHEMA,
            ),
            catalog,
        )
        MARKET_REVENUE.refresh(ledger.table)
        return (
            MARKET_REVENUE.read(ledger.table).filter("city = 'Pune'").first().units_sold
        )

    assert [upsert_and_get_units_sold(5, 1e24), upsert_and_get_units_sold(6, 0.1)] == [
        1e24,
        1.1,
    ]


def test_summary_refresh_rejects_different_source_ledger(spark, ledger, catalog):
    MARKET_REVENUE.refresh(ledger.table)
    other_ledger = SalesLedger(spark, ledger.table.output_dir, "other_ledger")
    other_ledger.start({"web": table(spark, [sale(9)])}, catalog)
    with pytest.raises(ValueError, match="follows sales_ledger"):
        MARKET_REVENUE.refresh(other_ledger.table)


def test_interrupted_job_resumes_from_first_uncommitted_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_commit = KeyedTable.commit

    def fail_on_second_batch(keyed_table, version):
        if len(version.loads) == 2:
            raise OSError("stopped")
        original_commit(keyed_table, version)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(KeyedTable, "commit", fail_on_second_batch)
        updates.merge_deliveries(spark, awkward_dir, str(tmp_path))
    resumed_df = updates.merge_deliveries(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed_df, updates_sql.MERGE_DELIVERIES, awkward_dir)
    assert (
        SalesLedger(spark, str(tmp_path), "merged_transactions").table.current().version
        == 3
    )


def test_distinct_backlogs_with_same_size_and_timestamps_are_loaded_and_replay_is_skipped(
    spark, tmp_path
):
    def write_backlog(*ids: int) -> str:
        change = {"changed_at": datetime(2025, 1, 5), "is_deleted": False}
        return write_source_tables(
            tmp_path / str(ids[0]),
            feed_deliveries=[make_delivery(key, 5, key) for key in ids],
            product_updates=[
                product(key, "pen", "toys", 1.0) | change | {"update_id": key}
                for key in ids
            ],
        )

    output_dir = str(tmp_path / "out")
    for data_dir in (write_backlog(1, 2), write_backlog(3, 4), write_backlog(4, 3)):
        sales = updates.merge_deliveries(spark, data_dir, output_dir, loads=1)
        summary = updates.refresh_summaries_incrementally(
            spark, data_dir, output_dir, loads=1
        )
        products = updates.upsert_catalog(spark, data_dir, output_dir, loads=1)
    assert (sales.count(), summary.first().orders, products.count()) == (4, 4, 4)
    assert (
        SalesLedger(spark, output_dir, "merged_transactions").table.current().version
        == 3
    )


def test_small_batch_and_summary_refresh_avoid_full_ledger_scan(large_scale, tmp_path):
    num_rows, id_col = 400_000, col("id")
    column_overrides = {
        "row_no": id_col,
        "transaction_id": id_col,
        "product_id": id_col % 97,
        "transaction_date": date_from_unix_date(
            (18_000 + id_col / 200).cast("int")
        ).cast("string"),
    }
    history = large_scale.range(num_rows).withColumns(
        {name: lit(value) for name, value in sale(0).items()} | column_overrides
    )
    catalog = current_catalog(table(large_scale, [], schemas.CATALOG_SCHEMA))
    ledger = SalesLedger(large_scale, str(tmp_path))
    with settings(large_scale, {"parquet.page.row.count.limit": "2000"}):
        ledger.start({"web": history}, catalog)
        for summary in (MARKET_REVENUE, WEEKLY_TOP_PRODUCTS):
            summary.refresh(ledger.table)

    backdated_batch = table(
        large_scale,
        [make_delivery(1, 5, 70_000, transaction_date="1/1/2001")],
        schemas.DELIVERIES_SCHEMA,
    )
    assert (
        0
        < count_records_read(
            large_scale, lambda: ledger.apply_corrections(backdated_batch, catalog)
        )
        < num_rows / 10
    )
    for summary in (MARKET_REVENUE, WEEKLY_TOP_PRODUCTS):
        assert (
            0
            < count_records_read(large_scale, partial(summary.refresh, ledger.table))
            < num_rows / 10
        )
    assert (
        WEEKLY_TOP_PRODUCTS.read(ledger.table)
        .filter("window_start < '2002-01-01'")
        .count()
        == 7
    )
    assert (
        ledger.sales().count() == num_rows
        and get_shuffled_columns(ledger.sales()) == []
    )


def test_catalog_upserts_are_order_independent(spark, awkward_dir, tmp_path):
    folder = DataFolder(spark, awkward_dir)
    store = CatalogStore(spark, str(tmp_path))
    store.start(folder.products())
    for batch in make_out_of_order_batches(folder.product_updates(), "update_id"):
        store.apply_updates(batch)
    assert_matches_sql(store.products(), updates_sql.UPSERT_CATALOG, awkward_dir)


def test_restate_updates_only_values_filled_from_catalog(spark, ledger):
    updated_catalog = current_catalog(
        table(spark, [product(104, "biro", None, 3.0)], schemas.CATALOG_SCHEMA)
    )
    restated_rows = ledger.restate(updated_catalog).collect()
    assert restated_rows == [
        (3, 104, "2024-03", 2.0, 3.0, "Pen", "Pen", "Stationery", None, 2.0, 3.0)
    ]
    stored_df = ledger.sales().select(
        "transaction_id", "product_name", "category", "revenue"
    )
    assert sorted(stored_df.collect()) == [
        (1, "Pen", "Stationery", 10.0),
        (3, "Pen", None, 3.0),
    ]
    assert ledger.restate(updated_catalog).collect() == []


@pytest.mark.parametrize(
    "moments",
    [
        [],
        [datetime(2025, 1, 1, 0, 0, 0, 5)] * 3,
        [
            datetime(1969, 12, 31, 23, 59, 58, 500),
            datetime(2025, 1, 1),
            datetime(9999, 12, 31, 23, 59, 59, 999999),
        ],
    ],
    ids=["empty", "one instant", "far apart"],
)
def test_split_backlog_assigns_each_row_to_one_batch_in_timestamp_order(
    large_scale, moments
):
    batches = split_backlog(
        make_df(large_scale, zip(moments), "moment timestamp_ntz"), "moment", 3
    )
    assert len(batches) == 3
    assert [
        row.moment for batch in batches.values() for row in sorted(batch.collect())
    ] == moments


def test_split_backlog_raises_on_null_timestamps(spark):
    backlog = make_df(spark, [(datetime(2025, 1, 1),), (None,)], "moment timestamp_ntz")
    with pytest.raises(ValueError, match="1 rows have no moment"):
        split_backlog(backlog, "moment", 2)
