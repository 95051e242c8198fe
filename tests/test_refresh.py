"""Test the full refresh from source files to published tables. All names and contact details are synthetic."""

import csv
import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.builders import (
    make_delivery,
    product,
    count_records_read,
    sale,
    table,
    write_source_tables,
)
from tests.compare import assert_same_rows
from tillroll import schemas
from tillroll.operators.catalog import current_catalog
from tillroll.operators.feeds import union_feeds
from tillroll.plans import curation, raw_copies, refresh, reporting, star_schema
from tillroll.quality import cleaning_effects, profiling
from tillroll.quality.feed_census import FeedProfile
from tillroll.quality.validation import ValidationError
from tillroll.queries import audits, publishing
from tillroll.sources.files import Location
from tillroll.sources.folder import DataFolder
from tillroll.sources.tables import StoredTable, reload_table

TABLES = [refresh.PRODUCT_TABLE, refresh.FACT_TABLE, *reporting.SUMMARIES]


def write_csv(path, rows, format_header=str) -> str:
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows(
            [map(format_header, rows[0]), *(row.values() for row in rows)]
        )
    return str(path)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that refreshes from CSVs with string IDs and no row numbers, one with non-standard headers."""
    folder = tmp_path_factory.mktemp("csv")
    web = [
        sale("T-1", price=None, customer_name='Ada "A", Jr'),
        sale("T-1", price=99.0),
        sale("T-2", product_id="P-9"),
    ]
    shops = [
        dict(reversed(row.items()))
        for row in (sale("T-2", price=77.0), sale("T-3", city="delhi"), sale(None))
    ]
    feed_paths = {
        "web": write_csv(folder / "web.csv", web),
        "shops": write_csv(
            folder / "shops.csv",
            shops,
            lambda name: f" {name.replace('_', ' ').title()}",
        ),
    }
    catalog_path = write_csv(
        folder / "list.csv", [product(104, "pen", "stationery", 2.5)]
    )
    return lambda output_dir: refresh.full_refresh(
        spark, feed_paths, catalog_path, output_dir, "csv", text_ids=True
    )


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("published"))


@pytest.fixture(scope="module")
def first_run(run, output_dir):
    return run(output_dir)


def published(spark, output_dir) -> dict:
    return {
        name: sorted(reload_table(spark, output_dir, name).collect(), key=repr)
        for name in TABLES
    }


def test_publishes_all_tables_with_matching_revenue_totals(first_run):
    assert list(first_run.tables) == TABLES
    assert [
        row.revenue
        for row in reporting.compute_control_totals(first_run.tables).collect()
    ] == [None] + [22.5] * 9
    fact_df = first_run.tables[refresh.FACT_TABLE]
    assert fact_df.columns == schemas.FACT_SCHEMA.names
    assert sorted(
        fact_df.select("transaction_id", "source", "customer_name", "revenue").collect()
    ) == [
        ("T-1", "web", 'Ada "A", Jr', 2.5),
        ("T-2", "web", "Ada Example", 10.0),
        ("T-3", "shops", "Ada Example", 10.0),
    ]


def test_refresh_reports_findings_without_leaking_contact_details(
    spark, first_run, output_dir
):
    findings = first_run.findings
    assert [row.duplicate_keys for row in findings["shapes and repeats"]] == [1, 0, 0]
    assert [row.rows_removed for row in findings["rows removed"]] == [0, 2, 1, 0, 0]
    assert ("price", 1, 1, 0) in findings["values filled"]
    assert ("web", "price", 1, 33.33) in findings["missing values"]
    assert len(findings["numeric statistics"]) == 6
    assert findings["unknown products"] == [(1, 1)]
    assert findings["validation"][0].passed
    assert [row.row_no for row in findings["first rows of web"]] == [1, 2, 3]
    output_text = repr(findings) + repr(published(spark, output_dir))
    assert "mail.example" not in output_text and "0012345678" not in output_text


def read_revenues_externally(output_dir) -> list[float]:
    """Return total revenue per table with a revenue column, using the latest manifest as the README describes."""
    entries = json.loads(max(Path(output_dir, "manifests").glob("*.json")).read_text())[
        "tables"
    ]
    arrow_tables = [
        pq.read_table(Path(output_dir, entries[name]["folder"])) for name in TABLES
    ]
    return [
        sum(tbl["revenue"].to_pylist())
        for tbl in arrow_tables
        if "revenue" in tbl.column_names
    ]


def test_interrupted_refresh_publishes_changed_tables_atomically(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    old_dir, new_dir = (
        write_source_tables(tmp_path / str(price), retail_data1=[sale(1, price=price)])
        for price in (1.0, 2.0)
    )
    publishing.full_refresh(spark, old_dir, output_dir)
    original_create_text = Location.create_text
    revenue_snapshots = []

    def create_text_then_fail(location, text):
        revenue_snapshots.append(read_revenues_externally(output_dir))
        original_create_text(location, text)
        revenue_snapshots.append(read_revenues_externally(output_dir))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "create_text", create_text_then_fail)
        publishing.full_refresh(spark, new_dir, output_dir)
    assert revenue_snapshots == [[1.0] * 7, [2.0] * 7]
    before = published(spark, output_dir)
    publishing.full_refresh(spark, new_dir, output_dir)
    assert published(spark, output_dir) == before


@pytest.mark.parametrize(
    ("readable", "limit", "message"),
    [(0, 100, "No sale of web"), (30, 5, "Over 5% of web's .*'missing_key': 90")],
)
def test_unparseable_ids_leave_tables_unchanged(
    spark, first_run, output_dir, tmp_path, readable, limit, message
):
    feed_paths = {
        "shops": write_csv(tmp_path / "shops.csv", [sale(-n) for n in range(1, 3000)]),
        "web": write_csv(
            tmp_path / "web.csv",
            [*map(sale, range(readable)), *(sale(f"T-{n}") for n in range(90))],
        ),
    }
    catalog_path = write_csv(
        tmp_path / "list.csv", [product(104, "pen", "stationery", 2.5)]
    )
    with pytest.raises(ValidationError, match=message):
        refresh.full_refresh(
            spark, feed_paths, catalog_path, output_dir, "csv", max_faulty_pct=limit
        )
    assert read_revenues_externally(output_dir) == [22.5] * 7


def test_feed_profile_matches_individual_audits(spark, awkward_dir):
    sources = DataFolder(spark, awkward_dir).sources()
    raw_df = union_feeds(sources.feeds)
    catalog_df = current_catalog(sources.products)
    profile = FeedProfile(sources.feeds, catalog_df)
    assert_same_rows(profile.shapes(), profiling.audit_tables(sources.feeds).collect())
    assert_same_rows(
        profile.missing_values(),
        profiling.audit_missing_values(sources.feeds).collect(),
    )
    assert profile.funnel() == cleaning_effects.cleaning_funnel(raw_df).collect()
    assert (
        profile.fills()
        == cleaning_effects.imputation_counts(raw_df, catalog_df).collect()
    )


def test_refresh_reads_at_most_eight_times_input_row_count(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    input_count = sum(
        source.count()
        for source in DataFolder(spark, data_dir).sources().tables.values()
    )
    assert (
        count_records_read(
            spark, lambda: publishing.full_refresh(spark, data_dir).collect()
        )
        <= 8 * input_count
    )


def test_republish_is_idempotent_and_curates_feeds_once_per_run(
    spark, tmp_path, monkeypatch
):
    data_dir = write_source_tables(
        tmp_path / "in",
        retail_data1=[sale(1)],
        feed_deliveries=[make_delivery(1, 5, 2)],
    )
    original_complete_sales = curation.complete_sales
    feed_input_flags = []

    def complete_sales_spy(df, *args, **kwargs):
        feed_input_flags.append("feed_no" in df.columns)
        return original_complete_sales(df, *args, **kwargs)

    monkeypatch.setattr(curation, "complete_sales", complete_sales_spy)
    for run_count in (1, 2):
        totals_df = publishing.republish_dashboard_tables(
            spark, data_dir, str(tmp_path / "out")
        )
        fact_totals_df = totals_df.filter(col("table_name") == refresh.FACT_TABLE).drop(
            "table_name"
        )
        assert sorted(fact_totals_df.collect()) == [(1, 1, 10.0), (2, 2, 20.0)]
        assert sum(feed_input_flags) == run_count


def test_star_schema_with_missing_dimension_row_is_not_published(
    spark, tmp_path, monkeypatch
):
    original_build_dimensions = star_schema.build_dimensions

    def build_without_null_city(*tables):
        dimensions = original_build_dimensions(*tables)
        return dimensions | {"dim_city": dimensions["dim_city"].dropna(subset="city")}

    monkeypatch.setattr(star_schema, "build_dimensions", build_without_null_city)
    data_dir = write_source_tables(
        tmp_path / "in", retail_data1=[sale(1), sale(2, city=None)]
    )
    with pytest.raises(ValidationError, match="city dimension has 0 rows for None"):
        publishing.publish_star_schema(spark, data_dir, str(tmp_path))
    assert refresh.fact_table(spark, str(tmp_path)).current() is None


def test_invalid_fact_table_is_not_published(
    spark, run, first_run, output_dir, monkeypatch
):
    before = published(spark, output_dir)
    curate = refresh.curate
    monkeypatch.setattr(
        refresh,
        "curate",
        lambda *sources: curate(*sources).withColumn("quantity", lit(0.0)),
    )
    with pytest.raises(ValidationError, match="bad_quantities=3"):
        run(output_dir)
    assert published(spark, output_dir) == before


def test_reports_are_rebuilt_without_source_feeds(spark, first_run, output_dir):
    rebuilt_df = publishing.rebuild_reports(spark, "/no/such/folder", output_dir)
    assert_same_rows(
        rebuilt_df.collect(), reporting.union_summaries(first_run.tables).collect()
    )


def test_feed_copy_with_unmasked_contacts_is_not_published(
    spark, tmp_path, monkeypatch
):
    column_renames = {"email": "email_masked", "phone": "phone_masked"}
    monkeypatch.setattr(
        raw_copies, "mask_contacts", lambda df: df.withColumnsRenamed(column_renames)
    )
    with pytest.raises(ValidationError):
        raw_copies.publish_masked_feeds({"web": table(spark, [sale(1)])}, str(tmp_path))
    assert StoredTable(spark, str(tmp_path), raw_copies.MASKED_TABLE).current() is None


def test_audit_logs_schema_and_preview_rows(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "tillroll"):
        audits.audit_raw_feeds(spark, awkward_dir)
    assert "columns of product_details\n  product_id='bigint'" in caplog.text
    assert caplog.text.count("row_no=") == 6
