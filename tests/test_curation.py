"""Curation tests using 14 raw rows, each targeting one cleaning rule, checked in the fact table and its reports."""

from datetime import datetime

import pytest
from pyspark.sql.functions import rand

from tests.builders import get_physical_plan, product, sale, get_shuffled_columns, table
from tests.compare import assert_same_rows
from tillroll import schemas
from tillroll.operators import cleaning
from tillroll.operators.catalog import current_catalog
from tillroll.operators.cleaning import CleaningRules
from tillroll.operators.feeds import union_feeds
from tillroll.plans.curation import curate
from tillroll.quality.cleaning_effects import (
    cleaning_funnel,
    recoverable_transactions,
    rejected_rows,
)
from tillroll.quality.profiling import audit_table
from tillroll.queries import dashboard
from tillroll.reports.kpis import kpi_summary
from tillroll.reports.summaries import revenue_by_category
from tillroll.sources.folder import DataFolder

LAPTOP = product(101, " laptop ", "ELECTRONICS", 50000.0)
SHIRT = product(102, "t-shirt", "clothing", 500.0)
LAPTOP_SALE = sale(
    1,
    **LAPTOP,
    purchase_location="Online",
    city="mumbai",
    transaction_date="15/01/2024",
    discount=0.1
)


@pytest.fixture(scope="module")
def feeds(spark):
    web_rows = [
        LAPTOP_SALE,
        LAPTOP_SALE,
        sale(
            2,
            **SHIRT | {"price": None},
            purchase_location="OFFLINE",
            transaction_date="03/02/2024"
        )
        | {"quantity": 2.0, "discount": None},
        sale(
            3,
            **product(103, None, " ", 2500.0),
            quantity=float("nan"),
            discount=0.2,
            payment_status="failed"
        ),
        sale(4, **SHIRT, quantity=0.0),
        sale(5, customer_id=None),
        sale(None),
        sale(6, transaction_date="31/02/2024"),
    ]
    shop_rows = [
        LAPTOP_SALE,
        sale(4, **SHIRT, quantity=3.0),
        sale(None, customer_id=15),
        sale(7, **product(999, "gadget", "misc", None)),
        sale(
            8,
            price=10.25,
            purchase_location="offline",
            city=None,
            discount=0.5,
            email=None,
        ),
        sale(
            9,
            **SHIRT | {"product_name": "TEE"},
            transaction_date="2024-04-25",
            quantity=4.0,
            discount=0.25
        ),
    ]
    return {"web": table(spark, web_rows), "shops": table(spark, shop_rows)}


@pytest.fixture(scope="module")
def products(spark):
    mixer = product(103, "mixer", "home & kitchen", 2500.0)
    pen = product(104, "Pen", "Stationery", 10.25)
    return table(
        spark,
        [SHIRT | {"price": 1.0}, LAPTOP, SHIRT, mixer, pen],
        schemas.CATALOG_SCHEMA,
    )


def collect_by_transaction_id(df):
    return {row.transaction_id: row for row in df.collect()}


def test_curate_applies_all_cleaning_rules(feeds, products):
    fact = curate(feeds, products)
    assert fact.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.FACT_SCHEMA
    ]
    actual_df = fact.select(
        "transaction_id",
        "source",
        "product_name",
        "category",
        "city",
        "year_month",
        "revenue",
    )
    assert sorted(actual_df.collect()) == [
        (1, "web", "Laptop", "Electronics", "Mumbai", "2024-01", 45000.0),
        (2, "web", "T-Shirt", "Clothing", "Pune", "2024-02", 1000.0),
        (3, "web", "Mixer", "Home & Kitchen", "Pune", "2024-03", 2000.0),
        (7, "shops", "Gadget", "Misc", "Pune", "2024-03", None),
        (8, "shops", "Pen", "Stationery", None, "2024-03", 5.12),
        (9, "shops", "Tee", "Clothing", "Pune", "2024-04", 1500.0),
    ]
    assert fact.select("email_masked", "phone_masked").distinct().collect() == [
        ("****@****.***", "**********")
    ]


def test_categories_are_sorted_by_revenue_descending(feeds, products):
    assert revenue_by_category(curate(feeds, products)).collect() == [
        ("Electronics", 45000.0, 1, 1.0, 90.9),
        ("Clothing", 2500.0, 2, 6.0, 5.05),
        ("Home & Kitchen", 2000.0, 1, 1.0, 4.04),
        ("Stationery", 5.12, 1, 1.0, 0.01),
        ("Misc", 0.0, 1, 1.0, 0.0),
    ]


def test_kpi_summary_returns_metrics_in_fixed_order(feeds, products):
    assert kpi_summary(curate(feeds, products)).collect() == [
        ("Total Revenue", 49505.12, None),
        ("Total Orders", 6.0, None),
        ("Average Order Value", 9901.02, None),
        ("Total Units Sold", 10.0, None),
        ("Average Discount Rate", 0.175, None),
        ("Total Discount Value", 6005.12, None),
        ("Online Revenue", 48500.0, None),
        ("Offline Revenue", 1005.12, None),
        ("Online Revenue %", 97.97, None),
        ("Offline Revenue %", 2.03, None),
        ("Top Selling Product", None, "Laptop"),
        ("Top Product Revenue", 45000.0, None),
    ]


def test_cleaning_funnel_row_counts_reconcile(feeds):
    assert cleaning_funnel(union_feeds(feeds)).collect() == [
        (1, "duplicate_row", 14, 1, 13),
        (2, "duplicate_id", 13, 3, 10),
        (3, "missing_key", 10, 2, 8),
        (4, "invalid_date", 8, 1, 7),
        (5, "invalid_quantity", 7, 1, 6),
    ]


def test_rejected_rows_preserve_raw_values_and_drop_contact_columns(feeds):
    rejected_df = rejected_rows(union_feeds(feeds))
    assert sorted(rejected_df.select("source", "row_no", "reason").collect()) == [
        ("shops", 1, "duplicate_id"),
        ("shops", 2, "duplicate_id"),
        ("shops", 3, "duplicate_id"),
        ("web", 2, "duplicate_row"),
        ("web", 5, "invalid_quantity"),
        ("web", 6, "missing_key"),
        ("web", 7, "missing_key"),
        ("web", 8, "invalid_date"),
    ]
    assert collect_by_transaction_id(rejected_df)[6].transaction_date == "31/02/2024"
    assert not {"email", "phone"} & set(rejected_df.columns)


def test_valid_resend_of_invalid_first_row_is_recoverable(feeds, products):
    recoverable_df = recoverable_transactions(
        union_feeds(feeds), current_catalog(products)
    )
    assert recoverable_df.collect() == [(4, "invalid_quantity", "shops", 2, 1500.0)]


@pytest.mark.parametrize(
    ("step", "dropped"),
    [
        (cleaning.drop_missing_keys, {6, 7}),
        (cleaning.drop_invalid_dates, {8}),
        (cleaning.keep_positive_quantity, {5}),
    ],
)
def test_each_filter_works_independently(feeds, step, dropped):
    filtered_df = step(cleaning.parse_dates(feeds["web"]))
    assert {row.row_no for row in filtered_df.collect()} == set(range(1, 9)) - dropped


def test_cleaning_rules_are_configurable(feeds, products):
    rules = CleaningRules(
        date_formats=["M/d/yyyy", "yyyy-M-d"],
        default_quantity=2,
        default_discount=0.5,
        prefer_catalog=True,
    )
    sales = collect_by_transaction_id(curate(feeds, products, rules))
    assert 1 not in sales
    assert (sales[2].transaction_date, sales[2].revenue) == (
        datetime(2024, 3, 2),
        500.0,
    )
    assert sales[3].quantity == 2.0
    assert sales[9].product_name == "T-Shirt"


def test_null_text_placeholder_overrides_catalog_fill(feeds, products):
    sales = collect_by_transaction_id(
        curate(feeds, products, CleaningRules(null_text="nan"))
    )
    assert (sales[3].product_name, sales[8].city) == ("Nan", "Nan")


def test_omits_optional_columns_missing_from_all_feeds(feeds, products):
    fact = curate({"web": feeds["web"].drop(*schemas.OPTIONAL_COLUMNS)}, products)
    omitted_columns = set(schemas.FACT_SCHEMA.names) - set(fact.columns)
    assert omitted_columns == {
        "customer_name",
        "payment_status",
        "email_masked",
        "phone_masked",
    }
    assert fact.count() == 3


def test_curate_is_independent_of_row_order_and_partitioning(spark, awkward_dir):
    sources = DataFolder(spark, awkward_dir).sources()
    shuffled = {
        name: feed.repartition(5).sortWithinPartitions(rand(1))
        for name, feed in sources.tables.items()
    }
    shuffled_products = shuffled.pop("product_details")
    assert_same_rows(
        curate(shuffled, shuffled_products).collect(),
        curate(sources.feeds, sources.products).collect(),
    )


def test_report_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, data_root
):
    plan = get_physical_plan(
        dashboard.revenue_by_city(spark, str(data_root / "sf0.001"))
    )
    assert not any(
        unused in plan
        for unused in ("customer_name", "email", "product_name", "Python")
    )
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning(transaction_id")
    assert "row_number(), 1, Partial" in pre_shuffle_plan


def test_full_rows_are_shuffled_once_without_catalog_broadcast(large_scale, data_root):
    sources = DataFolder(large_scale, str(data_root / "sf0.01")).sources()
    fact = curate(sources.feeds, sources.products)
    assert "Broadcast" not in get_physical_plan(fact)
    assert (
        sum("customer_name" in columns for columns in get_shuffled_columns(fact)) == 1
    )
    assert "Join" not in get_physical_plan(fact.select("city", "quantity"))


def test_catalog_fill_uses_matching_product_when_row_numbers_tie(large_scale):
    tied_rows = [
        sale(n, product_id=key, price=None) | {"row_no": 1}
        for n in range(50)
        for key in (n + 50, n)
    ]
    products = table(
        large_scale,
        [product(key, "pen", "toys", float(key)) for key in range(100)],
        schemas.CATALOG_SCHEMA,
    )
    fact = curate({"web": table(large_scale, tied_rows)}, products)
    assert sorted(fact.select("transaction_id", "product_id", "price").collect()) == [
        (n, n, n) for n in range(50)
    ]


def test_rows_with_nulls_in_different_columns_are_not_duplicates(spark):
    rows = [
        sale(1, city="x", category=None),
        sale(1, city=None, category="x"),
        sale(1, price=0.0),
        sale(1, price=-0.0),
    ]
    audit = audit_table(
        table(spark, [row | {"purchase_location": None} for row in rows]),
        "transaction_id",
    ).first()
    assert (audit.duplicate_rows, audit.duplicate_keys) == (1, 3)
