"""Test named queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from tests.builders import make_delivery, product, sale, write_source_tables
from tests.compare import assert_same_rows
from tillroll.queries import audits, cleaning, dashboard, publishing, updates


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected, **tables):
        assert_same_rows(
            query(spark, write_source_tables(tmp_path, **tables)).collect(), expected
        )

    return assert_query_result


def sales(columns: str, *rows: tuple) -> list[dict]:
    """Build sales with sequential IDs starting at 1, overriding the defaults for the given columns."""
    return [
        sale(transaction_id, **dict(zip(columns.split(), row)))
        for transaction_id, row in enumerate(rows, start=1)
    ]


def test_revenue_bridge_reconciles_with_new_and_discontinued_categories(check):
    rows = sales(
        "transaction_date category product_id price quantity",
        ("1/1/2020", "toys", 1, 99.0, 1.0),
        ("1/1/2023", "toys", 1, 10.0, 2.0),
        ("1/1/2024", "toys", 1, 12.0, 3.0),
        ("1/1/2024", "toys", 1, None, 9.0),
        ("1/1/2023", "maps", 2, 500.0, 1.0),
        ("1/1/2024", None, 3, 90.0, 1.0),
    )
    expected = [
        ("Toys", 2024, 20.0, 10.0, 6.0, 0.0, 0.0, 36.0),
        ("Maps", 2024, 500.0, 0.0, 0.0, 0.0, -500.0, 0.0),
        (None, 2024, 0.0, 0.0, 0.0, 90.0, 0.0, 90.0),
    ]
    check(dashboard.revenue_bridge, expected, retail_data1=rows)


def test_revenue_trend_compares_across_gaps_and_has_null_growth_from_zero(check):
    rows = sales(
        "transaction_date price",
        ("1/12/2023", None),
        ("1/1/2024", 0.1),
        ("1/4/2024", 0.1),
        ("2/4/2024", 0.2),
    )
    expected = [
        ("2023-12", 0.0, 1, None, None, 0.0),
        ("2024-01", 0.1, 1, 0.1, None, 0.1),
        ("2024-04", 0.3, 2, 0.2, 200.0, 0.4),
    ]
    check(dashboard.revenue_trend, expected, retail_data1=rows)


def test_category_trends_use_exact_prior_month_and_prior_year(check):
    rows = sales(
        "transaction_date category price",
        ("1/2/2023", None, 5.0),
        ("1/1/2024", "toys", None),
        ("1/2/2024", None, 30.0),
        ("1/2/2024", "toys", 10.0),
    )
    expected = [
        (None, "2023-02", 5.0, 1, 100.0, None, None),
        ("Toys", "2024-01", 0.0, 1, None, None, None),
        (None, "2024-02", 30.0, 1, 75.0, None, 5.0),
        ("Toys", "2024-02", 10.0, 1, 25.0, 0.0, None),
    ]
    check(dashboard.category_trends, expected, retail_data1=rows)


def test_retention_counts_distinct_customers_per_month(check):
    rows = sales(
        "customer_id transaction_date price",
        (1, "1/11/2023", 1.0),
        (1, "9/11/2023", 2.0),
        (2, "5/11/2023", 4.0),
        (1, "1/2/2024", None),
        (3, "1/2/2024", 8.0),
    )
    expected = [
        ("2023-11", 0, 2, 2, 100.0, 7.0),
        ("2023-11", 3, 1, 2, 50.0, 0.0),
        ("2024-02", 0, 1, 1, 100.0, 8.0),
    ]
    check(dashboard.customer_retention, expected, retail_data1=rows)


def test_city_maps_to_last_listed_region_even_if_null(check):
    region_mappings = [
        ("pune", "east"),
        (" PUNE", "west"),
        ("agra", "north"),
        ("Agra", None),
        (None, "south"),
    ]
    check(
        dashboard.revenue_by_region,
        [("West", 30.0, 3, 1, 50.0), (None, 30.0, 3, 2, 50.0)],
        retail_data1=sales("city", *zip(["Pune", "pune", "Pune", "Agra", "Goa", None])),
        city_regions=[
            {"city": city, "region_name": region} for city, region in region_mappings
        ],
    )


def test_price_index_excludes_outliers_and_carries_forward_across_gaps(check):
    rows = sales(
        "transaction_date product_id price",
        *[("1/1/2024", product_id, 10.0) for product_id in (1, 2, 3)],
        ("1/1/2024", 1, 1000.0),
        ("1/2/2024", 1, 30.0),
        ("1/2/2024", 2, 7.5),
        ("1/2/2024", 3, 100.0),
        ("1/3/2024", 1, 0.0),
        ("1/4/2024", 1, 60.0),
    )
    expected = [
        ("2024-01", 0, 0, None, 100.0),
        ("2024-02", 2, 1, 1.5, 150.0),
        ("2024-04", 0, 0, None, 150.0),
    ]
    check(
        dashboard.like_for_like_prices,
        [("Stationery", *row) for row in expected],
        retail_data1=rows,
    )


def test_dormant_products_ignores_months_without_any_sales(check):
    months_by_product = {
        1: [1, 2, 3, 5, 6, 7, 10],
        2: [3, 5, 6, 7, 8, 9],
        3: [6, 7, 8, 9, 10, 11],
        4: [1, 2, 3, 5, 6, 12],
    }
    rows = sales(
        "product_id transaction_date",
        *[
            (product_id, f"9/{month}/2024")
            for product_id in months_by_product
            for month in months_by_product[product_id]
        ],
    )
    expected = [
        (1, "2024-01", date(2024, 7, 9), 6, 2, 6, 60.0, date(2024, 10, 9)),
        (2, "2024-03", date(2024, 9, 9), 6, 3, 6, 60.0, None),
    ]
    check(dashboard.dormant_products, expected, retail_data1=rows)


def test_star_schema_has_dimension_rows_for_unknown_products_and_null_cities(
    spark, tmp_path
):
    rows = sales(
        "product_id city customer_name", (7, None, "Old Name"), (7, "Pune", None)
    )
    data_dir = write_source_tables(
        tmp_path, retail_data1=rows, product_details=[product(8, "ink", "office", 1.0)]
    )
    members_df = publishing.publish_star_schema(spark, data_dir)
    assert members_df.filter("dimension = 'date'").count() == 366
    expected = [
        ("date", "2024-03-01", "Mar", "2024-Q1", 2, 20.0),
        ("product", "7", None, None, 2, 20.0),
        ("product", "8", "Ink", "Office", 0, 0.0),
        ("customer", "11", None, None, 2, 20.0),
        ("city", None, None, None, 1, 10.0),
        ("city", "Pune", "Pune", None, 1, 10.0),
    ]
    assert_same_rows(
        members_df.filter("dimension <> 'date' OR orders > 0").collect(), expected
    )


def test_reconcile_feeds_flags_value_conflicts_and_ignores_formatting(check):
    reformatted_sale = sale(
        1, city=" PUNE", transaction_date="2024-03-01 09:00:00", discount=float("nan")
    )
    check(
        audits.reconcile_feeds,
        [
            (1, 1, 2, "agree", None),
            (2, 2, 1, "conflict", "city,price"),
            (3, 3, None, "only_feed1", None),
            (4, None, 4, "only_feed2", None),
        ],
        retail_data1=[sale(1, discount=None), sale(2), sale(3), sale(None)],
        retail_data2=[
            sale(2, price=11.0, city=None),
            reformatted_sale,
            sale(2),
            sale(4),
        ],
    )


def test_feed_health_uses_28_day_lookback_window(check):
    rows = sales(
        "transaction_date price",
        ("1/1/2024", None),
        *[(f"{day}/1/2024", 1.0) for day in (1, 29, 30)],
    )
    expected = [
        ("retail_data1", date(2024, 1, 1), 2, 1, None, 0.0, None),
        ("retail_data1", date(2024, 1, 29), 1, 0, 27, 2 / 28, 50.0),
        ("retail_data1", date(2024, 1, 30), 1, 0, 0, 1 / 28, 0.0),
    ]
    check(
        audits.daily_feed_health,
        expected,
        retail_data1=rows,
        retail_data2=[sale(9, transaction_date="never")],
    )


def test_catalog_audit_validates_last_entry_per_product(check):
    entries = [
        product(1, "pen", "toys", 2.0),
        product(1, " PEN", "Toys", 2.0),
        product(1, "pen", " ", 0.0),
    ]
    check(
        audits.audit_catalog,
        [(1, 3, 2, False, True, True, 2), (None, 2, 1, True, False, True, 0)],
        product_details=entries
        + [product(None, None, "toys", price) for price in (None, float("inf"))],
        retail_data1=sales("product_id", (1,), (1,), (2,)),
    )


def test_price_outliers_differ_from_median_by_more_than_factor_of_three(check):
    prices = [3.0, 4.0, 10.0, 14.0, 36.0, 37.0, 0.0, None]
    rows = sales(
        "product_id price",
        *[(1, price) for price in prices],
        *[(2, 1.0)] * 3,
        (2, 99.0),
    )
    check(
        audits.price_outliers,
        [(1, 1, 3.0, 12.0, 6, "low"), (6, 1, 37.0, 12.0, 6, "high")],
        retail_data1=rows,
    )


def test_conform_products_applies_only_non_null_catalog_values(check):
    check(
        cleaning.conform_products,
        [
            (1, 1, "Pen", "Office", True, False, True),
            (2, 2, "Ink", "Stationery", True, True, False),
            (3, 3, "Pen", "Stationery", False, False, False),
        ],
        retail_data1=sales("product_id", (1,), (2,), (3,)),
        product_details=[
            product(1, "a", "b", 1.0),
            product(1, " PEN", "office", 1.0),
            product(2, "ink", None, 1.0),
        ],
    )


def test_dates_are_ambiguous_only_if_month_first_parse_differs(check):
    rows = sales(
        "transaction_date",
        *zip(["3/2/2024", "3/3/2024", "25/3/2024", "3/25/2024", "31/2/2024", None]),
    )
    expected = [("d/M/yyyy", 3, 1), ("M/d/yyyy", 1, 0), (None, 2, 0)]
    check(
        audits.date_format_audit,
        [("retail_data2", *row) for row in expected],
        retail_data2=rows,
    )


def test_payment_settlement_uses_latest_valid_delivery(check):
    deliveries = [
        make_delivery(2, 5, 1, payment_status="failed"),
        make_delivery(1, 5, 1, payment_status="paid"),
        make_delivery(3, 6, 1, payment_status="refunded", quantity=0.0),
        make_delivery(4, 5, 2, payment_status=None),
        make_delivery(5, 5, 9),
    ]
    check(
        audits.payment_settlements,
        [("Pending", "Failed", 1, 7.0), ("Pending", None, 1, 0.0)],
        retail_data1=sales(
            "payment_status price", ("pending", 7.0), ("pending", None), ("paid", 1.0)
        ),
        feed_deliveries=deliveries,
    )


def test_delivery_delays_use_first_delivery_per_sale(check):
    arrivals = [(1, 1, 1), (1, 1, 1), (2, 9, 1), (3, 4, 2), (4, 4, 3), (5, 4, 4)]
    rows = [
        make_delivery(*arrival, transaction_date="1/1/2025", price=2.0)
        for arrival in arrivals
    ]
    rows[-1]["price"] = None
    check(
        updates.delivery_delays,
        [("shop", 0, 1, 2.0, 25.0), ("shop", 3, 3, 4.0, 100.0)],
        feed_deliveries=rows,
    )


def test_catalog_history_skips_superseded_updates_and_has_gap_while_deleted(check):
    def make_update(update_id: int, day: int, price: float | None) -> dict:
        metadata = {
            "update_id": update_id,
            "changed_at": datetime(2025, 1, day),
            "is_deleted": price is None,
        }
        return product(1, "pen", None, price) | metadata

    check(
        updates.catalog_history,
        [
            (1, None, datetime(2025, 1, 2), "Pen", "Toys", 1.0, None),
            (1, datetime(2025, 1, 2), datetime(2025, 1, 5), "Pen", None, 3.0, 2),
            (1, datetime(2025, 1, 9), None, "Pen", None, 4.0, 4),
        ],
        product_details=[product(1, "pen", "toys", 1.0)],
        product_updates=[
            make_update(2, 2, 3.0),
            make_update(1, 2, 2.0),
            make_update(3, 5, None),
            *[make_update(4, 9, 4.0)] * 2,
        ],
    )
