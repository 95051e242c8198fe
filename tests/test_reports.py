"""Test report properties that unordered SQL comparisons miss: sort order, tie-breaking, pivoting and precision."""

import re

import pytest
from pyspark.sql.functions import count_distinct, grouping_id, lit

from tests.builders import make_fact, get_physical_plan, sale, get_shuffled_columns
from tests.compare import assert_same_rows
from tillroll.plans.reporting import SUMMARIES, build_reports, aggregate_for_reports
from tillroll.reports import cube as cubes
from tillroll.reports import periods, products, summaries
from tillroll.reports.cube import build_dashboard_cube
from tillroll.reports.kpis import compute_kpis
from tillroll.sizing import estimate_size_bytes


@pytest.fixture(scope="module")
def fact(spark):
    return make_fact(
        spark,
        [
            sale(
                1,
                city="b",
                category="misc.",
                product_name="Zip",
                purchase_location=None,
                price=5.0,
            ),
            sale(
                2,
                city=None,
                category="city",
                product_name=None,
                payment_method="cash",
                price=5.0,
            ),
            sale(
                3,
                city="a",
                category=None,
                product_name="Éclair",
                transaction_date="01/01/1970",
                price=5.0,
            ),
            sale(
                4,
                city="c",
                category="unknown",
                product_id=1,
                purchase_location="kiosk",
                price=2.0,
            ),
            sale(
                5, city="c", category="a`b", product_id=2, product_name=None, price=7.0
            ),
        ],
    )


@pytest.mark.parametrize(
    ("report", "first_column"),
    [
        (summaries.revenue_by_city, ["C", "A", "B", None]),
        (summaries.revenue_by_product, [2, 104, 104, 104, 1]),
        (summaries.revenue_by_payment, ["Upi", "Cash"]),
        (summaries.revenue_by_channel, ["kiosk", "online", None]),
        (summaries.monthly_revenue, ["1970-01", "2024-03"]),
    ],
)
def test_summaries_are_sorted(fact, report, first_column):
    assert [row[0] for row in report(fact).collect()] == first_column


def test_ties_are_broken_by_code_point_with_nulls_last(fact):
    top_rows = (
        products.top_products(fact, count=4).select("place", "product_name").collect()
    )
    assert top_rows == [(1, None), (2, "Zip"), (3, "Éclair"), (4, None)]
    assert compute_kpis(fact).select("top_product", "top_product_revenue").first() == (
        "Zip",
        5.0,
    )


def test_pivot_has_one_column_per_category(fact):
    pivot_df = summaries.city_category_matrix(fact)
    assert pivot_df.columns == ["city", "A`B", "City ", "Misc.", "Unknown"]
    assert pivot_df.collect() == [
        ("A", 0, 0, 0, 5),
        ("B", 0, 0, 5, 0),
        ("C", 7, 0, 0, 2),
        (None, 0, 5, 0, 0),
    ]
    assert (None, "City", 5.0) in summaries.unpivot_matrix(pivot_df).collect()


def test_pivot_accepts_explicit_categories(fact):
    pivot_df = summaries.city_category_matrix(fact, ["Toys", "Misc."])
    assert pivot_df.columns == ["city", "Toys", "Misc."]
    assert ("B", 0.0, 5.0) in pivot_df.collect()


def test_pivot_exceeding_max_values_raises_instead_of_truncating(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "2")
    with pytest.raises(ValueError, match="pivotMaxValues"):
        summaries.city_category_matrix(
            make_fact(session, [sale(n, category=f"c{n}") for n in range(3)])
        )


def test_summaries_from_preaggregated_totals_match_fact_table_summaries(fact):
    for name, summary_df in build_reports(aggregate_for_reports(fact)).items():
        build_report, _ = SUMMARIES[name]
        assert_same_rows(summary_df.collect(), build_report(fact).collect())


def test_revenue_keeps_cent_precision_with_large_amounts(spark):
    prices = [1e15, *[0.01] * 7, -1e15]
    fact_df = make_fact(spark, [sale(n, price=price) for n, price in enumerate(prices)])
    assert summaries.monthly_revenue(fact_df).first().revenue == 0.07


def test_prior_year_to_date_handles_leap_day(spark):
    prices = {
        "28/02/2023": 1.0,
        "01/03/2023": 2.0,
        "29/02/2024": 4.0,
        "28/02/2025": 8.0,
        "01/03/2025": 16.0,
    }
    fact_df = make_fact(
        spark,
        [
            sale(n, transaction_date=day, price=prices[day])
            for n, day in enumerate(prices)
        ],
    )
    report = (
        periods.compute_period_to_date_revenue(fact_df).orderBy("sale_date").collect()
    )
    assert [row.prior_year_to_date for row in report] == [0.0, 0.0, 1.0, 0.0, 4.0]


def test_cube_does_not_shuffle_customers_per_grouping_set(fact):
    shuffles = [
        line
        for line in get_physical_plan(build_dashboard_cube(fact)).splitlines()
        if "Exchange" in line
    ]
    assert not any(
        "customer_id" in shuffle and "rolled_up" in shuffle for shuffle in shuffles
    )
    # Five grouping keys, one partial sum each for orders and units, and three columns for exact revenue.
    assert (
        max(
            len(columns)
            for columns in get_shuffled_columns(build_dashboard_cube(fact))
            if "customer_id" in columns
        )
        == 10
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_cube_partition_count_scales_with_input_size(fact, monkeypatch, copies):
    monkeypatch.setattr(cubes, "BYTES_PER_TASK", estimate_size_bytes(fact) // 100)
    cube_df = build_dashboard_cube(fact.union(fact) if copies == 2 else fact)
    # AQE does not coalesce partitions when the partition count is explicit.
    [num_partitions] = re.findall(
        r"hashpartitioning\(customer_id#\w+, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(cube_df),
    )
    assert int(num_partitions) >= 100 * copies


@pytest.mark.parametrize("filters", [["city"], ["city", "category", "payment_method"]])
def test_cube_accepts_custom_dimensions(fact, filters):
    expected_df = fact.cube(*filters).agg(grouping_id(), count_distinct("customer_id"))
    cube_df = build_dashboard_cube(fact, filters).select(
        *filters, "rolled_up", "customers"
    )
    assert_same_rows(cube_df.collect(), expected_df.collect())


@pytest.mark.parametrize(
    ("quantities", "units"), [([0.1] * 10, 1), ([2.9999996], 2), ([1e24, 0.5], 1e24)]
)
def test_units_are_summed_exactly_before_truncation(spark, quantities, units):
    fact_df = make_fact(
        spark, [sale(n, quantity=quantity) for n, quantity in enumerate(quantities)]
    )
    assert compute_kpis(fact_df).first().total_units == units


def test_reports_include_extreme_price_without_overflow(spark):
    fact_df = make_fact(
        spark,
        [sale(1, price=1e40, product_id=1), sale(2), sale(3, city="Agra", price=0.07)],
    )
    assert summaries.revenue_by_city(fact_df).collect() == [
        ("Pune", 1e40, 2, 2.0),
        ("Agra", 0.07, 1, 1.0),
    ]
    assert [
        row.cumulative_pct for row in products.product_contribution(fact_df).collect()
    ] == [100, 100]


def test_input_column_named_like_measure_does_not_affect_report(fact):
    with_orders_df = fact.withColumn("orders", lit(3))
    assert (
        summaries.revenue_by_city(with_orders_df).collect()
        == summaries.revenue_by_city(fact).collect()
    )
