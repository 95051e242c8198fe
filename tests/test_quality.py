"""Test validation, matching and approximate queries. All names and contact details are synthetic."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, lit, rand

from tests.brute_force import find_nearest_match
from tests.builders import make_fact, sale, table
from tests.compare import assert_same_rows, select
from tillroll.quality import validation
from tillroll.quality.anomalies import find_suspected_duplicates
from tillroll.quality.customers import resolve_customer_identities
from tillroll.quality.products import cluster_product_names
from tillroll.quality.profiling import preview
from tillroll.quality.sketches import find_frequent_keys
from tillroll.queries import audits, dashboard
from tillroll.queries.shared_sql import REVENUE, title_case
from tillroll.reports.customers import estimate_customer_counts, customer_sketches


@pytest.fixture(scope="module")
def fact(spark):
    return make_fact(spark, [sale(1), sale(2, city=None, price=None), sale(3)])


def test_nulls_outside_ids_and_dates_do_not_fail_validation(fact):
    report = validation.validate_curated(fact).first()
    assert (report.passed, report.null_cells, report.cities) == (True, 3, ["Pune"])


@pytest.mark.parametrize(
    ("column", "value", "counted_as"),
    [
        ("transaction_id", "1", "duplicate_ids"),
        ("transaction_id", "NULL", None),
        ("product_id", "NULL", None),
        ("transaction_date", "NULL", None),
        ("quantity", "0", "bad_quantities"),
        ("email_masked", "'ada@mail.example'", "unmasked_emails"),
        ("phone_masked", "NULL", "unmasked_phones"),
    ],
)
def test_single_invalid_value_fails_validation(fact, column, value, counted_as):
    invalid_df = fact.withColumn(
        column, expr(f"IF(transaction_id = 3, {value}, {column})")
    )
    report = validation.validate_curated(invalid_df).first()
    assert not report.passed
    assert counted_as is None or report[counted_as] == 1


def test_raw_contact_columns_fail_validation(fact):
    unmasked_df = fact.withColumnRenamed("email_masked", "email").withColumn(
        "Phone", lit("0012345678")
    )
    report = validation.validate_curated(unmasked_df).first()
    assert (report.passed, report.unmasked_emails, report.unmasked_phones) == (
        False,
        3,
        3,
    )


def test_detects_contact_leaks_anywhere_in_long_names(spark):
    filler = "x" * 200_000
    names = [
        f"{filler} <ada@mail.example> tel. 00123-45678.",
        "1 " * 50_000 + "1",
        "flat 123 456 789",
        filler,
    ]
    leaks_df = validation.find_contact_leaks(
        make_fact(spark, [sale(n, customer_name=name) for n, name in enumerate(names)])
    )
    assert sorted(leaks_df.collect()) == [
        (0, 1, 1, f"{filler} <****@****.***> tel. **********."),
        (1, 0, 1, "**********"),
    ]


def test_preview_hides_contact_details_including_those_in_names(spark):
    feed_df = table(
        spark,
        [sale(n, customer_name="Ada (ada@mail.example) 0012345678") for n in range(5)],
    )
    preview_rows = preview(feed_df).collect()
    assert [row.row_no for row in preview_rows] == [1, 2, 3]
    assert "mail.example" not in repr(preview_rows) and "0012345678" not in repr(
        preview_rows
    )


def test_suspected_duplicates_are_paired_only_with_original(large_scale):
    fact_df = make_fact(
        large_scale,
        [sale(n, city=None, price=None) for n in range(3000)] + [sale(5000)],
    )
    assert sorted(find_suspected_duplicates(fact_df).collect()) == [
        (n, 0, 3000, None) for n in range(1, 3000)
    ]


def test_accounts_with_widely_shared_contact_resolve_to_one_identity(large_scale):
    same_email = [
        sale(n, customer_id=n, email="desk@mail.example", phone=None)
        for n in range(100, 3100)
    ]
    transitive = [
        sale(1, customer_id=3099, email=None),
        sale(2, customer_id=7, email=None, phone="(001) 234-5678"),
    ]
    unlinked = [
        sale(3, customer_id=5, email="n/a", phone="0000000000"),
        sale(4, customer_id=6, email="n/a", phone=None),
    ]
    identities = resolve_customer_identities(
        table(large_scale, same_email + transitive + unlinked)
    ).collect()
    assert sorted(identities) == [
        (5, 5, 1),
        (6, 6, 1),
        *((n, 7, 3001) for n in (7, *range(100, 3100))),
    ]


def test_product_names_cluster_transitively_under_best_selling_spelling(spark):
    names = ["t-shirt", "t shirts", "t shirts", "tshorts", "tshorts", "mug"]
    clusters_df = cluster_product_names(
        make_fact(spark, [sale(n, product_name=name) for n, name in enumerate(names)])
    )
    assert sorted(clusters_df.collect()) == [
        ("Mug", 1, "Mug", 1, 1),
        ("T Shirts", 2, "T Shirts", 3, 5),
        ("T-Shirt", 1, "T Shirts", 3, 5),
        ("Tshorts", 2, "T Shirts", 3, 5),
    ]


def test_orphan_products_match_nearest_catalog_name(spark, data_dir):
    candidates = select(
        data_dir,
        "SELECT product_id, lower(product_name) FROM listed WHERE product_name IS NOT NULL",
    )
    orphans = select(
        data_dir,
        """SELECT product_id, product_name, count(*) FROM fact ANTI JOIN listed USING (product_id)
           WHERE product_name IS NOT NULL GROUP BY ALL""",
    )
    expected = [
        (*orphan, *find_nearest_match(orphan[1].lower(), candidates))
        for orphan in orphans
    ]
    assert_same_rows(audits.match_orphan_products(spark, data_dir).collect(), expected)


def test_unmapped_cities_match_nearest_mapped_city_name(spark, data_dir):
    names = {
        city
        for (city,) in select(
            data_dir, f"SELECT {title_case('city')} FROM city_regions"
        )
    } - {None}
    candidates = [(city, city.lower()) for city in names]
    totals = select(
        data_dir,
        f"SELECT city, {REVENUE}::DOUBLE, count(*) FROM fact WHERE city IS NOT NULL GROUP BY 1",
    )
    expected = [
        (*row, *find_nearest_match(row[0].lower(), candidates))
        for row in totals
        if row[0] not in names
    ]
    assert_same_rows(dashboard.unlisted_cities(spark, data_dir).collect(), expected)


def test_approximate_percentiles_are_within_rank_error(spark, data_dir):
    values = defaultdict(list)
    unpivot_sql = "SELECT source, name, value FROM raw UNPIVOT (value FOR name IN (price, quantity, discount)) ORDER BY 3"
    for source, column, value in select(data_dir, unpivot_sql):
        values[source, column].append(value)
    rows = audits.approx_numeric_summary(spark, data_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 30
    for source, column, pct, count, estimate in rows:
        sorted_values = values[source, column]
        assert count == len(sorted_values)
        assert estimate in (sorted_values or [None])
        assert bisect_left(sorted_values, estimate) <= (pct / 100 + 0.005) * count + 1
        assert bisect_right(sorted_values, estimate) >= (pct / 100 - 0.005) * count - 1


def test_finds_frequent_keys_across_partitions_and_in_mostly_null_columns(spark):
    df = spark.range(0, 200_000, numPartitions=16).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 200 = 1 AND id > 200 THEN -2 ELSE id END AS transaction_id",
        "IF(id % 50 = 0, IF(id % 10000 = 0, -3, id), NULL) AS customer_id",
        "bigint(NULL) AS product_id",
    )
    actual = sorted(find_frequent_keys(df).collect())
    assert actual == [
        ("customer_id", -3, 20, 4000),
        ("transaction_id", -1, 1000, 200_000),
    ]


def test_customer_estimates_are_within_tolerance_and_order_counts_are_exact(
    spark, data_dir
):
    exact = select(
        data_dir,
        """SELECT city, period, count(*), count(DISTINCT customer_id)
           FROM (SELECT *, unnest([year_month, year::VARCHAR, 'all']) AS period FROM fact) GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row.approx_customers
        for row in dashboard.approx_customer_counts(spark, data_dir).collect()
    }
    assert set(estimates) == {row[:3] for row in exact}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact
    )


def test_large_sketches_count_returning_customers_once(spark):
    sales_df = spark.range(600_000).selectExpr(
        "'Pune' AS city",
        "concat('2024-0', 1 + id DIV 200000) AS year_month",
        "id % 250000 AS customer_id",
    )
    sketches_df = customer_sketches(sales_df)
    assert all(len(row.customers) < 17_000 for row in sketches_df.collect())
    counts = {
        row.period: row.approx_customers
        for row in estimate_customer_counts(sketches_df).collect()
    }
    expected = {
        "2024-01": 200_000,
        "2024-02": 200_000,
        "2024-03": 200_000,
        "2024": 250_000,
        "all": 250_000,
    }
    assert counts == pytest.approx(expected, rel=0.03)


def test_audit_sample_draws_up_to_twenty_sales_per_stratum(spark, data_dir):
    sales = select(
        data_dir,
        """SELECT transaction_id, source, year_month, count(*) OVER stratum, product_id, product_name,
                  transaction_date, price, quantity, discount, revenue,
                  transaction_id <= median(transaction_id) OVER stratum
           FROM fact WINDOW stratum AS (PARTITION BY source, year_month)""",
    )
    in_lower_half = {row[:-1]: row[-1] for row in sales}
    sample = audits.audit_sample(spark, data_dir).collect()
    assert len(set(sample)) == len(sample) and set(sample) <= set(in_lower_half)
    assert Counter(row[1:3] for row in sample) == {
        row[1:3]: min(row[3], 20) for row in sales
    }
    lower_half_flags = [in_lower_half[row] for row in sample if row.stratum_rows > 40]
    assert (
        len(lower_half_flags) < 500
        or 0.4 <= sum(lower_half_flags) / len(lower_half_flags) <= 0.6
    )


def test_audit_sample_is_deterministic_regardless_of_row_order(spark):
    fact_df = make_fact(spark, [sale(n) for n in range(200)])
    reordered_df = fact_df.repartition(7).sortWithinPartitions(rand(1))
    assert_same_rows(
        validation.audit_sample(reordered_df).collect(),
        validation.audit_sample(fact_df).collect(),
    )
