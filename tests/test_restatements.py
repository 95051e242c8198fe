"""Test sale-level and monthly diffs between two versions of the fact table."""

import pytest
from pyspark.sql.functions import expr

from tests.builders import make_fact, sale
from tests.compare import assert_same_rows
from tillroll.operators import sieve
from tillroll.quality import restatements
from tillroll.quality.restatements import (
    compare_facts,
    compare_refreshes,
    restated_months,
)


@pytest.fixture(scope="module")
def changes(spark):
    old_sales = [sale(1), sale(2), sale(3), sale(4, price=None), sale(5, city=None)]
    new_sales = [
        sale(2, city=" PUNE", transaction_date="2024-03-01"),
        sale(3, transaction_date="1/4/2024", price=12.0),
        sale(4, price=0.5),
        sale(5, city=None),
        sale(6, transaction_date="1/4/2024", price=None),
    ]
    return compare_facts(make_fact(spark, old_sales), make_fact(spark, new_sales))


def test_diff_excludes_unchanged_sales(changes):
    assert sorted(changes.collect()) == [
        (1, "removed", None, "2024-03", None, 10.0, None),
        (3, "changed", "price,transaction_date", "2024-03", "2024-04", 10.0, 12.0),
        (4, "changed", "price", "2024-03", "2024-03", None, 0.5),
        (6, "added", None, None, "2024-04", None, None),
    ]


def test_monthly_restatement_is_broken_down_by_cause(changes):
    assert sorted(restated_months(changes).collect()) == [
        ("2024-03", -2, -19.5, 0.0, -10.0, -10.0, 0.5),
        ("2024-04", 2, 12.0, 0.0, 0.0, 12.0, 0.0),
    ]


def test_unchanged_sales_are_filtered_before_full_row_join(spark, monkeypatch):
    unchanged = [sale(n) for n in range(10, 500)]
    old_df = make_fact(spark, [*unchanged, sale(1), sale(2, city=None, category="x")])
    new_df = make_fact(spark, [*unchanged, sale(3), sale(2, city="x", category=None)])
    join_input_counts = []

    def compare_facts_spy(old_df, new_df, compare_columns):
        join_input_counts.extend([old_df.count(), new_df.count()])
        return compare_facts(old_df, new_df, compare_columns)

    monkeypatch.setattr(restatements, "compare_facts", compare_facts_spy)
    actual = sorted(row[:3] for row in compare_refreshes(old_df, new_df).collect())
    assert actual == [
        (1, "removed", None),
        (2, "changed", "category,city"),
        (3, "added", None),
    ]
    assert join_input_counts == [2, 2]


@pytest.mark.parametrize("cells", [1, sieve.CELLS])
def test_diff_is_correct_with_edge_case_ids_and_saturated_filter(
    spark, monkeypatch, cells
):
    monkeypatch.setattr(sieve, "CELLS", cells)
    fact_df = make_fact(spark, [sale(n, price=float(n % 7 == 0)) for n in range(200)])
    old_df = fact_df.withColumn(
        "transaction_id", expr("nullif(transaction_id % 150, 3)")
    )
    new_df = fact_df.withColumn(
        "transaction_id", expr("CAST(nullif(transaction_id, 5) AS INT)")
    )
    expected_df = compare_facts(
        old_df, new_df, sorted(fact_df.drop("transaction_id").columns)
    )
    assert_same_rows(compare_refreshes(old_df, new_df).collect(), expected_df.collect())
