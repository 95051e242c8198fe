"""Tests for the ML models, covering holdout accuracy and invariants that must hold for any input."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, when

from tests.builders import make_fact, make_df, product, sale, table
from tests.compare import assert_same_rows, select
from tillroll import schemas
from tillroll.models import catalog_gaps, ridge
from tillroll.models.forecast import forecast_category_revenue
from tillroll.models.segments import segment_customers
from tillroll.operators.catalog import current_catalog
from tillroll.queries import estimates


def get_prediction_cases(
    data_dir: str, target_column: str, label_filter: str
) -> list[tuple]:
    return select(
        data_dir,
        f"""SELECT 'holdout', product_id, product_name, {target_column} FROM listed
            WHERE product_name IS NOT NULL AND {label_filter} AND product_id % 5 = 0
            UNION SELECT 'missing', product_id, product_name, NULL FROM fact
            WHERE product_name IS NOT NULL AND {target_column} IS NULL""",
    )


def assert_consistent_predictions_per_name(rows):
    assert len({(row.product_name, row[-1]) for row in rows}) == len(
        {row.product_name for row in rows}
    )


def test_missing_and_holdout_categories_are_predicted_from_training_labels(
    spark, data_dir
):
    rows = estimates.predict_missing_category(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        get_prediction_cases(data_dir, "category", "category IS NOT NULL"),
    )
    training_labels = select(
        data_dir,
        "SELECT category FROM listed WHERE product_id % 5 <> 0 AND product_name IS NOT NULL",
    )
    assert {row.predicted_category for row in rows} <= {
        category for (category,) in training_labels
    } - {None}
    assert_consistent_predictions_per_name(rows)


@pytest.mark.parametrize(("size", "accuracy"), [("sf0.01", 0.75), ("sf0.1", 0.85)])
def test_holdout_category_accuracy_meets_threshold(spark, data_root, size, accuracy):
    rows = (
        estimates.predict_missing_category(spark, str(data_root / size))
        .filter("kind = 'holdout'")
        .collect()
    )
    assert (
        np.mean([row.predicted_category == row.known_category for row in rows])
        >= accuracy
    )


def test_category_predictions_do_not_depend_on_partitioning(
    spark, large_scale, awkward_dir
):
    assert_same_rows(
        *(
            estimates.predict_missing_category(s, awkward_dir).collect()
            for s in (spark, large_scale)
        )
    )


def test_missing_and_holdout_prices_get_positive_estimates(spark, data_dir):
    rows = estimates.estimate_missing_price(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows], get_prediction_cases(data_dir, "price", "price > 0")
    )
    assert all(0 < row.estimated_price < math.inf for row in rows)
    assert_consistent_predictions_per_name(rows)


def test_price_accuracy_holds_for_first_and_last_tokens_of_large_vocabulary(spark):
    token_id = (col("id") / 2).cast("int")
    price = when(token_id % 2 == 0, 1000.0).otherwise(1.0)
    columns = {
        "product_id": col("id"),
        "product_name": format_string("w%05d", token_id),
        "price": price,
    }
    train_df = spark.range(120_000).withColumns(columns)
    predictions = catalog_gaps.regress_price(
        train_df, train_df.filter("id < 40 OR id >= 119960")
    ).collect()
    # Regularization shrinks the estimate for a token seen twice 5% towards the mean, and more with hash collisions.
    assert [row.estimated_price / row.price for row in predictions] == pytest.approx(
        [1] * 80, abs=0.15
    )


def test_large_vocabulary_fit_matches_closed_form_without_collecting_weights(
    spark, monkeypatch
):
    monkeypatch.setattr(
        catalog_gaps.LinearRegression,
        "fit",
        lambda *_: pytest.fail("All weights were collected"),
    )
    monkeypatch.setattr(ridge, "USES_PER_SALT", 100)
    rng, num_rows = np.random.default_rng(0), 2400
    token_ids = np.column_stack(
        [np.arange(num_rows) // 2, 1200 + rng.integers(5, size=num_rows)]
    )
    features = np.column_stack([np.eye(1205)[token_ids].sum(axis=1), np.ones(num_rows)])
    labels = features @ rng.normal(size=1206) + rng.normal(scale=0.1, size=num_rows)
    penalties = np.diag(
        [catalog_gaps.RIDGE_PENALTY / labels.std(ddof=1) / 2] * 1205 + [0]
    )
    weights = np.linalg.solve(features.T @ features + penalties, features.T @ labels)

    rows = [
        (n, f"w{rare} w{common}", math.exp(labels[n]))
        for n, (rare, common) in enumerate(token_ids)
    ]
    products_df = make_df(
        spark,
        [*rows, (num_rows, "--", None)],
        "product_id bigint, product_name string, price double",
    )
    *predictions, no_token_prediction = sorted(
        catalog_gaps.regress_price(products_df.dropna(), products_df).collect()
    )
    expected = np.exp(np.clip(features @ weights, labels.min(), labels.max()))
    assert [row.estimated_price for row in predictions] == pytest.approx(
        expected, rel=0.005
    )
    assert no_token_prediction.estimated_price == pytest.approx(
        math.exp(weights[-1]), rel=0.05
    )


def test_holdout_price_estimates_beat_median_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        estimates.estimate_missing_price(spark, data_dir)
        .filter("kind = 'holdout'")
        .collect()
    )
    [(median,)] = select(
        data_dir,
        "SELECT median(price) FROM listed WHERE price > 0 AND product_id % 5 <> 0",
    )
    error = sum(abs(math.log(row.estimated_price / row.known_price)) for row in rows)
    assert error <= 0.25 * sum(abs(math.log(median / row.known_price)) for row in rows)


@pytest.mark.parametrize(
    ("products", "category", "price"),
    [
        ([], None, None),
        ([product(1, "--", "toys", 4.0), product(2, "ball", "toys", 9.0)], "Toys", 6.0),
    ],
    ids=["no examples", "no shared words"],
)
def test_predictions_with_empty_or_minimal_training_data(
    spark, products, category, price
):
    fact = make_fact(spark, [sale(1, category=None, price=None)])
    catalog = current_catalog(table(spark, products, schemas.CATALOG_SCHEMA))
    assert catalog_gaps.predict_missing_category(fact, catalog).collect() == [
        ("missing", 104, "Pen", None, category)
    ]
    predictions = catalog_gaps.estimate_missing_price(fact, catalog).collect()
    assert_same_rows(predictions, [("missing", 104, "Pen", None, price)])


def test_each_category_gets_three_backtests_and_three_forecasts(spark, data_dir):
    expected = select(
        data_dir,
        """SELECT category, strftime(latest + to_months(step::INT), '%Y-%m'), if(step > 0, 'forecast', 'backtest'),
                  if(step > 0, NULL, (SELECT coalesce(sum(revenue), 0) FROM fact f
                                      WHERE f.category = steps.category
                                      AND date_trunc('month', f.transaction_date) = latest + to_months(step::INT)))
           FROM (SELECT DISTINCT category, unnest(range(-2, 4)) AS step,
                        (SELECT date_trunc('month', max(transaction_date)) FROM fact) AS latest
                 FROM fact WHERE category IS NOT NULL) steps""",
    )
    rows = estimates.forecast_category_revenue(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row.predicted_revenue < math.inf for row in rows)


def test_backtest_error_is_within_ten_percent_of_actual_revenue(spark, data_root):
    rows = (
        estimates.forecast_category_revenue(spark, str(data_root / "sf0.1"))
        .filter("kind = 'backtest'")
        .collect()
    )
    error = sum(abs(row.predicted_revenue - row.actual_revenue) for row in rows)
    assert error <= 0.1 * sum(row.actual_revenue for row in rows)


def seasonal_revenue(year: int, month: int) -> float:
    return 2.0 ** (year - 2021) * (300 if month == 11 else 100 + month)


def collect_forecasts(spark, monthly_revenue: dict) -> dict:
    sales = [
        sale(
            n, transaction_date=f"1/{month}/{year}", price=monthly_revenue[year, month]
        )
        for n, (year, month) in enumerate(monthly_revenue)
    ]
    return {
        row.year_month: row.predicted_revenue
        for row in forecast_category_revenue(make_fact(spark, sales)).collect()
    }


def test_forecast_captures_seasonality_and_trend_despite_missing_months_and_outlier_dates(
    spark,
):
    history = {
        (year, month): seasonal_revenue(year, month)
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
    }
    del history[2023, 8]
    target_months = [
        (2024, 10),
        (2024, 11),
        (2024, 12),
        (2025, 1),
        (2025, 2),
        (2025, 3),
    ]
    expected = {
        f"{year}-{month:02d}": seasonal_revenue(year, month)
        for year, month in target_months
    }
    assert collect_forecasts(spark, history | {(1970, 1): 1e6}) == pytest.approx(
        expected
    )


def test_forecast_uses_full_history_and_downweights_older_years(spark):
    flat_history = {
        (year, month): 100.0 for year in range(2014, 2025) for month in range(1, 13)
    }
    old_spike_forecast, recent_spike_forecast = (
        collect_forecasts(spark, flat_history | {(year, 1): 9000.0})["2025-01"]
        for year in (2015, 2020)
    )
    assert 110 < old_spike_forecast < recent_spike_forecast


def test_backtest_months_do_not_leak_into_training_data(spark):
    history = {
        (2024, 8): 10.0,
        (2024, 9): 30.0,
        (2024, 10): 9000.0,
        (2024, 12): -90000.0,
    }
    assert collect_forecasts(spark, history) == {
        **dict.fromkeys(["2024-10", "2024-11", "2024-12"], 20.0),
        **dict.fromkeys(["2025-01", "2025-02", "2025-03"], 0.0),
    }


def compute_segment_quality(rows) -> tuple[float, float]:
    """Return the fraction of customers assigned to their nearest centroid and the fraction of variance unexplained."""
    features = np.log1p(
        [[row.recency_days, row.orders, max(row.revenue, 0)] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    _, segments = np.unique([row.segment for row in rows], return_inverse=True)
    centroids = np.array(
        [
            features[segments == segment].mean(axis=0)
            for segment in range(segments.max() + 1)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(rows)), segments]
    return (
        squared_errors <= squared_distances.min(axis=1)
    ).mean(), squared_errors.sum() / (features**2).sum()


def test_customers_get_rfm_metrics_and_most_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    expected = select(
        data_dir,
        """SELECT customer_id, (SELECT max(transaction_date) FROM fact)::DATE - max(transaction_date)::DATE,
                  count(*), coalesce(sum(revenue::DECIMAL(38, 2)), 0)::DOUBLE
           FROM fact GROUP BY 1""",
    )
    rows = estimates.segment_customers(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert not rows or compute_segment_quality(rows)[0] >= 0.95


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_five_segments_explain_most_of_the_variance(spark, data_root, size):
    rows = estimates.segment_customers(spark, str(data_root / size)).collect()
    nearest_centroid_rate, unexplained_variance = compute_segment_quality(rows)
    assert {row.segment for row in rows} == set(range(5))
    assert nearest_centroid_rate >= 0.95 and unexplained_variance <= 0.4


@pytest.mark.parametrize(
    ("prices", "segments"), [([5.0], [0]), ([5.0, 5.0, 900.0, 900.0], [0, 0, 1, 1])]
)
def test_fewer_distinct_customers_than_segments(spark, prices, segments):
    fact = make_fact(
        spark, [sale(n, customer_id=n, price=price) for n, price in enumerate(prices)]
    )
    assert [
        row.segment for row in sorted(segment_customers(fact).collect())
    ] == segments
