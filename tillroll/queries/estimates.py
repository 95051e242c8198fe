"""Predictions, forecasts and model fits based on the product catalog and curated sales."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import catalog_gaps, discounts, forecast, segments
from tillroll.queries._inputs import sales, load_sales_and_catalog


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories missing from both the feed and the catalog, using a model trained on catalog names."""
    return catalog_gaps.predict_missing_category(
        *load_sales_and_catalog(spark, data_dir)
    )


def estimate_missing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices missing from both the feed and the catalog, using a model trained on catalog names."""
    return catalog_gaps.estimate_missing_price(*load_sales_and_catalog(spark, data_dir))


def forecast_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's revenue for the next three months, with a backtest on the last three."""
    return forecast.forecast_category_revenue(sales(spark, data_dir))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(sales(spark, data_dir))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of discounts on quantity purchased for each category."""
    return discounts.fit_discount_response(sales(spark, data_dir))
