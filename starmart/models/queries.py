"""Entry points that fit each model on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.models import forecast, markup, segments, shipping
from starmart.sources.warehouse import open_tables


def days_to_ship_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days to ship for every sale, including unshipped sales."""
    return shipping.predict_days_to_ship(open_tables(spark, data_dir))


def shipment_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each sale has shipped."""
    return shipping.predict_shipment(open_tables(spark, data_dir))


def price_markup_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sale price on cost price for each make."""
    return markup.fit_markup_by_make(open_tables(spark, data_dir))


def shop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shops into five segments."""
    return segments.segment_shops(open_tables(spark, data_dir))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue per country for the next three months."""
    return forecast.forecast_revenue(open_tables(spark, data_dir))


def monthly_revenue_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the revenue forecast on the last three months."""
    return forecast.backtest_forecast(open_tables(spark, data_dir))
