"""Report entry points that query the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.reports import geography, people, products, shipping, standard, trends
from starmart.sources.warehouse import open_tables, sandbox


def revenue_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and average order value by continent."""
    return standard.revenue_by_continent(open_tables(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by purchase month."""
    return standard.monthly_sales_trend(open_tables(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return standard.top_products(open_tables(spark, data_dir))


def revenue_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by sales department."""
    return standard.revenue_by_department(open_tables(spark, data_dir))


def shipment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue for shipped and unshipped orders."""
    return standard.shipment_status(open_tables(spark, data_dir))


def avg_days_to_ship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average time from purchase to shipment in whole days."""
    return standard.avg_days_to_ship(open_tables(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by continent with year-to-date totals and growth rates."""
    return trends.monthly_revenue_growth(open_tables(spark, data_dir))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by day of the week."""
    return trends.sales_by_weekday(open_tables(spark, data_dir))


def quarterly_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarterly sales cube and save it as a summary table for dashboards."""
    source, warehouse = sandbox(spark, data_dir)
    return warehouse.save(
        "quarterly_sales_cube", "Gold", trends.quarterly_sales_cube(source)
    )


def daily_sales_and_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily time series of purchases, shipments and open orders."""
    return shipping.daily_sales_and_backlog(open_tables(spark, data_dir))


def purchase_to_ship_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by purchase month and ship month."""
    return shipping.purchase_to_ship_months(open_tables(spark, data_dir))


def days_to_ship_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping time statistics by priority and channel."""
    return shipping.days_to_ship_by_priority(open_tables(spark, data_dir))


def margin_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin by make and model."""
    return products.margin_by_model(open_tables(spark, data_dir))


def top_products_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products for each continent and year."""
    return products.top_products_per_continent(open_tables(spark, data_dir))


def geography_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue from shop level to the grand total."""
    return geography.geography_revenue_rollup(open_tables(spark, data_dir))


def purchases_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and revenue by number of purchases."""
    return people.purchases_per_customer(open_tables(spark, data_dir))


def financing_by_credit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the financed share of revenue by credit score band."""
    return people.financing_by_credit_band(open_tables(spark, data_dir))


def salesperson_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople within each department."""
    return people.salesperson_ranking(open_tables(spark, data_dir))
