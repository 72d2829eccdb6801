"""The role-playing calendar dimension, used for both the purchase date and the ship date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    greatest,
    least,
    sequence,
    unix_date,
)

from starmart.functions.dates import calendar_fields
from starmart.schema import CALENDAR, DATE_ROLES
from starmart.sources.warehouse import Warehouse


def date_bounds(sales: DataFrame) -> DataFrame:
    """Return one row with ``first_date`` and ``last_date`` across both roles, null if there are no dates."""
    return sales.agg(
        F.min(least(*DATE_ROLES)).alias("first_date"),
        F.max(greatest(*DATE_ROLES)).alias("last_date"),
    )


def build_calendar_rows(dates: DataFrame) -> DataFrame:
    """Build calendar rows for the dates in ``full_date``."""
    return dates.withColumns(calendar_fields(col("full_date"))).select(
        *CALENDAR.columns
    )


def build_calendar(sales: DataFrame) -> DataFrame:
    """Build one row per day in the sales' date range (under four million rows up to year 9999)."""
    epoch_days = sequence(unix_date("first_date"), unix_date("last_date"))
    days = date_bounds(sales).select(explode(epoch_days).alias("day"))
    return build_calendar_rows(
        days.select(date_from_unix_date("day").alias("full_date"))
    )


def find_missing_dates(dates: DataFrame, existing_dates: DataFrame) -> DataFrame:
    return dates.join(existing_dates, "full_date", "left_anti")


def load_calendar(warehouse: Warehouse, sales: DataFrame) -> None:
    warehouse.replace({CALENDAR: build_calendar(sales)})


def extend_calendar(warehouse: Warehouse, sales: DataFrame) -> None:
    """Append missing dates within the sales' date range. Gaps outside that range are not filled."""
    warehouse.append(
        {CALENDAR: find_missing_dates(build_calendar(sales), warehouse[CALENDAR])}
    )


def append_missing_dates(warehouse: Warehouse, dates: DataFrame) -> None:
    """Append any dates in a single-column DataFrame that are missing from the calendar."""
    calendar_rows = build_calendar_rows(dates.toDF("full_date").dropna().distinct())
    missing_dates = find_missing_dates(calendar_rows, warehouse[CALENDAR])
    if not missing_dates.isEmpty():
        warehouse.append({CALENDAR: missing_dates})
