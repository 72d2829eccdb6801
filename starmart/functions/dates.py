"""Date expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    dayofmonth,
    element_at,
    floor,
    get,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    split,
    trunc,
    unix_seconds,
    weekday,
    year,
)

# English month and weekday names, in calendar order.
_MONTHS = "January February March April May June July August September October November December"
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"

_SECONDS_PER_DAY = 86_400


def date_key(date: Column | str) -> Column:
    """Return the date as an integer key in yyyymmdd format."""
    return year(date).cast("bigint") * 10_000 + month(date) * 100 + dayofmonth(date)


def month_name(date: Column | str) -> Column:
    return element_at(split(lit(_MONTHS), " "), month(date))


def weekday_name(date: Column | str) -> Column:
    return get(split(lit(_WEEKDAYS), " "), weekday(date))


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index in which every January is a multiple of 12."""
    return year(date) * 12 + month(date) - 1


def month_from_index(index: Column) -> Column:
    """Convert a ``month_index`` to the first day of that month."""
    return make_date(floor(index / 12).cast("int"), pmod(index, 12) + 1, lit(1))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def days_to_ship() -> Column:
    """Return the signed number of days from ``purchase_date`` to ``ship_date``."""
    return datediff("ship_date", "purchase_date")


def calendar_fields(date: Column) -> dict[str, Column]:
    """Return all date dimension columns for the given date."""
    return {
        "date_id": date_key(date),
        "full_date": date,
        "day_of_month": dayofmonth(date).cast("tinyint"),
        "month_number": month(date).cast("tinyint"),
        "month_name": month_name(date),
        "quarter_number": quarter(date).cast("tinyint"),
        "year_number": year(date).cast("smallint"),
        "weekday_name": weekday_name(date),
    }
