"""Monthly revenue forecasts per country.

Monthly revenue is modelled as ``days * season * (level + slope * month)``.

* ``days`` counts the days covered by the calendar up to the last purchase, so a partial month
  is not mistaken for a revenue drop. A month with no sales in any country is treated as missing
  data and excluded; in other months, a country with no sales has zero revenue.
* ``season`` is pooled across countries, as most have too little data for their own estimate.
* ``level`` and ``slope`` come from a weighted least-squares fit per country, with recent months
  weighted most. The slope is shrunk toward the global growth rate according to its uncertainty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    explode,
    get,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    try_divide,
    unix_date,
)

from starmart.functions.dates import month_from_index, month_index
from starmart.functions.measures import or_zero, sum_columns, total_revenue
from starmart.functions.text import normalized_columns
from starmart.reports.trends import sales_with_location
from starmart.schema import CALENDAR, MONEY_TOTAL
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables

HORIZON_MONTHS = 3

_COUNTRY_COLUMNS = ["continent", "country_or_state"]
_HALF_LIFE_MONTHS = 18


@dataclass(frozen=True)
class _SeasonalTrend:
    """Month-of-year seasonal factors and the monthly growth rate, shared by all countries."""

    season: list[float]
    growth: float

    def exposure(self, month: Column, days: Column) -> Column:
        return days * get(lit(self.season), pmod(month, 12))


def forecast_revenue(tables: Tables, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast revenue per country for the ``horizon`` months after the last purchase month."""
    return _forecast_from_totals(_monthly_totals(tables), tables[CALENDAR], horizon)


def backtest_forecast(tables: Tables, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Hold out the last ``horizon`` months and return the forecast with ``actual_revenue``."""
    totals = _monthly_totals(tables)
    last_month = totals.agg(F.max("month")).first()[0]
    train_df = totals.filter(col("month") <= lit(last_month) - horizon)
    actuals = totals.select(
        *_COUNTRY_COLUMNS,
        month_from_index(col("month")).alias("month_start"),
        col("total_revenue").alias("actual_revenue"),
    )
    forecast = _forecast_from_totals(train_df, tables[CALENDAR], horizon)
    return forecast.join(actuals, [*_COUNTRY_COLUMNS, "month_start"], "left").fillna(0)


def _monthly_totals(tables: Tables) -> DataFrame:
    day = unix_date("purchase_date")
    return materialize(
        sales_with_location(tables, *normalized_columns(*_COUNTRY_COLUMNS))
        .groupBy(*_COUNTRY_COLUMNS, month_index("purchase_date").alias("month"))
        .agg(
            total_revenue(), F.min(day).alias("first_day"), F.max(day).alias("last_day")
        )
    )


def _forecast_from_totals(
    totals: DataFrame, calendar: DataFrame, horizon: int
) -> DataFrame:
    first_day, last_day, last_month = totals.agg(
        *map(or_zero, [F.min("first_day"), F.max("last_day"), F.max("month")])
    ).first()
    observed = (
        calendar.filter(unix_date("full_date").between(first_day, last_day))
        .groupBy(month_index("full_date").alias("month"))
        .agg(count("*").alias("days"))
        .join(totals.groupBy("month").agg(*sum_columns("total_revenue")), "month")
    )
    trend = _fit_seasonal_trend(observed, last_month)
    history = (
        totals.groupBy(*_COUNTRY_COLUMNS)
        .agg(explode(sequence(F.min("month"), lit(last_month))).alias("month"))
        .join(observed.select("month", "days"), "month")
        .join(totals, [*_COUNTRY_COLUMNS, "month"], "left")
    )

    months_ahead = col("months_ahead")
    month_start = month_from_index(months_ahead + last_month)
    exposure = trend.exposure(
        months_ahead + last_month, dayofmonth(F.last_day(month_start))
    )
    prediction = (
        greatest(col("level") + col("slope") * months_ahead, lit(0.0)) * exposure
    )
    return (
        _fit_country_trends(history, trend, last_month)
        .withColumn("months_ahead", explode(sequence(lit(1), lit(horizon))))
        .select(
            *_COUNTRY_COLUMNS,
            month_start.alias("month_start"),
            months_ahead,
            "history_months",
            prediction.cast(MONEY_TOTAL).alias("forecast_revenue"),
        )
    )


def _weighted_moments(time: Column, value: Column, weight: Column) -> list[Column]:
    """Build aggregates for the total weight and weighted means and (co)variances of a series."""

    def mean(term: Column) -> Column:
        return F.sum(weight * term) / F.sum(weight)

    return [
        F.sum(weight).alias("weight"),
        mean(time).alias("time"),
        mean(value).alias("value"),
        (mean(time * time) - mean(time) ** 2).alias("time_variance"),
        (mean(value * value) - mean(value) ** 2).alias("value_variance"),
        (mean(time * value) - mean(time) * mean(value)).alias("covariance"),
    ]


def _fit_seasonal_trend(observed: DataFrame, last_month: int) -> _SeasonalTrend:
    """Fit log daily revenue with one intercept per month of the year and a shared slope.

    This measures growth year over year, so seasonality cancels out. Until some month of the year
    has been observed twice, growth and seasonality are not identifiable and neither is applied.
    """
    time = (col("month") - last_month).cast("double")
    log_rate = log(col("total_revenue") / col("days"))
    month_stats = (
        observed.filter(col("total_revenue") > 0)
        .groupBy(pmod("month", 12).alias("of_year"))
        .agg(count("*").alias("years"), *_weighted_moments(time, log_rate, col("days")))
        .collect()
    )
    repeated_months = [month for month in month_stats if month.years > 1]
    if not repeated_months:
        return _SeasonalTrend([1.0] * 12, 0.0)
    growth = sum(month.weight * month.covariance for month in repeated_months) / sum(
        month.weight * month.time_variance for month in repeated_months
    )
    intercepts = {
        month.of_year: month.value - growth * month.time for month in month_stats
    }
    baseline = sum(intercepts.values()) / len(intercepts)
    seasonal_factors = [
        math.exp(intercepts.get(month, baseline) - baseline) for month in range(12)
    ]
    return _SeasonalTrend(seasonal_factors, growth)


def _fit_country_trends(
    history: DataFrame, trend: _SeasonalTrend, last_month: int
) -> DataFrame:
    """Fit each country's last-month ``level`` and ``slope`` to seasonally adjusted daily revenue."""
    time = (col("month") - last_month).cast("double")
    exposure = trend.exposure(col("month"), col("days"))
    weight = exposure * F.pow(lit(2.0), time / _HALF_LIFE_MONTHS)
    moments = history.groupBy(*_COUNTRY_COLUMNS).agg(
        count("*").alias("history_months"),
        *_weighted_moments(time, or_zero("total_revenue") / exposure, weight),
    )

    num_months, covariance, time_var = map(
        col, ["history_months", "covariance", "time_variance"]
    )
    prior = col("value") * trend.growth
    slope = try_divide(covariance, time_var)
    # A two-month fit has no residuals to estimate its error from, so its slope gets no weight.
    dof = greatest(num_months - 2, lit(0))
    slope_var = try_divide(col("value_variance") - slope * covariance, time_var * dof)
    credibility = greatest(
        1 - try_divide(F.abs(slope_var), (slope - prior) ** 2), lit(0.0)
    )
    return moments.withColumn(
        "slope", prior + or_zero(credibility * (slope - prior))
    ).withColumn("level", col("value") - col("slope") * col("time"))
