"""Model tests using holdout sales and synthetic series with known results."""

from __future__ import annotations

import calendar
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from starmart import open_tables
from starmart.models import queries as models
from starmart.models.forecast import backtest_forecast, forecast_revenue
from starmart.models.group_means import fit_group_means
from starmart.models.markup import fit_markup_by_make
from starmart.models.segments import segment_shops
from starmart.schema import CALENDAR, FACT, LOCATION, PRODUCT
from starmart.statements import load_statement
from tests.compare import assert_same_rows, collect_rows, values
from tests.datasets import Dataset
from tests.sales import make_df

SEASONAL_FACTORS = [0.8, 0.7, 0.9, 1.0, 1.0, 1.0, 1.1, 1.2, 1.0, 1.0, 1.4, 1.6]


def make_star(spark, tables: dict) -> dict:
    return {table: make_df(spark, table.ddl, rows) for table, rows in tables.items()}


@pytest.mark.parametrize(
    ("query", "baseline", "power", "allowance"),
    [
        (models.days_to_ship_model, "baseline_days", 1, 1.05),
        (models.shipment_likelihood_model, "baseline_probability", 2, 1.02),
    ],
)
def test_shipping_models_match_group_means(
    spark, dataset, query, baseline, power, allowance
):
    scored_df = query(spark, dataset.folder)
    target = scored_df.columns[2]
    expected = dataset.sql(
        f"FROM ({load_statement('shipping_baselines')}) ORDER BY sale_id"
    )
    errors = []
    for (sale_id, held_out, actual, predicted), row in zip(
        values(scored_df), expected, strict=True
    ):
        assert (sale_id, held_out, actual) == (
            row["sale_id"],
            row["held_out"],
            row[target],
        )
        assert np.isfinite(predicted)
        if held_out and actual is not None:
            errors.append(
                [abs(pred - actual) ** power for pred in (predicted, row[baseline])]
            )
    if len(errors) >= 200:
        model_error, baseline_error = np.mean(errors, axis=0)
        assert model_error <= allowance * baseline_error


def test_group_means_learn_group_effect_and_fall_back_for_unseen_groups(spark):
    ddl = "team string, part string, target double"
    rng = random.Random(3)
    means = {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 60}
    rows = [
        (*key, rng.gauss(mean, 1)) for key, mean in means.items() for _ in range(200)
    ]
    unlabeled_df = make_df(spark, ddl, [("a", "x"), ("a", "new"), ("new", "x")])

    model = fit_group_means(make_df(spark, ddl, rows), "target", ["team"], "part")
    predictions = [row[-1] for row in values(model.predict(unlabeled_df, "guess"))]
    assert predictions == pytest.approx([15, 10, 30], abs=0.3)

    untrained_model = fit_group_means(unlabeled_df, "target", ["team"], "part")
    assert (
        values(untrained_model.predict(unlabeled_df, "guess"), "guess") == [(None,)] * 3
    )


def test_markup_is_exact_for_linear_data_and_null_when_underdetermined(spark):
    points = {
        "line": [
            (cost, 5 + 3 * cost)
            for cost in map(Decimal, ["0.01", "777.77", "9999999.99"])
        ],
        "same cost": [(Decimal(1), Decimal(price)) for price in (1, 2, 3)],
        "two facts": [(Decimal(1), Decimal(1)), (Decimal(2), Decimal(3))],
        "vast": [
            (Decimal(x * 9e7), Decimal(y * 9e7)) for x in (-1, 1) for y in (-1, 1)
        ],
    }
    sales = [
        {
            "product_id": product_id,
            "pc_make": make,
            "cost_price": cost,
            "sale_price": price,
        }
        for product_id, (make, pairs) in enumerate(points.items())
        for cost, price in pairs
    ]
    star = make_star(spark, {FACT: sales, PRODUCT: enumerate(points)})
    assert values(fit_markup_by_make(star)) == [
        ("line", 3, 3.0, pytest.approx(5), 0.0),
        ("same cost", 3, None, None, None),
        ("two facts", 2, None, None, None),
        ("vast", 4, 0.0, 0.0, pytest.approx(9e7)),
    ]


def test_markup_has_zero_error_on_a_million_collinear_facts(spark):
    facts_df = spark.range(1_000_000).selectExpr(
        "1L AS product_id",
        "CAST(id * 30.03 AS decimal(10,2)) AS cost_price",
        "CAST(id * 40.04 + 19.99 AS decimal(10,2)) AS sale_price",
    )
    star = make_star(spark, {PRODUCT: [(1, "line")]}) | {FACT: facts_df}
    expected_fit = (
        pytest.approx(4 / 3),
        pytest.approx(19.99),
        pytest.approx(0, abs=1e-7),
    )
    assert values(fit_markup_by_make(star)) == [("line", 1_000_000, *expected_fit)]


def test_shops_are_assigned_to_nearest_centroid(spark, dataset):
    shops = collect_rows(models.shop_segments(spark, dataset.folder))
    assert_same_rows(
        shops, dataset.sql(load_statement("shop_measures")), ignore=["segment"]
    )
    if not shops:
        return
    matrix = np.array([list(shop.values())[1:] for shop in shops])
    features, segments = (
        np.column_stack([np.log(matrix[:, 0]), matrix[:, 1:3]]),
        matrix[:, 3],
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(1, 6)]
    )
    nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1) + 1
    assert np.mean(nearest == segments) >= 0.97


@pytest.mark.parametrize(
    "prices", [[5, 5], [1, 9, 1, 4], [1, 2, 3, 4, 5, 10**7, *[1] * 200]]
)
def test_segment_count_matches_distinct_feature_vectors_up_to_five(spark, prices):
    sales = [
        {"location_id": shop, "sale_price": Decimal(price)}
        for shop, price in enumerate(prices)
    ]
    shops_df = segment_shops(make_star(spark, {FACT: sales, LOCATION: sales}))
    pairs = set(values(shops_df, "avg_order_value", "segment"))
    assert len(pairs) == len(set(prices))
    assert {segment for _, segment in pairs} == set(range(1, min(len(pairs), 5) + 1))


def daily_revenue(country: str, day: date) -> float:
    month_index = (day.year - 2021) * 12 + day.month
    return SEASONAL_FACTORS[day.month - 1] * (
        1000 + 10 * month_index if country == "growing" else 400
    )


def star_with_daily_sales(
    spark, calendar_days: list[date], sale_days: list[date]
) -> dict:
    countries = dict(enumerate(["growing", "steady"]))
    sales = [
        {
            "location_id": location_id,
            "purchase_date_id": day.toordinal(),
            "sale_price": Decimal(f"{daily_revenue(country, day):.2f}"),
        }
        for location_id, country in countries.items()
        for day in sale_days
    ]
    locations = [
        (location_id, "Continent", country)
        for location_id, country in countries.items()
    ]
    calendar_rows = [(day.toordinal(), day) for day in calendar_days]
    return make_star(spark, {FACT: sales, LOCATION: locations, CALENDAR: calendar_rows})


def test_forecast_handles_seasonality_with_missing_and_partial_months(spark):
    days = [date(2021, 1, 1) + timedelta(offset) for offset in range(1_200)]
    sale_days = [
        day
        for day in days
        if day <= date(2023, 10, 6) and (day.year, day.month) != (2023, 7)
    ]
    forecast = collect_rows(
        forecast_revenue(star_with_daily_sales(spark, days, sale_days))
    )
    months = [date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1)]
    assert sorted(row["month_start"] for row in forecast) == sorted(months * 2)
    for row in forecast:
        month = row["month_start"]
        days_in_month = calendar.monthrange(month.year, month.month)[1]
        expected = daily_revenue(row["country_or_state"], month) * days_in_month
        assert float(row["forecast_revenue"]) == pytest.approx(expected, rel=0.01)


def test_forecast_extrapolates_from_a_single_day(spark):
    day = date(2023, 4, 10)
    forecast_df = forecast_revenue(
        star_with_daily_sales(spark, [day], [day]), horizon=1
    )
    assert values(forecast_df, "forecast_revenue") == [(400 * 31,), (1280 * 31,)]


def test_forecast_covers_three_months_for_every_country_with_sales(spark, dataset):
    forecast = collect_rows(models.monthly_revenue_forecast(spark, dataset.folder))
    expected = dataset.sql(f"""
        SELECT DISTINCT continent, country_or_state, unnest([1, 2, 3]) AS months_ahead
        FROM ({load_statement("dated_facts")}) JOIN ({load_statement("folded_locations")}) USING (location_id)
    """)
    forecast_columns = ["month_start", "history_months", "forecast_revenue"]
    assert_same_rows(forecast, expected, ignore=forecast_columns)
    assert all(row["forecast_revenue"] >= 0 for row in forecast)


def test_forecast_beats_seasonal_naive_baseline_in_backtest(spark, data_root):
    large_dataset = Dataset(data_root / "sf0.1")
    prior_year_rows = large_dataset.sql(f"""
        SELECT continent, country_or_state,
               (date_trunc('month', purchase_date) + INTERVAL 1 YEAR)::DATE AS a_year_later,
               sum(sale_price) AS revenue
        FROM ({load_statement("dated_facts")}) JOIN ({load_statement("folded_locations")}) USING (location_id)
        GROUP BY ALL
    """)
    baseline = {tuple(row.values())[:3]: row["revenue"] for row in prior_year_rows}
    columns = [
        "continent",
        "country_or_state",
        "month_start",
        "forecast_revenue",
        "actual_revenue",
    ]
    backtest = values(
        backtest_forecast(open_tables(spark, large_dataset.folder)), *columns
    )
    error = sum(abs(row[3] - row[4]) for row in backtest)
    assert error < 0.9 * float(
        sum(abs(baseline.get(row[:3], 0) - row[4]) for row in backtest)
    )
    assert error < 0.15 * float(sum(row[4] for row in backtest))
