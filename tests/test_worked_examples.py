"""Test profiles, checks and reports on nine input rows against hand-computed expected values."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from starmart import Warehouse
from starmart.plans.end_to_end import refresh_layers
from starmart.plans.losses import summarize_load_outcomes
from starmart.plans.summaries import (
    MONTHLY_SUMMARY,
    build_monthly_summary,
    upsert_monthly_summary,
)
from starmart.quality.duplicates import find_duplicate_facts
from starmart.registry import QUERIES
from starmart.schema import FACT, SILVER, STAR
from tests.compare import values
from tests.sales import LINES, SALES, SECOND_LOAD, make_silver_df, write_sheet

# Synthetic rows: one with invalid values, one with a null and extra whitespace, one without dates.
INVALID_LINES = [
    LINES[0].replace("2024-02-20", "2024-02-30").replace("1000.00", "1e3"),
    LINES[5].replace("Osaka", "").replace("Acme", "ACME ").replace("Em", " Em"),
    LINES[2].replace("2024-02-29 00:00:00.,2024-03-16 00:00:00.", ",N/A"),
]
FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (2, 3, 4))
NO_LAGS = (None,) * 4

# Maps each query name to a filter condition followed by the expected rows.
EXAMPLES = {
    "profile_text": (
        "null_count + blank_count + sentinel_count > 0",
        ("customer_email_address", 1, 0, 0),
        ("province_or_city", 1, 0, 0),
        ("purchase_date", 1, 0, 0),
        ("ship_date", 0, 2, 3),
    ),
    "profile_numeric": (
        "null_count + non_numeric_count > 0",
        ("credit_score", 1, 0, 580, 710),
        ("sale_price", 0, 1, 450.5, 2200),
        ("shop_age", 2, 0, 2, 9),
    ),
    "find_cast_failures": (
        "column_name != 'purchase_date' OR NOT repairable",
        ("purchase_date", "2024-02-30 00:00:00.", 1, False),
        ("sale_price", "1e3", 1, False),
        ("ship_date", "", 2, True),
        ("ship_date", " N/A ", 1, True),
        ("ship_date", "2024-03-06 00:00:00.", 2, True),
        ("ship_date", "2024-03-16 00:00:00.", 1, True),
        ("ship_date", "2024-04-01 00:00:00.", 1, True),
        ("ship_date", "N/A", 2, True),
    ),
    "distinct_values": (
        "column_name = 'pc_make' OR column_name = 'shop_age' AND raw_value IS NULL",
        ("pc_make", "ACME ", 1),
        ("pc_make", "Acme", 5),
        ("pc_make", "Bolt", 3),
        ("shop_age", None, 2),
    ),
    "find_duplicate_sales": (
        "true",
        ("0005", "acme", "m2", "ssd", "512gb", "8gb", date(2024, 3, 21), 450.5, 2),
    ),
    "profile_whitespace": (
        "leading_count + trailing_count > 0",
        ("customer_name", 1, 0),
        ("pc_make", 0, 1),
    ),
    "find_unstable_attributes": (
        "true",
        ("employee", "rep 1", "retail", "", "", "", 2, 30, 40),
        ("employee", "rep 2", "business", "", "", "", 2, 80, 90),
        ("location", "africa", "kenya", "nairobi", "shop a", "", 3, 3, 7),
        ("product", "acme", "m1", "ssd", "1tb", "16gb", 2, 940, 950),
        ("product", "bolt", "z9", "ssd", "2tb", "32gb", 2, 2050, 2100),
    ),
    "check_not_null": ("violations > 0", ("province_or_city", 1), ("purchase_date", 1)),
    "check_domains": (
        "violations > 0 OR column_name = 'pc_make'",
        ("pc_make", 0, 4),
        ("purchase_date", 1, 20),
        ("sale_price", 1, 7),
    ),
    "monthly_revenue_growth": (
        "true",
        ("africa", FEBRUARY, 1900, 1900, None, None),
        ("africa", MARCH, 1000, 2900, -900 / 1900, None),
        ("asia", FEBRUARY, 0, 0, None, None),
        ("asia", MARCH, 450.5, 450.5, None, None),
        ("europe", FEBRUARY, 2000, 2000, None, None),
        ("europe", MARCH, 2200, 4200, 0.1, None),
    ),
    "quarterly_sales_cube": (
        "payment_method IS NULL AND priority IS NULL",
        (2024, 1, None, None, None, 6, 3, 7550.5, 50),
        (2024, 1, "offline", None, None, 2, 2, 3100, 50),
        (2024, 1, "online", None, None, 4, 1, 4450.5, 0),
    ),
    "geography_revenue_rollup": (
        "depth = 0 OR continent = 'africa' AND depth = 4 OR continent = 'europe' AND depth < 4",
        (0, None, None, None, None, 6, 5, 7550.5),
        (1, "europe", None, None, None, 2, 2, 4200),
        (2, "europe", "france", None, None, 2, 2, 4200),
        (3, "europe", "france", "lyon", None, 1, 1, 2200),
        (3, "europe", "france", "paris", None, 1, 1, 2000),
        (4, "africa", "kenya", "nairobi", "shop a", 3, 2, 2900),
    ),
    "daily_sales_and_backlog": (
        "purchased + closed > 0",
        (date(2024, 2, 20), 1, 0, 1000, 1000, 1, 1000),
        (date(2024, 2, 29), 2, 0, 2900, 2900, 3, 3900),
        (date(2024, 3, 6), 0, 1, 0, 2900, 2, 2900),
        (date(2024, 3, 16), 1, 1, 1000, 1000, 2, 1900),
        (date(2024, 3, 20), 1, 0, 2200, 3200, 3, 4100),
        (date(2024, 3, 21), 1, 0, 450.5, 3650.5, 4, 4550.5),
        (APRIL, 0, 1, 0, 0, 3, 3550.5),
    ),
    "purchase_to_ship_months": (
        "true",
        (FEBRUARY, None, 1, 900, 1 / 3),
        (FEBRUARY, MARCH, 2, 3000, 2 / 3),
        (MARCH, None, 2, 2650.5, 2 / 3),
        (MARCH, APRIL, 1, 1000, 1 / 3),
    ),
    "days_to_ship_by_priority": (
        "true",
        ("high", "offline", 1, 1, 0, 0, *NO_LAGS),
        ("high", "online", 2, 0, 2, 0, 15, 15, 16, 16),
        ("low", "offline", 1, 1, 0, 0, *NO_LAGS),
        ("low", "online", 2, 1, 1, 0, 16, 16, 16, 16),
    ),
    "margin_by_model": (
        "true",
        ("acme", "m1", 3, 0, 2900, 50, 2000, 0, 850, 850 / 2900),
        ("acme", "m2", 1, 0, 450.5, 0, 300, 10, 140.5, 140.5 / 450.5),
        ("bolt", "z9", 2, 0, 4200, 0, 3000, 25.5, 1174.5, 1174.5 / 4200),
    ),
    "top_products_per_continent": (
        "true",
        ("africa", 2024, 1, "acme", "m1", "1tb", "16gb", 3, 2900),
        ("asia", 2024, 1, "acme", "m2", "512gb", "8gb", 1, 450.5),
        ("europe", 2024, 1, "bolt", "z9", "2tb", "32gb", 2, 4200),
    ),
    "purchases_per_customer": ("true", (1, 4, 5550.5), (2, 1, 2000)),
    "financing_by_credit_band": (
        "true",
        (None, 1, 0, 900, 0, 0),
        (550, 1, 0, 450.5, 0, 0),
        (600, 1, 0, 2200, 0, 0),
        (650, 1, 1, 2000, 2000, 1),
        (700, 2, 0, 2000, 0, 0),
    ),
    "salesperson_ranking": (
        "true",
        ("Rep 1", "business", 1, 1000, 2, 1000 / 5200),
        ("Rep 1", "retail", 2, 1900, 1, 1900 / 2350.5),
        ("Rep 2", "business", 2, 4200, 1, 4200 / 5200),
        ("Rep 3", "retail", 1, 450.5, 2, 450.5 / 2350.5),
    ),
    "sales_by_weekday": (
        "true",
        (2, "Tuesday", 1, 1, 1000, 1000),
        (3, "Wednesday", 1, 1, 2200, 2200),
        (4, "Thursday", 2, 3, 3350.5, 1675.25),
        (6, "Saturday", 1, 1, 1000, 1000),
    ),
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")
    warehouse = Warehouse(spark, str(root / "warehouse"))
    refresh_layers(
        warehouse, write_sheet(root / "in", "sales.csv", LINES + INVALID_LINES)
    )
    return warehouse


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, loaded, name):
    condition, *expected = EXAMPLES[name]
    result_df = QUERIES[name](spark, loaded.root.path).drop("employee_id")
    assert values(result_df.filter(condition)) == expected


def test_load_outcomes_account_for_every_bronze_row(loaded):
    assert values(summarize_load_outcomes(loaded)) == [
        ("invalid sale_price,purchase_date", 1, 0),
        ("loaded", 6, 7550.5),
        ("no purchase date", 1, 2000),
        ("null in province_or_city", 1, 450.5),
    ]


def test_find_duplicate_facts_is_case_insensitive_and_null_safe(loaded):
    base_df = loaded[FACT].filter("sale_price = 900").withColumn(FACT.id, lit(1))
    variants = [("channel", "OFFLINE "), ("priority", "low"), ("channel", " Offline")]
    facts_df = base_df
    for sale_id, (column, value) in enumerate(variants, start=2):
        facts_df = facts_df.union(
            base_df.withColumns({FACT.id: lit(sale_id), column: lit(value)})
        )
    assert values(find_duplicate_facts(facts_df)) == [(2, 1, 3, 900), (3, 1, 3, 900)]


def test_unresolved_lookups(spark, loaded, warehouse):
    incoming_rows = [
        SALES[0] | {"shop_name": "New", "pc_make": "ACME "},
        SALES[1]
        | {"shop_name": "NEW ", "ram": None, "purchase_date": date(2025, 1, 1)},
    ]
    warehouse.replace(
        {
            SILVER: make_silver_df(spark, incoming_rows),
            **{table: loaded[table] for table in STAR},
        }
    )
    result_df = QUERIES["unresolved_lookups"](spark, warehouse.root.path)
    assert values(result_df.drop("load_date_time")) == [
        ("customer", 0, 0, 0, 0),
        ("employee", 0, 0, 0, 0),
        ("location", 0, 2, 1, 1900),
        ("product", 1, 0, 0, 0),
        ("purchase_date", 0, 1, 1, 900),
        ("ship_date", 1, 0, 0, 0),
    ]


def test_monthly_summary_upsert_applies_each_load_once(spark, loaded, warehouse):
    build_monthly_summary(warehouse, loaded)
    first_load_rows = [SALES[0], SALES[0], SALES[5] | {"purchase_date": APRIL}]
    first_load_rows += [SALES[1] | {"continent": None}]
    for _ in range(2):
        upsert_monthly_summary(warehouse, make_silver_df(spark, first_load_rows))
        assert values(warehouse[MONTHLY_SUMMARY].filter("continent != 'europe'")) == [
            ("africa", FEBRUARY, 4, 3900, "updated"),
            ("africa", MARCH, 1, 1000, "unchanged"),
            ("asia", MARCH, 1, 450.5, "unchanged"),
            ("asia", APRIL, 1, 450.5, "inserted"),
        ]
    combined_rows = [*first_load_rows, SALES[3] | {"load_date_time": SECOND_LOAD}]
    upsert_monthly_summary(warehouse, make_silver_df(spark, combined_rows))
    africa_df = warehouse[MONTHLY_SUMMARY].filter("continent = 'africa'")
    assert values(africa_df, "month_start", "order_count") == [
        (FEBRUARY, 4),
        (MARCH, 2),
    ]
