"""Edge case tests for the data quality jobs, using synthetic rows."""

from __future__ import annotations

from datetime import date, timedelta

from starmart.quality.identity import identity_groups
from starmart.quality.readiness import calendar_gaps
from starmart.quality.validation import inspect_star, reconcile
from starmart.schema import BRONZE, CALENDAR, DIMENSIONS, FACT, FOREIGN_KEYS, SILVER
from tests.compare import values
from tests.sales import make_df


def test_identity_groups_link_emails_transitively_and_ignore_placeholders(spark):
    ddl = "customer_contact_number string, customer_email_address string"
    existing = [
        ("9", "a@x"),
        ("5", "A@X "),
        ("7", "b@x"),
        ("1", "c@x"),
        ("2", "N/A"),
        ("4", None),
    ]
    incoming = [("9 ", "b@x"), ("7", "c@x"), ("3", "N/A"), ("6", "d@x"), ("8", "e@x")]
    placeholders = [("none", "d@x"), ("none", "e@x"), (None, "d@x"), (None, "e@x")]
    groups_df = identity_groups(
        make_df(spark, ddl, existing), make_df(spark, ddl, incoming + placeholders)
    )
    linked = [(number, "1", 4) for number in "1579"]
    assert values(groups_df) == sorted(
        linked + [(number, number, 1) for number in "23468"]
    )


def test_calendar_gaps_finds_single_day_and_cross_year_gaps(spark):
    start_date = date(2023, 12, 27)
    days = [(start_date + timedelta(offset),) for offset in (0, 2, 3, 9)]
    assert values(calendar_gaps(make_df(spark, "full_date date", days))) == [
        (date(2023, 12, 28), date(2023, 12, 28), 1),
        (date(2023, 12, 31), date(2024, 1, 4), 5),
    ]


def test_reconcile_detects_missing_ship_date_despite_equal_row_counts(spark):
    rows_by_table = {
        BRONZE: [{"ship_date": "2024-01-02"}, {"ship_date": " n/a"}],
        SILVER: [{"ship_date": date(2024, 1, 2)}, {}],
        FACT: [{}, {}],
    }
    layers = {
        table: make_df(spark, table.ddl, rows) for table, rows in rows_by_table.items()
    }
    assert values(reconcile(layers)) == [
        ("Bronze", 2, 1, True),
        ("Gold", 2, 2, False),
        ("Silver", 2, 1, True),
    ]


def test_fact_with_two_invalid_foreign_keys_counts_as_one_orphan(spark):
    valid_fact = dict.fromkeys([FACT.id, *FOREIGN_KEYS], 1)
    facts = [
        valid_fact | {"ship_date_id": None},
        valid_fact | {FACT.id: 5, "location_id": 2, "ship_date_id": 2},
    ]
    star = {
        table: make_df(spark, table.ddl, [(1,)]) for table in (*DIMENSIONS, CALENDAR)
    }
    report = values(inspect_star(star | {FACT: make_df(spark, FACT.ddl, facts)}))
    assert report[-1] == ("fact_sales", 2, 1, 5, 1)
