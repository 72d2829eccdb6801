"""Tests comparing column expressions with plain Python reference results."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from starmart.functions import dates, measures
from starmart.functions.conversion import (
    is_valid,
    parse_date,
    parse_number,
    clean_date_string,
)
from starmart.functions.nulls import null_reason
from starmart.functions.text import normalized_join_key
from starmart.schema import INTEGER, MONEY, SHEET_FIELDS
from starmart.session import temporary_settings
from tests.compare import collect_rows
from tests.datasets import EDGE_CASE_NUMBERS
from tests.sales import make_df


def evaluate(spark, expression, ddl, rows) -> list:
    result_df = make_df(spark, ddl, rows).select(expression.alias("result"))
    return [row["result"] for row in collect_rows(result_df)]


def python_integer(text: str) -> int | None:
    number = int(text) if re.fullmatch(r" *[+-]?[0-9]+ *", text) else None
    return number if number is not None and -(2**31) <= number < 2**31 else None


def python_money(text: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text):
        return None
    amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**8 else None


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0459. +-e,", max_size=13), min_size=100, max_size=100))
def test_parse_number_matches_python_reference(spark, generated):
    texts = [*generated, *EDGE_CASE_NUMBERS]
    expression = struct(
        *(parse_number(col("text"), dtype) for dtype in (INTEGER, MONEY))
    )
    parsed = [
        tuple(row.values())
        for row in evaluate(spark, expression, "text string", zip(texts))
    ]
    assert parsed == [(python_integer(text), python_money(text)) for text in texts]


def test_cleaned_dates_parse_and_invalid_dates_become_null(spark):
    expected = {
        "2021-03-12 00:00:00.": date(2021, 3, 12),
        "  2024-02-29 23:59:59.997 ": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        **dict.fromkeys(
            ["2023-02-29", "0000-01-01", "2021-03", "2021-3-2", "2021-03-12.", "N/A"]
        ),
        **dict.fromkeys(
            ["2021-03-12 24:00:00", "2021-03-12 noon", "\t2021-03-12", "2021-03-12\n"]
        ),
    }
    parsed = parse_date(clean_date_string(col("text")))
    assert evaluate(spark, parsed, "text string", zip(expected)) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("column", "valid", "invalid"),
    [
        ("ship_date", [None, "", " n/A "], ["\tN/A", "TBD"]),
        ("purchase_date", [None, "2024-01-01"], ["", "N/A"]),
        ("ram", [None, "💻" * 20, "x" * 20 + "   "], ["x" * 21, " " + "x" * 20]),
    ],
)
def test_null_markers_and_length_limits_are_column_specific(
    spark, column, valid, invalid
):
    results = evaluate(
        spark, is_valid(SHEET_FIELDS[column]), f"{column} string", zip(valid + invalid)
    )
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_join_keys_are_normalized_and_preserve_column_boundaries(spark):
    pairs = [
        ("É", "b"),
        ("é ", "B  "),
        ("e", "b"),
        (" é", "b"),
        ("aX", "b"),
        ("a", "Xb"),
        ("", ""),
    ]
    keys = evaluate(
        spark,
        normalized_join_key(["a", "b"]),
        "a string, b string",
        [*pairs, ("a", None)],
    )
    assert keys[0] == keys[1]
    assert len(set(keys[1:-1])) == len(pairs) - 1
    assert keys[-1] is None


def test_null_reason_lists_every_null_column(spark):
    rows = [(1, 2), (None, 2), (None, None)]
    reasons = evaluate(spark, null_reason(["a", "b"]), "a int, b int", rows)
    assert reasons == [None, "null in a", "null in a,b"]


def test_means_are_truncated_toward_zero(spark):
    total, count = col("total"), col("count")
    rows = [(Decimal(47), 3), (Decimal(-7), 2), (Decimal(-2900), 3), (Decimal(0), 0)]
    ddl = "total decimal(38,2), count bigint"
    assert evaluate(spark, measures.truncated_quotient(total, count), ddl, rows) == [
        15,
        -3,
        -966,
        None,
    ]
    assert evaluate(spark, measures.money_mean(total, count), ddl, rows) == [
        *map(Decimal, ["15.666666", "-3.5", "-966.666666"]),
        None,
    ]


def test_calendar_is_unaffected_by_time_zone_with_skipped_day(spark):
    days = [date(2011, 12, 30), date(2024, 2, 29), date(1, 1, 1), date(9999, 12, 31)]
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        fields = struct(*dates.calendar_fields(col("day")).values())
        calendar_rows = evaluate(spark, fields, "day date", zip(days))
        pre_epoch_rows = [(datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),)]
        assert evaluate(
            spark, dates.utc_date("at"), "at timestamp", pre_epoch_rows
        ) == [date(1969, 12, 31)]
    assert [tuple(row.values()) for row in calendar_rows] == [
        (20111230, days[0], 30, 12, "December", 4, 2011, "Friday"),
        (20240229, days[1], 29, 2, "February", 1, 2024, "Thursday"),
        (10101, days[2], 1, 1, "January", 1, 1, "Monday"),
        (99991231, days[3], 31, 12, "December", 4, 9999, "Friday"),
    ]
