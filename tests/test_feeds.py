"""Tests for appending feeds by column name with default values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starmart.plans.feeds import append_feeds, rejected_feed_table, with_defaults
from starmart.schema import Table, sheet_fields
from tests.compare import values
from tests.sales import make_df

PRICES = Table(
    "prices", "Gold", sheet_fields("sale_price", "discount_amount", "credit_score")
)


def test_defaults_fill_missing_columns_but_not_explicit_nulls(spark, warehouse):
    full_df = make_df(
        spark, PRICES.ddl, [(Decimal(1), Decimal(2), None), (Decimal(3), None, 700)]
    )
    partial_df = make_df(spark, "credit_score int, sale_price int", [(650, 4)])
    append_feeds(
        warehouse, PRICES, full_df, partial_df, partial_df.drop("credit_score")
    )
    assert values(warehouse[PRICES]) == [(1, 2, None), (4, 0, None), (4, 0, 650)]
    assert values(warehouse[rejected_feed_table(PRICES)]) == [
        (3, None, 700, "null in discount_amount")
    ]


@pytest.mark.parametrize(
    ("ddl", "message"),
    [
        ("credit_score int", "omits required"),
        ("sale_price int, tip int", "has no columns"),
    ],
)
def test_rejects_feed_with_incompatible_schema(spark, ddl, message):
    with pytest.raises(ValueError, match=message):
        with_defaults(make_df(spark, ddl, []), PRICES)
