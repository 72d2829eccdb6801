"""Tests for the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from starmart import open_tables
from starmart.operators.lookup import fits_broadcast
from starmart.plans import silver
from starmart.registry import QUERIES
from starmart.schema import BRONZE, CUSTOMER, SHEET_LINES, SILVER
from starmart.session import temporary_settings
from tests.compare import assert_declared_columns, values

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("quality", "reports", "models")
]
# Global windows are safe in these queries: they process at most one row per calendar day.
ORDERED_BY_DAY = {"calendar_gaps", "daily_sales_and_backlog"}


def explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_forced_broadcast_cross_join_python_or_global_window(
    spark, empty, no_broadcast, name
):
    result_df = QUERIES[name](spark, empty.folder)
    assert_declared_columns(name, result_df)
    plan = explain_plan(result_df)
    assert not re.search("Broadcast|Cartesian|Python|Pandas", plan)
    if name not in ORDERED_BY_DAY:
        assert not re.search(
            r"windowspecdefinition\(([^,]* (ASC|DESC)|specified)", plan
        )


def test_report_prunes_fact_columns_and_aggregates_before_join(spark, typical):
    plan = explain_plan(QUERIES["revenue_by_continent"](spark, typical.folder))
    assert "ReadSchema: struct<location_id:bigint,sale_price:decimal(10,2)>" in plan
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.index("HashAggregate") < operators.index("BroadcastHashJoin")


def test_ship_date_filter_is_pushed_down_to_scan(spark, typical):
    plan = explain_plan(QUERIES["avg_days_to_ship"](spark, typical.folder))
    assert re.search(r"PushedFilters: .*IsNotNull\(ship_date_id\)", plan)


def test_cast_and_validate_does_not_shuffle(spark, typical):
    assert "Exchange" not in explain_plan(
        silver.cast_and_validate(open_tables(spark, typical.folder)[BRONZE])
    )


def test_sheet_validation_parses_each_line_once(spark, typical):
    validation_df = silver.validate_sheets(
        open_tables(spark, typical.folder)[SHEET_LINES]
    )
    assert explain_plan(validation_df).count("from_csv") == 1


@pytest.mark.parametrize(
    "name", ["profile_text", "check_domains", "approx_column_cardinality"]
)
def test_profiling_all_columns_uses_a_single_scan(spark, typical, name):
    assert explain_plan(QUERIES[name](spark, typical.folder)).count("ReadSchema") == 1


@pytest.mark.parametrize(
    "name", ["merge_dim_customer", "customer_conflicts", "filter_replayed_sales"]
)
def test_results_are_unchanged_when_only_the_load_fits_broadcast(spark, typical, name):
    def run_query() -> list[tuple]:
        return values(QUERIES[name](spark, typical.folder).drop(CUSTOMER.id))

    expected = run_query()
    tables = open_tables(spark, typical.folder)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "30k"}):
        assert fits_broadcast(tables[SILVER].select(*CUSTOMER.key))
        assert not fits_broadcast(tables[CUSTOMER].select(*CUSTOMER.key))
        assert run_query() == expected
