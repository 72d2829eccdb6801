"""Compare each query with its reference SQL on typical, edge case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.registry import QUERIES
from starmart.schema import DIMENSIONS, FACT, Dimension, Table
from starmart.session import temporary_settings
from starmart.statements import STATEMENT_FILES, load_statement
from tests.compare import (
    assert_declared_columns,
    assert_consecutive_ids,
    assert_same_rows,
    collect_rows,
)


@pytest.fixture(scope="module")
def running(request, spark):
    """Run the selected tests' queries concurrently, since one small query leaves cores idle."""

    def run_query(name: str, dataset) -> list[dict]:
        session = spark.newSession()
        with temporary_settings(session, dataset.settings):
            result_df = QUERIES[name](session, dataset.folder)
            assert_declared_columns(name, result_df)
            return collect_rows(result_df)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for test in selected_tests:
        params = test.callspec.params
        futures[test] = pool.submit(
            run_query, params["name"], request.getfixturevalue(params["dataset"])
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def actual(request, running, dataset, name):
    """Return the result rows of query ``name`` on ``dataset``."""
    return running.pop(request.node).result()


def last_id(dataset, table: Table) -> int:
    return dataset.sql(f"SELECT coalesce(max({table.id}), 0) AS id FROM {table.name}")[
        0
    ]["id"]


def members_statement(dimension: Dimension, unstored: bool = False) -> str:
    label = dimension.label
    anti_join = (
        f"ANTI JOIN ({load_statement(f'stored_{label}s')}) USING ({label})"
        if unstored
        else ""
    )
    return f"""
        WITH silver AS (FROM cleaned_sales), sales AS ({load_statement("keyed_sales")})
        SELECT * EXCLUDE ({label}) FROM ({load_statement(f"{label}_members")}) {anti_join}
    """


def parametrize_dimensions(operation: str):
    cases = [
        pytest.param(f"{operation}_{dim.name}", dim, id=dim.label) for dim in DIMENSIONS
    ]
    return pytest.mark.parametrize(("name", "dimension"), cases)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENT_FILES])
def test_query_matches_reference_sql(actual, dataset, name):
    assert_same_rows(actual, dataset.sql(load_statement(name)))


@pytest.mark.parametrize("name", ["silver_clean", "stream_silver_clean"])
def test_silver_contains_valid_bronze_rows(actual, dataset):
    assert_same_rows(
        actual, dataset.sql(load_statement("typed_bronze")), ignore=["load_date_time"]
    )
    assert all(row["load_date_time"] for row in actual)


@parametrize_dimensions("load")
def test_loaded_dimension_has_one_member_per_key(actual, dataset, dimension):
    assert_same_rows(
        actual, dataset.sql(members_statement(dimension)), ignore=[dimension.id]
    )
    assert_consecutive_ids(row[dimension.id] for row in actual)


@parametrize_dimensions("merge")
def test_merge_keeps_existing_members_and_inserts_new_ones(actual, dataset, dimension):
    existing = [row for row in actual if not row["is_new"]]
    inserted = [row for row in actual if row["is_new"]]
    assert_same_rows(existing, dataset.sql(f"FROM {dimension.name}"), ignore=["is_new"])
    expected = dataset.sql(members_statement(dimension, unstored=True))
    assert_same_rows(inserted, expected, ignore=[dimension.id, "is_new"])
    assert_consecutive_ids(
        (row[dimension.id] for row in inserted), last_id(dataset, dimension)
    )


@pytest.mark.parametrize(
    ("name", "stated_as", "appends"),
    [
        ("load_fact_sales", "resolved_facts", False),
        ("gold_full_refresh", "refreshed_sales", False),
        ("gold_incremental_load", "appended_sales", True),
        ("stream_gold_load", "streamed_sales", True),
    ],
)
def test_loaded_facts_match_sql_and_have_consecutive_ids(
    actual, dataset, stated_as, appends
):
    assert_same_rows(actual, dataset.sql(load_statement(stated_as)), ignore=[FACT.id])
    assert_consecutive_ids(
        (row[FACT.id] for row in actual), last_id(dataset, FACT) if appends else 0
    )
