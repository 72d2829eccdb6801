"""Streaming tests for failure modes that a graceful shutdown does not exercise."""

from __future__ import annotations

import os
from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starmart import apply_pending_loads
from starmart.plans.bronze import MALFORMED_LINES, load_bronze
from starmart.plans.facts import REJECTED_SALES
from starmart.plans.load_log import list_loads
from starmart.plans.silver import clean_load, load_silver
from starmart.plans.star_builder import CONFLICTING_CUSTOMERS
from starmart.quality.validation import reconcile
from starmart.schema import BRONZE, CUSTOMER, FACT, LOCATION, SILVER
from starmart.sources.tables import read_parquet_stream
from starmart.streaming import daily_close, layers, totals
from tests.compare import values
from tests.sales import LINES, SALES, SECOND_LOAD, make_df, make_silver_df, write_sheet
from tests.stops import fail_at_each_rename


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that appends sales to a source folder and streams all uncommitted input."""
    source_path = str(tmp_path / "inbox")

    def run_stream(start_stream, sales=(), table=SILVER):
        if sales:
            make_df(spark, table.ddl, sales).write.parquet(source_path, mode="append")
        query = start_stream(warehouse, read_parquet_stream(spark, table, source_path))
        query.awaitTermination()
        return query

    return run_stream


def delete_last_commit(warehouse) -> None:
    """Simulate a crash between a micro-batch's writes and its checkpoint commit."""
    checkpoints = Path(urlparse(warehouse.root.path).path) / "checkpoints"
    commit = max(checkpoints.glob("*/commits/[0-9]*"))
    commit.with_name(f".{commit.name}.crc").unlink()
    commit.unlink()


def test_sheets_are_ingested_exactly_once_on_batch_replay(warehouse, tmp_path):
    folder = write_sheet(tmp_path / "in", "first.csv", [*LINES[:2], "TOTAL,2"])
    layers.feed_bronze(warehouse, folder).awaitTermination()
    delete_last_commit(warehouse)
    write_sheet(tmp_path / "in", "second.csv", [LINES[0]])
    layers.feed_bronze(warehouse, folder).awaitTermination()
    assert values(warehouse.with_lineage(BRONZE), "file_name", "customer_name") == [
        ("first.csv", "Ari"),
        ("first.csv", "Bo"),
        ("second.csv", "Ari"),
    ]
    assert values(warehouse[MALFORMED_LINES]) == [("first.csv", "TOTAL,2")]


def test_sheet_with_old_modification_time_is_ingested(warehouse, tmp_path):
    folder = write_sheet(tmp_path / "in", "today.csv", LINES[:1])
    layers.feed_bronze(warehouse, folder).awaitTermination()
    write_sheet(tmp_path / "in", "from a backup.csv", LINES[1:2])
    os.utime(tmp_path / "in" / "from a backup.csv", (10**9, 10**9))
    layers.feed_bronze(warehouse, folder).awaitTermination()
    assert warehouse[BRONZE].count() == 2


def test_stream_loads_only_new_sheets_into_star_schema(warehouse, tmp_path):
    folder = write_sheet(tmp_path / "in", "first.csv", LINES[:2])
    layers.stream_to_warehouse(warehouse, folder).awaitTermination()
    write_sheet(tmp_path / "in", "second.csv", LINES[2:])
    query = layers.stream_to_warehouse(warehouse, folder, every="1 second")
    query.processAllAvailable()
    query.stop()
    assert values(reconcile(warehouse), "total_rows", "unshipped") == [(6, 3)] * 3
    file_counts_df = warehouse.with_lineage(SILVER).groupBy("file_name").count()
    assert values(file_counts_df) == [("first.csv", 2), ("second.csv", 4)]


def test_gold_batch_replay_is_idempotent_and_reports_conflicts(warehouse, deliver):
    sales = [
        SALES[0],
        SALES[3] | {"customer_surname": "Other"},
        SALES[1] | {"ram": None},
    ]
    deliver(layers.feed_gold, sales)
    delete_last_commit(warehouse)
    assert deliver(layers.feed_gold).recentProgress[0].numInputRows > 0
    assert values(warehouse[FACT], FACT.id, CUSTOMER.id) == [(1, 1), (2, 1)]
    assert values(warehouse[CONFLICTING_CUSTOMERS]) == [
        ("Ari", "One", "0001", "c1@example.com")
    ]
    assert values(warehouse[REJECTED_SALES], "reason") == [("null in ram",)]


def test_sale_state_handles_batch_replay_and_out_of_order_load(warehouse, deliver):
    latest_sale = SALES[1] | {
        "ship_date": date(2024, 4, 9),
        "load_date_time": SECOND_LOAD,
    }
    deliver(totals.track_sales, [latest_sale])
    delete_last_commit(warehouse)
    deliver(totals.track_sales, [SALES[1], SALES[1] | {"ship_date": date(2024, 4, 20)}])
    assert values(
        warehouse[totals.SALE_STATE], "sightings", "last_load", "ship_date"
    ) == [(3, SECOND_LOAD, date(2024, 4, 9))]


def test_silver_stream_and_batch_loads_process_each_row_once(warehouse, tmp_path):
    folder = write_sheet(tmp_path / "in", "first.csv", LINES[:2])
    load_bronze(warehouse, folder)
    load_silver(warehouse)
    write_sheet(tmp_path / "in", "second.csv", LINES[2:])
    layers.feed_bronze(warehouse, folder).awaitTermination()
    warehouse.append({BRONZE: warehouse[BRONZE].limit(1)})
    layers.feed_silver(warehouse, warehouse.follow(BRONZE)).awaitTermination()
    expected_counts = [(None, 1), ("first.csv", 2), ("second.csv", 4)]
    assert (
        values(warehouse.with_lineage(SILVER).groupBy("file_name").count())
        == expected_counts
    )
    for load in list_loads(
        warehouse.with_lineage(BRONZE).dropna(subset="load_date_time")
    ):
        clean_load(warehouse, load)
    assert (
        values(warehouse.with_lineage(SILVER).groupBy("file_name").count())
        == expected_counts
    )


def test_gold_stream_and_batch_loads_apply_each_load_once(spark, warehouse):
    warehouse.append({SILVER: make_silver_df(spark, SALES[:2])})
    apply_pending_loads(warehouse, warehouse[SILVER])
    warehouse.append(
        {SILVER: make_silver_df(spark, [SALES[2] | {"load_date_time": SECOND_LOAD}])}
    )
    layers.feed_gold(warehouse, warehouse.follow(SILVER)).awaitTermination()
    apply_pending_loads(warehouse, warehouse[SILVER])
    assert values(warehouse[FACT], "sale_price") == [(900,), (1000,), (2000,)]


@pytest.mark.parametrize(
    ("start", "table", "counter"),
    [
        (totals.track_monthly_trend, totals.MONTHLY_TREND, "order_count"),
        (totals.monitor_loads, totals.LOAD_CHECKS, "total_rows"),
        (totals.track_sales, totals.SALE_STATE, "sightings"),
        (totals.track_shop_totals, totals.SHOP_TOTALS, "order_count"),
    ],
    ids=["months", "loads", "sales", "shops"],
)
def test_totals_recover_from_crash_and_replay(
    spark, warehouse, deliver, start, table, counter
):
    first_sale = SALES[0] | {LOCATION.id: 1}
    second_sale = SALES[5] | {LOCATION.id: 2, "load_date_time": SECOND_LOAD}
    if table == totals.SHOP_TOTALS:
        start = partial(start, locations=make_df(spark, LOCATION.ddl, [(1,), (2,)]))
        deliver = partial(deliver, table=FACT)
    deliver(start, [first_sale, second_sale])
    pending_batches = [[first_sale]]
    for _ in fail_at_each_rename(
        lambda: deliver(start, pending_batches and pending_batches.pop())
    ):
        assert values(warehouse[table], counter) == [(1,), (1,)]
    delete_last_commit(warehouse)
    deliver(start)
    assert values(warehouse[table], counter) == [(1,), (2,)]
    assert warehouse.read_parts(table).count() == (3 if table.upsert_key else 2)


def test_starting_a_stream_leaves_session_config_unchanged(spark, deliver):
    original_conf = spark.conf.getAll
    deliver(totals.track_monthly_trend, SALES)
    assert spark.conf.getAll == original_conf


def test_closed_day_is_published_once_and_immutable(warehouse, deliver):
    deliver(daily_close.close_days, SALES)
    assert warehouse[daily_close.CLOSED_DAYS].isEmpty()

    on_time_sale, late_sale = (
        SALES[index] | {"load_date_time": SECOND_LOAD} for index in (5, 0)
    )
    deliver(daily_close.close_days, [on_time_sale, late_sale])
    closed_days = [
        (date(2024, 2, 20), 1, 1000),
        (date(2024, 2, 29), 2, 2900),
        (date(2024, 3, 16), 1, 1000),
    ]
    assert values(warehouse[daily_close.CLOSED_DAYS]) == closed_days

    delete_last_commit(warehouse)
    deliver(daily_close.close_days, [SALES[2]])
    assert values(warehouse[daily_close.CLOSED_DAYS]) == closed_days
    assert values(warehouse[daily_close.CORRECTIONS], "customer_name") == [
        ("Ari",),
        ("Cy",),
    ]
    last_day = values(daily_close.daily_ledger(warehouse))[-1]
    assert last_day == (date(2024, 3, 21), 2, 901, 0, 0, False)
