"""Tests for star schema compaction, repair and comparison, and SCD Type 2 customer history."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, upper, when

from starmart import Warehouse, append_gold, refresh_gold
from starmart.plans import repairs
from starmart.plans.compaction import compact
from starmart.plans.history import (
    CUSTOMER_HISTORY,
    REJECTED_HISTORY,
    update_customer_history,
)
from starmart.plans.resends import merge_ship_dates
from starmart.quality.comparison import compare_stars
from starmart.quality.validation import orphan_facts
from starmart.schema import CALENDAR, CUSTOMER, FACT, LOCATION, STAR
from tests.compare import values
from tests.sales import FIRST_LOAD, SALES, SECOND_LOAD, make_df, make_silver_df
from tests.stops import fail_at_each_rename


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("six")))
    refresh_gold(warehouse, make_silver_df(spark, SALES), repeatable_ids=True)
    return warehouse


@pytest.fixture
def star(warehouse, loaded):
    warehouse.replace({table: loaded[table] for table in STAR})
    return warehouse


def input_files(warehouse, tables=STAR) -> set[str]:
    return {path for table in tables for path in warehouse[table].inputFiles()}


def add_fact(star, sale_id: int, **overrides) -> None:
    columns = {
        name: lit(value) for name, value in {FACT.id: sale_id, **overrides}.items()
    }
    star.append({FACT: star[FACT].filter("sale_id = 1").withColumns(columns)})


def test_merge_ship_dates_atomically_rewrites_only_affected_partition(spark, star):
    rows_before = values(star[FACT])
    old_files = input_files(star, [FACT])
    replayed_df = make_silver_df(spark, [SALES[1] | {"ship_date": date(2024, 6, 1)}])
    for _ in fail_at_each_rename(lambda: merge_ship_dates(star, replayed_df)):
        assert values(star[FACT]) == rows_before
    assert values(star[FACT].filter("sale_price = 900"), "ship_date_id") == [
        (20240601,)
    ]
    assert input_files(star, [FACT]) & old_files == {
        path for path in old_files if "month=202403" in path
    }
    assert star[FACT].count() == 6 and len(old_files) == 2


def test_compaction_preserves_month_partitions_and_id_sequence(spark, star):
    append_gold(star, make_silver_df(spark, SALES[:1]), "again")
    rows_before = values(star[FACT])
    compact(star, STAR)
    assert star.expire(FACT) == [] and star.stored_files(FACT) == 2
    assert values(star[FACT]) == rows_before
    assert star.last_id(FACT) == 7 and "again" in star.batches(FACT)


def test_dimension_deduplication_never_orphans_facts(spark, star):
    star.append({CUSTOMER: make_df(spark, CUSTOMER.ddl, [(9, "ARI", "Else", "0001 ")])})
    add_fact(star, 7, customer_id=9)
    for _ in fail_at_each_rename(lambda: repairs.merge_repeated_members(star)):
        assert orphan_facts(star).isEmpty()
    assert values(star[FACT].filter("sale_id = 7"), CUSTOMER.id) == [(1,)]
    assert values(star[CUSTOMER], CUSTOMER.id) == [
        (customer_id,) for customer_id in range(1, 6)
    ]
    files_after_merge = input_files(star)
    assert (
        repairs.merge_repeated_members(star).isEmpty()
        and input_files(star) == files_after_merge
    )


def test_foreign_key_repair_never_loses_facts(star):
    add_fact(star, 7, ship_date_id=10101)
    add_fact(star, 8, location_id=99, ship_date_id=20240230)
    for _ in fail_at_each_rename(lambda: repairs.repair_foreign_keys(star)):
        ids = values(star[FACT], FACT.id) + values(
            star[repairs.QUARANTINED_FACTS], FACT.id
        )
        assert len(set(ids)) == 8
    quarantined = values(star[repairs.QUARANTINED_FACTS], FACT.id, "broken_keys")
    assert quarantined == [(8, "location_id,ship_date_id")] and star[FACT].count() == 7
    assert values(star[CALENDAR], "full_date")[0] == (date(1, 1, 1),)
    files_after_repair = input_files(star)
    assert (
        repairs.repair_foreign_keys(star).isEmpty()
        and input_files(star) == files_after_repair
    )


def test_comparison_matches_rows_by_content_and_saves_differences(
    spark, loaded, warehouse
):
    other = {table: loaded[table] for table in STAR}
    shifted_ids = {LOCATION.id: col(LOCATION.id) + 100}
    new_shop_age = when(col("shop_name") == "Shop A", 7).otherwise(col("shop_age"))
    other[LOCATION] = other[LOCATION].withColumns(
        {**shifted_ids, "shop_age": new_shop_age}
    )
    facts_df = other[FACT].withColumns({**shifted_ids, "channel": upper("channel")})
    other[FACT] = facts_df.filter("sale_id > 2").union(facts_df.filter("sale_id = 6"))
    changed = [
        row for row in values(compare_stars(loaded, other, warehouse)) if any(row[2:])
    ]
    assert changed == [("dim_location", 4, 1, 0, 0), ("fact_sales", 4, 0, 2, 1)]
    assert (
        spark.table(f"{warehouse.name}_warehouse.fact_sales_differences").count() == 3
    )


def test_history_tracks_reverted_changes_and_skips_processed_loads(
    spark, loaded, warehouse
):
    first_batch = [
        SALES[0] | {"customer_surname": "Wed"},
        SALES[1] | {"customer_name": "BO "},
    ]
    first_batch += [SALES[2], SALES[2] | {"customer_email_address": None}]
    first_batch += [SALES[4] | {"customer_name": None}]
    for sales in (
        first_batch,
        [*first_batch, SALES[0] | {"load_date_time": SECOND_LOAD}],
    ):
        update_customer_history(
            warehouse, loaded[CUSTOMER], make_silver_df(spark, sales)
        )
    history_df = warehouse[CUSTOMER_HISTORY]
    versions_df = history_df.filter("customer_contact_number = '0001'")
    assert values(
        versions_df, "version_number", "customer_surname", "valid_from", "valid_to"
    ) == [
        (1, "one", None, FIRST_LOAD),
        (2, "wed", FIRST_LOAD, SECOND_LOAD),
        (3, "one", SECOND_LOAD, None),
    ]
    assert history_df.count() == 7
    reasons = [("conflicting customer details",)] * 2 + [("null in customer_name",)]
    assert values(warehouse[REJECTED_HISTORY], "reason") == reasons
