"""Tests for Gold loads, using six sales with hand-computed star schema and report results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, udf, upper, when

from starmart import (
    ConstraintViolation,
    Warehouse,
    apply_pending_loads,
    refresh_warehouse,
)
from starmart.plans import gold, resends
from starmart.plans.calendar import extend_calendar
from starmart.plans.dimensions import merge_dimension, set_aside_table
from starmart.plans.drills import stop_after
from starmart.plans.facts import REJECTED_SALES, flatten, load_facts
from starmart.plans.load_log import LOAD_LOG
from starmart.quality.constraints import enforce_constraints
from starmart.reports import standard
from starmart.schema import (
    CALENDAR,
    CUSTOMER,
    EMPLOYEE,
    FACT,
    LOCATION,
    PRODUCT,
    SILVER,
    STAR,
)
from tests.compare import assert_consecutive_ids, values
from tests.sales import (
    FIRST_LOAD,
    LINES,
    SALES,
    SECOND_LOAD,
    make_df,
    make_silver_df,
    write_sheet,
)

CONFLICTING_CUSTOMER_SALE = SALES[3] | {"customer_surname": "Other"}
INCOMPLETE_SALE = SALES[1] | {"shop_name": None, "discount_amount": None}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a shared warehouse loaded with the six sales. Tests must not modify it."""
    root = tmp_path_factory.mktemp("loaded")
    warehouse = Warehouse(spark, str(root / "warehouse"))
    refresh_warehouse(warehouse, write_sheet(root / "in", "sales.csv", LINES))
    return warehouse


@pytest.fixture
def star(warehouse, loaded):
    """Return a per-test copy of the loaded star schema."""
    warehouse.replace({table: loaded[table] for table in STAR})
    return warehouse


def collect_as_strings(df) -> list[str]:
    return [" ".join(map(str, row)) for row in df.collect()]


def star_files(warehouse) -> set[str]:
    return {path for table in STAR for path in warehouse[table].inputFiles()}


def test_dimensions_keep_minimum_attribute_value_per_key(loaded):
    ages = dict(values(loaded[LOCATION], "province_or_city", "shop_age"))
    assert ages == {"Lyon": 2, "Nairobi": 3, "Osaka": 9, "Paris": None}
    assert values(loaded[PRODUCT], "pc_market_price") == [
        (500,),
        (800,),
        (940,),
        (2050,),
    ]
    assert values(loaded[EMPLOYEE], "total_sales_per_employee") == [
        (10,),
        (20,),
        (30,),
        (80,),
    ]
    assert values(loaded[CUSTOMER], *CUSTOMER.key) == [
        (f"000{n}",) for n in range(1, 6)
    ]
    assert loaded[CALENDAR].count() == 42


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            standard.revenue_by_continent,
            [
                "Europe 2 4200.00 2100.000000",
                "Africa 3 2900.00 966.666666",
                "Asia 1 450.50 450.500000",
            ],
        ),
        (
            standard.monthly_sales_trend,
            ["2024 2 February 3 3900.00", "2024 3 March 3 3650.50"],
        ),
        (
            standard.top_products,
            [
                "Bolt Z9 2TB 32GB 2 4200.00",
                "Acme M1 1TB 16GB 3 2900.00",
                "Acme M2 512GB 8GB 1 450.50",
            ],
        ),
        (standard.revenue_by_department, ["Business 3 5200.00", "Retail 3 2350.50"]),
        (standard.avg_days_to_ship, ["15"]),
    ],
)
def test_reports_return_expected_rows_in_order(loaded, report, expected):
    assert collect_as_strings(report(loaded)) == expected


def test_top_products_breaks_ties_by_case_insensitive_name(spark):
    models = ["k", "J", "i", "H", "g", "F", "e", "D", "c", "B", "a"]
    products = [
        SALES[0] | {"product_id": n, "pc_model": name} for n, name in enumerate(models)
    ]
    star = {table: make_df(spark, table.ddl, products) for table in (PRODUCT, FACT)}
    assert [row.pc_model for row in standard.top_products(star).collect()] == models[
        :0:-1
    ]


def test_refresh_saves_checks_and_reports(spark, loaded):
    def read_report(name):
        return values(spark.table(f"{loaded.name}_warehouse.report_{name}"))

    assert read_report("reconciliation") == [
        (name, 6, 3, True) for name in ("Bronze", "Gold", "Silver")
    ]
    assert ("FactSales", 6, 3) in read_report("validation")
    assert read_report("shipment_status") == [
        ("Not Yet Shipped", 3, 3550.5),
        ("Shipped", 3, 4000),
    ]


def test_stage_failure_skips_downstream_stages(star, tmp_path):
    files_before = star_files(star)
    with pytest.raises(AnalysisException):
        refresh_warehouse(star, str(tmp_path / "no such folder"))
    assert star_files(star) == files_before


def test_refresh_leaves_no_pending_loads(loaded):
    files_before = star_files(loaded)
    apply_pending_loads(loaded, loaded[SILVER])
    assert star_files(loaded) == files_before


def test_strict_refresh_reports_violations_and_leaves_gold_unchanged(spark, star):
    files_before = star_files(star)
    with pytest.raises(ConstraintViolation) as exc_info:
        gold.refresh_gold(
            star,
            make_silver_df(spark, [*SALES, CONFLICTING_CUSTOMER_SALE, INCOMPLETE_SALE]),
            strict=True,
        )
    assert exc_info.value.violations == {
        gold.NULL_ROWS: 1,
        gold.CONFLICTING_CONTACT_NUMBERS: 1,
    }
    assert star_files(star) == files_before


def test_interrupted_refresh_leaves_no_stale_facts_and_completes_on_rerun(spark, star):
    silver_df = make_silver_df(
        spark,
        [
            *SALES[:5],
            SALES[5] | {"purchase_date": None},
            CONFLICTING_CUSTOMER_SALE,
            INCOMPLETE_SALE,
        ],
    )
    with stop_after(gold.LoadStep.DIMENSIONS) as stop:
        gold.refresh_gold(star, silver_df, on_step=stop)
    assert (star[FACT].count(), star[CUSTOMER].count()) == (0, 4)

    gold.refresh_gold(star, silver_df)
    assert values(flatten(star), "customer_name") == [("Bo",), ("Cy",), ("Di",)]
    assert values(star[REJECTED_SALES], "reason") == [
        *[("conflicting customer details",)] * 3,
        ("null in shop_name,discount_amount",),
    ]


@pytest.mark.parametrize("step", [gold.LoadStep.DIMENSIONS, gold.LoadStep.FACTS])
def test_loads_are_appended_exactly_once_after_interruption(spark, warehouse, step):
    second_batch = [
        sale | {"load_date_time": SECOND_LOAD}
        for sale in [CONFLICTING_CUSTOMER_SALE, *SALES[4:]]
    ]
    silver_df = make_silver_df(spark, [*second_batch, *SALES[:3]])
    with stop_after(step) as stop:
        apply_pending_loads(warehouse, silver_df, on_step=stop)
    assert warehouse[LOAD_LOG].isEmpty()

    for _ in range(2):
        apply_pending_loads(Warehouse(spark, warehouse.root.path), silver_df)
    assert values(warehouse[LOAD_LOG]) == [
        (FIRST_LOAD, 0, 26, 2, 3, 3, 2, 3),
        (SECOND_LOAD, 0, 16, 2, 2, 1, 2, 3),
    ]
    assert_consecutive_ids(sale_id for (sale_id,) in values(warehouse[FACT], FACT.id))
    customer_sales_df = flatten(warehouse).filter("customer_contact_number = '0001'")
    assert values(customer_sales_df, "customer_surname", "shop_age") == [("One", 5)] * 2


def test_refresh_is_correct_after_task_retries(spark, warehouse):
    @udf("boolean")
    def fail_first_attempt(_contact_number):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned failure")
        return True

    silver_df = make_silver_df(spark, SALES * 5).repartition(2).checkpoint()
    gold.refresh_gold(
        warehouse, silver_df.filter(fail_first_attempt("customer_contact_number"))
    )
    assert_consecutive_ids(sale_id for (sale_id,) in values(warehouse[FACT], FACT.id))
    assert values(flatten(warehouse), "customer_name", "sale_price") == sorted(
        (sale["customer_name"], sale["sale_price"]) for sale in SALES * 5
    )


def test_repeatable_ids_do_not_depend_on_order_or_partitioning(
    spark, warehouse, many_partitions
):
    sales, snapshots = [*SALES, SALES[0]], []
    for silver_df in (
        make_silver_df(spark, sales).coalesce(1),
        make_silver_df(spark, sales[::-1]),
    ):
        gold.refresh_gold(warehouse, silver_df, repeatable_ids=True)
        snapshots.append({table: values(warehouse[table]) for table in STAR})
    assert snapshots[0] == snapshots[1]
    cities = [city for _, _, _, city, _, _ in snapshots[0][LOCATION]]
    assert cities == ["Nairobi", "Osaka", "Lyon", "Paris"]


def test_clear_gold_resets_surrogate_keys(spark, star):
    gold.clear_gold(star)
    assert not star_files(star)
    merge_dimension(star, make_silver_df(spark, SALES[5:]), LOCATION)
    assert values(star[LOCATION], LOCATION.id, "shop_name") == [(1, "Shop C")]


def test_merge_quarantines_invalid_customers_and_is_idempotent(spark, star):
    new_customer = SALES[0] | {"customer_contact_number": "0006"}
    conflicting = SALES[0] | {"customer_contact_number": "0007"}
    missing_name = new_customer | {"customer_name": None}
    sales = [
        CONFLICTING_CUSTOMER_SALE,
        new_customer,
        missing_name,
        conflicting,
        conflicting | {"customer_email_address": None},
    ]
    merge_dimension(star, make_silver_df(spark, sales), CUSTOMER)
    assert values(star[set_aside_table(CUSTOMER)], *CUSTOMER.key, "reason") == [
        ("0006", "null in customer_name"),
        *[("0007", "conflicting customer details")] * 2,
    ]
    merged_rows = values(star[CUSTOMER])
    assert merged_rows[5:] == [(6, "Ari", "One", "0006", "c1@example.com")]
    merge_dimension(star, make_silver_df(spark, sales), CUSTOMER)
    assert values(star[CUSTOMER]) == merged_rows


def test_extend_calendar_does_not_fill_gaps_between_batches(spark, warehouse):
    for sale in (SALES[1], SALES[5], SALES[5]):
        extend_calendar(warehouse, make_silver_df(spark, [sale]))
    assert values(warehouse[CALENDAR], "date_id") == [(20240229,), (20240321,)]


def test_fact_load_records_rejection_reasons(spark, star):
    unmatched_ship_date = SALES[0] | {
        "continent": "AFRICA ",
        "ship_date": date(2030, 1, 1),
    }
    sales = [unmatched_ship_date, SALES[0] | {"ram": " 16GB"}, INCOMPLETE_SALE]
    load_facts(star, make_silver_df(spark, sales), dimensions=star)
    assert values(star[FACT], FACT.id, "purchase_date_id", "ship_date_id") == [
        (1, 20240220, None)
    ]
    assert values(star[REJECTED_SALES], "reason") == [
        ("null in location_id,discount_amount",),
        ("null in product_id",),
    ]


def test_constraint_check_reports_each_violation_type(loaded):
    tables = {table: loaded[table] for table in STAR}
    duplicates_df = tables[EMPLOYEE].withColumn(
        "sales_person_name", upper("sales_person_name")
    )
    tables[EMPLOYEE] = tables[EMPLOYEE].union(
        duplicates_df.withColumn(EMPLOYEE.id, lit(9))
    )
    tables[FACT] = tables[FACT].withColumns({"channel": lit(None), PRODUCT.id: lit(99)})
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints(tables, STAR, parents=tables)
    assert exc_info.value.violations == {
        "fact_sales null in channel": 6,
        "fact_sales unresolved product_id": 6,
        "dim_employee repeated primary key": 1,
        "dim_employee repeated natural key": 4,
    }


def test_replayed_sales_are_quarantined(spark, star):
    replayed = SALES[1] | {"pc_make": "ACME ", "ship_date": date(2024, 5, 1)}
    repriced = SALES[1] | {"sale_price": Decimal("900.01")}
    new_sales_df = resends.quarantine_replays(
        star, make_silver_df(spark, [replayed, repriced] * 2), star
    )
    assert values(new_sales_df, "sale_price") == [(Decimal("900.01"),)] * 2
    assert values(star[resends.REPLAYED_SALES], "pc_make") == [("ACME ",)] * 2


def test_restarted_load_does_not_flag_its_own_facts_as_replays(spark, star):
    silver_df = make_silver_df(
        spark, [SALES[1], SALES[1] | {"sale_price": Decimal(901)}]
    )
    with stop_after(gold.LoadStep.FACTS) as stop:
        apply_pending_loads(star, silver_df, skip_replays=True, on_step=stop)
    apply_pending_loads(star, silver_df, skip_replays=True)
    assert values(star[FACT], FACT.id, "sale_price")[len(SALES) :] == [(7, 901)]
    assert values(star[resends.REPLAYED_SALES], "sale_price") == [(900,)]
    assert values(star[LOAD_LOG], "new_facts") == [(1,)]


def test_merge_ship_dates_uses_latest_load_and_preserves_other_columns(spark, star):
    silver_df = make_silver_df(
        spark,
        [
            SALES[0] | {"ship_date": date(2024, 5, 9)},
            SALES[1] | {"ship_date": date(2024, 5, 9)},
            SALES[1] | {"ship_date": date(2024, 5, 1), "load_date_time": SECOND_LOAD},
        ],
    )
    before_df = star[FACT]
    resends.merge_ship_dates(star, silver_df)
    ship_date_id = when(col("sale_price") == 900, 20240501).otherwise(
        col("ship_date_id")
    )
    assert values(star[FACT]) == values(
        before_df.withColumn("ship_date_id", ship_date_id)
    )
    assert values(star[CALENDAR], "date_id")[-2:] == [(20240401,), (20240501,)]

    files_after_merge = star_files(star)
    assert resends.merge_ship_dates(star, silver_df).isEmpty()
    assert star_files(star) == files_after_merge
