"""Tests for the read and shuffle costs of loads, using a dedicated Spark session's event log.

The star schema has one synthetic customer per sale, and only small tables fall under the
broadcast threshold.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from concurrent.futures import ProcessPoolExecutor
from dataclasses import dataclass, field
from multiprocessing import get_context
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sha2, xxhash64

from starmart import Warehouse, apply_pending_loads, refresh_gold, start_session
from starmart.plans.resends import quarantine_replays, merge_ship_dates
from starmart.plans.silver import load_silver
from starmart.schema import BRONZE, FACT, SILVER
from tests.sales import FIRST_LOAD, SALES, SECOND_LOAD

STORED_ROW_COUNT = 40_000
EMAIL_BYTES = 128


@dataclass
class JobMetrics:
    """A job's physical plans, per-stage input, shuffle and output row counts, and shuffle bytes."""

    plans: list[str] = field(default_factory=list)
    read: Counter = field(default_factory=Counter)
    shuffled: Counter = field(default_factory=Counter)
    written: Counter = field(default_factory=Counter)
    shuffled_bytes: int = 0


def run_loads(folder: Path) -> None:
    spark = start_session(
        {
            "spark.master": "local[4]",
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": folder.as_uri(),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "40k",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(folder / "catalog"),
        }
    )
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    sales_df = spark.range(STORED_ROW_COUNT).withColumns(
        {name: lit(value) for name, value in SALES[1].items()}
        | {
            "customer_contact_number": F.hex(xxhash64("id")),
            "purchase_date": expr("DATE '2022-01-01' + int(id % 700)"),
        }
    )
    warehouse.replace({BRONZE: sales_df})
    replayed_df = sales_df.filter("id < 5").withColumns(
        {"load_date_time": lit(SECOND_LOAD), "ship_date": col("purchase_date")}
    )
    # One sale in twenty keeps its stored price. The synthetic email addresses do not compress.
    bulk_df = sales_df.withColumns(
        {
            "sale_price": expr("sale_price + id % 20"),
            "customer_email_address": sha2("customer_contact_number", EMAIL_BYTES * 4),
            "ship_date": col("purchase_date"),
            "load_date_time": lit(SECOND_LOAD),
        }
    )
    jobs = {
        "clean": lambda: load_silver(warehouse, loaded_at=FIRST_LOAD),
        "refresh": lambda: refresh_gold(warehouse, warehouse[SILVER]),
        "deliver": lambda: warehouse.append({SILVER: replayed_df}),
        "append": lambda: apply_pending_loads(warehouse, warehouse[SILVER]),
        "ship": lambda: merge_ship_dates(warehouse, warehouse[SILVER]),
    }
    for name, job in jobs.items():
        spark.sparkContext.setJobGroup(name, name)
        job()
    spark.sparkContext.setJobGroup("verify", "verify")
    assert warehouse[FACT].filter("ship_date_id IS NOT NULL").count() == 10
    spark.sparkContext.setJobGroup("screen bulk", "screen bulk")
    assert (
        len(quarantine_replays(warehouse, bulk_df, warehouse).toArrow())
        == STORED_ROW_COUNT * 19 / 20
    )
    spark.sparkContext.setJobGroup("ship bulk", "ship bulk")
    assert merge_ship_dates(warehouse, bulk_df).count() == STORED_ROW_COUNT / 20 - 1
    spark.stop()


@pytest.fixture(scope="module")
def costs(tmp_path_factory) -> dict[str, JobMetrics]:
    folder = tmp_path_factory.mktemp("costs")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_loads, folder).result()
    metrics_by_job = defaultdict(JobMetrics)
    job_metrics_by_stage = {}
    for event in map(json.loads, next(folder.glob("local-*")).read_text().splitlines()):
        event_type = event["Event"].rpartition("SparkListener")[2]
        if event_type == "SQLExecutionStart":
            metrics_by_job[event.get("jobGroupId")].plans.append(
                event["physicalPlanDescription"]
            )
        elif event_type == "JobStart":
            job = event["Properties"].get("spark.jobGroup.id")
            job_metrics_by_stage |= dict.fromkeys(
                event["Stage IDs"], metrics_by_job[job]
            )
        elif event_type == "TaskEnd" and "Task Metrics" in event:
            stage = event["Stage ID"]
            task_metrics = event["Task Metrics"]
            job_metrics = job_metrics_by_stage[stage]
            job_metrics.read[stage] += task_metrics["Input Metrics"]["Records Read"]
            job_metrics.shuffled[stage] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            job_metrics.written[stage] += task_metrics["Output Metrics"][
                "Records Written"
            ]
            job_metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
    return dict(metrics_by_job)


@pytest.mark.parametrize("job", ["clean", "refresh", "append", "ship"])
def test_plans_have_no_cross_join_python_udf_or_unpartitioned_window(costs, job):
    forbidden = "Cartesian|NestedLoop|EvalPython|"
    forbidden += r"windowspecdefinition\(([^,]* (ASC|DESC)|specified)"
    assert costs[job].plans
    assert not [plan for plan in costs[job].plans if re.search(forbidden, plan)]


def test_silver_load_reads_each_row_once_without_shuffle(costs):
    assert (costs["clean"].read.total(), costs["clean"].shuffled.total()) == (
        STORED_ROW_COUNT,
        0,
    )


def test_refresh_scans_silver_twice(costs):
    assert sum(plan.count("/cleaned_sales/v") for plan in costs["refresh"].plans) == 2


def test_small_load_avoids_fact_scan_and_dimension_shuffle(costs):
    assert not re.search(r"/fact_sales/v\d+\]", "".join(costs["append"].plans))
    assert max(costs["append"].shuffled.values()) < STORED_ROW_COUNT / 100


def test_merge_ship_dates_prunes_fact_partitions(costs):
    full_scans = [
        count for count in costs["ship"].read.values() if count > STORED_ROW_COUNT / 10
    ]
    assert full_scans == [
        STORED_ROW_COUNT
    ], "the customers' keys are the one table to be read whole"
    assert max(costs["ship"].shuffled.values()) < STORED_ROW_COUNT / 10


def test_bulk_replay_detection_does_not_shuffle_new_rows(costs):
    assert 0 < costs["screen bulk"].shuffled_bytes < STORED_ROW_COUNT * EMAIL_BYTES / 2


@pytest.mark.parametrize(("job", "needed"), [("screen bulk", 1), ("ship bulk", 2)])
def test_bulk_matching_does_not_materialize_all_customers(costs, job, needed):
    large_writes = [
        count for count in costs[job].written.values() if count > STORED_ROW_COUNT / 10
    ]
    assert (
        len(large_writes) == needed
    ), "the facts' keys, and the months that a merge rewrites"
