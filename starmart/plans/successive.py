"""Process Silver loads sequentially, oldest first."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros

from starmart.errors import ConstraintViolation
from starmart.functions.measures import order_count, total_revenue
from starmart.operators.reshape import create_literal_df
from starmart.plans import gold
from starmart.plans.load_log import (
    LOAD_LOG,
    STREAMED_LOADS,
    list_loads,
    log_appended_load,
)
from starmart.plans.resends import quarantine_replays
from starmart.schema import FACT, MONEY_TOTAL, STAR
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_OUTCOME_COLUMNS = (
    "load_date_time bigint, offered_rows bigint, null_rows bigint, conflicting_numbers bigint, "
    f"accepted boolean, fact_rows bigint, total_revenue {MONEY_TOTAL}"
)


def apply_pending_loads(
    warehouse: Warehouse,
    silver: DataFrame,
    *,
    skip_replays: bool = False,
    admit_conflicts: bool = False,
    on_step: gold.StepListener = log.info,
) -> None:
    """Append each load not yet in ``LOAD_LOG`` or ``STREAMED_LOADS`` to Gold, exactly once.

    Each load is published under its own batch name and logged last, so a rerun after a failure
    writes only to the tables that are missing the batch. With ``skip_replays``, sales already in
    the fact table are quarantined instead of appended again.
    """
    processed_loads = (
        warehouse[LOAD_LOG].select("load_date_time").union(warehouse[STREAMED_LOADS])
    )
    for load in list_loads(silver, finished=processed_loads):
        log.info("appending %s: %d rows", load.batch, load.total_rows)
        batch_df = load.rows_in(silver)
        if skip_replays:
            batch_df = quarantine_replays(
                warehouse, batch_df, star=warehouse, batch=load.batch
            )
        gold.append_gold(
            warehouse,
            batch_df,
            load.batch,
            admit_conflicts=admit_conflicts,
            on_step=on_step,
        )
        log_appended_load(warehouse, load)


def refresh_from_each_load(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Attempt a strict refresh from each load, treating it as a full extract.

    Returns one row per load with its violation counts, status and resulting fact table totals.
    """
    warehouse.create(STAR)
    outcomes = []
    for load in list_loads(silver):
        violations: dict[str, int] = {}
        try:
            gold.refresh_gold(warehouse, load.rows_in(silver), strict=True)
        except ConstraintViolation as exc:
            log.warning("%s: %s", load.batch, exc)
            violations = exc.violations
        error_counts = violations.get(gold.NULL_ROWS, 0), violations.get(
            gold.CONFLICTING_CONTACT_NUMBERS, 0
        )
        fact_totals = warehouse[FACT].agg(order_count(), total_revenue()).first()
        outcomes.append(
            (load.micros, load.total_rows, *error_counts, not violations, *fact_totals)
        )
    outcomes_df = create_literal_df(warehouse.spark, _OUTCOME_COLUMNS, outcomes)
    return outcomes_df.withColumn("load_date_time", timestamp_micros("load_date_time"))
