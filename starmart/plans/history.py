"""SCD Type 2 history of customer names and emails, which the customer dimension does not track.

Each version holds normalized details from ``valid_from`` until ``valid_to``. Versions seeded from the
customer dimension have a null ``valid_from``, and every current version has a null ``valid_to``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    lit,
    min_by,
    struct,
)

from starmart.functions.measures import or_zero
from starmart.functions.text import normalized_columns
from starmart.operators.lookup import prefilter_by_keys
from starmart.plans.dimensions import (
    build_member_candidates,
    set_aside_table,
    find_rejected_rows,
)
from starmart.plans.load_log import LoadBatch, list_loads
from starmart.schema import CUSTOMER, INTEGER, TEXT, TIMESTAMP, Table
from starmart.sources.scratch import ScratchSpace
from starmart.sources.warehouse import Warehouse

(_NUMBER,) = CUSTOMER.key
_INITIAL_BATCH = "stored-customers"

CUSTOMER_HISTORY = Table.of(
    "customer_history",
    "Gold",
    customer_contact_number=TEXT,
    version_number=INTEGER,
    **dict.fromkeys(CUSTOMER.details, TEXT),
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
).upserted_by(_NUMBER, "version_number")
REJECTED_HISTORY = set_aside_table(CUSTOMER_HISTORY)


def update_customer_history(
    warehouse: Warehouse, customers: DataFrame, silver: DataFrame
) -> None:
    """Seed the history from the existing ``customers``, then apply each new load, oldest first.

    A load writes only the versions that it closes or opens. Incomplete rows, and rows whose
    contact number has conflicting details within the load, go to ``REJECTED_HISTORY``.
    """
    applied_batches = warehouse.batches(CUSTOMER_HISTORY)
    if _INITIAL_BATCH not in applied_batches:
        warehouse.append(
            {CUSTOMER_HISTORY: _build_initial_versions(customers)}, _INITIAL_BATCH
        )
    for load in list_loads(silver):
        if load.batch not in applied_batches:
            _apply_scd2_load(warehouse, load, load.rows_in(silver))


def _build_initial_versions(customers: DataFrame) -> DataFrame:
    details = min_by(struct(*normalized_columns(*CUSTOMER.details)), CUSTOMER.id).alias(
        "details"
    )
    versions = (
        customers.groupBy(*normalized_columns(_NUMBER))
        .agg(details)
        .select(_NUMBER, "details.*")
    )
    return versions.withColumns(
        {"version_number": lit(1), "valid_from": lit(None), "valid_to": lit(None)}
    )


def _apply_scd2_load(warehouse: Warehouse, load: LoadBatch, sales: DataFrame) -> None:
    with ScratchSpace(warehouse.spark) as scratch:
        candidates = scratch.materialize(build_member_candidates(sales, CUSTOMER))
        incoming_df = candidates.filter("NOT conflicting").select(
            *normalized_columns(_NUMBER, *CUSTOMER.details)
        )
        history_df = prefilter_by_keys(
            warehouse[CUSTOMER_HISTORY], incoming_df.select(_NUMBER), scratch
        )
        current_df = history_df.filter(isnull("valid_to")).select(
            _NUMBER, struct("*").alias("latest")
        )
        is_unchanged = struct(*CUSTOMER.details) == struct(
            *(f"latest.{name}" for name in CUSTOMER.details)
        )
        new_version = struct(
            _NUMBER,
            (or_zero("latest.version_number") + 1).alias("version_number"),
            *CUSTOMER.details,
            load.time.alias("valid_from"),
            lit(None).cast(TIMESTAMP).alias("valid_to"),
        )
        closed_version = col("latest").withField("valid_to", load.time)
        changes = (
            incoming_df.join(current_df, _NUMBER, "left")
            .filter(~is_unchanged)
            .select(inline(array_compact(array(closed_version, new_version))))
        )
        rejected_df = find_rejected_rows(
            sales, CUSTOMER, candidates.filter("conflicting"), scratch
        )
        warehouse.append(
            {REJECTED_HISTORY: rejected_df, CUSTOMER_HISTORY: changes}, load.batch
        )
