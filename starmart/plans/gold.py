"""Load the Gold star schema from Silver, by full refresh or incremental append.

Both modes stage every table and check constraints before publishing (write-audit-publish), and
publish dimensions before facts. A failed check therefore changes nothing, and no fact ever references
a wrong or missing member. A refresh is an append to an empty star schema, published as an overwrite.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull

from starmart.errors import raise_on_violations
from starmart.functions.measures import or_zero
from starmart.functions.nulls import any_null
from starmart.functions.text import has_conflicting_values
from starmart.operators.star import natural_key
from starmart.plans.facts import REJECTED_SALES
from starmart.plans.load_log import LOAD_LOG, STREAMED_LOADS
from starmart.plans.star_builder import CONFLICTING_CUSTOMERS, StarBuilder
from starmart.schema import (
    CALENDAR,
    CUSTOMER,
    DIMENSIONS,
    FACT,
    SURROGATE_KEY_TABLES,
    REQUIRED_COLUMNS,
)
from starmart.sources.scratch import ScratchSpace
from starmart.sources.tables import EmptyTables
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Constraint names reported when a strict refresh rejects a load.
NULL_ROWS = "rows with a null required column"
CONFLICTING_CONTACT_NUMBERS = "contact numbers with conflicting details"


class LoadStep(StrEnum):
    """The steps that a load reports to its ``on_step`` listener, in order."""

    CHECKED = "draft checked"
    DIMENSIONS = "dimensions published"
    FACTS = "facts published"


StepListener = Callable[[LoadStep], None]


def clear_gold(warehouse: Warehouse) -> None:
    """Truncate the fact table, then the dimensions, rejected sales and load logs. Ids restart at 1."""
    warehouse.clear(
        FACT, *DIMENSIONS, CALENDAR, REJECTED_SALES, LOAD_LOG, STREAMED_LOADS
    )


def refresh_gold(
    warehouse: Warehouse,
    silver: DataFrame,
    *,
    strict: bool = False,
    repeatable_ids: bool = False,
    on_step: StepListener = log.info,
) -> None:
    """Rebuild the star schema from ``silver``, with ids starting at 1. Safe to rerun after a failure.

    Incomplete rows and those of conflicting customers go to ``REJECTED_SALES``. With ``strict``, any
    such row raises ``ConstraintViolation`` instead, leaving the existing tables unchanged. With
    ``repeatable_ids``, ids are deterministic, at the cost of sorting each table.
    """
    spark = warehouse.spark
    if strict:
        raise_on_violations(_count_strict_violations(silver))
    with warehouse.draft() as draft, ScratchSpace(spark) as scratch:
        builder = StarBuilder(
            draft, scratch, EmptyTables(spark), {}, repeatable_ids=repeatable_ids
        )
        builder.write(silver, with_log=True)
        on_step(LoadStep.CHECKED)
        # Clear the old facts first: their foreign keys would reference the wrong rows in the new dimensions.
        warehouse.clear(FACT, LOAD_LOG, STREAMED_LOADS)
        draft.replace(CALENDAR, *DIMENSIONS)
        on_step(LoadStep.DIMENSIONS)
        draft.replace(REJECTED_SALES, LOAD_LOG, FACT)
        on_step(LoadStep.FACTS)


def append_gold(
    warehouse: Warehouse,
    silver: DataFrame,
    batch_id: str | None = None,
    *,
    admit_conflicts: bool = False,
    on_step: StepListener = log.info,
) -> int:
    """Append the dates, dimension members and facts from ``silver``, preserving existing rows and ids.

    Sales have no source id, so every input row is a new sale. Pass a ``batch_id`` to make
    retries idempotent. With ``admit_conflicts``, a new customer with conflicting details
    is inserted and recorded in ``CONFLICTING_CUSTOMERS`` rather than rejected.

    Returns the last sale id assigned before the append.
    """
    existing_tables = {table: warehouse[table] for table in (*DIMENSIONS, CALENDAR)}
    last_ids = {table: warehouse.last_id(table) for table in SURROGATE_KEY_TABLES}
    with warehouse.draft() as draft, ScratchSpace(warehouse.spark) as scratch:
        StarBuilder(
            draft, scratch, existing_tables, last_ids, admit_conflicts=admit_conflicts
        ).write(silver)
        on_step(LoadStep.CHECKED)
        if admit_conflicts:
            draft.append(CONFLICTING_CUSTOMERS, batch=batch_id)
        draft.append(REJECTED_SALES, CALENDAR, *DIMENSIONS, batch=batch_id)
        on_step(LoadStep.DIMENSIONS)
        draft.append(FACT, batch=batch_id)
        on_step(LoadStep.FACTS)
    return last_ids[FACT]


def _count_strict_violations(silver: DataFrame) -> dict[str, int]:
    customer_violations = silver.groupBy(natural_key(CUSTOMER)).agg(
        count_if(any_null(REQUIRED_COLUMNS)).alias("null_rows"),
        has_conflicting_values(CUSTOMER.details).alias("conflicting"),
    )
    null_row_count, conflict_count = customer_violations.agg(
        or_zero(F.sum("null_rows")),
        count_if(col("conflicting") & isnotnull(CUSTOMER.key_column)),
    ).first()
    return {NULL_ROWS: null_row_count, CONFLICTING_CONTACT_NUMBERS: conflict_count}
