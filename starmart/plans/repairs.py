"""Repair a star schema in place, rewriting only the table parts that contain changed rows.

The steps are ordered so that a failure between any two leaves the star schema valid. Repairs are
idempotent: a rerun either completes an interrupted repair or is a no-op.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    lpad,
    regexp_replace,
    when,
)

from starmart.errors import raise_on_violations
from starmart.functions.measures import money_sum, or_zero
from starmart.operators.lookup import Lookup, join_lookups
from starmart.operators.reshape import union_all
from starmart.plans.calendar import append_missing_dates
from starmart.quality.constraints import count_orphans, enforce_constraints
from starmart.quality.duplicates import find_duplicate_members
from starmart.quality.validation import orphan_facts
from starmart.schema import (
    CALENDAR,
    DATE_ROLES,
    DIMENSIONS,
    FACT,
    TEXT,
    Dimension,
    Field,
    Table,
)
from starmart.sources.scratch import ScratchSpace, materialize
from starmart.sources.tables import Tables
from starmart.sources.warehouse import Warehouse, collect_part_names

QUARANTINED_FACTS = Table(
    "quarantined_facts", "Gold", (*FACT.fields, Field("broken_keys", TEXT))
)


def merge_repeated_members(warehouse: Warehouse) -> DataFrame:
    """Deduplicate dimension members by normalized natural key, keeping the lowest id.

    Fact foreign keys are remapped before the duplicates are deleted. Returns the number of
    ``repointed_facts`` for each ``dimension`` and surviving ``member_id`` with remapped facts.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        duplicates = scratch.materialize(find_duplicate_members(warehouse))
        references = _member_references(warehouse.read_parts(FACT), "part")
        reference_counts = references.groupBy(*references.columns).count()
        remaps = materialize(
            reference_counts.join(duplicates, ["dimension", "member_id"])
        )
        survivors = {
            dimension: duplicates.filter(col("dimension") == dimension.label)
            .drop("dimension")
            .toDF(dimension.id, f"kept_{dimension.id}")
            for dimension in DIMENSIONS
        }
        warehouse.rewrite(
            FACT,
            collect_part_names(remaps),
            partial(_remap_foreign_keys, survivors=survivors),
        )
        for dimension, id_mapping in survivors.items():
            _delete_by_ids(warehouse, dimension, id_mapping.select(dimension.id))
    enforce_constraints(warehouse, DIMENSIONS)
    by_survivor = remaps.groupBy("dimension", col("kept_id").alias("member_id"))
    return by_survivor.agg(F.sum("count").alias("repointed_facts"))


def summarize_merge(
    before: Tables, after: Tables, remap_counts: DataFrame
) -> DataFrame:
    """Return the merged duplicate count, fact counts and revenue for each surviving member."""
    join_keys = ["dimension", "member_id"]
    members = union_all(
        after[dimension].select(lit(dimension.label), dimension.id).toDF(*join_keys)
        for dimension in DIMENSIONS
    )
    duplicate_counts = (
        find_duplicate_members(before).groupBy("dimension", "kept_id").count()
    )
    sales_totals = (
        _member_references(after[FACT], "sale_price")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("fact_rows"),
            money_sum("sale_price").alias("total_revenue"),
        )
    )
    for metrics in (
        duplicate_counts.toDF(*join_keys, "dropped_members"),
        sales_totals,
        remap_counts,
    ):
        members = members.join(metrics, join_keys, "left")
    return members.withColumns(
        {name: or_zero(name) for name in members.columns[len(join_keys) :]}
    )


def repair_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Backfill missing dates referenced by facts, then quarantine the remaining orphan facts.

    Facts are written to ``QUARANTINED_FACTS`` before being deleted, so a failure cannot lose them.
    Returns the ``sale_id`` of every fact that had an unresolved foreign key.
    """
    dimensions = {table: warehouse[table] for table in (*DIMENSIONS, CALENDAR)}
    orphans = materialize(orphan_facts({**dimensions, FACT: warehouse[FACT]}))
    date_ids = orphans.select(explode(array(*(f"{role}_id" for role in DATE_ROLES))))
    missing_ids = (
        date_ids.toDF(CALENDAR.id)
        .distinct()
        .join(warehouse[CALENDAR], CALENDAR.id, "anti")
    )
    append_missing_dates(
        warehouse, missing_ids.select(_parse_date_id(col(CALENDAR.id)))
    )

    with ScratchSpace(warehouse.spark) as scratch:
        star = {
            **dimensions,
            CALENDAR: warehouse[CALENDAR],
            FACT: orphans.select(*FACT.columns),
        }
        unresolved = scratch.materialize(orphan_facts(star))
        to_quarantine = unresolved.join(
            warehouse[QUARANTINED_FACTS], FACT.id, "left_anti"
        )
        if not to_quarantine.isEmpty():
            warehouse.append({QUARANTINED_FACTS: to_quarantine})
        _delete_by_ids(warehouse, FACT, unresolved.select(FACT.id))
    orphan_counts = count_orphans(warehouse).collect()
    raise_on_violations(
        {f"{FACT.name} unresolved {row.key_name}": row.orphans for row in orphan_counts}
    )
    return orphans.select(FACT.id)


def _member_references(facts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot each fact into four rows, one per ``dimension``, with its ``member_id``."""
    foreign_keys = [
        col(dimension.id).alias(dimension.label) for dimension in DIMENSIONS
    ]
    return facts.unpivot(
        list(passthrough_columns), foreign_keys, "dimension", "member_id"
    )


def _remap_foreign_keys(
    facts: DataFrame, survivors: Mapping[Dimension, DataFrame]
) -> DataFrame:
    joined = join_lookups(
        facts, *(Lookup(ids, [dim.id]) for dim, ids in survivors.items())
    )
    return joined.withColumns(
        {dim.id: coalesce(f"kept_{dim.id}", dim.id) for dim in survivors}
    )


def _delete_by_ids(warehouse: Warehouse, table: Table, ids: DataFrame) -> None:
    parts = collect_part_names(
        warehouse.read_parts(table).join(ids, table.id, "left_semi")
    )
    warehouse.rewrite(table, parts, lambda df: df.join(ids, table.id, "left_anti"))


def _parse_date_id(date_id: Column) -> Column:
    """Parse a yyyymmdd date key, returning null unless it is a valid date in years 1 to 9999."""
    digits = when(
        date_id.between(1_01_01, 9999_12_31), lpad(date_id.cast("string"), 8, "0")
    )
    return regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")
