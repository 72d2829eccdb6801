"""Handle sales that are re-sent after being loaded into Gold.

A sale is identified by contact number, product, purchase date and price. Only facts whose purchase
date appears in Silver can match, so the rest are filtered out before any shuffle. The customer
dimension is large, so it is joined last, only to facts that match on the other key columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from starmart.functions.dates import date_key
from starmart.operators.lookup import (
    Lookup,
    join_lookups,
    join_sparse_lookup,
    materialize_for_size_estimate,
    prefilter_by_key_hash,
    prefilter_by_keys,
)
from starmart.operators.star import date_lookup, natural_key
from starmart.plans.calendar import append_missing_dates
from starmart.schema import CALENDAR, CUSTOMER, FACT, PRODUCT, SILVER, Dimension, Table
from starmart.sources.scratch import ScratchSpace, materialize
from starmart.sources.tables import Tables
from starmart.sources.warehouse import Warehouse, collect_part_names

REPLAYED_SALES = Table("replayed_sales", "Silver", SILVER.fields)

_PURCHASE_KEY = [PRODUCT.key_column, "purchase_date", "sale_price"]
_SALE_KEY = [CUSTOMER.key_column, *_PURCHASE_KEY]


def latest_ship_date() -> Column:
    """Aggregate to the latest non-null ship date, ordering by load time and then ship date."""
    sort_key = when(isnotnull("ship_date"), struct("load_date_time", "ship_date"))
    return F.max(sort_key)["ship_date"].alias("ship_date")


def flag_replays(silver: DataFrame, star: Tables) -> DataFrame:
    """Return each Silver row once, with ``is_replay`` true if the sale is in the fact table."""
    with ScratchSpace(silver.sparkSession) as scratch:
        existing_keys = materialize(
            _get_candidate_facts(star[FACT], star, silver, scratch).distinct()
        )
    replay_lookup = existing_keys.withColumn("is_replay", lit(True))
    flagged = join_sparse_lookup(_add_natural_keys(silver), replay_lookup, _SALE_KEY)
    return flagged.select(*silver.columns, isnotnull("is_replay").alias("is_replay"))


def quarantine_replays(
    warehouse: Warehouse, silver: DataFrame, star: Tables, batch: str | None = None
) -> DataFrame:
    """Write replayed sales to ``REPLAYED_SALES`` and return the rows that are safe to append."""
    flagged = flag_replays(silver, star)
    warehouse.append({REPLAYED_SALES: flagged.filter("is_replay")}, batch)
    return flagged.filter("NOT is_replay").drop("is_replay")


def merge_ship_dates(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Update unshipped facts with their latest ship date from Silver.

    Only the affected month partitions of each batch are rewritten, and the previous table version
    stays current until all are written. Returns ``sale_id`` and ``ship_date`` for updated facts.
    """
    shipped = silver.filter(isnotnull("ship_date"))
    latest_dates = (
        _add_natural_keys(shipped).groupBy(*_SALE_KEY).agg(latest_ship_date())
    )
    is_unshipped = isnull("ship_date_id")
    with ScratchSpace(warehouse.spark) as scratch:
        unshipped = warehouse.read_parts(FACT).filter(is_unshipped)
        candidates = _get_candidate_facts(
            unshipped, warehouse, shipped, scratch, FACT.id, "part"
        )
        matched = join_lookups(candidates, Lookup(latest_dates, _SALE_KEY, "inner"))
        updates = materialize(matched.select(FACT.id, "ship_date", "part"))
    ship_dates = updates.drop("part")

    def apply_ship_dates(facts: DataFrame) -> DataFrame:
        joined = facts.filter(is_unshipped).join(ship_dates, FACT.id, "left")
        updated = joined.withColumn("ship_date_id", date_key("ship_date")).drop(
            "ship_date"
        )
        return facts.filter(~is_unshipped).unionByName(updated)

    append_missing_dates(warehouse, ship_dates.select("ship_date"))
    warehouse.rewrite(FACT, collect_part_names(updates), apply_ship_dates)
    return ship_dates


def _add_natural_keys(silver: DataFrame) -> DataFrame:
    return silver.select("*", natural_key(CUSTOMER), natural_key(PRODUCT))


def _get_candidate_facts(
    facts: DataFrame,
    star: Tables,
    silver: DataFrame,
    scratch: ScratchSpace,
    *columns: str,
) -> DataFrame:
    """Return the sale key and ``columns`` for a superset of the facts that match ``silver``.

    The facts are scanned once, with a date range filter that lets the scan skip other months.
    """
    purchase_dates = silver.select(col("purchase_date").alias("full_date")).distinct()
    dates = scratch.materialize(
        star[CALENDAR].join(purchase_dates, "full_date", "left_semi")
    )
    min_date_id, max_date_id = dates.agg(F.min(CALENDAR.id), F.max(CALENDAR.id)).first()
    keys = facts.select(
        *columns, CUSTOMER.id, PRODUCT.id, "purchase_date_id", "sale_price"
    )
    in_range = keys.filter(
        col("purchase_date_id").between(lit(min_date_id), lit(max_date_id))
    )
    date_matches = scratch.materialize(
        join_lookups(in_range, date_lookup({CALENDAR: dates}, "purchase_date"))
    )
    purchases = join_lookups(
        date_matches,
        _build_member_key_lookup(star, PRODUCT, date_matches, silver, scratch),
    )
    incoming_keys = _add_natural_keys(silver).select(*_PURCHASE_KEY)
    candidates = scratch.materialize(prefilter_by_key_hash(purchases, incoming_keys))
    customer_lookup = _build_member_key_lookup(
        star, CUSTOMER, candidates, silver, scratch
    )
    return join_lookups(candidates, customer_lookup).select(*columns, *_SALE_KEY)


def _build_member_key_lookup(
    star: Tables,
    dimension: Dimension,
    facts: DataFrame,
    silver: DataFrame,
    scratch: ScratchSpace,
) -> Lookup:
    """Build a natural key lookup covering at least the members in both ``facts`` and ``silver``."""
    keys = star[dimension].select(dimension.id, natural_key(dimension))
    filtered_keys = prefilter_by_keys(keys, facts.select(dimension.id), scratch)
    if filtered_keys is keys:
        filtered_keys = prefilter_by_keys(
            keys, silver.select(natural_key(dimension)), scratch
        )
    return Lookup(
        materialize_for_size_estimate(filtered_keys, scratch), [dimension.id], "inner"
    )
