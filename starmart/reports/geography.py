"""Revenue reports by location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, when

from starmart.functions.measures import order_count, total_revenue
from starmart.functions.text import normalized_columns
from starmart.operators.distinct import count_distinct_ids
from starmart.operators.lookup import Lookup, join_lookups
from starmart.schema import CUSTOMER, FACT, LOCATION
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables

_DEPTHS = range(len(LOCATION.key) + 1)
_NODES = [f"node_{depth}" for depth in _DEPTHS]


def geography_revenue_rollup(star: Tables) -> DataFrame:
    """Roll up orders, exact distinct customers and revenue from shop level to the grand total.

    ``depth`` is the number of location columns in the grouping. Distinct counts are not additive,
    so each fact is exploded to one row per depth. To keep the shuffled rows narrow, locations are
    grouped by integer id and their names are joined back afterwards.
    """
    hierarchy = _build_location_hierarchy(star[LOCATION])
    facts = star[FACT].select(LOCATION.id, CUSTOMER.id, "sale_price")
    facts_with_nodes = join_lookups(
        facts, Lookup(hierarchy.select(LOCATION.id, *_NODES), [LOCATION.id], "inner")
    )
    exploded_nodes = posexplode(array(*_NODES)).alias("depth", "node")
    totals = count_distinct_ids(
        facts_with_nodes.select("*", exploded_nodes),
        group=["depth", "node"],
        id_column=CUSTOMER.id,
        name="customers",
        additive={"order_count": order_count(), "total_revenue": total_revenue()},
    )
    location_columns = [
        when(col("depth") > level, col(name)).alias(name)
        for level, name in enumerate(LOCATION.key)
    ]
    joined = totals.join(hierarchy, col("node") == col(LOCATION.id), "left")
    return joined.select(
        "depth", *location_columns, "order_count", "customers", "total_revenue"
    )


def _build_location_hierarchy(locations: DataFrame) -> DataFrame:
    """Normalize locations and add a node id per depth: the minimum location id under that node."""
    normalized = locations.select(LOCATION.id, *normalized_columns(*LOCATION.key))

    def build_node_lookup(depth: int) -> Lookup:
        key_prefix = LOCATION.key[:depth]
        return Lookup(
            normalized.groupBy(*key_prefix).agg(
                F.min(LOCATION.id).alias(_NODES[depth])
            ),
            key_prefix,
        )

    return materialize(
        join_lookups(
            normalized.withColumn(_NODES[0], lit(0)),
            *map(build_node_lookup, _DEPTHS[1:]),
        )
    )
