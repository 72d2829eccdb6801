"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of edges never grows, and a chain of n nodes takes about log2(n) pairs of steps.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from starmart.operators.lookup import Lookup, join_lookups
from starmart.sources.scratch import ScratchSpace


def connected_components(edge_list: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Nodes that have only self-loops are excluded.
    """
    endpoint_cols = edge_list.columns
    edges = scratch.materialize(
        edge_list.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
        .filter("high != low")
        .distinct()
    )
    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_edges = scratch.materialize(next(steps)(edges))
        unchanged_steps = (
            unchanged_steps + 1 if updated_edges.filter("moved").isEmpty() else 0
        )
        edges = updated_edges.drop("moved")
    roots = edges.select("low").distinct()
    return (
        edges.select("high", "low")
        .union(roots.select("low", "low"))
        .toDF("node", "root")
    )


def _min_neighbour_lookup(edges: DataFrame, of: str) -> Lookup:
    """Build a lookup of each node's minimum smaller neighbour, ``least``, keyed on endpoint ``of``."""
    return Lookup(
        edges.groupBy(col("high").alias(of)).agg(F.min("low").alias("least")), [of]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return join_lookups(edges, _min_neighbour_lookup(edges, of="low")).select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    is_moved = col("low") != col("least")
    return (
        join_lookups(edges, _min_neighbour_lookup(edges, of="high"))
        .select(
            when(is_moved, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            is_moved.alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
