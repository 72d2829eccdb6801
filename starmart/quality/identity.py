"""Customer identity resolution.

Customers are keyed by contact number, so a buyer with several numbers appears as several customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starmart.functions.text import normalized_columns
from starmart.operators.components import connected_components
from starmart.operators.lookup import (
    Lookup,
    join_lookups,
    materialize_for_size_estimate,
)
from starmart.operators.reshape import union_all
from starmart.sources.scratch import ScratchSpace, materialize


def identity_groups(*customers: DataFrame) -> DataFrame:
    """Group contact numbers that are transitively linked by shared email addresses.

    Numbers without a digit and emails without an @ are ignored as placeholders. Each group is
    identified by its minimum contact number, and an unlinked number forms its own group.
    """
    contact_columns = normalized_columns(
        "customer_contact_number", "customer_email_address"
    )
    contacts = (
        union_all(df.select(*contact_columns) for df in customers)
        .toDF("number", "email")
        .filter(col("number").rlike("[0-9]"))
    )
    with ScratchSpace(contacts.sparkSession) as scratch:
        components = materialize(
            _assign_number_components(
                _link_numbers_by_email(contacts, scratch), scratch
            )
        )
    numbers = contacts.select("number").distinct()
    return numbers.join(components, "number", "left").select(
        col("number").alias("customer_contact_number"),
        coalesce("root", "number").alias("group_number"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def _link_numbers_by_email(contacts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build edges from each ``number`` to the ``hub`` (minimum number) of each email it shares.

    An email shared by n numbers produces n edges instead of n squared pairs.
    """
    with_email = contacts.filter(col("email").contains("@"))
    shared_emails = (
        with_email.groupBy("email")
        .agg(F.min("number").alias("hub"), F.max("number").alias("greatest"))
        .filter(col("hub") != col("greatest"))
        .drop("greatest")
    )
    hub_lookup = Lookup(
        materialize_for_size_estimate(shared_emails, scratch), ["email"], "inner"
    )
    return scratch.materialize(
        join_lookups(with_email, hub_lookup).select("number", "hub").distinct()
    )


def _assign_number_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``number`` with the ``root`` and ``size`` of its connected component.

    Only numbers with multiple hubs can merge components, so the algorithm iterates over just those
    few edges. Each number then inherits the component of its minimum hub (``home``).
    """
    min_hubs = edges.groupBy("number").agg(F.min("hub").alias("home"))
    hub_edges = join_lookups(edges, Lookup(min_hubs, ["number"])).select("hub", "home")
    roots = connected_components(hub_edges, scratch).withColumnRenamed("node", "home")
    hub_components = scratch.materialize(
        min_hubs.groupBy("home")
        .count()
        .join(roots, "home", "left")
        .withColumn("root", coalesce("root", "home"))
    )
    sizes = hub_components.groupBy("root").agg(F.sum("count").alias("size"))
    number_components = join_lookups(
        min_hubs, Lookup(hub_components.drop("count"), ["home"])
    )
    return join_lookups(number_components, Lookup(sizes, ["root"])).select(
        "number", "root", "size"
    )
