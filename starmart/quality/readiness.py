"""Pre-load checks on Silver and the star schema for conflicts, stale values and failed lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lead,
    lit,
    unix_date,
    when,
)

from starmart.functions.measures import money_sum, or_zero, order_count, total_revenue
from starmart.functions.text import fold, normalized_columns, normalized_join_key
from starmart.operators.lookup import Lookup, join_lookups, prefilter_by_keys
from starmart.operators.reshape import labelled_rows, union_all
from starmart.schema import (
    COMMON_DECIMAL,
    ATTRIBUTE_DIMENSIONS,
    CALENDAR,
    CUSTOMER,
    DATE_ROLES,
    DIMENSIONS,
    TEXT,
    Dimension,
)
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables

_KEY_COLUMN_ALIASES = [
    f"key_{i + 1}" for i in range(max(len(dimension.key) for dimension in DIMENSIONS))
]


def unstable_attributes(silver: DataFrame) -> DataFrame:
    """Find shops, products and employees with conflicting attribute values, and the value range."""

    def build_projection(dimension: Dimension) -> dict[str, Column]:
        key_columns = dict.fromkeys(_KEY_COLUMN_ALIASES, lit("")) | dict(
            zip(_KEY_COLUMN_ALIASES, map(fold, dimension.key))
        )
        return {**key_columns, "value": _cast_attribute(dimension)}

    projections = {
        dimension.label: build_projection(dimension)
        for dimension in ATTRIBUTE_DIMENSIONS
    }
    return (
        silver.select(labelled_rows("dimension", projections))
        .dropna()
        .distinct()
        .groupBy("dimension", *_KEY_COLUMN_ALIASES)
        .agg(
            count("*").alias("variants"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(col("variants") > 1)
    )


def attribute_drift(silver: DataFrame, star: Tables) -> DataFrame:
    """Find dimension members whose stored attribute is null or above the minimum incoming value.

    A refresh would update these attributes, but a merge would leave them stale.
    """
    projections = {
        dimension.label: {
            "key": normalized_join_key(dimension.key),
            "value": _cast_attribute(dimension),
        }
        for dimension in ATTRIBUTE_DIMENSIONS
    }
    incoming = (
        silver.select(labelled_rows("dimension", projections))
        .groupBy("dimension", "key")
        .agg(F.min("value").alias("incoming_value"), count("*").alias("silver_rows"))
        .filter(isnotnull("incoming_value"))
    )
    existing = union_all(
        star[dimension].select(
            lit(dimension.label).alias("dimension"),
            normalized_join_key(dimension.key).alias("key"),
            col(dimension.id).alias("member_id"),
            _cast_attribute(dimension).alias("stored_value"),
        )
        for dimension in ATTRIBUTE_DIMENSIONS
    )
    is_stale = isnull("stored_value") | (col("stored_value") > col("incoming_value"))
    return existing.join(incoming, ["dimension", "key"]).filter(is_stale).drop("key")


def customer_conflicts(silver: DataFrame, existing_customers: DataFrame) -> DataFrame:
    """Return every name and email combination for contact numbers that have more than one."""
    key_columns = list(CUSTOMER.key)
    customers = silver.dropna(subset=CUSTOMER.required_input).select(
        *normalized_columns(*key_columns, *CUSTOMER.details)
    )
    # Avoid a window because of skew: a placeholder number may have a different name in every sale.
    conflicts = materialize(
        customers.distinct()
        .groupBy(*key_columns)
        .agg(count("*").alias("variants"))
        .filter(col("variants") > 1)
    )
    existing = prefilter_by_keys(
        existing_customers.select(*normalized_columns(*key_columns)),
        conflicts.select(*key_columns),
    )
    flagged = conflicts.join(
        existing.distinct().withColumn("found", lit(True)), key_columns, "left"
    )
    return (
        join_lookups(customers, Lookup(materialize(flagged), key_columns, "inner"))
        .groupBy(*customers.columns, "variants", isnotnull("found").alias("is_stored"))
        .agg(count("*").alias("total_rows"))
        .select(*customers.columns, "total_rows", "variants", "is_stored")
    )


def unresolved_lookups(silver: DataFrame, star: Tables) -> DataFrame:
    """Summarize null-key rows and unmatched rows, keys and revenue per load and lookup."""
    source_keys = {
        dimension.label: normalized_join_key(dimension.key) for dimension in DIMENSIONS
    }
    source_keys |= {role: _day_key(role) for role in DATE_ROLES}
    dimension_keys = {
        dimension.label: star[dimension].select(normalized_join_key(dimension.key))
        for dimension in DIMENSIONS
    }
    dimension_keys |= dict.fromkeys(
        DATE_ROLES, star[CALENDAR].select(_day_key("full_date"))
    )

    projections = {name: {"key": key} for name, key in source_keys.items()}
    usage = (
        silver.select(
            "load_date_time", "sale_price", labelled_rows("lookup_name", projections)
        )
        .groupBy("load_date_time", "lookup_name", "key")
        .agg(order_count(), total_revenue())
    )
    existing_keys = union_all(
        keys.toDF("key").withColumn("lookup_name", lit(name))
        for name, keys in dimension_keys.items()
    )
    lookup_df = existing_keys.distinct().withColumn("found", lit(True))
    is_unmatched = isnotnull("key") & isnull("found")
    row_count = col("order_count")
    return (
        usage.join(lookup_df, ["lookup_name", "key"], "left")
        .groupBy("load_date_time", "lookup_name")
        .agg(
            or_zero(F.sum(when(isnull("key"), row_count))).alias("null_rows"),
            or_zero(F.sum(when(is_unmatched, row_count))).alias("unmatched_rows"),
            count_if(is_unmatched).alias("unmatched_keys"),
            money_sum(when(is_unmatched, col("total_revenue"))).alias(
                "unmatched_revenue"
            ),
        )
    )


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Find missing date ranges between the calendar's first and last dates."""
    # Emit +1 for each date and -1 for the next day. These cancel out for consecutive dates,
    # so only range boundaries reach the single-partition window.
    day = col("full_date")
    deltas = {
        "opens": {"day": day, "change": lit(1)},
        "closes": {"day": date_add(day, 1), "change": lit(-1)},
    }
    return (
        calendar.select(labelled_rows("edge", deltas))
        .groupBy("day")
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
        .withColumn("resumes", lead("day").over(Window.orderBy("day")))
        .filter((col("change") < 0) & isnotnull("resumes"))
        .select(
            col("day").alias("gap_start"),
            date_sub("resumes", 1).alias("gap_end"),
            datediff("resumes", "day").alias("missing_days"),
        )
    )


def _cast_attribute(dimension: Dimension) -> Column:
    return col(dimension.attribute).cast(COMMON_DECIMAL)


def _day_key(name: str) -> Column:
    return unix_date(name).cast(TEXT)
