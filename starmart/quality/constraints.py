"""Database-style constraint checks, which Parquet tables do not enforce on their own."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, isnull, lit, when

from starmart.errors import raise_on_violations
from starmart.functions.conversion import is_valid, rtrimmed_length
from starmart.functions.measures import money_sum, order_count, total_revenue
from starmart.functions.nulls import any_null, null_reason
from starmart.functions.text import normalized_join_key
from starmart.operators.reshape import (
    fill_missing_labels,
    aggregate_per_column,
    union_all,
)
from starmart.schema import (
    FACT,
    FOREIGN_KEYS,
    REQUIRED_COLUMNS,
    SHEET_COLUMNS,
    SHEET_FIELDS,
    STAR,
    Dimension,
    Table,
)
from starmart.session import run_concurrently
from starmart.sources.tables import Tables


def count_nulls(silver: DataFrame) -> DataFrame:
    """Count nulls in each Silver column required by the fact load."""
    required_columns = [*REQUIRED_COLUMNS, "purchase_date"]
    return aggregate_per_column(
        silver, required_columns, lambda name: {"violations": count_if(isnull(name))}
    )


def count_domain_violations(bronze: DataFrame) -> DataFrame:
    """Return each Bronze column's maximum length and count of values invalid for Silver."""
    return aggregate_per_column(
        bronze,
        SHEET_COLUMNS,
        lambda name: {
            "violations": count_if(~is_valid(SHEET_FIELDS[name])),
            "max_length": F.max(rtrimmed_length(name)),
        },
    )


def count_repeated_keys(star: Tables, tables: Sequence[Table] = STAR) -> DataFrame:
    """Return uniqueness metrics for primary keys and normalized dimension natural keys."""
    keys = [(table, "primary") for table in tables]
    keys += [(table, "natural") for table in tables if isinstance(table, Dimension)]
    # All keys share one shuffle, with each (table, key kind) pair encoded as an integer.
    key_values = union_all(
        _select_key_values(star[table], table, kind, index)
        for index, (table, kind) in enumerate(keys)
    )
    totals = (
        key_values.groupBy(*key_values.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("key_number")
        .agg(
            F.sum("copies").alias("total_rows"),
            F.count("*").alias("distinct_keys"),
            count_if(col("copies") > 1).alias("repeated_keys"),
            F.max("copies").alias("max_copies"),
        )
    )
    labels = [(index, table.name, kind) for index, (table, kind) in enumerate(keys)]
    labelled_totals = fill_missing_labels(
        totals, "key_number int, table_name string, key_kind string", labels
    )
    return labelled_totals.drop("key_number")


def foreign_key_usage(facts: DataFrame, dimensions: Tables) -> DataFrame:
    """Aggregate orders and revenue by ``key_name`` and non-null ``id``.

    ``is_missing`` flags ids with no matching dimension row.
    """
    usage = (
        facts.unpivot("sale_price", list(FOREIGN_KEYS), "key_name", "id")
        .filter(isnotnull("id"))
        .groupBy("key_name", "id")
        .agg(order_count(), total_revenue())
    )
    parent_ids = union_all(
        dimensions[parent].selectExpr(
            f"'{key}' AS key_name", f"{parent.id} AS id", "true AS found"
        )
        for key, parent in FOREIGN_KEYS.items()
    )
    joined = usage.join(parent_ids, ["key_name", "id"], "left")
    return joined.withColumn("is_missing", isnull("found")).drop("found")


def count_orphans(star: Tables) -> DataFrame:
    """Count orphan facts per foreign key and sum the revenue an inner join would drop."""
    is_missing = col("is_missing")
    totals = (
        foreign_key_usage(star[FACT], star)
        .groupBy("key_name")
        .agg(
            F.sum("order_count").alias("checked_rows"),
            F.sum(when(is_missing, col("order_count"))).alias("orphans"),
            count_if(is_missing).alias("missing_ids"),
            money_sum(when(is_missing, col("total_revenue"))).alias("orphan_revenue"),
        )
    )
    return fill_missing_labels(totals, "key_name string", zip(FOREIGN_KEYS))


def enforce_constraints(
    staged: Tables,
    tables: Sequence[Table],
    parents: Mapping[Table, DataFrame] | None = None,
) -> None:
    """Raise ``ConstraintViolation`` if staged rows violate a not-null or unique constraint.

    If ``parents`` is given, also check the staged facts' foreign keys against those tables.
    """
    dfs = {table: staged[table] for table in tables}
    checks = [
        partial(_count_null_violations, dfs),
        partial(_count_unique_violations, dfs),
    ]
    if parents:
        checks.append(partial(_count_foreign_key_violations, dfs[FACT], parents))
    results = run_concurrently(dfs[tables[0]].sparkSession, *checks)
    raise_on_violations(
        {name: count for counts in results for name, count in counts.items()}
    )


def _select_key_values(
    df: DataFrame, table: Table, kind: str, key_index: int
) -> DataFrame:
    """Select a primary key as ``id`` or a natural key as ``text`` so both can be unioned."""
    label = f"{key_index} AS key_number"
    if kind == "primary":
        return df.selectExpr(label, f"{table.id} AS id", "NULL AS text")
    return df.select(
        expr(label), expr("NULL AS id"), normalized_join_key(table.key).alias("text")
    )


def _count_null_violations(tables: Mapping[Table, DataFrame]) -> dict[str, int]:
    reasons = union_all(
        df.filter(any_null(table.required)).select(
            lit(table.name).alias("table_name"),
            null_reason(table.required).alias("reason"),
        )
        for table, df in tables.items()
    )
    counts = reasons.groupBy("table_name", "reason").count().collect()
    return {f"{table_name} {reason}": count for table_name, reason, count in counts}


def _count_unique_violations(tables: Mapping[Table, DataFrame]) -> dict[str, int]:
    key_stats = count_repeated_keys(tables, list(tables)).collect()
    return {
        f"{row.table_name} repeated {row.key_kind} key": row.repeated_keys
        for row in key_stats
    }


def _count_foreign_key_violations(facts: DataFrame, parents: Tables) -> dict[str, int]:
    missing = foreign_key_usage(facts, parents).filter("is_missing")
    counts = missing.groupBy("key_name").sum("order_count").collect()
    return {f"{FACT.name} unresolved {key_name}": count for key_name, count in counts}
