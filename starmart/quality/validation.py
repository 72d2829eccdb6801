"""Post-load row count validation and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from starmart.functions.conversion import is_unshipped_marker
from starmart.operators.lookup import Lookup, join_lookups
from starmart.operators.reshape import labelled_rows, union_all
from starmart.quality.constraints import foreign_key_usage
from starmart.schema import (
    BIGINT,
    BRONZE,
    FACT,
    FOREIGN_KEYS,
    LAYER_TABLES,
    SILVER,
    STAR,
    Table,
)
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables

# Display name of each table in the validation report.
_CHECK_NAMES = {
    "staging_sales": "Bronze - StagingSales",
    "cleaned_sales": "Silver - CleanedSales",
    "dim_location": "DimLocation",
    "dim_customer": "DimCustomer",
    "dim_product": "DimProduct",
    "dim_employee": "DimEmployee",
    "dim_date": "DimDate",
    "fact_sales": "FactSales",
}
_SHIP_COLUMNS = {SILVER: "ship_date", FACT: "ship_date_id"}


def count_rows(stored: Tables, tables: Sequence[Table]) -> DataFrame:
    """Return ``table_name`` and ``total_rows`` for each table."""
    return describe_tables(stored, tables).select("table_name", "total_rows")


def describe_tables(stored: Tables, tables: Sequence[Table]) -> DataFrame:
    """Return each table's name, layer, stored columns and row count."""

    def describe(table: Table) -> DataFrame:
        df = stored[table]
        return df.agg(
            lit(table.name).alias("table_name"),
            lit(table.layer).alias("layer"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("total_rows"),
        )

    return union_all(map(describe, tables))


def validate(stored: Tables, tables: Sequence[Table] = LAYER_TABLES) -> DataFrame:
    """Count rows in each table, and null ship dates in non-empty Silver and fact tables."""

    def check_table(table: Table) -> DataFrame:
        null_ship_dates = lit(None).cast(BIGINT)
        if table in _SHIP_COLUMNS:
            null_ship_dates = F.sum(isnull(_SHIP_COLUMNS[table]).cast(BIGINT))
        return stored[table].agg(
            lit(_CHECK_NAMES[table.name]).alias("check_name"),
            count("*").alias("total_rows"),
            null_ship_dates.alias("null_ship_dates"),
        )

    return union_all(map(check_table, tables))


def reconcile(stored: Tables) -> DataFrame:
    """Count total and unshipped sales per layer, and flag whether both counts match Bronze."""
    unshipped_conditions = {
        BRONZE: is_unshipped_marker(col("ship_date")),
        **{table: isnull(column) for table, column in _SHIP_COLUMNS.items()},
    }
    sales = union_all(
        stored[table].select(
            lit(table.layer).alias("layer"), condition.alias("is_unshipped")
        )
        for table, condition in unshipped_conditions.items()
    )

    def build_counts(table: Table) -> dict[str, Column]:
        in_layer = col("layer") == table.layer
        return {
            "total_rows": count_if(in_layer),
            "unshipped": count_if(in_layer & col("is_unshipped")),
        }

    def compare_to_bronze(counts: Mapping[str, Column]) -> dict[str, Column]:
        matches = array(*counts.values()) == array(*build_counts(BRONZE).values())
        return {**counts, "matches_bronze": matches}

    layer_metrics = {
        table.layer: compare_to_bronze(build_counts(table))
        for table in unshipped_conditions
    }
    return sales.agg(labelled_rows("layer", layer_metrics))


def orphan_facts(star: Tables) -> DataFrame:
    """Find facts with unresolved foreign keys and list those keys in ``broken_keys``.

    Joins the facts to the small set of missing ids instead of the full dimensions.
    """
    usage = foreign_key_usage(star[FACT], star)
    missing_ids = materialize(usage.filter("is_missing").select("key_name", "id"))
    marker_columns = {key: f"broken_{key}" for key in FOREIGN_KEYS}
    lookups = [
        Lookup(
            missing_ids.filter(col("key_name") == key).toDF(marker_column, key), [key]
        )
        for key, marker_column in marker_columns.items()
    ]
    return (
        join_lookups(star[FACT], *lookups)
        .filter(reduce(or_, map(isnotnull, marker_columns.values())))
        .select(
            *FACT.columns, concat_ws(",", *marker_columns.values()).alias("broken_keys")
        )
    )


def inspect_star(star: Tables) -> DataFrame:
    """Return each star schema table's row count and id range, plus the orphan fact count."""
    table_stats = union_all(
        star[table].agg(
            lit(table.name).alias("table_name"),
            count("*").alias("total_rows"),
            F.min(table.id).alias("min_id"),
            F.max(table.id).alias("max_id"),
        )
        for table in STAR
    )
    orphan_count = orphan_facts(star).agg(count("*")).scalar()
    return table_stats.withColumn(
        "orphan_rows", when(col("table_name") == FACT.name, orphan_count)
    )
