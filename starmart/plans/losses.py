"""Reconcile row counts between layers by accounting for the rows that each load excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit

from starmart.functions.conversion import parse_number
from starmart.functions.measures import total_revenue
from starmart.operators.reshape import union_all
from starmart.plans.facts import REJECTED_SALES
from starmart.plans.silver import QUARANTINE
from starmart.schema import FACT, MONEY, SILVER
from starmart.sources.tables import Tables


def summarize_load_outcomes(tables: Tables) -> DataFrame:
    """Return row counts and revenue by ``outcome`` after a full refresh. Counts sum to the Bronze total.

    Each row was quarantined, rejected, dropped for a missing purchase date, or loaded. Invalid
    prices do not contribute to revenue.
    """

    def tag_outcome(df: DataFrame, outcome: Column, sign: int = 1) -> DataFrame:
        signed_cols = [
            lit(sign).alias("sign"),
            (col("sale_price") * sign).alias("sale_price"),
        ]
        return df.select(outcome.alias("outcome"), *signed_cols)

    quarantined_df = tables[QUARANTINE].withColumn(
        "sale_price", parse_number(col("sale_price"), MONEY)
    )
    rejected_df = tables[REJECTED_SALES]
    is_undated = isnull("purchase_date")
    outcome_dfs = [
        tag_outcome(quarantined_df, concat(lit("invalid "), "bad_columns")),
        tag_outcome(rejected_df, col("reason")),
        tag_outcome(tables[SILVER].filter(is_undated), lit("no purchase date")),
        # Subtract rejected rows with no purchase date, which are already counted under their reason.
        tag_outcome(rejected_df.filter(is_undated), lit("no purchase date"), sign=-1),
        tag_outcome(tables[FACT], lit("loaded")),
    ]
    return (
        union_all(outcome_dfs)
        .groupBy("outcome")
        .agg(F.sum("sign").alias("total_rows"), total_revenue())
        .filter(col("total_rows") != 0)
    )
