"""Customer and salesperson reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, pmod

from starmart.functions.measures import (
    money_sum,
    order_count,
    ratio,
    sum_columns,
    total_revenue,
)
from starmart.functions.text import normalized_columns
from starmart.operators.lookup import (
    Lookup,
    join_lookups,
    materialize_for_size_estimate,
)
from starmart.operators.ranking import rank_by_amount
from starmart.schema import CUSTOMER, EMPLOYEE, FACT, Dimension
from starmart.sources.scratch import materialize
from starmart.sources.tables import Tables


def purchases_per_customer(star: Tables) -> DataFrame:
    """Return customer count and revenue by number of purchases, including zero."""
    return (
        _totals_for_all_members(star, CUSTOMER)
        .groupBy(col("order_count").alias("purchases"))
        .agg(count("*").alias("customers"), *sum_columns("total_revenue"))
    )


def financing_by_credit_band(star: Tables, band_width: int = 50) -> DataFrame:
    """Return the financed share of revenue per credit score band; nulls form their own band."""
    score = col("credit_score").cast("bigint")
    return (
        star[FACT]
        .groupBy((score - pmod(score, band_width)).alias("score_band"))
        .agg(
            order_count(),
            count_if(col("finance_amount") > 0).alias("financed_orders"),
            total_revenue(),
            money_sum("finance_amount").alias("total_financed"),
        )
        .withColumn(
            "financed_share", ratio(col("total_financed"), col("total_revenue"))
        )
    )


def salesperson_ranking(star: Tables) -> DataFrame:
    """Return each employee's rank and share of fact table revenue within their department."""
    department = "sales_person_department"
    employee_totals = materialize(
        _totals_for_all_members(star, EMPLOYEE).select(
            EMPLOYEE.id,
            "sales_person_name",
            *normalized_columns(department),
            "order_count",
            "total_revenue",
        )
    )
    department_totals = employee_totals.groupBy(department).agg(
        F.sum("total_revenue").alias("department_revenue")
    )
    joined = join_lookups(
        employee_totals,
        Lookup(materialize_for_size_estimate(department_totals), [department]),
    )
    share = ratio(col("total_revenue"), col("department_revenue"))
    ranked = rank_by_amount(joined, department, "total_revenue", "department_rank")
    return ranked.select(
        *employee_totals.columns, "department_rank", share.alias("revenue_share")
    )


def _totals_for_all_members(star: Tables, dimension: Dimension) -> DataFrame:
    """Return every dimension member with its order count and revenue, or 0 if it has no facts."""
    totals = star[FACT].groupBy(dimension.id).agg(order_count(), total_revenue())
    members = star[dimension].join(totals, dimension.id, "left")
    return members.fillna(0, ["order_count", "total_revenue"])
