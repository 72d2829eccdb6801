"""Product margin and regional sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number

from starmart.functions.measures import money_sum, ratio, sum_columns, total_revenue
from starmart.functions.text import normalized_columns
from starmart.operators.lookup import join_lookups
from starmart.operators.star import aggregate_by_member, dimension_lookup
from starmart.reports.standard import PRODUCT_GROUP_COLUMNS
from starmart.schema import FACT, LOCATION, PRODUCT
from starmart.sources.tables import Tables


def margin_by_model(star: Tables) -> DataFrame:
    """Calculate the margin per make and model, net of discounts, cost and repairs."""
    margin = F.expr("sale_price - discount_amount - cost_price - cost_of_repairs")
    measures = {
        "units_sold": count("*"),
        "loss_sales": count_if(margin < 0),
        "total_revenue": money_sum("sale_price"),
        "total_discount": money_sum("discount_amount"),
        "total_cost": money_sum("cost_price"),
        "total_repairs": money_sum("cost_of_repairs"),
    }
    total_margin = F.expr("total_revenue - total_discount - total_cost - total_repairs")
    return (
        aggregate_by_member(
            star, PRODUCT.id, *(expr.alias(name) for name, expr in measures.items())
        )
        .groupBy(*normalized_columns("pc_make", "pc_model"))
        .agg(*sum_columns(*measures))
        .withColumn("total_margin", total_margin)
        .withColumn("margin_rate", ratio(total_margin, col("total_revenue")))
    )


def top_products_per_continent(star: Tables, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue per continent and purchase year, breaking ties by name."""
    partition_columns = ["continent", "year_number"]
    sales = join_lookups(
        star[FACT].select(LOCATION.id, PRODUCT.id, "purchase_date_id", "sale_price"),
        dimension_lookup(star, "purchase_date_id", "year_number"),
        dimension_lookup(star, LOCATION.id, *normalized_columns("continent")),
    )
    # Spark applies the top-N limit within each task before shuffling for this window.
    rank_window = Window.partitionBy(*partition_columns).orderBy(
        desc("total_revenue"), *PRODUCT_GROUP_COLUMNS
    )
    return (
        sales.groupBy(*partition_columns, PRODUCT.id)
        .agg(count("*").alias("units_sold"), total_revenue())
        .join(star[PRODUCT], PRODUCT.id)
        .groupBy(*partition_columns, *normalized_columns(*PRODUCT_GROUP_COLUMNS))
        .agg(*sum_columns("units_sold", "total_revenue"))
        .withColumn("revenue_rank", row_number().over(rank_window))
        .filter(col("revenue_rank") <= top_n)
        .select(
            *partition_columns,
            "revenue_rank",
            *PRODUCT_GROUP_COLUMNS,
            "units_sold",
            "total_revenue",
        )
    )
