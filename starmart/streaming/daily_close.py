"""Daily accounting close that finalizes each purchase date once.

Time advances with the latest load timestamp, so a replay closes the same days as the live run.
Each day stays open for a grace period and is then published as final. Late-arriving sales never
change published totals; their full rows are stored as corrections. A Spark watermark would drop
those rows, so the close state is stored in tables instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    date_sub,
    greatest,
    lit,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import utc_date
from starmart.functions.measures import (
    money_sum,
    order_count,
    sum_columns,
    total_revenue,
)
from starmart.schema import BIGINT, DATE, MONEY_TOTAL, SILVER, Table
from starmart.sources.warehouse import Warehouse
from starmart.streaming.sinks import start_foreach_batch
from starmart.streaming.totals import LATE_AFTER_DAYS

_DAY_TOTALS = {
    "purchase_date": DATE,
    "order_count": BIGINT,
    "total_revenue": MONEY_TOTAL,
}
DAY_SUBTOTALS = Table.of("day_subtotals", "Gold", **_DAY_TOTALS)
CLOSED_DAYS = Table.of("closed_days", "Gold", **_DAY_TOTALS)
CLOSINGS = Table.of("closings", "Gold", first_open_day=DATE)
CORRECTIONS = Table("day_corrections", "Gold", SILVER.fields)


def close_days(
    warehouse: Warehouse,
    silver: DataFrame,
    every: str | None = None,
    wait_days: int = LATE_AFTER_DAYS,
) -> StreamingQuery:
    """Publish final daily totals to ``CLOSED_DAYS`` and route late sales to ``CORRECTIONS``.

    Rows with a null purchase date or price cannot count toward daily revenue and are dropped.
    """
    sales = silver.dropna(subset=["purchase_date", "sale_price"])
    process_batch = partial(close_batch, warehouse, wait_days=wait_days)
    return start_foreach_batch(warehouse, CLOSED_DAYS.name, sales, process_batch, every)


def close_batch(
    warehouse: Warehouse, sales: DataFrame, batch: str, wait_days: int
) -> None:
    """Record a micro-batch of sales and close the days whose grace period has expired."""
    day = col("purchase_date")
    load_cutoff = date_sub(utc_date("load_date_time"), wait_days)
    stored_cutoff = (
        warehouse[CLOSINGS].agg(F.max(unix_date("first_open_day"))).first()[0]
    )
    batch_cutoff = sales.agg(F.max(unix_date(load_cutoff))).first()[0]
    previous_cutoff = date_from_unix_date(lit(stored_cutoff))
    new_cutoff = greatest(previous_cutoff, date_from_unix_date(lit(batch_cutoff)))

    # A sale from an on-time load is still late if a newer load arrived first and closed its day.
    is_late = day < greatest(previous_cutoff, load_cutoff)
    subtotals = sales.filter(~is_late).groupBy(day).agg(order_count(), total_revenue())
    closed_totals = (
        warehouse[DAY_SUBTOTALS]
        .filter(day >= previous_cutoff)
        .unionByName(subtotals)
        .filter(day < new_cutoff)
        .groupBy(day)
        .agg(*sum_columns("order_count", "total_revenue"))
    )
    cutoff_df = warehouse.spark.range(0, 1, 1, 1).select(
        new_cutoff.alias("first_open_day")
    )
    # Tables are published in this order. Those read when the batch is retried must come last.
    warehouse.append(
        {
            CORRECTIONS: sales.filter(is_late),
            CLOSED_DAYS: closed_totals,
            DAY_SUBTOTALS: subtotals,
            CLOSINGS: cutoff_df,
        },
        batch,
    )


def daily_ledger(warehouse: Warehouse) -> DataFrame:
    """Return on-time totals, late corrections and an ``is_final`` flag per purchase date."""
    first_open_day = warehouse[CLOSINGS].agg(F.max("first_open_day")).scalar()
    is_final = col("purchase_date") < first_open_day
    open_totals = (
        warehouse[DAY_SUBTOTALS]
        .filter(~is_final)
        .groupBy("purchase_date")
        .agg(*sum_columns("order_count", "total_revenue"))
    )
    late_totals = (
        warehouse[CORRECTIONS]
        .groupBy("purchase_date")
        .agg(
            count("*").alias("late_orders"),
            money_sum("sale_price").alias("late_revenue"),
        )
    )
    return (
        warehouse[CLOSED_DAYS]
        .unionByName(open_totals)
        .join(late_totals, "purchase_date", "full")
        .fillna(0)
        .withColumn("is_final", is_final)
    )
