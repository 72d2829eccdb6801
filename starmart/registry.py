"""Registry of named queries and the tables that loads append batches to."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from starmart.models import queries as models
from starmart.plans import (
    bronze,
    history,
    load_log,
    repairs,
    resends,
    silver,
    star_builder,
)
from starmart.plans import queries as plans
from starmart.plans.dimensions import set_aside_table
from starmart.quality import queries as quality
from starmart.reports import queries as reports
from starmart.schema import LAYER_TABLES, SURROGATE_KEY_TABLES
from starmart.streaming import daily_close, totals
from starmart.streaming import queries as streaming

# Each query takes a SparkSession and the data directory.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (quality, reports, models, plans, streaming)
    for name, query in vars(module).items()
    if isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

GROWING_TABLES = (
    *LAYER_TABLES,
    *map(set_aside_table, SURROGATE_KEY_TABLES),
    bronze.INGESTED_SHEETS,
    bronze.MALFORMED_LINES,
    silver.QUARANTINE,
    load_log.LOAD_LOG,
    load_log.STREAMED_LOADS,
    star_builder.CONFLICTING_CUSTOMERS,
    resends.REPLAYED_SALES,
    repairs.QUARANTINED_FACTS,
    history.CUSTOMER_HISTORY,
    history.REJECTED_HISTORY,
    totals.SHOP_TOTALS,
    totals.SALE_STATE,
    daily_close.CLOSED_DAYS,
    daily_close.CLOSINGS,
    daily_close.CORRECTIONS,
    daily_close.DAY_SUBTOTALS,
)
