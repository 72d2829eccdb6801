"""Simulate the cutover from batch to streaming with a shared input folder and warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, get, isnull, lit, when

from starmart.functions.measures import total_revenue
from starmart.operators.lookup import Lookup, join_lookups
from starmart.operators.numbering import add_row_numbers
from starmart.operators.reshape import union_all
from starmart.plans.bronze import MALFORMED_LINES
from starmart.plans.end_to_end import load_new_sheets, refresh_layers
from starmart.schema import BRONZE, DIMENSIONS, FACT, SILVER
from starmart.sources.scratch import ScratchSpace, materialize
from starmart.sources.sheets import restore_sheets
from starmart.sources.warehouse import Warehouse
from starmart.streaming.layers import stream_to_warehouse

_BACKFILL_DELIVERY = 0
_STREAMED_DELIVERIES = (1, 2)

_COUNTED_TABLES = {
    "malformed_lines": MALFORMED_LINES,
    "bronze_rows": BRONZE,
    "silver_rows": SILVER,
    **{f"{dimension.label}s": dimension for dimension in DIMENSIONS},
}


def simulate_go_live(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Load archived sheets in three stages and return the row counts after each stage.

    ``backfill`` refreshes the warehouse from the first half of the sheets, ordered by file name.
    ``stream`` ingests the rest as they arrive, with a restart in between. ``rerun`` runs a batch
    load over all sheets, which must be a no-op.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        pending = scratch / "waiting"
        landing = scratch / "inbox"
        restore_sheets(
            _with_delivery(archive, scratch), pending.path, subfolders=["delivery"]
        )

        def move_to_landing(delivery_id: int) -> str:
            (pending / f"delivery={delivery_id}").create().move_to(
                landing / str(delivery_id)
            )
            return landing.path

        refresh_layers(warehouse, move_to_landing(_BACKFILL_DELIVERY))
        stage_counts = [_count_layer_rows(warehouse, "backfill")]
        for delivery_id in _STREAMED_DELIVERIES:
            stream_to_warehouse(
                warehouse, move_to_landing(delivery_id)
            ).awaitTermination()
        stage_counts.append(_count_layer_rows(warehouse, "stream"))
        load_new_sheets(warehouse, landing.path)
        return union_all([*stage_counts, _count_layer_rows(warehouse, "rerun")])


def _with_delivery(archive: DataFrame, scratch: ScratchSpace) -> DataFrame:
    file_names = archive.select("file_name").distinct()
    ranked = add_row_numbers(file_names, "rank", scratch, order_by=["file_name"])
    rank = col("rank")
    streamed_id = get(
        lit(list(_STREAMED_DELIVERIES)), (rank % len(_STREAMED_DELIVERIES)).cast("int")
    )
    delivery_id = when(2 * rank <= ranked.count() + 1, _BACKFILL_DELIVERY).otherwise(
        streamed_id
    )
    deliveries = ranked.select("file_name", delivery_id.alias("delivery"))
    return join_lookups(archive, Lookup(deliveries, ["file_name"]))


def _count_layer_rows(warehouse: Warehouse, stage: str) -> DataFrame:
    metric = col("counted_as")
    facts = warehouse[FACT].select(lit("fact_rows").alias("counted_as"), "*")
    labeled_df = union_all(
        warehouse[table].select(lit(name).alias("counted_as"))
        for name, table in _COUNTED_TABLES.items()
    ).unionByName(facts, allowMissingColumns=True)
    return materialize(
        labeled_df.agg(
            lit(stage).alias("stage"),
            *(
                count_if(metric == name).alias(name)
                for name in (*_COUNTED_TABLES, "fact_rows")
            ),
            count_if((metric == "fact_rows") & isnull("ship_date_id")).alias(
                "unshipped"
            ),
            total_revenue(),
        )
    )
