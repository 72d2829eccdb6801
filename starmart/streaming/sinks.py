"""Streaming sinks that write to the warehouse.

Spark retries a micro-batch after a failure, so every write must be idempotent. Checkpoints are
stored in the warehouse, and a query restarted with the same name resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.compaction import compact
from starmart.schema import Table
from starmart.session import temporary_settings
from starmart.sources.scratch import ScratchSpace
from starmart.sources.warehouse import Warehouse

BATCHES_PER_COMPACTION = 24

# Number of previous versions of a small table to retain for active readers.
_RETAINED_VERSIONS = 24

_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_fn`` with each micro-batch and a batch name that is stable across retries.

    ``every`` is the trigger interval, such as ``"5 minutes"``, for a long-running query. If it is
    omitted, the query processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the query ID to keep names unique.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_fn(batch_df, f"stream-{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
        .start(checkpointLocation=f"{warehouse.root.path}/checkpoints/{name}")
    )


def start_overwrite_sink(
    warehouse: Warehouse, table: Table, agg_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Overwrite the table on each micro-batch with a low-cardinality aggregate, e.g. by month."""

    def write_batch(batch_df: DataFrame, _batch: str) -> None:
        warehouse.replace({table: batch_df})
        warehouse.expire(table, spare_versions=_RETAINED_VERSIONS)

    with temporary_settings(agg_df.sparkSession, {_STATE_PARTITIONS_KEY: "2"}):
        return start_foreach_batch(
            warehouse, table.name, agg_df, write_batch, every, "complete"
        )


def start_upsert_sink(
    warehouse: Warehouse,
    table: Table,
    agg_df: DataFrame,
    every: str | None = None,
    *,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Upsert the changed groups of a streaming aggregate whose state grows with the data.

    Each micro-batch writes only its updated rows. The table is compacted periodically, at which
    point the files superseded by the previous compaction are deleted.
    """

    def write_batch(updates_df: DataFrame, batch: str) -> None:
        # Materialize the batch once, as each re-evaluation would update the state store again.
        with ScratchSpace(warehouse.spark) as scratch:
            warehouse.append({table: enrich(scratch.materialize(updates_df))}, batch)
        if len(warehouse.batches(table)) % BATCHES_PER_COMPACTION == 0:
            warehouse.expire(table)
            compact(warehouse, [table])

    with temporary_settings(agg_df.sparkSession, _large_state_settings(warehouse)):
        return start_foreach_batch(
            warehouse, table.name, agg_df, write_batch, every, "update"
        )


def _large_state_settings(warehouse: Warehouse) -> dict[str, str]:
    """Return RocksDB state store settings with one state partition per core.

    Every partition commits in every micro-batch, so more partitions than cores only adds latency.
    With dynamic allocation the core count varies, so the shuffle partition count is left unchanged.
    """
    sc = warehouse.spark.sparkContext
    if sc.getConf().get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return _ROCKSDB_SETTINGS
    return {**_ROCKSDB_SETTINGS, _STATE_PARTITIONS_KEY: str(sc.defaultParallelism)}
