"""Replay stored data as a stream for backfills and restart testing.

Rows are partitioned into deliveries, which are moved to a landing folder one at a time. The query
is restarted for each delivery and must resume from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, pmod, unix_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery

from starmart.schema import Table
from starmart.sources.folders import Folder
from starmart.sources.scratch import ScratchSpace
from starmart.sources.sheets import restore_sheets
from starmart.sources.tables import read_parquet_stream

DELIVERIES = 3


def replay_table(
    df: DataFrame,
    table: Table,
    start_query: Callable[[DataFrame], StreamingQuery],
    delivery: Column | None = None,
) -> None:
    """Stream ``df`` to ``start_query``, partitioned by ``delivery`` or, by default, by row hash."""
    delivery_id = _assign_deliveries_by_hash("*") if delivery is None else delivery
    with ScratchSpace(df.sparkSession) as scratch:
        pending = scratch / "waiting"
        df.withColumn("delivery", delivery_id).write.parquet(
            pending.path, partitionBy="delivery"
        )
        _replay_deliveries(
            pending,
            scratch / "inbox",
            lambda path: start_query(read_parquet_stream(df.sparkSession, table, path)),
        )


def replay_sheets(
    archive: DataFrame, start_query: Callable[[str], StreamingQuery]
) -> None:
    """Replay archived sheets as complete files into the folder passed to ``start_query``."""
    with ScratchSpace(archive.sparkSession) as scratch:
        pending = scratch / "waiting"
        deliveries_df = archive.withColumn(
            "delivery", _assign_deliveries_by_hash("file_name")
        )
        restore_sheets(deliveries_df, pending.path, subfolders=["delivery"])
        _replay_deliveries(pending, scratch / "inbox", start_query)


def assign_deliveries_by_load(silver: DataFrame) -> Column:
    """Return a delivery ID column that buckets Silver loads oldest first, never splitting a load."""
    micros = unix_micros("load_date_time")
    min_ts, max_ts = silver.agg(F.min(micros), F.max(micros)).first()
    return floor((micros - lit(min_ts)) / (lit(max_ts) - lit(min_ts) + 1) * DELIVERIES)


def _assign_deliveries_by_hash(columns: str) -> Column:
    return pmod(xxhash64(columns), DELIVERIES)


def _replay_deliveries(
    pending: Folder, landing: Folder, start_query: Callable[[str], StreamingQuery]
) -> None:
    partitions = [name for name in pending.names() if name.startswith("delivery=")]
    for delivery_id in sorted(
        int(name.removeprefix("delivery=")) for name in partitions
    ):
        (pending / f"delivery={delivery_id}").move_to(landing / str(delivery_id))
        start_query(landing.path).awaitTermination()
