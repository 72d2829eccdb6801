"""Compact the small files produced by frequent loads, preserving table contents and batch history."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, max_by, struct

from starmart.schema import Table
from starmart.sources.versions import is_rewritten, month_of
from starmart.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 256 << 20


def compact(
    warehouse: Warehouse, tables: Iterable[Table], file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite the parts with small files into files of about ``file_bytes``, month by month.

    Parts with large files are skipped, so the cost scales with the data loaded since the last
    call. Compaction is idempotent, and concurrent readers see each row exactly once. The old
    files are retained until ``Warehouse.expire`` is called.
    """
    for table in tables:
        part_sizes = warehouse.part_sizes(table)
        for _, parts in groupby(sorted(part_sizes, key=month_of), key=month_of):
            selected_parts = _select_parts_to_compact(
                table, {part: part_sizes[part] for part in parts}, file_bytes
            )
            num_files = max(
                1,
                math.ceil(
                    sum(part_sizes[part][1] for part in selected_parts) / file_bytes
                ),
            )
            warehouse.rewrite(
                table,
                selected_parts,
                partial(_repartition_for_compaction, table=table, files=num_files),
            )


def _select_parts_to_compact(
    table: Table, part_sizes: dict[str, tuple[int, int]], file_bytes: int
) -> list[str]:
    part_bytes = [size for _, size in part_sizes.values()]
    if table.upsert_key and sum(part_bytes) > 2 * max(part_bytes):
        # Large files can also contain superseded rows. Purge them whenever the table has doubled in size.
        return list(part_sizes)
    small_parts = [
        part
        for part, (files, size) in part_sizes.items()
        if 2 * size < max(files, 1) * file_bytes
    ]
    if len(small_parts) == 1 and (
        is_rewritten(small_parts[0]) or part_sizes[small_parts[0]][0] <= 1
    ):
        return []
    return small_parts


def _repartition_for_compaction(rows: DataFrame, table: Table, files: int) -> DataFrame:
    if table.upsert_key:
        latest_record = max_by(struct("*"), coalesce("revision", lit(0))).alias(
            "newest"
        )
        rows = rows.groupBy(*table.upsert_key).agg(latest_record).select("newest.*")
    return rows.coalesce(files)
