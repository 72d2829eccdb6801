"""Gap-free surrogate key generation without moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from starmart.sources.scratch import ScratchSpace

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    scratch: ScratchSpace,
    *,
    after: int = 0,
    order_by: Sequence[str] = (),
    only: Column | None = None,
) -> DataFrame:
    """Add ``output_col`` with unique, consecutive row numbers starting at ``after + 1``.

    Numbers follow ``order_by`` regardless of input partitioning. Without it, the order is
    unspecified and there is no shuffle. If ``only`` is given, rows that do not satisfy it get null.

    Each row's partition id and position are materialized before counting, so the numbers are
    stable across repeated reads and task retries. Only one count per partition is collected to
    the driver.
    """
    is_eligible = lit(True) if only is None else coalesce(only, lit(False))
    df = df.withColumn("_wanted", is_eligible)
    if order_by:
        # Include the input partition id in the range key to split large groups of tied rows.
        df = df.withColumn("_part", spark_partition_id())
        df = df.repartitionByRange(*order_by, "_part")
    if order_by or only is not None:
        df = df.sortWithinPartitions(desc("_wanted"), *order_by)
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    indexed = scratch.materialize(
        df.withColumns({"_part": spark_partition_id(), "_position": position})
    )
    row_number = _partition_offset(indexed) + col("_position") + (after + 1)
    numbered = indexed.withColumn(output_col, when(col("_wanted"), row_number))
    return numbered.drop("_wanted", "_part", "_position")


def _partition_offset(indexed: DataFrame) -> Column:
    """Return each row's offset: the count of eligible rows in all preceding partitions."""
    if len(indexed.inputFiles()) <= 1:
        return lit(0)
    counts = dict(indexed.filter("_wanted").groupBy("_part").count().collect())
    preceding_counts = (
        counts.get(partition, 0) for partition in range(max(counts, default=0))
    )
    offsets = json.dumps(list(accumulate(preceding_counts, initial=0)))
    return get(from_json(lit(offsets), "array<bigint>"), "_part")
