"""Ordering operators: global positions and top-k with a total order.

``row_number()`` over a window with no ``partitionBy`` moves every row into a single task.
:func:`with_position` instead range-partitions the sort across the cluster, counts rows per
sorted partition (one small row per partition), and offsets each partition's local index by
the rows before it, so no task ever holds more than its own range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition id in the upper 31 bits and the row index in
# the lower 33.
_ROW_INDEX_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Append a 1-based ``name`` column giving each row's place in ``order``, rows kept in that order.

    The sorted rows are checkpointed (to the session's checkpoint folder) so the partition
    layout that the offsets refer to is fixed, also if a task is retried.
    """
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    index_in_part = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_INDEX_BITS)
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition: the offsets table is bounded by the partition count.
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .select(
            (F.coalesce("_offset", F.lit(0)) + index_in_part + F.lit(1)).alias(name),
            *[c for c in df.columns],
        )
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of ``k`` rows per task,
    so only ``k x tasks`` rows ever meet; the window then numbers just those ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(name), *df.columns)
