"""Ranking and numbering rows without pulling a whole table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.session import shared_dir


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank: str = "rank",
          rank_type: str = "int") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    Planned as ``TakeOrderedAndProject``: each task keeps its best ``k`` rows
    and only those reach the final merge. The rank window then sees at most
    ``k`` rows.
    """
    order = _cols(order)
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast(rank_type))
    return numbered.select(rank, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int,
                    rank: str = "rank", rank_type: str = "int") -> DataFrame:
    """The first ``k`` rows of each group with a per-group ``rank``.

    Spark inserts a group limit before the shuffle, so each task forwards at
    most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return (df.withColumn(rank, F.row_number().over(w).cast(rank_type))
              .where(F.col(rank) <= k))


def number_rows(df: DataFrame, order: Sequence[str], name: str, start: int = 1) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in ``order`` (a total order).

    The frame is range-partitioned and sorted, then checkpointed to the shared
    checkpoint folder so partition boundaries stay fixed. Each row's number is
    its partition's offset (a running sum over the per-partition counts, one
    row per partition) plus its position inside the partition.
    """
    shared_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
                     .withColumn("_mid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    # One row per partition: a size bound that holds at any data volume.
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return numbered.withColumn(name, (F.col("_off") + pos + F.lit(start)).cast("long")).drop("_pid", "_mid", "_off")
