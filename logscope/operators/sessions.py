"""Gap-based sessions per key without ordering any key's rows in one task.

A session of a key starts at a second with activity and no activity in the
``gap`` seconds before it. Time is cut into slices of ``gap + 1`` seconds, so
all activity of a key in one slice belongs to the same session. Gaps are then
looked for between slices only, over one row per key and slice.

Rows are joined with their slice. A key that is busy all the time (a proxy, a
crawler) is spread over its slices instead of landing in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessions(rows: DataFrame, keys: Sequence[str], measure: str | Column, gap: int | Column,
             name: str = "session", times: DataFrame | None = None) -> DataFrame:
    """Add ``name``: the start of the key's latest session at or before second ``t``.

    Rows with ``measure > 0`` are activity; a second may have any number of
    rows. Rows before a key's first session get null. ``gap`` may be a column
    that is constant within each ``keys`` group. Keys must not be null.

    ``times`` has the same keys and seconds as ``rows``, any number of times.
    Sessions are then found in it, if it is cheaper to read.
    """
    gap = gap if isinstance(gap, Column) else F.lit(gap)
    active = F.when((F.col(measure) if isinstance(measure, str) else measure) > 0, F.col("t"))
    part = F.floor(F.col("t") / (gap + 1)).alias("_slice")
    slices = (rows if times is None else times).groupBy(*keys, part).agg(
        F.min(active).alias("_first"), F.max(active).alias("_last"), F.max(gap).alias("_gap"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    silent = F.col("_first") - F.max("_last").over(before) > F.col("_gap")
    slices = slices.withColumn("_start", F.when(F.coalesce(silent, F.lit(True)), F.col("_first")))
    slices = slices.withColumn("_old", F.max("_start").over(before))
    slices = slices.select(*keys, "_slice", "_first", "_old", F.coalesce("_start", "_old").alias("_new"))
    return (rows.select("*", part).join(slices, [*keys, "_slice"])
                .withColumn(name, F.when(F.col("t") >= F.col("_first"), F.col("_new")).otherwise(F.col("_old")))
                .drop("_slice", "_first", "_old", "_new"))
