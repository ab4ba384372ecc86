"""How much else was asked for between two requests of the same thing, for whole logs.

For a cache that keeps what was asked for last, a request is a hit if the sizes of all distinct things asked
for since the last request of the same thing fit into it. One such *reuse distance* per request therefore
answers every cache size at once.

Number the requests in order. With ``p`` the previous request of the same thing, the distance of request ``i``
is its own size, plus the sizes of all requests before ``i`` whose own previous request is before ``p``, minus
the sizes of all requests up to ``p``: what is left are the first requests of other things after ``p``. The
first sum is taken in three parts, so that no task sees more than a block of requests:

* requests in the block of ``i``;
* requests of earlier blocks whose previous request is in the block of ``p``;
* all others, which only depend on the two blocks and come from a table of block totals.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logscope.operators.ordering import number_rows

# Ships this module's functions by value, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1 << 20  # requests that one task holds at a time


def sums_below(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each point, the weights of all points with a smaller ``x`` and a smaller ``y``, added up.

    Points are ranked by ``x`` and laid out by ``y``. From the highest bit of the rank to the lowest, they are
    split into those without and with the bit, and the latter collect the weights of the former that came first.
    """
    count = len(x)
    rank = np.empty(count, np.int64)
    rank[np.lexsort((-y, x))] = np.arange(count)  # of equal x, the smaller y ranks higher, so neither counts the other
    at = np.lexsort((-rank, y))
    total = np.zeros(count, np.int64)
    for bit in reversed(range(max(count - 1, 0).bit_length())):
        ranks = rank[at]
        high = (ranks >> bit) & 1
        start = ranks >> (bit + 1) << (bit + 1)  # ranks have no gaps, so each part begins at its lowest rank
        low_weight = np.append(0, np.cumsum(np.where(high, 0, weight[at])))
        low_count = np.append(0, np.cumsum(1 - high))
        total[at] += np.where(high, low_weight[:-1] - low_weight[start], 0)
        lows = low_count[:-1] - low_count[start]
        target = np.where(high, start + (1 << bit) + np.arange(count) - start - lows, start + lows)
        moved = np.empty_like(at)
        moved[target] = at
        at = moved
    return total


def reuse_distances(requests: DataFrame, key: str, size: str, order: list[str], block: int = BLOCK) -> DataFrame:
    """The repeated ``requests`` with ``distance``, the room that a cache needs to answer them.

    ``order`` puts the requests in a total order. A thing's size is the largest ``size`` among all its requests,
    null and negative ones counting as 0. The first request of each thing has no distance and is left out.
    The result has ``distance`` and ``size`` as the request had it.
    """
    rows = number_rows(requests.select(F.col(key).alias("key"), F.col(size).cast("long").alias("given"), *order), order, "pos", start=0)
    rows = rows.select("key", "given", "pos", F.floor(F.col("pos") / block).alias("block"))
    # A thing asked for all the time is spread over blocks; the previous request may lie in an earlier one.
    of_key = Window.partitionBy("key")
    seen = rows.groupBy("key", "block").agg(F.max("pos").alias("_last"), F.max("given").alias("_most")).select(
        "key", "block", F.lag("_last").over(of_key.orderBy("block")).alias("_before"),
        F.greatest(F.max("_most").over(of_key), F.lit(0)).alias("size"))
    inside = F.lag("pos").over(Window.partitionBy("key", "block").orderBy("pos"))
    rows = rows.join(seen, ["key", "block"]).select("pos", "block", "given", "size", F.coalesce(inside, "_before", F.lit(-1)).alias("prev"))
    rows = rows.withColumn("prev_block", F.floor(F.col("prev") / block)).checkpoint(eager=True)

    def within(part: pa.Table) -> pa.Table:
        pos, prev, weight = (part[c].to_numpy() for c in ("pos", "prev", "size"))
        near = weight + sums_below(pos, prev, weight)
        return part.append_column("near", pa.array(near)).filter(pa.array(prev >= 0))

    def between(asked: pa.Table, held: pa.Table) -> pa.Table:
        blocks, prev, weight = (asked[c].to_numpy() for c in ("block", "prev", "size"))
        held = held.sort_by("pos")
        upto = np.append(0, np.cumsum(held["size"].to_numpy()))[np.searchsorted(held["pos"].to_numpy(), prev, "right")]
        part = asked["near"].to_numpy() + sums_below(blocks, prev, weight) - upto
        return asked.select(["block", "prev_block", "given"]).append_column("part", pa.array(part))

    columns = "pos long, block long, given long, size long, prev long, prev_block long"
    near = rows.groupBy("block").applyInArrow(within, f"{columns}, near long")
    parts = near.groupBy("prev_block").cogroup(rows.select("pos", "size", "block").groupBy("block")).applyInArrow(
        between, "block long, prev_block long, given long, part long")
    return parts.join(_between_blocks(rows), ["block", "prev_block"]).select(
        (F.col("part") + F.col("rest")).alias("distance"), F.col("given").alias(size))


def _between_blocks(rows: DataFrame) -> DataFrame:
    """``rest`` for each ``block`` and each ``prev_block`` up to it.

    It adds up the sizes of requests from ``prev_block`` up to before ``block`` whose own previous request is
    in a block before ``prev_block``. There is one row for each pair of blocks, few against the requests.
    """
    totals = rows.groupBy("block", "prev_block").agg(F.sum("size").alias("total"))
    every = rows.select("block").distinct().select("block", F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("prev_block"), F.lit(0).cast("long").alias("total"))
    pairs = totals.unionByName(every).groupBy("block", "prev_block").agg(F.sum("total").alias("total"))
    before = lambda part, order: F.coalesce(F.sum("total").over(Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pairs = pairs.withColumn("total", before("block", "prev_block"))
    return pairs.select("block", "prev_block", before("prev_block", "block").alias("rest"))
