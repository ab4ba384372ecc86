"""What a cache in front of the site would save."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.operators.reuse import BLOCK, reuse_distances
from logscope.plans.visitors import answered_get
from logscope.session import scratch_path
from logscope.sources.requests import SITE_ORDER, site_requests
from logscope.sources.sinks import read_table, write_table
from logscope.sources.tables import access_log, log_lines

SIZES = range(20, 41)  # powers of two, from a megabyte to a terabyte


def cache_sizing(spark: SparkSession, data_dir: str, sizes: Sequence[int] = SIZES, block: int = BLOCK) -> DataFrame:
    """Hits and bytes saved by a cache of 2^k bytes, for each k of ``sizes``, that keeps what was asked for last.

    One pass over the log answers all sizes, as each repeated request has one least size that makes it a hit.
    """
    req = site_requests(access_log(spark, data_dir), log_lines(spark, data_dir), ["method", "resource", "status", "bytes"]).where(answered_get())
    req = req.select("t", *SITE_ORDER, "resource", "bytes")
    path = scratch_path(spark, "cache_requests")
    write_table(req, path)  # numbering and counting them would otherwise parse the log three times
    req = read_table(path, req)
    least = sum((F.col("distance") > 2**k).cast("int") for k in sizes)  # how many of the sizes are too small
    found = reuse_distances(req, "resource", "bytes", ["t", *SITE_ORDER], block).groupBy(least.alias("_small")).agg(
        F.count(F.lit(1)).alias("hits"), F.sum(F.coalesce("bytes", F.lit(0))).alias("saved_bytes"))
    every = spark.createDataFrame([(i, 2**k) for i, k in enumerate(sizes)], "_small int, cache_bytes long")
    upto = Window.orderBy("_small")  # one row a size
    sums = every.join(found, "_small", "left").select("cache_bytes", *[
        F.coalesce(F.sum(c).over(upto), F.lit(0)).cast("long").alias(c) for c in ("hits", "saved_bytes")])
    return sums.select("cache_bytes", "hits", F.try_divide("hits", req.select(F.count(F.lit(1))).scalar()).alias("hit_share"), "saved_bytes")
