"""Bounded-memory estimates for very large or continuous logs.

Each estimate is a mergeable sketch that Spark builds per task and combines in
a final aggregate, so memory per task is fixed by the sketch size, not by the
number of distinct hosts or values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.timecols import hour_start
from logscope.operators.ordering import top_k
from logscope.sources.requests import distinct_requests
from logscope.sources.tables import access_log

# Items a frequent-items sketch tracks; its count error is at most about
# N / (0.75 * TRACKED), well inside 0.001 N.
TRACKED_HOSTS = 10_000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_top_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most active hosts with their requests, estimated by a frequent-items sketch in one pass.

    The sketch leaves out hosts below its error bound. Only where traffic is so flat that it names fewer
    than ``k`` are other hosts, which are as good within that bound, counted to fill the list.

    Re-sent copies are removed first, because copies are about one percent of
    rows and would bias a hot host's count by more than the allowed error.
    """
    req = distinct_requests(access_log(spark, data_dir), ["host"], with_t=False)
    sketch = req.agg(F.call_function("approx_top_k", F.col("host"), F.lit(k * 10), F.lit(TRACKED_HOSTS)).alias("items"))
    named = [tuple(r) for r in sketch.select(F.inline("items")).select("item", "count").collect()]
    hosts = spark.createDataFrame(named, "host string, est_hits long")
    if len(named) < k:
        others = req.where(~F.col("host").isin([host for host, _ in named])).groupBy("host").agg(F.count(F.lit(1)).alias("est_hits"))
        hosts = hosts.unionByName(others.orderBy("host").limit(k - len(named)))
    return top_k(hosts, [F.desc("est_hits"), "host"], k)


def approx_distinct_hosts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hosts per clock hour with HyperLogLog++ (copies add no host)."""
    from logscope.functions.timecols import epoch_seconds
    rows = access_log(spark, data_dir).select("host", epoch_seconds("ts").alias("t"))
    return rows.groupBy(hour_start("t").alias("hour_start")).agg(
        F.approx_count_distinct("host", DISTINCT_RSD).cast("double").alias("hosts_est"))


def approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile reply size per resource."""
    req = distinct_requests(access_log(spark, data_dir), ["resource", "bytes"], with_t=False)
    sized = req.where(F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return sized.groupBy("resource").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "resource", "n", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("p50", "p95", "p99"))])
