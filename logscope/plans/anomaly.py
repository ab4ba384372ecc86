"""Hours whose traffic strays from what is normal for that hour of the week.

For every clock hour the job counts requests and failed logins. The normal
level of an hour-of-week slot (Monday 09:00, say) is learned from the other
weeks' values of the same slot: their mean and standard deviation, leaving
the hour itself out so one spike cannot hide itself. An hour is flagged when
either measure lies more than ``threshold`` deviations from its slot's
normal. Hours without any request count as zero traffic, so outages show too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.functions.timecols import from_epoch_seconds
from logscope.sources.requests import distinct_requests
from logscope.sources.tables import access_log

THRESHOLD = 3.0
# Deviation floor, so slots whose other weeks are identical still need a real jump.
MIN_STD = 1.0


def _leave_one_out(value: str, slot: str) -> list:
    w = Window.partitionBy(slot)
    n = F.count(F.lit(1)).over(w) - 1
    s = F.sum(value).over(w) - F.col(value)
    square = F.col(value).cast("double") * F.col(value)  # as whole numbers these would overflow on a busy site
    ss = F.sum(square).over(w) - square
    mean = s / n
    var = F.greatest(ss / n - mean * mean, F.lit(0.0))
    return [F.when(n > 0, mean).alias(f"expected_{value}"),
            F.when(n > 0, F.greatest(F.sqrt(var), F.lit(MIN_STD))).alias(f"_sd_{value}")]


def traffic_anomaly_hours(spark: SparkSession, data_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Per clock hour: requests, failed logins, their normal levels and an anomaly flag."""
    req = distinct_requests(access_log(spark, data_dir), ["resource", "status"])
    failed = (F.col("resource") == "/login") & (F.col("status") == 401)
    per_hour = req.groupBy(F.floor(F.col("t") / 3600).alias("h")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(failed).alias("failed_logins"))
    bounds = per_hour.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi")).alias("h"))
    hours = grid.join(per_hour, "h", "left").select(
        "h", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        F.coalesce("failed_logins", F.lit(0)).cast("long").alias("failed_logins"))
    start = from_epoch_seconds(F.col("h") * 3600)
    hours = hours.withColumn("hour_start", start).withColumn(
        "hour_of_week", ((F.dayofweek(start) + 5) % 7) * 24 + F.hour(start))
    scored = hours.select("hour_start", "hour_of_week", "hits", "failed_logins",
                          *_leave_one_out("hits", "hour_of_week"),
                          *_leave_one_out("failed_logins", "hour_of_week"))
    z_hits = (F.col("hits") - F.col("expected_hits")) / F.col("_sd_hits")
    z_fail = (F.col("failed_logins") - F.col("expected_failed_logins")) / F.col("_sd_failed_logins")
    return scored.select(
        "hour_start", "hour_of_week", "hits", "expected_hits", z_hits.alias("hits_z"),
        "failed_logins", "expected_failed_logins", z_fail.alias("failed_logins_z"),
        F.coalesce((F.abs(z_hits) > threshold) | (F.abs(z_fail) > threshold), F.lit(False)).alias("is_anomaly"))
