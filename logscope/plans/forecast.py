"""Expected traffic for the week after the log ends.

Traffic repeats by the week. Each hour of the week is expected to see its average over past weeks, of which
recent ones count for more. Single hours are noisy, so the average is drawn towards what its weekday and its
time of day suggest together: the weekday's share times the hour's share of all traffic. The fewer weeks
the log has, the more this counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.functions.timecols import from_epoch_seconds
from logscope.session import shared_dir
from logscope.sources.requests import site_requests
from logscope.sources.tables import access_log, log_lines

WEEK = 168  # hours
FADING = 0.85  # what a week counts for, compared with the one after it
BORROWED = 3.0  # weeks that weekday and time of day count for
SURE = 1.64  # standard deviations; one hour in twenty is busier than the upper figure
MEASURES = ("requests", "total_bytes")


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """``hour`` (since 1970), ``requests`` and ``total_bytes`` for every hour from first to last; quiet ones count 0."""
    busy = requests.groupBy(F.floor(F.col("t") / 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.coalesce("bytes", F.lit(0))).cast("long").alias("total_bytes"))
    shared_dir(requests.sparkSession)
    busy = busy.checkpoint(eager=True)  # one row an hour; what follows uses them many times
    hours = busy.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).where("lo is not null").select(F.explode(F.sequence("lo", "hi")).alias("hour"))
    return hours.join(busy, "hour", "left").select("hour", *[F.coalesce(m, F.lit(0)).cast("double").alias(m) for m in MEASURES])


def forecast(traffic: DataFrame, ahead: int = WEEK) -> DataFrame:
    """For each of the ``ahead`` hours after ``traffic`` ends: the expected measures and what they rarely exceed.

    ``traffic`` comes from :func:`hourly_traffic` and has one row an hour, so windows over it stay small.
    """
    last = traffic.agg(F.max("hour").alias("last"))
    slot, day, time = F.pmod("hour", F.lit(WEEK)), F.floor(F.pmod("hour", F.lit(WEEK)) / 24), F.pmod("hour", F.lit(24))
    past = traffic.crossJoin(F.broadcast(last)).withColumns(  # one row
        {"slot": slot, "day": day, "time": time, "weight": F.pow(F.lit(FADING), F.floor((F.col("last") - F.col("hour")) / WEEK))})

    def average(measure: str, *keys: str):
        group = Window.partitionBy(*keys or [F.lit(0)])
        return F.sum(F.col(measure) * F.col("weight")).over(group) / F.sum("weight").over(group)

    def usual(measure: str):
        level = average(measure)
        both = F.when(level > 0, average(measure, "day") * average(measure, "time") / level).otherwise(0.0)
        seen = F.sum("weight").over(Window.partitionBy("slot"))
        return (seen * average(measure, "slot") + BORROWED * both) / (seen + BORROWED)

    fitted = past.withColumns({f"usual_{m}": usual(m) for m in MEASURES})
    # Busy hours vary more: the square of a miss grows with what was expected.
    spread = fitted.agg(*[F.avg(F.when(F.col(f"usual_{m}") > 0, F.pow(F.col(m) - F.col(f"usual_{m}"), 2) / F.col(f"usual_{m}"))).alias(f"spread_{m}") for m in MEASURES])
    slots = fitted.groupBy("slot").agg(*[F.max(f"usual_{m}").alias(f"usual_{m}") for m in MEASURES])
    coming = last.where("last is not null").select(F.explode(F.sequence(F.col("last") + 1, F.col("last") + ahead)).alias("hour")).withColumn("slot", slot)
    found = coming.join(slots, "slot", "left").crossJoin(F.broadcast(spread))
    expected = {m: F.coalesce(f"usual_{m}", F.lit(0.0)) for m in MEASURES}
    return found.select(from_epoch_seconds(F.col("hour") * 3600).alias("hour_start"), *[e.alias(m) for m, e in expected.items()],
                        *[(e + SURE * F.sqrt(e * F.coalesce(f"spread_{m}", F.lit(0.0)))).alias(f"{m}_high") for m, e in expected.items()])


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes expected in each clock hour of the week after the log ends, over all servers."""
    return forecast(hourly_traffic(site_requests(access_log(spark, data_dir), log_lines(spark, data_dir), ["bytes"])))
