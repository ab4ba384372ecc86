"""Busiest periods and traffic series over sliding 60-minute windows.

All of these start from one row per second with traffic (a small table even
for a huge log: at most 86,400 rows a day) and use the bucketed sweeps of
:mod:`logscope.operators.timeline`, so no step orders the whole timeline in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.timecols import epoch_seconds, from_epoch_seconds
from logscope.operators.ordering import top_k
from logscope.operators.timeline import (
    best_starts,
    clip_segments,
    forward_segments,
    per_day_best_start,
    per_second,
    top_rows_in_trailing_windows,
    trailing_totals,
)
from logscope.sources.requests import distinct_requests, text_requests
from logscope.sources.tables import access_log, log_lines

HOUR = 3600


def bytes_or_zero() -> F.Column:
    """Reply size with a missing size counted as 0."""
    return F.coalesce(F.col("bytes"), F.lit(0))


def second_totals(requests: DataFrame) -> DataFrame:
    """``t, hits, sized, total_bytes`` for every second holding a request."""
    return per_second(requests, {
        "hits": F.count(F.lit(1)),
        "sized": F.count("bytes"),
        "total_bytes": F.sum(bytes_or_zero()).cast("long"),
    })


def _seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return second_totals(distinct_requests(access_log(spark, data_dir), ["bytes"]))


def _time_range(times: DataFrame) -> tuple[Column, Column]:
    """First and last ``t``, found in one pass over that column."""
    ends = times.select(F.struct(F.min("t").alias("lo"), F.max("t").alias("hi"))).scalar()
    return ends["lo"], ends["hi"]


def _sent_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """``t`` of every structured record; re-sent copies don't change its range."""
    return access_log(spark, data_dir).select(epoch_seconds("ts").alias("t"))


def busiest_windows_of(requests: DataFrame, width: int = HOUR, k: int = 10, times: DataFrame | None = None) -> DataFrame:
    """``rank, window_start, hits`` for the ``k`` busiest forward windows.

    A window may start at any second between the first and last request.
    ``times`` may hold the same ``t`` before copies were removed, which is
    cheaper to search for the first and last.
    """
    return busiest_of_seconds(per_second(requests, {"hits": F.count(F.lit(1))}), width, k, times)


def busiest_of_seconds(seconds: DataFrame, width: int = HOUR, k: int = 10, times: DataFrame | None = None) -> DataFrame:
    """As :func:`busiest_windows_of`, from the ``hits`` of each second ``t``."""
    lo, hi = _time_range(seconds if times is None else times)
    segs = clip_segments(forward_segments(seconds, width, "hits"), lo, hi)
    starts = best_starts(segs, k).select(F.col("s"), F.col("value").alias("hits"))
    ranked = top_k(starts, [F.desc("hits"), "s"], k)
    return ranked.select("rank", from_epoch_seconds("s").alias("window_start"), "hits")


def busiest_windows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest 60-minute periods, each starting at any second."""
    return busiest_windows_of(distinct_requests(access_log(spark, data_dir), []), HOUR, k, _sent_times(spark, data_dir))


def busiest_windows_unified(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """As :func:`busiest_windows` over structured and text requests together."""
    structured = distinct_requests(access_log(spark, data_dir), []).select("t")
    text = text_requests(log_lines(spark, data_dir)).select("t")
    return busiest_windows_of(structured.unionByName(text), HOUR, k)


def busiest_window_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's busiest 60-minute period starting within that day."""
    seconds = per_second(distinct_requests(access_log(spark, data_dir), []), {"hits": F.count(F.lit(1))})
    lo, hi = _time_range(_sent_times(spark, data_dir))
    segs = clip_segments(forward_segments(seconds, HOUR, "hits"), lo, hi)
    best = per_day_best_start(segs, HOUR)
    days = seconds.select(from_epoch_seconds("t").cast("date").alias("day")).distinct()
    return best.join(days, "day", "left_semi").select(
        "day", from_epoch_seconds("seg_start").alias("window_start"), F.col("value").alias("hits"))


def trailing_hits_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 60-minute requests and bytes at every second with traffic."""
    trailing = trailing_totals(_seconds(spark, data_dir), HOUR, ["hits", "total_bytes"])
    return trailing.select(from_epoch_seconds("t").alias("window_end"),
                           F.col("hits_win").alias("hits"), F.col("total_bytes_win").alias("total_bytes"))


def top_trailing_of(requests: DataFrame, measure: str, out: str, k: int = 10) -> DataFrame:
    """``rank, window_end`` and ``out``: the ``k`` trailing hours with the most of a :func:`second_totals` measure."""
    trailing = trailing_totals(second_totals(requests), HOUR, [measure])
    ranked = top_k(trailing.select("t", F.col(f"{measure}_win").alias(out)), [F.desc(out), "t"], k)
    return ranked.select("rank", from_epoch_seconds("t").alias("window_end"), out)


def _top_trailing(spark: SparkSession, data_dir: str, measure: str, out: str, k: int) -> DataFrame:
    return top_trailing_of(distinct_requests(access_log(spark, data_dir), ["bytes"]), measure, out, k)


def busiest_trailing_windows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest trailing hours ending on a second that holds a request."""
    return _top_trailing(spark, data_dir, "hits", "hits", k)


def rolling_bandwidth(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten trailing hours, ending on a request, with the most bytes sent."""
    return _top_trailing(spark, data_dir, "total_bytes", "total_bytes", k)


def busiest_sized_windows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten trailing hours with the most replies that carried a size."""
    return _top_trailing(spark, data_dir, "sized", "hits", k)


def top_trailing_rows_of(requests: DataFrame, measure: str, k: int = 10, order: Sequence[str] = ("request_id",)) -> DataFrame:
    """``rank, *order, window_end, hits``: the ``k`` requests with the most in the hour up to and including them."""
    trailing = trailing_totals(second_totals(requests), HOUR, [measure])
    flag = F.lit(1) if measure == "hits" else F.col("bytes").isNotNull().cast("int")
    rows = requests.select("t", F.struct(*order).alias("_order"), "ts", flag.alias("_flag"))
    best = top_rows_in_trailing_windows(rows, trailing, k, flag="_flag", order="_order",
                                        value=f"{measure}_win", second_total=measure)
    return top_k(best.select("t", "_order", F.col("ts").alias("window_end"), "hits"),
                 [F.desc("hits"), "t", "_order"], k).select("rank", "_order.*", "window_end", "hits")


def _top_trailing_rows(spark: SparkSession, data_dir: str, measure: str, k: int) -> DataFrame:
    return top_trailing_rows_of(distinct_requests(access_log(spark, data_dir), ["bytes"]), measure, k)


def busiest_trailing_windows_per_row(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten requests with the most requests in the hour up to and including them."""
    return _top_trailing_rows(spark, data_dir, "hits", k)


def busiest_sized_windows_per_row(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per request, sized replies in the hour up to and including it; the ten highest."""
    return _top_trailing_rows(spark, data_dir, "sized", k)


def requests_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and distinct hosts in every second with traffic."""
    req = distinct_requests(access_log(spark, data_dir), ["host", "bytes"])
    return req.groupBy("t").agg(
        F.count(F.lit(1)).alias("hits"), F.sum(bytes_or_zero()).cast("long").alias("total_bytes"),
        F.count_distinct("host").alias("hosts"),
    ).select(from_epoch_seconds("t").alias("second"), "hits", "total_bytes", "hosts")


SESSION_GAP = 1800


def host_sessions(spark: SparkSession, data_dir: str, gap: int = SESSION_GAP) -> DataFrame:
    """Visits per host: requests split wherever a host is silent for over 30 minutes.

    One row per host and visit: when it started and ended, how many requests
    and bytes it had and how many distinct resources it asked for.
    """
    from logscope.operators.sessions import sessions

    log = access_log(spark, data_dir)
    req = distinct_requests(log, ["host", "resource", "bytes"]).select("host", "t", "resource", "bytes")
    times = log.select("host", epoch_seconds("ts").alias("t"))  # copies of a request change no visit's start
    visits = sessions(req, ["host"], F.lit(1), gap, name="visit", times=times)
    return visits.groupBy("host", "visit").agg(
        F.min("t").alias("_first"), F.max("t").alias("_last"),
        F.count(F.lit(1)).alias("requests"), F.sum(bytes_or_zero()).cast("long").alias("total_bytes"),
        F.count_distinct("resource").alias("resources"),
    ).select("host", from_epoch_seconds("_first").alias("visit_start"),
             from_epoch_seconds("_last").alias("visit_end"), "requests", "total_bytes", "resources")


def failed_login_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login attempts, failures, successes and failing hosts per clock hour."""
    from logscope.functions.timecols import hour_start
    req = distinct_requests(access_log(spark, data_dir), ["host", "resource", "status"])
    logins = req.where(F.col("resource") == "/login")
    failed = F.col("status") == 401
    return logins.groupBy(hour_start("t").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(failed).alias("failures"),
        F.count_if(F.col("status") == 200).alias("successes"),
        F.count_distinct(F.when(failed, F.col("host"))).alias("failing_hosts"),
    ).withColumn("failure_share", F.col("failures") / F.col("attempts"))


# Reference SQL (DuckDB dialect, tables as views) stating what each job returns.

_SECONDS_CTE = """
WITH req AS (SELECT DISTINCT request_id, ts, bytes FROM access_log),
sec AS (SELECT epoch_us(ts) // 1000000 AS t, count(*) AS hits, count(bytes) AS sized,
               sum(coalesce(bytes, 0)) AS total_bytes FROM req GROUP BY 1),
win AS (SELECT t, hits, sized,
               sum(hits) OVER w AS hits_win, sum(sized) OVER w AS sized_win,
               sum(total_bytes) OVER w AS bytes_win
        FROM sec WINDOW w AS (ORDER BY t RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW))
"""


def _top_trailing_sql(measure: str, out: str) -> str:
    return _SECONDS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY {measure} DESC, t) AS INTEGER) AS rank,
       make_timestamp(t * 1000000) AS window_end, CAST({measure} AS BIGINT) AS {out}
FROM win ORDER BY {measure} DESC, t LIMIT 10
"""


BUSIEST_TRAILING_WINDOWS_SQL = _top_trailing_sql("hits_win", "hits")
ROLLING_BANDWIDTH_SQL = _top_trailing_sql("bytes_win", "total_bytes")
BUSIEST_SIZED_WINDOWS_SQL = _top_trailing_sql("sized_win", "hits")

TRAILING_HITS_PER_SECOND_SQL = _SECONDS_CTE + """
SELECT make_timestamp(t * 1000000) AS window_end, CAST(hits_win AS BIGINT) AS hits,
       CAST(bytes_win AS BIGINT) AS total_bytes
FROM win
"""


def _per_row_sql(flag: str) -> str:
    return f"""
WITH req AS (SELECT DISTINCT request_id, ts, bytes FROM access_log),
r AS (SELECT request_id, ts, epoch_us(ts) // 1000000 AS t, {flag} AS f FROM req),
s AS (SELECT request_id, ts, t,
             sum(f) OVER (ORDER BY t RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW)
             - sum(f) OVER (PARTITION BY t)
             + sum(f) OVER (PARTITION BY t ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS hits
      FROM r)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, t, request_id) AS INTEGER) AS rank, request_id,
       ts AS window_end, CAST(hits AS BIGINT) AS hits
FROM s ORDER BY hits DESC, t, request_id LIMIT 10
"""


BUSIEST_TRAILING_WINDOWS_PER_ROW_SQL = _per_row_sql("1")
BUSIEST_SIZED_WINDOWS_PER_ROW_SQL = _per_row_sql("CASE WHEN bytes IS NULL THEN 0 ELSE 1 END")

_FORWARD_CTE = """
WITH req AS (SELECT DISTINCT request_id, ts FROM access_log),
sec AS (SELECT epoch_us(ts) // 1000000 AS t, count(*) AS c FROM req GROUP BY 1),
bounds AS (SELECT min(t) AS lo, max(t) AS hi FROM sec),
grid AS (SELECT g.s FROM bounds, generate_series(bounds.lo, bounds.hi) AS g(s)),
filled AS (SELECT grid.s, coalesce(sec.c, 0) AS c FROM grid LEFT JOIN sec ON sec.t = grid.s),
fw AS (SELECT s, sum(c) OVER (ORDER BY s RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS hits FROM filled)
"""

BUSIEST_WINDOWS_SQL = _FORWARD_CTE + """
SELECT CAST(row_number() OVER (ORDER BY hits DESC, s) AS INTEGER) AS rank,
       make_timestamp(s * 1000000) AS window_start, CAST(hits AS BIGINT) AS hits
FROM fw ORDER BY hits DESC, s LIMIT 10
"""

BUSIEST_WINDOW_PER_DAY_SQL = _FORWARD_CTE + """,
days AS (SELECT DISTINCT CAST(make_timestamp(t * 1000000) AS DATE) AS day FROM sec)
SELECT CAST(make_timestamp(s * 1000000) AS DATE) AS day, make_timestamp(s * 1000000) AS window_start,
       CAST(hits AS BIGINT) AS hits
FROM fw
WHERE CAST(make_timestamp(s * 1000000) AS DATE) IN (SELECT day FROM days)
QUALIFY row_number() OVER (PARTITION BY CAST(make_timestamp(s * 1000000) AS DATE) ORDER BY hits DESC, s) = 1
"""

REQUESTS_PER_SECOND_SQL = """
WITH req AS (SELECT DISTINCT request_id, ts, host, bytes FROM access_log)
SELECT make_timestamp((epoch_us(ts) // 1000000) * 1000000) AS second, count(*) AS hits,
       CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS total_bytes, count(DISTINCT host) AS hosts
FROM req GROUP BY 1
"""

HOST_SESSIONS_SQL = """
WITH req AS (SELECT DISTINCT request_id, host, ts, resource, bytes FROM access_log),
r AS (SELECT *, epoch_us(ts) // 1000000 AS t FROM req),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY host ORDER BY t, request_id) <= 1800 THEN 0 ELSE 1 END
             AS new_visit FROM r),
v AS (SELECT *, sum(new_visit) OVER (PARTITION BY host ORDER BY t, request_id ROWS UNBOUNDED PRECEDING) AS visit
      FROM g)
SELECT host, make_timestamp(min(t) * 1000000) AS visit_start, make_timestamp(max(t) * 1000000) AS visit_end,
       count(*) AS requests, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS total_bytes,
       count(DISTINCT resource) AS resources
FROM v GROUP BY host, visit
"""

FAILED_LOGIN_RATE_HOURLY_SQL = """
WITH req AS (SELECT DISTINCT request_id, ts, host, resource, status FROM access_log)
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS attempts,
       count(*) FILTER (WHERE status = 401) AS failures, count(*) FILTER (WHERE status = 200) AS successes,
       count(DISTINCT host) FILTER (WHERE status = 401) AS failing_hosts,
       CAST(count(*) FILTER (WHERE status = 401) AS DOUBLE) / count(*) AS failure_share
FROM req WHERE resource = '/login' GROUP BY 1
"""
