"""Top-k and profile reports over deduplicated structured requests.

Each job reads only the columns it needs, removes re-sent copies with a
distinct over ``request_id`` and those columns, aggregates with partial
(map-side) aggregation, and ranks with ``TakeOrderedAndProject``. Ties always
go to the smaller key in binary string order, which is Spark's string order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.timecols import day_of, hour_start
from logscope.operators.ordering import number_rows, top_k, top_k_per_group
from logscope.sources.requests import distinct_requests, text_requests
from logscope.sources.tables import access_log, log_lines

def bytes_or_zero() -> F.Column:
    """Reply size with a missing size counted as 0."""
    return F.coalesce(F.col("bytes"), F.lit(0))


def sum_bytes() -> F.Column:
    return F.sum(bytes_or_zero()).cast("long")


def hits_per_host(requests: DataFrame) -> DataFrame:
    return requests.groupBy("host").agg(F.count(F.lit(1)).alias("hits"))


def top_hosts_of(requests: DataFrame, k: int = 10) -> DataFrame:
    """``rank, host, hits``: the ``k`` hosts with most requests."""
    return top_k(hits_per_host(requests), [F.desc("hits"), "host"], k)


def top_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten hosts that sent the most requests."""
    return top_hosts_of(distinct_requests(access_log(spark, data_dir), ["host"], with_t=False), k)


def bytes_per_resource(requests: DataFrame) -> DataFrame:
    return requests.groupBy("resource").agg(sum_bytes().alias("total_bytes"))


def top_resources(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten resources that sent the most bytes (a null size counts as 0)."""
    req = distinct_requests(access_log(spark, data_dir), ["resource", "bytes"], with_t=False)
    return top_k(bytes_per_resource(req), [F.desc("total_bytes"), "resource"], k)


def top_resources_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resource ranked by bytes sent; numbered without a single-task sort."""
    req = distinct_requests(access_log(spark, data_dir), ["resource", "bytes"], with_t=False)
    totals = bytes_per_resource(req).withColumn("_neg", -F.col("total_bytes"))
    ranked = number_rows(totals, ["_neg", "resource"], "rank")
    return ranked.select("rank", "resource", "total_bytes")


def resource_hits_of(requests: DataFrame, k: int = 10) -> DataFrame:
    """``rank, resource, hits``: the ``k`` resources with most replies that carried a size."""
    hits = requests.groupBy("resource").agg(F.count("bytes").alias("hits"))
    return top_k(hits, [F.desc("hits"), "resource"], k)


def resource_hits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten resources with the most replies that carried a size."""
    return resource_hits_of(distinct_requests(access_log(spark, data_dir), ["resource", "bytes"], with_t=False), k)


def hourly_totals(requests: DataFrame) -> DataFrame:
    return requests.groupBy(hour_start("t").alias("hour_start"))


def hourly_bandwidth_of(requests: DataFrame, k: int = 10) -> DataFrame:
    """``rank, hour_start, total_bytes``: the ``k`` clock hours with most bytes sent, ties to the earlier hour."""
    hours = hourly_totals(requests).agg(sum_bytes().alias("total_bytes"))
    return top_k(hours, [F.desc("total_bytes"), "hour_start"], k)


def hourly_bandwidth(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten clock hours with the most bytes sent, ties to the earlier hour."""
    return hourly_bandwidth_of(distinct_requests(access_log(spark, data_dir), ["bytes"]), k)


def hourly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and distinct hosts per clock hour with traffic."""
    req = distinct_requests(access_log(spark, data_dir), ["host", "bytes"])
    return hourly_totals(req).agg(
        F.count(F.lit(1)).alias("hits"), sum_bytes().alias("total_bytes"),
        F.count_distinct("host").alias("hosts"))


def top_hosts_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each day, the ten hosts with the most requests."""
    req = distinct_requests(access_log(spark, data_dir), ["host", "ts"], with_t=False)
    per = req.groupBy(day_of("ts").alias("day"), "host").agg(F.count(F.lit(1)).alias("hits"))
    return top_k_per_group(per, ["day"], [F.desc("hits"), "host"], k).select("day", "rank", "host", "hits")


def top_resources_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each day, the ten resources with the most bytes sent."""
    req = distinct_requests(access_log(spark, data_dir), ["resource", "bytes", "ts"], with_t=False)
    per = req.groupBy(day_of("ts").alias("day"), "resource").agg(sum_bytes().alias("total_bytes"))
    return (top_k_per_group(per, ["day"], [F.desc("total_bytes"), "resource"], k)
            .select("day", "rank", "resource", "total_bytes"))


def top_missing_resources(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten resources most often answered with 404, with the hosts that asked."""
    req = distinct_requests(access_log(spark, data_dir), ["resource", "status", "host"], with_t=False)
    missing = (req.where(F.col("status") == 404).groupBy("resource")
                  .agg(F.count(F.lit(1)).alias("misses"), F.count_distinct("host").alias("hosts")))
    return top_k(missing, [F.desc("misses"), "resource"], k)


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and unsized replies per HTTP status."""
    req = distinct_requests(access_log(spark, data_dir), ["status", "bytes"], with_t=False)
    return req.groupBy("status").agg(
        F.count(F.lit(1)).alias("hits"), sum_bytes().alias("total_bytes"),
        F.count_if(F.col("bytes").isNull()).alias("null_bytes"))


def host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: requests, bytes, first and last seen, failed and successful logins."""
    req = distinct_requests(access_log(spark, data_dir), ["host", "bytes", "ts", "resource", "status"],
                            with_t=False)
    login = F.col("resource") == "/login"
    return req.groupBy("host").agg(
        F.count(F.lit(1)).alias("hits"), sum_bytes().alias("total_bytes"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if(login & (F.col("status") == 401)).alias("failed_logins"),
        F.count_if(login & (F.col("status") == 200)).alias("logins"))


def hosts_by_bandwidth(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten hosts that received the most bytes."""
    req = distinct_requests(access_log(spark, data_dir), ["host", "bytes"], with_t=False)
    per = req.groupBy("host").agg(sum_bytes().alias("total_bytes"))
    return top_k(per, [F.desc("total_bytes"), "host"], k)


def bandwidth_by_server_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and server errors per structured server and day."""
    req = distinct_requests(access_log(spark, data_dir), ["server", "ts", "bytes", "status"], with_t=False)
    return req.groupBy("server", day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("hits"), sum_bytes().alias("total_bytes"),
        F.count_if(F.col("status") >= 500).alias("errors"))


def hourly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per clock hour by reply class (2xx to 5xx), with the share of errors.

    Puts error spikes next to traffic peaks: ``error_share`` is the part of the
    hour's requests answered with 4xx or 5xx.
    """
    req = distinct_requests(access_log(spark, data_dir), ["status"])
    cls = F.floor(F.col("status") / 100)
    out = hourly_totals(req).agg(
        F.count(F.lit(1)).alias("hits"),
        *[F.count_if(cls == c).alias(f"s{c}xx") for c in (2, 3, 4, 5)],
    )
    return out.withColumn("error_share", (F.col("s4xx") + F.col("s5xx")) / F.col("hits"))


def unified_top_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most active hosts over structured and text servers together."""
    structured = distinct_requests(access_log(spark, data_dir), ["host"], with_t=False)
    text = text_requests(log_lines(spark, data_dir))
    both = (structured.select("host", F.lit(0).alias("_text"))
            .unionByName(text.select("host", F.lit(1).alias("_text"))))
    per = both.groupBy("host").agg(F.count(F.lit(1)).alias("hits"), F.sum("_text").cast("long").alias("text_hits"))
    return top_k(per, [F.desc("hits"), "host"], k)


# Reference SQL (DuckDB dialect, tables as views) stating what each report returns.

TOP_HOSTS_SQL = """
WITH req AS (SELECT DISTINCT request_id, host FROM access_log),
per AS (SELECT host, count(*) AS hits FROM req GROUP BY host)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, host) AS INTEGER) AS rank, host, hits
FROM per ORDER BY hits DESC, host LIMIT 10
"""

TOP_RESOURCES_SQL = """
WITH req AS (SELECT DISTINCT request_id, resource, bytes FROM access_log),
per AS (SELECT resource, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS total_bytes FROM req GROUP BY resource)
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, resource) AS INTEGER) AS rank, resource, total_bytes
FROM per ORDER BY total_bytes DESC, resource LIMIT 10
"""

TOP_RESOURCES_ALL_SQL = """
WITH req AS (SELECT DISTINCT request_id, resource, bytes FROM access_log),
per AS (SELECT resource, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS total_bytes FROM req GROUP BY resource)
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, resource) AS BIGINT) AS rank, resource, total_bytes
FROM per
"""

RESOURCE_HITS_SQL = """
WITH req AS (SELECT DISTINCT request_id, resource, bytes FROM access_log),
per AS (SELECT resource, count(bytes) AS hits FROM req GROUP BY resource)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, resource) AS INTEGER) AS rank, resource, hits
FROM per ORDER BY hits DESC, resource LIMIT 10
"""

HOURLY_BANDWIDTH_SQL = """
WITH req AS (SELECT DISTINCT request_id, ts, bytes FROM access_log),
per AS (SELECT date_trunc('hour', ts) AS hour_start, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS total_bytes
        FROM req GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, hour_start) AS INTEGER) AS rank, hour_start, total_bytes
FROM per ORDER BY total_bytes DESC, hour_start LIMIT 10
"""

HOURLY_HITS_SQL = """
WITH req AS (SELECT DISTINCT request_id, ts, host, bytes FROM access_log)
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS hits,
       CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS total_bytes, count(DISTINCT host) AS hosts
FROM req GROUP BY 1
"""

TOP_HOSTS_PER_DAY_SQL = """
WITH req AS (SELECT DISTINCT request_id, ts, host FROM access_log),
per AS (SELECT CAST(ts AS DATE) AS day, host, count(*) AS hits FROM req GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, host) AS INTEGER) AS rank, host, hits
FROM per QUALIFY rank <= 10
"""

TOP_RESOURCES_PER_DAY_SQL = """
WITH req AS (SELECT DISTINCT request_id, ts, resource, bytes FROM access_log),
per AS (SELECT CAST(ts AS DATE) AS day, resource, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS total_bytes
        FROM req GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY total_bytes DESC, resource) AS INTEGER) AS rank,
       resource, total_bytes
FROM per QUALIFY rank <= 10
"""

TOP_MISSING_RESOURCES_SQL = """
WITH req AS (SELECT DISTINCT request_id, resource, status, host FROM access_log),
per AS (SELECT resource, count(*) AS misses, count(DISTINCT host) AS hosts FROM req WHERE status = 404
        GROUP BY resource)
SELECT CAST(row_number() OVER (ORDER BY misses DESC, resource) AS INTEGER) AS rank, resource, misses, hosts
FROM per ORDER BY misses DESC, resource LIMIT 10
"""

STATUS_SUMMARY_SQL = """
WITH req AS (SELECT DISTINCT request_id, status, bytes FROM access_log)
SELECT status, count(*) AS hits, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE bytes IS NULL) AS null_bytes
FROM req GROUP BY status
"""

HOST_ACTIVITY_SQL = """
WITH req AS (SELECT DISTINCT request_id, host, bytes, ts, resource, status FROM access_log)
SELECT host, count(*) AS hits, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS total_bytes,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE resource = '/login' AND status = 401) AS failed_logins,
       count(*) FILTER (WHERE resource = '/login' AND status = 200) AS logins
FROM req GROUP BY host
"""

HOSTS_BY_BANDWIDTH_SQL = """
WITH req AS (SELECT DISTINCT request_id, host, bytes FROM access_log),
per AS (SELECT host, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS total_bytes FROM req GROUP BY host)
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, host) AS INTEGER) AS rank, host, total_bytes
FROM per ORDER BY total_bytes DESC, host LIMIT 10
"""

HOURLY_STATUS_MIX_SQL = """
WITH req AS (SELECT DISTINCT request_id, ts, status FROM access_log)
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS hits,
       count(*) FILTER (WHERE status // 100 = 2) AS s2xx, count(*) FILTER (WHERE status // 100 = 3) AS s3xx,
       count(*) FILTER (WHERE status // 100 = 4) AS s4xx, count(*) FILTER (WHERE status // 100 = 5) AS s5xx,
       CAST(count(*) FILTER (WHERE status // 100 IN (4, 5)) AS DOUBLE) / count(*) AS error_share
FROM req GROUP BY 1
"""

BANDWIDTH_BY_SERVER_DAY_SQL = """
WITH req AS (SELECT DISTINCT request_id, server, ts, bytes, status FROM access_log)
SELECT server, CAST(ts AS DATE) AS day, count(*) AS hits, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE status >= 500) AS errors
FROM req GROUP BY 1, 2
"""
