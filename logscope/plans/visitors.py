"""What visitors do over time: which pages they open, load and search for, and whether new hosts come back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.functions.text import form_decoded, parse_records, query_value
from logscope.functions.timecols import day_of
from logscope.session import shared_dir
from logscope.sources.requests import SITE_ORDER, decoded_lines, site_requests
from logscope.sources.tables import access_log, log_lines

STEP_SECONDS = 1800


def page_steps(views: DataFrame, gap: int = STEP_SECONDS) -> DataFrame:
    """``from_page, to_page`` of each page view and the host's next one, if that follows within ``gap`` seconds.

    Views are put in order within slices of ``gap`` seconds, so a busy host is spread over many tasks. Only the
    first and the last view of each slice then meet those of the host's other slices.
    """
    view = F.struct("t", *SITE_ORDER, "page")
    views = views.select("host", F.floor(F.col("t") / (gap + 1)).alias("_slice"), view.alias("_view"))
    inside, across = Window.partitionBy("host", "_slice").orderBy("_view"), Window.partitionBy("host").orderBy("_view")
    views = views.withColumns({"_next": F.lead("_view").over(inside), "_first": F.lag("_view").over(inside).isNull()})
    ends = views.where(F.col("_first") | F.col("_next").isNull()).withColumn("_later", F.lead("_view").over(across))
    steps = views.where("_next IS NOT NULL").select("_view", "_next").unionByName(
        ends.where("_next IS NULL").select("_view", F.col("_later").alias("_next")))
    return steps.where(F.col("_next.t") - F.col("_view.t") <= gap).select(
        F.col("_view.page").alias("from_page"), F.col("_next.page").alias("to_page"))


def site_visits(spark: SparkSession, data_dir: str, columns: Sequence[str] = ()) -> DataFrame:
    """Requests of all servers with ``page``: the page that a request opens, null if it opens none."""
    req = site_requests(access_log(spark, data_dir), log_lines(spark, data_dir), dict.fromkeys(["method", "resource", "status", *columns]))
    page = F.substring_index("resource", "?", 1)
    opened = answered_get() & (page.endswith(".html") | page.endswith("/"))
    return req.withColumn("page", F.when(opened, page))


def answered_get() -> Column:
    """Whether a request fetched something that the site has, or that the visitor still had."""
    return (F.col("method") == "GET") & F.col("status").isin(200, 304)


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors open one page after another within half an hour, and each next page's share."""
    counts = page_steps(site_visits(spark, data_dir).where("page IS NOT NULL")).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("steps"))
    total = counts.groupBy("from_page").agg(F.sum("steps").alias("_total"))
    return counts.join(total, "from_page").select("from_page", "to_page", "steps", (F.col("steps") / F.col("_total")).alias("share"))


def beside_view(visits: DataFrame, later: bool = False, gap: int = STEP_SECONDS) -> DataFrame:
    """Add ``view``: the host's latest page view before each request, or its first one after it if ``later``.

    It has ``t`` and ``page``, and is null where no view lies within ``gap`` seconds. As in :func:`page_steps`,
    hosts are split into slices of time, and each slice also gets the nearest view of its neighbour.
    """
    place = F.struct("t", *SITE_ORDER)
    view = F.when(F.col("page").isNotNull(), F.struct("t", *SITE_ORDER, "page"))
    rows = visits.select("host", F.floor(F.col("t") / (gap + 1)).alias("_slice"), place.alias("_place"), view.alias("_view"), F.struct(*visits.columns).alias("_row"))
    nearest, step = (F.min("_view"), -1) if later else (F.max("_view"), 1)
    edge = rows.groupBy("host", "_slice").agg(nearest.alias("_view")).where("_view IS NOT NULL").select(
        "host", (F.col("_slice") + step).alias("_slice"), F.struct(*[F.col(f"_view.{c}") for c in ("t", *SITE_ORDER)]).alias("_place"), "_view")
    order = F.desc("_place") if later else F.asc("_place")
    passed = Window.partitionBy("host", "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.unionByName(edge, allowMissingColumns=True).withColumn("_near", F.last("_view", ignorenulls=True).over(passed))
    near = F.when(F.abs(F.col("_near.t") - F.col("_place.t")) <= gap, F.struct("_near.t", "_near.page"))
    return found.where("_row IS NOT NULL").select("_row.*", near.alias("view"))


def page_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each page costs in bandwidth: its own bytes and those of all that visitors load from it.

    A request that opens no page belongs to the page its host opened last, at most half an hour before.
    """
    visits = beside_view(site_visits(spark, data_dir, ["bytes"]))
    opened, size = F.col("page").isNotNull(), F.coalesce("bytes", F.lit(0))
    per = visits.select(F.coalesce("page", "view.page").alias("page"), opened.alias("_opened"), size.alias("_size")).where("page IS NOT NULL").groupBy("page").agg(
        F.count_if("_opened").alias("views"), F.sum(F.when(F.col("_opened"), F.col("_size")).otherwise(0)).alias("page_bytes"),
        F.count_if(~F.col("_opened")).alias("loads"), F.sum(F.when(F.col("_opened"), 0).otherwise(F.col("_size"))).alias("load_bytes"))
    return per.withColumn("bytes_per_view", (F.col("page_bytes") + F.col("load_bytes")) / F.col("views"))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors search for (parameter ``q``), and after how many searches they open no page within half an hour."""
    # Stored before values are taken from the resource: a filter on these would move into the parsing of each line.
    shared_dir(spark)
    # Only page views and what may be a search are stored.
    may_search = F.contains("resource", F.lit("?q")) | F.contains("resource", F.lit("&q"))
    visits = site_visits(spark, data_dir).where(answered_get() & (F.col("page").isNotNull() | may_search)).select("host", "t", *SITE_ORDER, "page", "resource").checkpoint(eager=True)
    visits = visits.withColumn("_value", query_value("resource", "q")).drop("resource").where("_value IS NOT NULL OR page IS NOT NULL")
    searches = beside_view(visits, later=True).where("_value IS NOT NULL")
    terms = F.array_distinct(F.filter(F.split(F.lower(form_decoded("_value")), "[ \t\r\n]+"), lambda term: term != ""))
    return searches.select("host", F.col("view").isNull().alias("_dead"), F.explode(terms).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("host").alias("hosts"), F.count_if("_dead").alias("dead_ends"))


def host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the hosts first seen on each day, how many of them sent requests on that and each later day."""
    text = parse_records(decoded_lines(log_lines(spark, data_dir))).where("is_valid")
    seen = access_log(spark, data_dir).select("host", "ts").unionByName(text.select("host", "ts"))
    seen = seen.select("host", day_of("ts").alias("day")).distinct()  # copies of a request change nothing
    first = seen.withColumn("first_day", F.min("day").over(Window.partitionBy("host")))
    hosts = first.groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("hosts"))
    # All new hosts are there on their first day, so that day has the highest count.
    hosts = hosts.withColumn("new_hosts", F.max("hosts").over(Window.partitionBy("first_day")))
    return hosts.select("first_day", "day", "hosts", "new_hosts", (F.col("hosts") / F.col("new_hosts")).alias("share"))
