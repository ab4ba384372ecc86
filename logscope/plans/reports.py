"""Text reports: hosts, resources, busiest hours and the blocked-request log.

Each report is built as ``line_no, line`` rows and written as a headerless
text output in line order. Short reports (at most ten lines) are written as a
single file; the blocked log is range-partitioned so its part files are in
order and no task sorts the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.functions.text import parse_records, render_log_line
from logscope.functions.timecols import day_of, epoch_seconds, log_time_label
from logscope.operators import lockout as lk
from logscope.operators.ordering import number_rows
from logscope.plans import lockout as lockout_jobs
from logscope.plans import rankings, traffic
from logscope.session import scratch_path
from logscope.sources.requests import PARSED_COLUMNS, decoded_lines, text_requests
from logscope.sources.sinks import read_table, read_table_or_none, write_table, write_text_lines
from logscope.sources.tables import log_lines

REPORT_OFFSET = "-0400"


def hosts_lines(top: DataFrame) -> DataFrame:
    return top.select(F.col("rank").alias("line_no"),
                      F.concat_ws(",", "host", F.col("hits").cast("string")).alias("line"))


def resources_lines(top: DataFrame) -> DataFrame:
    return top.select(F.col("rank").alias("line_no"), F.col("resource").alias("line"))


def hours_lines(top: DataFrame) -> DataFrame:
    label = F.concat(log_time_label("window_start"), F.lit(" " + REPORT_OFFSET))
    return top.select(F.col("rank").alias("line_no"),
                      F.concat_ws(",", label, F.col("hits").cast("string")).alias("line"))


def _write_short(spark: SparkSession, lines: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    path = f"{out_dir or scratch_path(spark, 'reports')}/{name}"
    lines = lines.checkpoint(eager=True)  # a few lines, used for the file and for the result
    write_text_lines(lines, path, ["line_no"], single_file=True)
    return lines


def hosts_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``host,hits`` for the ten most active hosts, written as ``hosts.txt``."""
    return _write_short(spark, hosts_lines(rankings.top_hosts(spark, data_dir)), "hosts.txt", out_dir)


def resources_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Names of the ten resources with most bytes, written as ``resources.txt``."""
    return _write_short(spark, resources_lines(rankings.top_resources(spark, data_dir)), "resources.txt", out_dir)


def hours_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``dd/MMM/yyyy:HH:mm:ss -0400,hits`` for the ten busiest hours, as ``hours.txt``."""
    return _write_short(spark, hours_lines(traffic.busiest_windows(spark, data_dir)), "hours.txt", out_dir)


def blocked_lines(blocked: DataFrame, *more: str) -> DataFrame:
    """Log-format ``line`` for structured blocked requests, with ``request_id``, ``ts`` and the named columns."""
    return blocked.select(
        "request_id", "ts", *more,
        render_log_line(F.col("host"), F.col("ts"), F.col("tz_offset"), F.col("method"), F.col("resource"),
                        F.col("protocol"), F.col("status"), F.col("bytes")).alias("line"))


LINE_COLUMNS = ("request_id", "host", "ts", "tz_offset", "method", "resource", "protocol", "status", "bytes")


def blocked_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The blocked-request log in time order, written as ``blocked.txt``."""
    _, blocked = lockout_jobs.site_blocked(lockout_jobs.delivered(spark, data_dir, LINE_COLUMNS))
    lines = number_rows(blocked_lines(blocked), ["ts", "request_id"], "line_no")
    path = f"{out_dir or scratch_path(spark, 'reports')}/blocked.txt"
    write_text_lines(lines, path, ["line_no"])
    return lines.select("line_no", "request_id", "line")


def blocked_log_daily_append(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Append each day's refused requests to the blocked log, one day per run.

    The requests are first written by day, and a run for day ``d`` reads that day alone, with the logins
    of the seconds before it and the lockouts that earlier runs saw reach into it. It replaces the log
    and lockout partitions of day ``d``, so rerunning a day, or resuming after a failed run, leaves each
    line exactly once. Line numbers continue from the lines of earlier days. The loop runs once per
    calendar day.
    """
    out_path = out_path or scratch_path(spark, "blocked_log")
    log_path, lockouts_path, requests_path = f"{out_path}/log", f"{out_path}/lockouts", scratch_path(spark, "requests_by_day")
    by_day = lockout_jobs.delivered(spark, data_dir, LINE_COLUMNS).withColumn("day", day_of("ts"))
    write_table(by_day.hint("rebalance", "day"), requests_path, ["day"])  # else each task sorts all it reads by day
    by_day = read_table(requests_path, by_day)
    block, window = lockout_jobs.BLOCK, lockout_jobs.WINDOW
    written, earlier = 0, None
    for day, midnight in by_day.select("day", epoch_seconds(F.col("day").cast("timestamp_ntz"))).distinct().orderBy("day").collect():
        today = by_day.where(F.col("day") == F.lit(day))
        near = by_day.where(F.col("day").between(F.date_sub(F.lit(day), 1), F.lit(day)) & (F.col("t") > midnight - window))
        # A lockout from before midnight may still refuse requests, and failures up to its end don't count.
        open_ones = None if earlier is None else read_table(lockouts_path, earlier).where(
            F.col("day").between(F.date_sub(F.lit(day), 1 + block // 86_400), F.date_sub(F.lit(day), 1))
            & (F.col("until") > midnight - window)).drop("day")
        trig = lockout_jobs.site_triggers(near, begun=open_ones).where(F.col("t") >= midnight)
        earlier = trig.withColumn("day", F.lit(day))
        # Each day has its own folders, so a rerun in which nothing is refused any more empties them.
        write_table(trig, f"{lockouts_path}/day={day}")
        trig = read_table(f"{lockouts_path}/day={day}", trig)
        blocked = lk.refused(today, trig if open_ones is None else trig.unionByName(open_ones), bucket=block).distinct()
        lines = number_rows(blocked_lines(blocked), ["ts", "request_id"], "line_no", start=written + 1)
        write_table(lines.select("line_no", "request_id", "line"), f"{log_path}/day={day}")
        written += spark.read.parquet(f"{log_path}/day={day}").count()
    log = read_table_or_none(spark, log_path)
    if log is None:
        return spark.createDataFrame([], "line_no BIGINT, request_id BIGINT, line STRING")
    return log.select("line_no", "request_id", "line")


def write_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four reports of the delivered log lines; see :func:`write_reports_of`."""
    return write_reports_of(log_lines(spark, data_dir).select("file_name", "line_no", "raw").distinct(), out_dir)


def write_reports_of(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Parse raw lines once and write hosts, resources, hours and blocked reports.

    ``lines`` has ``file_name, line_no, raw``, each line once, as :func:`logscope.sources.logfiles.read_log` gives them.
    The parsed valid requests are written once to the shared folder and every
    report reads that table, so the text is decoded and parsed a single time.
    Requests within a second are ordered by ``file_name`` then ``line_no``.
    Returns ``report, line_no, line`` read back from the written files.
    """
    spark = lines.sparkSession
    out_dir = out_dir or scratch_path(spark, "reports")
    parsed_path = f"{out_dir}/_requests"
    write_table(parse_records(decoded_lines(lines)).select(*PARSED_COLUMNS).where("is_valid"), parsed_path)
    req = spark.read.parquet(parsed_path).withColumn("t", epoch_seconds("ts"))

    hosts = hosts_lines(rankings.top_hosts_of(req))
    resources = resources_lines(rankings.top_k(rankings.bytes_per_resource(req),
                                               [F.desc("total_bytes"), "resource"], 10))
    hours = hours_lines(traffic.busiest_windows_of(req))
    _, blocked = lockout_jobs.site_blocked(req, order=("file_name", "line_no"))
    blocked = number_rows(blocked.select("t", "file_name", "line_no", F.col("record").alias("line")),
                          ["t", "file_name", "line_no"], "line_no_out").select(
        F.col("line_no_out").alias("line_no"), "line")

    out = None
    for name, report, short in (("hosts", hosts, True), ("resources", resources, True),
                               ("hours", hours, True), ("blocked", blocked, False)):
        write_text_lines(report, f"{out_dir}/{name}.txt", ["line_no"], single_file=short)
        back = read_report(spark, f"{out_dir}/{name}.txt", short=short).withColumn("report", F.lit(name))
        out = back if out is None else out.unionByName(back)
    return out.select("report", "line_no", "line")


RUN, BLOCK_LINES = 1 << 10, 1 << 16


def lines_of_ranges(texts: DataFrame, ranges: DataFrame, order: list[str]) -> DataFrame:
    """``line_no, line`` of all ``ranges`` of ``texts``, one range after another; the partitions are in order of lines.

    ``texts`` has ``line`` and its number ``_g``, from 0 without gaps. ``ranges`` has ``lo`` and ``hi`` and is put
    in ``order``, which begins with ``trigger_t``. Ranges that follow each other overlap widely, so texts are
    shuffled and stored once for each block of lines in which they occur, however often they are repeated there.
    """
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    sized = ranges.select(*order, "lo", "hi", (F.col("hi") - F.col("lo") + 1).alias("_size"), F.floor(F.col("trigger_t") / 3_600).alias("_hour"))
    hours = sized.groupBy("_hour").agg(F.sum("_size").alias("_n")).select(
        "_hour", F.coalesce(F.sum("_n").over(before(Window.orderBy("_hour"))), F.lit(0)).alias("_earlier"))  # one row an hour
    inside = F.coalesce(F.sum("_size").over(before(Window.partitionBy("_hour").orderBy(*order))), F.lit(0))
    first = sized.withColumn("_inside", inside).join(hours, "_hour").select("lo", "hi", (F.col("_earlier") + F.col("_inside")).alias("_first"))

    run, begin = F.col("_run"), F.greatest("lo", F.col("_run") * RUN)
    parts = first.withColumn("_run", F.explode(F.sequence(F.floor(F.col("lo") / RUN), F.floor(F.col("hi") / RUN)))).select(
        "_run", F.struct((F.col("_first") + begin - F.col("lo")).alias("first"), run.alias("run"), (begin - run * RUN + 1).cast("int").alias("at"),
                         (F.least("hi", run * RUN + RUN - 1) - begin + 1).cast("int").alias("count")).alias("_part"))
    parts = parts.groupBy(F.floor(F.col("_part.first") / BLOCK_LINES).alias("_block"), "_run").agg(F.collect_list("_part").alias("_parts"))
    runs = texts.groupBy(F.floor(F.col("_g") / RUN).alias("_run")).agg(F.array_sort(F.collect_list(F.struct("_g", "line"))).alias("_texts"))
    blocks = parts.join(runs.select("_run", F.col("_texts.line").alias("_texts")), "_run").repartitionByRange("_block").groupBy("_block").agg(
        F.array_sort(F.flatten(F.collect_list("_parts"))).alias("_parts"), F.map_from_entries(F.collect_list(F.struct("_run", "_texts"))).alias("_runs"))
    blocks = blocks.sortWithinPartitions("_block").checkpoint(eager=True)  # for the file and for the result
    part = F.col("_part")
    return blocks.select("_runs", F.explode("_parts").alias("_part")).select(
        part["first"].alias("_first"), F.posexplode(F.slice(F.element_at("_runs", part["run"]), part["at"], part["count"])).alias("_k", "line")).select(
        (F.col("_first") + F.col("_k") + 1).alias("line_no"), "line")


def write_extra_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The further reports of the delivered log lines; see :func:`write_extra_reports_of`."""
    return write_extra_reports_of(log_lines(spark, data_dir), out_dir)


def write_extra_reports_of(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Parse raw lines once and write six further reports, each as a text file without a header.

    Four hold ten lines at most: bytes by clock hour and by trailing hour, resources by replies with a
    size, and the requests with most such replies in the hour up to them. ``blocked_by_trigger`` lists what
    a host sent in the five minutes after each of its bursts of 401 replies, and ``trigger_context`` what
    all hosts sent around it. Returns ``report, line_no, line``.
    """
    spark = lines.sparkSession
    out_dir = out_dir or scratch_path(spark, "extra_reports")
    parsed = text_requests(lines)
    write_table(parsed, f"{out_dir}/_requests")
    req, order = read_table(f"{out_dir}/_requests", parsed), ("file_name", "line_no")

    def ranked(top: DataFrame, key: str, value: str) -> DataFrame:
        name = F.col(key) if key == "resource" else F.concat(log_time_label(key), F.lit(" " + REPORT_OFFSET))
        return top.select(F.col("rank").cast("long").alias("line_no"), F.concat_ws(",", name, F.col(value).cast("string")).alias("line"))

    def records(pairs: DataFrame, first: list[str]) -> DataFrame:
        keys = [*first, "t", *order]
        return number_rows(pairs.select(*keys, F.col("record").alias("line")), keys, "_n").select(F.col("_n").alias("line_no"), "line")

    trigger = [f"trigger_{c}" for c in ("t", *order)]
    near, sides = lockout_jobs.context_sides(req, order, columns=["record"])
    reports = {
        "hourly_bandwidth": ranked(rankings.hourly_bandwidth_of(req), "hour_start", "total_bytes"),
        "rolling_bandwidth": ranked(traffic.top_trailing_of(req, "total_bytes", "total_bytes"), "window_end", "total_bytes"),
        "resource_hits": ranked(rankings.resource_hits_of(req), "resource", "hits"),
        "busiest_sized_windows_per_row": ranked(traffic.top_trailing_rows_of(req, "sized", order=order), "window_end", "hits"),
        "blocked_by_trigger": records(lockout_jobs.blocked_by_trigger_of(req, order), trigger),
        "trigger_context": lines_of_ranges(near.withColumnRenamed("record", "line"), sides.withColumn("later", F.col("side") == "after"), [*trigger, "later"]),
    }
    out = None
    for name, report in reports.items():
        short = name not in ("blocked_by_trigger", "trigger_context")
        report = report.checkpoint(eager=True) if short else report  # the others were stored when they were numbered
        if name == "trigger_context":
            report.select("line").write.mode("overwrite").text(f"{out_dir}/{name}.txt")  # in order already
        else:
            write_text_lines(report, f"{out_dir}/{name}.txt", ["line_no"], single_file=short)
        report = report.select(F.lit(name).alias("report"), "line_no", "line")
        out = report if out is None else out.unionByName(report)
    return out


def read_report(spark: SparkSession, path: str, short: bool = False) -> DataFrame:
    """A written text report as ``line_no, line``, numbered in file order.

    ``short`` reports hold at most a top-k list, so a single ordered window
    numbers them; long ones use distributed numbering.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"))
    order = ["_file", "_block", "_pos"]
    if short:
        return text.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("line_no"), "line")
    return number_rows(text, order, "line_no").select("line_no", "line")
