"""The site's four reports for all servers, brought up to date with every batch of arriving records and lines.

Each batch stores its new requests, what they add to the totals, and what they change in the set of refused
requests, late records included. The reports are then written from these, never from the whole log. They go
to one of two folders in turn, which counts only once all four are complete, so readers always find four
reports of the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.text import render_log_line
from logscope.functions.timecols import epoch_seconds, from_epoch_seconds
from logscope.operators.ordering import number_rows, top_k
from logscope.plans import reports, traffic
from logscope.plans.blocked_log import refused_changes, standing
from logscope.sources.batches import BATCH, stored
from logscope.sources.requests import SITE_ORDER, STRUCTURED, TEXT, parsed_lines
from logscope.sources.sinks import merge_new_rows, read_table_or_none, write_table, write_text_lines
from logscope.sources.tables import ACCESS_LOG_COLUMNS
from logscope.streaming import jobs

REPORTS = {"hosts": True, "resources": True, "hours": True, "blocked": False}  # whether a report is a short list
REFUSED = ("second", *SITE_ORDER, "line")


def _arrived(batch: DataFrame) -> DataFrame:
    """Valid requests of both kinds, each with its log line and the day by which it is stored."""
    records, lines = batch.where("record IS NOT NULL").select("record.*"), batch.where("text IS NOT NULL").select("text.*")
    written = render_log_line(*map(F.col, ("host", "ts", "tz_offset", "method", "resource", "protocol", "status", "bytes")))
    common = ("host", "ts", "resource", "status", "bytes")
    structured = records.select(F.lit(STRUCTURED).alias("source"), F.lit("").alias("file_name"), F.col("request_id").alias("line_no"),
                                *common, written.alias("line"), F.date_format("ts", "yyyyMMdd").alias("day"))
    # Copies of a line share its file, so a line is stored by the date in the file's name, not by its own.
    day = F.regexp_extract("file_name", r"_(\d{8})T\d{6}", 1)
    text = parsed_lines(lines).where("is_valid").select(
        F.lit(TEXT).alias("source"), "file_name", "line_no", *common, F.col("record").alias("line"),
        F.when(day == "", "undated").otherwise(F.concat(F.lit("file-"), day)).alias("day"))
    return structured.unionByName(text).withColumn("t", epoch_seconds("ts"))


def _written(spark: SparkSession, store: str) -> tuple[int, str]:
    """The last batch whose four reports are complete, and their folder; -1 if there is none."""
    states = []
    for folder in (f"{store}/reports/{k}" for k in (0, 1)):
        state = read_table_or_none(spark, f"{folder}/state")
        states.append((-1 if state is None else state.first()[0], folder))
    return max(states)


def _write(spark: SparkSession, store: str, batch_id: int) -> None:
    totals = jobs.read_totals(spark, f"{store}/totals")
    part = lambda dim, name: totals.where(F.col("dim") == dim).withColumnRenamed("value", name)
    changes = stored(spark, f"{store}/changes", _changes_schema(spark))
    order = ["second", *SITE_ORDER]
    seconds = part("second", "at").select(epoch_seconds(F.col("at").cast("timestamp_ntz")).alias("t"), "hits")
    lines = {
        "hosts": reports.hosts_lines(top_k(part("host", "host"), [F.desc("hits"), "host"], 10)),
        "resources": reports.resources_lines(top_k(part("resource", "resource"), [F.desc("total_bytes"), "resource"], 10)),
        "hours": reports.hours_lines(traffic.busiest_of_seconds(seconds)),
        "blocked": number_rows(standing(changes, REFUSED), order, "number").select(F.col("number").alias("line_no"), "line"),
    }
    folder = f"{store}/reports/{batch_id % 2}"
    for name, short in REPORTS.items():
        write_text_lines(lines[name], f"{folder}/{name}.txt", ["line_no"], single_file=short)
    write_table(spark.createDataFrame([(batch_id,)], "batch long").coalesce(1), f"{folder}/state")


def _changes_schema(spark: SparkSession):
    return spark.createDataFrame([], f"second BIGINT, source STRING, file_name STRING, line_no BIGINT, line STRING, sign BIGINT, {BATCH} INT").schema


def live_reports(records: DataFrame, lines: DataFrame, store: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the reports on hosts, resources, busiest hours and refused requests current under ``store``.

    ``records`` and ``lines`` are streams of structured records and raw log lines. Copies count once, in
    whatever batch they come, and malformed lines are passed over. A batch that is repeated after a failure
    replaces its own rows. :func:`read_live_reports` reads the latest reports.
    """
    arriving = records.select(F.struct(*ACCESS_LOG_COLUMNS).alias("record")).unionByName(
        lines.select(F.struct("file_name", "line_no", "raw").alias("text")), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _written(spark, store)[0] >= batch_id:
            return  # it failed only after its reports were complete
        new = merge_new_rows(spark, _arrived(batch), f"{store}/requests", SITE_ORDER, "day", BATCH, batch_id,
                             lambda table, like: stored(spark, table, like.schema))
        jobs.add_totals(new, f"{store}/totals", batch_id)
        columns = ["host", "t", F.col("t").alias("second"), *SITE_ORDER, "resource", "status", "line"]

        def earlier(begin: int, end: int) -> DataFrame:
            known = stored(spark, f"{store}/requests", new.schema)
            near = F.col("ts").between(from_epoch_seconds(F.lit(begin)), from_epoch_seconds(F.lit(end + 1)))
            return known.where(near & (F.col(BATCH) < batch_id)).select(*columns)

        changes = refused_changes(new.select(*columns), earlier, f"{store}/lockouts", BATCH, batch_id, SITE_ORDER)
        write_table(changes.select(*REFUSED, "sign", F.lit(batch_id).alias(BATCH)), f"{store}/changes", [BATCH])
        _write(spark, store, batch_id)

    return jobs.start(arriving, handle, checkpoint, available_now)


def read_live_reports(spark: SparkSession, store: str) -> DataFrame:
    """The latest complete reports as ``report, line_no, line``; no rows before the first batch."""
    batch, folder = _written(spark, store)
    out = spark.createDataFrame([], "report STRING, line_no BIGINT, line STRING")
    for name, short in REPORTS.items() if batch >= 0 else ():
        found = reports.read_report(spark, f"{folder}/{name}.txt", short=short)
        out = out.unionByName(found.select(F.lit(name).alias("report"), "line_no", "line"))
    return out
