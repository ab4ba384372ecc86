"""Live reports equal the reports over everything that has arrived, whatever came late or twice."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from logscope.functions.text import render_log_line
from logscope.plans import ingest, lockout, rankings, reports, traffic
from logscope.sources.tables import access_log, log_lines
from logscope.streaming.jobs import file_stream
from logscope.streaming.live import live_reports, read_live_reports


def test_live_reports(spark, small_dir):
    root = tempfile.mkdtemp(prefix="logscope-live-")
    tables = {"records": access_log(spark, small_dir), "lines": log_lines(spark, small_dir)}
    key = {"records": "request_id", "lines": "line_no"}
    assert read_live_reports(spark, f"{root}/out").count() == 0
    for part in (0, 1):  # the second part comes late as a whole, and brings a third of the first once more
        for name, table in tables.items():
            number = F.pmod(F.xxhash64(key[name]), F.lit(6))
            table.where(number < 3 if part == 0 else number > 1).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
        streams = [file_stream(spark, f"{root}/{name}", table.schema) for name, table in tables.items()]
        live_reports(*streams, f"{root}/out", f"{root}/progress", available_now=True).awaitTermination()
    got = {}
    for r in read_live_reports(spark, f"{root}/out").orderBy("report", "line_no").collect():
        got.setdefault(r.report, []).append(r.line)

    req = ingest.unify_requests(spark, small_dir)
    lines = lambda df: [r.line for r in df.orderBy("line_no").collect()]
    assert got["hosts"] == lines(reports.hosts_lines(rankings.top_hosts_of(req)))
    totals = rankings.bytes_per_resource(req).orderBy(F.desc("total_bytes"), "resource").limit(10)
    assert got["resources"] == [r.resource for r in totals.collect()]
    assert got["hours"] == lines(reports.hours_lines(traffic.busiest_windows_unified(spark, small_dir)))

    refused = lockout.blocked_requests_unified(spark, small_dir).select("source", "source_key")
    written = render_log_line(*map(F.col, ("host", "ts", "tz_offset", "method", "resource", "protocol", "status", "bytes")))
    text = ingest.parse_log_lines(spark, small_dir).select(F.concat_ws(":", "file_name", "line_no").alias("source_key"), "record")
    want = req.join(refused, ["source", "source_key"]).join(text, "source_key", "left").select(
        F.date_trunc("second", "ts").alias("at"), "source", "seq", F.coalesce("record", written).alias("line"))
    assert got["blocked"] == [r.line for r in want.orderBy("at", "source", "seq").collect()] != []
