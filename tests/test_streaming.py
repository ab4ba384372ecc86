"""Stream jobs give the batch answer whatever the arrival order of records."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from logscope.plans.lockout import site_blocked
from logscope.sources.requests import distinct_requests
from logscope.sources.tables import ACCESS_LOG_COLUMNS
from logscope.streaming import jobs
from logscope.streaming.jobs import blocked_requests_stream, file_stream, ingest_log_lines_stream, read_blocked, start

SCHEMA = ("request_id long, server string, host string, ts timestamp_ntz, tz_offset string, method string, "
          "resource string, protocol string, status int, bytes long, received_at timestamp_ntz")
BASE = dt.datetime(2024, 7, 1, 12, 0, 0)
KINDS = {"F": ("/login", 401), "S": ("/login", 200), "G": ("/page", 200)}

# Made-up deliveries, each a file landing in order. Tokens: host:kind@second#id.
DELIVERIES = [
    "a:F@0#1 a:F@1#2 a:F@2#3 a:G@5#4 b:F@100#20 b:F@101#21 b:F@102#22",
    # Late: a success between the failures cancels host a's block; a copy of a:G@5 again.
    "a:S@1#5 a:G@5#4 b:G@150#23",
    # Late failures give host a a new block that covers a:G@5.
    "a:F@3#6 a:F@4#7",
    # Far later traffic and a resent copy.
    "a:G@4000#8 b:G@500#24 a:F@3#6",
]


def _rows(text: str):
    out = []
    for tok in text.split():
        host, rest = tok.split(":")
        ev, rid = rest.split("#")
        kind, sec = ev.split("@")
        resource, status = KINDS[kind]
        ts = BASE + dt.timedelta(seconds=int(sec))
        out.append((int(rid), "edge-0", host, ts, "-0400", "GET", resource, "HTTP/1.0", status, 10, ts))
    return out


def test_lockout_stream_corrects_for_late_records(spark):
    root = tempfile.mkdtemp(prefix="logscope-lockout-stream-")
    incoming = f"{root}/in"
    schema = spark.createDataFrame([], SCHEMA).schema
    for i, text in enumerate(DELIVERIES):
        spark.createDataFrame(_rows(text), SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        # Restart from the checkpoint after every delivery.
        query = blocked_requests_stream(file_stream(spark, incoming, schema), f"{root}/table", f"{root}/out",
                                        f"{root}/ck", available_now=True)
        query.awaitTermination()
        seen = spark.createDataFrame([r for t in DELIVERIES[: i + 1] for r in _rows(t)], SCHEMA)
        _, want = site_blocked(distinct_requests(seen.select(*ACCESS_LOG_COLUMNS),
                                                 ["host", "ts", "method", "resource", "status", "bytes"]))
        got = read_blocked(spark, f"{root}/out").select("request_id")
        assert sorted(r.request_id for r in got.collect()) == sorted(r.request_id for r in want.collect()), i

    final = sorted(r.request_id for r in read_blocked(spark, f"{root}/out").where(F.col("host") == "a").collect())
    assert final == [4]


def test_lines_of_undated_files_count_once(spark):
    root = tempfile.mkdtemp(prefix="logscope-undated-")
    schema = "file_name string, line_no long, raw binary"
    line = bytearray(b'host.example - - [01/Jul/2024:12:00:00 -0400] "GET /a HTTP/1.0" 200 5')  # made up for the test
    for names in (["web/access.log", "web/access_20240701T120000.log"], ["web/access.log", "web/other.log"]):
        spark.createDataFrame([(n, 1, line) for n in names], schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = file_stream(spark, f"{root}/in", spark.createDataFrame([], schema).schema)
        ingest_log_lines_stream(stream, f"{root}/table", f"{root}/ck", available_now=True).awaitTermination()
    got = sorted(r.file_name for r in spark.read.parquet(f"{root}/table").select("file_name").collect())
    assert got == ["web/access.log", "web/access_20240701T120000.log", "web/other.log"]


def test_a_delivery_of_many_files_is_one_batch(spark):
    root = tempfile.mkdtemp(prefix="logscope-delivery-")
    spark.range(0, 60, 1, 6).write.parquet(f"{root}/in")
    seen = []
    stream = file_stream(spark, f"{root}/in", spark.range(1).schema, files_per_batch=None)
    query = start(stream, lambda batch, number: seen.append(batch.count()), f"{root}/progress", available_now=True)
    query.awaitTermination()
    assert seen == [60]


def test_lines_delivered_again_are_not_parsed_again(spark, monkeypatch):
    root, parsed = tempfile.mkdtemp(prefix="logscope-lines-stream-"), []
    parse = jobs.parse_records
    monkeypatch.setattr(jobs, "parse_records", lambda rows: parsed.append(rows.count()) or parse(rows))
    schema = "file_name string, line_no long, raw binary"
    for numbers in (range(5), range(3, 9)):  # made-up lines, two of them delivered twice
        rows = [("a_20240701T000000.log", i, b"h - - [01/Jul/2024:00:00:00 -0400] \"GET / HTTP/1.0\" 200 1") for i in numbers]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = file_stream(spark, f"{root}/in", spark.createDataFrame([], schema).schema)
        ingest_log_lines_stream(stream, f"{root}/table", f"{root}/ck", available_now=True).awaitTermination()
    assert parsed == [5, 4]
    assert spark.read.parquet(f"{root}/table").where("is_valid").count() == 9


def test_totals_write_each_second_out_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(jobs, "write_table", lambda rows, *_: written.append(rows))
    ts = dt.datetime(2024, 7, 1, 12)
    new = spark.createDataFrame([("h", "/a", ts, 5), ("h", "/b", ts, None)], "host string, resource string, ts timestamp_ntz, bytes long")
    jobs.add_totals(new, "unused", 0)
    assert sorted(tuple(r) for r in written[0].drop("batch").collect()) == [
        ("host", "h", 2, 5), ("resource", "/a", 1, 5), ("resource", "/b", 1, 0), ("second", "2024-07-01 12:00:00", 2, 5)]
    assert "explode" not in written[0]._jdf.queryExecution().optimizedPlan().toString()  # it would copy each request
