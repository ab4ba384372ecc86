"""Reading raw text log files: exact bytes, per-file line numbers, streams."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from logscope.plans.reports import read_report, write_reports_of
from logscope.sources.logfiles import read_log, read_log_stream
from logscope.sources.requests import parsed_lines
from logscope.streaming.jobs import ingest_log_lines_stream

# Made-up log lines; one carries Windows-1252 bytes that are not UTF-8.
LINES = [
    b'h1 - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 10',
    b'h2 - - [01/Jul/1995:00:00:02 -0400] "GET /caf\xe9 HTTP/1.0" 200 -',
    b"garbage \x81\x9d",
    b"",
]


def _write_logs(folder: str, copies: int) -> dict[str, list[bytes]]:
    files = {}
    for i in range(2):
        body = [LINES[j % len(LINES)] + b" %d" % j if j % len(LINES) != 3 else b"" for j in range(copies)]
        name = f"access_{i}.log"
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"\n".join(body) + b"\n")
        files[name] = body
    return files


def test_read_log_numbers_lines_across_splits(spark: SparkSession):
    folder = tempfile.mkdtemp(prefix="logscope-logs-")
    files = _write_logs(folder, 3000)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_log(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r.file_name, r.line_no): bytes(r.raw) for r in rows}
    want = {(name, i + 1): line for name, body in files.items() for i, line in enumerate(body)}
    assert got == want


def test_parsed_log_files(spark: SparkSession):
    folder = tempfile.mkdtemp(prefix="logscope-logs-")
    with open(os.path.join(folder, "access.log"), "wb") as f:
        f.write(b"\n".join(LINES) + b"\n")
    name = "access.log"
    parsed = {(r.file_name, r.line_no): r for r in parsed_lines(read_log(spark, folder)).collect()}
    assert sorted(parsed) == [(name, i) for i in range(1, 5)]
    assert parsed[(name, 2)].resource == "/café"
    assert parsed[(name, 2)].bytes is None
    assert parsed[(name, 3)].record == "garbage "
    assert parsed[(name, 3)].is_valid is False
    assert parsed[(name, 4)].record == ""


@pytest.mark.parametrize("end", [b"\r\n", b"\n", b"\r"])
def test_line_endings(spark: SparkSession, end: bytes):
    folder = tempfile.mkdtemp(prefix="logscope-logs-")
    for name, last in (("closed.log", end), ("open.log", b""), ("empty.log", None)):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"" if last is None else end.join([*LINES[:2], b"", LINES[0]]) + last)
    want = sorted((name, i + 1, line) for name in ("closed.log", "open.log")
                  for i, line in enumerate([*LINES[:2], b"", LINES[0]]))
    assert sorted((r.file_name, r.line_no, bytes(r.raw)) for r in read_log(spark, folder).collect()) == want
    table = f"{folder}-table"
    ingest_log_lines_stream(read_log_stream(spark, folder), table, f"{folder}-ck", available_now=True).awaitTermination()
    got = spark.read.parquet(table).select("file_name", "line_no", "record", "bytes").collect()
    assert sorted((r.file_name, r.line_no) for r in got) == [w[:2] for w in want]
    assert {r.bytes for r in got if r.line_no in (1, 4)} == {10}


@pytest.mark.parametrize("end", ["\r\n", "\n"])
def test_reports_from_a_log_file(spark: SparkSession, end: str):
    # Made-up visits within 15 seconds: one host keeps failing to log in.
    login, page, old = '"POST /login HTTP/1.0" 401 1500', '"GET /maps/ HTTP/1.0" 200 4000', '"GET /maps/old.html HTTP/1.0" 304 0'
    visits = [(1, "h-guess", login), (6, "h-once", page), (9, "h-guess", login), (11, "h-reader", old), (12, "h-guess", login),
              (13, "h-guess", login), (14, "h-guess", login), (14, "h-reader", page), (15, "h-reader", old), (15, "h-guess", login)]
    lines = [f"{host} - - [01/Jul/1995:00:00:{s:02d} -0400] {what}" for s, host, what in visits]
    folder = tempfile.mkdtemp(prefix="logscope-logs-")
    with open(os.path.join(folder, "log.txt"), "wb") as f:
        f.write(end.join(lines).encode())
    out = f"{folder}-reports"
    write_reports_of(read_log(spark, folder), out)

    def written(name: str) -> list[str]:
        return [r.line for r in read_report(spark, f"{out}/{name}.txt", short=True).orderBy("line_no").collect()]
    assert written("hosts") == ["h-guess,6", "h-reader,3", "h-once,1"]
    assert written("resources") == ["/login", "/maps/", "/maps/old.html"]
    assert written("hours") == [f"01/Jul/1995:00:00:{s:02d} -0400,{n}" for s, n in enumerate([10, 9, 9, 9, 9, 9, 8, 8, 8, 7], 1)]
    assert written("blocked") == [lines[5], lines[6], lines[9]]


def test_log_stream_equals_batch(spark: SparkSession):
    root = tempfile.mkdtemp(prefix="logscope-stream-")
    incoming, table, checkpoint = f"{root}/in", f"{root}/table", f"{root}/ck"
    os.makedirs(incoming)
    _write_logs(incoming, 50)
    query = ingest_log_lines_stream(read_log_stream(spark, incoming), table, checkpoint, available_now=True)
    query.awaitTermination()
    got = spark.read.parquet(table).select("file_name", "line_no", "record", "is_valid")
    want = parsed_lines(read_log(spark, incoming)).select("file_name", "line_no", "record", "is_valid")
    assert sorted(got.collect()) == sorted(want.collect())


def test_servers_with_equal_dated_folders_and_names_lose_no_line(spark: SparkSession):
    root = tempfile.mkdtemp(prefix="logscope servers-")
    for server, line in (("edge-1", LINES[0]), ("edge-2", LINES[0]), ("edge 3", LINES[1])):
        os.makedirs(f"{root}/{server}/2024-07-01")
        with open(f"{root}/{server}/2024-07-01/access.log", "wb") as f:
            f.write(line + b"\n")
    want = [(f"{server}/2024-07-01/access.log", 1) for server in ("edge 3", "edge-1", "edge-2")]
    names = lambda rows: sorted((r.file_name, r.line_no) for r in rows.select("file_name", "line_no").collect())
    for path in (root, f"{root}/*", f"{root}/*/2024-07-01"):
        assert names(parsed_lines(read_log(spark, path)).where("is_valid")) == want
    table = f"{root}-table"
    ingest_log_lines_stream(read_log_stream(spark, f"{root}/*/*"), table, f"{root}-ck", available_now=True).awaitTermination()
    assert names(spark.read.parquet(table)) == want
    assert names(read_log(spark, f"{root}/edge-1/2024-07-01/access.log")) == [("access.log", 1)]
