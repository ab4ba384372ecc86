"""Decoding and parsing of raw log lines."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from logscope.sources.requests import decoded_lines, parsed_lines

# Made-up log lines in the common log format, one feature each.
GOOD = 'dial-7.example.net - - [23/Mar/2021:17:45:09 -0400] "HEAD /tide/tables.txt HTTP/1.1" 206 88213'


def _parse(spark, lines: list[bytes]):
    df = spark.createDataFrame([("f.log", i + 1, raw) for i, raw in enumerate(lines)],
                               "file_name string, line_no long, raw binary")
    return {r.line_no: r for r in parsed_lines(df).collect()}


def _one(spark, line: str):
    return _parse(spark, [line.encode("cp1252")])[1]


def test_well_formed_line(spark):
    r = _one(spark, GOOD)
    assert r.is_valid
    assert (r.host, r.ts, r.tz_offset) == ("dial-7.example.net", dt.datetime(2021, 3, 23, 17, 45, 9), "-0400")
    assert (r.method, r.resource, r.protocol, r.status, r.bytes) == ("HEAD", "/tide/tables.txt", "HTTP/1.1", 206, 88213)
    assert r.record == GOOD


@pytest.mark.parametrize("line,field,value", [
    ('a - - [01/Jul/1995:00:00:01 -400] "GET / HTTP/1.0" 200 1', "tz_offset", "-400"),
    ('a - - [01/Jul/1995:00:00:01 -0400] "GET / HTTP/1.0" 200 -', "bytes", None),
    ('a - - [01/Jul/1995:00:00:01 -0400] "GET / HTTP/1.0" 200 12x', "bytes", None),
    ('a - - [01/Jul/1995:00:00:01 -0400] "GET /old.html" 200 1', "resource", "/old.html"),
    ('a - - [01/Jul/1995:00:00:01 -0400] "GET /old.html" 200 1', "protocol", None),
    ('a - - [01/Jul/1995:00:00:01 -0400] "GET /a b.html HTTP/1.0" 200 1', "resource", "/a b.html"),
    ('a - - [01/Jul/1995:00:00:01 -0400] "GET /q[1].html HTTP/1.0" 200 1', "resource", "/q[1].html"),
    ('a - - [01/Jul/1995:00:00:01 -0400] "" 200 1', "resource", ""),
    ('a - - [01/Jul/1995:00:00:01 -0400] "" 200 1', "method", None),
    ('a - - [01/Jul/1995:00:00:01 -0400] "HTTP/1.0" 200 1', "protocol", None),
    ('a - - [01/Jul/1995:00:00:01 -0400] "HTTP/1.0" 200 1', "method", "HTTP/1.0"),
    ('a - - [01/Jul/1995:00:00:01 -0400] "GET  /x  HTTP/1.1 " 200 1', "resource", "/x"),
    ('a - - [01/Jul/1995:00:00:01 -0400] "GET /x HTTP/1.0" 200 1   ', "bytes", 1),
    ('a - - [01/Jul/1995:00:00:01 -0400] "GET /a "quoted" b HTTP/1.0" 200 1', "resource", '/a "quoted" b'),
])
def test_fields(spark, line, field, value):
    r = _one(spark, line)
    assert r.is_valid
    assert getattr(r, field) == value


@pytest.mark.parametrize("line", [
    "", "   ", "garbage",
    'a - - [32/Jul/1995:00:00:01 -0400] "GET / HTTP/1.0" 200 1',
    'a - - [30/Feb/1995:00:00:01 -0400] "GET / HTTP/1.0" 200 1',
    'a - - [01/Jul/1995:24:00:00 -0400] "GET / HTTP/1.0" 200 1',
    'a - - [01/Jul/1995:23:59:60 -0400] "GET / HTTP/1.0" 200 1',
    'a - - [01/JUL/1995:00:00:01 -0400] "GET / HTTP/1.0" 200 1',
    'a - - [01/Jul/1995:00:00:01 -0400 "GET / HTTP/1.0" 200 1',
    'a - - [01/Jul/1995:00:00:01 -0400] "GET / HTTP/1.0" 2000 1',
    'a - - [01/Jul/1995:00:0',
])
def test_malformed_lines_are_flagged(spark, line):
    r = _one(spark, line)
    assert r.is_valid is False
    assert r.host is None and r.ts is None and r.status is None
    assert r.record == line


def test_windows_1252_bytes(spark):
    raw = bytes(range(0x20, 0x7F)) + bytes(range(0x80, 0x100))
    df = spark.createDataFrame([("f", 1, raw)], "file_name string, line_no long, raw binary")
    line = decoded_lines(df).collect()[0].record
    assert line == raw.decode("cp1252", errors="ignore")
    assert len(line) == len(raw) - 5


def test_repeated_deliveries_collapse(spark):
    df = spark.createDataFrame([("f.log", 7, GOOD.encode())] * 2, "file_name string, line_no long, raw binary")
    assert parsed_lines(df).count() == 1


def test_long_query_strings_parse_quickly(spark):
    # A made-up search path of 20,000 characters, as crawlers send.
    path = "/cgi-bin/search?q=" + "+".join(["rover"] * 3300)
    line = f'h - - [01/Jul/1995:00:00:01 -0400] "GET {path} HTTP/1.0" 200 5'
    r = _parse(spark, [line.encode()] * 200)[1]
    assert r.resource == path


LINE_RE = re.compile(
    r"(\S+) \S+ \S+ \[(\d{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/(\d{4}):(\d{2}):(\d{2}):(\d{2}) "
    r'([+-]\d{3,4})\] "(.*)" (\d{3}) ([^ \t]+)[ \t]*', re.ASCII | re.DOTALL)


def parse_python(line: str):
    """An independent reading of the line rule with Python's re module."""
    m = LINE_RE.fullmatch(line)
    if not m:
        return None
    host, day, mon, year, hh, mm, ss, off, req, status, size = m.groups()
    try:
        ts = dt.datetime(int(year), MONTHS.index(mon) + 1, int(day), int(hh), int(mm), int(ss))
    except ValueError:
        return None
    words = re.split(r"[ \t]+", req.strip(" \t")) if req.strip(" \t") else []
    method = words[0] if words else None
    protocol = words[-1] if len(words) >= 2 and words[-1].startswith("HTTP/") else None
    text = req.strip(" \t")
    middle = text[len(method):] if method else ""
    if protocol:
        middle = middle[: len(middle) - len(protocol)]
    size_n = int(size) if size.isdigit() and size.isascii() and int(size) < 2**63 else None
    return (host, ts, off, method, middle.strip(" \t"), protocol, int(status), size_n)


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_parse_matches_python_reading(spark, request, data):
    from logscope.sources.tables import log_lines
    lines = log_lines(spark, request.getfixturevalue(data))
    got = {(r.file_name, r.line_no): r for r in parsed_lines(lines).collect()}
    for r in lines.collect():
        text = bytes(r.raw).decode("cp1252", errors="ignore")
        want = parse_python(text)
        row = got[(r.file_name, r.line_no)]
        assert row.record == text
        if want is None:
            assert row.is_valid is False, text
        else:
            assert row.is_valid, text
            assert (row.host, row.ts, row.tz_offset, row.method, row.resource, row.protocol, row.status,
                    row.bytes) == want, text


@pytest.mark.parametrize("line", [
    GOOD + "\r",
    GOOD + "\n",
    GOOD.replace('/tide/tables', '/tide/ta\rbles'),
])
def test_line_terminators(spark, line):
    # Made-up lines with stray carriage returns or newlines.
    r = _one(spark, line)
    assert r.is_valid
    if line.endswith(("\r", "\n")):
        # The terminator is part of a blank-free size token that is not a number.
        assert r.bytes is None
    else:
        assert r.resource == "/tide/ta\rbles.txt"


def test_filters_stay_out_of_the_parsing(spark):
    df = spark.createDataFrame([("f.log", 1, GOOD.encode())], "file_name string, line_no long, raw binary")
    kept = parsed_lines(df).where("is_valid AND method = 'HEAD' AND resource LIKE '/tide%' AND status = 206")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if re.match(r"\W*Filter ", line)]
    assert filters and not any("split(" in line or "RLIKE(" in line for line in filters)
    assert [r.host for r in kept.collect()] == ["dial-7.example.net"]
