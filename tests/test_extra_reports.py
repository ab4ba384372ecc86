"""The further reports of text logs and the delay of lockouts, against plain Python versions."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from logscope.plans import lockout, reports
from logscope.sources.requests import text_requests
from logscope.sources.tables import access_log, log_lines
from tests.helpers import duck, sql_rows


def _requests(spark, data_dir):
    rows = [r.asDict() for r in text_requests(log_lines(spark, data_dir)).collect()]
    return sorted(rows, key=lambda r: (r["t"], r["file_name"].encode(), r["line_no"]))


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_extra_reports(spark, request, data):
    data_dir = request.getfixturevalue(data)
    out_dir = tempfile.mkdtemp(prefix="logscope-extra-") + "/reports"
    got: dict[str, list] = {}
    for r in reports.write_extra_reports(spark, data_dir, out_dir).orderBy("report", "line_no").collect():
        got.setdefault(r.report, []).append(r.line)
        assert r.line_no == len(got[r.report])
    rows = _requests(spark, data_dir)
    failed: dict[str, list] = {}
    triggers = []
    for r in rows:
        if r["status"] == 401:
            failed.setdefault(r["host"], []).append(r["t"])
    for r in rows:
        if r["status"] == 401 and sum(r["t"] - 20 < t <= r["t"] for t in failed[r["host"]]) >= 3:
            triggers.append(r)
    after = [r["record"] for x in triggers for r in rows if r["host"] == x["host"] and 1 <= r["t"] - x["t"] <= 300]
    context = [r["record"] for x in triggers for lo, hi in ((-20, 0), (0, 300)) for r in rows if lo <= r["t"] - x["t"] <= hi]
    assert got.get("blocked_by_trigger", []) == after
    assert got.get("trigger_context", []) == context

    sized: dict[str, int] = {}
    hours: dict[str, int] = {}
    for r in rows:
        sized[r["resource"]] = sized.get(r["resource"], 0) + (r["bytes"] is not None)
        hour = r["ts"].replace(minute=0, second=0)
        hours[hour] = hours.get(hour, 0) + (r["bytes"] or 0)
    top = sorted(sized.items(), key=lambda x: (-x[1], x[0].encode()))[:10]
    assert got["resource_hits"] == [f"{k},{n}" for k, n in top]
    top = sorted(hours.items(), key=lambda x: (-x[1], x[0]))[:10]
    assert got["hourly_bandwidth"] == [f"{k:%d/%b/%Y:%H:%M:%S} -0400,{n}" for k, n in top]
    per_row, last, begin = [], {}, 0
    for i, r in enumerate(rows):
        while rows[begin]["t"] <= r["t"] - 3600:
            begin += 1
        inside = rows[begin:i + 1]
        per_row.append((-sum(x["bytes"] is not None for x in inside), i, r))
        last[r["ts"]] = sum(x["bytes"] or 0 for x in inside)
    assert got["busiest_sized_windows_per_row"] == [f"{r['ts']:%d/%b/%Y:%H:%M:%S} -0400,{-n}" for n, _, r in sorted(per_row, key=lambda x: x[:2])[:10]]
    top = sorted(last.items(), key=lambda x: (-x[1], x[0]))[:10]
    assert got["rolling_bandwidth"] == [f"{k:%d/%b/%Y:%H:%M:%S} -0400,{n}" for k, n in top]
    (part,) = glob.glob(f"{out_dir}/resource_hits.txt/part-*")
    with open(part, encoding="utf-8", newline="") as file:
        assert file.read() == "".join(f"{line}\n" for line in got["resource_hits"])


@pytest.mark.parametrize("around", [(20, 300), (0, 7), (90, 0)])
def test_context_of_triggers_on_the_odd_log(spark, odd_dir, around):
    before, after = around
    sql = lockout.TRIGGER_CONTEXT_SQL.replace("t - 20", f"t - {before}").replace("t + 300", f"t + {after}")
    got = [tuple(r) for r in lockout.trigger_context(spark, odd_dir, before, after).collect()]
    assert sorted(got, key=repr) == sorted(sql_rows(duck(odd_dir), sql), key=repr)


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_lockouts_are_known_when_their_failures_have_arrived(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = {r.request_id: r for r in access_log(spark, data_dir).collect()}
    want = {}
    by_host: dict[str, list] = {}
    for r in sorted(rows.values(), key=lambda r: (r.ts, r.request_id)):
        by_host.setdefault(r.host, []).append(r)
    for host, requests in by_host.items():
        remembered, current = [], None
        for r in requests:
            if current and (r.ts - current["ts"]).total_seconds() <= 300:
                current["refused"].append(r)
            elif r.resource == "/login" and r.status == 401:
                remembered = [x for x in remembered if (r.ts - x.ts).total_seconds() < 20] + [r]
                if len(remembered) == 3:
                    current = {"ts": r.ts, "host": host, "known": max(x.received_at for x in remembered), "refused": []}
                    want[r.request_id], remembered = current, []
            elif r.resource == "/login" and r.status == 200:
                remembered = []
    got = {r.trigger_request_id: tuple(r)[1:] for r in lockout.lockout_detection_delay(spark, data_dir).collect()}
    assert got == {k: (v["host"], v["ts"], v["known"], len(v["refused"]), sum(r.ts < v["known"] for r in v["refused"]))
                   for k, v in want.items()}
    assert got


def test_repeated_ranges_are_stored_once_and_come_in_order(spark, monkeypatch):
    monkeypatch.setattr(reports, "RUN", 8)
    monkeypatch.setattr(reports, "BLOCK_LINES", 64)
    texts = spark.range(100).select(F.col("id").alias("_g"), F.concat(F.lit("line "), "id").alias("line"))
    # Ranges that overlap, cross blocks and hours, and hold a single text.
    ranges = [(k * 500, k, min(k + 60, 99)) for k in range(0, 100, 3)] + [(60_000, 99, 99)]
    got = reports.lines_of_ranges(texts, spark.createDataFrame(ranges, "trigger_t long, lo long, hi long"), ["trigger_t"])
    expected = [f"line {g}" for _, lo, hi in ranges for g in range(lo, hi + 1)]
    assert [tuple(r) for r in got.collect()] == list(enumerate(expected, 1))  # as it is written, without a sort
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan
