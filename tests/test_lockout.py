"""The lockout rules on hand-worked cases and against a plain Python walk."""

from __future__ import annotations

import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from logscope.functions.timecols import from_epoch_seconds
from logscope.operators import lockout as lk
from logscope.plans.lockout import rolling_blocked, site_blocked
from logscope.sources.requests import distinct_requests
from logscope.sources.tables import access_log

# Made-up request sequences. F: failed login, S: successful login,
# G: ordinary request, X: a 401 on another path. The number is the second;
# an optional "b:" prefix names another host. Parameters: 3 failures, 20 s, 300 s.
KINDS = {"F": ("/login", 401), "S": ("/login", 200), "G": ("/page", 200), "X": ("/other", 401)}

CASES = {
    "L1": ("F0 F5 F8 G8 G9 G308 G309", "G8 G9 G308", "G9 G308", "G9 G308"),
    "L2": ("F0 F1 S2 F3 G4", "", "G4", "G4"),
    "L3": ("F0 b:F1 c:F2 c:G3", "", "", "c:G3"),
    "L4": ("F0 F1 F2 F100 F101 F102 G350", "F100 F101 F102", "F100 F101 F102 G350", "F100 F101 F102 G350"),
    "L5": ("F0 F10 F20 G21", "", "", ""),
    "L6": ("F0 F10 F19 G21", "G21", "G21", "G21"),
    "L7": ("F0 F15 F25 F30 G31", "G31", "G31", "G31"),
    "L8": ("X0 X1 X2 G3", "", "G3", "G3"),
    "L9": ("F0 G1 F2 F3 G4", "G4", "G4", "G4"),
    "L10": ("F0 b:F0 c:F0 G1 c:G1", "", "", "c:G1"),
    "L11": ("F0 F1 F2 S60", "S60", "S60", "S60"),
    "L12": ("F0 F1 F2 G3 G3", "G3 G3", "G3 G3", "G3 G3"),
}


def _events(text: str) -> list[tuple]:
    rows = []
    for i, tok in enumerate(text.split()):
        host, _, ev = tok.rpartition(":")
        resource, status = KINDS[ev[0]]
        rows.append((i + 1, host or "a", int(ev[1:]), resource, status, f"{host or 'a'}:{ev}"))
    return rows


def _frame(spark, text):
    df = spark.createDataFrame(_events(text), "request_id long, host string, t long, resource string, status int, "
                                              "label string")
    return df.withColumn("ts", from_epoch_seconds("t"))


def _labels(df) -> list[str]:
    return sorted(r.label.removeprefix("a:") for r in df.select("label").collect())


def _want(cell: str) -> list[str]:
    return sorted(cell.split())


@pytest.mark.parametrize("name", sorted(CASES))
def test_site_rule_cases(spark, name):
    text, site, rolling_host, rolling_global = CASES[name]
    req = _frame(spark, text)
    _, blocked = site_blocked(req)
    assert _labels(blocked) == _want(site)
    assert _labels(rolling_blocked(req, "host")) == _want(rolling_host)
    assert _labels(rolling_blocked(req, "global")) == _want(rolling_global)


def walk_python(rows, failures=3, window=20, block=300):
    """The lockout rules applied row by row; returns blocked request ids."""
    by_host = {}
    for r in sorted(rows, key=lambda r: (r["t"], r["request_id"])):
        by_host.setdefault(r["host"], []).append(r)
    blocked = set()
    for host_rows in by_host.values():
        remembered, until = deque(), None
        for r in host_rows:
            t = r["t"]
            if until is not None and t <= until:
                blocked.add(r["request_id"])
                continue
            if r["resource"] == "/login" and r["status"] == 401:
                while remembered and remembered[0] <= t - window:
                    remembered.popleft()
                remembered.append(t)
                if len(remembered) >= failures:
                    until = t + block
                    remembered.clear()
            elif r["resource"] == "/login" and r["status"] == 200:
                remembered.clear()
    return blocked


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("rule", [(3, 20, 300), (3, 86_400, 86_400), (2, 600, 3600)])
def test_site_rule_matches_python_walk(spark, request, data, rule):
    failures, window, block = rule
    req = distinct_requests(access_log(spark, request.getfixturevalue(data)), ["host", "resource", "status"])
    rows = [r.asDict() for r in req.select("request_id", "host", "t", "resource", "status").collect()]
    want = walk_python(rows, failures, window, block)
    _, blocked = site_blocked(req, failures=failures, window=window, block=block)
    got = {r.request_id for r in blocked.select("request_id").collect()}
    assert got == want


def test_bursts_far_apart(spark):
    text = "F0 F1 F2 G5 F1000 F1001 F1002 G1003"
    _, blocked = site_blocked(_frame(spark, text))
    assert _labels(blocked) == ["G1003", "G5"]


def test_ties_within_a_second_follow_the_order_key(spark):
    req = _frame(spark, "F0 F0 F0 G0 G0").withColumn("request_id", -F.col("request_id"))
    _, blocked = site_blocked(req)
    # In request-id order the G rows come first, so nothing after the trigger is in second 0.
    assert _labels(blocked) == []


def test_walk_in_small_batches(spark, small_dir):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        req = distinct_requests(access_log(spark, small_dir), ["host", "resource", "status"])
        rows = [r.asDict() for r in req.select("request_id", "host", "t", "resource", "status").collect()]
        for failures, window, block in [(3, 20, 300), (2, 600, 3600), (3, 86_400, 86_400)]:
            _, blocked = site_blocked(req, failures=failures, window=window, block=block)
            got = {r.request_id for r in blocked.select("request_id").collect()}
            assert got == walk_python(rows, failures, window, block)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


@pytest.mark.parametrize("rule", [(3, 20, 300), (2, 45, 7), (1, 5, 90), (4, 100, 2_000)])
def test_a_host_that_fails_for_days_is_walked_in_slices(spark, monkeypatch, rule):
    failures, window, block = rule
    monkeypatch.setattr(lk, "SLICE_SECONDS", 60)
    rng, rows, t = random.Random(failures), [], 0
    for i in range(6_000):  # made-up logins without a quiet moment, most of them failures
        t += rng.choice([0, 1, 2, 3, 9, 14])
        rows.append({"request_id": rng.randrange(10**6) * 10_000 + i, "host": "busy" if rng.random() < 0.9 else "other", "t": t,
                     "resource": "/login", "status": 200 if rng.random() < 0.08 else 401})
    req = spark.createDataFrame([tuple(r.values()) for r in rows], "request_id long, host string, t long, resource string, status int")
    held = []
    step = lk._in_arrow
    monkeypatch.setattr(lk, "_in_arrow", lambda df, what, *a, **k: held.append(df) or step(df, what, *a, **k))
    _, blocked = site_blocked(req, failures=failures, window=window, block=block)
    assert {r.request_id for r in blocked.select("request_id").collect()} == walk_python(rows, failures, window, block)
    # No group holds more than a slice and the window before it.
    longest = held[0].select(F.max(F.array_max("logins.t") - F.array_min("logins.t"))).first()[0]
    assert longest < max(60, window) + window


def test_the_log_is_read_twice(spark, small_dir):
    from logscope.plans.lockout import blocked_requests
    plan = blocked_requests(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1  # the other scan, of logins alone, ended in a checkpoint
