"""Cases that ordinary logs rarely show: lockouts over midnight, flat traffic, equal file names, empty tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from logscope.plans import ingest, lockout, reports, sketches
from logscope.sources.logfiles import read_log, read_log_stream


def _log(spark, small_dir, rows: list[tuple]) -> str:
    """A data folder whose ``access_log`` has these made-up rows of host, time, resource and status."""
    folder = tempfile.mkdtemp(prefix="logscope-edges-")
    schema = spark.read.parquet(os.path.join(small_dir, "access_log.parquet")).schema
    full = [{"request_id": i, "server": "s", "host": host, "ts": ts, "tz_offset": "-0400", "method": "GET", "resource": resource,
             "protocol": "HTTP/1.0", "status": status, "bytes": 1, "received_at": ts} for i, (host, ts, resource, status) in enumerate(rows)]
    spark.createDataFrame([tuple(r[c] for c in schema.names) for r in full], schema).write.parquet(f"{folder}/access_log.parquet")
    return folder


def test_daily_log_keeps_a_lockout_over_midnight(spark, small_dir):
    night, noon = dt.datetime(2024, 7, 1, 23, 58), dt.datetime(2024, 7, 2, 12)
    after = lambda start, s, *rest: ("h", start + dt.timedelta(seconds=s), *rest)
    rows = [after(start, s, "/login", 401) for start in (night, noon) for s in (0, 2, 4)]
    rows += [after(night, 60, "/a", 200), after(night, 180, "/b", 200), after(noon, 60, "/c", 200), after(noon, 900, "/d", 200)]
    folder = _log(spark, small_dir, rows)
    want = {r.request_id for r in reports.blocked_report(spark, folder).collect()}
    assert want == {6, 7, 8}
    assert {r.request_id for r in reports.blocked_log_daily_append(spark, folder).collect()} == want


def test_daily_log_forgets_lines_that_a_rerun_no_longer_refuses(spark, small_dir):
    now = dt.datetime(2024, 7, 1, 12)
    tries = [("h", now + dt.timedelta(seconds=s), "/login", 401) for s in (0, 2, 4)]
    later = ("h", now + dt.timedelta(seconds=60), "/a", 200)
    out = tempfile.mkdtemp(prefix="logscope-edges-")
    refused = [reports.blocked_log_daily_append(spark, _log(spark, small_dir, rows), out).count() for rows in ([*tries, later], [*tries[:2], later])]
    assert refused == [1, 0]


def test_breaches_end_a_run_of_failures(spark, small_dir):
    now = dt.datetime(2024, 7, 1, 23, 59)
    fail, success = ("/login", 401), ("/login", 200)
    # Made-up logins: slow guesses over midnight that succeed, two failures only, then fast guesses that the lockout stops.
    tries = [(0, fail), (40, fail), (80, fail), (120, success), (200, fail), (210, fail), (250, success),
             (1000, fail), (1001, fail), (1002, fail), (1003, fail), (1004, success)]
    folder = _log(spark, small_dir, [("h", now + dt.timedelta(seconds=s), *what) for s, what in tries])
    spark.read.parquet(os.path.join(small_dir, "log_lines.parquet")).limit(0).write.parquet(f"{folder}/log_lines.parquet")
    got = lockout.possible_breaches(spark, folder).orderBy("ts").collect()
    at = lambda s: now + dt.timedelta(seconds=s)
    assert [tuple(r) for r in got] == [("structured", "3", "h", at(120), at(0), 3, 0, False),
                                       ("structured", "11", "h", at(1004), at(1000), 4, 1, True)]


def test_flat_traffic_still_has_top_hosts(spark, small_dir):
    now = dt.datetime(2024, 7, 1)
    folder = _log(spark, small_dir, [(f"host{i % 20_000}", now, "/", 200) for i in range(40_000)])
    got = sketches.approx_top_hosts(spark, folder).collect()
    assert len(got) == 10 and {r.est_hits for r in got} == {2}


def test_equal_file_names_of_two_servers_stay_apart(spark):
    folder = tempfile.mkdtemp(prefix="logscope-edges-")
    for server in ("edge-1", "edge-2"):
        os.makedirs(f"{folder}/{server}")
        with open(f"{folder}/{server}/access.log", "w") as file:
            file.write("x\n")
    both = {"edge-1/access.log", "edge-2/access.log"}
    assert {r.file_name for r in read_log(spark, f"{folder}/*").collect()} == both
    assert {r.file_name for r in read_log(spark, f"{folder}/edge-1").collect()} == {"access.log"}
    query = read_log_stream(spark, f"{folder}/*").writeStream.format("memory").queryName("names").trigger(availableNow=True).start()
    query.awaitTermination()
    assert {r.file_name for r in spark.table("names").collect()} == both


@pytest.mark.parametrize("job", [ingest.parse_log_lines, ingest.ingest_access_log, ingest.upsert_access_log, ingest.unify_requests])
def test_empty_tables_give_empty_results(spark, small_dir, job):
    folder = tempfile.mkdtemp(prefix="logscope-edges-")
    for table in ("access_log", "log_lines"):
        spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")).limit(0).write.parquet(f"{folder}/{table}.parquet")
    assert job(spark, folder).count() == 0
