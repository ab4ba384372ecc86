"""Reports over all servers and the short text reports, against plain Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from logscope.plans import ingest, rankings, reports, traffic
from logscope.sources.requests import distinct_requests
from logscope.sources.tables import access_log

EPOCH = dt.datetime(1970, 1, 1)


def _seconds(rows) -> list[int]:
    return [int((r.ts - EPOCH).total_seconds()) for r in rows]


def _busiest(seconds: list[int]) -> list[tuple]:
    """The ten best starts of an hour among all seconds from first to last."""
    low, high = min(seconds), max(seconds)
    total = np.concatenate([[0], np.cumsum(np.bincount(np.array(seconds) - low, minlength=high - low + 3_601))])
    hits = total[3_600:3_600 + high - low + 1] - total[:high - low + 1]
    best = np.lexsort((np.arange(len(hits)), -hits))[:10]
    return [(EPOCH + dt.timedelta(seconds=low + int(s)), int(hits[s])) for s in best]


def _top(counts: Counter) -> list[tuple]:
    return sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:10]


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_reports_over_all_servers(spark, data_dir):
    rows = ingest.unify_requests(spark, data_dir).select("host", "ts").collect()
    hosts = rankings.unified_top_hosts(spark, data_dir).orderBy("rank").collect()
    assert [(r.host, r.hits) for r in hosts] == _top(Counter(r.host for r in rows))
    windows = traffic.busiest_windows_unified(spark, data_dir).orderBy("rank").collect()
    assert [(r.window_start, r.hits) for r in windows] == _busiest(_seconds(rows))


def test_short_reports(spark, data_dir):
    rows = distinct_requests(access_log(spark, data_dir), ["host", "resource", "bytes"]).collect()
    lines = lambda report: [r.line for r in report(spark, data_dir).orderBy("line_no").collect()]
    assert lines(reports.hosts_report) == [f"{h},{n}" for h, n in _top(Counter(r.host for r in rows))]
    sizes = Counter()
    for r in rows:
        sizes[r.resource] += r.bytes or 0
    assert lines(reports.resources_report) == [name for name, _ in _top(sizes)]
    assert lines(reports.hours_report) == [f"{s:%d/%b/%Y:%H:%M:%S} -0400,{n}" for s, n in _busiest(_seconds(rows))]
