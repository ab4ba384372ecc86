"""Jobs without reference SQL, checked against exact or row-by-row versions."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict, deque

import pytest

from logscope.plans import ingest, lockout, reports, sketches
from logscope.sources.requests import distinct_requests, parsed_lines
from logscope.sources.tables import access_log, lockout_policies, log_lines


def _requests(spark, data_dir, cols=("host", "ts", "tz_offset", "method", "resource", "protocol", "status",
                                     "bytes")):
    return [r.asDict() for r in distinct_requests(access_log(spark, data_dir), list(cols)).collect()]


def walk(rows, failures=3, window=20, block=300, path="/login", fail=401, ok=200):
    """Row-by-row lockout: returns {trigger id: (host, t, until, [refused ids])}."""
    by_host = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["t"], r["request_id"])):
        by_host[r["host"]].append(r)
    out = {}
    for host_rows in by_host.values():
        remembered, until, current = deque(), None, None
        for r in host_rows:
            t = r["t"]
            if until is not None and t <= until:
                out[current][3].append(r["request_id"])
                continue
            if r["resource"] == path and r["status"] == fail:
                while remembered and remembered[0] <= t - window:
                    remembered.popleft()
                remembered.append(t)
                if len(remembered) >= failures:
                    until, current = t + block, r["request_id"]
                    out[current] = (r["host"], t, until, [])
                    remembered.clear()
            elif r["resource"] == path and r["status"] == ok:
                remembered.clear()
    return out


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_lockout_intervals_and_summaries(spark, request, data):
    data_dir = request.getfixturevalue(data)
    want = walk(_requests(spark, data_dir))
    got = {r.trigger_request_id: r for r in lockout.lockout_intervals(spark, data_dir).collect()}
    assert set(got) == set(want)
    for rid, (host, t, until, refused) in want.items():
        assert got[rid].host == host and got[rid].blocked == len(refused)
    per_host = Counter()
    for host, _, _, refused in want.values():
        per_host[host] += len(refused)
    ranked = sorted(((-n, h) for h, n in per_host.items() if n > 0))[:10]
    top = lockout.top_blocked_hosts(spark, data_dir).orderBy("rank").collect()
    assert [(r.host, r.blocked) for r in top] == [(h, -n) for n, h in ranked]


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_policy_sweep(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = _requests(spark, data_dir)
    got = {r.policy_id: r for r in lockout.lockout_policy_sweep(spark, data_dir).collect()}
    for p in lockout_policies(spark, data_dir).collect():
        res = walk(rows, p.failures, p.window_s, p.block_s, p.login_path, p.fail_status, p.success_status)
        refused = [rid for v in res.values() for rid in v[3]]
        hosts = {v[0] for v in res.values() if v[3]}
        assert (got[p.policy_id].triggers, got[p.policy_id].blocked, got[p.policy_id].blocked_hosts) == (
            len(res), len(refused), len(hosts)), p.policy_name


def test_policy_blocked_hosts(spark, odd_dir):
    rows = _requests(spark, odd_dir)
    want = set()
    for p in lockout_policies(spark, odd_dir).collect():
        res = walk(rows, p.failures, p.window_s, p.block_s, p.login_path, p.fail_status, p.success_status)
        blocks, refused = Counter(), Counter()
        for host, _, _, ids in res.values():
            blocks[host] += 1
            refused[host] += len(ids)
        want |= {(p.policy_id, p.policy_name, h, blocks[h], refused[h]) for h in blocks}
    got = {tuple(r) for r in lockout.lockout_policy_blocked_hosts(spark, odd_dir).collect()}
    assert got == want


def render(r) -> str:
    words = [w for w in (r["method"], r["resource"], r["protocol"]) if w is not None]
    request = " ".join(words) if r["method"] is not None else ""
    size = "-" if r["bytes"] is None else str(r["bytes"])
    return (f'{r["host"]} - - [{r["ts"].strftime("%d/%b/%Y:%H:%M:%S")} {r["tz_offset"] or "-0400"}] '
            f'"{request}" {r["status"]} {size}')


def test_blocked_report_lines(spark, odd_dir):
    rows = _requests(spark, odd_dir)
    refused = {rid for v in walk(rows).values() for rid in v[3]}
    by_id = {r["request_id"]: r for r in rows}
    want = [(i + 1, rid, render(by_id[rid])) for i, rid in
            enumerate(sorted(refused, key=lambda x: (by_id[x]["ts"], x)))]
    got = sorted(tuple(r) for r in reports.blocked_report(spark, odd_dir).collect())
    assert got == want


def test_quarantine_holds_exactly_the_invalid_lines(spark, odd_dir):
    bad = {(r.file_name, r.line_no) for r in parsed_lines(log_lines(spark, odd_dir)).where("not is_valid").collect()}
    q = ingest.quarantine_bad_lines(spark, odd_dir).collect()
    assert {(r.file_name, r.line_no) for r in q} == bad
    assert all(r.reason for r in q)


def test_approx_top_hosts_within_bounds(spark, small_dir):
    hosts = Counter(r["host"] for r in _requests(spark, small_dir, ("host",)))
    n = sum(hosts.values())
    tenth = sorted(hosts.values(), reverse=True)[:10][-1]
    got = sketches.approx_top_hosts(spark, small_dir).collect()
    assert len(got) == min(10, len(hosts))
    for r in got:
        assert abs(r.est_hits - hosts[r.host]) <= 0.001 * n
        assert hosts[r.host] >= tenth - 0.002 * n
    listed = {r.host for r in got}
    assert all(h in listed for h, c in hosts.items() if c > tenth + 0.002 * n)


def test_approx_distinct_hosts_within_five_percent(spark, small_dir):
    exact = defaultdict(set)
    for r in access_log(spark, small_dir).select("host", "ts").collect():
        exact[r.ts.replace(minute=0, second=0, microsecond=0)].add(r.host)
    got = {r.hour_start: r.hosts_est for r in sketches.approx_distinct_hosts_hourly(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - len(exact[h])) <= 0.05 * len(exact[h]) for h in exact)


def test_approx_quantiles_within_rank_bounds(spark, small_dir):
    sizes = defaultdict(list)
    for r in _requests(spark, small_dir, ("resource", "bytes")):
        if r["bytes"] is not None:
            sizes[r["resource"]].append(r["bytes"])
    got = {r.resource: r for r in sketches.approx_bytes_quantiles(spark, small_dir).collect()}
    assert set(got) == set(sizes)
    for res, values in sizes.items():
        values.sort()
        n = len(values)
        assert got[res].n == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(values) if v == getattr(got[res], col)]
            assert any(abs(p - target) <= slack for p in positions), (res, col)


def test_anomaly_hours_match_python(spark, small_dir):
    from logscope.plans import anomaly

    hits, failed = Counter(), Counter()
    for r in _requests(spark, small_dir, ("resource", "status")):
        h = r["t"] // 3600
        hits[h] += 1
        failed[h] += int(r["resource"] == "/login" and r["status"] == 401)
    hours = range(min(hits), max(hits) + 1)
    slot = {h: ((h // 24 + 3) % 7) * 24 + h % 24 for h in hours}  # 1970-01-01 was a Thursday

    def normal(series, h):
        others = [series[o] for o in hours if slot[o] == slot[h] and o != h]
        if not others:
            return None, None
        mean = sum(others) / len(others)
        sd = max(math.sqrt(max(sum(x * x for x in others) / len(others) - mean * mean, 0.0)), anomaly.MIN_STD)
        return mean, sd

    got = {r.hour_start: r for r in anomaly.traffic_anomaly_hours(spark, small_dir).collect()}
    assert len(got) == len(hours)
    for r in got.values():
        h = (r.hour_start - dt.datetime(1970, 1, 1)).days * 24 + r.hour_start.hour
        assert r.hour_of_week == slot[h] and r.hits == hits[h] and r.failed_logins == failed[h]
        flags = []
        for series, exp, z in ((hits, r.expected_hits, r.hits_z), (failed, r.expected_failed_logins,
                                                                     r.failed_logins_z)):
            mean, sd = normal(series, h)
            if mean is None:
                assert exp is None
                continue
            assert exp == pytest.approx(mean)
            assert z == pytest.approx((series[h] - mean) / sd)
            flags.append(abs((series[h] - mean) / sd) > anomaly.THRESHOLD)
        assert r.is_anomaly == any(flags)


def _walk_ordered(rows, key):
    """Row-by-row lockout over rows with ``host, t, resource, status``, ordered by ``key``."""
    by_host = defaultdict(list)
    for r in sorted(rows, key=key):
        by_host[r["host"]].append(r)
    refused = []
    for host_rows in by_host.values():
        remembered, until = deque(), None
        for r in host_rows:
            t = r["t"]
            if until is not None and t <= until:
                refused.append(r)
                continue
            if r["resource"] == "/login" and r["status"] == 401:
                while remembered and remembered[0] <= t - 20:
                    remembered.popleft()
                remembered.append(t)
                if len(remembered) >= 3:
                    until = t + 300
                    remembered.clear()
            elif r["resource"] == "/login" and r["status"] == 200:
                remembered.clear()
    return refused


def _epoch(ts):
    return int((ts - dt.datetime(1970, 1, 1)).total_seconds())


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_unified_lockout(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = [r.asDict() for r in ingest.unify_requests(spark, data_dir).collect()]
    for r in rows:
        r["t"] = _epoch(r["ts"])
    want = _walk_ordered(rows, key=lambda r: (r["t"], r["source"] != "structured", r["seq"]))
    got = lockout.blocked_requests_unified(spark, data_dir).collect()
    assert sorted((r.source, r.source_key) for r in got) == sorted((r["source"], r["source_key"]) for r in want)


def test_write_reports(spark, odd_dir):
    text = [r.asDict() for r in parsed_lines(log_lines(spark, odd_dir)).where("is_valid").collect()]
    for r in text:
        r["t"] = _epoch(r["ts"])
    got = defaultdict(list)
    for r in reports.write_reports(spark, odd_dir).collect():
        got[r.report].append((r.line_no, r.line))
    hits = Counter(r["host"] for r in text)
    hosts = sorted(hits.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert sorted(got["hosts"]) == [(i + 1, f"{h},{n}") for i, (h, n) in enumerate(hosts)]
    sizes = Counter()
    for r in text:
        sizes[r["resource"]] += r["bytes"] or 0
    top = sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert sorted(got["resources"]) == [(i + 1, res) for i, (res, _) in enumerate(top)]
    refused = _walk_ordered(text, key=lambda r: (r["t"], r["file_name"], r["line_no"]))
    refused.sort(key=lambda r: (r["t"], r["file_name"], r["line_no"]))
    assert sorted(got["blocked"]) == [(i + 1, r["record"]) for i, r in enumerate(refused)]
    import numpy as np
    ts = np.array([r["t"] for r in text])
    lo, hi = ts.min(), ts.max()
    counts = np.bincount(ts - lo, minlength=hi - lo + 1 + 3600)
    prefix = np.concatenate([[0], np.cumsum(counts)])
    starts = np.arange(hi - lo + 1)
    window = prefix[starts + 3600] - prefix[starts]
    best = sorted(zip(-window, starts))[:10]
    labels = [(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(lo + s))).strftime("%d/%b/%Y:%H:%M:%S")
              + f" -0400,{-int(w)}" for w, s in best]
    assert sorted(got["hours"]) == [(i + 1, label) for i, label in enumerate(labels)]


def test_unify_requests_keys_and_sequence(spark, odd_dir):
    rows = ingest.unify_requests(spark, odd_dir).collect()
    text = sorted((r for r in rows if r.source == "text"), key=lambda r: r.seq)
    keys = [tuple(r.source_key.rsplit(":", 1)) for r in text]
    assert [r.seq for r in text] == list(range(1, len(text) + 1))
    assert keys == sorted(keys, key=lambda k: (k[0], int(k[1])))
    valid = parsed_lines(log_lines(spark, odd_dir)).where("is_valid").count()
    assert len(text) == valid
    structured = [r for r in rows if r.source == "structured"]
    assert all(r.source_key == str(r.seq) for r in structured)
    assert len(structured) == access_log(spark, odd_dir).select("request_id").distinct().count()


def test_lockout_daily_summary(spark, odd_dir):
    rows = _requests(spark, odd_dir)
    by_id = {r["request_id"]: r for r in rows}
    blocks, blocked, hosts = Counter(), Counter(), defaultdict(set)
    for rid, (host, _, _, refused) in walk(rows).items():
        blocks[by_id[rid]["ts"].date()] += 1
        for x in refused:
            day = by_id[x]["ts"].date()
            blocked[day] += 1
            hosts[day].add(host)
    days = set(blocks) | set(blocked)
    want = sorted((d, blocks[d], blocked[d], len(hosts[d])) for d in days)
    got = sorted(tuple(r) for r in lockout.lockout_daily_summary(spark, odd_dir).collect())
    assert got == want
