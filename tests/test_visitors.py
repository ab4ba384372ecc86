"""Page flow and weight, searches, caches, returning hosts and guessed passwords, against row-by-row versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, OrderedDict, defaultdict
from urllib.parse import unquote_to_bytes

import numpy as np
import pytest

from logscope.functions.text import form_decoded, query_value
from logscope.operators.reuse import sums_below
from logscope.plans import caching, ingest, lockout, visitors


def _by_host(spark, data_dir):
    hosts = defaultdict(list)
    for r in ingest.unify_requests(spark, data_dir).collect():
        hosts[r.host].append((r.ts.replace(microsecond=0), r.source != "structured", r.seq, r))
    return {h: [r[3] for r in sorted(rows, key=lambda r: r[:3])] for h, rows in hosts.items()}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def site(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, _by_host(spark, data_dir)


def test_page_flow(spark, site):
    data_dir, hosts = site
    steps = Counter()
    for rows in hosts.values():
        views = [(r.ts.replace(microsecond=0), r.resource.split("?")[0]) for r in rows if r.method == "GET" and r.status in (200, 304)]
        views = [v for v in views if v[1].endswith((".html", "/"))]
        steps.update((a[1], b[1]) for a, b in zip(views, views[1:], strict=False) if b[0] - a[0] <= dt.timedelta(seconds=1800))
    total = Counter()
    for (page, _), n in steps.items():
        total[page] += n
    got = visitors.page_flow(spark, data_dir).collect()
    assert steps and sorted(tuple(r) for r in got) == sorted((*k, n, n / total[k[0]]) for k, n in steps.items())


def test_page_steps_parse_each_line_once(spark, small_dir):
    steps = visitors.page_steps(visitors.site_visits(spark, small_dir).where("page IS NOT NULL"))
    steps.collect()
    plan = steps._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Generate inline") == 1


def test_host_retention(spark, site):
    data_dir, hosts = site
    seen, new = Counter(), Counter()
    for rows in hosts.values():
        days = {r.ts.date() for r in rows}
        new[min(days)] += 1
        seen.update((min(days), d) for d in days)
    got = visitors.host_retention(spark, data_dir).collect()
    assert sorted(tuple(r) for r in got) == sorted((*k, n, new[k[0]], n / new[k[0]]) for k, n in seen.items())


def test_possible_breaches(spark, site):
    data_dir, hosts = site
    refused = {(r.source, r.source_key) for r in lockout.blocked_requests_unified(spark, data_dir).collect()}
    want = []
    for host, rows in hosts.items():
        failed = []
        for r in rows:
            if r.resource == "/login" and r.status == 401:
                failed.append(r)
            elif r.resource == "/login" and r.status == 200:
                if len(failed) >= 3:
                    stopped = [(f.source, f.source_key) in refused for f in (*failed, r)]
                    want.append((r.source, r.source_key, host, r.ts, failed[0].ts, len(failed), sum(stopped[:-1]), stopped[-1]))
                failed = []
    assert sorted(tuple(r) for r in lockout.possible_breaches(spark, data_dir).collect()) == sorted(want)


HALF_HOUR = dt.timedelta(seconds=1800)


def _second(r):
    return r.ts.replace(microsecond=0)


def _page(r):
    page = r.resource.split("?")[0]
    return page if r.method == "GET" and r.status in (200, 304) and page.endswith((".html", "/")) else None


def test_page_weight(spark, site):
    data_dir, hosts = site
    want = defaultdict(lambda: [0, 0, 0, 0])
    for rows in hosts.values():
        last = None
        for r in rows:
            if page := _page(r):
                last = (page, _second(r))
                want[page][0] += 1
                want[page][1] += r.bytes or 0
            elif last and _second(r) - last[1] <= HALF_HOUR:
                want[last[0]][2] += 1
                want[last[0]][3] += r.bytes or 0
    got = visitors.page_weight(spark, data_dir).collect()
    assert sorted(tuple(r) for r in got) == sorted((p, *v, (v[1] + v[3]) / v[0]) for p, v in want.items())


def test_search_terms(spark, site):
    data_dir, hosts = site
    searches, dead, who = Counter(), Counter(), defaultdict(set)
    for host, rows in hosts.items():
        for i, r in enumerate(rows):
            query = r.resource.partition("?")[2] if r.method == "GET" and r.status in (200, 304) else ""
            value = next((v for name, _, v in (p.partition("=") for p in query.split("&")) if name == "q"), "")
            text = unquote_to_bytes(value.replace("+", " ")).decode()
            follow = next((_second(n) for n in rows[i + 1:] if _page(n)), None)
            for term in {t for t in re.split("[ \t\r\n]", text.lower()) if t}:
                searches[term] += 1
                who[term].add(host)
                dead[term] += follow is None or follow - _second(r) > HALF_HOUR
    got = visitors.search_terms(spark, data_dir).collect()
    assert searches and sorted(tuple(r) for r in got) == sorted((t, n, len(who[t]), dead[t]) for t, n in searches.items())


@pytest.mark.parametrize("resource,value,text", [
    ("/s?q=a+b%2Bc", "a+b%2Bc", "a b+c"),
    ("/s?p=1&q=%C3%A9t%c3%a9&q=x", "%C3%A9t%c3%a9", "été"),
    ("/s?q=100%&r=2", "100%", "100%"),
    ("/s?q=%C3%28%FF%ED%A0%80%F0%9F%9A%80", "%C3%28%FF%ED%A0%80%F0%9F%9A%80", "%C3(%FF%ED%A0%80🚀"),
    ("/s?q=a=b?q=c", "a=b?q=c", "a=b?q=c"),
    ("/s?q", "", ""),
    ("/s?Q=a&aq=b", None, None),
    ("/q=a", None, None),
])
def test_query_values(spark, resource, value, text):
    found = spark.createDataFrame([(resource,)], "r string").select(query_value("r", "q").alias("v")).select("v", form_decoded("v")).first()
    assert tuple(found) == (value, text)


def test_cache_sizing(spark, site):
    data_dir, hosts = site
    rows = [r for of_host in hosts.values() for r in of_host if r.method == "GET" and r.status in (200, 304)]
    rows.sort(key=lambda r: (_second(r), r.source != "structured", r.seq))
    size = defaultdict(int)
    for r in rows:
        size[r.resource] = max(size[r.resource], r.bytes or 0)
    hits, saved, recent = Counter(), Counter(), OrderedDict()
    sizes = range(8, 31)
    for r in rows:
        if r.resource in recent:
            room = 0
            for other in reversed(recent):
                room += size[other]
                if other == r.resource:
                    break
            for k in sizes:
                hits[k] += room <= 2**k
                saved[k] += (r.bytes or 0) * (room <= 2**k)
            recent.move_to_end(r.resource)
        recent[r.resource] = True
    want = [(2**k, hits[k], hits[k] / len(rows), saved[k]) for k in sizes]
    assert 0 < hits[20] < hits[30]
    for block in (97, 1 << 20):
        assert sorted(tuple(r) for r in caching.cache_sizing(spark, data_dir, sizes, block).collect()) == want


@pytest.mark.parametrize("count", [0, 1, 2, 7, 64, 300])
def test_sums_below(count):
    rng = np.random.default_rng(count)
    x, y, weight = (rng.integers(0, 40, count) for _ in range(3))
    want = [weight[(x < x[i]) & (y < y[i])].sum() for i in range(count)]
    assert sums_below(x, y, weight).tolist() == want
