"""The published log against the unified requests, and forecasts of held-out weeks."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logscope.plans import forecast, ingest, publish
from logscope.sources.requests import site_requests
from logscope.sources.tables import access_log, log_lines


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_release_keeps_all_but_the_visitors(spark, request, data):
    data_dir, out = request.getfixturevalue(data), tempfile.mkdtemp(prefix="logscope-release-")
    secret = b"made up for the test"
    release = publish.publish_log(spark, data_dir, out, secret)
    plan = release._jdf.queryExecution().toString()
    got = release.orderBy("line_no").collect()
    source = sorted(ingest.unify_requests(spark, data_dir).collect(), key=lambda r: (r.ts.replace(microsecond=0), r.source, r.seq))
    kept = lambda r: (r.ts, r.method, r.resource and r.resource.split("?")[0] or r.resource, r.protocol, r.status, r.bytes)
    assert [r.line_no for r in got] == list(range(1, len(source) + 1))
    assert [tuple(r)[2:] for r in got] == [kept(r) for r in source]
    pairs = {(a.visitor, b.host) for a, b in zip(got, source, strict=True)}
    assert len(pairs) == len({v for v, _ in pairs}) == len({h for _, h in pairs})
    text = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{out}/log.txt/part-*"))).decode().split("\n")[:-1]
    assert len(text) == sum(1 + (r.resource or "").count("\n") for r in got)
    assert text[0].startswith(f"{got[0].visitor} - - [") and " -0400] " in text[0]
    assert secret.decode() not in plan + "".join(text)
    assert not {h for _, h in pairs if len(h) > 6} & {line.split(" ")[0] for line in text}


def test_released_text_is_in_order(spark, small_dir):
    out = tempfile.mkdtemp(prefix="logscope-release-")
    release = publish.publish_log(spark, small_dir, out, b"made up for the test").orderBy("line_no").collect()
    text = b"".join(open(f, "rb").read() for f in sorted(glob.glob(f"{out}/log.txt/part-*"))).decode().split("\n")[:-1]
    assert [(line.split(" ")[0], line.split("[")[1][:20]) for line in text] == [(r.visitor, f"{r.ts:%d/%b/%Y:%H:%M:%S}") for r in release]


def test_pseudonyms_depend_on_the_secret(spark):
    hosts = spark.createDataFrame([("a", 1), ("A", 2), ("a", 3), (None, 4), ("", 5)], "host string, n long")
    names = lambda secret: [r.visitor for r in publish.with_pseudonyms(hosts, secret).orderBy("n").collect()]
    first, other = names(b"1"), names(b"2")
    assert first[0] == first[2] and len(set(first)) == 4 and not set(first) & set(other)


def test_forecast_reads_the_log_once(spark, small_dir):
    hours = forecast.hourly_traffic(site_requests(access_log(spark, small_dir), log_lines(spark, small_dir), ["bytes"]))
    assert "FileScan" not in hours._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_week(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    hours = forecast.hourly_traffic(site_requests(access_log(spark, data_dir), log_lines(spark, data_dir), ["bytes"])).checkpoint()
    seen = {r.hour: r for r in hours.collect()}
    end = max(seen)
    misses = dict.fromkeys(forecast.MEASURES, (0.0, 0.0))
    above = total = 0
    for weeks in (1, 2):  # each of the last two weeks is held out in turn, with all that follows it
        cut = end - 168 * weeks
        for r in forecast.forecast(hours.where(F.col("hour") <= cut)).withColumn("hour", F.unix_timestamp("hour_start") / 3600).collect():
            actual, before = seen[int(r.hour)], seen[int(r.hour) - 168]
            misses = {m: (a + abs(r[m] - actual[m]), b + abs(before[m] - actual[m])) for m, (a, b) in misses.items()}
            above, total = above + (actual.requests > r.requests_high), total + 1
    assert all(a < b for a, b in misses.values()), misses
    assert total == 336 and above / total < 0.15


def test_forecast_of_an_empty_log(spark):
    assert forecast.forecast(forecast.hourly_traffic(spark.createDataFrame([], "t long, bytes long"))).count() == 0
