"""Plan shape: no pairwise joins, no single-task windows over unbounded data,
and Python only where the lockout walk needs it."""

from __future__ import annotations

import re

import pytest

from logscope.plans import ingest, lockout, rankings, reports, traffic
from logscope.sources.logfiles import read_log
from logscope.sources.requests import site_requests
from logscope.sources.tables import access_log, log_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    rankings.top_hosts, rankings.top_resources_all, rankings.top_hosts_per_day,
    traffic.busiest_windows, traffic.busiest_trailing_windows, traffic.busiest_trailing_windows_per_row,
    traffic.trailing_hits_per_second, traffic.busiest_window_per_day,
    lockout.blocked_requests, lockout.failure_bursts_global, lockout.blocked_by_trigger,
    lockout.trigger_context, lockout.lockout_policy_sweep,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pairwise_joins(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_python_only_in_the_walk(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    python_ops = re.findall(r"(FlatMapGroupsInPandas|ArrowEvalPython|BatchEvalPython|MapInPandas|MapInArrow)", plan)
    if job in (lockout.blocked_requests, lockout.lockout_policy_sweep):
        assert set(python_ops) == {"MapInArrow"}
    else:
        assert python_ops == []


def test_trailing_windows_are_partitioned_by_bucket(spark, small_dir):
    plan = _plan(traffic.trailing_hits_per_second(spark, small_dir))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    assert all("_b#" in w for w in windows)


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(rankings.top_hosts(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<request_id:bigint,host:string>"]


def test_quality_report_holds_no_whole_records(spark, small_dir):
    plan = _plan(ingest.access_log_quality(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert not re.search(r"HashAggregate\(keys=\[[^]]*resource", plan)


def test_lines_of_files_are_numbered_where_they_were_read(spark, tmp_path):
    (tmp_path / "a.log").write_text("one\ntwo\n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(read_log(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_text_requests_are_filtered_before_they_are_shuffled(spark, small_dir):
    req = site_requests(access_log(spark, small_dir), log_lines(spark, small_dir), ["status"]).where("status = 404")
    plan = _plan(req)
    assert not re.search(r"hashpartitioning\([^)]*raw#", plan)


def test_daily_log_brings_requests_together_by_day(spark, small_dir, monkeypatch):
    class Written(Exception):
        pass

    def write(rows, *_):
        raise Written(rows._jdf.queryExecution().optimizedPlan().toString())

    monkeypatch.setattr(reports, "write_table", write)
    with pytest.raises(Written, match="RebalancePartitions"):
        reports.blocked_log_daily_append(spark, small_dir)
