"""Sliding-window sweeps against brute force and hand-worked edge cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logscope.operators.timeline import per_second, trailing_totals
from logscope.plans.traffic import busiest_windows_of, second_totals
from logscope.operators.timeline import top_rows_in_trailing_windows


def _requests(spark, ts: list[int], partitions: int = 3):
    rows = [(i + 1, t, None if i % 4 == 0 else 10 * i) for i, t in enumerate(ts)]
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "request_id long, t long, bytes long").repartition(partitions)


def _forward_brute(ts, width, k):
    lo, hi = min(ts), max(ts)
    scores = [(sum(1 for t in ts if s <= t < s + width), s) for s in range(lo, hi + 1)]
    scores.sort(key=lambda x: (-x[0], x[1]))
    return [(s, c) for c, s in scores[:k]]


def _forward(spark, ts, width=3600, k=10):
    got = busiest_windows_of(_requests(spark, ts), width, k).select(
        F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), "window_start").alias("s"),
        "hits", "rank").orderBy("rank").collect()
    return [(r.s, r.hits) for r in got]


@pytest.mark.parametrize("seed", range(4))
def test_forward_windows_match_brute_force(spark, seed):
    rng = random.Random(seed)
    width = rng.choice([5, 7, 60])
    ts = [rng.randrange(0, 400) for _ in range(rng.randrange(1, 60))]
    assert _forward(spark, ts, width, 10) == _forward_brute(ts, width, 10)


def test_forward_window_edges(spark):
    assert _forward(spark, [0, 3599])[0] == (0, 2)
    assert max(c for _, c in _forward(spark, [0, 3600])) == 1
    assert _forward(spark, [3599, 3600]) == [(3599, 2), (3600, 1)]


def _trailing_brute(ts, width):
    return {e: sum(1 for t in ts if e - width < t <= e) for e in set(ts)}


@pytest.mark.parametrize("seed", range(4))
def test_trailing_totals_match_brute_force(spark, seed):
    rng = random.Random(100 + seed)
    width = rng.choice([3, 10, 3600])
    ts = [rng.randrange(0, 200) for _ in range(rng.randrange(1, 80))]
    got = trailing_totals(second_totals(_requests(spark, ts)), width, ["hits"]).collect()
    assert {r.t: r.hits_win for r in got} == _trailing_brute(ts, width)


def test_trailing_totals_per_key(spark):
    rows = [("a", 0), ("a", 5), ("b", 5), ("a", 25), ("a", 26), ("b", 40)]
    df = spark.createDataFrame(rows, "host string, t long")
    got = trailing_totals(per_second(df, {"n": F.count(F.lit(1))}, keys=["host"]), 20, ["n"], keys=["host"])
    assert {(r.host, r.t): r.n_win for r in got.collect()} == {
        ("a", 0): 1, ("a", 5): 2, ("b", 5): 1, ("a", 25): 1, ("a", 26): 2, ("b", 40): 1}


def test_top_rows_in_trailing_windows(spark):
    ts = [0, 0, 0, 1, 5, 5]
    req = _requests(spark, ts).withColumn("_flag", F.lit(1))
    trailing = trailing_totals(second_totals(req), 3600, ["hits"])
    got = top_rows_in_trailing_windows(req, trailing, 4, "_flag", "request_id", "hits_win", "hits")
    assert [(r.t, r.request_id, r.hits) for r in got.orderBy(F.desc("hits"), "t", "request_id").collect()] == [
        (5, 6, 6), (5, 5, 5), (1, 4, 4), (0, 3, 3)]


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], "request_id long, t long, bytes long")
    out = busiest_windows_of(empty)
    assert out.columns == ["rank", "window_start", "hits"]
    assert out.count() == 0
