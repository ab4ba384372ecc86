"""Sessions equal a plain walk over each key's seconds, and requests are told apart only once."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from logscope.operators.sessions import sessions
from logscope.plans.traffic import host_sessions

GAPS = {"a": 10, "b": 3}


def _walk(rows: list[tuple[str, int, int]]) -> list[tuple]:
    out = []
    for key, t, hits in rows:
        start = last = None
        for at in sorted({s for k, s, n in rows if k == key and n > 0 and s <= t}):
            start = at if last is None or at - last > GAPS[key] else start
            last = at
        out.append((key, t, hits, start))
    return sorted(out, key=repr)


def test_sessions_equal_a_walk(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), rng.randrange(-200, 600), rng.choice([0, 1, 1, 2])) for _ in range(150)]
    df = spark.createDataFrame(rows + rows[:20], "k string, t long, hits int")
    gap = F.when(F.col("k") == "a", GAPS["a"]).otherwise(GAPS["b"])
    got = sessions(df, ["k"], "hits", gap).select("k", "t", "hits", "session")
    assert sorted(map(tuple, got.collect()), key=repr) == _walk(rows + rows[:20])
    assert sorted(map(tuple, sessions(df, ["k"], "hits", gap, times=df.unionByName(df)).collect()), key=repr) == _walk(rows + rows[:20])


def test_visits_shuffle_whole_requests_once_to_drop_copies(spark, small_dir):
    plan = host_sessions(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\([^\n]*request_id", plan)) == 1
