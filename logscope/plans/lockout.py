"""Failed-login lockout jobs: the site's rule, its simpler rolling form, and reports.

The site's rule (three failed logins within 20 seconds block a host for five
minutes, a successful login resets the count, failures while blocked are
ignored) is a stateful walk; see :mod:`logscope.operators.lockout`. The
rolling form treats every 401 burst as a trigger and needs only windows and
interval joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.functions.timecols import day_of, epoch_seconds, from_epoch_seconds
from logscope.operators import lockout as lk
from logscope.operators.bursts import host_bursts, sequence_bursts
from logscope.operators.intervals import interval_join
from logscope.operators.ordering import number_rows, top_k
from logscope.operators.timeline import trailing_totals
from logscope.session import shared_dir
from logscope.sources.requests import SITE_ORDER, distinct_requests, site_requests
from logscope.sources.tables import access_log, lockout_policies, log_lines

FAILURES, WINDOW, BLOCK = 3, 20, 300
REQUEST_COLUMNS = ("request_id", "host", "ts", "method", "resource", "status", "bytes")


def site_triggers(requests: DataFrame, order: Sequence[str] = ("request_id",), failures: int = FAILURES,
                  window: int = WINDOW, block: int = BLOCK, login_path: str = "/login",
                  fail_status: int = 401, success_status: int = 200, **more) -> DataFrame:
    """Lockouts the rule starts: ``host, t, *order, until`` of each trigger. Copies of a request count once."""
    kind = lk.login_kind(F.col("resource"), F.col("status"), login_path, fail_status, success_status)
    kept = [more["heard"]] if more.get("heard") else []
    events = requests.where(kind.isNotNull()).select("host", "t", *order, kind.alias("_kind"), *kept).distinct()
    return lk.walk(events, failures, window, block, order=order, **more)


def site_blocked(requests: DataFrame, order: Sequence[str] = ("request_id",), **rule) -> tuple[DataFrame, DataFrame]:
    """``(triggers, refused requests)`` of the site's rule over ``requests``, which may hold copies.

    Copies are removed among the logins and among the refused requests alone, never over the whole log.
    """
    trig = site_triggers(requests, order, **rule)
    return trig, lk.refused(requests, trig, order=order, bucket=rule.get("block", BLOCK)).distinct()


def _requests(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    return distinct_requests(access_log(spark, data_dir), [*REQUEST_COLUMNS[1:], *extra])


def delivered(spark: SparkSession, data_dir: str, columns: Sequence[str] = REQUEST_COLUMNS) -> DataFrame:
    """The named columns of every delivered record, copies included, and ``t``."""
    return access_log(spark, data_dir).select(*columns).withColumn("t", epoch_seconds("ts"))


def blocked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the site's lockout would have refused."""
    _, blocked = site_blocked(delivered(spark, data_dir))
    return blocked.select(*REQUEST_COLUMNS)


def _refused_in(requests: DataFrame, trig: DataFrame) -> DataFrame:
    """``host, t, request_id`` of each refused request with its trigger's columns; copies count once."""
    return lk.refused(requests.select("host", "t", "request_id"), trig, bucket=BLOCK, how="inner").distinct()


def lockout_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lockout: host, triggering failure, end, and how many requests it refused."""
    req = delivered(spark, data_dir)
    trig = site_triggers(req)
    counts = _refused_in(req, trig).groupBy("host", "trigger_request_id").agg(F.count(F.lit(1)).alias("blocked"))
    iv = trig.select("host", F.col("request_id").alias("trigger_request_id"), "t", "until")
    return iv.join(counts, ["host", "trigger_request_id"], "left").select(
        "host", "trigger_request_id",
        from_epoch_seconds("t").alias("trigger_ts"),
        from_epoch_seconds("until").alias("blocked_until"),
        F.coalesce("blocked", F.lit(0)).cast("long").alias("blocked"))


def lockout_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lockout with the moment from which it could be known, and the requests that slipped through before.

    A lockout is known once the records of all failures that led to it have reached the collector. Requests
    that it would have refused, but that came before that moment, were answered.
    """
    req = delivered(spark, data_dir, [*REQUEST_COLUMNS, "received_at"])
    since = F.lit("1970-01-01").cast("timestamp_ntz")
    trig = site_triggers(req.withColumn("_heard", F.timestamp_diff("MICROSECOND", since, F.col("received_at"))), heard="_heard")
    trig = trig.checkpoint(eager=True)  # a few lockouts, needed with and without their requests
    known = F.col("heard")
    counts = (_refused_in(req, trig.drop("heard")).join(trig.select("host", F.col("request_id").alias("trigger_request_id"), "heard"),
                                                        ["host", "trigger_request_id"])
              .groupBy("host", "trigger_request_id").agg(
                  F.count(F.lit(1)).alias("blocked"), F.count_if(F.col("t") * 1_000_000 < known).alias("slipped")))
    return trig.withColumnRenamed("request_id", "trigger_request_id").join(counts, ["host", "trigger_request_id"], "left").select(
        "trigger_request_id", "host", from_epoch_seconds("t").alias("trigger_ts"),
        F.timestamp_add("MICROSECOND", known, since).alias("known_at"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("blocked", "slipped")])


def top_blocked_hosts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten hosts the site's lockout would refuse most often."""
    trig, blocked = site_blocked(delivered(spark, data_dir))
    refused = blocked.groupBy("host").agg(F.count(F.lit(1)).alias("blocked"))
    blocks = trig.groupBy("host").agg(F.count(F.lit(1)).alias("blocks"))
    per = refused.join(blocks, "host", "left").select("host", "blocked", F.coalesce("blocks", F.lit(0)).cast("long").alias("blocks"))
    return top_k(per, [F.desc("blocked"), "host"], k)


def lockout_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: lockouts begun, requests refused and hosts refused."""
    trig, blocked = site_blocked(delivered(spark, data_dir))
    begun = trig.groupBy(day_of(from_epoch_seconds("t")).alias("day")).agg(F.count(F.lit(1)).alias("blocks"))
    refused = blocked.groupBy(day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("blocked"), F.count_distinct("host").alias("hosts"))
    return begun.join(refused, "day", "full").select(
        "day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("blocks", "blocked", "hosts")])


def policy_lockouts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(policies, triggers, refused)`` of every lockout policy's walk.

    Login rows meet the policies through an equi-join on the login path, and
    each ``(policy, host)`` is walked with that policy's numbers. ``refused``
    holds ``policy_id, host, t, request_id`` of each request a policy refuses.
    """
    req = delivered(spark, data_dir, ["request_id", "host", "ts", "resource", "status"])
    pol = lockout_policies(spark, data_dir)
    kind = lk.login_kind(F.col("resource"), F.col("status"), F.col("login_path"),
                         F.col("fail_status"), F.col("success_status"))
    events = (req.join(pol, req["resource"] == pol["login_path"])
                 .withColumn("_kind", kind).where(F.col("_kind").isNotNull())
                 .select("policy_id", "host", "t", "request_id", "_kind", "failures", "window_s", "block_s").distinct())
    trig = lk.walk(events, "failures", "window_s", "block_s", group=("policy_id", "host"))
    iv = trig.select("policy_id", "host", F.col("t").alias("trigger_t"),
                     F.col("request_id").alias("trigger_request_id"), "until")
    after = (F.col("t") > F.col("trigger_t")) | (F.col("request_id") > F.col("trigger_request_id"))
    refused = interval_join(req.select("host", "t", "request_id"), iv, ["host"], BLOCK,
                            lo="trigger_t", hi="until", extra=after)
    return pol, trig, refused.select("policy_id", "host", "t", "request_id").distinct()


def lockout_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks, refused requests and refused hosts under each lockout policy."""
    pol, trig, refused = policy_lockouts(spark, data_dir)
    per_refused = refused.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("blocked"), F.count_distinct("host").alias("blocked_hosts"))
    per_trig = trig.groupBy("policy_id").agg(F.count(F.lit(1)).alias("triggers"))
    return (pol.select("policy_id", "policy_name")
               .join(per_trig, "policy_id", "left").join(per_refused, "policy_id", "left")
               .select("policy_id", "policy_name",
                       *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                         for c in ("triggers", "blocked", "blocked_hosts")]))


def lockout_policy_blocked_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy, each host it would lock out: blocks started and requests refused.

    Compares policies host by host: a host appears under a policy when that
    policy starts at least one block for it.
    """
    pol, trig, refused = policy_lockouts(spark, data_dir)
    blocks = trig.groupBy("policy_id", "host").agg(F.count(F.lit(1)).alias("blocks"))
    per = refused.groupBy("policy_id", "host").agg(F.count(F.lit(1)).alias("blocked"))
    return (blocks.join(per, ["policy_id", "host"], "left")
                  .join(pol.select("policy_id", "policy_name"), "policy_id")
                  .select("policy_id", "policy_name", "host", F.col("blocks").cast("long").alias("blocks"),
                          F.coalesce("blocked", F.lit(0)).cast("long").alias("blocked")))


def _whole_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of all servers, parsed once: the steps of the lockout read them several times."""
    shared_dir(spark)
    return site_requests(access_log(spark, data_dir), log_lines(spark, data_dir), ["ts", "resource", "status"]).checkpoint(eager=True)


def blocked_requests_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site's lockout over structured and text requests of each host together."""
    req = _whole_site(spark, data_dir)
    _, blocked = site_blocked(req, order=SITE_ORDER)
    return blocked.select("source", "source_key", "host", "ts", "resource", "status")


def possible_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful logins after three or more failures of the same host, a sign of a guessed password.

    Counts the failures since the host's last success, however far apart, and tells how many of them,
    and whether the success itself, the site's lockout would have refused.
    """
    req = _whole_site(spark, data_dir)
    logins = req.where((F.col("resource") == "/login") & F.col("status").isin(200, 401))
    _, blocked = site_blocked(req, order=SITE_ORDER)
    refused = blocked.where(F.col("resource") == "/login").select("source", "source_key", F.lit(True).alias("_refused"))
    logins = (logins.join(refused, ["source", "source_key"], "left")
                    .withColumns({"_refused": F.coalesce("_refused", F.lit(False)), "_ok": (F.col("status") == 200).cast("long"),
                                  "_day": day_of("ts")}))
    # Earlier successes of the host number its runs of failures. They are counted per day first, so that
    # no task sorts all logins of a busy host.
    inside = Window.partitionBy("host", "_day").orderBy("t", *SITE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("host").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = logins.groupBy("host", "_day").agg(F.sum("_ok").alias("_n")).select(
        "host", "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    runs = (logins.withColumn("_run", F.coalesce(F.sum("_ok").over(inside), F.lit(0)))
                  .join(days, ["host", "_day"]).withColumn("_run", F.col("_run") + F.col("_earlier")))
    failed = F.col("_ok") == 0
    ended = runs.groupBy("host", "_run").agg(
        F.max(F.when(~failed, F.struct("source", "source_key", "ts", "_refused"))).alias("_end"),
        F.min(F.when(failed, F.struct("t", *SITE_ORDER, "ts"))).alias("_first"),
        F.count_if(failed).alias("failures"), F.count_if(failed & F.col("_refused")).alias("refused_failures"))
    return ended.where(F.col("_end").isNotNull() & (F.col("failures") >= FAILURES)).select(
        "_end.source", "_end.source_key", "host", "_end.ts", F.col("_first.ts").alias("first_failure_ts"),
        "failures", "refused_failures", F.col("_end._refused").alias("stopped"))


# Rolling form: every 401 that completes a burst is a trigger.

def _failed(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("status") == 401)


def failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """401 replies that complete three 401s from the same host within 20 seconds."""
    failed = _failed(distinct_requests(access_log(spark, data_dir), ["host", "status"]))
    return host_bursts(failed, FAILURES, WINDOW).select("request_id", "host", "ts", "n_failures")


def failure_bursts_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """401 replies that complete three site-wide 401s within 20 seconds, in request order."""
    failed = _failed(distinct_requests(access_log(spark, data_dir), ["host", "status"]))
    return sequence_bursts(failed, FAILURES, WINDOW).select("request_id", "host", "ts", "n_failures")


def rolling_blocked(requests: DataFrame, scope: str = "host", failures: int = FAILURES,
                    window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Requests of a host in ``[T + 1, T + block]`` after any of its 401 bursts.

    ``scope="host"`` counts a host's own 401s; ``scope="global"`` counts all
    401s in request order and blocks the host of the completing request.
    """
    failed = _failed(requests)
    bursts = (host_bursts(failed, failures, window) if scope == "host"
              else sequence_bursts(failed, failures, window))
    iv = bursts.select("host", (F.col("t") + 1).alias("lo"), (F.col("t") + block).alias("hi")).distinct()
    return interval_join(requests, iv, ["host"], block, how="left_semi")


def blocked_requests_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests a host sends in the five minutes after any of its 401 bursts."""
    return rolling_blocked(_requests(spark, data_dir)).select(*REQUEST_COLUMNS)


def blocked_requests_rolling_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-wide 401 bursts block the triggering host; identical records listed once."""
    blocked = rolling_blocked(_requests(spark, data_dir, ["protocol"]), scope="global")
    same = ["host", "ts", "method", "resource", "protocol", "status", "bytes"]
    return blocked.groupBy(*same).agg(F.min("request_id").alias("request_id")).select(
        "request_id", "host", "ts", "method", "resource", "protocol", "status", "bytes")


def _named(order: Sequence[str]) -> list:
    """A trigger's time and order columns, under names of their own."""
    return [F.col(c).alias(f"trigger_{c}") for c in ("t", *order)]


def blocked_by_trigger_of(requests: DataFrame, order: Sequence[str] = ("request_id",)) -> DataFrame:
    """Each 401 burst's ``trigger_t`` and ``trigger_<order>`` with every request of its host in the next five minutes."""
    bursts = host_bursts(_failed(requests), FAILURES, WINDOW)
    iv = bursts.select("host", *_named(order), (F.col("t") + 1).alias("lo"), (F.col("t") + BLOCK).alias("hi"))
    return interval_join(requests, iv, ["host"], BLOCK).drop("lo", "hi")


def blocked_by_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 401 burst, every request of that host in the next five minutes."""
    return blocked_by_trigger_of(_requests(spark, data_dir)).select(
        "trigger_request_id", from_epoch_seconds("trigger_t").alias("trigger_ts"), "request_id", "host", "ts", "resource", "status")


RUN = 4_096  # consecutive requests that meet the triggers around them in one group


def context_sides(requests: DataFrame, order: Sequence[str] = ("request_id",), before: int = WINDOW,
                  after: int = BLOCK, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The traffic near 401 bursts, and which part of it surrounds each of them.

    The requests near any trigger are numbered once, in order, from 0 (``_g``). A side of a trigger is then a
    range of these numbers, ``lo`` to ``hi``, whose ends follow from counts per second. ``columns`` names what
    is kept of the requests besides ``t``, all if left out.
    """
    trig = host_bursts(_failed(requests), FAILURES, WINDOW).select(*_named(order)).checkpoint(eager=True)
    seconds = trig.select("trigger_t").distinct()
    slices = seconds.select(F.explode(F.sequence(F.floor((F.col("trigger_t") - before) / WINDOW),
                                                 F.floor((F.col("trigger_t") + after) / WINDOW))).alias("_near")).distinct()
    near = requests.join(slices, F.floor(F.col("t") / WINDOW) == F.col("_near"), "left_semi")
    near = near.select(*dict.fromkeys(["t", *order, *columns])) if columns is not None else near
    near = number_rows(near, ["t", *order], "_g", start=0)

    per = near.groupBy("t").agg(F.min("_g").alias("_first"), F.count(F.lit(1)).alias("hits"))
    ends = seconds.select((F.col("trigger_t") + after).alias("t"), F.lit(None).cast("long").alias("_first"), F.lit(0).cast("long").alias("hits"))
    per = per.unionByName(ends).groupBy("t").agg(F.min("_first").alias("_first"), F.sum("hits").alias("hits"))
    back = trailing_totals(per, before + 1, ["hits"], suffix="_before").select("t", "_first", "hits", "hits_before")
    ahead = trailing_totals(per, after + 1, ["hits"], suffix="_after").select((F.col("t") - after).alias("t"), "hits_after")
    at = seconds.join(back.join(ahead, "t"), F.col("trigger_t") == F.col("t")).drop("t")
    last = F.col("_first") + F.col("hits") - 1
    side = lambda name, lo, hi: F.struct(F.lit(name).alias("side"), lo.alias("lo"), hi.alias("hi"))
    sides = trig.join(at, "trigger_t").select(*trig.columns, F.inline(F.array(
        side("before", last - F.col("hits_before") + 1, last),
        side("after", F.col("_first"), F.col("_first") + F.col("hits_after") - 1))))
    return near, sides


def trigger_context_of(requests: DataFrame, order: Sequence[str] = ("request_id",), before: int = WINDOW,
                       after: int = BLOCK) -> DataFrame:
    """Each 401 burst's ``trigger_t`` and ``trigger_<order>`` with the site's traffic around it, numbered per ``side``.

    Requests meet triggers in runs of equal length, so a second with very much traffic isn't one key.
    """
    near, sides = context_sides(requests, order, before, after)
    pairs = interval_join(near, sides, [], RUN, t="_g")
    return pairs.withColumn("n", F.col("_g") - F.col("lo") + 1).drop("_g", "lo", "hi")


def trigger_context(spark: SparkSession, data_dir: str, before: int = WINDOW, after: int = BLOCK) -> DataFrame:
    """Site-wide traffic 20 s before and 5 min after each 401 burst, numbered per side."""
    requests = distinct_requests(access_log(spark, data_dir), ["host", "ts", "resource", "status"])
    return trigger_context_of(requests, before=before, after=after).select(
        "trigger_request_id", "side", "n", "request_id", "host", "ts", "resource", "status")


# Reference SQL (DuckDB dialect, tables as views) for the rolling lockout forms.

_FAILED_CTE = """
WITH req AS (SELECT DISTINCT request_id, host, ts, method, resource, protocol, status, bytes FROM access_log),
r AS (SELECT *, epoch_us(ts) // 1000000 AS t FROM req),
f AS (SELECT * FROM r WHERE status = 401),
hb AS (SELECT request_id, host, ts, t,
              count(*) OVER (PARTITION BY host ORDER BY t RANGE BETWEEN 19 PRECEDING AND CURRENT ROW) AS n_failures
       FROM f QUALIFY n_failures >= 3),
gb AS (SELECT request_id, host, ts, t,
              count(*) OVER (ORDER BY t RANGE BETWEEN 19 PRECEDING AND CURRENT ROW)
              - count(*) OVER (PARTITION BY t)
              + row_number() OVER (PARTITION BY t ORDER BY request_id) AS n_failures
       FROM f QUALIFY n_failures >= 3)
"""

FAILURE_BURSTS_SQL = _FAILED_CTE + "SELECT request_id, host, ts, CAST(n_failures AS BIGINT) AS n_failures FROM hb"

FAILURE_BURSTS_GLOBAL_SQL = _FAILED_CTE + "SELECT request_id, host, ts, CAST(n_failures AS BIGINT) AS n_failures FROM gb"

BLOCKED_REQUESTS_ROLLING_SQL = _FAILED_CTE + """
SELECT request_id, host, ts, method, resource, status, bytes FROM r
WHERE EXISTS (SELECT 1 FROM hb WHERE hb.host = r.host AND r.t BETWEEN hb.t + 1 AND hb.t + 300)
"""

BLOCKED_REQUESTS_ROLLING_GLOBAL_SQL = _FAILED_CTE + """,
blocked AS (SELECT * FROM r
            WHERE EXISTS (SELECT 1 FROM gb WHERE gb.host = r.host AND r.t BETWEEN gb.t + 1 AND gb.t + 300))
SELECT min(request_id) AS request_id, host, ts, method, resource, protocol, status, bytes
FROM blocked GROUP BY host, ts, method, resource, protocol, status, bytes
"""

BLOCKED_BY_TRIGGER_SQL = _FAILED_CTE + """
SELECT hb.request_id AS trigger_request_id, hb.ts AS trigger_ts, r.request_id, r.host, r.ts, r.resource, r.status
FROM hb JOIN r ON r.host = hb.host AND r.t BETWEEN hb.t + 1 AND hb.t + 300
"""

TRIGGER_CONTEXT_SQL = _FAILED_CTE + """,
sides AS (SELECT request_id AS trigger_request_id, 'before' AS side, t - 20 AS lo, t AS hi FROM hb
          UNION ALL
          SELECT request_id, 'after', t, t + 300 FROM hb)
SELECT s.trigger_request_id, s.side,
       CAST(row_number() OVER (PARTITION BY s.trigger_request_id, s.side ORDER BY r.t, r.request_id) AS BIGINT) AS n,
       r.request_id, r.host, r.ts, r.resource, r.status
FROM sides s JOIN r ON r.t BETWEEN s.lo AND s.hi
"""
