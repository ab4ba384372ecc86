"""The failed-login lockout: a per-host walk whose state depends on its own output.

For each host, in order of time and then a tie-break order, the first rule that
fits applies:

1. while ``t <= blocked_until`` the request is refused and nothing changes;
2. a failed login forgets remembered failures with ``t' <= t - window``,
   remembers this one and, on reaching ``failures``, sets
   ``blocked_until = t + block`` and forgets all;
3. a successful login forgets all failures;
4. anything else changes nothing.

Whether a failure counts depends on earlier blocks, so no fixed window frame
expresses the rule. It still needs no walk over a host's whole history:

* A failure can only start a lockout if the ``failures - 1`` failures before it
  lie within the window with no success among them. Such *candidates* are found
  within one slice of time (see :func:`_candidates`).
* A candidate does start one exactly if the first of its failures came after
  the last block's end. So all that a slice must know of the past is one
  number, the last second refused so far, and all that it passes on is another.
* Each slice states what it would pass on for every number that it could be
  given, :func:`_exits`. These few rows are chained for each host, which gives
  each slice its true start; the slices then pick their lockouts side by side.

No step sees more of a host than one slice of its logins, however long it goes
on failing. Refused requests are found with an interval join over all requests.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logscope.operators.intervals import interval_join
from logscope.session import shared_dir

# The walk runs in Python workers. Shipping this module's functions by value
# lets executors run them without logscope installed on their hosts.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAILED = 1
SUCCEEDED = 2

SLICE_SECONDS = 3_600  # or the rule's window, if that is longer
NEVER = -(2**62)  # the last second refused, where none was


def login_kind(resource: Column, status: Column, login_path: Column | str = "/login",
               fail_status: Column | int = 401, success_status: Column | int = 200) -> Column:
    """``1`` for a failed login, ``2`` for a successful one, null otherwise."""
    path = F.lit(login_path) if isinstance(login_path, str) else login_path
    fail = F.lit(fail_status) if isinstance(fail_status, int) else fail_status
    ok = F.lit(success_status) if isinstance(success_status, int) else success_status
    is_login = resource == path
    return (F.when(is_login & (status == fail), F.lit(FAILED))
             .when(is_login & (status == ok), F.lit(SUCCEEDED)))


def _candidates(t: np.ndarray, kind: np.ndarray, heard: np.ndarray, owner: np.ndarray,
                need: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Failures that complete a burst, the second in which it began, and the latest ``heard`` of its failures.

    Rows are those of several slices, one after another; ``owner`` is each row's slice, by whose
    number of failures and window it is judged.
    """
    at = np.flatnonzero(kind == FAILED)
    run = np.cumsum(kind == SUCCEEDED)[at]
    mine, seconds = owner[at], t[at]
    back = np.arange(len(at)) - (need[mine] - 1)
    first = np.maximum(back, 0)
    whole = (back >= 0) & (mine[first] == mine) & (run[first] == run) & (seconds - seconds[first] < window[mine])
    latest = heard[at].copy()
    for k in range(1, int(need.max(initial=1))):
        earlier = np.maximum(np.arange(len(at)) - k, 0)
        latest = np.where(k < need[mine], np.maximum(latest, heard[at][earlier]), latest)
    return at[whole], seconds[first][whole], latest[whole]


def _exits(t: np.ndarray, since: np.ndarray, block: int, last_given: int) -> list[dict]:
    """What a slice passes on: ``until`` for every start before ``after``, in order of ``after``.

    ``last_given`` is the latest second up to which an earlier lockout can reach.
    """
    until = t + block
    following = np.searchsorted(since, until, "right").tolist()
    passed = until.tolist()
    for k in range(len(passed) - 1, -1, -1):
        if following[k] < len(passed):
            passed[k] = passed[following[k]]
    out: list[dict] = []
    for k, after in enumerate(since.tolist()):
        if k and since[k - 1] == after:
            continue
        if out and out[-1]["until"] == passed[k]:
            out[-1]["after"] = after
        else:
            out.append({"after": after, "until": passed[k]})
        if after > last_given:
            break
    return out


def _find(batches: Iterator[pa.RecordBatch], keys: Sequence[str], order: Sequence[str],
          schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Candidates and exits of each slice that has any."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch["logins"]
        rows, sizes = lists.flatten(), lists.value_lengths().to_numpy()
        owner = np.repeat(np.arange(batch.num_rows), sizes)
        number = lambda name: batch[name].to_numpy()
        block, begin = number("_block"), number("_slice") * number("_length")
        t = rows.field("t").to_numpy()
        at, since, latest = _candidates(t, rows.field("kind").to_numpy(), rows.field("heard").to_numpy(), owner,
                                        number("_failures"), number("_window"))
        own = t[at] >= begin[owner[at]]  # the others belong to the slice before
        at, since, latest = at[own], since[own], latest[own]
        held, edges = np.unique(owner[at], return_index=True)
        edges = np.append(edges, len(at))
        exits = [_exits(t[at[a:b]], since[a:b], int(block[g]), int(begin[g] + block[g] - 1))
                 for g, a, b in zip(held, edges[:-1], edges[1:], strict=True)]
        taken = rows.take(pa.array(at))
        found = pa.StructArray.from_arrays(
            [*[taken.field(c) for c in ("t", *order)], pa.array(since), pa.array(latest)],
            ["t", *order, "since", "heard"])
        kept = batch.take(pa.array(held))
        yield pa.RecordBatch.from_arrays(
            [*[kept[k] for k in keys], kept["_slice"], kept["_block"],
             pa.ListArray.from_arrays(pa.array(edges, pa.int32()), found).cast(schema.field("found").type),
             pa.array(exits, schema.field("exits").type)], schema=schema)


def _chain(batches: Iterator[pa.RecordBatch], keys: Sequence[str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The last second refused before each slice, from the exits of all slices of a host."""
    for batch in batches:
        row, number, given = [], [], []
        for i, (slices, until) in enumerate(zip(batch["slices"].to_pylist(), batch["_begun"].to_pylist(), strict=True)):
            for part in slices:
                row.append(i)
                number.append(part["_slice"])
                given.append(until)
                until = next((e["until"] for e in part["exits"] if e["after"] > until), until)
        kept = batch.take(pa.array(row, pa.int64()))
        yield pa.RecordBatch.from_arrays([*[kept[k] for k in keys], pa.array(number, pa.int64()),
                                          pa.array(given, pa.int64())], schema=schema)


def _pick(batches: Iterator[pa.RecordBatch], keys: Sequence[str], order: Sequence[str],
          schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The candidates that start a lockout, given the last second refused before their slice."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch["found"]
        rows, ends = lists.flatten(), np.cumsum(lists.value_lengths().to_numpy())
        t, since = rows.field("t").to_numpy(), rows.field("since").to_numpy()
        owner, at, until = [], [], []
        for i, (end, given, block) in enumerate(zip(ends.tolist(), batch["given"].to_pylist(),
                                                    batch["_block"].to_pylist(), strict=True)):
            begin = ends[i - 1] if i else 0
            mine = since[begin:end]
            k = int(np.searchsorted(mine, given, "right"))
            while k < len(mine):
                owner.append(i)
                at.append(begin + k)
                until.append(int(t[begin + k]) + block)
                k = int(np.searchsorted(mine, until[-1], "right"))
        kept, taken = batch.take(pa.array(owner, pa.int64())), rows.take(pa.array(at, pa.int64()))
        yield pa.RecordBatch.from_arrays([*[kept[k] for k in keys], *[taken.field(c) for c in ("t", *order)],
                                          pa.array(until, pa.int64()), taken.field("heard")], schema=schema)


def _in_arrow(df: DataFrame, step, schema: T.StructType, **more) -> DataFrame:
    """``mapInArrow`` of a step that builds its output by an Arrow schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: step(batches, schema=arrow, **more), schema)


def walk(events: DataFrame, failures: int | str, window: int | str, block: int | str,
         group: Sequence[str] = ("host",), order: Sequence[str] = ("request_id",),
         heard: str | None = None, begun: DataFrame | None = None) -> DataFrame:
    """Lockouts that ``events`` start (login rows with ``_kind``): ``*group, t, *order, until``.

    ``failures``, ``window`` and ``block`` are numbers, or names of columns
    that are constant within each ``group``. ``until`` is the last refused
    second. With ``heard``, the name of a long column, ``heard`` holds its
    highest value among the failures that led to the lockout. ``begun`` has
    ``*group, until`` of hosts that were refused before the first of these
    rows; without it, every host starts free. Rows without a time or a host
    take no part.
    """
    shared_dir(events.sparkSession)

    def param(v):
        return F.lit(v) if isinstance(v, int) else F.col(v)

    keys, order = list(group), list(order)
    length = F.greatest(F.lit(SLICE_SECONDS).cast("long"), F.col("_window"))
    ev = events.select(*keys, "t", *order, F.col("_kind").alias("kind"),
                       (F.col(heard) if heard else F.lit(0)).cast("long").alias("heard"),
                       param(failures).cast("long").alias("_failures"), param(window).cast("long").alias("_window"),
                       param(block).cast("long").alias("_block")).dropna(subset=[*keys, "t"]).withColumn("_length", length)
    # The last failures of a slice may complete a burst in the next one, so it gets them as well.
    own = F.floor(F.col("t") / F.col("_length"))
    both = F.when(F.pmod("t", "_length") > F.col("_length") - F.col("_window"), F.array(own, own + 1)).otherwise(F.array(own))
    # Rows of equal time and order are the same login, so sorting by what follows them changes nothing.
    logins = F.array_sort(F.collect_list(F.struct("t", *order, "kind", "heard")))
    params = ["_failures", "_window", "_block", "_length"]
    slices = (ev.withColumn("_slice", F.explode(both)).groupBy(*keys, "_slice", *params)
                .agg(logins.alias("logins"), F.count_if(F.col("kind") == FAILED).alias("_failed"))
                .where(F.col("_failed") >= F.col("_failures")).drop("_failed"))

    long, named = T.LongType(), [ev.schema[k] for k in keys]
    ordered = [T.StructField("t", long), *[ev.schema[c] for c in order]]
    array = lambda fields: T.ArrayType(T.StructType(fields))
    found_schema = T.StructType([*named, T.StructField("_slice", long), T.StructField("_block", long),
                                 T.StructField("found", array([*ordered, T.StructField("since", long), T.StructField("heard", long)])),
                                 T.StructField("exits", array([T.StructField("after", long), T.StructField("until", long)]))])
    # Only bursts are left here; both steps below read them.
    found = _in_arrow(slices, _find, found_schema, keys=keys, order=order).checkpoint(eager=True)

    hosts = found.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_slice", "exits"))).alias("slices"))
    if begun is None:
        hosts = hosts.withColumn("_begun", F.lit(NEVER))
    else:
        earlier = begun.groupBy(*keys).agg(F.max("until").alias("_begun"))
        hosts = hosts.join(earlier, keys, "left").withColumn("_begun", F.coalesce("_begun", F.lit(NEVER)))
    given = _in_arrow(hosts, _chain, T.StructType([*named, T.StructField("_slice", long), T.StructField("given", long)]), keys=keys)
    picked = _in_arrow(found.drop("exits").join(given, [*keys, "_slice"]), _pick,
                       T.StructType([*named, *ordered, T.StructField("until", long), T.StructField("heard", long)]),
                       keys=keys, order=order)
    return picked if heard else picked.drop("heard")


def refused(requests: DataFrame, trig: DataFrame, group: Sequence[str] = ("host",),
            order: Sequence[str] = ("request_id",), bucket: int = 300, how: str = "left_semi",
            more: Sequence[str] = ()) -> DataFrame:
    """Requests inside a lockout: after the trigger in ``(t, *order)``, ``t <= until``.

    ``trig`` is the output of :func:`walk`. With ``how="inner"`` each
    request carries its trigger as ``trigger_t``, ``trigger_<order>``,
    ``until`` and the columns named in ``more``.
    """
    iv = trig.select(*group, F.col("t").alias("trigger_t"),
                     *[F.col(o).alias(f"trigger_{o}") for o in order], "until", *more)
    after = (F.col("t") > F.col("trigger_t")) | (
        F.struct(*[F.col(o) for o in order]) > F.struct(*[F.col(f"trigger_{o}") for o in order]))
    return interval_join(requests, iv, keys=list(group), bucket=bucket, how=how,
                         lo="trigger_t", hi="until", extra=after)
