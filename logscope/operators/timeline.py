"""Sliding time windows without a partition key, built as bucketed sweeps.

A window ordered by time alone would send every row to one task. These
operators first aggregate to one row per second (map-side partial aggregation
shrinks the data to at most one row per second and key), then cut time into
buckets as wide as the window. Every window spans at most two neighbouring
buckets, so each bucket's running sums are computed in its own window
partition, and no partition ever holds more than two buckets' seconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logscope.functions.timecols import SECONDS_PER_DAY, from_epoch_seconds


def per_second(requests: DataFrame, measures: dict[str, Column], keys: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys`` and epoch second ``t`` with the given aggregates."""
    return requests.groupBy(*keys, "t").agg(*[c.alias(n) for n, c in measures.items()])


def trailing_totals(seconds: DataFrame, width: int | Column, measures: Sequence[str],
                    keys: Sequence[str] = (), suffix: str = "_win") -> DataFrame:
    """Sums of ``measures`` over the trailing window ``(t - width, t]``.

    ``seconds`` holds one row per ``keys`` and ``t``. The result keeps those rows
    and adds ``<measure><suffix>`` columns. ``width`` may be a column that is
    constant within each ``keys`` group.

    Each second goes to its bucket ``b = floor(t / width)`` as a current row and
    to bucket ``b + 1`` as a previous row. Within bucket ``b`` the window at
    offset ``o`` is the whole previous bucket plus the running sum of
    ``current - previous`` up to ``o``.
    """
    w_col = width if isinstance(width, Column) else F.lit(width)
    b = F.floor(F.col("t") / w_col)
    o = F.pmod(F.col("t"), w_col)
    original = F.struct(*[F.col(c) for c in seconds.columns])
    cur = seconds.select(*keys, b.alias("_b"), o.alias("_o"), original.alias("_row"),
                         *[F.col(m).cast("long").alias(f"_c_{m}") for m in measures],
                         *[F.lit(0).cast("long").alias(f"_p_{m}") for m in measures])
    prev = seconds.select(*keys, (b + 1).alias("_b"), o.alias("_o"),
                          F.lit(None).cast(original_type(seconds)).alias("_row"),
                          *[F.lit(0).cast("long").alias(f"_c_{m}") for m in measures],
                          *[F.col(m).cast("long").alias(f"_p_{m}") for m in measures])
    both = cur.unionByName(prev)
    w = Window.partitionBy(*keys, "_b").orderBy("_o")
    running = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = both.select(
        "_row",
        *[(F.sum(f"_p_{m}").over(whole) + F.sum(F.col(f"_c_{m}") - F.col(f"_p_{m}")).over(running))
          .cast("long").alias(f"_w_{m}") for m in measures],
    ).where(F.col("_row").isNotNull())
    return out.select("_row.*", *[F.col(f"_w_{m}").alias(f"{m}{suffix}") for m in measures])


def original_type(df: DataFrame):
    """The struct type of a whole row of ``df``."""
    from pyspark.sql.types import StructType
    return StructType(list(df.schema.fields))


def forward_segments(seconds: DataFrame, width: int, measure: str) -> DataFrame:
    """Constant pieces of the forward window sum ``S(s) = sum over s <= t < s + width``.

    Returns ``seg_start, seg_end, value`` (epoch seconds, both ends inclusive)
    for every piece with a positive value. ``S`` only changes where some ``t``
    enters (at ``t - width + 1``) or leaves (at ``t + 1``) the window, so the
    pieces come from a running sum over change points, computed per bucket of
    ``width`` seconds: a second at bucket ``b``, offset ``o`` with value ``v``
    adds ``+v`` at ``(b, 0)``, ``-v`` at ``(b, o + 1)`` and ``+v`` at
    ``(b - 1, o + 1)``. Pieces never cross a bucket edge.
    """
    t = F.col("t")
    b = F.floor(t / width)
    o = F.pmod(t, F.lit(width))
    v = F.col(measure).cast("long")
    changes = seconds.select(
        F.explode(F.array(
            F.struct(b.alias("b"), F.lit(0).cast("long").alias("off"), v.alias("d")),
            F.struct(b.alias("b"), (o + 1).cast("long").alias("off"), (-v).alias("d")),
            F.struct((b - 1).alias("b"), (o + 1).cast("long").alias("off"), v.alias("d")),
        )).alias("c")
    ).select("c.*").where(F.col("off") < width)
    points = changes.groupBy("b", "off").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("b").orderBy("off")
    segs = points.select(
        "b", "off",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("value"),
        F.lead("off", 1, width).over(w).alias("next_off"),
    )
    return segs.where(F.col("value") > 0).select(
        (F.col("b") * width + F.col("off")).alias("seg_start"),
        (F.col("b") * width + F.col("next_off") - 1).alias("seg_end"),
        F.col("value"),
    )


def clip_segments(segs: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Pieces cut to ``[lo, hi]``; ``lo`` and ``hi`` may be scalar subqueries."""
    return (segs.withColumn("seg_start", F.greatest("seg_start", lo))
                .withColumn("seg_end", F.least("seg_end", hi))
                .where(F.col("seg_start") <= F.col("seg_end")))


def best_starts(segs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best window starts ``s`` with ``value``, ties to the earlier start.

    Pieces are disjoint, so ranking pieces by ``(value desc, seg_start)`` ranks
    their seconds the same way; the best ``k`` seconds lie in the best ``k``
    pieces, each expanded to at most its first ``k`` seconds.
    """
    top_segs = segs.orderBy(F.desc("value"), "seg_start").limit(k)
    expanded = top_segs.select(
        F.explode(F.sequence("seg_start", F.least("seg_end", F.col("seg_start") + (k - 1)))).alias("s"),
        "value",
    )
    return expanded


def per_day_best_start(segs: DataFrame, width: int) -> DataFrame:
    """For each calendar day, the piece start with the highest value (earliest on ties).

    Needs ``width`` to divide a day, so that no piece crosses midnight.
    """
    if SECONDS_PER_DAY % width:
        raise ValueError("per-day windows need a width that divides 86400 seconds")
    w = Window.partitionBy("day").orderBy(F.desc("value"), "seg_start")
    return (segs.withColumn("day", from_epoch_seconds("seg_start").cast("date"))
                .withColumn("_r", F.row_number().over(w))
                .where("_r = 1").drop("_r"))


def top_rows_in_trailing_windows(rows: DataFrame, trailing: DataFrame, k: int, flag: str,
                                 order: str, value: str, second_total: str) -> DataFrame:
    """Best ``k`` rows by the trailing count that stops at each row.

    ``rows`` has ``t``, ``order`` (a key unique within a second) and a 0/1
    ``flag``. ``trailing`` has per second ``t`` the window total ``value`` and
    the second's own total ``second_total``. A row's count is
    ``value - second_total`` plus the flags up to it in its second, so a
    second's best row scores ``value``. The best ``k`` rows therefore come from
    the ``k`` seconds ranked best by ``(value desc, t)``; only those seconds'
    rows are numbered. The joined side has at most ``k`` rows.
    """
    best_seconds = trailing.orderBy(F.desc(value), "t").limit(k).select("t", value, second_total)
    cand = rows.join(F.broadcast(best_seconds), "t")
    w = Window.partitionBy("t").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scored = cand.withColumn(
        "hits", (F.col(value) - F.col(second_total) + F.sum(flag).over(w)).cast("long"))
    return scored.orderBy(F.desc("hits"), "t", order).limit(k)
