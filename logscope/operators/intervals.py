"""Joining rows to time intervals on an equi-join key plus a time bucket.

Joining on the host alone would compare every request of a very active host
with every interval of that host inside one task. Instead each interval is
listed once per ``bucket``-second slice of time it touches and each row carries
the slice of its own second, so the join key is ``(keys, slice)``: a hot host's
rows spread over as many tasks as it has busy slices, and a row meets only the
intervals that overlap its slice. The side sizes are left to adaptive
execution, which broadcasts the interval side only when its measured size is
under the broadcast threshold and otherwise keeps a sort-merge join with skew
splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interval_join(rows: DataFrame, intervals: DataFrame, keys: Sequence[str], bucket: int,
                  how: str = "inner", t: str = "t", lo: str = "lo", hi: str = "hi",
                  extra: Column | None = None) -> DataFrame:
    """Rows whose ``t`` lies in ``[lo, hi]`` of an interval with equal ``keys``.

    Interval columns other than ``keys`` must not clash with row columns, so
    ``extra``, an optional further condition, can name both sides' columns
    plainly. ``how`` is ``inner`` (one output row per matching pair, interval
    keys dropped) or ``left_semi`` (each row once).
    """
    r = rows.withColumn("_slice", F.floor(F.col(t) / bucket))
    iv = intervals.select(
        *[F.col(k).alias(f"_iv_{k}") for k in keys],
        *[c for c in intervals.columns if c not in keys],
        F.explode(F.sequence(F.floor(F.col(lo) / bucket), F.floor(F.col(hi) / bucket))).alias("_iv_slice"),
    )
    cond = F.col("_slice") == F.col("_iv_slice")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_iv_{k}"))
    cond = cond & (F.col(t) >= F.col(lo)) & (F.col(t) <= F.col(hi))
    if extra is not None:
        cond = cond & extra
    joined = r.join(iv, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_slice")
    return joined.drop("_slice", "_iv_slice", *[f"_iv_{k}" for k in keys])
