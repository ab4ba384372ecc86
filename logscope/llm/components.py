"""Connected components of a large graph, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of an edge ``a``, ``b``.

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller
    ones, are linked to the smallest neighbour. Both keep components as they are, and a few rounds
    turn each into a star. A root is left out, as is an edge from a node to itself.
    """
    shared_dir(edges.sparkSession)  # checkpoints go to the folder that all executors share
    pairs = _ordered(edges.select("a", "b")).distinct().checkpoint()
    state = None
    while state != (state := _state(pairs)):
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = _ordered(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        pairs = _ordered(small).distinct().checkpoint()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _ordered(pairs: DataFrame) -> DataFrame:
    """The larger node first, without loops."""
    return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
