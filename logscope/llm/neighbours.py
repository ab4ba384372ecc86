"""Nearest neighbours through randomly rotated one-bit codes.

A vector is stored as its distance from a common centre and, after a random rotation, the sign of
each coordinate. From the packed signs and one correction factor follow an estimate of its inner
product with any query and a bound on the estimate's error. Only vectors whose distance may be among
the nearest within that bound are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.llm.texts import groups_for
from logscope.sources.tables import table_path

SAMPLE = 10_000  # vectors from which the centre is taken
SURE = 3.0  # standard errors that the bound allows for
VECTORS, QUERIES = 8_192, 1_024  # compared in one group, about

RESULT = "query_id long, vec_id long, score double"


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size) if len(column) else np.zeros((0, size))


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance from the centre, and inner product of each unit vector with its code."""
    turned = (vectors - centre) @ turn
    norm = np.linalg.norm(turned, axis=1)
    fit = np.abs(turned).sum(axis=1) / np.maximum(norm, 1e-300) / np.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), norm, np.where(norm > 0, fit, 1)


def estimate(codes: np.ndarray, norm: np.ndarray, fit: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of all vectors from each query (turned and centred), and how far off they may be."""
    size = query.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    product = (query.astype(np.float32) @ signs.T) / np.sqrt(size) / fit
    length = np.linalg.norm(query, axis=1)[:, None]
    error = SURE * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(1, size - 1))
    return norm**2 + length**2 - 2 * norm * product, 2 * norm * length * error + 1e-5 * (norm**2 + length**2)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without null, zero and non-finite vectors; one row an id."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. A query isn't its own neighbour. Ties go to the
    smaller ``vec_id``. Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do those without an id. Vectors of different lengths aren't compared. Rows that share an
    id count once, with the smallest vector. Empty tables give an empty result. Further columns are ignored.
    """
    vectors, queries = usable(vectors), usable(queries)
    sample = [r[0] for r in vectors.select("embedding").limit(SAMPLE).collect()]
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centres = {size: np.mean([s for s in sample if len(s) == size], axis=0) for size in set(map(len, sample))}
    rows, columns = groups_for(vectors.count(), VECTORS), groups_for(queries.count(), QUERIES)

    def compare(stored: pa.Table, asked: pa.Table) -> pa.Table:
        size = len((stored if len(stored) else asked)["embedding"][0])
        centre, turn = centres.get(size, np.zeros(size)), rotation(size)
        ids, full = stored["vec_id"].to_numpy(), _matrix(stored["embedding"], size)
        query_ids, wanted = asked["vec_id"].to_numpy(), _matrix(asked["embedding"], size)
        out = []
        if len(ids) and len(query_ids):
            codes, norm, fit = encode(full, centre, turn)
            for at in range(0, len(query_ids), 128):
                guess, error = estimate(codes, norm, fit, (wanted[at:at + 128] - centre) @ turn)
                for q, vector, near, off in zip(query_ids[at:at + 128], wanted[at:at + 128], guess, error, strict=True):
                    near[ids == q] = np.inf
                    few = min(k, len(ids) - 1)
                    first = np.argpartition(near, few)[:k]
                    worst = ((full[first] - vector)**2).sum(axis=1).max() if np.isfinite(near[first]).all() else np.inf
                    chosen = np.flatnonzero((near - off <= worst) & np.isfinite(near))
                    score = np.sqrt(((full[chosen] - vector)**2).sum(axis=1))
                    best = np.lexsort((ids[chosen], score))[:k]
                    out.append((np.full(len(best), q), ids[chosen][best], score[best]))
        query_id, vec_id, score = map(np.concatenate, zip(*out, strict=True)) if out else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})

    # A grid for each length: each group of vectors meets each group of queries once.
    size = F.size("embedding").alias("size")
    number = lambda groups: F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    stored = vectors.select("vec_id", "embedding", size, number(rows).alias("row"), F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"))
    asked = queries.select("vec_id", "embedding", size, number(columns).alias("column"), F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("row"))
    found = stored.groupBy("size", "row", "column").cogroup(asked.groupBy("size", "row", "column")).applyInArrow(compare, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
