"""Choose documents that resemble a target by importance resampling.

Two generative models over hashed words and word pairs, one of the target and one of the raw corpus,
give each document its importance, the log of the likelihood ratio. Gumbel noise added to it makes the
``k`` largest sums a sample without replacement, with chances in proportion to the importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.grams import UNIT, log_ratios, text_scores, trusted_ids, word_grams
from logscope.llm.texts import narrow, slices, text_buffer
from logscope.session import shared_dir
from logscope.sources.tables import table_path

BUCKETS = 10_000


def kth_largest(values: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The ``k``-th largest value, from counts in ever smaller ranges; at most ``few`` values are gathered."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    left = values
    while low < high and left.count() > few:
        width = (high - low) / 1024
        if low + width == low:
            break
        slot = F.least(F.floor((F.col(column) - low) / width), F.lit(1023)).alias("slot")
        ranges = left.groupBy(slot).agg(F.count("*"), F.min(column), F.max(column)).collect()
        for _, count, low, high in sorted(ranges, reverse=True):
            if k <= count:
                break
            k -= count
        left = values.where(F.col(column).between(low, high))
    return low if low == high else left.orderBy(F.col(column).desc()).select(column).limit(k).agg(F.min(column)).first()[0]


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 17) -> DataFrame:
    """``doc_id``, ``log_weight``, ``key`` and ``kept`` for each document.

    ``target`` has the ``doc_id`` of each target document, and ``share`` is the part of all documents
    to keep. ``key`` is the importance with noise that depends on ``doc_id`` and ``seed`` alone, so a
    run can be repeated. Rows whose keys tie with the last one kept are kept too.

    A null or empty text has importance 0. An empty table gives an empty result. Further columns are
    ignored.
    """
    shared_dir(docs.sparkSession)
    weights = log_ratios(docs, target, word_grams, BUCKETS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                total, _ = text_scores(*word_grams(*text_buffer(part["text"])), weights, part.num_rows)
                yield pa.record_batch({"doc_id": part["doc_id"], "log_weight": total / UNIT})

    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = (narrow(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, log_weight double")
             .withColumn("key", F.col("log_weight") - F.log(-F.log(even))).checkpoint())
    k = round(keyed.count() * share)
    least = kth_largest(keyed, "key", k) if k else np.inf
    return keyed.withColumn("kept", F.col("key") >= float(least))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents resampled towards the well-labelled ones, as many as the labels call good."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    share = labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0] or 0.0
    return resample(spark.read.parquet(table_path(data_dir, "documents")), trusted_ids(labels), share)
