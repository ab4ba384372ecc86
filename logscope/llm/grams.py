"""Two multinomials over hashed n-grams, one of a trusted target and one of the raw corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logscope.llm.texts import narrow, owners, slices, span_hashes, text_buffer, window_hashes, word_spans

UNIT = 1 << 20  # weights are whole numbers of this fraction, so sums don't depend on their order

PRIOR = 10.0

TRUSTED = 1_000_000  # most target documents that a model is fitted on; their ids go to every executor

# From a column's bytes and offsets: each n-gram's bucket and the number of its text.
Bucketer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def byte_grams(data: np.ndarray, offsets: np.ndarray, size: int = 4, bits: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Runs of four bytes inside one text."""
    doc = owners(offsets)
    if len(data) < size:
        return np.zeros(0, np.int64), doc[:0]
    count, gram = len(data) - size + 1, np.zeros(len(data) - size + 1, np.uint32)
    for i in range(size):
        gram |= data[i:i + count].astype(np.uint32) << np.uint32(8 * i)
    inside = doc[:count] == doc[size - 1:]
    return ((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)).astype(np.int64)[inside], doc[:count][inside]


def word_grams(data: np.ndarray, offsets: np.ndarray, buckets: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """Single words and pairs of neighbouring words."""
    starts, ends, first = word_spans(data, offsets)
    words, doc = span_hashes(data, starts, ends), owners(first)
    same = doc[:-1] == doc[1:]
    hashes = np.concatenate([words, window_hashes(words, 2)[same]])
    return (hashes % np.uint64(buckets)).astype(np.int64), np.concatenate([doc, doc[:-1][same]])


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()


def bounded_ids(ids: DataFrame, most: int) -> DataFrame:
    """The different ids if there are at most ``most``, else a sample of about that many, chosen by hash."""
    ids = ids.select("doc_id").distinct()
    share = most / max(1, ids.count())
    return ids if share >= 1 else ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int(share * (1 << 32)))


def log_ratios(docs: DataFrame, trusted: DataFrame, grams: Bucketer, buckets: int, most: int = TRUSTED) -> np.ndarray:
    """For each bucket the log of its share of the trusted n-grams over its share of all, in units of ``1 / UNIT``.

    The corpus counts cover all documents. ``trusted`` has the ``doc_id`` of each target document, of
    which about ``most`` are used: so few ids can be broadcast, and no text has to move to meet its
    mark. Both the trusted count and the one expected from the whole corpus start at ``PRIOR``, so
    rare n-grams say little, and without any trusted text all ratios are 0.
    """
    good = F.broadcast(bounded_ids(trusted, most).withColumn("good", F.lit(True)))
    marked = narrow(docs).select("doc_id", "text").join(good, "doc_id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, buckets), np.int64)
        for batch in batches:
            for part in slices(batch):
                bucket, doc = grams(*text_buffer(part["text"]))
                good = part["good"].fill_null(False).to_numpy(zero_copy_only=False)[doc]
                total += [np.bincount(bucket, minlength=buckets), np.bincount(bucket[good], minlength=buckets)]
        full = np.flatnonzero(total[0])
        yield pa.record_batch({"bucket": full, "n": total[0][full], "n_good": total[1][full]})

    rows = (marked.select("text", "good").mapInArrow(count, "bucket long, n long, n_good long")
            .groupBy("bucket").agg(F.sum("n"), F.sum("n_good")).collect())  # one row a bucket at most
    raw, good = np.zeros((2, buckets))
    for bucket, n, n_good in rows:
        raw[bucket], good[bucket] = n, n_good
    expected = raw * good.sum() / max(1, raw.sum())
    return np.round(np.log((good + PRIOR) / (expected + PRIOR)) * UNIT).astype(np.int64)


def text_scores(bucket: np.ndarray, doc: np.ndarray, weights: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The sum of each text's weights (a whole number of units), and its number of n-grams."""
    order = np.argsort(doc, kind="stable")
    total = np.zeros(len(doc) + 1, np.int64)
    np.cumsum(weights[bucket[order]], out=total[1:])
    edges = np.searchsorted(doc[order], np.arange(texts + 1))
    return total[edges[1:]] - total[edges[:-1]], np.diff(edges)
