"""Quality rules: fixed limits on length and repetition, then a likelihood ratio against trusted text.

The ratio compares two multinomials over hashed runs of four bytes, one of the trusted documents and
one of the whole corpus. Averaged over a text, it is negative when the text looks less like trusted
text than the corpus does. Every document is held against the same threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.grams import UNIT, byte_grams, log_ratios, text_scores, trusted_ids
from logscope.llm.texts import (
    CARRIED,
    SPACE,
    covered,
    mixed,
    narrow,
    owners,
    per_text,
    slices,
    span_hashes,
    text_buffer,
    window_hashes,
    with_carried,
    word_spans,
)
from logscope.sources.tables import table_path

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LEAST = -0.2  # mean log ratio of a kept text; a language that trusted text holds less of falls a little below 0
BUCKETS = 1 << 16
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _within(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal hashes of one text together, and which of them equal the one before."""
    keys = mixed(hashes ^ mixed(doc.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order[1:]] == keys[order[:-1]]
    return order, same


def measure(data: np.ndarray, offsets: np.ndarray, window: int = 8) -> dict[str, np.ndarray]:
    """The measures of each text in a column of bytes."""
    starts, ends, first = word_spans(data, offsets)
    owner, texts = owners(first), len(offsets) - 1
    characters = (data & 0xC0) != 0x80  # each character's first byte

    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    begin = begin[begin < len(data)]
    doc = np.searchsorted(offsets, begin, "right") - 1
    end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, begin)], offsets[doc + 1])
    worded = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end, doc = begin[worded], end[worded], doc[worded]
    order, same = _within(span_hashes(data, begin, end), doc)
    dup_lines = np.bincount(doc[order[same]], minlength=texts)

    hashes = window_hashes(span_hashes(data, starts, ends), window)
    at = np.flatnonzero(owner[:len(hashes)] == owner[window - 1:]) if len(hashes) else np.zeros(0, np.int64)
    order, same = _within(hashes[at], owner[at])
    repeated = same.copy()
    repeated[:-1] |= same[1:]
    return {"n_words": np.diff(first), "word_chars": per_text(characters & ~SPACE[data], offsets),
            "n_symbols": per_text(SYMBOLS[data], offsets), "n_dup_lines": dup_lines,
            "n_repeat_words": per_text(covered(at[order[repeated]], window, len(owner)), first)}


def judge(docs: DataFrame, trusted: DataFrame, least: float = LEAST) -> DataFrame:
    """Measures and verdict of each document; ``trusted`` has the ``doc_id`` of each trusted one.

    ``n_words`` counts runs of characters other than white space, ``word_chars`` their characters,
    ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an
    earlier line, and ``n_repeat_words`` the words in eight-word windows that occur twice or more in
    the text. ``base_failed`` is true below 20 words or with over 30 % repeated words. ``log_ratio``
    is the mean over the text's n-grams, and ``kept`` is false if ``base_failed`` or below ``least``.

    A null or empty text has zero measures and fails. Repeated rows are judged alike. Further
    columns are ignored, but for a struct named ``carried``, which is kept together with the text.
    """
    weights = log_ratios(docs, trusted, byte_grams, BUCKETS)
    docs = narrow(docs)
    more = ["text", CARRIED] if CARRIED in docs.columns else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_buffer(part["text"])
                total, grams = text_scores(*byte_grams(data, offsets), weights, part.num_rows)
                yield pa.record_batch({"doc_id": part["doc_id"], **measure(data, offsets),
                                       "log_ratio": total / np.maximum(grams, 1) / UNIT, **{c: part[c] for c in more}})

    schema = with_carried(f"doc_id long, {MEASURES}, log_ratio double" + ", text string" * bool(more), docs)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = docs.mapInArrow(run, schema).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of each document, with the well-labelled documents as trusted text."""
    trusted = trusted_ids(spark.read.parquet(table_path(data_dir, "labels")))
    judged = judge(spark.read.parquet(table_path(data_dir, "documents")), trusted)
    names = [m.split()[0] for m in MEASURES.split(", ")]
    return judged.select("doc_id", *names, "base_failed", "kept", "log_ratio")
