"""The language of web pages, from their text, markup, address and host together.

Text likelihoods come from hashed runs of three bytes, counted over all documents whose language is
known. Each page's likeliest language by text alone then teaches how far to trust a declared markup
language and an address suffix, and how common each language is on each host. Host shares are
smoothed towards their site's, a site's towards those of all pages, so a host with few pages borrows
from its neighbours. Bayes' rule joins all evidence into one posterior.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.grams import byte_grams, text_scores
from logscope.llm.texts import look_up, slices, text_buffer
from logscope.session import shared_dir
from logscope.sources.tables import table_path

BITS = 15
BLOCK = 256  # languages whose models are in memory at once
UNIT = 1 << 20
DEPENDENT = 0.2  # neighbouring runs of bytes overlap, so each counts as this much independent evidence
BORROWED = 20.0  # pages that a host or site borrows from the level above
MISLED = 1.0  # pages added to each count of declared languages and suffixes

# Elements that are left out with all they hold: they aren't text, or are alike on all pages of a site.
_LEFT_OUT = re.compile(rb"<(script|style|nav|footer)\b", re.IGNORECASE)
_ENDS = {b"<": re.compile(rb">"), b"<!--": re.compile(rb"-->")} | {
    name: re.compile(rb"</" + name + rb"\s*>", re.IGNORECASE) for name in (b"script", b"style", b"nav", b"footer")}


def visible(page: bytes) -> bytes:
    """A page's text, with a blank for each tag, comment and element that is left out.

    What never ends leaves out its tag alone. The next end of each kind is remembered until it is passed, so
    the page is read once for each kind, however many tags are left open.
    """
    ends: dict[bytes, tuple[int, int]] = {}

    def end(kind: bytes, at: int) -> int:
        if kind not in ends or ends[kind][0] < at:
            found = _ENDS[kind].search(page, at)
            ends[kind] = found.span() if found else (len(page) + 1, 0)
        return ends[kind][1]

    out, at = [], 0
    while (tag := page.find(b"<", at)) >= 0:
        element = _LEFT_OUT.match(page, tag)
        close = end(element[1].lower(), element.end()) if element else end(b"<!--", tag + 4) if page.startswith(b"<!--", tag) else 0
        close = close or end(b"<", tag)
        if not close:
            break
        out += [page[at:tag], b" "]
        at = close
    return b"".join([*out, page[at:]])


def gram_counts(docs: DataFrame) -> tuple[list[str], DataFrame]:
    """All languages, the most frequent first, and how often each one (by its place) has each run of bytes."""
    typed = docs.select("text", F.lower("lang").alias("lang")).where("lang is not null")
    languages = [r[0] for r in typed.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    place = {name: k for k, name in enumerate(languages)}

    def rows(total: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for k, n in total.items():
            bucket = np.flatnonzero(n)
            yield pa.record_batch({"language": np.full(len(bucket), k), "bucket": bucket, "n": n[bucket]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                bucket, doc = byte_grams(*text_buffer(part["text"]), 3, BITS)
                of = np.array([place[n] for n in part["lang"].to_pylist()])[doc]
                for k in np.unique(of).tolist():
                    if k not in total and len(total) == BLOCK:
                        yield from rows(total)
                        total = {}
                    total[k] = total.get(k, 0) + np.bincount(bucket[of == k], minlength=1 << BITS)
        yield from rows(total)

    return languages, typed.mapInArrow(count, "language long, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).checkpoint()


def text_models(counted: DataFrame, first: int, end: int) -> np.ndarray:
    """For the languages from ``first`` to before ``end`` the log-probability of each run of bytes, in units of ``1 / UNIT``."""
    counts = np.full((end - first, 1 << BITS), 0.5)
    rows = counted.where(F.col("language").between(first, end - 1)).toArrow()  # as many rows as the models have entries
    counts[rows["language"].to_numpy() - first, rows["bucket"].to_numpy()] += rows["n"].to_numpy()
    return np.round(np.log(counts / counts.sum(axis=1, keepdims=True)) * UNIT).astype(np.int32)


def _add_scores(pages: DataFrame, models: np.ndarray, last: bool) -> DataFrame:
    """Append each page's log-likelihood in each of the ``models`` to its ``sums``; the ``last`` ones drop the text."""
    kept = ["page_id", "declared", "url"] + ["text"] * (not last)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                plain = pa.array([visible(t.encode()) for t in part["text"].to_pylist()], pa.binary())
                bucket, doc = byte_grams(*text_buffer(plain), 3, BITS)
                new = np.stack([text_scores(bucket, doc, m, part.num_rows)[0] for m in models], axis=1)
                sums = [np.append(np.array(a, np.int64), b) for a, b in zip(part["sums"].to_pylist(), new, strict=True)]
                yield pa.record_batch({c: part[c] for c in kept} | {"sums": pa.array(sums, pa.list_(pa.int64()))})

    return pages.mapInArrow(score, "page_id long, declared string, url string, " + "text string, " * (not last) + "sums array<long>")


def _counts(pages: DataFrame, keys: list[str], count: int) -> DataFrame:
    """For each value of ``keys`` its pages ``n`` of each language and all its ``pages``."""
    guessed = F.map_from_entries(F.collect_list(F.struct("guess", F.col("count").cast("double"))))
    return (pages.groupBy(*keys, "guess").count().groupBy(*keys).agg(guessed.alias("guessed"), F.sum("count").alias("pages"))
            .withColumn("n", F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda k: F.coalesce(F.try_element_at("guessed", k), F.lit(0.0))))
            .drop("guessed"))


def _smoothed(above: Column) -> Column:
    """Shares of the languages among counted pages, smoothed with ``above``, the shares one level up."""
    return F.zip_with("n", above, lambda n, a: (n + BORROWED * a) / (F.col("pages") + BORROWED))


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``page_id``, ``lang`` and its ``probability``, with ``text_lang``, the answer of the text alone.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``docs`` has texts with their ``lang``. Missing
    parts of a page give no evidence: a null page is judged by its address, and one without address
    and text by the shares of all pages. Repeated rows are judged alike. Without any document of a
    known language, the language is null. Further columns are ignored.

    Of the text, scripts, styles, navigation (``nav``) and page ends (``footer``) don't count. A page
    declares its language by ``lang`` in its first ``html`` tag.
    """
    shared_dir(pages.sparkSession)
    languages, counted = gram_counts(docs)
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("text"))
    if not languages:
        none = F.lit(None)
        return pages.select("page_id", none.cast("string").alias("lang"), none.cast("double").alias("probability"), none.cast("string").alias("text_lang"))

    declared = F.lower(F.regexp_extract(F.regexp_extract("text", r"(?i)<html\b([^>]*+)", 1), r"(?i)\blang\s*+=\s*+[\"']?([a-z]+)", 1))
    address = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    scored = pages.withColumn("declared", declared).withColumn("sums", F.array().cast("array<long>"))
    for first in range(0, len(languages), BLOCK):
        end = min(first + BLOCK, len(languages))
        scored = _add_scores(scored, text_models(counted, first, end), end == len(languages))
        if end < len(languages):
            scored = scored.checkpoint()  # else the models of all blocks would be in memory together
    top = F.array_max("sums")
    scored = (scored.withColumn("guess", (F.array_position("sums", top) - 1).cast("int"))
              .withColumn("evidence", F.transform("sums", lambda s: (s - top) / UNIT * DEPENDENT))
              .withColumn("host", address).withColumn("site", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
              .withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1)).drop("url", "sums").checkpoint())

    many, total = len(languages), scored.count()
    guesses = dict(scored.groupBy("guess").count().collect())
    every = np.array([(guesses.get(k, 0) + 1) / (total + many) for k in range(many)])
    site = _counts(scored, ["site"], many).withColumn("site_share", _smoothed(F.array(*map(F.lit, every.tolist()))))
    host = (look_up(_counts(scored, ["host", "site"], many), site, "site", "site_share", "host", total)
            .withColumn("host_share", _smoothed(F.col("site_share"))))

    def trust(column: str) -> DataFrame:
        """How likely each value is in pages of each language, against how likely it is in all pages."""
        sizes = F.array(*[F.lit(float(guesses.get(k, 0))) for k in range(many)])
        common = F.col("pages") / total
        ratio = F.zip_with("n", sizes, lambda n, size: F.log((n + MISLED * common) / (size + MISLED) / common))
        known = F.when(F.col(column) != "", ratio).otherwise(F.array(*[F.lit(0.0)] * many))
        return _counts(scored, [column], many).withColumn(f"{column}_trust", known)

    joined = look_up(scored, host, "host", "host_share", "page_id", total)
    for column in ("declared", "suffix"):
        joined = look_up(joined, trust(column), column, f"{column}_trust", "page_id", total)
    logs = F.transform(F.arrays_zip("evidence", "host_share", "declared_trust", "suffix_trust"),
                       lambda x: x["evidence"] + F.log(x["host_share"]) + x["declared_trust"] + x["suffix_trust"])
    weights = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    names = F.array(*map(F.lit, languages))
    best = F.array_position("logs", F.array_max("logs")).cast("int")
    return joined.withColumn("logs", logs).select(
        "page_id", F.element_at(names, best).alias("lang"),
        (1 / F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)).alias("probability"),
        F.element_at(names, F.col("guess") + 1).alias("text_lang"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every crawled page, with its probability."""
    return identify(spark.read.parquet(table_path(data_dir, "pages")), spark.read.parquet(table_path(data_dir, "documents")))
