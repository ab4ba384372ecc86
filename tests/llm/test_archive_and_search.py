"""The archive as an exact round trip, and ranked search against scores of every pair."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tempfile
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logscope.llm import lexical, warc

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def test_archive_restores_every_record(spark):
    # Made-up pages: copies short and long, nulls, a repeated row, line ends in an address.
    big, rng = "<p>é</p>" * 40, random.Random(5)
    pages = [(i, f"http://h{i}.example/", rng.choice([big, big, "x" * 99, "x" * 100, f"<b>{i}</b>" * 30]), "y") for i in range(3, 300)]
    pages += [(1, None, None, "y"), (2, "http://a.example/\r\nb", "", "y"), pages[0], pages[0], (None, "http://n.example/", big, "y"), (None, None, "only" * 40, "y")]
    rng.shuffle(pages)
    path = tempfile.mkdtemp(prefix="logscope-warc-")
    warc.archive(spark.createDataFrame(pages, "page_id long, url string, html string, digest string"), f"{path}/a")
    first: dict = {}
    for i, _, html, _ in pages:
        first[html or ""] = min(first.get(html or "", math.inf), math.inf if i is None else i)
    want = Counter()
    for i, _, html, _ in pages:
        raw = (html or "").encode()
        again = len(raw) >= 100 and (math.inf if i is None else i) > first[html]
        want[i, len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", first[html] if again else None, raw] += 1
    rows = warc.restore(spark, f"{path}/a").collect()
    assert Counter((r.page_id, r["size"], r.digest, r.record_type, r.refers_to, bytes(r.payload)) for r in rows) == want
    for r in rows:
        header, block = bytes(r.record).split(b"\r\n\r\n", 1)
        assert header + b"\r\n\r\n" == bytes(r.header) and header.startswith(b"WARC/1.1\r\nWARC-Type: ")
        assert block == (b"" if r.record_type == "revisit" else bytes(r.payload)) + b"\r\n\r\n"
        assert f"Content-Length: {len(block) - 4}".encode() in header.split(b"\r\n")
    stored = spark.read.parquet(f"{path}/a/payloads")
    assert stored.count() == len(first)

    stored.withColumn("payload", F.concat("payload", F.lit(b"!"))).write.parquet(f"{path}/b/payloads")
    spark.read.parquet(f"{path}/a/headers").write.parquet(f"{path}/b/headers")
    with pytest.raises(PySparkException, match="doesn't match its digest"):
        warc.restore(spark, f"{path}/b").select("digest").collect()


def test_empty_archive(spark):
    path = tempfile.mkdtemp(prefix="logscope-warc-")
    warc.archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{path}/a")
    assert warc.restore(spark, f"{path}/a").count() == 0


def _terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


@pytest.mark.parametrize("small_trees", [False, True])
def test_ranking_equals_scores_of_every_pair(spark, monkeypatch, small_trees):
    if small_trees:
        monkeypatch.setattr(lexical, "ITEMS", 7)
        monkeypatch.setattr(lexical, "TREE", 64)
        monkeypatch.setattr(lexical, "LEAF", 4)
    rng = random.Random(6)
    words = ["a1", "Été", "été", "ABC", "abc", "x", "naïve", "日本", *(f"w{i}" for i in range(60))]
    text = lambda n: rng.choice([" ", "-", "\x7f"]).join(rng.choices(words, k=n))
    docs = [(i, text(rng.choice([1, 3, 20, 80])), "z") for i in range(500)]
    docs += [(900, None, "z"), (901, "", "z"), (902, "...", "z"), (None, "a1 x", "z"), docs[7], docs[7], (903, text(30_000), "z")]
    items = [(i, text(rng.choice([1, 2, 9]))) for i in range(20)] + [(20, None), (21, "?"), (22, "unseen"), (3, "日本")]
    bags = [(i, Counter(_terms(t))) for i, t, _ in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    asked: dict = {}
    for i, t in items:
        asked.setdefault(i, set()).update(_terms(t))
    worth = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in b for _, b in bags) + 1))) for s in asked.values() for t in s}
    want = []
    for item, terms in asked.items():
        scored = []
        for i, bag in bags:
            m = 100 - 50 + 50 * bag.total() * n_docs // total
            score = sum(worth[t] * (1_000_000_000 * bag[t] // (1_000 * bag[t] + 20 * m)) for t in terms if bag[t])
            scored += [(-score, i is None, i)] * (score > 0)
        want += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:50], 1)]
    got = lexical.rank_documents(spark.createDataFrame(docs, "doc_id long, text string, terms string").repartition(3),
                                 spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert lexical.rank_documents(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).count() == 0
