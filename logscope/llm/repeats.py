"""Remove passages that an earlier document already holds.

Every window of a fixed number of words gets a Rabin-Karp hash. Documents are dealt into chunks; a
chunk sends each of its distinct window hashes once, with the first of its documents that holds it,
to the hash's bucket. A bucket finds the first document of the whole corpus for each hash and tells
the other chunks which of their hashes came earlier elsewhere. So a passage that a third of all
documents share costs one entry for each chunk, and no group grows with the number of copies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.texts import (
    CARRIED,
    NO_ID,
    covered,
    groups_for,
    narrow,
    owners,
    per_text,
    span_hashes,
    text_buffer,
    text_bytes,
    window_hashes,
    with_carried,
    word_spans,
)
from logscope.sources.tables import table_path

PACKS = "bucket int, chunk int, docs binary, counts binary, hashes binary"
SEEN = "chunk int, hashes binary"
RESULT = "doc_id long, text string, n_words long, n_removed long, removed array<struct<first:long,last:long>>"


def _packed(hashes: np.ndarray) -> bytes:
    """Byte planes: the leading bytes, which a bucket's hashes share, then compress away."""
    return hashes.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _by_id(chunk: pa.Table) -> tuple[pa.Table, np.ndarray]:
    ids = chunk["doc_id"].fill_null(NO_ID).to_numpy()
    order = np.argsort(ids, kind="stable")
    return chunk.take(pa.array(order)), ids[order]


def _windows(chunk: pa.Table, size: int):
    """Hash and start of each window inside one document, with the words' documents and counts."""
    data, offsets = text_buffer(chunk["text"])
    starts, ends, first = word_spans(data, offsets)
    owner = owners(first)
    hashes = window_hashes(span_hashes(data, starts, ends), size)
    begins = np.flatnonzero(owner[:len(hashes)] == owner[size - 1:]) if len(hashes) else np.zeros(0, np.int64)
    return hashes[begins], begins, owner, first


def remove_repeats(docs: DataFrame, window: int = 13, join_all: bool = True, chunk_bytes: int = 8 << 20) -> DataFrame:
    """Cut out each word that lies in a window whose word sequence also starts in an earlier document.

    Words are runs of characters other than white space; the earlier document is the one with the
    smaller ``doc_id``. All windows are judged on the input. Returns for each row ``doc_id``,
    ``text`` (the kept words, joined by one space), ``n_words``, ``n_removed`` and ``removed``, the
    maximal intervals of removed words, first and last inclusive. Without ``join_all``, texts that
    lose no word stay as they are.

    A null text counts as empty. A null ``doc_id`` counts as later than all others. Rows that share
    a ``doc_id`` are equally early and don't remove each other's words. An empty table gives an
    empty result. Further columns are ignored, but for a struct named ``carried``, which is kept.
    """
    docs = narrow(docs)
    size = text_bytes(docs)
    bits = max(8, math.ceil(math.log2(groups_for(size, chunk_bytes // 2))))
    dealt = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(groups_for(size, chunk_bytes))).cast("int"))
    carried = CARRIED in docs.columns

    def pack(chunk: pa.Table) -> pa.Table:
        number = chunk["chunk"][0].as_py()
        chunk, ids = _by_id(chunk)
        hashes, begins, owner, _ = _windows(chunk, window)
        hashes, at = np.unique(hashes, return_index=True)  # of equal hashes the first, so the smallest doc_id
        doc = owner[begins[at]]
        bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64)
        order = np.lexsort((doc, bucket))
        hashes, doc, bucket = hashes[order], doc[order], bucket[order]
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        rows = []
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            runs = np.flatnonzero(np.diff(doc[a:b], prepend=-1))
            rows.append({"bucket": int(bucket[a]), "chunk": number, "docs": ids[doc[a:b][runs]].tobytes(),
                         "counts": np.diff(runs, append=b - a).astype(np.uint32).tobytes(), "hashes": _packed(hashes[a:b])})
        return pa.Table.from_pylist(rows, schema=pa.schema(
            [("bucket", pa.int32()), ("chunk", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())]))

    def earlier(packs: pa.Table) -> pa.Table:
        hashes, docs, chunks = [], [], []
        for row in packs.to_pylist():
            counts = np.frombuffer(row["counts"], np.uint32)
            hashes.append(_unpacked(row["hashes"]))
            docs.append(np.repeat(np.frombuffer(row["docs"], np.int64), counts))
            chunks.append(np.full(len(hashes[-1]), row["chunk"], np.int32))
        h = np.concatenate(hashes)
        order = np.argsort(h)
        h, doc, chunk = h[order], np.concatenate(docs)[order], np.concatenate(chunks)[order]
        runs = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
        late = doc > np.repeat(np.minimum.reduceat(doc, runs), np.diff(runs, append=len(h)))
        h, chunk = h[late], chunk[late]
        order = np.argsort(chunk, kind="stable")
        h, chunk = h[order], chunk[order]
        edges = np.flatnonzero(np.diff(chunk, prepend=-1, append=-1))
        rows = [{"chunk": int(chunk[a]), "hashes": _packed(h[a:b])} for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.Table.from_pylist(rows, schema=pa.schema([("chunk", pa.int32()), ("hashes", pa.binary())]))

    def cut(chunk: pa.Table, seen: pa.Table) -> pa.Table:
        chunk, ids = _by_id(chunk)
        hashes, begins, owner, first = _windows(chunk, window)
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *map(_unpacked, seen["hashes"].to_pylist())]))
        order = np.argsort(hashes, kind="stable")
        h, doc = hashes[order], ids[owner[begins[order]]]
        runs = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])) if len(h) else np.zeros(0, np.int64)
        late = doc > np.repeat(doc[runs], np.diff(runs, append=len(h)))
        if len(known):
            late |= known[np.minimum(np.searchsorted(known, h), len(known) - 1)] == h
        gone = covered(begins[order[late]], window, len(owner))
        head = gone & np.concatenate([[True], ~gone[:-1] | (owner[1:] != owner[:-1])]) if len(gone) else gone
        tail = gone & np.concatenate([~gone[1:] | (owner[1:] != owner[:-1]), [True]]) if len(gone) else gone
        spans = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(per_text(head, first))]).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(np.flatnonzero(x) - first[owner[x]]) for x in (head, tail)], ["first", "last"]))
        removed, kept = per_text(gone, first), []
        for i, text in enumerate(chunk["text"].to_pylist()):
            if not (join_all or removed[i]):
                kept.append(text.encode())
                continue
            words = text.encode().split()  # bytes split at exactly the ASCII white space
            if removed[i]:
                words = [w for w, out in zip(words, gone[first[i]:first[i + 1]].tolist(), strict=True) if not out]
            kept.append(b" ".join(words))
        columns = {"doc_id": chunk["doc_id"], "text": pa.array(kept, pa.binary()).cast(pa.string()),
                   "n_words": np.diff(first), "n_removed": removed, "removed": spans}
        return pa.table(columns | ({CARRIED: chunk[CARRIED]} if carried else {}))

    seen = dealt.groupBy("chunk").applyInArrow(pack, PACKS).groupBy("bucket").applyInArrow(earlier, SEEN)
    return dealt.groupBy("chunk").cogroup(seen.groupBy("chunk")).applyInArrow(cut, with_carried(RESULT, docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many words repeat a 13-word passage of an earlier one, and a digest of the rest."""
    cut = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
