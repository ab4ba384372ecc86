"""Rank documents by the words they share with a query: exact search in ball trees.

A document becomes a sparse vector that holds, for each query word in it, what the word adds to a
score. A score is then the inner product with a query's vector of zeros and ones. Each task puts its
documents into ball trees. No document in a ball scores more than its centre does, plus the ball's
radius times the query's length, so a search takes the most promising ball first and ends when none is
left that could hold a better document. Bounds are rounded up; scores are exact integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.llm.texts import NO_ID, groups_for, narrow, owners, slices, span_hashes, text_buffer, word_spans
from logscope.session import shared_dir
from logscope.sources.tables import table_path

ITEMS = 1_024  # queries that are searched for in one pass over the documents, about
TREE, LEAF = 16_384, 128  # documents in a tree, and in its smallest balls at most

# Bytes that are part of no word: ASCII characters other than letters and digits.
APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), np.arange(65, 91)).astype(np.uint8)


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each word in a column of texts, and the number of words before each text."""
    data, offsets = text_buffer(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, APART)
    return span_hashes(data, starts, ends), first


def query_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and the hashes of its distinct ``terms``; rows that share an id make one query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = term_hashes(part["text"])
                terms = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.record_batch({"item_id": part["item_id"], "terms": pa.array(terms, pa.list_(pa.int64()))})

    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = rows.mapInArrow(run, "item_id long, terms array<long>")
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("terms"))


def term_counts(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and the places of ``known`` (sorted hashes) it holds, with their ``counts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = term_hashes(part["text"])
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[place] == hashes
                both, counts = np.unique(owners(first)[hit] * np.int64(len(known)) + place[hit], return_counts=True)
                edges = pa.array(np.searchsorted(both, np.arange(part.num_rows + 1) * len(known)), pa.int32())
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "n": pa.array(np.diff(first), pa.int64()),
                    "terms": pa.ListArray.from_arrays(edges, pa.array(both % len(known), pa.int32())),
                    "counts": pa.ListArray.from_arrays(edges, pa.array(counts, pa.int32()))})

    return narrow(docs).select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


class BallTree:
    """Sparse vectors of whole numbers, given as the entries' columns and values and each row's first entry."""

    def __init__(self, columns: np.ndarray, values: np.ndarray, first: np.ndarray, width: int):
        self.width = width
        self.columns, self.values, self.first = columns, values, first
        self.balls: list[tuple] = []  # centre, radius, and either two balls or a leaf's columns, values, first entries and rows
        self._build(np.arange(len(first) - 1))

    def _rows(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = self.first[rows + 1] - self.first[rows]
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], sizes)
        return self.columns[at], self.values[at], first

    def _build(self, rows: np.ndarray) -> int:
        columns, values, first = self._rows(rows)
        real = values.astype(np.float64)
        square = np.add.reduceat(real * real, first[:-1])
        centre = np.bincount(columns, real, self.width) / len(rows)

        def far(point: np.ndarray) -> np.ndarray:
            return square - 2 * np.add.reduceat(real * point[columns], first[:-1]) + point @ point

        away = far(centre)
        # Rounding errors are far below this share of the numbers that the distances are made of.
        radius = math.sqrt(max(away.max(), 0) + 1e-9 * (square.max() + centre @ centre))
        number = len(self.balls)
        self.balls.append(())
        if len(rows) <= LEAF:
            inside = (columns, values, first[:-1], rows)
        else:
            # Two rows far apart give the direction in which the ball is halved.
            one = self._dense(rows[int(away.argmax())])
            other = self._dense(rows[int(far(one).argmax())])
            along = np.argsort(np.add.reduceat(real * (one - other)[columns], first[:-1]), kind="stable")
            half = len(rows) // 2
            inside = (self._build(rows[along[:half]]), self._build(rows[along[half:]]))
        self.balls[number] = (centre, radius, inside)
        return number

    def _dense(self, row: int) -> np.ndarray:
        out = np.zeros(self.width)
        a, b = self.first[row], self.first[row + 1]
        out[self.columns[a:b]] = self.values[a:b]
        return out

    def search(self, wanted: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge into ``best`` (scores and ids) the ``k`` rows with the highest sum over the ``wanted`` columns."""
        chosen = np.zeros(self.width, np.int64)
        chosen[wanted] = 1
        length = math.sqrt(len(wanted))
        scores, named = best

        def most(ball: int) -> float:
            centre, radius, _ = self.balls[ball]
            return (float(centre[wanted].sum()) + length * radius) * (1 + 1e-9) + 1

        open_balls = [(-most(0), 0)]
        while open_balls:
            bound, ball = heapq.heappop(open_balls)
            least = int(scores[-1]) if len(scores) == k else 1
            if -bound < least:
                break
            inside = self.balls[ball][2]
            if len(inside) == 2:
                for part in inside:
                    heapq.heappush(open_balls, (-most(part), part))
                continue
            columns, values, first, rows = inside
            found = np.add.reduceat(values * chosen[columns], first)
            good = np.flatnonzero(found >= least)
            if len(good):
                scores, named = np.concatenate([scores, found[good]]), np.concatenate([named, ids[rows[good]]])
                order = np.lexsort((named, -scores))[:k]
                scores, named = scores[order], named[order]
        return scores, named


def weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """What a word is worth that so many of all documents hold, in thousandths."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holding.tolist()], np.int64)


def _best_in_pass(docs: DataFrame, queries: dict, k: int) -> DataFrame:
    """The best documents of each task for the ``queries`` (hashes of their terms by id)."""
    known = np.unique(np.concatenate([*queries.values(), np.zeros(1, np.int64)]).view(np.uint64))
    counted = term_counts(docs, known).checkpoint(eager=True)  # read for the counts, then for the search
    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(known), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row for each known term at most
        holding[term] = n
    worth = weights(documents, holding)
    wanted = {i: np.searchsorted(known, terms.view(np.uint64)) for i, terms in queries.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {i: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for i in wanted}
        waiting: list[pa.RecordBatch] = []

        def flush() -> None:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            sizes = rows["terms"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
            columns, counts = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            slow = np.repeat(50 + 50 * rows["n"].to_numpy() * documents // total, sizes)
            values = worth[columns] * (1_000_000_000 * counts // (1_000 * counts + 20 * slow))
            tree = BallTree(columns, values, np.concatenate([[0], np.cumsum(sizes)]), len(known))
            ids = rows["doc_id"].fill_null(NO_ID).to_numpy()
            for item, terms in wanted.items():
                best[item] = tree.search(terms, ids, best[item], k)

        for batch in batches:
            for at in range(0, batch.num_rows, TREE):
                waiting.append(batch.slice(at, TREE))
                if sum(b.num_rows for b in waiting) >= TREE:
                    flush()
        if waiting:
            flush()
        for item, (scores, ids) in best.items():
            yield pa.record_batch({"item_id": pa.array([item] * len(ids), pa.int64()), "doc_id": pa.array(ids, mask=ids == NO_ID),
                                   "score": pa.array(scores, pa.int64())})

    return counted.where("size(terms) > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms are runs of ASCII
    letters and digits and of all characters beyond ASCII, with A to Z in lower case. A term counts for
    more the fewer documents hold it, and for less in documents longer than the average, of which half
    their length counts. Documents without any of an item's terms aren't listed. Equal scores go by ``doc_id``.

    Null and empty texts have no terms. Items that share an id are searched for as one; repeated documents
    are ranked each on their own, and those without an id after the others. Empty tables give an empty
    result. Further columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    asked = query_terms(items).where("size(terms) > 0").checkpoint(eager=True)
    passes = groups_for(asked.count(), ITEMS)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        if rows:
            found = found.unionByName(_best_in_pass(docs, {r.item_id: np.array(r.terms, np.int64) for r in rows}, k))
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, to find where a benchmark has leaked."""
    return rank_documents(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
