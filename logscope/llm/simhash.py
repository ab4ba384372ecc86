"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

The search follows the general pigeonhole principle. The 64 bits are cut into parts, correlated bits
together, and each part gets its own threshold, summing to ``distance + 1`` less one for each part.
Two fingerprints within the distance must then agree within the threshold on at least one part. Part
sizes and thresholds come from a dynamic programme that minimises the estimated probes and
candidates. Each fingerprint probes the values around its own in each part; those that meet there are
verified over all 64 bits.

Only distinct fingerprints are searched, and a set of close ones becomes a few links, never all
pairs. Values that very many distinct fingerprints share are resolved by common midpoints instead,
at a fixed cost for each fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.components import connected_components
from logscope.llm.texts import CARRIED, look_up, narrow, slices, with_carried
from logscope.session import shared_dir
from logscope.sources.tables import table_path

BITS = 64
SAMPLE = 2_000  # fingerprints from which candidate counts are estimated
CROWD = 20_000  # distinct fingerprints that may meet at one value and be compared in one task
PROBE_COST = 400  # of shuffling one probe, in comparisons of two fingerprints


def fingerprint(text: str, shingle: int) -> int:
    """Bit by bit the majority of the shingles' XXH64 hashes (seed 42), over the text with A-Z in lower case."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = (ends - [len(w) for w in words]).tolist()
    digest = xxhash.xxh64_intdigest
    size = min(shingle, len(words))
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist(), strict=False)], np.uint64)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``print``, the 64-bit fingerprint as a signed integer (0 for a text without words).

    A struct named ``carried`` is kept.
    """
    docs = narrow(docs)
    more = [CARRIED] if CARRIED in docs.columns else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                prints = [fingerprint(t, shingle) for t in part["text"].to_pylist()]
                yield pa.record_batch({"doc_id": part["doc_id"], "print": pa.array(prints, pa.int64())} | {c: part[c] for c in more})

    return docs.mapInArrow(run, with_carried("doc_id long, print long", docs))


def choose_parts(sample: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """Bits and threshold of each part, at the least estimated cost for ``total`` fingerprints."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    spread = np.where(bits.std(axis=0) > 0, bits.std(axis=0), 1)
    related = np.abs((bits - bits.mean(axis=0)).T @ (bits - bits.mean(axis=0)) / max(1, len(sample)) / np.outer(spread, spread))
    a, b = np.triu_indices(len(sample), 1)
    differ = sample[a] ^ sample[b]
    best = (math.inf, [])
    for count in range(1, distance + 2):
        parts, free = [], set(range(BITS))
        for k in range(count):  # grow each part by the free bit most related to it
            part = [min(free)]
            free.remove(part[0])
            while len(part) < (BITS * (k + 1)) // count - (BITS * k) // count:
                part.append(max(free, key=lambda x: (related[x, part].sum(), -x)))
                free.remove(part[-1])
            parts.append(sorted(part))
        # plans[s]: the least cost at which the parts so far have thresholds plus one summing to s
        plans = {0: (0.0, [])}
        for part in parts:
            apart = np.bitwise_count(differ & np.uint64(sum(1 << x for x in part)))
            nextone: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in plans.items():
                for threshold in range(-1, distance - spent + 1):
                    probes = sum(math.comb(len(part), r) for r in range(threshold + 1))
                    meet = (np.count_nonzero(apart <= threshold) + 1) / (len(differ) + 1) if threshold >= 0 else 0
                    meet = max(meet, probes / 2.0 ** len(part)) if threshold >= 0 else 0
                    new = cost + total * probes * PROBE_COST + total * total / 2 * meet
                    if new < nextone.get(spent + threshold + 1, (math.inf,))[0]:
                        nextone[spent + threshold + 1] = (new, [*chosen, (part, threshold)])
            plans = nextone
        best = min(best, plans[distance + 1], key=lambda x: x[0])
    return [(part, threshold) for part, threshold in best[1] if threshold >= 0]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(bits: list[int], most: int) -> list[int]:
    """Every mask with up to ``most`` of the bits set, the empty one first."""
    return [_signed(sum(1 << b for b in chosen)) for r in range(most + 1) for chosen in combinations(bits, r)]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Fingerprints and probe marks of each value, from rows sorted by part and value."""
    rest = np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("part", "value", "print", "own")])
        rows = np.concatenate([rest, rows], axis=1)
        edges = np.flatnonzero(np.any(np.diff(rows[:2], axis=1), axis=0)) + 1
        if len(edges):
            for a, b in zip([0, *edges[:-1].tolist()], edges.tolist(), strict=True):
                if b - a > 1:
                    yield rows[2, a:b], rows[3, a:b]
            rest = rows[:, edges[-1]:]
        else:
            rest = rows
    if rest.shape[1] > 1:
        yield rest[2], rest[3]


def _links(prints: np.ndarray, own: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join the close fingerprints of one value as all close pairs would.

    Fingerprints leave the search once reached, so a dense group takes few comparisons.
    """
    order = np.argsort(-own, kind="stable")
    left, mine = np.ascontiguousarray(prints[order]), own[order]
    links, queue = [], []
    while len(left) > 1 or queue:
        if not queue:
            if not mine[0]:  # only probes are left, and they meet elsewhere
                break
            queue, left, mine = [(left[0], mine[0])], left[1:], mine[1:]
        at, is_own = queue.pop()
        near = np.bitwise_count((left ^ at).view(np.uint64)) <= distance  # of signed numbers it counts absolute values
        if not is_own:
            near &= mine > 0
        if near.any():
            links += [(int(at), x) for x in left[near].tolist()]
            queue += zip(left[near], mine[near], strict=True)
            left, mine = left[~near], mine[~near]
    return links


def _by_midpoints(prints: DataFrame, distance: int) -> DataFrame:
    """Links for fingerprints that crowd together: two within the distance share a midpoint.

    Fingerprints around one midpoint are all within the distance of each other, so each is linked to
    the smallest.
    """
    flips = F.array(*[F.lit(x) for x in _flips(list(range(BITS)), (distance + 1) // 2)])
    around = prints.select("print", F.explode(flips).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("middle"))
    least = around.groupBy("middle").agg(F.min("print").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    return around.join(least, "middle").select(F.col("print").alias("a"), "b").where("a != b").distinct()


def close_links(prints: DataFrame, distance: int = 4, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints whose components are those of all pairs within the distance."""
    if distance % 2:
        raise ValueError("the distance must be even")
    total = prints.count()
    if total < 2:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    sample = prints.orderBy(F.xxhash64("print")).limit(SAMPLE)
    plan = choose_parts(np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64), total, distance)
    probes = []
    for number, (bits, threshold) in enumerate(plan):
        value = F.col("print").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        probes += [F.struct(F.lit(number).alias("part"), value.bitwiseXOR(F.lit(x)).alias("value"), F.lit(int(x == 0)).alias("own"))
                   for x in _flips(bits, threshold)]
    keyed = prints.select("print", F.explode(F.array(*probes)).alias("probe")).select("print", "probe.*")
    crowded = keyed.groupBy("part", "value").count().where(F.col("count") > crowd).select("part", "value")
    crowded = crowded.checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, own in _groups(batches):
            if links := _links(values, own, distance):
                a, b = zip(*links, strict=True)
                yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    thin = keyed.join(crowded, ["part", "value"], "left_anti").repartition("part", "value").sortWithinPartitions("part", "value")
    links = thin.mapInArrow(run, "a long, b long")
    if crowded.isEmpty():
        return links
    return links.unionByName(_by_midpoints(keyed.join(crowded, ["part", "value"], "left_semi").select("print").distinct(), distance))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Each document's ``print`` and ``component_id``, the smallest ``doc_id`` that links of close prints reach.

    Texts without words (also null ones) have the fingerprint 0 and are linked like any other. Rows
    that share a ``doc_id`` each get a row. A null ``doc_id`` is never a component's id, unless all of
    its documents have none; ``root``, a fingerprint, names each component for certain. An empty table gives
    an empty result. Further columns are ignored, but for a struct named ``carried``, which is kept.
    """
    shared_dir(docs.sparkSession)
    printed = fingerprints(docs, shingle).checkpoint()
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("pages")).checkpoint()
    roots = connected_components(close_links(distinct.select("print"), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("pages"))
    more = [CARRIED] if CARRIED in printed.columns else []
    # Neither a large component nor a text with many copies meets its name in a single task.
    named = look_up(rooted, ids, "root", "component_id", "print", distinct.count())
    found = named.select("print", F.struct("component_id", "root").alias("found"), "pages")
    return look_up(printed, found, "print", "found", "doc_id", printed.count()).select("doc_id", "print", "found.*", *more)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, named by its smallest id, with the document's fingerprint."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
