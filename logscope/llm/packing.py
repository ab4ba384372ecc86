"""Pack documents into training sequences of a fixed number of tokens.

Documents are dealt at random into groups of bounded size, and each group is packed by itself. What
doesn't fill a sequence alone is placed first-fit decreasing: a tournament tree over the sequences'
free room finds the first that fits in logarithmic time. The emptiest sequences are then cut to fill
the room left in the others, and the last one is cut into sequences whose lengths are powers of two,
which need no padding.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.chunks import ByteEncoder
from logscope.llm.texts import groups_for, narrow, slices, text_bytes
from logscope.sources.tables import table_path

RESULT = ("doc_id long, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
RANKS = "byte_bpe_50k.tiktoken"


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Numbers of the items in each bin; the largest go first, each into the first bin with room."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # a node holds the most room below it
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < sizes[item]:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        room[node] -= sizes[item]
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def fill_up(bins: list[list[tuple]], capacity: int) -> list[list[tuple]]:
    """Cut pieces ``(item, start, length)`` of the emptiest bins until at most one bin has room.

    That bin becomes bins whose lengths are powers of two.
    """
    length = lambda pieces: sum(p[2] for p in pieces)

    def take(pieces: list[tuple], n: int) -> list[tuple]:
        """Move ``n`` tokens out of ``pieces``, cutting one piece at most."""
        out = []
        while n:
            item, start, size = pieces.pop()
            if size > n:
                pieces.append((item, start + n, size - n))
                size = n
            out.append((item, start, size))
            n -= size
        return out

    bins = sorted((list(b) for b in bins), key=length, reverse=True)
    done, last = 0, len(bins) - 1
    while done < last:
        room = capacity - length(bins[done])
        bins[done] += take(bins[last], min(room, length(bins[last])))
        done += length(bins[done]) == capacity
        last -= not bins[last]
    bins = [b for b in bins if b]
    if bins and (rest := length(bins[-1])) < capacity:
        pieces = bins.pop()
        bins += [take(pieces, 1 << bit) for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return bins


def pack(docs: DataFrame, ranks: str, capacity: int = 2048, end_id: int = 1, group_bytes: int = 8 << 20) -> DataFrame:
    """One row for each piece of a document, saying where it lies in which sequence.

    ``ranks`` is the path of the tokenizer's rank file. Each document's ids are followed by
    ``end_id``. Returns ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``ids``, their ``ids_crc32`` (as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence, gapless from 0.

    A null or empty text is a document of ``end_id`` alone. Repeated rows and a null ``doc_id`` are
    packed like any other. An empty table gives no rows. Further columns are ignored.
    """
    with open(ranks, "rb") as file:
        vocabulary = file.read()
    docs = narrow(docs).select("doc_id", "text")
    group = F.pmod(F.xxhash64("doc_id", F.lit("packing")), F.lit(groups_for(text_bytes(docs), group_bytes)))
    made: list[ByteEncoder] = []

    def place(table: pa.Table) -> pa.Table:
        if not made:
            made.append(ByteEncoder(vocabulary))
        number = table["group"][0].as_py()
        table = table.take(pa.array(np.argsort(table["doc_id"].fill_null(-1).to_numpy(), kind="stable")))
        end = np.array([end_id], "<u4").tobytes()
        ids = [x + end for part in slices(table) for x in made[0].texts(part["text"].to_pylist())]
        sizes = [len(x) // 4 for x in ids]
        bins = [[(i, at, capacity)] for i, n in enumerate(sizes) for at in range(0, n - capacity + 1, capacity)]
        rest = [(i, n - n % capacity, n % capacity) for i, n in enumerate(sizes) if n % capacity]
        bins += fill_up([[rest[i] for i in b] for b in first_fit_decreasing([r[2] for r in rest], capacity)], capacity)
        rows = []
        for sequence, pieces in enumerate(bins):
            offset = 0
            for i, start, length in pieces:
                rows.append((i, start, length, (number << 32) + sequence, offset))
                offset += length
        item, start, length, sequence, offset = np.array(rows, np.int64).reshape(-1, 5).T
        parts = [ids[i][4 * a:4 * (a + n)] for i, a, n in zip(item.tolist(), start.tolist(), length.tolist(), strict=True)]
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(item)), "start": start, "length": length,
            "ids": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(length)]).astype(np.int32),
                                            np.frombuffer(b"".join(parts), np.int32)),
            "ids_crc32": [zlib.crc32(p) for p in parts], "doc_tokens": np.array(sizes, np.int64)[item],
            "sequence_id": sequence, "offset": offset})

    return docs.withColumn("group", group).groupBy("group").applyInArrow(place, RESULT)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2048 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return pack(spark.read.parquet(table_path(data_dir, "documents")), ranks).drop("ids")
