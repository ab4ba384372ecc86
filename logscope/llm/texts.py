"""Text columns as byte arrays: words, polynomial hashes and windows, a whole Arrow column at a time."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Further columns travel through an operator in this one struct, so their names can't clash with its own.
CARRIED = "carried"

NO_ID = 2**63 - 1  # stands for a null doc_id where ids are compared: later than every other id

_MASK = 2**64 - 1
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93

# White space that separates words: tab to carriage return, and the space. UTF-8 never uses these bytes inside a character.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def narrow(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` (null: empty), with the carried struct if there is one."""
    more = [CARRIED] if CARRIED in docs.columns else []
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *more)


def carry(docs: DataFrame) -> DataFrame:
    """Pack every column but ``doc_id`` and ``text`` into one struct."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*rest or [F.lit(True).alias("none")]).alias(CARRIED))


def uncarry(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that :func:`carry` packed, in their first order; ``n_chars`` follows the text."""
    def column(name: str):
        if name in ("doc_id", "text"):
            return F.col(name)
        if name == "n_chars":
            return F.length("text").cast("long").alias(name)
        return F.col(CARRIED).getField(name).alias(name)
    return docs.select(*[column(c) for c in columns])


def with_carried(schema: str, docs: DataFrame) -> StructType:
    """An output schema, with the carried struct at its end if ``docs`` have one."""
    out = StructType.fromDDL(schema)
    return out.add(CARRIED, docs.schema[CARRIED].dataType) if CARRIED in docs.columns else out


def look_up(rows: DataFrame, table: DataFrame, key: str, value: str, row_id: str, total: int) -> DataFrame:
    """Add ``value`` from ``table``, which has one row for each ``key`` and its number of ``pages``.

    Keys with over a thousandth of the ``total`` pages are fewer than 1,000 and get broadcast. Their rows
    are then dealt over all tasks by ``row_id``, so the pages of a busy host don't meet in one.
    """
    busy = F.col("pages") * 1000 > total
    often = table.where(busy).select(key, F.col(value).alias("often"))
    seldom = table.where(~busy).select(key, F.lit(0).alias("part"), value)
    part = F.when(F.col("often").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(row_id), F.lit(1000)).cast("int"))
    return (rows.join(F.broadcast(often), key, "left").withColumn("part", part).join(seldom, [key, "part"], "left")
            .withColumn(value, F.coalesce("often", value)).drop("often", "part"))


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts, from which operators derive how many groups to form."""
    return docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0


def groups_for(size: int, each: int) -> int:
    return max(1, math.ceil(size / each))


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes, and where each text starts in them (one more offset than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch | pa.Table, limit: int = 2 << 20) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, so that arrays stay small."""
    if batch.num_rows == 0:
        return
    _, offsets = text_buffer(batch["text"])
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def word_spans(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of words before each text (one more than texts).

    ``apart`` tells for each byte whether it separates words.
    """
    inside = ~apart[data]
    begin, last = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    begin[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 19) -> np.ndarray:
    """A 64-bit polynomial hash of the bytes in each span; spans are in order and don't overlap.

    One running sum of ``byte * base**position`` gives every span's hash as a difference, shifted
    back by the inverse power, so the cost doesn't depend on how long the spans are.
    """
    out = np.empty(len(starts), np.uint64)
    power, inverse = _powers(_BYTE_BASE, 1), _powers(1, 1)
    at = 0
    while at < len(starts):
        base = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, base + block, "right")))
        part = data[base:ends[end - 1]]
        if len(part) >= len(power):
            size = max(len(part) + 1, min(block, len(data)) + 1)
            power, inverse = _powers(_BYTE_BASE, size), _powers(pow(_BYTE_BASE, -1, 2**64), size)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=total[1:])
        a, b = starts[at:end] - base, ends[at:end] - base
        out[at:end] = (total[b] - total[a]) * inverse[a]
        at = end
    return mixed(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The Rabin-Karp hash of every run of ``size`` word hashes, built from runs of doubled width."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, done, width, runs = np.zeros(count, np.uint64), 0, 1, words
    while width <= size:
        if size & width:
            out += runs[done:done + count] * np.uint64(pow(_WORD_BASE, done, 2**64))
            done += width
        if width * 2 <= size:
            runs = runs[:-width] + runs[width:] * np.uint64(pow(_WORD_BASE, width, 2**64))
        width *= 2
    return mixed(out)


def owners(first: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))


def covered(begins: np.ndarray, size: int, words: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that starts at one of ``begins`` (each given once)."""
    change = np.zeros(words + 1, np.int32)
    change[begins] += 1
    change[begins + size] -= 1
    return np.cumsum(change[:-1]) > 0


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one for each word or byte) over each text."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
