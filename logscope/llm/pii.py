"""Find personal data: exact patterns first, then a trained tagger for forms that no pattern covers.

Every kind of span holds a digit or an @ sign, so the tagger reads the text around those. Windows
overlap by half. Where two windows see a character, their scores are averaged by how far the
character is from each window's edge, and one best sequence of tags is then found for the stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.llm.tagger import Tagger, read
from logscope.llm.texts import CARRIED, narrow, slices, text_buffer, with_carried
from logscope.session import shared_dir
from logscope.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 64, 32
EXAMPLES = 3_000  # tagged windows that a tagger is trained on, at most

Span = tuple[int, int, int]  # start, number of the kind, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKS = np.isin(np.arange(256), list(b"0123456789@"))


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Addresses, card numbers and phone numbers in their usual forms; positions count characters.

    Matches of a kind are the leftmost ones and don't overlap. One that fails its check (address
    parts, number of digits, check digit) is dropped. The time is linear in the text's length.
    """
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            spans.append((start, 0, end))
        at = text.find("@", at + 1)
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p := g.lstrip("0")) < 4 and int(p or 0) < 256 for g in m.groups())]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _stretches(codes: np.ndarray) -> list[tuple[int, int]]:
    """Runs of characters near a digit or an @ sign."""
    near = np.flatnonzero((codes == 48) | (codes == 64))
    if not len(near):
        return []
    gaps = np.flatnonzero(np.diff(near) > 2 * STEP)
    begin, end = near[np.append(0, gaps + 1)] - STEP, near[np.append(gaps, len(near) - 1)] + STEP
    return list(zip(np.maximum(begin, 0).tolist(), np.minimum(end, len(codes)).tolist(), strict=True))


def _windows(codes: np.ndarray, start: int, end: int, fill: int = 32) -> list[np.ndarray]:
    """Overlapping windows over a stretch; what lies past its end reads as a space."""
    out = []
    for at in range(start, max(start + 1, end - STEP), STEP):
        part = codes[at:min(at + WINDOW, end)]
        out.append(np.pad(part, (0, WINDOW - len(part)), constant_values=fill))
    return out


def tagged_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Training windows, with the pattern spans as their labels."""
    codes, tags = [], []
    for text in texts:
        code = read(text)
        tag = np.zeros(len(code), np.uint8)
        for start, kind, end in reversed(pattern_spans(text)):
            tag[start:end] = kind + 1
        for start, end in _stretches(code):
            codes += _windows(code, start, end)
            tags += _windows(tag, start, end, 0)
    return np.array(codes).reshape(-1, WINDOW), np.array(tags).reshape(-1, WINDOW)


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """The spans that the tagger finds in each text."""
    codes = [read(t) for t in texts]
    stretches = [(i, a, b) for i, c in enumerate(codes) for a, b in _stretches(c)]
    windows = [_windows(codes[i], a, b) for i, a, b in stretches]
    flat = [w for group in windows for w in group]
    scores = [s for at in range(0, len(flat), 1024) for s in tagger.scores(np.array(flat[at:at + 1024]))]
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]
    found: list[list[Span]] = [[] for _ in texts]
    done, merged = 0, []
    for (_, a, b), group in zip(stretches, windows, strict=True):
        total = np.zeros((len(group) * STEP + WINDOW, tagger.tags), np.float32)
        seen = np.zeros((len(total), 1), np.float32)
        for k in range(len(group)):
            total[k * STEP:k * STEP + WINDOW] += scores[done + k] * weight
            seen[k * STEP:k * STEP + WINDOW] += weight
        done += len(group)
        merged.append(total[:b - a] / seen[:b - a])
    by_length: dict[int, list[int]] = {}
    for k, part in enumerate(merged):
        by_length.setdefault(len(part), []).append(k)
    for group in by_length.values():
        for k, tags in zip(group, tagger.best(np.stack([merged[k] for k in group])), strict=True):
            i, start, _ = stretches[k]
            edges = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
            found[i] += [(start + a, int(tags[a]) - 1, start + b) for a, b in zip(edges[:-1], edges[1:], strict=True) if tags[a]]
    return found


def all_spans(tagger: Tagger | None, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and those with the tagger's own that touch none of them.

    A tagged span counts when it has as many digits as the shortest of its kind, or an @ sign.
    """
    least = (0, 4, 14, 10)
    out = []
    for text, more in zip(texts, tagged_spans(tagger, texts) if tagger else [[]] * len(texts), strict=True):
        base, taken = pattern_spans(text), np.zeros(len(text) + 1, bool)
        for start, _, end in base:
            taken[start:end] = True
        new = []
        for start, kind, end in more:
            part = text[start:end]
            start, end = start + len(part) - len(part.lstrip()), end - len(part) + len(part.rstrip())
            if start < end and not taken[start:end].any() and (len(_digits(part)) >= least[kind] if kind else "@" in part):
                new.append((start, kind, end))
        out.append((base, sorted(base + new)))
    return out


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def train_tagger(docs: DataFrame, examples: int = EXAMPLES) -> Tagger | None:
    """A tagger fitted to ``examples`` windows of ``docs`` at most; none if no document holds a pattern span.

    All documents are searched for spans. Up to half of the windows hold one, and at most as many
    don't, so rare spans aren't lost among other numbers. They come from the documents whose hashes
    are lowest, so that equal input gives an equal tagger, however it is split into tasks.
    """
    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch({"place": part["place"].filter(pa.array([bool(pattern_spans(t)) for t in part["text"].to_pylist()], pa.bool_()))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1 << 18):
                for place, text in zip(part["place"].to_pylist(), part["text"].to_pylist(), strict=True):
                    codes, tags = tagged_windows([text])
                    yield pa.record_batch({"place": pa.array([place] * len(codes), pa.int64()), "held": pa.array(tags.any(axis=1), pa.bool_()),
                                           "codes": pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()),
                                           "tags": pa.array([t.tobytes() for t in tags], pa.binary())})

    shared_dir(docs.sparkSession)
    near = narrow(docs).where(F.col("text").rlike("[0-9@]")).select("text", F.xxhash64("doc_id", "text").alias("place"))
    lowest = lambda places: places.select("place").distinct().orderBy("place").limit(examples)
    chosen = lowest(near.mapInArrow(holding, "place long")).unionByName(lowest(near)).distinct()
    windows = (near.join(F.broadcast(chosen), "place", "left_semi").select("place", "text")
               .mapInArrow(run, "place long, held boolean, codes binary, tags binary").distinct().checkpoint())
    windows = windows.orderBy(F.xxhash64("place", "codes"), "codes", "tags")
    rows = windows.where("held").limit(max(1, examples // 2)).collect()
    rows += windows.where("not held").limit(len(rows)).collect()
    if not rows:
        return None
    codes, tags = (np.array([np.frombuffer(r[k], np.uint8) for r in rows]).reshape(-1, WINDOW) for k in ("codes", "tags"))
    return Tagger(len(KINDS) + 1).train(codes, tags)


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id`` with ``base`` (the pattern spans) and ``spans`` (these and the tagger's), as arrays in order.

    A span has ``start``, ``kind`` (its place in ``KINDS``) and ``end``, exclusive, in characters.
    A null or empty text has none. Repeated rows are treated alike. Further columns are ignored, but
    for a struct named ``carried``: it is kept, together with the text in which each span is replaced
    by its kind in brackets.
    """
    docs = narrow(docs)
    carried = CARRIED in docs.columns
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_buffer(part["text"])
                marks = np.flatnonzero(_MARKS[data])
                at = np.flatnonzero(np.searchsorted(marks, offsets[1:]) > np.searchsorted(marks, offsets[:-1]))
                texts = part["text"].take(pa.array(at)).to_pylist()
                spans = [([], [])] * part.num_rows
                for i, found in zip(at.tolist(), all_spans(tagger, texts), strict=True):
                    spans[i] = found
                listed = [pa.array([[dict(zip(("start", "kind", "end"), s, strict=True)) for s in both[k]] for both in spans], kind) for k in (0, 1)]
                columns = {"doc_id": part["doc_id"], "base": listed[0], "spans": listed[1]}
                if carried:
                    clean = part["text"].to_pylist()
                    for i, text in zip(at.tolist(), texts, strict=True):
                        clean[i] = redacted(text, spans[i][1])
                    columns |= {"text": pa.array(clean, pa.string()), CARRIED: part[CARRIED]}
                yield pa.record_batch(columns)

    span = "array<struct<start:long,kind:int,end:long>>"
    return docs.mapInArrow(run, with_carried(f"doc_id long, base {span}, spans {span}" + ", text string" * carried, docs))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the pattern spans, and all spans written out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = find_personal_data(docs, train_tagger(docs))
    names = F.array(*map(F.lit, KINDS))

    def written(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    counts = map(count, range(len(KINDS)))
    return found.select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
