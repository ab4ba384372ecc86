"""Repair the structure of conversations with the fewest, cheapest edits.

A conversation should be an optional system turn, then user and assistant turns in alternation. What
it costs to finish a conversation from its n-th turn on depends only on the role that is due, so it is
a vector of four numbers. Up to a common summand there are few such vectors. As in the method of the
Four Russians, a table holds, for every vector and every possible block of turns, the vector before
that block. Conversations are read from the end, a block at each step. Then the edits are chosen from the
start: each block is expanded backward from the vector at its end, and wherever several edits are
cheapest, the first in the alphabet is taken, which gives the least of all cheapest lists of edits.

A conversation's turns reach a task twice, in order: first only their kinds, of one byte each, then
their texts. So edits are known when the texts pass by, and no conversation is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4  # turns in a block of the table
SHORT, REMEMBERED = 64, 1 << 16  # turns and number of conversations whose edits are remembered, as most look alike

RESTORE, REMOVE, INSERT, CUT_SHORT = 3, 4, 3, 3  # what edits cost: a new role, no turn, a new turn; and keeping a truncated one
NAMES = np.array(["", "user", "assistant"])

# A turn's kind is its role's initial (s, u, a or another) plus 4 if truncated, 8 if a duplicate and 12 if blank.
ROLES = {"s": 0, "u": 1, "a": 2}
LOST = 8  # from here on a turn must go
SYMBOLS = 9

# Roles due: at the start, after the system turn, after a user's and after an assistant's turn.
DUE = (1, 1, 2, 1)
NEXT = (2, 2, 3, 2)

EDITS = ("conv_id long, place long, edit string, role string, text string, "
         "gaps long, blank long, duplicate long, truncated long, illegal long, cost long")
MEASURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
SUMMARY = "conv_id long, " + "".join(f"{m} long, " for m in MEASURES) + "audit string, repaired_sha256 string"


def _closed(cost: list[int]) -> list[int]:
    """The same costs if turns may be inserted first."""
    for _ in range(3):
        cost = [min(c, INSERT + cost[NEXT[q]]) for q, c in enumerate(cost)]
    return cost


def _options(symbol: int, q: int) -> list[tuple[str, int, int]]:
    """Edits of a turn, in the order of their initials, with their cost and the state they lead to."""
    out = [("D", REMOVE, q)]
    if symbol < LOST:
        role, more = symbol % 4, CUT_SHORT * (symbol >= 4)
        if role == DUE[q] or (role == 0 and q == 0):
            out.append(("K", more, 1 if role == 0 else NEXT[q]))
        out.append(("R", RESTORE + more, NEXT[q]))
    return out


class Tables:
    """All cost vectors, their transitions for turns and blocks, and the edits that each turn calls for."""

    def __init__(self, block: int = BLOCK):
        far = 10**6
        self.vectors = [tuple(_closed([0, far, far, 0]))]
        number = {self.vectors[0]: 0}
        before, added = [], []
        for vector in self.vectors:  # grows while new ones turn up
            row, extra = [], []
            for symbol in range(SYMBOLS):
                cost = _closed([min(c + vector[to] for _, c, to in _options(symbol, q)) for q in range(4)])
                least = min(cost)
                new = tuple(c - least for c in cost)
                if new not in number:
                    number[new] = len(self.vectors)
                    self.vectors.append(new)
                row.append(number[new])
                extra.append(least)
            before.append(row)
            added.append(extra)
        self.before, self.block = before, block
        one, plus = np.array(before), np.array(added)
        self.jump, self.more = one, plus
        for _ in range(block - 1):  # the new turn comes before those that the table has
            self.more = (self.more[:, None, :] + plus[self.jump].transpose(0, 2, 1)).reshape(len(one), -1)
            self.jump = one[self.jump].transpose(0, 2, 1).reshape(len(one), -1)
        self.added, self.known = added, {}
        self.steps = {(v, s, q): self._step(v, s, q) for v in range(len(self.vectors)) for s in range(SYMBOLS) for q in range(4)}

    def _step(self, after: int, symbol: int, q: int) -> tuple[str, list[int], int]:
        """Inserted turns and the edit of a turn, with the role each gives, and the state they lead to."""
        vector, here, extra = self.vectors[after], self.vectors[self.before[after][symbol]], self.added[after][symbol]
        letters, roles = "", []
        while True:
            best = {e: (r, to) for e, c, to in _options(symbol, q) for r in [DUE[q] if e == "R" else 0] if c + vector[to] == here[q] + extra}
            if "D" not in best and INSERT + here[NEXT[q]] == here[q]:
                letters, roles, q = letters + "I", [*roles, DUE[q]], NEXT[q]
                continue
            edit = min(best)
            return letters + edit, [*roles, best[edit][0]], best[edit][1]

    def repair(self, kinds: bytes) -> tuple[int, str, np.ndarray, np.ndarray]:
        """Cost, initials of the edits, the turn each belongs to, and the role it gives (0: none).

        An inserted turn belongs to the one that follows it, or to the number of turns at the end.
        """
        symbols = np.minimum(np.frombuffer(kinds, np.uint8), LOST).astype(np.int64)
        head = len(symbols) % self.block
        codes = symbols[head:].reshape(-1, self.block) @ SYMBOLS ** np.arange(self.block)[::-1]
        vector, cost, ends = 0, 0, []
        for code in reversed(codes.tolist()):
            ends.append(vector)
            cost += int(self.more[vector, code])
            vector = int(self.jump[vector, code])
        ends.append(vector)
        parts = [(symbols[:head], ends.pop())] + [(symbols[head + i * self.block:][:self.block], end) for i, end in enumerate(reversed(ends))]
        letters, rows, roles, q, at = [], [], [], 0, 0
        for part, end in parts:
            inside = [end]  # the vectors after each of the block's turns, the last one first
            for symbol in part[::-1].tolist():
                inside.append(self.before[inside[-1]][symbol])
                cost += self.added[inside[-2]][symbol] if not at and part is parts[0][0] else 0
            for symbol, after in zip(part.tolist(), inside[-2::-1], strict=True):
                edits, given, q = self.steps[after, symbol, q]
                letters.append(edits)
                rows += [at] * len(edits)
                roles += given
                at += 1
            if part is parts[0][0]:
                cost += self.vectors[inside[-1]][0]
        while self.vectors[0][q]:
            letters, rows, roles, q = [*letters, "I"], [*rows, at], [*roles, DUE[q]], NEXT[q]
        return cost, "".join(letters), np.array(rows, np.int64), np.array(roles, np.int8)

    def plan(self, kinds: bytes) -> tuple:
        """The measures of a conversation that follow from its turns' kinds, and its edits."""
        if kinds in self.known:
            return self.known[kinds]
        cost, letters, rows, roles = self.repair(kinds)
        kind = np.frombuffer(kinds, np.uint8)
        lawful = np.isin(kind[:-1] % 4 * 4 + kind[1:] % 4, [ROLES[a] * 4 + ROLES[b] for a, b in ("su", "ua", "au")])
        _, truncated, duplicate, blank = np.bincount(kind >> 2, minlength=4).tolist()
        found = {"blank": blank, "duplicate": duplicate, "truncated": truncated, "illegal": int((~lawful).sum()), "cost": cost}
        out = found, np.frombuffer(letters.encode(), "S1").astype(str), rows, roles
        if len(kinds) <= SHORT and len(self.known) < REMEMBERED:
            self.known[kinds] = out
        return out


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits from turns in order of conversation, pass (kinds, then texts) and place."""
    tables = Tables()
    current, kinds, plan, gaps, at, done = None, bytearray(), None, [0, None, None], 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        conv, second, kind = (batch[c].to_numpy(zero_copy_only=False) for c in ("conv_id", "second", "kind"))
        turn, dated = batch["turn"].fill_null(0).to_numpy(), batch["turn"].is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((conv[1:] != conv[:-1]) | (second[1:] != second[:-1])) + 1
        out = []
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(conv)], strict=True):
            if conv[a] != current:
                current, kinds, plan, gaps, at, done = conv[a], bytearray(), None, [0, None, None], 0, 0
            if not second[a]:
                kinds += kind[a:b].astype(np.uint8).tobytes()
                known = turn[a:b][dated[a:b]]
                if len(known):
                    distinct, low, high = gaps
                    gaps = [distinct + int((known[1:] != known[:-1]).sum()) + (known[0] != high), int(known[0]) if low is None else low, int(known[-1])]
                continue
            if plan is None:
                plan = tables.plan(bytes(kinds))
            found, letters, rows, roles = plan
            at += b - a
            end = len(rows) if at == len(kinds) else int(np.searchsorted(rows, at))
            distinct, low, high = gaps
            measures = [0 if low is None else high - low + 1 - distinct, *found.values()]
            out.append((letters[done:end], rows[done:end] - (at - (b - a)) + a, roles[done:end], np.arange(done, end), measures, current))
            done = end
        if not out:
            continue
        letters, rows, roles, place = (np.concatenate([o[i] for o in out]) for i in range(4))
        sizes = [len(o[0]) for o in out]
        turns = pa.array(rows, mask=letters == "I")
        own = batch["role"].take(turns)
        new = pa.array(NAMES[roles], mask=roles == 0)
        columns = [pa.array(np.repeat([o[5] for o in out], sizes), pa.int64()), pa.array(place), pa.array(letters),
                   pa.compute.coalesce(new, own), batch["text"].take(turns).fill_null(""),
                   *[pa.array(np.repeat(m, sizes), pa.int64()) for m in zip(*[o[4] for o in out], strict=True)]]
        yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in EDITS.split(", ")])


def repair(turns: DataFrame) -> DataFrame:
    """The edits that give each conversation the right structure, one row for each, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in order of ``turn``
    (nulls first), then role and text. A turn is ``blank`` without any character but white space, a
    ``duplicate`` if role and text came before in its conversation, and ``truncated`` if its last such
    character isn't one of ``.!?``; the first that fits counts. Blank and duplicate turns are removed.

    Each row has ``conv_id``, ``place`` (from 0), ``edit`` (``K`` keep, ``R`` new role, ``D`` remove,
    ``I`` insert an empty turn), and the turn's ``role`` and ``text`` after it, or as it was if removed.
    It repeats the conversation's measures: ``gaps`` in the turns' numbers, the faults found, pairs of
    neighbours with ``illegal`` roles, and the ``cost`` of all edits. Rows of a conversation follow one
    another within a partition.

    A null role or text counts as empty, and an empty role as unknown. Repeated rows are duplicates. Rows
    without ``conv_id`` belong to no conversation and are left out, as are further columns.
    """
    white = F.lit(" \t\n\x0b\x0c\r")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text")).withColumns(
        {"begin": F.left("text", F.lit(64)), "digest": F.unhex(F.md5("text"))})
    last = F.substring(F.rtrim("text", white), -1, 1)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    kinds = turns.select("conv_id", "turn", "role", "begin", "digest", role.alias("initial"), last.alias("last")).withColumn(
        "copy", F.row_number().over(same))
    fault = F.when(F.col("last") == "", 3).when(F.col("copy") > 1, 2).when(~F.col("last").isin(".", "!", "?"), 1).otherwise(0)
    none = F.lit(None)
    first = kinds.select("conv_id", F.lit(False).alias("second"), "turn", "role", "begin", "digest", "copy",
                         (F.col("initial") + 4 * fault).cast("int").alias("kind"), none.cast("string").alias("text"))
    second = turns.select("conv_id", F.lit(True).alias("second"), "turn", "role", "begin", "digest", none.cast("int").alias("copy"),
                          F.lit(0).alias("kind"), "text")
    order = ["conv_id", "second", F.asc_nulls_first("turn"), "role", "begin", "digest", "copy"]
    return (first.unionByName(second).repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "second", "turn", "kind", "role", "text").mapInArrow(_edits, EDITS))


def summaries(edits: DataFrame) -> DataFrame:
    """One row for each conversation from what :func:`repair` returns, as it returns it.

    It has the measures, the edits' initials as ``audit``, and the SHA-256 digest of the repaired
    conversation, whose turns are written as ``role:text`` and joined by newlines.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, out = None, []

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([
                {"conv_id": c, **m, "audit": "".join(parts), "repaired_sha256": h.hexdigest()} for c, m, parts, h, _ in out],
                schema=pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in SUMMARY.split(", ")]))
        for batch in batches:
            conv = batch["conv_id"].to_numpy()
            letters = "".join(batch["edit"].to_pylist())
            lines = pa.compute.binary_join_element_wise(batch["role"], batch["text"], ":").to_pylist()
            cuts = (np.flatnonzero(conv[1:] != conv[:-1]) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(conv)], strict=True):
                if a == b:
                    continue
                if current is None or current[0] != conv[a]:
                    current = [int(conv[a]), {m: batch[m][a].as_py() for m in MEASURES}, [], hashlib.sha256(), False]
                    out.append(current)
                kept = [line for line, edit in zip(lines[a:b], letters[a:b], strict=True) if edit != "D"]
                current[2].append(letters[a:b])
                if kept:
                    current[3].update(("\n" * current[4] + "\n".join(kept)).encode())
                    current[4] = True
            if len(out) > 1:
                out, rest = out[:-1], out[-1:]
                yield rows()
                out = rest
        if out:
            yield rows()

    return edits.mapInArrow(run, SUMMARY)
