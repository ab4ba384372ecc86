"""Conversation repair against a plain shortest-path search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from logscope.llm import conversations

RIGHT = re.compile("(s?(ua)+)?")


def cheapest(rows: list[tuple]) -> tuple[int, str, str]:
    """Cost, initials and repaired text: the least of all cheapest edits of ``(role, text, fault)``, row by row."""
    # Roles so far, reduced to what matters: none, a system turn, an open user turn, a closed pair.
    follow = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    @cache
    def best(i: int, state: str, inserted: int) -> tuple[int, str, tuple]:
        out = []
        if i == len(rows):
            if state in ("", "a"):
                out.append((0, "", ()))
        else:
            role, text, fault = rows[i]
            cost, letters, lines = best(i + 1, state, 0)
            out.append((cost + 4, "D" + letters, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                for edit, new, price in (("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)):
                    if new[:1] in follow[state]:
                        cost, letters, lines = best(i + 1, follow[state][new[:1]], 0)
                        out.append((cost + price + more, edit + letters, (f"{new}:{text}", *lines)))
        if inserted < 4:
            for new in ("user", "assistant"):
                if new[0] in follow[state]:
                    cost, letters, lines = best(i, follow[state][new[0]], inserted + 1)
                    out.append((cost + 3, "I" + letters, (f"{new}:", *lines)))
        return min(out, default=(10**9, "", ()))

    cost, letters, lines = best(0, "", 0)
    return cost, letters, "\n".join(lines)


def want(turns: list[tuple]) -> tuple:
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns), key=lambda r: (r[0], r[1], r[2].encode(), r[3].encode()))
    rows, seen, faults = [], set(), defaultdict(int)
    for _, _, role, text in turns:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        faults[fault] += 1
        rows.append((role, text, fault))
    known = [t for dated, t, _, _ in turns if dated]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    initials = [(r[0][:1] or "?") for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, letters, text = cheapest(rows)
    assert RIGHT.fullmatch("".join(line[0] for line in re.findall(r"(?m)^(?:user|assistant|system|tool):", text)))
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, letters, hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def talks() -> dict[int, list[tuple]]:
    """Made-up conversations with every fault, nulls, repeated rows, ties and lengths around the table's blocks."""
    rng = random.Random(12)
    texts = ["Yes.", "No!", "é?\n", "cut", "", " \t", None, "Well. ", "again.", "end\x0b."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    return {i: [(rng.choice([k, k, k + 1, None]), rng.choice(roles), rng.choice(texts) and f"{rng.choice(['', k])}{rng.choice(texts) or ''}")
                for k in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 12]))] for i in range(400)}


def test_repairs_are_the_least_of_the_cheapest(spark, talks):
    rows = [(i, *t, "x") for i, turns in talks.items() for t in turns]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "x")], "conv_id long, turn long, role string, text string, second string")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    for size in (old, "3"):  # in the second run conversations lie across batches
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            got = {r.conv_id: tuple(r)[1:] for r in conversations.summaries(conversations.repair(frame)).collect()}
        finally:
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
        assert got == {i: want(turns) for i, turns in talks.items()}


def test_every_block_length_gives_the_same_repair():
    rng = random.Random(2)
    tables = [conversations.Tables(b) for b in (1, 2, 3, 4)]
    for n in (0, 1, 2, 5, 300):
        kinds = bytes(rng.randrange(16) for _ in range(n))
        found = [t.repair(kinds) for t in tables]
        assert len({(c, letters) for c, letters, _, _ in found}) == 1
    assert len(tables[0].vectors) < 100


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.summaries(conversations.repair(none)).count() == 0
