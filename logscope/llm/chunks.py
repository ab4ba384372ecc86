"""Encode each distinct chunk of a text once and put ids back in their places.

Where a tokenizer's pieces can't cross a boundary, a text's ids are those of its chunks, one after
another. Natural text repeats its words, so a table of distinct chunks replaces most of the work.
The table belongs to one task and starts anew when full, so its memory is bounded.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable

import numpy as np

FULL = 300_000  # chunks in the table, some 60 MB
LONG = 64  # characters; longer chunks hardly ever come again

# How byte-level BPE with this vocabulary splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ChunkTable:
    """Values of chunks; ``encode`` gets new chunks together and returns their values."""

    def __init__(self, encode: Callable[[list[str]], Iterable]):
        self.encode, self.known = encode, {}

    def values(self, texts: list[list[str]]) -> list[list]:
        """The values of each text's chunks, in order."""
        if len(self.known) > FULL:
            self.known.clear()
        new = list(set().union(*texts) - self.known.keys())
        long = {c for c in new if len(c) > LONG}
        self.known.update(zip(new, self.encode(new), strict=True))
        out = [list(map(self.known.__getitem__, chunks)) for chunks in texts]
        for c in long:
            del self.known[c]
        return out


class ByteEncoder:
    """Ids of whole texts by byte-level BPE, from the vocabulary's rank file (its content as bytes)."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.spaced = np.zeros(max(table.values()) + 1, bool)
        self.spaced[[i for b, i in table.items() if b.startswith(b" ")]] = True
        # A space before anything but white space always starts a new piece.
        self.cut = re.compile(r" (?=\S)")
        self.table = ChunkTable(self._encode)

    def _encode(self, chunks: list[str]) -> list[bytes]:
        """Chunks that follow a space, all at once: the tokens that start with a space tell them apart."""
        plain = [c for c in chunks if " " not in c]
        ids = self.encoding.encode_to_numpy(" " + " ".join(plain)) if plain else np.zeros(0, np.uint32)
        at = np.append(np.flatnonzero(self.spaced[ids]), len(ids)).tolist()
        raw = ids.astype("<u4").tobytes()
        found = {c: raw[4 * a:4 * b] for c, a, b in zip(plain, at[:-1], at[1:], strict=True)}
        return [found[c] if c in found else self._one(" " + c) for c in chunks]

    def _one(self, text: str) -> bytes:
        return np.asarray(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def texts(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [self.cut.split(t) for t in texts]
        heads = [self._one(s[0]) for s in split]
        return [h + b"".join(v) for h, v in zip(heads, self.table.values([s[1:] for s in split]), strict=True)]
