"""A character tagger in numpy: a bidirectional LSTM whose scores feed a conditional random field."""

from __future__ import annotations

import numpy as np

# Characters are read as classes: each ASCII symbol by itself, digits, small letters, capitals, and all other characters.
ASCII = np.arange(128, dtype=np.uint8)
ASCII[48:58], ASCII[65:91], ASCII[97:123] = 48, 65, 97
OTHER = 128


def read(text: str) -> np.ndarray:
    """The class of each character."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(points < 128, ASCII[np.minimum(points, 127)], OTHER)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    """The log of the sum of exponentials."""
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Scores and tags windows of character classes of one fixed length."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags
        normal = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        # The two directions, ahead and back, share arrays: the first axis tells them apart.
        self.weights = {"in": normal(2, OTHER + 1, 4 * hidden), "rec": normal(2, hidden, 4 * hidden),
                        "out": normal(2 * hidden, tags), "bias": normal(tags), "move": normal(tags, tags)}

    def _run(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (window, position, unit), those of both directions side by side."""
        size, rec = self.hidden, self.weights["rec"]
        ways = np.stack([codes, codes[:, ::-1]])
        state = cell = np.zeros((2, len(codes), size), np.float32)
        out = np.zeros((2, *codes.shape, size), np.float32)
        for t in range(codes.shape[1]):
            raw = self.weights["in"][[[0], [1]], ways[:, :, t]] + state @ rec
            gates, new = _sigmoid(raw[..., :3 * size]), np.tanh(raw[..., 3 * size:])
            was, before = cell, state
            cell = gates[..., :size] * new + gates[..., size:2 * size] * was
            squashed = np.tanh(cell)
            out[:, :, t] = state = gates[..., 2 * size:] * squashed
            if keep is not None:
                keep.append((ways[:, :, t], gates, new, was, before, squashed))
        return np.concatenate([out[0], out[1][:, ::-1]], axis=2)

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Each position's score for each tag."""
        return self._run(codes) @ self.weights["out"] + self.weights["bias"]

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the tag sequences."""
        w, size, (count, length) = self.weights, self.hidden, codes.shape
        kept: list[tuple] = []
        both = self._run(codes, kept)
        score = both @ w["out"] + w["bias"]
        left, right = np.zeros_like(score), np.zeros_like(score)  # log sums over all paths up to and after a position
        left[:, 0] = score[:, 0]
        for t in range(1, length):
            left[:, t] = score[:, t] + _total(left[:, t - 1, :, None] + w["move"], 1)
            right[:, -t - 1] = _total(w["move"] + (score[:, -t] + right[:, -t])[:, None, :], 2)
        whole = _total(left[:, -1], 1)[:, None, None]
        wrong = np.exp(left + right - whole) - np.eye(self.tags, dtype=np.float32)[tags]
        pairs = left[:, :-1, :, None] + w["move"] + (score + right)[:, 1:, None, :] - whole[..., None]
        move = np.exp(pairs).sum(axis=(0, 1))
        np.subtract.at(move, (tags[:, :-1], tags[:, 1:]), 1)
        flow = wrong @ w["out"].T
        flow = np.stack([flow[..., :size], flow[:, ::-1, size:]])
        table, rec = np.zeros_like(w["in"]), np.zeros_like(w["rec"])
        state = cell = np.zeros((2, count, size), np.float32)
        for t in reversed(range(length)):
            read_at, gates, new, was, before, squashed = kept[t]
            enter, forget, leave = gates[..., :size], gates[..., size:2 * size], gates[..., 2 * size:]
            state = state + flow[:, :, t]
            cell = cell + state * leave * (1 - squashed**2)
            slope = gates * (1 - gates)
            raw = np.concatenate([np.concatenate([cell * new, cell * was, state * squashed], axis=2) * slope,
                                  cell * enter * (1 - new**2)], axis=2)
            np.add.at(table, ([[0], [1]], read_at), raw)
            rec += before.swapaxes(1, 2) @ raw
            state, cell = raw @ w["rec"].swapaxes(1, 2), cell * forget
        grads = {"in": table, "rec": rec, "out": np.tensordot(both, wrong, ((0, 1), (0, 1))), "bias": wrong.sum(axis=(0, 1)), "move": move}
        return {k: g / count for k, g in grads.items()}

    def train(self, codes: np.ndarray, tags: np.ndarray, steps: int = 150, batch: int = 64, rate: float = 0.05, seed: int = 7) -> Tagger:
        """Fit to tagged windows with Adam, in a fixed random order."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(codes), min(batch, len(codes)))
            pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for k, g in self._gradients(codes[chosen], tags[chosen]).items():
                g = np.clip(g, -5, 5)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] = (self.weights[k] - pace * first[k] / (np.sqrt(second[k]) + 1e-6)).astype(np.float32)
        return self

    def best(self, scores: np.ndarray) -> np.ndarray:
        """The most likely tags of sequences (sequence, position, tag) of one length."""
        length, back, total = scores.shape[1], [], scores[:, 0]
        for t in range(1, length):
            paths = total[:, :, None] + self.weights["move"]
            back.append(paths.argmax(axis=1))
            total = paths.max(axis=1) + scores[:, t]
        tags = [total.argmax(axis=1)]
        for came in reversed(back):
            tags.append(np.take_along_axis(came, tags[-1][:, None], 1)[:, 0])
        return np.stack(tags[::-1], axis=1)
