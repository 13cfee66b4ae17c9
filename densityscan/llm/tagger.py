"""A character tagger in numpy: bidirectional LSTM with a conditional random field on top."""

from __future__ import annotations

import numpy as np

#: Character classes: 0 pads, digits are one class, ASCII letters fold their case, other characters share two classes.
_TABLE = np.full(128, 1)
for _k, _c in enumerate("abcdefghijklmnopqrstuvwxyz"):
    _TABLE[[ord(_c), ord(_c.upper())]] = 4 + _k
for _k, _c in enumerate(" \n@.+-_%()[]:/=\"',;"):
    _TABLE[ord(_c)] = 30 + _k
_TABLE[48:58] = 3
CLASSES = 50


def char_classes(code_points: np.ndarray) -> np.ndarray:
    """Class of every code point."""
    return np.where(code_points < 128, _TABLE[np.minimum(code_points, 127)], 2)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Tags every character of fixed-length windows."""

    def __init__(self, tags: int, embed: int = 10, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.hidden = hidden
        self.p = {"embed": draw(CLASSES, embed) * 3, "out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "move": np.zeros((tags, tags), np.float32)}
        for side in ("f", "b"):
            self.p[f"{side}_w"] = draw(embed + hidden, 4 * hidden)
            self.p[f"{side}_c"] = np.repeat(np.float32([0, 1, 0, 0]), hidden)

    def _lstm(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        n, steps, _ = x.shape
        h = c = np.zeros((n, self.hidden), np.float32)
        out, kept = np.empty((n, steps, self.hidden), np.float32), []
        for t in range(steps) if side == "f" else range(steps - 1, -1, -1):
            both = np.concatenate([x[:, t], h], axis=1)
            i, f, o, g = np.split(both @ self.p[f"{side}_w"] + self.p[f"{side}_c"], 4, axis=1)
            i, f, o, g = _sigmoid(i), _sigmoid(f), _sigmoid(o), np.tanh(g)
            before, c = c, f * c + i * g
            bent = np.tanh(c)
            h = o * bent
            out[:, t] = h
            kept.append((t, both, i, f, o, g, before, bent))
        return out, kept

    def _lstm_back(self, side: str, kept: list, d_out: np.ndarray, grads: dict) -> np.ndarray:
        n, steps, _ = d_out.shape
        width = self.p["embed"].shape[1]
        d_x, d_h, d_c = np.zeros((n, steps, width), np.float32), 0.0, 0.0
        for t, both, i, f, o, g, before, bent in reversed(kept):
            d_h = d_h + d_out[:, t]
            d_c = d_c + d_h * o * (1 - bent**2)
            d_z = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * bent * o * (1 - o), d_c * i * (1 - g**2)], axis=1)
            grads[f"{side}_w"] += both.T @ d_z
            grads[f"{side}_c"] += d_z.sum(axis=0)
            d_both = d_z @ self.p[f"{side}_w"].T
            d_x[:, t], d_h, d_c = d_both[:, :width], d_both[:, width:], d_c * f
        return d_x

    def _scores(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        x = self.p["embed"][windows]
        (forward, kept_f), (back, kept_b) = self._lstm("f", x), self._lstm("b", x)
        states = np.concatenate([forward, back], axis=2)
        return states @ self.p["out"] + self.p["bias"], states, kept_f, kept_b

    def _chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward log sums, their total, and every character's tag probabilities."""
        a, b = np.empty_like(scores), np.zeros_like(scores)
        a[:, 0] = scores[:, 0]
        for t in range(1, scores.shape[1]):
            a[:, t] = scores[:, t] + _logsumexp(a[:, t - 1, :, None] + self.p["move"], 1)
        for t in range(scores.shape[1] - 2, -1, -1):
            b[:, t] = _logsumexp(self.p["move"] + (scores[:, t + 1] + b[:, t + 1])[:, None], 2)
        total = _logsumexp(a[:, -1], 1)
        return a, b, total, np.exp(a + b - total[:, None, None])

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.02, seed: int = 7) -> None:
        """Maximise the likelihood of ``tags`` with Adam on random batches."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        each = np.eye(len(self.p["bias"]), dtype=np.float32)
        for step in range(1, steps + 1):
            pick = rng.integers(len(windows), size=min(batch, len(windows)))
            x, y = windows[pick], tags[pick]
            scores, states, kept_f, kept_b = self._scores(x)
            a, b, total, chance = self._chances(scores)
            grads = {k: np.zeros_like(v) for k, v in self.p.items()}
            d = (chance - each[y]) / x.size
            pair = np.exp(a[:, :-1, :, None] + self.p["move"] + (scores + b)[:, 1:, None] - total[:, None, None, None])
            grads["move"] = (pair.sum(axis=(0, 1)) - np.einsum("ntk,ntl->kl", each[y[:, :-1]], each[y[:, 1:]])) / x.size
            grads["out"], grads["bias"] = np.einsum("nth,ntk->hk", states, d), d.sum(axis=(0, 1))
            d_states = d @ self.p["out"].T
            d_x = self._lstm_back("f", kept_f, d_states[:, :, : self.hidden], grads)
            d_x += self._lstm_back("b", kept_b, d_states[:, :, self.hidden :], grads)
            np.add.at(grads["embed"], x, d_x)
            slow = rate * min(1, step / 20) * (1 - 0.9 * step / steps)
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g**2 - square[k])
                self.p[k] = (self.p[k] - slow * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def decode(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tag sequence of every window, and the probability of each of its tags."""
        scores = self._scores(windows)[0]
        chance = self._chances(scores)[3]
        best, came = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.p["move"]
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[:, t]
        path = [best.argmax(axis=1)]
        for step in reversed(came):
            path.append(np.take_along_axis(step, path[-1][:, None], axis=1)[:, 0])
        tags = np.stack(path[::-1], axis=1)
        return tags, np.take_along_axis(chance, tags[:, :, None], axis=2)[:, :, 0]
