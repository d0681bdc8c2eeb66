"""A small gated recurrent network over word ids with a class-factored softmax, in numpy.

Ids below ``words`` belong to word classes, which are ranges of ids; every
other id is a class of its own, whose words the caller tells apart. The
probability of an id is that of its class times, in a word class, that of the
word within it.
"""

from __future__ import annotations

import numpy as np


class Network:
    def __init__(self, bounds: list[int], others: int, frequency: np.ndarray, width: int = 32, seed: int = 0):
        """``bounds`` are where the word classes begin, and their end. ``frequency`` is a count for each id."""
        draw = np.random.default_rng(seed)
        self.bounds, self.words, self.width = bounds, bounds[-1], width
        ids = self.words + others
        self.class_of = np.concatenate((np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)),
                                        np.arange(others) + len(bounds) - 1)).astype(np.int32)
        logs = np.log(frequency + 0.5)
        mass = np.log(np.bincount(self.class_of, frequency + 0.5))
        small = lambda *shape: (draw.standard_normal(shape) * 0.1).astype(np.float32)
        self.p = {"input": small(ids, 3 * width), "state": small(width, 3 * width), "class": small(width, len(mass)),
                  "class0": mass.astype(np.float32), "word": small(width, self.words), "word0": logs[:self.words].astype(np.float32)}
        self.p["input"][:, :width] += 1.0  # remembers by default

    def step(self, h: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        w, a, u = self.width, self.p["input"][ids], h @ self.p["state"]
        gates = 1 / (1 + np.exp(-(a[:, :2 * w] + u[:, :2 * w])))
        keep, reset = gates[:, :w], gates[:, w:]
        new = np.tanh(a[:, 2 * w:] + reset * u[:, 2 * w:])
        return new + keep * (h - new), keep, reset, new, u[:, 2 * w:]

    def output(self, h: np.ndarray, ids: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each id after its state; with ``grads``, also the loss's gradient by state."""
        own, rows = self.class_of[ids], np.arange(len(ids))
        logits = h @ self.p["class"] + self.p["class0"]
        logits -= logits.max(1, keepdims=True)
        exps = np.exp(logits)
        total = exps.sum(1)
        logp = logits[rows, own] - np.log(total)
        back = None
        if grads is not None:
            exps /= total[:, None]
            exps[rows, own] -= 1
            grads["class"] += h.T @ exps
            grads["class0"] += exps.sum(0)
            back = exps @ self.p["class"].T
        order = np.argsort(own, kind="stable")
        cuts = np.searchsorted(own[order], np.arange(len(self.bounds)))
        for k in np.flatnonzero(np.diff(cuts)):
            a, b = self.bounds[k], self.bounds[k + 1]
            if b - a < 2:
                continue
            those = order[cuts[k]:cuts[k + 1]]
            state, at = h[those], (np.arange(len(those)), ids[those] - a)
            logits = state @ self.p["word"][:, a:b] + self.p["word0"][a:b]
            logits -= logits.max(1, keepdims=True)
            exps = np.exp(logits)
            total = exps.sum(1)
            logp[those] += logits[at] - np.log(total)
            if grads is not None:
                exps /= total[:, None]
                exps[at] -= 1
                grads["word"][:, a:b] += state.T @ exps
                grads["word0"][a:b] += exps.sum(0)
                back[those] += exps @ self.p["word"][:, a:b].T
        return logp, back

    def learn(self, h: np.ndarray, ids: np.ndarray, end: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """States after a window of ``ids`` (one row a lane) that begins with states ``h``, and the loss's gradients."""
        lanes, w = len(h), self.width
        states, kept = [], []
        for t in range(ids.shape[1]):
            states.append(h)
            h, *inner = self.step(h, ids[:, t])
            kept.append(inner)
            h = h * (ids[:, t] != end)[:, None]
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        _, back = self.output(np.concatenate(states), ids.T.ravel(), grads)
        dh, changes = np.zeros((lanes, w), np.float32), np.empty((ids.shape[1], lanes, 3 * w), np.float32)
        for t in reversed(range(ids.shape[1])):
            before, (keep, reset, new, u) = states[t], kept[t]
            dh = dh * (ids[:, t] != end)[:, None]
            dnew = dh * (1 - keep) * (1 - new * new)
            changes[t, :, :w] = dh * (before - new) * keep * (1 - keep)
            changes[t, :, w:2 * w] = dnew * u * reset * (1 - reset)
            changes[t, :, 2 * w:] = dnew
            inner = changes[t].copy()
            inner[:, 2 * w:] *= reset
            grads["state"] += before.T @ inner
            dh = dh * keep + inner @ self.p["state"].T + back[t * lanes:(t + 1) * lanes]
        # Sums by id: sorted, each id's changes are one stretch.
        order = np.argsort(ids.T.ravel(), kind="stable")
        own = ids.T.ravel()[order]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        grads["input"][own[first]] = np.add.reduceat(changes.reshape(-1, 3 * w)[order], first)
        return h, grads

    def fit(self, stream: np.ndarray, end: int, passes: int = 2, lanes: int = 512, window: int = 24, rate: float = 0.01,
            last: float = 0.0) -> None:
        """Truncated backpropagation: states run on from window to window, gradients do not.

        A short stream is read in fewer lanes, so that it still makes 64 steps or more. Lanes are
        filled up with the stream's first words. The rate falls evenly from ``rate`` to ``last``.
        """
        if not len(stream):
            return
        lanes = min(lanes, max(1, len(stream) // (64 * window)))
        length = -(-len(stream) // lanes)
        data = np.resize(stream, (lanes, length))
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        steps, planned = 0, passes * -(-length // window)
        for _ in range(passes):
            h = np.zeros((lanes, self.width), np.float32)
            for at in range(0, length, window):
                ids = data[:, at:at + window]
                h, grads = self.learn(h, ids, end)
                steps += 1
                speed = rate + (last - rate) * steps / (planned + 1)
                for k, g in grads.items():
                    g /= ids.size
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    self.p[k] -= speed * (first[k] / (1 - 0.9 ** steps)) / (np.sqrt(second[k] / (1 - 0.99 ** steps)) + 1e-6)

    def score(self, texts: list[np.ndarray], most: int = 32_768) -> np.ndarray:
        """Log probability of each whole text. All texts advance together, and ended ones drop out."""
        out = np.zeros(len(texts))
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order], np.int64)
        if not len(sizes) or not sizes[0]:
            return out
        starts = np.cumsum(sizes) - sizes
        ids = np.concatenate([texts[i] for i in order])
        h = np.zeros((len(texts), self.width), np.float32)
        held, size = [], 0
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        for t, n in enumerate(active.tolist()):
            now = ids[starts[:n] + t]
            held.append((h[:n], now))
            size += n
            if size >= most or t + 1 == sizes[0]:
                logp, _ = self.output(np.concatenate([s for s, _ in held]), np.concatenate([i for _, i in held]))
                out[order] += np.bincount(np.concatenate([np.arange(len(i)) for _, i in held]), logp, len(texts))
                held, size = [], 0
            h = self.step(h[:n], now)[0]
        return out


def ranges(frequency: np.ndarray, classes: int) -> list[int]:
    """Bounds of ``classes`` ranges of ids, sorted by falling frequency, that share the occurrences evenly."""
    shares = np.cumsum(frequency) / max(1, frequency.sum())
    inner = np.searchsorted(shares, np.arange(1, classes) / classes) + 1
    return sorted({0, len(frequency), *inner[inner < len(frequency)].tolist()})
