"""A small convolutional network over bytes, trained and applied with numpy.

Bytes are embedded, filters of several widths slide over each fixed-length window, the
strongest response of every filter is kept, and a softmax turns these into class
probabilities. A text is covered by windows that overlap by the widest filter less one byte,
so every run of bytes that a filter can see lies whole in some window.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PAD = 256  # the symbol behind the end of a text


@dataclass
class ByteNetwork:
    classes: list
    window: int = 256
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 12  # of each width
    depth: int = 8  # of a byte's embedding
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def windows(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Windows over all texts as rows of symbols, and the text each belongs to."""
        step = self.window - max(self.widths) + 1
        rows, owner = [], []
        for i, text in enumerate(texts):
            n = max(1, -(-(len(text) - max(self.widths) + 1) // step))
            symbols = np.full((n - 1) * step + self.window, PAD, np.int16)
            symbols[: len(text)] = np.frombuffer(text, np.uint8)
            rows.append(sliding_window_view(symbols, self.window)[::step])
            owner.append(np.full(n, i))
        return np.concatenate(rows), np.concatenate(owner)

    def respond(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The embedded runs at every place of every window, and each filter's response there."""
        width = max(self.widths)
        places = self.window - width + 1
        bytes_in = self.weights["embed"][symbols]
        runs = np.concatenate([bytes_in[:, k: k + places] for k in range(width)], axis=2)
        flat = runs.reshape(-1, width * self.depth) @ self.weights["conv"]
        return runs, flat.reshape(len(symbols), places, -1)

    def logits(self, symbols: np.ndarray, batch: int = 64) -> np.ndarray:
        pooled = [self.respond(symbols[i: i + batch])[1].max(axis=1) for i in range(0, len(symbols), batch)]
        features = np.maximum(np.concatenate(pooled) + self.weights["bias"], 0)
        return features @ self.weights["out"] + self.weights["prior"]

    def predict(self, texts: list[bytes], most: int = 4096) -> np.ndarray:
        """Class probabilities of each whole text: the softmax of its windows' mean logits."""
        total, count = np.zeros((len(texts), len(self.classes))), np.zeros(len(texts))
        start = size = 0
        for end, text in enumerate(texts, 1):  # a bounded number of windows at a time, or one text
            size += len(text) // self.window + 1
            if size >= most or end == len(texts):
                symbols, owner = self.windows(texts[start:end])
                np.add.at(total, owner + start, self.logits(symbols))
                np.add.at(count, owner + start, 1)
                start, size = end, 0
        return softmax(total / count[:, None]) if texts else total

    def fit(self, texts: list[bytes], labels: list, epochs: int = 8, batch: int = 64,
            rate: float = 4e-3, seed: int = 7) -> ByteNetwork:
        """Train on one window per text (longer texts are cut to a window) with Adam."""
        random = np.random.default_rng(seed)
        width, total = max(self.widths), self.filters * len(self.widths)
        cut = [text[: self.window] for text in texts]
        symbols = self.windows(cut)[0]
        target = np.searchsorted(self.classes, labels)
        seen = np.repeat([[w > k for w in self.widths for _ in range(self.filters)]
                          for k in range(width)], self.depth, axis=0)
        self.weights = {name: value.astype(np.float32) for name, value in {
            "embed": random.normal(0, 0.5, (PAD + 1, self.depth)),
            "conv": random.normal(0, 0.3, (width * self.depth, total)) * seen,
            "bias": np.zeros(total),
            "out": random.normal(0, 0.1, (total, len(self.classes))),
            "prior": np.zeros(len(self.classes))}.items()}
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(symbols))
            for chosen in np.array_split(order, max(1, len(order) // batch)):
                step += 1
                for name, slope in self.slopes(symbols[chosen], target[chosen], seen).items():
                    m, v = moments[name]
                    m += 0.1 * (slope - m)
                    v += 0.01 * (slope * slope - v)
                    scale = np.sqrt(v / (1 - 0.99 ** step)) + 1e-6
                    self.weights[name] -= (rate * (m / (1 - 0.9 ** step)) / scale).astype(np.float32)
        return self

    def slopes(self, symbols: np.ndarray, target: np.ndarray, seen: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; only each filter's strongest place has any."""
        runs, responses = self.respond(symbols)
        rows, best = np.arange(len(symbols))[:, None], responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + self.weights["bias"]
        features = np.maximum(pooled, 0)
        error = softmax(features @ self.weights["out"] + self.weights["prior"])
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        back = (error @ self.weights["out"].T) * (pooled > 0)
        embed = np.zeros_like(self.weights["embed"])
        into = back[:, :, None] * self.weights["conv"].T
        for k in range(max(self.widths)):
            part = into[:, :, k * self.depth: (k + 1) * self.depth]
            np.add.at(embed, symbols[rows, best + k], part)
        return {"embed": embed, "conv": np.einsum("mk,mkd->dk", back, runs[rows, best]) * seen,
                "bias": back.sum(axis=0), "out": features.T @ error, "prior": error.sum(axis=0)}


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)
