"""The words of many texts as 64-bit hashes, computed for all of them at once.

A word's hash is a polynomial over random values of its bytes, taken from running sums, so no Python
code runs for single words. Hashes of runs of words are built the same way. Two different words, or
runs, share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTES = np.random.default_rng(1).integers(1, 1 << 64, 256, np.uint64)
BASE, NEXT = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd, so they can be undone modulo 2^64
END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """Hashes texts in groups of about a megabyte, so memory does not grow with a batch."""

    def __init__(self, lower: bool = False):
        self.values = BYTES.copy()
        if lower:
            self.values[65:91] = BYTES[97:123]
        self.up = self.down = np.zeros(0, np.uint64)

    def groups(self, texts: list[str], size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first text, word hashes, where each text's words begin and the last ones end)."""
        start = held = 0
        held_texts = []
        for i, text in enumerate(texts):
            held_texts.append(text.encode("utf-8", "surrogatepass"))
            held += len(held_texts[-1]) + 1
            if held >= size or i == len(texts) - 1:
                yield start, *self.words(held_texts)
                start, held, held_texts = i + 1, 0, []

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        if len(self.up) < len(data):
            self.up = powers(BASE, 2 * len(data))
            self.down = powers(pow(BASE, -1, 1 << 64), 2 * len(data))
        edges = np.flatnonzero(SPACE[data[1:]] != SPACE[data[:-1]]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), (self.values[data] * self.up[: len(data)]).cumsum(dtype=np.uint64)])
        begins = np.cumsum([1, *[len(text) + 1 for text in texts]])
        return mixed((sums[ends] - sums[starts]) * self.down[starts]), np.searchsorted(starts, begins)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` neighbouring words, from runs of half that length."""
    done, found, block, length = 0, None, words, 1
    while length <= size:
        if size & length:
            if found is None:
                found = block
            else:
                many = max(0, len(words) - done - length + 1)
                found = found[:many] * np.uint64(pow(NEXT, length, 1 << 64)) + block[done: done + many]
            done += length
        block = block[:-length] * np.uint64(pow(NEXT, length, 1 << 64)) + block[length:]
        length *= 2
    return found[: max(0, len(words) - size + 1)]


def run_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` neighbouring values."""
    length = 1
    while length * 2 <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = size - length
    return np.minimum(values[:-rest], values[rest:]) if rest else values
