"""Bloom filters built by many tasks and small enough to broadcast.

A filter is cut into segments. The items of a segment meet in one task, which sets their bits; only
finished segments, never items, come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.word_hashes import mixed

SEGMENT = 20  # log2 of the bits in a segment
PROBES = 3


def segments_for(bits: int, most_bytes: int) -> int:
    """How many segments hold about ``bits`` bits within ``most_bytes``."""
    return max(1, min(bits >> SEGMENT, (most_bytes << 3) >> SEGMENT) + 1)


def segment_of(items: np.ndarray, segments: int) -> np.ndarray:
    return mixed(items ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(segments)


def probes(items: np.ndarray) -> list[np.ndarray]:
    """The places of each item's bits within its segment."""
    mask, shift, spread = np.uint64((1 << SEGMENT) - 1), np.uint64(SEGMENT), mixed(items)
    return [(spread >> (shift * np.uint64(k))) & mask for k in range(PROBES)]


class Filter:
    """A finished filter: ``bits`` is a table of bytes with one row for each segment."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def holds(self, items: np.ndarray, segments: np.ndarray | None = None) -> np.ndarray:
        """Whether each item may have been added, to these segments if given; never False for one that was."""
        row = segment_of(items, len(self.bits)) if segments is None else segments
        found = np.ones(len(items), bool)
        for place in probes(items):
            found &= (self.bits[row, place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found


def segment_bits(items: np.ndarray) -> bytes:
    bits = np.zeros(1 << SEGMENT, bool)
    for place in probes(items):
        bits[place] = True
    return np.packbits(bits, bitorder="little").tobytes()


def assemble(rows: list, segments: int) -> Filter:
    """A filter from collected (segment, bits) rows."""
    bits = np.zeros((segments, 1 << (SEGMENT - 3)), np.uint8)
    for segment, found in rows:
        bits[segment] |= np.frombuffer(found, np.uint8)
    return Filter(bits)


def build(items: DataFrame, segments: int) -> Filter:
    """A filter over a DataFrame with one column of distinct 64-bit items."""
    name = items.columns[0]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            homes = segment_of(batch[name].to_numpy().view(np.uint64), segments)
            yield batch.assign(segment=homes.astype(np.int32))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"segment": group["segment"].iloc[:1],
                             "bits": [segment_bits(group[name].to_numpy().view(np.uint64))]})

    placed = items.select(F.col(name).cast("long").alias(name)).mapInPandas(place, f"{name} long, segment int")
    return assemble(placed.groupBy("segment").applyInPandas(fill, "segment int, bits binary").collect(), segments)
