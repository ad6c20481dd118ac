"""Packing documents into training sequences in their order, cut where texts pause.

The documents of a task form one long row of tokens. It is cut into sequences of at most ``capacity`` tokens. A cut
is free between documents, costs a little behind a sentence, and more elsewhere; such places are offered only in
sentences that run on. Sequences are filled up to ``capacity``, unless their length is a power of two.

Dynamic programming finds the cuts with the least padding and cost. The best sequence that ends at a place starts
where the cost so far plus the place is least, and no further back than ``capacity``. A queue of starts in rising
order gives that one at once, so the work grows with the number of places only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm import word_tokenizer

BLOCK = 1 << 20  # tokens, about, that are cut together
RUN_ON = 32  # tokens without the end of a sentence, after which other places are offered
SENTENCE_COST, WORD_COST, SEQUENCE_COST = 4, 16, 32  # in tokens of padding


def cut_places(lengths: np.ndarray, sentence_ends: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Where documents of these lengths, one behind the other, may be cut, from 0 on, and what each cut costs."""
    ends = np.cumsum(lengths)
    places = np.union1d(np.append(0, ends), sentence_ends)
    step = min(RUN_ON, capacity)
    more = (np.diff(places) - 1) // step
    extra = np.repeat(places[:-1], more) + step * (np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1)
    cost = np.full(len(places), SENTENCE_COST)
    cost[np.searchsorted(places, ends)] = 0
    order = np.argsort(np.concatenate([places, extra]), kind="stable")
    return np.concatenate([places, extra])[order], np.concatenate([cost, np.full(len(extra), WORD_COST)])[order]


def exact_starts(places: np.ndarray, capacity: int) -> tuple[list[int], list[int]]:
    """Pairs (end, start) of places that lie a power of two below ``capacity`` apart, by end."""
    pairs = []
    for power in range(capacity.bit_length()):
        if 1 << power < capacity:
            start = np.searchsorted(places, places - (1 << power))
            end = np.flatnonzero(places[start] == places - (1 << power))
            pairs.append(np.array([end, start[end]]))
    ends, starts = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), int)
    order = np.argsort(ends, kind="stable")
    return ends[order].tolist(), starts[order].tolist()


def best_cuts(places: np.ndarray, costs: np.ndarray, capacity: int) -> np.ndarray:
    """The cuts, first and last place included, with the least padding and cost."""
    exact_ends, exact_from = exact_starts(places, capacity)
    exact_ends.append(-1)
    at, cost = places.tolist(), costs.tolist()
    total, came_from = [0] * len(at), [0] * len(at)
    queue, keys, head, exact = [0], [0], 0, 0
    for i in range(1, len(at)):
        end = at[i]
        while at[queue[head]] < end - capacity:
            head += 1
        start, least = queue[head], keys[head] + capacity - end
        while exact_ends[exact] == i:
            if total[exact_from[exact]] < least:
                start, least = exact_from[exact], total[exact_from[exact]]
            exact += 1
        total[i], came_from[i] = least + cost[i] + SEQUENCE_COST, start
        key = total[i] + end
        while len(keys) > head and keys[-1] >= key:
            queue.pop()
            keys.pop()
        queue.append(i)
        keys.append(key)
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(came_from[cuts[-1]])
    return places[cuts[::-1]]


def pack_in_order(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """The place of every piece of every document: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document is its text's token ids and ``end_id``; a
    null text is empty. ``start`` counts the document's ids before the piece, ``doc_tokens`` all of them. ``ids`` holds
    the piece's ids as little-endian unsigned 32-bit integers. Repeated rows, and rows without an id, are packed like
    any others. An empty table gives an empty result.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer.load(tokenizer_path)
        is_end = encoder.sentence_ends()
        sequence = TaskContext.get().partitionId() << 40
        held, names, size = [], [], 0

        def lay_out() -> pa.RecordBatch:
            nonlocal sequence
            lengths, ids = np.array([len(doc) for doc in held]), np.concatenate(held)
            places, costs = cut_places(lengths, np.flatnonzero(is_end[np.minimum(ids, len(is_end) - 1)]) + 1, capacity)
            cuts, ends = best_cuts(places, costs, capacity), np.cumsum(lengths)
            edges = np.union1d(cuts, ends)
            starts = edges[:-1]
            doc = np.searchsorted(ends, starts, side="right")
            window = np.searchsorted(cuts, starts, side="right") - 1
            data = memoryview(ids.tobytes())
            found = pa.record_batch([
                pa.array(names, pa.int64()).take(pa.array(doc)), pa.array(starts - (ends - lengths)[doc]), pa.array(np.diff(edges)),
                pa.array([data[4 * a: 4 * b] for a, b in zip(starts.tolist(), edges[1:].tolist(), strict=True)], pa.binary()),
                pa.array(lengths[doc]), pa.array(sequence + window), pa.array(starts - cuts[window]),
            ], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts)
            return found

        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                held.append(np.array([*encoder.encode(text or ""), end_id], "<u4"))
                names.append(name)
                size += len(held[-1])
                if size >= BLOCK:
                    yield lay_out()
                    held, names, size = [], [], 0
        if held:
            yield lay_out()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
