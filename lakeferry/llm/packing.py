"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; the pieces are then packed into as few sequences as
possible. How full a sequence gets depends only on the lengths of its pieces, so the packing is
worked out on the number of pieces of each length, a table no longer than a sequence:

1. Martello-Toth reduction: sets of a piece and its best partner that dominate every other set
   with that piece are fixed for good, which shrinks the instance without losing the optimum.
2. Best fit, longest first, packs what is left.

The pieces are numbered within their length and take the places that the plan holds for them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeferry.llm import tokenizer
from lakeferry.llm.storage import stored

SPREAD = 64  # parts that the pieces of one length are numbered in


def cut(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document is its text's token ids and ``end_id``; a null text is empty. Only a document longer
    than ``capacity`` is cut: its first piece takes what the full ones behind it leave. ``ids`` holds
    the piece's ids as little-endian unsigned 32-bit integers. Repeated rows give repeated pieces.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = tokenizer.load(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*tokenizer.encode(encoding, text or ""), end_id], "<u4")
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInPandas(pieces, "doc_id long, piece int, start long, length long, ids binary"))


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; the input's other columns stay.

    ``length`` must be between 1 and ``capacity``. No two pieces of a sequence overlap, and its
    places are filled without gaps from 0. An empty table gives an empty result.
    """
    rows = stored(pieces.withColumn("_part", F.pmod(F.xxhash64(*pieces.columns), F.lit(SPREAD))), "pieces")
    # At most SPREAD x capacity rows come to the driver, whatever the number of pieces.
    counts = {(r["length"], r["_part"]): r["count"] for r in rows.groupBy("length", "_part").count().collect()}
    before, total = {}, Counter()
    for (length, part), count in sorted(counts.items()):
        before[length, part] = total[length]
        total[length] += count
    places = lay_out(plan(total, capacity))
    within = Window.partitionBy("length", "_part").orderBy(*pieces.columns)
    numbered = rows.withColumn("_number", F.row_number().over(within))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for length, group in batch.reset_index(drop=True).groupby("length"):
                firsts, sequences, offsets = places[length]
                number = group["_number"].to_numpy() - 1 + group["_part"].map(
                    lambda part, length=length: before[length, part]).to_numpy()
                at = np.searchsorted(firsts, number, side="right") - 1
                sequence[group.index] = sequences[at] + number - firsts[at]
                offset[group.index] = offsets[at]
            yield batch.drop(columns=["_part", "_number"]).assign(sequence_id=sequence, offset=offset)

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.mapInPandas(place, schema)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Sequences as (how many, lengths in each), from the number of pieces of each length."""
    left = Counter({length: count for length, count in counts.items() if count})
    return [*reduce_by_dominance(left, capacity), *best_fit(left, capacity)]


def reduce_by_dominance(left: Counter, capacity: int) -> list[tuple[int, list[int]]]:
    """Take out of ``left`` the sets that dominate every other set with the same longest piece.

    A piece and the longest partner that fits dominate when they fill the sequence exactly, when no
    two other pieces fit beside the piece, or when no three do and no two are longer together than
    the partner: whatever an optimal packing puts beside the piece could trade places with it.
    """
    fixed = []
    for length in sorted(left, reverse=True):
        while left[length]:
            room = capacity - length
            left[length] -= 1  # the piece itself is no partner
            sizes = sorted(size for size, count in left.items() if count)
            smallest = [size for size in sizes[:3] for _ in range(min(3, left[size]))][:3]
            partner = sizes[fit - 1] if (fit := bisect_left(sizes, room + 1)) else 0
            left[length] += 1
            if partner and partner < room and sum(smallest[:2]) <= room and len(smallest) > 1 and (
                    len(smallest) > 2 and sum(smallest) <= room or longest_pair(left, length, room) > partner):
                break
            if not partner:
                times, members = left[length], [length]
            elif partner == length:
                times, members = left[length] // 2, [length, length]
            else:
                times, members = min(left[length], left[partner]), [length, partner]
            # The test holds until one of the lengths runs out.
            fixed.append((times, members))
            for member in members:
                left[member] -= times
    return fixed


def longest_pair(left: Counter, without: int, room: int) -> int:
    """The greatest sum of two pieces that fits, one piece of length ``without`` set aside."""
    sizes = sorted(size for size, count in left.items() if count - (size == without) > 0 and size < room)
    best, low, high = 0, 0, len(sizes) - 1
    while low <= high:
        pair = sizes[low] + sizes[high]
        if pair > room or low == high and left[sizes[low]] - (sizes[low] == without) < 2:
            high -= 1
        else:
            best = max(best, pair)
            low += 1
    return best


def best_fit(left: Counter, capacity: int) -> list[tuple[int, list[int]]]:
    """Pack longest first, each into the fullest sequence with room; equal sequences go together."""
    open_by_room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            room = min((room for room, found in open_by_room.items() if found and room >= length), default=capacity)
            found, members = open_by_room[room].pop() if open_by_room[room] else (count, [])
            each = min(room // length, count)  # the fullest one stays the fullest until it is full
            used = min(found, count // each)
            if used < found and members:
                open_by_room[room].append((found - used, members))
            open_by_room[room - each * length].append((used, members + [length] * each))
            count -= used * each
    return [group for found in open_by_room.values() for group in found]


def lay_out(packed: list[tuple[int, list[int]]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, runs of places: the first piece's number, first sequence, and offset."""
    runs, taken, sequence = defaultdict(list), Counter(), 0
    for times, members in packed:
        offset = 0
        for length in members:
            runs[length].append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {length: tuple(np.array(found, np.int64).T) for length, found in runs.items()}
