"""Alignment of two tokenizers: which of their tokens cover the same bytes, and which belong together.

Both token rows of a text are lists of byte places where tokens end. The ends of the shorter list are looked up in the
longer one by galloping: steps that double until they pass an end, then halving. Ends found in both lists cut the text
into groups that hold whole tokens of both sides. The places found also say which tokens of the longer list each token
of the shorter one overlaps.

How often two ids overlap is counted over all texts. Texts are handled in blocks of a few megabytes: a block asks once for
each pair of ids it holds, so what is shuffled grows with the blocks' pairs, not with their tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm import tokenizer
from lakeferry.llm.storage import stored

BLOCK = 1 << 21  # characters of text that are aligned together


class Pieces:
    """A SentencePiece model, with the bytes of each of its pieces."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.bytes = [bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in ((i, self.model.id_to_piece(i)) for i in ids)]
        self.sizes = np.array([len(piece) for piece in self.bytes])


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


@lru_cache(maxsize=2)
def byte_level_sizes(path: str) -> np.ndarray:
    """The number of bytes of each id of a byte-level vocabulary."""
    encoding = tokenizer.load(path)
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])


@lru_cache(maxsize=4)
def id_texts(size: int, marks: str) -> list[str]:
    """Every id in decimal, followed by each of the marks in turn."""
    return [f"{i}{mark}" for i in range(size) for mark in marks]


def gallop(values: np.ndarray, row: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """The first place in the rising ``row`` that is not below each value, searched from a guessed place on.

    The last of ``row`` must not be below any value. All values take their steps together.
    """
    under = row[guess] < values  # then the place lies behind the guess
    low, high = np.where(under, guess, -1), np.where(under, len(row) - 1, guess)
    asked, reach = np.arange(len(values)), 1
    while len(asked):
        side = under[asked]
        probe = np.clip(guess[asked] + np.where(side, reach, -reach), -1, len(row) - 1)
        below = (probe < 0) | (row[probe] < values[asked])
        low[asked[below]] = probe[below]
        high[asked[~below]] = probe[~below]
        asked, reach = asked[below == side], reach * 2
    asked = np.flatnonzero(high - low > 1)
    while len(asked):
        middle = (low[asked] + high[asked]) // 2
        below = row[middle] < values[asked]
        low[asked[below]] = middle[below]
        high[asked[~below]] = middle[~below]
        asked = asked[high[asked] - low[asked] > 1]
    return high


class Alignment:
    """The aligned tokens of a block of texts, each text given by its ids on both sides (``a`` and ``b``)."""

    def __init__(self, a: list[list[int]], b: list[list[int]], a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b)]
        self.begins = [np.cumsum([0, *map(len, side)]) for side in (a, b)]
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip((a_sizes, b_sizes), self.ids, strict=True)]
        short, long = (0, 1) if len(ends[0]) <= len(ends[1]) else (1, 0)
        text = np.repeat(np.arange(len(a)), np.diff(self.begins[short]))
        # The guess: as far along the text's tokens on the other side.
        inside = np.arange(len(text)) - self.begins[short][text]
        guess = self.begins[long][text] + inside * np.diff(self.begins[long])[text] // np.diff(self.begins[short])[text]
        at = gallop(ends[short], ends[long], guess)
        self.shared = [np.zeros(len(side), bool) for side in ends]
        self.shared[short] = ends[long][at] == ends[short]
        self.shared[long][at[self.shared[short]]] = True
        first = np.append(0, at + self.shared[short])[:-1]  # the other side's token in which each token begins
        many = at - first + 1
        token = np.repeat(np.arange(len(many)), many)
        other = np.arange(len(token)) + np.repeat(first + many - np.cumsum(many), many)
        links = {short: self.ids[short][token], long: self.ids[long][other]}
        self.links_of = np.bincount(text, many, len(a)).astype(np.int64)
        self.groups_of = np.bincount(text, self.shared[short], len(a)).astype(np.int64)
        # Each text's pairs of ids, sorted, and how many links have them.
        span = len(a_sizes) * len(b_sizes)
        keys, self.times = np.unique(text[token] * span + links[0] * len(b_sizes) + links[1], return_counts=True)
        self.pairs = keys % span
        self.pair_begins = np.searchsorted(keys, np.arange(len(a) + 1) * span)

    def group_texts(self, sizes: tuple[int, int]) -> list[str]:
        """For each text its groups as ``a1,a2|b1;a3|b2,b3``, ids in decimal."""
        groups = [np.cumsum(shared) - shared for shared in self.shared]
        a_ends, b_ends = [np.flatnonzero(shared) + 1 for shared in self.shared]
        # A group's tokens of b follow its tokens of a, which follow all groups before.
        places = [np.arange(len(groups[0])) + np.append(0, b_ends)[groups[0]], np.arange(len(groups[1])) + a_ends[groups[1]]]
        parts = np.zeros(len(groups[0]) + len(groups[1]), np.int64)
        names = id_texts(max(sizes), ",|;")
        for side in (0, 1):
            parts[places[side]] = self.ids[side] * 3 + self.shared[side] * (side + 1)
        begins = (self.begins[0] + self.begins[1]).tolist()
        parts = parts.tolist()
        return ["".join(map(names.__getitem__, parts[start:end]))[:-1] for start, end in zip(begins[:-1], begins[1:], strict=True)]


def align(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Align the tokens of every document on both sides, one row per row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Both sides encode a space and the text; special tokens
    written out in it are plain text. The result has ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``
    (overlapping pairs of tokens), ``groups`` (as ``a1,a2|b1;a3|b2,b3``), ``pairs`` (id of a times the size of vocabulary b
    plus id of b) with how many ``times`` each is linked, and the ``block`` that the document was aligned in. A text that is
    null or empty, or that one side does not give back byte for byte, has no tokens: zeros and empty values.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
        names, texts, size = [], [], 0
        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                names.append(name)
                texts.append(text or "")
                size += len(texts[-1])
                if size >= BLOCK:
                    yield names, texts
                    names, texts, size = [], [], 0
        if names:
            yield names, texts

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, a_sizes, pieces = tokenizer.load(byte_level_path), byte_level_sizes(byte_level_path), load_pieces(pieces_path)
        first = TaskContext.get().partitionId() << 32
        for block, (names, texts) in enumerate(blocks(batches), first):
            b = pieces.model.encode(texts, num_threads=1)
            whole = [text != "" and b"".join(map(pieces.bytes.__getitem__, ids)) == b" " + text.encode()
                     for text, ids in zip(texts, b, strict=True)]
            a = [encoding.encode_ordinary(" " + text) if ok else [] for text, ok in zip(texts, whole, strict=True)]
            b = [ids if ok else [] for ids, ok in zip(b, whole, strict=True)]
            found = Alignment(a, b, a_sizes, pieces.sizes)
            begins = pa.array(found.pair_begins, pa.int32())
            yield pa.record_batch([
                pa.array([block] * len(names), pa.int64()), pa.array(names, pa.int64()),
                *(pa.array(np.diff(begins)) for begins in found.begins), pa.array(found.groups_of), pa.array(found.links_of),
                pa.array(found.group_texts((len(a_sizes), len(pieces.sizes))), pa.string()),
                pa.ListArray.from_arrays(begins, pa.array(found.pairs)),
                pa.ListArray.from_arrays(begins, pa.array(found.times, pa.int32())),
            ], ["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                 "pairs array<long>, times array<int>")


def with_link_counts(aligned: DataFrame, pieces_path: str) -> DataFrame:
    """Add to rows of ``align`` how well their links agree with those of all rows.

    A pair of ids counts how many links of all texts have it. ``count_sum`` adds this up over a text's links; ``n_best``
    counts the links whose pair has the highest count of its id of b, ties included. ``pairs`` and ``times`` are dropped.
    """
    aligned = stored(aligned, "aligned")
    b_size = load_pieces(pieces_path).model.get_piece_size()
    pairs = (aligned.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
             .groupBy("block", "link.pairs").agg(F.sum("link.times").alias("times")))
    totals = pairs.groupBy("pairs").agg(F.sum("times").alias("total")).withColumn("b", F.col("pairs") % b_size)
    best = totals.groupBy("b").agg(F.max("total").alias("best"))  # one row for each id of b at most
    totals = stored(totals.join(best, "b").select("pairs", "total", (F.col("total") == F.col("best")).alias("is_best")), "pairs")
    answers = pairs.select(F.col("block").alias("asked_by"), "pairs").join(totals, "pairs")
    kept = [name for name in aligned.columns if name not in ("pairs", "times")]

    def add_up(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("pairs")
        size = rows["pairs"].map(len).to_numpy()
        sums = np.zeros((2, len(rows)))
        if size.any():
            place = np.searchsorted(answers["pairs"].to_numpy(), np.concatenate(rows["pairs"].to_numpy()))
            times, owner = np.concatenate(rows["times"].to_numpy()), np.repeat(np.arange(len(rows)), size)
            sums = np.zeros((2, len(rows)), np.int64)
            for total, column in zip(sums, ("is_best", "total"), strict=True):
                np.add.at(total, owner, times * answers[column].to_numpy()[place])
        return rows[kept].assign(n_best=sums[0].astype(np.int64), count_sum=sums[1].astype(np.int64))

    types = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in aligned.schema if field.name in kept)
    return aligned.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInPandas(
        add_up, f"{types}, n_best long, count_sum long").drop("block")
