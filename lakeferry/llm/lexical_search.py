"""Ranked word search: the best documents for every item of a query set, over all documents.

A document's score for an item is the sum, over the item's terms, of the term's weight times how much of the
document the term makes up; everything but the weight is whole numbers, so scores are the same on every cluster.

1. One pass over the texts counts the terms that items ask for, and writes them down for each document.
2. From these counts come the weights: how many documents hold a term, and how long documents are.
3. Each task turns its documents' counts into lists by term and works through an item's terms, rarest first. A
   document gets an accumulator when a term first meets it. Once the terms still to come cannot lift a new document
   to the worst score of the best ones so far, no accumulators are added; those that exist are finished exactly.
4. The tasks' best documents meet, and the best of them are ranked.

Terms are compared by 64-bit hashes: among 10^9 different words and 10^4 terms, a false match has a chance of 10^-6.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm.storage import stored
from lakeferry.llm.word_hashes import Hasher

BLOCK = 1 << 20  # bytes of text that are hashed together
ITEM_CHARS = 1 << 22  # of item texts that one pass over the documents answers
MERGERS = 64  # groups in which the tasks' best documents meet first
LAST_ID = (1 << 63) - 1  # stands for a missing id, which sorts last

# ASCII letters and digits and everything beyond ASCII make up terms; the rest separates them. A to Z are lowered.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def blocks(texts: list[str | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts as term bytes in blocks of about a megabyte; long texts are cut between terms."""
    owners, pieces, held = [], [], 0
    for owner, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES)
        start = 0
        while start < len(data):
            end = len(data) if len(data) - start <= BLOCK else data.find(b" ", start + BLOCK)
            end = len(data) if end < 0 else end
            owners.append(owner)
            pieces.append(data[start:end])
            held += end - start
            start = end
            if held >= BLOCK:
                yield owners, pieces
                owners, pieces, held = [], [], 0
    if pieces:
        yield owners, pieces


def term_hashes(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: which text each term is from, and its hash."""
    hasher = Hasher()
    for owners, pieces in blocks(texts):
        terms, begins = hasher.words(pieces)
        yield np.repeat(np.array(owners), np.diff(begins)), terms


def count_terms(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """For every document: its id, ``size`` in terms, and the ``terms`` (places in ``wanted``) it holds how many ``times``."""
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            size, found = np.zeros(len(batch), np.int64), [np.zeros(0, np.int64)]
            for owner, terms in term_hashes(batch.column("text").to_pylist()):
                size += np.bincount(owner, minlength=len(batch))
                place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                hit = known[place] == terms
                found.append(owner[hit] * len(known) + place[hit])
            keys, times = np.unique(np.concatenate(found), return_counts=True)
            begins = pa.array(np.searchsorted(keys, np.arange(len(batch) + 1) * len(known)), pa.int32())
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(size),
                pa.ListArray.from_arrays(begins, pa.array(keys % len(known), pa.int32())),
                pa.ListArray.from_arrays(begins, pa.array(times, pa.int64()))], ["doc_id", "size", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, size long, terms array<int>, times array<long>")


class Best:
    """The best documents of one item so far, best first; equal scores by ascending id."""

    def __init__(self, most: int):
        self.most, self.ids, self.scores = most, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score below which no further document gets in."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort([ids, -scores])[: self.most]
        self.ids, self.scores = ids[order], scores[order]


class Postings:
    """The documents of one batch by term, with the share of each document that the term makes up."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, owner: np.ndarray, terms: np.ndarray, times: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.ids, self.owner = ids, owner[order]
        self.share = (1_000_000_000 * times // (1000 * times + 20 * norms[owner]))[order]
        self.terms, self.begins = np.unique(terms[order], return_index=True)
        self.most = np.maximum.reduceat(self.share, self.begins) if len(terms) else self.share
        self.ends = np.append(self.begins[1:], len(terms))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add this batch's documents to the best ones of an item with these terms, rarest first."""
        at = np.searchsorted(self.terms, terms)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == terms[here]
        at, weights = at[here], weights[here]
        # What all terms from each one on can add to a document at most.
        bounds = np.cumsum((weights * self.most[at])[::-1])[::-1]
        scores, met, open_ = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids), bool), True
        for place, weight, bound in zip(at, weights, bounds, strict=True):
            docs = self.owner[self.begins[place]: self.ends[place]]
            gain = weight * self.share[self.begins[place]: self.ends[place]]
            if open_ and met.any():
                partial = scores[met]
                kth = np.partition(partial, -best.most)[-best.most] if len(partial) >= best.most else 0
                open_ = bound >= max(kth, best.least())
            if not open_:
                kept = met[docs]
                docs, gain = docs[kept], gain[kept]
            met[docs] = True
            scores[docs] += gain
        found = np.flatnonzero(scores >= best.least())
        best.add(self.ids[found], scores[found])


def search(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents of every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored. A null or
    empty text has no terms: such a document is never found, such an item finds nothing. Documents that score 0 are left
    out. Equal scores rank by ascending id, a missing id last. Repeated document rows are ranked one by one; repeated
    item rows count as one item. Items may be many: every few megabytes of them take one pass over the documents.
    """
    found, held, chars = [], [], 0
    for item in items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct().toLocalIterator():
        held.append((item["item_id"], item["text"]))
        chars += len(item["text"] or "")
        if chars > ITEM_CHARS:
            found.append(search_block(docs, held, most))
            held, chars = [], 0
    if held or not found:
        found.append(search_block(docs, held, most))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def search_block(docs: DataFrame, items: list[tuple[int | None, str | None]], most: int) -> DataFrame:
    spark = docs.sparkSession
    asked = [np.zeros((2, 0), np.uint64)]
    asked += [np.array([owner.astype(np.uint64), terms]) for owner, terms in term_hashes([text for _, text in items])]
    owner, hashes = np.unique(np.concatenate(asked, axis=1), axis=1)
    wanted, place = np.unique(hashes, return_inverse=True)
    if not len(wanted):
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    counted = stored(count_terms(docs, wanted), "terms")
    n_docs, n_terms = counted.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = np.zeros(len(wanted), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count  # one row for each wanted term at most
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()])
    queries = []
    for i, (item_id, _) in enumerate(items):
        terms = place[owner == i]
        terms = terms[np.argsort(holders[terms], kind="stable")]
        queries.append((item_id, terms, weights[terms]))
    sent = spark.sparkContext.broadcast(queries)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        best = [Best(most) for _ in sent.value]
        for batch in batches:
            ids = batch.column("doc_id").fill_null(LAST_ID).to_numpy()
            # Whole numbers of any length: the product can pass 64 bits.
            norms = np.array([50 + 50 * size * n_docs // n_terms for size in batch.column("size").to_pylist()])
            terms, times = batch.column("terms"), batch.column("times")
            postings = Postings(ids, norms, terms.value_parent_indices().to_numpy(), terms.flatten().to_numpy(), times.flatten().to_numpy())
            for (_, asked, weight), top in zip(sent.value, best, strict=True):
                postings.search(asked, weight, top)
        for number, ((item_id, _, _), top) in enumerate(zip(sent.value, best, strict=True)):
            yield pa.record_batch([
                pa.array([number] * len(top.ids), pa.int32()), pa.array([item_id] * len(top.ids), pa.int64()),
                pa.array(top.ids, mask=top.ids == LAST_ID), pa.array(top.scores)], ["item", "item_id", "doc_id", "score"])

    tops = (counted.where("size(terms) > 0").mapInArrow(find, "item int, item_id long, doc_id long, score long")
            .withColumn("merger", F.pmod(F.spark_partition_id(), F.lit(MERGERS))))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    first = F.row_number().over(Window.partitionBy("item", "merger").orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(*order))
    return (tops.withColumn("rank", first).where(F.col("rank") <= most)
            .withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score"))
