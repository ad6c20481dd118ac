"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A fingerprint has a bit for each bit that is set in over half of the hashes of a text's shingles, so
similar texts differ in few bits. Fingerprints that differ in at most ``radius`` bits are linked. Cut into
radius + 1 blocks, two such fingerprints agree on a block; so every block's value names a shard, each
shard has a BK-tree, and a fingerprint is only looked up in the trees of its own blocks.

Equal fingerprints count once. A shard of many near copies is cut into several trees, and each of
its fingerprints visits all of them, so no tree and no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.bk_tree import Forest, merge
from lakeferry.llm.components import components
from lakeferry.llm.storage import stored

SEED = 42
TREE = 4000  # fingerprints in a tree, about


def simhash(text: str, words_in_shingle: int) -> int:
    """The fingerprint of a whole text; 0 without words, and of all its words when they are few."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: only ASCII case and spaces count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends - 1).tolist()[min(len(words), words_in_shingle) - 1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last, strict=False)], np.uint64)
    bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits += np.unpackbits(hashes[part: part + 4096, None].view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_in_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``print`` (the 64 bits as a long) of every document; a null text has no words."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        found = np.array([simhash(text, words_in_shingle) for text in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), prints(F.coalesce("text", F.lit(""))).alias("print"))


def near_duplicates(docs: DataFrame, words_in_shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` among all that can be reached over links. Documents
    without words share the fingerprint 0 and are linked like others. Repeated rows come back as often
    as they came. A row without ``doc_id`` keeps its fingerprint and belongs to the group of its equals; it
    has no component when no row of the group has an id.
    """
    rows = stored(fingerprints(docs, words_in_shingle), "fingerprints")
    distinct = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-prints")
    found = components(link(distinct.where(F.col("first").isNotNull()), radius))
    named = distinct.join(found, distinct["first"] == found["node"], "left").select(
        "print", F.coalesce("component", "first").alias("component_id"))
    return rows.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def link(prints: DataFrame, radius: int) -> DataFrame:
    """Links between the ids ``first`` of distinct fingerprints within the radius.

    A group of linked fingerprints comes as a star around its smallest id, not as all its pairs.
    """
    width = -(-64 // (radius + 1))
    shards = F.array(*[F.shiftrightunsigned("print", at).bitwiseAND((1 << min(width, 64 - at)) - 1) * (radius + 1) + F.lit(i)
                       for i, at in enumerate(range(0, 64, width))])
    rows = prints.select("print", "first", F.explode(shards).alias("shard"))
    trees = rows.groupBy("shard").agg(F.ceil(F.count("*") / TREE).alias("trees")).where("trees > 1")
    own = F.pmod(F.xxhash64("print"), F.coalesce("trees", F.lit(1)))
    visits = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("trees", F.lit(1)) - 1))
    placed = rows.join(trees, "shard", "left").select(
        "print", "first", "shard", own.alias("own"), visits.alias("tree")).select(
            "print", "first", F.xxhash64("shard", "tree").alias("tree"), (F.col("own") == F.col("tree")).alias("stays"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_trees(batches):
            prints, trees = group["print"].to_numpy().view(np.uint64), group["tree"].to_numpy()
            ids, places = np.unique(group["first"].to_numpy(), return_inverse=True)
            inside = np.flatnonzero(group["stays"].to_numpy())
            parents = np.arange(len(ids))
            for query, node in Forest(trees[inside], prints[inside]).search(trees, prints, radius):
                merge(parents, places[query], places[inside[node]])
            hung = np.flatnonzero(parents != np.arange(len(ids)))
            yield pd.DataFrame({"a": ids[hung], "b": ids[parents[hung]]})

    return placed.repartition("tree").sortWithinPartitions("tree").mapInPandas(search, "a long, b long")


def whole_trees(batches: Iterator[pd.DataFrame], rows: int = 100_000) -> Iterator[pd.DataFrame]:
    """Regroup batches that are sorted by ``tree`` so that none cuts a tree in two."""
    kept = []
    for batch in batches:
        kept.append(batch)
        if sum(map(len, kept)) >= rows:
            together = pd.concat(kept, ignore_index=True)
            last = together["tree"] == together["tree"].iloc[-1]
            if not last.all():
                yield together[~last]
            kept = [together[last]]
    if kept:
        yield pd.concat(kept, ignore_index=True)
