"""Remove passages that an earlier document already holds, by hashes of all their windows.

A passage that repeats is a run of windows that repeat, so it is enough to find equal windows. Windows are split
by their first words into groups of bounded size: by a short prefix, and by the whole window where the short
one is too common. In a group they are sorted by the hash of all their words, which brings equal ones together. All
but those of the smallest ``doc_id`` are removed.

Two steps keep the groups small without losing a repeat:

* Every window has an anchor, the smallest hash of its short runs. Equal windows have equal anchors,
  so only windows whose anchor occurs in two documents can repeat. The anchors pass through a Bloom filter
  of bounded size; what it lets through by mistake is sorted out by the groups.
* Of the equal windows in one batch of documents, only the first goes to the groups; the others are
  known to repeat it. A passage that a third of all documents share sends one window per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm import bloom
from lakeferry.llm.columns import packed
from lakeferry.llm.storage import stored
from lakeferry.llm.word_hashes import Hasher, mixed, run_hashes, run_minima

ANCHOR = 8  # words in the runs that anchors are chosen from, and in a short prefix
GROUP = 200_000  # windows that may share a short prefix
FILTER_BYTES = 1 << 28


def windows(texts: list[str], hasher: Hasher, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For groups of texts: each window's text, place in it, anchor, short prefix and hash."""
    for first, words, begins in hasher.groups(texts):
        if len(words) < window:
            continue
        counts = np.diff(begins)
        starts = np.arange(len(words) - window + 1)
        text = np.repeat(np.arange(len(counts)), counts)[starts]
        inside = starts + window <= begins[text + 1]
        short = mixed(run_hashes(words, ANCHOR))
        anchors = run_minima(short, window - ANCHOR + 1)
        whole = mixed(run_hashes(words, window))
        yield tuple(x[inside] for x in (text + first, starts - begins[text], anchors, short[starts], whole))


def shared_anchors(docs: DataFrame, window: int) -> DataFrame:
    """The anchors that occur in two documents or more."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            # An anchor counts for each text that has it, also where the text before ends with the same one.
            found = [(anchor[turn], ids[text[turn]]) for text, _, anchor, _, _ in windows(list(batch["text"]), hasher, window)
                     for turn in [np.flatnonzero((np.diff(anchor, prepend=~anchor[:1]) != 0) | (np.diff(text, prepend=-1) != 0))]]
            if found:
                anchors, owners = map(np.concatenate, zip(*found, strict=True))
                order = np.lexsort((owners, anchors))
                anchors, owners = anchors[order], owners[order]
                head = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
                yield pd.DataFrame({"anchor": anchors[head].view(np.int64), "low": owners[head],
                                    "high": owners[np.append(head[1:], len(anchors)) - 1]})

    found = docs.mapInPandas(find, "anchor long, low long, high long")
    return found.groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high")).where(
        "low < high").select("anchor")


def candidates(docs: DataFrame, shared: bloom.Filter, window: int) -> DataFrame:
    """The windows that may repeat: ``path``, ``prefix``, ``doc_id``, ``version``, ``at`` and ``known``.

    ``version`` tells texts with the same ``doc_id`` apart. ``known`` is 0 for a window that the groups must
    judge; otherwise that many windows from ``at`` on are known to repeat a smaller document.
    """
    sent = docs.sparkSession.sparkContext.broadcast(shared)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), list(batch["text"])
            found = []
            for text, at, anchor, prefix, path in windows(texts, hasher, window):
                turn = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]) != 0)
                may = np.repeat(sent.value.holds(anchor[turn]), np.diff(np.append(turn, len(anchor))))
                found.append(tuple(x[may] for x in (text, at, prefix, path)))
            if not sum(len(x[0]) for x in found):
                continue
            text, at, prefix, path = map(np.concatenate, zip(*found, strict=True))
            owner = ids[text]
            order = np.lexsort((owner, path))
            head = np.concatenate([[True], path[order][1:] != path[order][:-1]])
            least = owner[order][head][np.cumsum(head) - 1]
            asks, knows = np.zeros(len(path), bool), np.zeros(len(path), bool)
            knows[order] = owner[order] > least
            asks[order] = ~knows[order]
            runs = np.flatnonzero(knows & ~(np.concatenate([[False], knows[:-1]]) & (np.diff(at, prepend=-9) == 1)
                                            & (np.diff(text, prepend=-1) == 0)))
            lengths = np.add.reduceat(knows.astype(np.int32), runs) if len(runs) else runs
            chosen = np.concatenate([np.flatnonzero(asks), runs])
            version = np.array([crc32(t.encode("utf-8", "surrogatepass")) if u else 0 for t, u in zip(
                texts, np.isin(np.arange(len(texts)), text), strict=True)], np.int64)
            yield pd.DataFrame({
                "path": path[chosen].view(np.int64), "prefix": (prefix[chosen] >> np.uint64(33)).astype(np.int32),
                "doc_id": owner[chosen], "version": version[text[chosen]], "at": at[chosen].astype(np.int32),
                "known": np.concatenate([np.zeros(asks.sum(), np.int32), lengths]).astype(np.int32)})

    return docs.mapInPandas(find, "path long, prefix int, doc_id long, version long, at int, known int")


def repeats(found: DataFrame) -> DataFrame:
    """The places whose window starts in a smaller document too: ``doc_id``, ``version``, ``at``, ``many``."""
    # Fewer prefixes than windows / GROUP can be common, so this side stays small.
    common = found.groupBy("prefix").count().where(F.col("count") > GROUP).select("prefix", F.lit(True).alias("common"))
    parts = found.join(F.broadcast(common), "prefix", "left").withColumn(
        "part", F.when(F.col("common") | (F.col("known") > 0), F.hash("path")).otherwise(F.col("prefix")))

    def equal_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, least = None, None  # of the last window, and the smallest document that has it
        for batch in batches:
            paths, owners, known = (batch[name].to_numpy() for name in ("path", "doc_id", "known"))
            head = np.concatenate([[path is None or paths[0] != path], paths[1:] != paths[:-1]])
            firsts = np.concatenate([[0 if least is None else least], owners[head]])
            of_window = firsts[np.cumsum(head)]
            path, least = paths[-1], of_window[-1]
            again = (owners > of_window) | (known > 0)
            yield pd.DataFrame({"doc_id": owners[again], "version": batch["version"].to_numpy()[again],
                                "at": batch["at"].to_numpy()[again], "many": np.maximum(known[again], 1)})

    placed = parts.select("part", "path", "doc_id", "version", "at", "known").repartition("part")
    return placed.sortWithinPartitions(F.col("known") > 0, "path", "doc_id").mapInPandas(
        equal_windows, "doc_id long, version long, at int, many int")


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Take out of every text each word that a repeated window covers.

    Returns one row per input row: ``doc`` (the input's row), ``clean_text``, ``n_words`` and
    ``n_removed``. A window is ``window`` neighbouring words; it repeats when its words also start somewhere in
    a document with a smaller ``doc_id``. Other words keep the white space around them. A null text has no words
    and stays null. Rows with equal ``doc_id`` do not count as repeats of each other, and a row without one
    neither loses text nor makes others lose any. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    anchors = stored(shared_anchors(texts, window), "anchors")
    segments = bloom.segments_for(12 * anchors.count(), FILTER_BYTES)
    found = stored(candidates(texts, bloom.build(anchors, segments), window), "candidates")
    spans = repeats(found).groupBy("doc_id", "version").agg(F.collect_list(F.struct("at", "many")).alias("spans"))

    @F.pandas_udf("clean_text string, n_words long, n_removed long")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_out(text, places, window) for text, places in zip(texts, spans, strict=True)],
                            columns=["clean_text", "n_words", "n_removed"])

    rows = packed(docs, F.col("doc_id").cast("long").alias("id"), F.crc32(F.col("text").cast("binary")).alias("crc"))
    joined = rows.join(spans, (rows["id"] == spans["doc_id"]) & (rows["crc"] == spans["version"]), "left")
    return joined.select("doc", clean("doc.text", "spans").alias("found")).select("doc", "found.*")


def cut_out(text: str | None, spans: np.ndarray | None, window: int) -> tuple[str | None, int, int]:
    """The text without the words that the spans (place, number of windows) cover."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if spans is None or not len(spans):
        return text, len(words), 0
    change = np.zeros(len(words) + 1, np.int64)
    for span in spans:
        change[span["at"]] += 1
        change[span["at"] + span["many"] + window - 1] -= 1
    gone = np.cumsum(change)[:-1] > 0
    kept, place = [], 0
    for word, drop in zip(words, gone.tolist(), strict=True):
        start = data.index(word, place)
        end = start + len(word)
        kept.append(data[place: start if drop else end])
        place = end
    left = b"".join([*kept, data[place:]]).decode("utf-8", "surrogatepass")
    return left, len(words), int(gone.sum())
