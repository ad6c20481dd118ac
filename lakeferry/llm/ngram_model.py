"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

Words and pairs of words are counted over all training texts. A count c is stored as the levels it reaches:
the n-gram is added once for each level j from 0 on with ``STEP`` to the power j at most c. Asking for level 0, 1, ... until
the filter says no gives the count back to within a factor of ``STEP``. Level 0 holds every n-gram that was seen.

A text's score is the sum over its words, and its end, of the logarithm of an interpolated probability: how often
the word followed the one before, mixed with how often it occurs at all. Rounded counts are never more than the true ones,
so the chances of all next words add up to at most 1, but for n-grams that the filter takes for others.

The filter grows with the training texts, so it lies in segments of fixed size that no machine holds together. Texts are
scored in blocks of a few megabytes. A block asks each segment once for the n-grams it may know, 4 bytes for each one, and
gets a byte back. The most frequent words and pairs, which every block would ask for, are known to all workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm import bloom
from lakeferry.llm.storage import stored
from lakeferry.llm.word_hashes import BASE, END, NEXT, Hasher, mixed

STEP = 1.5
BITS_PER_WORD = 12  # of a training text
BLOCK_BYTES = 1 << 23  # of texts that are scored together
GROUPS = 10  # of about a megabyte of text whose counts are added up before they are shuffled
FREQUENT = 1 << 18  # words, and pairs, whose exact counts every worker holds
OFTEN = 256  # times that a pair must occur to be among them
PAIR_WEIGHT = 0.2
KINDS = ("words", "pairs")
# What a number of levels says about a count: the least and the most that reaches so many.
LEAST = np.ceil(STEP ** np.arange(-1.0, 120))
LEAST[0] = 0
MOST = np.maximum(np.append(LEAST[1:], np.inf) - 1, LEAST)


@dataclass
class Model:
    """Exact counts of words and of frequent pairs, and the filter with quantised counts of all words and pairs."""

    words: DataFrame  # ngram (hash), count
    pairs: DataFrame  # ngram (segment and the hash's upper half), count
    total: int
    distinct: int
    filter: DataFrame  # segment, bits
    segments: int


def tokens(texts: list[str], hasher: Hasher) -> Iterator[tuple[np.ndarray, ...]]:
    """For groups of texts: the text of each token, its hash, and the hash of the pair it ends."""
    for first, words, begins in hasher.groups(texts):
        counts = np.diff(begins)
        ends = begins[1:] + np.arange(len(counts))
        found = np.full(len(words) + len(counts), END)
        is_word = np.ones(len(found), bool)
        is_word[ends] = False
        found[is_word] = words
        before = np.concatenate([[END], found[:-1]])  # a text begins where another one ended
        yield np.repeat(np.arange(len(counts)), counts + 1) + first, found, pair(before, found)


def pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(before * np.uint64(BASE) + word * np.uint64(NEXT) + np.uint64(1))


def upper(ngrams: np.ndarray) -> np.ndarray:
    """The half of a hash that tells n-grams of a segment apart."""
    return (ngrams >> np.uint64(32)).astype("<u4")


def level(halves: np.ndarray, kind: int, number: int) -> np.ndarray:
    return mixed(halves.astype(np.uint64) + np.uint64((number * 2 + kind + 1 << 32) * BASE & (1 << 64) - 1))


def by_segment(found: dict[str, tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """One row for each segment, with the bytes of each column's values there. ``found`` gives segments, sorted, and values."""
    present = np.unique(np.concatenate([segments for segments, _ in found.values()]))
    columns = {"segment": present.astype(np.int32)}
    for name, (segments, values) in found.items():
        starts, ends = (np.searchsorted(segments, present, side).tolist() for side in ("left", "right"))
        columns[name] = [values[start:end].tobytes() for start, end in zip(starts, ends, strict=True)]
    return pd.DataFrame(columns)


def count_ngrams(docs: DataFrame, segments: int) -> DataFrame:
    """Counts of words and pairs, added up over some megabytes of text and gathered by segment."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher(lower=True)
        for batch in batches:
            groups = (group[1:] for group in tokens(list(batch.iloc[:, 0]), hasher))
            while some := list(islice(groups, GROUPS)):
                found = {}
                for kind, name in enumerate(KINDS):
                    ngrams, counts = np.unique(np.concatenate([group[kind] for group in some]), return_counts=True)
                    homes = ngrams % np.uint64(segments)
                    order = np.argsort(homes, kind="stable")
                    found[name] = homes[order], upper(ngrams)[order] if kind else ngrams[order]
                    found[f"{name}_counts"] = homes[order], counts[order].astype("<u4")
                yield by_segment(found)

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        count, "segment int, words binary, words_counts binary, pairs binary, pairs_counts binary")


def train(docs: DataFrame) -> Model:
    """Count every text of ``docs`` and build the filter."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = (BITS_PER_WORD * (size // 5 + 1) >> bloom.SEGMENT) + 1  # a word takes 5 bytes or more

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        segment, items, rows = int(group["segment"].iloc[0]), [], []
        for kind, name in enumerate(KINDS):
            ngrams, place = np.unique(np.frombuffer(b"".join(group[name]), "<u4" if kind else "<u8"), return_inverse=True)
            counts = np.bincount(place, np.frombuffer(b"".join(group[f"{name}_counts"]), "<u4"), len(ngrams)).astype(np.int64)
            items += levels(ngrams if kind else upper(ngrams), kind, counts)
            kept = counts >= OFTEN if kind else np.ones(len(ngrams), bool)
            keys = pair_keys(segment, ngrams) if kind else ngrams
            rows.append(pd.DataFrame({"kind": name, "ngram": keys[kept].view(np.int64), "count": counts[kept], "segment": segment, "bits": None}))
        rows.append(pd.DataFrame({"kind": ["bits"], "ngram": 0, "count": 0, "segment": segment, "bits": [bloom.segment_bits(np.concatenate(items))]}))
        return pd.concat([part for part in rows if len(part)])

    found = stored(count_ngrams(docs, segments).groupBy("segment").applyInPandas(
        fill, "kind string, ngram long, count long, segment int, bits binary"), "ngrams")
    words, pairs = (found.where(F.col("kind") == name).select("ngram", "count") for name in KINDS)
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    return Model(words, pairs, total, distinct, found.where("kind = 'bits'").select("segment", "bits"), segments)


def pair_keys(segments: np.ndarray | int, halves: np.ndarray) -> np.ndarray:
    return (np.uint64(segments) << np.uint64(32)) + halves.astype(np.uint64)


def levels(halves: np.ndarray, kind: int, counts: np.ndarray) -> list[np.ndarray]:
    """The items to add for n-grams with these counts."""
    found = [np.zeros(0, np.uint64)]
    while len(halves):
        found.append(level(halves, kind, len(found)))
        reach = counts >= STEP ** (len(found) - 1)
        halves, counts = halves[reach], counts[reach]
    return found


def look_up(held: bloom.Filter, halves: np.ndarray, kind: int) -> np.ndarray:
    """How many levels of each n-gram a segment's filter holds; 0 for those it does not know."""
    found, asked = np.zeros(len(halves), np.uint8), np.arange(len(halves))
    while len(asked):
        number = int(found[asked[0]]) + 1
        asked = asked[held.holds(level(halves[asked], kind, number), np.zeros(len(asked), np.int64))]
        found[asked] = number
    return found


class Block:
    """The tokens of a block of texts, and what the filter must be asked to score them."""

    def __init__(self, texts: pd.Series, frequent: list[tuple[np.ndarray, np.ndarray]], segments: int):
        groups = list(tokens(list(texts), Hasher(lower=True)))
        self.text, *ngrams = (np.concatenate([group[i] for group in groups]) for i in range(3))
        self.unique, self.place, self.exact, self.asked, self.questions = [], [], [], [], {}
        for kind, (name, (keys, counts)) in enumerate(zip(KINDS, frequent, strict=True)):
            unique, place = np.unique(ngrams[kind], return_inverse=True)
            homes = unique % np.uint64(segments)
            names = pair_keys(0, upper(unique)) + (homes << np.uint64(32)) if kind else unique
            at = np.minimum(np.searchsorted(keys, names), max(0, len(keys) - 1))
            sure = keys[at] == names if len(keys) else np.zeros(len(names), bool)
            rare = np.flatnonzero(~sure)
            rare = rare[np.argsort(homes[rare], kind="stable")]
            self.unique.append(unique)
            self.place.append(place)
            self.exact.append(np.where(sure, counts[at] if len(keys) else 0, 0).astype(float))
            self.asked.append(rare)
            self.questions[name] = homes[rare], upper(unique[rare])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the text and its end. ``base_score`` is that of single words with
    exact counts and one added to each; ``n_known`` counts the tokens that training has seen. A null text is empty:
    its only token is its end. Repeated rows score alike. Without training texts every token is unknown.
    """
    segments, space = model.segments, float(model.total + model.distinct + 1)
    sent = docs.sparkSession.sparkContext.broadcast([frequent(model.words), frequent(model.pairs)])
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # Copies of a row lie in several partitions, and so in several blocks.
    block = F.pmod(F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(blocks)).alias("block")
    texts = rows.select(block, "doc_id", "text").repartition(min(blocks, 1 << 16), "block")

    def ask(group: pd.DataFrame) -> pd.DataFrame:
        return by_segment(Block(group["text"], sent.value, segments).questions).assign(block=group["block"].iloc[0])

    def answer(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        known = bloom.assemble([(0, bits) for bits in held["bits"]], 1)
        for kind, name in enumerate(KINDS):
            found = look_up(known, np.frombuffer(b"".join(asked[name]), "<u4"), kind).tobytes()
            ends = (asked[name].map(len).cumsum() // 4).tolist()
            asked[name] = [found[start:end] for start, end in zip([0, *ends], ends, strict=False)]
        return asked

    def measure(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if group.empty:
            return pd.DataFrame({"doc_id": []})
        found, answers = Block(group["text"], sent.value, segments), answers.sort_values("segment")
        least, most = [x.copy() for x in found.exact], found.exact[0].copy()
        for kind, name in enumerate(KINDS):
            known = np.frombuffer(b"".join(answers[name]), np.uint8)
            least[kind][found.asked[kind]] = LEAST[known]
            if not kind:
                most[found.asked[0]] = MOST[known]
        word, pairs, text = found.place[0], found.place[1], found.text
        end = int(np.searchsorted(found.unique[0], END))  # every text has an end, and each begins behind one
        before = np.append(end, word[:-1])
        follows = np.minimum(least[1][pairs] / np.maximum(most, 1)[before], 1)
        chance = PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * ((least[0] + 1) / space)[word]
        sure = np.ones(len(found.unique[0]), bool)
        sure[found.asked[0]] = False
        sums = [np.bincount(text, x, len(group)) for x in (np.ones(len(text)), sure[word], np.log10(found.exact[0] + 1)[word], np.log10(chance))]
        rare = ~sure[word]
        cuts = np.cumsum(np.bincount(text[rare], minlength=len(group)))[:-1]
        return pd.DataFrame({
            "doc_id": group["doc_id"].to_numpy(), "row": (int(group["block"].iloc[0]) << 32) + np.arange(len(group)),
            "n_tokens": sums[0].astype(np.int64), "n_sure": sums[1].astype(np.int64), "sure_sum": sums[2], "score": sums[3],
            "rare": np.split(found.unique[0][word[rare]].view(np.int64), cuts)})

    questions = texts.groupBy("block").applyInPandas(ask, "segment int, words binary, pairs binary, block long")
    answers = questions.groupBy("segment").cogroup(model.filter.groupBy("segment")).applyInPandas(
        answer, "segment int, words binary, pairs binary, block long").withColumnRenamed("block", "asked_by")
    measured = stored(texts.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInPandas(
        measure, "doc_id long, row long, n_tokens long, n_sure long, sure_sum double, score double, rare array<long>"), "scores")
    # Words that are not held by every worker are few per text; they meet their counts in a join.
    rest = (measured.select("row", F.explode("rare").alias("ngram")).join(model.words, "ngram")
            .groupBy("row").agg(F.count("*").alias("n_rest"), F.sum(F.log10(F.col("count") + 1.0)).alias("rest_sum")))
    none = F.lit(0)
    base = F.col("sure_sum") + F.coalesce("rest_sum", none) - F.col("n_tokens") * float(np.log10(space))
    return measured.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_sure") + F.coalesce("n_rest", none)).alias("n_known"), base.alias("base_score"), "score")


def frequent(ngrams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams with their exact counts, sorted and at most ``FREQUENT`` many."""
    sizes = ngrams.groupBy(F.floor(F.log2("count")).alias("power")).count().collect()
    held, power = 0, 62
    for row in sorted(sizes, key=lambda r: -r["power"]):
        held += row["count"]
        if held > FREQUENT:
            break
        power = row["power"]
    found = ngrams.where(F.col("count") >= 1 << power).toPandas()
    keys = found["ngram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["count"].to_numpy()[order]
