"""Ranked word search against scores worked out for every document in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from lakeferry.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def rank(docs, items, most):
    """Every document's score for every item, straight from the formula."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(found) for _, found in counted)
    n_terms = sum(sum(found.values()) for _, found in counted)
    holders = Counter(term for _, found in counted for term in found)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, found in counted:
            norm = 50 + 50 * sum(found.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1))) *
                        (1_000_000_000 * found[term] // (1000 * found[term] + 20 * norm)) for term in set(terms(text)) if found[term])
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:most])]
    return sorted(result)


@pytest.mark.parametrize("seed", range(3))
def test_search_matches_scoring_every_document(spark, seed):
    random = np.random.default_rng(seed)
    words = np.array(["The", "of", "naïve", "x-1", "42", "ÄÖ", "a_b", "tea", "rare", "Rarer"] + [f"w{i}" for i in range(60)])
    chance = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(random.choice(words, random.integers(0, 60), p=chance / chance.sum())) for _ in range(600)]
    docs = [(int(i), text) for i, text in enumerate(texts)] + [(900, None), (901, ""), (902, "the " * 5000)]
    items = [(i, " ".join(random.choice(words, 7))) for i in range(12)] + [(50, None), (51, "..."), (52, "unseen"), (53, "The the THE")]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                  spark.createDataFrame(items, "item_id long, text string"), most=20)
    assert sorted(map(tuple, found.collect())) == rank(docs, items, 20)


def test_odd_tables(spark, odd, empty):
    items = spark.sql("select * from values (1L, 'twice words', 'a'), (1L, 'twice words', 'a'), (null, 'long', 'b') as t(item_id, text, score)")
    found = [tuple(row) for row in lexical_search.search(odd, items).select("item_id", "rank", "doc_id").collect()]
    assert sorted(found, key=str) == sorted([(1, 1, None), (1, 2, 5), (1, 3, 5), (None, 1, 6)], key=str)
    assert lexical_search.search(empty, items).count() == 0
    assert lexical_search.search(odd, items.where("false")).count() == 0


def test_items_in_several_passes(spark, odd, monkeypatch):
    items = spark.sql("select id as item_id, 'long words same' as text from range(5)")
    whole = sorted(map(tuple, lexical_search.search(odd, items).collect()), key=str)
    monkeypatch.setattr(lexical_search, "ITEM_CHARS", 20)
    assert sorted(map(tuple, lexical_search.search(odd, items).collect()), key=str) == whole


def test_long_texts_are_cut_between_terms(monkeypatch):
    text = "Some words, and a-b " * 40
    whole = np.concatenate([found for _, found in lexical_search.term_hashes([text])])
    monkeypatch.setattr(lexical_search, "BLOCK", 32)
    assert (np.concatenate([found for _, found in lexical_search.term_hashes([text])]) == whole).all()
