"""Sequences that keep the documents' order: exact cover, exact ids, and the least cost."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeferry.llm import ordered_packing, word_tokenizer


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Texts made up for the test: contractions, marks, digits, several scripts and special tokens written out.
TEXTS = ["It's 'some, we'll x'd ''s 'r a'' 're.", "12a ½ ΣΑΣ é é \x1c \x85 　 İ", "你好，世界。हिन्दी _a_b", "", " ", "'", "a",
         "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "x\x00y ... !? ​", "Zażółć gęślą jaźń! Доброе утро."]


def test_ids_equal_the_tokenizers_library(file):
    expected = Tokenizer.from_file(file).encode_batch(TEXTS, add_special_tokens=False)
    encoder = word_tokenizer.load(file)
    assert [encoder.encode(text) for text in TEXTS] == [found.ids for found in expected]


def padding(length: int, capacity: int) -> int:
    return 0 if length & (length - 1) == 0 else capacity - length


@pytest.mark.parametrize("seed", range(20))
def test_cuts_cost_least(seed):
    random = np.random.default_rng(seed)
    places = np.unique(np.append(0, random.integers(1, 90, 30)))
    places = np.union1d(places, np.arange(0, places[-1], 16))
    costs, capacity = random.integers(0, 40, len(places)), 16
    best = [0]
    for i in range(1, len(places)):  # every start within reach
        best.append(min(best[j] + padding(places[i] - places[j], capacity) for j in range(i) if places[i] - places[j] <= capacity)
                    + costs[i] + ordered_packing.SEQUENCE_COST)
    cuts = ordered_packing.best_cuts(places, costs, capacity)
    at = np.searchsorted(places, cuts)
    assert cuts[0] == 0 and cuts[-1] == places[-1] and np.diff(cuts).max() <= capacity
    assert best[-1] == sum(padding(length, capacity) + ordered_packing.SEQUENCE_COST for length in np.diff(cuts)) + costs[at[1:]].sum()


def test_pieces_cover_every_document_once(spark, file, odd, empty):
    many = odd.union(spark.sql("select id + 100, repeat('Some words without an end ', int(id % 50)), 'x' from range(400)"))
    rows = ordered_packing.pack_in_order(many, file, end_id=1, capacity=256).toPandas()
    encoder, expected = word_tokenizer.load(file), {}
    for doc_id, text in many.select("doc_id", "text").collect():
        expected.setdefault(doc_id, []).append([*encoder.encode(text or ""), 1])
    rows["ids"] = [np.frombuffer(ids, "<u4").tolist() for ids in rows["ids"]]
    assert (rows["ids"].map(len) == rows["length"]).all() and (rows["length"] > 0).all()
    for doc_id, docs in expected.items():
        mine = rows[rows["doc_id"].isna() if doc_id is None else rows["doc_id"] == doc_id].sort_values("start", kind="stable")
        assert set(mine["doc_tokens"]) == {len(doc) for doc in docs}
        assert mine["length"].sum() == sum(map(len, docs))
        if len(docs) == 1:
            assert sum(mine["ids"], []) == docs[0]
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 256
    assert ordered_packing.pack_in_order(empty, file, end_id=1).count() == 0


def test_little_padding(spark, file):
    docs = spark.sql("select id as doc_id, repeat('One more sentence is here. ', int(id % 90)) as text from range(3000)").coalesce(1)
    lengths = ordered_packing.pack_in_order(docs, file, end_id=1).groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert sum(padding(length, 2048) for length in lengths) < 0.01 * lengths.sum()
