"""SimHash groups, repeated passages, benchmark leaks, packing and token files against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from lakeferry.llm import decontamination, packing, simhash, substring_dedup, token_files, tokenizer, url_filter
from lakeferry.llm.bk_tree import Forest
from lakeferry.llm.components import components
from lakeferry.llm.url_labels import labelled_urls


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_bk_trees_find_all_neighbours():
    chance = np.random.default_rng(3)
    prints = np.unique(np.uint64(12345) ^ (np.uint64(1) << chance.integers(0, 64, (400, 3), np.uint64)).sum(1, dtype=np.uint64))
    shards = chance.integers(0, 3, len(prints))
    found = {(a, b) for x, y in Forest(shards, prints).search(shards, prints, 3) for a, b in zip(x.tolist(), y.tolist())}
    assert found == {(a, b) for a in range(len(prints)) for b in range(len(prints))
                     if shards[a] == shards[b] and (int(prints[a]) ^ int(prints[b])).bit_count() <= 3}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).selectExpr("id as a", "id + 1 as b").unionAll(spark.sql("select 90L, 80L"))
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), 80: 80, 90: 80}


def test_simhash_groups(odd, empty):
    rows = simhash.near_duplicates(odd).collect()
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == 7 and groups[2] == groups[3] == 2 and groups[5] == 5
    assert simhash.near_duplicates(empty).count() == 0


def test_repeated_passages(spark, odd, empty):
    chance = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = chance.sample(words, 60)
    texts = {i: chance.sample(words, 30) + (passage if i % 3 else passage[:49]) + chance.sample(words, 9) for i in range(20, 32)}
    docs = odd.unionAll(spark.createDataFrame([(i, " ".join(t), None) for i, t in texts.items()], odd.schema))
    rows = {r["doc_id"]: r for r in substring_dedup.remove_repeats(docs).select("doc.doc_id", "clean_text", "n_removed").collect()}
    for i, text in texts.items():
        gone = 60 if i % 3 and i > 20 else 0
        assert rows[i]["n_removed"] == gone
        assert rows[i]["clean_text"].split() == (text[:30] + text[90:] if gone else text)
    assert rows[2]["clean_text"] is None and rows[5]["n_removed"] == rows[6]["n_removed"] == 0
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_short_copies_next_to_each_other(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(i, text) for i in range(1, 4)], "doc_id long, text string").coalesce(1)
    rows = substring_dedup.remove_repeats(docs).select("doc.doc_id", "n_removed").collect()
    assert {r["doc_id"]: r["n_removed"] for r in rows} == {1: 0, 2: 50, 3: 50}


def test_leaks_with_other_values(spark, odd, empty):
    # Made-up questions: the second copy is consistent, the third is not.
    item = "If Anna buys 12 apples for 3.50 dollars and John eats 12 of them how much did Anna pay"
    texts = [item.upper(), item.replace("12", "40").replace("Anna", "Maria").replace("3.50 dollars", "7 euros"),
             item.replace("eats 12", "eats 41"), "something else entirely that has no part in the question at all"]
    docs = odd.unionAll(spark.createDataFrame([(50 + i, t, None) for i, t in enumerate(texts)], odd.schema))
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    found = {r["doc_id"]: r["changed"] for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {50: False, 51: True}
    assert decontamination.find_leaks(empty, items).count() == 0


def leaks(spark, item: str, *texts: str) -> set[int]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"] for r in decontamination.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}


def test_leaks_whose_values_became_equal(spark):
    # A made-up question.
    item = "A farmer sells 3 apples and 5 pears at the market and then walks home with the rest of the fruit"
    assert leaks(spark, item, item.replace("3", "4").replace("5", "4")) == {0}


def test_leaks_with_names_at_sentence_starts(spark):
    # Made-up questions.
    item = "Tom has 5 apples. Anna has 3 pears. Tom gives Anna 2 apples."
    assert leaks(spark, item, "Paul has 7 apples. Maria has 4 pears. Paul gives Maria 6 apples.", "Paul has 7 apples. Maria sold them.") == {0}


def test_leaks_with_a_word_put_in(spark):
    # Made-up questions.
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40)]
    assert leaks(spark, " ".join(words), " ".join([*words[:20], "new", *words[20:]]), " ".join(words[:15])) == {0}
    assert leaks(spark, " ".join(words[:18]), " ".join([*words[:9], "new", *words[10:18]])) == {0}
    item = "the baker gave Anna a loaf of bread and then Anna went back to the old house by the river"
    assert leaks(spark, item, item.replace("Anna", "Maria Lopez")) == {0}


def test_leaks_of_short_items_and_of_items_full_of_values(spark):
    # Made-up questions.
    assert leaks(spark, "What is the capital of France?", "Quiz: what is the capital of France? Paris.", "Rome is the capital of Italy.") == {0}
    assert leaks(spark, "Compute 17 * 23 - 5 + 8", "Now compute 17 * 23 - 5 + 8.", "Now compute 1 * 2 - 3 + 4.") == {0}
    assert leaks(spark, "How much is 5 plus 7?", "How much is 6 plus 9?", "How much is it?") == {0}


def test_packing_and_token_files(odd, empty, tokenizer_path):
    pieces = packing.cut(odd, tokenizer_path, end_id=2, capacity=64).drop("ids")
    rows = packing.pack(pieces, capacity=64).collect()
    assert len(rows) == pieces.count()
    places: dict = {}
    for row in rows:
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for found in places.values():
        found.sort()
        assert [a for a, _ in found] == [sum(n for _, n in found[:i]) for i in range(len(found))]
        assert sum(n for _, n in found) <= 64
    assert packing.pack(packing.cut(empty, tokenizer_path, 2).drop("ids")).count() == 0
    written = token_files.write_token_files(odd, tokenizer_path, 50256)
    counts = token_files.count_tokens(written.where("size is not null").select("file", "size"), 50256, block=50)
    encoding = tokenizer.load(tokenizer_path)
    assert sorted(r["n_tokens"] for r in counts.collect()) == sorted(len(encoding.encode_ordinary(r["text"] or "")) for r in odd.collect())


def test_plans_use_every_piece_and_few_sequences():
    chance = random.Random(2)
    for _ in range(60):
        counts = {chance.randint(1, 100): chance.randint(1, 30) for _ in range(chance.randint(1, 25))}
        found = packing.plan(counts, 100)
        used: dict = {}
        for times, members in found:
            assert times > 0 and sum(members) <= 100
            for length in members:
                used[length] = used.get(length, 0) + times
        assert used == counts
        total = sum(k * v for k, v in counts.items())
        assert sum(times for times, _ in found) <= 11 / 9 * max(total / 100, sum(v for k, v in counts.items() if k > 50)) + 8


def test_ids_are_those_of_the_tokenizers_library(tokenizer_path):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_path)
    for text in ["", "It's  fine.\n\n ok", "a<|endoftext|>b", "zażółć 123 «x»", "\t  "]:
        assert tokenizer.encode(tokenizer.load(tokenizer_path), text) == library.encode(text, add_special_tokens=False).ids


def test_url_verdicts(spark):
    rules = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/")]
    urls = ["http://WWW.Example.net/en/1?x", "http://other.net/a", "http://anet/a", "http://x.net", None, "no url",
            "https://m.free-casino.example.org/en/5", "https://www.village-choir.example.org/en/5"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r["page_id"]: r for r in url_filter.judge(pages, url_filter.train(labelled_urls(spark)), rules).select(
        "doc.page_id", "host", "path", "rule", "verdict").collect()}
    assert rows[0][1:] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert (rows[1]["rule"], rows[1]["verdict"], rows[2]["rule"], rows[3]["rule"]) == ("net/", "block", None, None)
    assert rows[4]["host"] == rows[5]["path"] == ""
    assert (rows[6]["verdict"], rows[7]["verdict"]) == ("block", "allow")
