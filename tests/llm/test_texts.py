"""Quality rules, language, quality model and language model against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from lakeferry.llm import language, ngram_model, quality_model, quality_rules
from lakeferry.llm.byte_network import ByteNetwork

SPACES = r"[^\x20\x09-\x0D]+"


def counted(text):
    """The rules' figures, worked out word by word."""
    words, lines = re.findall(SPACES, text or ""), [x for x in (text or "").split("\n") if re.search(SPACES, x)]
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_rules(spark, odd, empty):
    # Made-up pages: prose, prose with a footer, a menu, and symbols on every word.
    prose = " ".join(f"Sentence number {i} says something new about topic {i * i}." for i in range(9))
    texts = [prose, f"{prose}\nAll rights reserved.\n{prose[:40]}", "Home | News | Sport | Weather | Travel | " * 9,
             "wow!!! buy### now$$$ " * 3 + " ".join(f"w{i}&&&" for i in range(40)), "a b c d e f g h " * 4]
    docs = odd.unionAll(spark.createDataFrame([(10 + i, t, "x") for i, t in enumerate(texts)], odd.schema))
    rows = quality_rules.apply_rules(docs).select("doc.*", "clean_text", "n_words", "word_chars", "n_symbols",
                                                  "n_dup_lines", "n_repeat_words", "kept").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row[4:9]) == counted(row["text"])
    kept = {row["doc_id"]: row["kept"] for row in rows}
    assert [kept[i] for i in (10, 11, 12, 13, 14, 2, 3)] == [True, True, False, False, False, False, False]
    assert next(r for r in rows if r["doc_id"] == 11)["clean_text"].count("reserved") == 0
    assert quality_rules.apply_rules(empty).count() == 0


def test_a_stock_phrase_removes_a_short_line_only(spark):
    # Made up for the test: a text on one line with a phrase at its end, and the phrase on a line of its own.
    prose = " ".join(f"Sentence number {i} says something new about topic {i * i}." for i in range(60))
    texts = [f"{prose} Click here to read more.", f"{prose}\nClick here to read more."]
    rows = quality_rules.apply_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc.doc_id").collect()
    assert [(row["kept"], row["clean_text"]) for row in rows] == [(True, texts[0]), (True, prose)]


def test_language_and_quality_models(spark, odd, empty):
    # Two made-up languages, and made-up junk.
    texts = [(1000 + i, "lorum ipsa dolet amis " * (i % 5 + 1), "aa") for i in range(40)] + [
        (2000 + i, "zwyk krrz tchov prszny " * (i % 5 + 1), "bb") for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    network = language.train(docs)
    found = language.identify(docs.unionAll(odd), network).select("doc.doc_id", "doc.lang", "lang_pred").collect()
    assert all(r["lang_pred"] == r["lang"] for r in found if r["lang"] in ("aa", "bb"))
    assert {r["lang_pred"] for r in found if r["doc_id"] in (2, 3)} == {"und"}
    assert language.identify(empty, language.train(empty.withColumnRenamed("score", "lang"))).count() == 0
    labels = docs.selectExpr("doc_id", "cast(lang = 'aa' as int) as quality")
    scores = quality_model.score(docs.unionAll(odd), quality_model.train(docs, labels)).select("doc.*", "score").collect()
    assert all((r[3] > 0.5) == (r["lang"] == "aa") for r in scores if r["lang"] in ("aa", "bb"))
    assert [r[3] for r in scores if r["doc_id"] in (2, 3)] == [0, 0]


def test_windows_cover_the_text():
    network = ByteNetwork(["a"], window=16)
    text = bytes(range(97, 123)) * 3
    rows, _ = network.windows([text])
    seen = {tuple(row[i:i + 4]) for row in rows.tolist() for i in range(13)}
    assert {tuple(text[i:i + 4]) for i in range(len(text) - 3)} <= seen


def test_language_model_base_score(odd, empty):
    counts = Counter(w for r in odd.collect() for w in [*(r["text"] or "").encode().lower().split(), None])
    total, space = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    model = ngram_model.train(odd)
    assert (model.total, model.distinct) == (total, len(counts))
    rows = ngram_model.score(odd, model).collect()
    expected = sorted(sum(math.log10((counts[w] + 1) / space) for w in [*(r["text"] or "").encode().lower().split(), None]) for r in odd.collect())
    assert all(math.isclose(a, b) for a, b in zip(sorted(r["base_score"] for r in rows), expected, strict=True))
    assert all(r["score"] < 0 and r["n_known"] == r["n_tokens"] for r in rows)
    assert {r["n_known"] for r in ngram_model.score(odd, ngram_model.train(empty)).collect()} == {0}


def test_language_model_scores_match_plain_counts(spark, odd, monkeypatch):
    """Counts up to 4 are kept exactly, so that scores can be worked out from the texts."""
    monkeypatch.setattr(ngram_model, "BLOCK_BYTES", 30)  # many blocks
    texts = ["a b c", "a b d", "a b a b", "x y", None, "", "new words a b", "D c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words, pairs = Counter(), Counter()
    for text in texts[:6]:
        row = [None, *(text or "").lower().split(), None]
        words.update(row[1:])
        pairs.update(zip(row, row[1:], strict=False))
    space = sum(words.values()) + len(words) + 1
    found = {row["doc_id"]: row["score"] for row in ngram_model.score(docs, ngram_model.train(docs.where("doc_id < 6"))).collect()}
    for doc_id, text in enumerate(texts):
        row = [None, *(text or "").lower().split(), None]
        # All words are frequent enough to be known exactly; pairs are rounded down.
        chances = [0.2 * min(1, {5: 4, 6: 6}.get(pairs[a, b], pairs[a, b]) / max(1, words[a])) + 0.8 * (words[b] + 1) / space
                   for a, b in zip(row, row[1:], strict=False)]
        assert math.isclose(found[doc_id], sum(map(math.log10, chances)), rel_tol=1e-9), text
    assert (ngram_model.LEAST[:7] == [0, 1, 2, 3, 4, 6, 8]).all() and (ngram_model.MOST[:6] == [0, 1, 2, 3, 5, 7]).all()


def test_language_model_asks_for_rare_words(odd, monkeypatch):
    model = ngram_model.train(odd)
    known = sorted(ngram_model.score(odd, model).collect(), key=str)
    monkeypatch.setattr(ngram_model, "FREQUENT", 0)
    asked = sorted(ngram_model.score(odd, model).collect(), key=str)
    assert len(known) == 7
    for a, b in zip(known, asked, strict=True):
        assert a[:3] == b[:3] and math.isclose(a["base_score"], b["base_score"])
        # Either count of a chance may be off by the filter's step, which is 1.5.
        assert 0 <= a["score"] - b["score"] + 1e-9 <= a["n_tokens"] * math.log10(1.5 ** 2) + 1e-6
