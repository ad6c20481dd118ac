"""The corpus pipeline on documents made up for the test, stage by stage and as a whole."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "A farmer keeps 12 brown hens and 7 white ducks in the old barn behind the mill, so how many birds live there?"


def prose(seed: int, sentences: int = 12) -> str:
    """Sentences of invented words that no other seed gives."""
    dice = random.Random(seed)

    def word() -> str:
        return "".join(dice.choice("bdfgklmnprstvz") + dice.choice("aeiou") for _ in range(dice.randint(1, 4)))

    return " ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(sentences))


@pytest.fixture
def folder(spark, scratch):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def rows_of(spark, *docs):
    return spark.createDataFrame([(doc_id, text, None, "s", len(text or "")) for doc_id, text in docs], SCHEMA)


def kept(frame):
    return sorted(((row["doc_id"], row["text"]) for row in frame.collect()), key=str)


def test_one_of_each_group_stays(spark, folder):
    texts = [prose(i, 40) for i in range(4)]
    near = texts[0].replace(texts[0].split()[200], "changed", 1)
    docs = rows_of(spark, (5, texts[0]), (3, texts[0]), (9, near), (7, texts[1]), (7, texts[2]), (7, texts[2]), (None, texts[3]), (None, texts[1]))
    found = kept(pipeline.keep_one_of_each_group(spark, docs, folder))
    assert [row for row in found if row[1] != near] == sorted([(3, texts[0]), (7, texts[1]), (7, texts[2]), (None, texts[3])], key=str)


def test_leaks_go_also_without_an_id(spark, folder):
    clean = [prose(i) for i in range(10, 13)]
    docs = rows_of(spark, (None, f"{clean[0]} {ITEM}"), (None, clean[1]), (4, clean[2]), (4, f"{ITEM} {clean[2]}"), (5, None))
    found = pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert found.columns == docs.columns
    assert kept(found) == sorted([(None, clean[1]), (4, clean[2]), (5, None)], key=str)


def test_whole_pipeline(spark, folder):
    shared = prose(20, 10)  # 90 words that two documents hold
    texts = {1: f"{prose(21)} {shared}", 2: f"{shared} {prose(22)}", 3: prose(23), 4: prose(23), 5: f"{prose(24)} {ITEM}", 6: "too short", 7: None, 8: prose(25)}
    rows_of(spark, *texts.items(), (None, prose(26))).write.parquet(f"{folder}/documents.parquet")
    pieces = pipeline.run(spark, folder)
    assert {row["doc_id"] for row in pieces.collect()} == {1, 2, 3, 8, None}
    lengths = {row["doc_id"]: row["length"] for row in pieces.groupBy("doc_id").sum("length").withColumnRenamed("sum(length)", "length").collect()}
    assert lengths[2] < lengths[1]  # the passage went from the later document


def test_empty_table(spark, folder):
    rows_of(spark, (1, "x")).where("false").write.parquet(f"{folder}/documents.parquet")
    assert pipeline.run(spark, folder).count() == 0
