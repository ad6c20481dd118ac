"""From raw documents to packed training sequences, one stage after the other.

Every stage takes what the one before it kept, writes its result to the shared folder, and hands on rows with
the columns of ``documents``; the last one returns the places of all pieces in training sequences.

    from corpus_pipeline import run
    run(spark, "s3a://lake/corpus").show()
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm import decontamination, packing, quality_rules, simhash, substring_dedup
from lakeferry.llm.columns import packed, with_text
from lakeferry.llm.queries import sequences_of, table
from lakeferry.llm.storage import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and the documents that the quality rules reject."""
    judged = quality_rules.apply_rules(docs).where("kept")
    return judged.select(*with_text(docs, F.col("clean_text")))


def keyed(docs: DataFrame) -> DataFrame:
    """Rows as ``doc``, with a ``key`` that also tells rows without an id, or with the same one, apart by their texts."""
    return packed(docs, F.xxhash64("doc_id", "text").alias("key"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the smallest id. Repeated rows count once."""
    rows = keyed(docs)
    groups = simhash.near_duplicates(rows.select(F.col("key").alias("doc_id"), "doc.text"), words_in_shingle=3, radius=3)
    shared = groups.where("component_id <> doc_id").select("component_id").distinct()
    members = groups.join(shared, "component_id").select("component_id", F.col("doc_id").alias("key")).distinct().join(
        rows.select("key", "doc.doc_id").distinct(), "key")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("first"))
    extra = members.join(first, "component_id").where("key <> first").select("key").distinct()
    return rows.dropDuplicates(["key"]).join(extra, "key", "left_anti").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 50 words and more that an earlier document holds; emptied documents go."""
    cleaned = substring_dedup.remove_repeats(docs, window=50).where("n_removed = 0 or n_removed < n_words")
    return cleaned.select(*with_text(docs, F.col("clean_text")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items, also those without an id."""
    rows = keyed(docs)
    leaks = decontamination.find_leaks(rows.select(F.col("key").alias("doc_id"), "doc.text"), table(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 1024."""
    return sequences_of(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
