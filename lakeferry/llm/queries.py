"""The operators applied to a folder of tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.llm import decontamination, language, lexical_search, ngram_model, ordered_packing, packing
from lakeferry.llm import quality_model, quality_rules, simhash, substring_dedup, token_alignment, token_files, url_filter
from lakeferry.llm.columns import split_words
from lakeferry.llm.url_labels import labelled_urls

END_OF_TEXT = 50256  # the id of <|endoftext|> in the byte-level vocabulary

URL_RULES = [
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names; by default the byte-level BPE."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key, folds: int):
    """The fold a row belongs to: crc32 of its key as text, modulo the number of folds."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in every document, and whether they keep it."""
    judged = quality_rules.apply_rules(table(spark, folder, "documents"))
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "left")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that state theirs."""
    docs = table(spark, folder, "documents")
    network = language.train(docs.where(fold(F.col("doc_id"), 3) != 1))
    return language.identify(docs, network).select(
        "doc.doc_id", (fold(F.col("doc.doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document as a probability, learned from four fifths of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    network = quality_model.train(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    return quality_model.score(docs, network).select(
        "doc.doc_id", (fold(F.col("doc.doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The length of every document in tokens, found again in the flat files they were written to."""
    places = token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file(), END_OF_TEXT)
    counts = token_files.count_tokens(places.where("size is not null").select("file", "size"), END_OF_TEXT)
    return places.select("doc_id", "file", "ordinal").join(counts, ["file", "ordinal"]).select(
        "doc_id", "n_tokens", "ordinal", "start")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each crawled page, by the rules for its host or by the spelling of its URL."""
    model = url_filter.train(labelled_urls(spark))
    return url_filter.judge(table(spark, folder, "pages").select("page_id", "url"), model, URL_RULES).select(
        "doc.page_id", "host", "path", "rule", "verdict", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 1024 tokens."""
    return sequences_of(table(spark, folder, "documents"))


def sequences_of(docs: DataFrame) -> DataFrame:
    """Pack documents; token ids are checked by their checksum, not carried along."""
    pieces = packing.cut(docs, tokenizer_file(), end_id=2)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words_in_shingle=3, radius=3)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are gone."""
    cleaned = substring_dedup.remove_repeats(table(spark, folder, "documents"), window=50)
    words = F.array_join(split_words(F.col("clean_text")), " ")
    return cleaned.select("doc.doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, from a model of six sevenths of them."""
    docs = table(spark, folder, "documents")
    model = ngram_model.train(docs.where(fold(F.col("doc_id"), 7) != 2))
    return ngram_model.score(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document holds, word for word or with other values."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def token_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in every document, and how usual their pairs are."""
    pieces = tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignment.align(table(spark, folder, "documents"), tokenizer_file(), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return token_alignment.with_link_counts(aligned.select("*", digest).drop("groups"), pieces).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def sequences_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 2048 tokens that keep the documents' order."""
    pieces = ordered_packing.pack_in_order(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), most=50)
