"""Catalog category suggestion: words of a descriptor vote for categories.

Words of a dataset's name and of its whole description
(lower-cased, so case never changes a prediction; each word once, but those of the name twice) vote for the categories they appeared with in labelled
descriptors. Everything is a Spark aggregation or a join on words:

- word counts per (fold, category, word) from labelled descriptors, where the
  fold of a descriptor is a hash of its dataset_id;
- a labelled descriptor is scored with the counts of the *other* folds (total
  minus its own fold), so its prediction never saw its own label -- the
  reported predictions are held-out predictions; an unlabelled one is scored
  with all counts;
- a word's vote for a category is the share of that category's datasets that use it,
  weighted by how far the word belongs to one category, so filler words hardly count;
- a category is a candidate for a descriptor
  when it shares a word with it, and a descriptor with no candidate gets the
  most frequent category.

No descriptor is paired with every category: candidates come from the word
join, whose fan-out is bounded by the number of categories per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.json import json_string
from lakeferry.functions.ranking import latest_by
from lakeferry.operators import descriptors as desc

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


def labelled_documents(descriptors: DataFrame, folds: int = 1024) -> DataFrame:
    d = desc.with_document(desc.latest_good_descriptors(descriptors))
    name, description = (F.filter(F.split(F.lower(F.expr(json_string(desc.DOC, key))), TOKEN_SPLIT), lambda w: w != "")
                         for key in ("$.name", "$.description"))
    none = F.array().cast("array<string>")
    # A word of the name also counts as such: descriptions hold words of all kinds.
    words = F.concat(*[F.coalesce(part, none) for part in (name, description, F.transform(name, lambda w: F.concat(F.lit("name "), w)))])
    return d.select(
        "domain", "dataset_id",
        F.expr(json_string(desc.DOC, "$.category")).alias("label"),
        F.pmod(F.xxhash64("dataset_id"), F.lit(folds)).cast("int").alias("fold"),
        F.array_distinct(words).alias("words"))


def category_suggestion(descriptors: DataFrame, folds: int = 1024) -> DataFrame:
    docs = labelled_documents(descriptors, folds)
    train = docs.where(F.col("label").isNotNull())
    words = train.select("fold", "label", F.explode("words").alias("word"))

    # word counts: per fold, and in total
    wf = words.groupBy("label", "word", "fold").agg(F.count(F.lit(1)).alias("c_f"))
    wt = wf.groupBy("label", "word").agg(F.sum("c_f").alias("c_t"))
    # documents per label: per fold and total
    df_ = train.groupBy("label", "fold").agg(F.count(F.lit(1)).alias("d_f"))
    dt_ = df_.groupBy("label").agg(F.sum("d_f").alias("d_t"))
    # sums and squares of a word's counts over the categories, and what a fold adds to them
    sums = wt.groupBy("word").agg(F.sum("c_t").alias("s_t"), F.sum(F.col("c_t") * F.col("c_t")).alias("q_t"))
    own = wf.join(wt, ["label", "word"]).groupBy("word", F.col("fold").alias("held")).agg(
        F.sum("c_f").alias("s_f"), F.sum(F.col("c_f") * (2 * F.col("c_t") - F.col("c_f"))).alias("q_f"))

    # each document's words, and its held-out fold (-1: use every fold)
    q = docs.select("domain", "dataset_id", "label", "words",
                    F.when(F.col("label").isNotNull(), F.col("fold")).otherwise(F.lit(-1)).alias("held"))
    qw = q.select("domain", "dataset_id", "held", F.explode("words").alias("word"))
    # 1 for a word of one category only, near 0 for filler words that all of them use; the held-out fold does not count
    qw = qw.join(sums, "word").join(own, ["word", "held"], "left").withColumn("purity", F.try_divide(
        F.col("q_t") - F.coalesce("q_f", F.lit(0)), F.pow(F.col("s_t") - F.coalesce("s_f", F.lit(0)), F.lit(2))))
    hits = (qw.join(wt, "word")
            .join(wf.withColumnRenamed("fold", "held"), ["label", "word", "held"], "left")
            .withColumn("c", F.col("c_t") - F.coalesce("c_f", F.lit(0)))
            .where(F.col("c") > 0))
    votes = hits.groupBy("domain", "dataset_id", "held", "label").agg(
        F.sum(F.pow("purity", F.lit(8)) * F.col("c")).alias("word_score"))
    scored = (votes.join(dt_, "label")
              .join(df_.withColumnRenamed("fold", "held"), ["label", "held"], "left"))
    score = F.col("word_score") / (F.col("d_t") - F.coalesce("d_f", F.lit(0)) + 1)
    scored = scored.withColumn("score", score)
    best = latest_by(scored, ["domain", "dataset_id"], ["score", "label"], [])
    out = q.join(best.select("domain", "dataset_id", F.col("label").alias("predicted")),
                 ["domain", "dataset_id"], "left")
    out = out.join(most_frequent(dt_, df_), "held", "left")
    return out.select("domain", "dataset_id", F.col("label").isNotNull().alias("labeled"),
                      F.coalesce("predicted", "fallback").alias("predicted"))


def most_frequent(totals: DataFrame, by_fold: DataFrame) -> DataFrame:
    """The most frequent category without each held-out fold, and with all of them (-1): ``held``, ``fallback``.

    Only the counts of categories reach the driver, by fold.
    """
    counts = {row["label"]: row["d_t"] for row in totals.collect()}
    held: dict[int, dict[str, int]] = {-1: {}}
    for row in by_fold.collect():
        held.setdefault(row["fold"], {})[row["label"]] = row["d_f"]
    best = [(fold, min(counts, key=lambda label: (own.get(label, 0) - counts[label], label), default=None)) for fold, own in held.items()]
    return totals.sparkSession.createDataFrame(best, "held int, fallback string")


def held_out_accuracy(suggestions: DataFrame, descriptors: DataFrame) -> float:
    """Share of labelled descriptors whose held-out prediction equals their label."""
    labels = labelled_documents(descriptors).select("domain", "dataset_id", "label")
    j = suggestions.where("labeled").join(labels, ["domain", "dataset_id"])
    row = j.agg(F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("acc")).first()
    return float(row["acc"]) if row["acc"] is not None else float("nan")
