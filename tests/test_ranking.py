"""Skew-safe ranking helpers against window functions on a skewed key."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeferry.functions.ranking import latest_by, sequence_within


def test_sequence_within_equals_row_number_on_hot_key(spark):
    # one key holds a third of the rows
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("k"),
        (F.col("id") * 7919 % 3001).alias("o"))
    got = sequence_within(df, ["k"], ["o"], "seq", partitions=7)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("o")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_latest_by_breaks_ties(spark):
    df = spark.createDataFrame([("a", 1, 5, "x"), ("a", 2, 5, "y"), ("a", 2, 7, "z"), ("b", 1, 1, "w")],
                               "k string, t int, id int, v string")
    got = {r["k"]: r["v"] for r in latest_by(df, ["k"], ["t", "id"], ["v"]).collect()}
    assert got == {"a": "z", "b": "w"}


def test_next_non_null_within_equals_window_on_hot_key(spark):
    from lakeferry.functions.ranking import next_non_null_within

    df = spark.range(0, 4000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 40).cast("string")).alias("k"),
        (F.col("id") * 7919 % 4001).alias("o"),
        F.when(F.col("id") % 7 == 0, F.col("id")).alias("v"))
    got = next_non_null_within(df, ["k"], ["o"], "v", "nv", partitions=9)
    w = Window.partitionBy("k").orderBy("o").rowsBetween(1, Window.unboundedFollowing)
    want = df.withColumn("nv", F.first("v", ignorenulls=True).over(w))
    assert sorted(got.select("k", "o", "v", "nv").collect()) == sorted(want.collect())
