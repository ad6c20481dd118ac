from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeferry.plans import publish, versions
from lakeferry.plans.compact import compact_table, rows_per_group


def test_group_sizes():
    for rows in (1, 49, 50, 99, 100, 101, 149, 250, 1001):
        for least in (0, 50, 60, 100):
            size = rows_per_group(rows, least, 100)
            groups = [size] * (rows // size) + [rows % size] * (rows % size > 0)
            assert max(groups) <= 100 and sum(group < least for group in groups) <= 1
    with pytest.raises(ValueError):
        rows_per_group(10, 200, 100)


def test_compaction_keeps_rows_and_bounds(spark, scratch):
    # Rows made up for the test: nulls, repeated rows, and column names like those used inside.
    rows = spark.range(0, 2345, 1, 4).select(
        F.when(F.col("id") % 7 > 0, F.col("id") % 100).alias("_group"), F.repeat(F.lit("x"), (F.col("id") % 3).cast("int")).alias("text"))
    table = f"{scratch}/table"
    publish.publish_table(rows.repartition(40), table)
    old = versions.read(spark, table)
    compact_table(spark, table, min_rows_per_group=200, max_rows_per_group=300)
    groups = publish.row_group_layout(spark, table).collect()
    assert sum(g["row_count"] for g in groups) == 2345 and max(g["row_count"] for g in groups) <= 300
    assert sum(g["row_count"] < 200 for g in groups) <= 1
    assert Counter(versions.read(spark, table).collect()) == Counter(rows.collect())
    assert old.count() == 2345  # opened before, and still there
    assert not set(versions.read(spark, table).inputFiles()) & set(old.inputFiles())


def test_empty_table(spark, scratch):
    publish.publish_table(spark.range(0), f"{scratch}/table")
    compact_table(spark, f"{scratch}/table")
    assert versions.read(spark, f"{scratch}/table").count() == 0
