from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeferry.plans import versions
from lakeferry.plans.publish import publish_table, register_table


def test_a_failed_write_leaves_the_old_table(spark, scratch):
    publish_table(spark.range(5), f"{scratch}/table")
    broken = spark.range(10).select(F.when(F.col("id") == 9, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_table(broken, f"{scratch}/table")
    assert versions.read(spark, f"{scratch}/table").count() == 5


def test_a_new_copy_replaces_all_rows(spark, scratch):
    publish_table(spark.range(5), f"{scratch}/table")
    assert publish_table(spark.range(7, 9), f"{scratch}/table") == 2
    assert sorted(r["id"] for r in versions.read(spark, f"{scratch}/table").collect()) == [7, 8]


def test_older_versions_stay_readable(spark, scratch):
    table = f"{scratch}/table"
    with pytest.raises(FileNotFoundError):
        versions.read(spark, table)
    publish_table(spark.range(5), table, "lakeferry_versions_test", comment="It's a test")
    opened = spark.table("lakeferry_versions_test")
    publish_table(spark.range(7, 9).selectExpr("id", "'x' as more"), table, "lakeferry_versions_test")
    assert opened.count() == 5 and spark.table("lakeferry_versions_test").columns == ["id", "more"]
    assert versions.read(spark, table, 0).count() == 5 and versions.read(spark, table).count() == 2
    publish_table(spark.range(0), table)
    assert versions.read(spark, table).count() == 0
    assert [(v.number, v.rows) for v in versions.history(spark, table)] == [(0, 5), (1, 2), (2, 0)]


def test_tables_with_a_known_schema_are_registered_without_a_job(spark, scratch):
    rows = spark.range(5)
    rows.write.parquet(f"{scratch}/rows")
    spark.sparkContext.setJobGroup("register", "")
    try:
        register_table(spark, "lakeferry_known_schema_test", f"{scratch}/rows", "It's a test", rows.schema)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("register")) == []
    assert spark.table("lakeferry_known_schema_test").count() == 5
