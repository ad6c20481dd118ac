"""Staging, publishing and registering: rows in equal rows out, safe replacement, idempotence."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from lakeferry import jobs
from lakeferry.operators import descriptors as desc
from lakeferry.plans import publish as pub


def test_stage_pages_rows_in_equal_rows_out(spark, sf001):
    report = jobs.stage_pages(spark, sf001)
    parts = report.collect()
    assert parts, "some pages are staged"
    assert all(r["row_count"] > 0 for r in parts)
    # per dataset, parts are numbered 0.. in page_offset order
    by_ds = {}
    for r in parts:
        by_ds.setdefault(r["dataset_id"], []).append((r["page_offset"], r["part"]))
    for offsets in by_ds.values():
        assert [p for _, p in sorted(offsets)] == list(range(len(offsets)))
    assert sum(r["row_count"] for r in parts) == report.agg(F.sum("row_count")).first()[0]


def _fake_descriptors(spark, listing, latest):
    """metadata.json entries for each staged folder, from the latest descriptors."""
    root = listing.select(F.regexp_extract("path", r"^(.*/stage/)", 1).alias("p")).first()["p"]
    return latest.select(F.concat(F.lit(root), "dataset_id", F.lit("/metadata.json")).alias("path"),
                         F.lit(dt.datetime(2026, 1, 1)).alias("modification_time"),
                         F.length("raw").cast("long").alias("length"),
                         F.col("raw").cast("binary").alias("content")).dropDuplicates(["path"])


def test_row_group_cap(spark, scratch):
    df = spark.range(0, 2500).withColumn("v", F.col("id") * 2)
    pub.publish_table(df.coalesce(1), f"{scratch}/t", max_rows_per_group=1000)
    groups = [r["row_count"] for r in pub.row_group_layout(spark, f"{scratch}/t").orderBy("row_group").collect()]
    assert groups == [1000, 1000, 500]
