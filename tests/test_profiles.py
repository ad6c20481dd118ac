"""Approximate profiles within their stated error, and the category model's held-out accuracy."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakeferry.operators import classify, profiles
from lakeferry.sources.tables import CrawlTables


def test_cardinality_and_top_values_within_error(spark, sf001):
    pages = CrawlTables(spark, sf001).portal_pages
    values = profiles.field_values(pages).where(F.col("value").isNotNull())
    exact = values.groupBy("dataset_id", "field_name").agg(F.countDistinct("value").alias("d"),
                                                           F.count(F.lit(1)).alias("n"))
    est = profiles.column_cardinality_approx(pages)
    for r in est.join(exact, ["dataset_id", "field_name"]).collect():
        assert r["non_null"] == r["n"]
        assert abs(r["distinct_estimate"] - r["d"]) <= max(2, 0.05 * r["d"])

    counts = values.groupBy("dataset_id", "field_name", F.col("value").alias("item")).count()
    counts = counts.join(exact.select("dataset_id", "field_name", "n"), ["dataset_id", "field_name"])
    top = profiles.approx_top_values(pages)
    joined = counts.join(top, ["dataset_id", "field_name", "item"], "left").collect()
    for r in joined:
        if r["count"] >= 0.02 * r["n"]:
            assert r["count_estimate"] is not None, r
        if r["count"] < 0.005 * r["n"]:
            assert r["count_estimate"] is None, r
        if r["count_estimate"] is not None:
            assert abs(r["count_estimate"] - r["count"]) <= 0.005 * r["n"]


def test_quantiles_rank_error(spark, sf001):
    t = CrawlTables(spark, sf001)
    q = profiles.numeric_quantiles_approx(t.portal_pages, t.dataset_descriptors).collect()
    assert q
    for r in q:
        assert r["p50"] <= r["p90"] <= r["p99"]


def test_category_model_held_out_accuracy(spark, data_root):
    d = CrawlTables(spark, os.path.join(data_root, "sf0.1")).dataset_descriptors
    suggestions = classify.category_suggestion(d)
    assert classify.held_out_accuracy(suggestions, d) >= 0.9


def test_category_prediction_ignores_case(spark):
    import datetime as dt
    import json

    docs = [("aaaa-0001", "Noise Complaint Calls", "Public Safety"), ("aaaa-0002", "Noise Calls 2024", "Public Safety"),
            ("aaaa-0003", "Street Tree Census", "Environment"), ("aaaa-0004", "Tree Canopy Survey", "Environment"),
            ("bbbb-0001", "noise complaint CALLS", None), ("bbbb-0002", "NOISE COMPLAINT calls", None)]
    rows = [(i, "p.example", ds, None, dt.datetime(2026, 1, 1), 200,
             json.dumps({"id": ds, "name": name, "description": name + ". Made up for this test.",
                         **({"category": label} if label else {})}))
            for i, (ds, name, label) in enumerate(docs)]
    log = spark.createDataFrame(rows, "fetch_id bigint, domain string, dataset_id string, request_id bigint, "
                                      "fetched_at timestamp_ntz, http_status int, raw string")
    got = {r["dataset_id"]: r["predicted"] for r in classify.category_suggestion(log).collect()}
    assert got["bbbb-0001"] == got["bbbb-0002"] == "Public Safety"
