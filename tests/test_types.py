"""Column type inference over built descriptors covering every case, odd ones included."""

from __future__ import annotations

import datetime as dt
import json

from lakeferry.operators import descriptors as desc

LOG_SCHEMA = ("fetch_id bigint, domain string, dataset_id string, request_id bigint, "
              "fetched_at timestamp_ntz, http_status int, raw string")

# (column entry, expected storage type)
CASES = [
    ({"dataTypeName": "number"}, "DOUBLE"),
    ({"dataTypeName": "number", "cachedContents": {"non_null": "3"}}, "DOUBLE"),
    ({"dataTypeName": "number", "cachedContents": {"top": []}}, "BIGINT"),
    ({"dataTypeName": "number", "cachedContents": {"top": [{"item": "0"}, {"item": "-3"}, {"item": "007"}]}},
     "BIGINT"),
    ({"dataTypeName": "number", "cachedContents": {"top": [{"item": "1"}, {"item": "2.5"}]}}, "DOUBLE"),
    ({"dataTypeName": "number", "cachedContents": {"top": [{"item": "1.0"}]}}, "DOUBLE"),
    ({"dataTypeName": "number", "cachedContents": {"top": [{"count": 3}]}}, "DOUBLE"),
    ({"dataTypeName": "text"}, "STRING"),
    ({"dataTypeName": "date"}, "TIMESTAMP_NTZ"),
    ({"dataTypeName": "boolean"}, "BOOLEAN"),
    ({"dataTypeName": "point"}, "STRING"),
    ({"dataTypeName": "Number"}, "STRING"),
    ({"dataTypeName": "number", "cachedContents": {"top": [{"item": 1.5}]}}, "DOUBLE"),
    ({"dataTypeName": "number", "cachedContents": {"top": [{"item": None}]}}, "DOUBLE"),
    ({"dataTypeName": "number", "cachedContents": {"top": [{"item": "1_000"}]}}, "DOUBLE"),
    ({"dataTypeName": "number", "cachedContents": {"top": [{"item": "99999999999999999999"}]}}, "DOUBLE"),
    ({"dataTypeName": "number", "cachedContents": {"top": [{"item": " 12 "}, {"item": "+4"}]}}, "BIGINT"),
    ({"dataTypeName": "calendar_date"}, "STRING"),
    ({}, "STRING"),
]


def _log(spark, docs):
    rows = [(i, "portal.example", d["id"], None, dt.datetime(2026, 1, 1), 200, json.dumps(d))
            for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_every_type_case(spark):
    columns = [dict(c, fieldName=f"c{i}") for i, (c, _) in enumerate(CASES)]
    log = _log(spark, [{"id": "abcd-0001", "name": "cases", "columns": columns}])
    got = {r["field_name"]: (r["spark_type"], r["sql_type"]) for r in desc.column_types(log).collect()}
    sql = {"BIGINT": "INTEGER", "DOUBLE": "FLOAT", "STRING": "VARCHAR", "TIMESTAMP_NTZ": "TIMESTAMP",
           "BOOLEAN": "BOOLEAN"}
    for i, (_, expected) in enumerate(CASES):
        assert got[f"c{i}"] == (expected, sql[expected]), (i, CASES[i])


def test_latest_good_descriptor_skips_failures_and_bad_documents(spark):
    rows = [
        (1, "p.example", "aaaa-0001", None, dt.datetime(2026, 1, 1), 200, json.dumps({"id": "aaaa-0001", "n": 1})),
        (2, "p.example", "aaaa-0001", None, dt.datetime(2026, 2, 1), 500, None),
        (3, "p.example", "aaaa-0001", None, dt.datetime(2026, 3, 1), 200, "{not json"),
        (4, "p.example", "aaaa-0001", None, dt.datetime(2026, 4, 1), 200, json.dumps({"id": 7})),
        (5, "p.example", "aaaa-0001", None, dt.datetime(2026, 4, 1), 404, json.dumps({"code": "not_found"})),
        (6, "p.example", "bbbb-0002", None, dt.datetime(2026, 1, 1), 200, json.dumps({"id": "other"})),
        (7, "p.example", "bbbb-0002", None, dt.datetime(2026, 1, 1), 200, json.dumps({"id": "other", "v": 2})),
    ]
    latest = {r["dataset_id"]: r["fetch_id"] for r in desc.latest_good_descriptors(
        spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    # the tie on fetched_at goes to the greatest fetch_id; the mismatched id is kept
    assert latest == {"aaaa-0001": 1, "bbbb-0002": 7}


def test_validation_problems_in_order(spark):
    docs = [
        {"id": "x-1", "name": " ", "columns": [{"dataTypeName": "text"}, {"fieldName": "A"}, {"fieldName": "a"}]},
        {"id": "good-0001", "name": "ok", "columns": [{"fieldName": "a"}]},
        {"id": "none-0001", "name": "no columns"},
        {"id": "empt-0001", "name": "empty", "columns": []},
    ]
    rows = [(i, "p.example", d["id"] if d["id"] != "x-1" else "xxxx-0001", None, dt.datetime(2026, 1, 1), 200,
             json.dumps(d)) for i, d in enumerate(docs)]
    out = {r["dataset_id"]: list(r["problems"]) for r in desc.descriptor_validation(
        spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert out["xxxx-0001"] == ["id_mismatch", "missing_name", "missing_field_name", "duplicate_field_name"]
    assert out["good-0001"] == []
    assert out["none-0001"] == ["missing_columns"]
    assert out["empt-0001"] == ["empty_columns"]


def test_catalog_entry_wall_clock_and_license(spark):
    doc = {"id": "rkpp-igza", "name": "Cigarette tax", "description": "d", "publicationDate": 1616406567,
           "license": {"name": None}, "columns": [{"fieldName": "a", "dataTypeName": "text"}]}
    log = _log(spark, [doc])
    portals = spark.createDataFrame([(1, "other.example", "t", "UTC", None, None)],
                                    "portal_id int, domain string, title string, time_zone string, "
                                    "catalog string, schema_name string")
    row = desc.catalog_entry_build(log, portals, tz="America/Chicago").first()
    assert row["pub_date"] == dt.datetime(2021, 3, 22, 4, 49, 27)
    assert row["license_name"] == "Unknown"
    assert (row["catalog"], row["schema_name"]) == ("PublicHealth", "sdoh")
    assert row["table_name"] == "rkpp_igza"
    assert row["table_path"] == "s3://lake-raw/delta/portal.example/rkpp-igza"
