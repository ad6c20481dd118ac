"""Publishing crawls as versions of typed tables, on a small page log made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest

from lakeferry.plans import combined, versions

NUMBER = {"top": [{"item": "1", "count": 1}]}
COLUMNS = [{"fieldName": "n", "dataTypeName": "number", "cachedContents": NUMBER}, {"fieldName": "request", "dataTypeName": "text"}]


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, 10, minute)


@pytest.fixture(scope="module")
def log(spark):
    """Dataset a: a good crawl, one with a value that is no number, a good one in CSV, an unfinished one. b: no rows."""
    a, b = "aaaa-0001", "bbbb-0002"
    pages = [
        (1, 1, a, 0, "json", '[{"n":"1","request":"x","more":"y"},{"n":"1","request":"x"}]'), (2, 1, a, 2, "json", '[{"n":""}]'), (3, 1, a, 4, "json", "[]"),
        (4, 2, a, 0, "json", '[{"n":"1.5"},{"n":"2"}]'), (5, 2, a, 2, "json", "[]"),
        (6, 3, a, 0, "csv", '"request","n"\n"a, b","7"\n'), (7, 3, a, 2, "csv", '"request","n"\n'), (7, 3, a, 2, "csv", '"request","n"\n'),
        (8, 4, a, 0, "json", '[{"n":"9"},{"n":"9"}]'), (9, 5, b, 0, "json", "[]")]
    rows = [(page, request, "p.example", name, offset, 2, kind, 200, at(page), at(page), body) for page, request, name, offset, kind, body in pages]
    descriptors = [(i, "p.example", name, at(0), None, 200, json.dumps({"id": name, "name": "T", "columns": COLUMNS}))
                   for i, name in enumerate([a, b])]
    return (spark.createDataFrame(rows, "page_id long, request_id long, domain string, dataset_id string, page_offset long, page_limit int, "
                                  "content_type string, http_status int, fetched_at timestamp_ntz, received_at timestamp_ntz, body string"),
            spark.createDataFrame(descriptors, "fetch_id long, domain string, dataset_id string, fetched_at timestamp_ntz, "
                                  "request_id long, http_status int, raw string"))


def test_common_types():
    found = combined.common_columns([(("b", "BIGINT"), ("ä", "STRING"), ("a", "BOOLEAN")), (("a", "BIGINT"), ("b", "DOUBLE"), ("ä", "STRING"))])
    assert found == (("a", "STRING"), ("b", "DOUBLE"), ("ä", "STRING"))


def test_combined_tables_name_their_datasets(spark, log, scratch):
    pages, descriptors = log
    # Dataset c has a's columns, but the first holds decimals, so both are read as DOUBLE; d's values do not fit.
    more = [("cccc-0003", 7, '[{"n":"1.5","request":"z"}]', "number"), ("dddd-0004", 8, '[{"n":"many"},{"n":"1"}]', "number")]
    rows, documents = [], []
    for number, (name, request, body, kind) in enumerate(more):
        rows += [(100 + 2 * number + i, request, "q.example", name, 2 * i, 2, "json", 200, at(30), at(30), text) for i, text in enumerate([body, "[]"])]
        columns = [COLUMNS[1], {"fieldName": "n", "dataTypeName": kind}]
        documents.append((100 + number, "q.example", name, at(0), None, 200, json.dumps({"id": name, "name": "T", "columns": columns})))
    found = combined.combined_tables(spark, pages.union(spark.createDataFrame(rows, pages.schema)),
                                     descriptors.union(spark.createDataFrame(documents, descriptors.schema)), scratch)
    assert [tuple(row) for row in found.collect()] == [("`n` DOUBLE, `request` STRING", 3, 1, 2)]
    table, = glob.glob(f"{scratch.removeprefix('file:')}/combined/*")
    assert sorted(map(tuple, versions.read(spark, table).collect())) == [
        ("p.example", "aaaa-0001", 7.0, "a, b"), ("q.example", "cccc-0003", 1.5, "z")]
