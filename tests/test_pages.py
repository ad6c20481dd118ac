"""Page log jobs on small built crawls with retries, copies, short and header-only pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeferry.functions.json import json_records
from lakeferry.operators import pages as pg

SCHEMA = ("page_id bigint, request_id bigint, domain string, dataset_id string, page_offset bigint, "
          "page_limit int, content_type string, http_status int, fetched_at timestamp_ntz, "
          "received_at timestamp_ntz, body string")


def t(minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, 10, minute)


def json_body(n: int, start: int = 0) -> str:
    return json.dumps([{"k": str(start + i), "flag": i % 2 == 0} for i in range(n)])


def csv_body(n: int) -> str:
    return '"k","v"\n' + "".join(f'"{i}","x{i}"\n' for i in range(n))


@pytest.fixture
def crawl(spark):
    d, s = "p.example", "aaaa-0001"
    rows = [
        # request 1: json, limit 2: full, retry of a failed fetch, copy, then end
        (1, 1, d, s, 0, 2, "json", 200, t(1), t(2), json_body(2)),
        (2, 1, d, s, 2, 2, "json", 500, t(2), t(3), None),
        (3, 1, d, s, 2, 2, "json", 200, t(3), t(4), json_body(2, 2)),
        (3, 1, d, s, 2, 2, "json", 200, t(3), t(4), json_body(2, 2)),
        (4, 1, d, s, 4, 2, "json", 200, t(4), t(5), "[]"),
        # request 2: csv, limit 3: a short middle page, a gap, no end
        (5, 2, d, s, 0, 3, "CSV", 200, t(5), t(6), csv_body(3)),
        (6, 2, d, s, 3, 3, "csv", 200, t(6), t(7), csv_body(1)),
        (7, 2, d, s, 9, 3, "csv", 200, t(7), t(8), csv_body(3)),
        # request 3: empty dataset, header-only page
        (8, 3, d, "bbbb-0002", 0, 5, "csv", 200, t(8), t(9), '"k","v"\n'),
        # request 4: a page fetched twice; the later fetch wins
        (9, 4, d, "cccc-0003", 0, 2, "json", 200, t(9), t(10), json_body(1)),
        (10, 4, d, "cccc-0003", 0, 2, "json", 200, t(11), t(12), json_body(1, 50)),
        (11, 4, d, "cccc-0003", 2, 2, "json", 200, t(12), t(13), "[]"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_decode_keeps_first_record_and_types(crawl):
    rows = pg.decode_pages(crawl).where("request_id = 1").orderBy("page_offset", "row_index").collect()
    assert [(r["page_offset"], r["row_index"], r["fields"]["k"]) for r in rows] == [
        (0, 0, "0"), (0, 1, "1"), (2, 0, "2"), (2, 1, "3")]
    assert rows[0]["fields"]["flag"] == "true"


def test_decode_later_fetch_replaces_page(crawl):
    rows = pg.decode_pages(crawl).where("request_id = 4").collect()
    assert [r["fields"]["k"] for r in rows] == ["50"]


def test_audit(crawl):
    a = {r["request_id"]: r.asDict() for r in pg.page_sequence_audit(crawl).collect()}
    assert a[1]["pages"] == 3 and a[1]["data_rows"] == 4 and a[1]["failed_fetches"] == 1
    assert a[1]["repeated_deliveries"] == 1 and a[1]["complete"] is True
    assert a[2]["gaps"] == 1 and a[2]["short_pages"] == 1 and a[2]["has_end"] is False
    assert a[2]["complete"] is False
    assert a[3]["complete"] is True and a[3]["data_rows"] == 0


def test_row_counts_resume_and_end(crawl):
    counts = {r["dataset_id"]: r["row_count"] for r in pg.dataset_row_counts(crawl).collect()}
    assert counts == {"aaaa-0001": 4, "bbbb-0002": 0, "cccc-0003": 1}
    resume = {r["request_id"]: (r["pages_done"], r["next_offset"], r["complete"])
              for r in pg.resume_requests(crawl).collect()}
    assert resume[1] == (3, None, True)
    assert resume[2] == (2, 6, False)
    end = {r["request_id"]: (r["found"], r["end_offset"], r["row_count"])
           for r in pg.find_dataset_end(crawl).collect()}
    assert end[1] == (True, 4, 4)
    assert end[2] == (False, None, None)
    assert end[3] == (True, 0, 0)


def test_resume_matches_brute_force(spark):
    """Random page sets: the anti-join resume offset equals a walk over the offsets."""
    import random

    rnd = random.Random(7)
    rows, expected = [], {}
    pid = 0
    for req in range(40):
        limit = rnd.choice([1, 2, 5])
        present = sorted(rnd.sample(range(12), rnd.randint(0, 10)))
        empty_at = rnd.choice([None] + present) if present else None
        for i in present:
            pid += 1
            n = 0 if i == empty_at else limit
            rows.append((pid, req, "p", "d", i * limit, limit, "json", 200, t(1), t(1), json_body(n)))
        pid += 1
        rows.append((pid, req, "p", "d", 99 * limit, limit, "json", 503, t(1), t(1), None))
        nxt = 0
        while nxt in present:
            nxt += 1
        complete = empty_at is not None and all(i in present and i != empty_at for i in range(empty_at))
        expected[req] = (None if complete else nxt * limit, complete)
    got = {r["request_id"]: (r["next_offset"], r["complete"])
           for r in pg.resume_requests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected


def test_numbers_stay_as_written(spark):
    # Records made up for the test: numbers of all forms, also nested, beside strings that look like them.
    body = ('[{"a":1.50,"b":1e3,"c":-0.12345678901234567890,"d":"2.50, -7","e":"say \\"3.0\\" \\\\","f":null,"g":true},'
            ' {"p":{"type":"Point","coordinates":[-87.10, 41e0]},"é":12345678901234567890123,"x":[],"t":"\\u00015 and 6"}, {}]')
    rows = spark.createDataFrame([(body,), ("[]",), (None,)], "body string").select(json_records(F.col("body"))).collect()
    assert rows[0][0] == [
        {"a": "1.50", "b": "1e3", "c": "-0.12345678901234567890", "d": "2.50, -7", "e": 'say "3.0" \\', "f": None, "g": "true"},
        {"p": '{"type":"Point","coordinates":[-87.10,41e0]}', "é": "12345678901234567890123", "x": "[]", "t": "\x015 and 6"}, {}]
    assert rows[1][0] == [] and rows[2][0] is None


def test_pages_are_parsed_once(spark, crawl, capsys):
    def steps(rows) -> tuple[int, int]:
        """How often a plan parses CSV pages, and JSON pages."""
        capsys.readouterr()
        rows.explain(extended=True)
        plan = capsys.readouterr().out.split("== Physical Plan ==")[1]
        return plan.count("ArrowEvalPython"), plan.count("from_json(")

    assert steps(pg.decode_pages(crawl)) == (1, 1)
    counted = pg.with_row_counts(pg.accepted_pages(crawl)).where("n_rows > 0")
    assert steps(counted)[0] == 1
    assert steps(pg.find_dataset_end(crawl))[0] == steps(pg.resume_requests(crawl))[0] == 0  # read from saved counts
