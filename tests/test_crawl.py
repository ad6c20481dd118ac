"""Crawling a portal made up for the test, whose answers lie in files."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from lakeferry.operators.pages import page_records
from lakeferry.plans import crawl
from lakeferry.sources import portal as source
from lakeferry.sources.client import Answer, RecordedPortal, ask, first_empty


@pytest.mark.parametrize("pages", [0, 1, 2, 3, 7, 8, 9, 1000])
def test_the_end_is_found_with_few_requests(pages):
    asked = []
    assert first_empty(lambda page: asked.append(page) or page < pages) == pages
    assert len(asked) <= 2 * (pages + 1).bit_length()


def test_busy_portals_are_asked_again():
    answers = iter([Answer(429, None), Answer(503, None), Answer(200, "[]"), Answer(500, None)])
    assert ask(lambda: next(answers), wait=0) == (200, "[]")
    assert ask(lambda: Answer(404, "{}"), wait=0).status == 404
    assert ask(lambda: Answer(500, None), attempts=2, wait=0).status == 500


def serve(root: str, rows: dict[str, list[tuple[int, int]]]) -> RecordedPortal:
    """A portal with datasets given as runs of rows (first, count), each run in a file of its own."""
    for name, runs in rows.items():
        for first, count in runs:
            folder = f"{root}/rows/domain=p.example/dataset_id={name}/page_offset={first}"
            os.makedirs(folder)
            with open(f"{folder}/part-0.txt", "w", encoding="utf-8") as file:
                file.writelines(json.dumps({"n": f"{first + i}", "text": "a\nb"}) + "\n" for i in range(count))
    return RecordedPortal(root)


def test_stopped_crawls_go_on_to_the_end(spark, tmp_path):
    root = str(tmp_path)
    stand_in = serve(f"{root}/portal", {"aaaa-0001": [(0, 7), (7, 16)], "bbbb-0002": [(0, 10)]})
    crawls = spark.createDataFrame([(1, "p.example", "aaaa-0001", 5), (2, "p.example", "bbbb-0002", 5), (3, "p.example", "cccc-0003", 5)],
                                   "request_id long, domain string, dataset_id string, page_limit int")
    stops = crawls.where("request_id < 3").select("*", F.lit(0).cast("long").alias("start_offset"), F.lit(5).cast("long").alias("end_offset"))
    crawl.fetch_pages(stops, stand_in, f"{root}/log", wait=0)
    added = crawl.resume_crawls(crawls, stand_in, f"{root}/log", wait=0).select("request_id", "page_offset", "n_rows")
    assert sorted(map(tuple, added.collect())) == [(1, 10, 5), (1, 15, 5), (1, 20, 3), (1, 25, 0), (2, 10, 0), (3, 0, 0)]
    rows = page_records(crawl.page_log(spark, f"{root}/log")).select("request_id", F.explode("recs").alias("r")).select("request_id", "r.n")
    assert sorted((r[0], int(r[1])) for r in rows.collect()) == [(1, i) for i in range(23)] + [(2, i) for i in range(10)]
    assert crawl.resume_crawls(crawls, stand_in, f"{root}/log", wait=0).count() == 0


def test_short_pages_before_the_last_fail(spark, tmp_path):
    class Moving(RecordedPortal):
        """A portal that loses a row of the second page."""

        def page(self, domain, dataset_id, offset, limit):
            answer = super().page(domain, dataset_id, offset, limit)
            return Answer(200, json.dumps(json.loads(answer.body)[1:])) if offset == 5 and limit > 1 else answer

    serve(f"{tmp_path}/portal", {"aaaa-0001": [(0, 20)]})
    crawls = spark.createDataFrame([(1, "p.example", "aaaa-0001", 5)], "request_id long, domain string, dataset_id string, page_limit int")
    with pytest.raises(ValueError, match="the page at 5 has 4 rows"):
        crawl.resume_crawls(crawls, Moving(f"{tmp_path}/portal"), f"{tmp_path}/log", wait=0)


def test_every_answer_is_logged(spark, tmp_path):
    for name, answer in {"aaaa-0001": {"http_status": 200, "raw": '{"id": "aaaa-0001",  "x": 1.50}'}, "bbbb-0002": {"http_status": 500},
                         "cccc-0003": {"http_status": 200, "raw": "no document"}}.items():
        os.makedirs(folder := f"{tmp_path}/portal/descriptors/domain=p.example/dataset_id={name}")
        with open(f"{folder}/part-0.txt", "w", encoding="utf-8") as file:
            json.dump(answer, file)
    log = f"{tmp_path}/log"
    spark.sql("select 7L as fetch_id, 'p' as domain, 'x' as dataset_id, timestamp_ntz'2026-01-01' as fetched_at, 1L as request_id, "
              "200 as http_status, '{}' as raw").write.parquet(log)
    wanted = spark.createDataFrame([("p.example", name, i) for i, name in enumerate(["aaaa-0001", "bbbb-0002", "cccc-0003", "dddd-0004"])],
                                   "domain string, dataset_id string, request_id long")
    added = crawl.fetch_descriptors(wanted, RecordedPortal(f"{tmp_path}/portal"), log, wait=0)
    assert sorted(map(tuple, added.select("request_id", "http_status", "raw", "good").collect())) == [
        (0, 200, '{"id": "aaaa-0001",  "x": 1.50}', True), (1, 500, None, False), (2, 200, "no document", False), (3, 404, None, False)]
    ids = [row["fetch_id"] for row in spark.read.parquet(log).collect()]
    assert len(ids) == 5 == len(set(ids))


def test_page_source_reads_on_to_the_end(tmp_path):
    options = {"domain": "p.example", "dataset_id": "aaaa-0001", "page_size": "5", "start_offset": "10"}
    reader = source._Reader(options, serve(str(tmp_path), {"aaaa-0001": [(0, 23)]}))
    rows = [row for page in reader.partitions() for batch in reader.read(page) for row in batch.to_pylist()]
    assert [int(dict(row["fields"])["n"]) for row in rows] == list(range(10, 23))
    assert [row["page_offset"] + row["row_index"] for row in rows] == list(range(10, 23))
