"""Crawling portals: descriptors and pages of many datasets, asked for by parallel tasks.

Requests to one portal are spread over ``per_portal`` groups, and each group lies in one task that asks for one thing after
another: no portal gets more requests at a time than that, however many tasks run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.json import has_string_id
from lakeferry.operators.descriptors import DOC, with_document
from lakeferry.operators.pages import resume_from, with_row_counts
from lakeferry.sources.client import Portal, ask, first_empty
from lakeferry.sources.portal import page_rows

PER_PORTAL = 4
PAGE_LOG = ("request_id long, domain string, dataset_id string, page_offset long, page_limit int, content_type string, "
            "http_status int, fetched_at timestamp_ntz, body string")


def spread(requests: DataFrame, per_portal: int, *keys: str) -> DataFrame:
    """Put requests into tasks so that at most ``per_portal`` tasks ask the same portal."""
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.repartition(tasks, "domain", F.pmod(F.xxhash64(*keys), F.lit(per_portal)))


def now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def fetch_descriptors(wanted: DataFrame, portal: Portal, log_dir: str, per_portal: int = PER_PORTAL, wait: float = 1) -> DataFrame:
    """Fetch the descriptor of every row of ``wanted`` (domain, dataset_id, request_id) and append each answer to the log.

    ``log_dir`` is the table of descriptor fetches. A failed answer is a row like any other: it keeps its status, and stops
    no other fetch. Returns the appended rows, with ``good`` for those that hold a usable document.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():  # one at a time, so that memory holds one document
                answer = ask(lambda row=row: portal.descriptor(row.domain, row.dataset_id), wait=wait)
                yield pd.DataFrame({"domain": [row.domain], "dataset_id": row.dataset_id, "request_id": row.request_id,
                                    "fetched_at": now(), "http_status": answer.status, "raw": pd.Series([answer.body], dtype=object)})

    spark = wanted.sparkSession
    log = spark.read.parquet(log_dir)
    last = log.agg(F.max("fetch_id")).first()[0] or 0
    answers = spread(wanted.select("domain", "dataset_id", "request_id"), per_portal, "dataset_id").mapInPandas(
        fetch, "domain string, dataset_id string, request_id long, fetched_at timestamp_ntz, http_status int, raw string")
    (answers.withColumn("fetch_id", F.monotonically_increasing_id() + last + 1).select(*log.columns)
     .write.mode("append").parquet(log_dir))
    added = spark.read.schema(log.schema).parquet(log_dir).where(F.col("fetch_id") > last)
    good = (F.col("http_status") == 200) & F.expr(has_string_id(DOC))
    return with_document(added).withColumn("good", good).drop(DOC)


def find_ends(crawls: DataFrame, portal: Portal, per_portal: int = PER_PORTAL, wait: float = 1) -> DataFrame:
    """Add ``end_offset``, the offset of the first page without rows, to crawls that start at ``start_offset``.

    The end is found by asking for single rows, about twice the logarithm of the number of pages.
    """
    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = []
            for row in batch.itertuples():
                def has_rows(page: int, row=row) -> bool:
                    answer = ask(lambda: portal.page(row.domain, row.dataset_id, row.start_offset + page * row.page_limit, 1), wait=wait)
                    if answer.status != 200:
                        raise ConnectionError(f"{row.domain} answered {answer.status} for {row.dataset_id}")
                    return len(page_rows(answer.body, portal.content_type)) > 0
                ends.append(row.start_offset + first_empty(has_rows) * row.page_limit)
            yield batch.assign(end_offset=ends)

    crawls = crawls.select("request_id", "domain", "dataset_id", F.col("page_limit").cast("long"), F.col("start_offset").cast("long"))
    return spread(crawls, per_portal, "dataset_id").mapInPandas(
        probe, "request_id long, domain string, dataset_id string, page_limit long, start_offset long, end_offset long")


def fetch_pages(crawls: DataFrame, portal: Portal, log_dir: str, per_portal: int = PER_PORTAL, wait: float = 1) -> DataFrame:
    """Fetch the pages of ``crawls`` from ``start_offset`` up to ``end_offset``, both included, and append them to a page log.

    Returns the appended pages. A page that the portal refuses is logged with its status and without a body.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                answer = ask(lambda row=row: portal.page(row.domain, row.dataset_id, row.page_offset, row.page_limit), wait=wait)
                yield pd.DataFrame({
                    "request_id": [row.request_id], "domain": row.domain, "dataset_id": row.dataset_id, "page_offset": row.page_offset,
                    "page_limit": row.page_limit, "content_type": portal.content_type, "http_status": answer.status, "fetched_at": now(),
                    "body": pd.Series([answer.body if answer.status == 200 else None], dtype=object)})

    pages = crawls.where("start_offset <= end_offset").select(
        "request_id", "domain", "dataset_id", "page_limit", F.explode(F.expr("sequence(start_offset, end_offset, CAST(page_limit AS BIGINT))")).alias("page_offset"))
    run = f"{log_dir}/run={uuid.uuid4().hex[:12]}"
    spread(pages, per_portal, "dataset_id", "page_offset").mapInPandas(fetch, PAGE_LOG).write.parquet(run)
    return crawls.sparkSession.read.schema(PAGE_LOG).parquet(run)


def page_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All pages that ``fetch_pages`` appended, with ``n_rows``."""
    return with_row_counts(spark.read.schema(PAGE_LOG).parquet(log_dir).withColumn("format", F.col("content_type")))


def resume_crawls(crawls: DataFrame, portal: Portal, log_dir: str, per_portal: int = PER_PORTAL, wait: float = 1) -> DataFrame:
    """Finish stopped crawls: fetch the pages that the log lacks, up to the first one without rows.

    ``crawls`` has request_id, domain, dataset_id and page_limit. Each goes on at the first offset that was not fetched,
    whatever number of rows was expected; finished pages are not fetched again. The appended pages are returned with
    ``n_rows``. A page that is not full although rows follow it means that the portal's rows moved: the job fails.
    """
    spark = crawls.sparkSession
    spark.createDataFrame([], PAGE_LOG).write.mode("ignore").parquet(f"{log_dir}/run=0")  # a new log
    done = page_log(spark, log_dir).where("http_status = 200").select("request_id", "page_offset", "page_limit", "n_rows")
    starts = resume_from(done, crawls.select("request_id", "dataset_id", "page_limit")).where("not complete")
    rest = crawls.join(starts.select("request_id", F.col("next_offset").alias("start_offset")), "request_id")
    added = fetch_pages(find_ends(rest, portal, per_portal, wait), portal, log_dir, per_portal, wait)
    follow = F.col("page_offset") < F.col("last_offset")
    last = page_log(spark, log_dir).where("n_rows > 0").groupBy("request_id").agg(F.max("page_offset").alias("last_offset"))
    short = page_log(spark, log_dir).join(last, "request_id").where(follow & (F.col("n_rows") < F.col("page_limit"))).first()
    if short:
        raise ValueError(f"{short['dataset_id']} of {short['domain']}: the page at {short['page_offset']} has {short['n_rows']} rows, and more follow")
    return with_row_counts(added.withColumn("format", F.col("content_type"))).drop("format")
