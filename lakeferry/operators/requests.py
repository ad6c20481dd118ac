"""Ingest request operators: validate, collapse reruns, plan and follow up.

Requests come from schedulers and people, so domains and ids arrive with
stray case, blanks, URL prefixes and slashes, and page settings may be missing
or impossible. Each request is normalized once; the invalid ones are kept with
a reason (quarantined) rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.ranking import latest_by
from lakeferry.operators.pages import accepted_pages, chosen_requests, request_page_stats

DEFAULT_PAGE_SIZE = 2000
DEFAULT_PAGE_FORMAT = "json"
PAGE_FORMATS = ("json", "csv")
DATASET_ID_PATTERN = r"^[a-z0-9]{4}-[a-z0-9]{4}\z"


def normalize_domain(domain: F.Column) -> F.Column:
    d = F.lower(F.regexp_replace(domain, r"^\s+|\s+$", ""))
    d = F.regexp_replace(d, r"^https?://", "")
    return F.regexp_replace(d, r"/+$", "")


def normalize_dataset_id(dataset_id: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(dataset_id, r"^[ \t]+|[ \t]+$", ""))


def request_validation(requests: DataFrame, portals: DataFrame) -> DataFrame:
    """Normalize every request and give the reason it cannot run, if any."""
    r = requests.select(
        "request_id", "requested_at",
        normalize_domain(F.col("domain")).alias("domain"),
        normalize_dataset_id(F.col("dataset_id")).alias("dataset_id"),
        F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE_SIZE)).cast("int").alias("page_size"),
        F.coalesce(F.lower("page_format"), F.lit(DEFAULT_PAGE_FORMAT)).alias("page_format"),
    )
    known = F.broadcast(portals.select("domain").distinct().withColumn("_known", F.lit(True)))
    r = r.join(known, on="domain", how="left")
    reason = (F.when(F.col("dataset_id").isNull() | (F.col("dataset_id") == ""), "missing_id")
              .when(~F.col("dataset_id").rlike(DATASET_ID_PATTERN), "bad_id")
              .when(F.col("_known").isNull(), "unknown_domain")
              .when(F.col("page_size") < 1, "bad_page_size")
              .when(~F.col("page_format").isin(*PAGE_FORMATS), "bad_format"))
    return r.select("request_id", "domain", "dataset_id", "page_size", "page_format",
                    reason.isNull().alias("valid"), reason.alias("reason"), "requested_at")


def valid_requests(requests: DataFrame, portals: DataFrame) -> DataFrame:
    return request_validation(requests, portals).where("valid")


def latest_request_per_dataset(requests: DataFrame, portals: DataFrame) -> DataFrame:
    """The newest valid request of each dataset, with the number of valid requests."""
    v = valid_requests(requests, portals)
    latest = latest_by(v, ["domain", "dataset_id"], ["requested_at", "request_id"],
                       ["page_size", "page_format"])
    counts = v.groupBy("domain", "dataset_id").agg(F.count(F.lit(1)).alias("requests"))
    return latest.join(counts, on=["domain", "dataset_id"]).select(
        "domain", "dataset_id", "request_id", "page_size", "page_format", "requested_at", "requests")


def page_plan(requests: DataFrame, portals: DataFrame, pages: DataFrame,
              chunk: int = 4096) -> DataFrame:
    """One task per page for each valid request whose dataset has a known row count.

    Pages are generated in chunks of ``chunk`` page numbers, and the chunks are
    spread over tasks before they expand, so a dataset of millions of pages is
    planned by many tasks.
    """
    v = valid_requests(requests, portals).select("request_id", "domain", "dataset_id", "page_size")
    counts = chosen_requests(pages).select("domain", "dataset_id", "row_count")
    plan = v.join(counts, on=["domain", "dataset_id"]).where(F.col("row_count") > 0)
    plan = plan.withColumn("n_pages", F.expr("CAST(ceil(row_count / page_size) AS BIGINT)"))
    chunks = plan.withColumn("c0", F.explode(F.expr(f"sequence(0, n_pages - 1, {chunk})")))
    chunks = chunks.repartition("request_id", "c0")
    pg = chunks.withColumn("page_number", F.explode(F.expr(f"sequence(c0, least(c0 + {chunk}, n_pages) - 1)")))
    offset = F.col("page_number") * F.col("page_size")
    return pg.select(
        "request_id", "dataset_id", F.col("page_number").cast("int").alias("page_number"),
        offset.cast("long").alias("page_offset"),
        F.least(F.col("page_size").cast("long"), F.col("row_count") - offset).cast("int").alias("page_rows"))


def request_backlog(requests: DataFrame, portals: DataFrame, pages: DataFrame) -> DataFrame:
    """Datasets whose newest valid request no complete crawl has served yet."""
    newest = latest_request_per_dataset(requests, portals)
    stats = request_page_stats(pages)
    served_until = stats.where("complete").groupBy("domain", "dataset_id").agg(
        F.max("last_fetch_at").alias("served_at"))
    own = stats.select("request_id", F.col("pages").alias("own_pages"))
    out = newest.join(served_until, ["domain", "dataset_id"], "left").join(own, "request_id", "left")
    served = F.coalesce(F.col("served_at") >= F.col("requested_at"), F.lit(False))
    return out.where(~served).select(
        "domain", "dataset_id", "request_id", F.col("requested_at").alias("waiting_since"),
        F.coalesce("own_pages", F.lit(0)).cast("long").alias("crawled_pages"))


def request_turnaround(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Time from request to finished crawl for every completed request."""
    stats = request_page_stats(pages).where("complete")
    r = requests.select("request_id", "requested_at")
    out = stats.join(r, on="request_id")
    return out.select(
        "request_id", "dataset_id", "requested_at",
        F.col("first_fetch_at"), F.col("last_fetch_at"),
        F.expr("timestampdiff(SECOND, requested_at, last_fetch_at)").alias(
            "turnaround_seconds"),
        "pages")


def accepted_page_count(pages: DataFrame) -> DataFrame:
    return accepted_pages(pages).groupBy("request_id").agg(F.count(F.lit(1)).alias("pages"))


# Reference SQL (DuckDB) over ingest_requests and portals; tests compare with it.
REQUEST_VALIDATION_SQL = """
WITH n AS (
  SELECT request_id, requested_at,
         regexp_replace(regexp_replace(lower(trim(domain)), '^https?://', ''), '/+$', '') AS domain,
         lower(trim(dataset_id, ' ' || chr(9))) AS dataset_id,
         CAST(coalesce(page_size, 2000) AS INTEGER) AS page_size,
         coalesce(lower(page_format), 'json') AS page_format
  FROM ingest_requests),
r AS (
  SELECT n.*, CASE
    WHEN dataset_id IS NULL OR dataset_id = '' THEN 'missing_id'
    WHEN NOT regexp_full_match(dataset_id, '[a-z0-9]{4}-[a-z0-9]{4}') THEN 'bad_id'
    WHEN domain NOT IN (SELECT domain FROM portals) THEN 'unknown_domain'
    WHEN page_size < 1 THEN 'bad_page_size'
    WHEN page_format NOT IN ('json', 'csv') THEN 'bad_format' END AS reason
  FROM n)
SELECT request_id, domain, dataset_id, page_size, page_format, reason IS NULL AS valid, reason FROM r
"""

LATEST_REQUEST_PER_DATASET_SQL = """
WITH r AS (
  SELECT request_id, requested_at,
         regexp_replace(regexp_replace(lower(trim(domain)), '^https?://', ''), '/+$', '') AS domain,
         lower(trim(dataset_id, ' ' || chr(9))) AS dataset_id,
         CAST(coalesce(page_size, 2000) AS INTEGER) AS page_size,
         coalesce(lower(page_format), 'json') AS page_format
  FROM ingest_requests),
v AS (
  SELECT * FROM r
  WHERE dataset_id IS NOT NULL AND regexp_full_match(dataset_id, '[a-z0-9]{4}-[a-z0-9]{4}')
    AND domain IN (SELECT domain FROM portals) AND page_size >= 1 AND page_format IN ('json', 'csv'))
SELECT domain, dataset_id, request_id, page_size, page_format, requested_at, requests FROM (
  SELECT *, count(*) OVER (PARTITION BY domain, dataset_id) AS requests,
         row_number() OVER (PARTITION BY domain, dataset_id ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM v)
WHERE rn = 1
"""
