"""Page log operators: decoding page responses and auditing crawls.

Input is the page response log: one row per response of a dataset's rows
(``page_id, request_id, domain, dataset_id, page_offset, page_limit,
content_type, http_status, fetched_at, received_at, body``). Rows with the same
page_id are copies delivered twice.

*Accepted pages* have status 200 and a body; for each (request_id, page_offset)
only the response with the greatest (fetched_at, page_id) counts. A JSON body is
an array of records; a CSV body is a header then records. A page with no rows
ends the dataset.

Every per-request figure is computed with one aggregation whose partial
(map-side) step runs before the shuffle, so a request that fetched a third of
all pages still sends one small row per task. Row counts come from
``json_array_length`` for JSON pages (no decoding) and from the CSV parser,
which keeps no records, for CSV pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.csv_text import csv_record_count, csv_records
from lakeferry.functions.json import json_records
from lakeferry.functions.ranking import latest_by
from lakeferry.functions.time import hour_start

PAGE_FIELDS = ["domain", "dataset_id", "page_limit", "content_type", "page_id", "fetched_at", "body"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id (copies collapse) with ``copies``, the number of deliveries.

    Copies are identical, so grouping by page_id is bounded by the copy count.
    """
    cols = [c for c in pages.columns if c != "page_id"]
    return pages.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in cols])


def accepted_pages(pages: DataFrame) -> DataFrame:
    """The response that counts for each (request_id, page_offset)."""
    ok = pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    latest = latest_by(ok, ["request_id", "page_offset"], ["fetched_at", "page_id"],
                       ["domain", "dataset_id", "page_limit", "content_type", "body"])
    return latest.withColumn("format", F.lower("content_type"))


def accepted_counts(pages: DataFrame) -> DataFrame:
    """The response that counts for each (request_id, page_offset), with its row
    count but without its body.

    Rows are counted where each response already sits, before any shuffle, and
    only slim columns are shuffled to pick the latest response: audits never
    move page bodies across the network.
    """
    ok = pages.where((F.col("http_status") == 200) & F.col("body").isNotNull()) \
        .withColumn("format", F.lower("content_type"))
    counted = with_row_counts(ok).drop("body")
    return latest_by(counted, ["request_id", "page_offset"], ["fetched_at", "page_id"],
                     ["domain", "dataset_id", "page_limit", "content_type", "format", "n_rows"])


def saved_counts(pages: DataFrame) -> DataFrame:
    """The row counts of accepted pages, checkpointed for reports that read them several times: bodies are parsed once."""
    return accepted_counts(pages).select("request_id", "page_offset", "page_limit", "n_rows").checkpoint()


def with_row_counts(accepted: DataFrame) -> DataFrame:
    """Add ``n_rows``, the number of data records of each accepted page."""
    json_rows = F.expr("json_array_length(body)")
    csv_rows = csv_record_count(F.when(F.col("format") == "csv", F.col("body"))) - 1
    n = (F.when(F.col("format") == "json", json_rows)
         .when(F.col("format") == "csv", F.greatest(csv_rows, F.lit(0))))
    return accepted.withColumn("n_rows", F.coalesce(n, F.lit(0)).cast("long"))


def page_records(accepted: DataFrame) -> DataFrame:
    """Add ``recs``, the decoded records of each accepted page (array<map<string,string>>).

    JSON values: strings as they are, booleans as 'true'/'false', JSON null as
    NULL, numbers as written and nested values as compact JSON text; absent
    keys stay absent.
    CSV values: empty fields are NULL; header names bind values, and a name
    repeated in the header keeps its first column. Decoding stays on the page's
    own row, so nothing is shuffled.
    """
    csv = csv_records(F.when(F.col("format") == "csv", F.col("body")))
    recs_csv = F.expr(
        "transform(slice(_csv, 2, greatest(size(_csv) - 1, 0)), rec -> "
        "map_from_arrays(array_distinct(_csv[0]), transform(array_distinct(_csv[0]), "
        "h -> nullif(try_element_at(rec, CAST(nullif(array_position(_csv[0], h), 0) AS INT)), ''))))")
    recs_json = json_records(F.col("body"))
    return (accepted.withColumn("_csv", csv)
            .withColumn("recs", F.when(F.col("format") == "json", recs_json)
                        .when(F.col("format") == "csv", recs_csv))
            .drop("_csv"))


def record_rows(decoded: DataFrame, *carry: str) -> DataFrame:
    """One row per record of decoded pages: ``carry``, row_index and fields.

    An inner explode would add a filter on the number of records, which decodes every page once more.
    """
    return decoded.select(*carry, F.posexplode_outer("recs").alias("row_index", "fields")).where("row_index IS NOT NULL")


def decode_accepted(accepted: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per dataset row of the given accepted pages (see ``page_records``)."""
    keys = ["request_id", "dataset_id", "page_offset", *carry]
    out = record_rows(page_records(accepted), *keys)
    return out.select(*keys, F.col("row_index").cast("int").alias("row_index"), "fields")


def decode_pages(pages: DataFrame) -> DataFrame:
    """Turn the accepted page responses into one row per dataset row."""
    return decode_accepted(accepted_pages(pages))


# ----------------------------------------------------------------- audits

def _bits(n: str) -> str:
    """SQL: ceil(log2(n)) for n >= 2 using exact integer arithmetic."""
    return f"length(bin({n} - 1))"


def request_page_stats(pages: DataFrame) -> DataFrame:
    """Per request_id: the figures of its page sequence (used by several reports).

    Columns: request_id, domain, dataset_id, page_limit, pages, data_rows,
    failed_fetches, repeated_deliveries, gaps, short_pages, has_end, complete,
    first_fetch_at, last_fetch_at, min_empty_offset, max_nonempty_offset.
    """
    return page_stats(pages, accepted_counts(pages))


def page_stats(pages: DataFrame, accepted: DataFrame) -> DataFrame:
    """``request_page_stats`` from responses and, without bodies, those that count (see ``accepted_counts``)."""
    deliveries = distinct_pages(pages.select("page_id", "request_id", "domain", "dataset_id",
                                             "page_limit", "http_status"))
    basic = deliveries.groupBy("request_id").agg(
        F.first("domain").alias("domain"), F.first("dataset_id").alias("dataset_id"),
        F.max("page_limit").alias("page_limit"),
        F.sum(F.col("copies") - 1).alias("repeated_deliveries"),
        F.count(F.when(F.col("http_status") != 200, True)).alias("failed_fetches"),
    )
    acc = accepted.select("request_id", "page_offset", "page_limit", "fetched_at", "n_rows")
    nonempty = F.col("n_rows") > 0
    stats = acc.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("n_rows").alias("data_rows"),
        F.max(F.col("n_rows") == 0).alias("has_end"),
        F.max("page_offset").alias("max_offset"),
        F.min(F.when(~nonempty, F.col("page_offset"))).alias("min_empty_offset"),
        F.max(F.when(nonempty, F.col("page_offset"))).alias("max_nonempty_offset"),
        F.max(F.when(nonempty, F.struct("page_offset", "n_rows"))).alias("_last"),
        F.count(F.when(nonempty & (F.col("n_rows") < F.col("page_limit")), True)).alias("_short"),
        F.min("fetched_at").alias("first_fetch_at"),
        F.max("fetched_at").alias("last_fetch_at"),
    )
    out = basic.join(stats, on="request_id", how="left")
    L = F.col("page_limit")
    out = out.withColumn("pages", F.coalesce("pages", F.lit(0)).cast("long")) \
        .withColumn("data_rows", F.coalesce("data_rows", F.lit(0)).cast("long")) \
        .withColumn("has_end", F.coalesce("has_end", F.lit(False))) \
        .withColumn("gaps", F.when(F.col("max_offset").isNull(), F.lit(0))
                    .otherwise(F.floor(F.col("max_offset") / L) + 1 - F.col("pages")).cast("long")) \
        .withColumn("short_pages", F.coalesce(
            F.col("_short") - F.when(F.col("_last.n_rows") < L, 1).otherwise(0), F.lit(0)).cast("long"))
    complete = (F.col("has_end")
                & (F.col("max_nonempty_offset").isNull()
                   | (F.col("min_empty_offset") > F.col("max_nonempty_offset")))
                & (F.col("gaps") == 0) & (F.col("short_pages") == 0))
    return out.withColumn("complete", complete).drop("_last", "_short", "max_offset")


def page_sequence_audit(pages: DataFrame) -> DataFrame:
    """Gaps, short pages, retries, repeated deliveries and completion per request."""
    return request_page_stats(pages).select(
        "request_id", "dataset_id", "page_limit", "pages", "data_rows", "failed_fetches",
        F.col("repeated_deliveries").cast("long").alias("repeated_deliveries"),
        "gaps", "short_pages", "has_end", "complete")


def chosen_requests(pages: DataFrame) -> DataFrame:
    """Per (domain, dataset_id) its latest complete request and that crawl's row count.

    The latest complete request has the greatest last accepted fetched_at, ties
    going to the greatest request_id.
    """
    return latest_complete(request_page_stats(pages))


def latest_complete(stats: DataFrame) -> DataFrame:
    """``chosen_requests`` from the page statistics of requests."""
    done = stats.where("complete").select("domain", "dataset_id", "request_id", "data_rows", "last_fetch_at")
    latest = latest_by(done, ["domain", "dataset_id"], ["last_fetch_at", "request_id"], ["data_rows"])
    return latest.select("domain", "dataset_id", "request_id",
                         F.col("data_rows").alias("row_count"), F.col("last_fetch_at").alias("crawled_at"))


def dataset_row_counts(pages: DataFrame) -> DataFrame:
    """Each dataset's row count from its latest complete crawl."""
    return chosen_requests(pages)


def resume_requests(pages: DataFrame) -> DataFrame:
    """Whether each request's crawl finished, and the offset to resume it at."""
    acc = saved_counts(pages)
    base = pages.groupBy("request_id").agg(F.first("dataset_id").alias("dataset_id"),
                                          F.max("page_limit").alias("page_limit"))
    return resume_from(acc, base)


def resume_from(acc: DataFrame, base: DataFrame) -> DataFrame:
    """Resume state from accepted pages (request_id, page_offset, page_limit, n_rows).

    ``base`` lists every request (request_id, dataset_id, page_limit). The
    resume offset is the smallest multiple of the page limit without an
    accepted page. It is found with an anti-join of page numbers against their
    successors on (request_id, number), which spreads any request over many
    tasks instead of walking its sequence in one task.
    """
    acc = acc.withColumn("i", F.floor(F.col("page_offset") / F.col("page_limit")).cast("long"))
    succ = acc.select("request_id", (F.col("i") - 1).alias("i"))
    last_of_run = acc.join(succ, on=["request_id", "i"], how="left_anti")
    first_missing = last_of_run.groupBy("request_id").agg(F.min(F.col("i") + 1).alias("run_end"))
    nonempty = F.col("n_rows") > 0
    stats = acc.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("done"),
        F.max(F.col("i") == 0).alias("has_zero"),
        F.min(F.when(~nonempty, F.col("i"))).alias("first_empty"),
    )
    below_empty = acc.join(stats.select("request_id", "first_empty"), on="request_id") \
        .where(nonempty & (F.col("i") < F.col("first_empty"))) \
        .groupBy("request_id").agg(F.count(F.lit(1)).alias("nonempty_below"))
    out = (base.join(stats, "request_id", "left").join(first_missing, "request_id", "left")
           .join(below_empty, "request_id", "left"))
    complete = F.coalesce(
        F.col("first_empty").isNotNull()
        & (F.coalesce("nonempty_below", F.lit(0)) == F.col("first_empty")), F.lit(False))
    mex = F.when(F.coalesce("has_zero", F.lit(False)), F.col("run_end")).otherwise(F.lit(0))
    return out.select(
        "request_id", "dataset_id", "page_limit",
        F.when(complete, F.col("done")).otherwise(mex).cast("long").alias("pages_done"),
        F.when(complete, F.lit(None)).otherwise(mex * F.col("page_limit")).cast("long").alias("next_offset"),
        complete.alias("complete"),
    )


def find_dataset_end(pages: DataFrame) -> DataFrame:
    """Where each dataset ends, as a doubling-then-bisecting probe would find it.

    The accepted pages of each request stand in for the portal. ``found`` holds
    when the first empty page follows an unbroken run of full pages (the last
    one may be short); ``probes`` is the number of probes the doubling search
    (offsets 0, L, 2L, 4L, ...) and the bisection that follows make, which grows
    with the logarithm of the page count.
    """
    acc = saved_counts(pages)
    acc = acc.withColumn("i", F.floor(F.col("page_offset") / F.col("page_limit")).cast("long"))
    nonempty = F.col("n_rows") > 0
    first_empty = acc.groupBy("request_id").agg(F.min(F.when(~nonempty, F.col("i"))).alias("e"))
    # first index with no rows at all (empty or unanswered): bounds the search
    succ = acc.where(nonempty).select("request_id", (F.col("i") - 1).alias("i"))
    run = (acc.where(nonempty).join(succ, ["request_id", "i"], "left_anti")
           .groupBy("request_id").agg(F.min(F.col("i") + 1).alias("run_end")))
    has_zero = acc.where(nonempty & (F.col("i") == 0)).select("request_id").distinct() \
        .withColumn("zero", F.lit(True))
    below = acc.join(first_empty, "request_id").where(F.col("i") < F.col("e")).groupBy("request_id").agg(
        F.count(F.when(nonempty, True)).alias("nonempty_below"),
        F.count(F.when(nonempty & (F.col("n_rows") < F.col("page_limit"))
                       & (F.col("i") < F.col("e") - 1), True)).alias("short_below"),
        F.sum("n_rows").alias("rows_below"))
    base = pages.groupBy("request_id").agg(F.first("dataset_id").alias("dataset_id"),
                                          F.max("page_limit").alias("page_limit"))
    out = (base.join(first_empty, "request_id", "left").join(run, "request_id", "left")
           .join(has_zero, "request_id", "left").join(below, "request_id", "left"))
    found = F.coalesce(
        F.col("e").isNotNull() & (F.coalesce("nonempty_below", F.lit(0)) == F.col("e"))
        & (F.coalesce("short_below", F.lit(0)) == 0), F.lit(False))
    n = F.when(F.coalesce("zero", F.lit(False)), F.col("run_end")).otherwise(F.lit(0))
    out = out.withColumn("n", n)
    m = F.when(F.col("n") <= 1, F.lit(0)).otherwise(F.expr(_bits("n")))
    probes = F.when(F.col("n") == 0, F.lit(1)).otherwise(2 + m + F.greatest(m - 1, F.lit(0)))
    return out.select(
        "request_id", "dataset_id", "page_limit", found.alias("found"),
        F.when(found, F.col("e") * F.col("page_limit")).cast("long").alias("end_offset"),
        F.when(found, F.coalesce("rows_below", F.lit(0))).cast("long").alias("row_count"),
        probes.cast("int").alias("probes"),
    )


# ------------------------------------------------------------- health reports

def crawl_consistency(pages: DataFrame) -> DataFrame:
    """Page offsets fetched more than once with different bodies."""
    # bodies are hashed where they sit; only the hash is shuffled
    ok = distinct_pages(pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())
                        .select("page_id", "domain", "dataset_id", "page_limit", "page_offset",
                                "fetched_at", F.sha2("body", 256).alias("body_hash")))
    g = ok.groupBy("domain", "dataset_id", "page_limit", "page_offset").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct("body_hash").alias("versions"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))
    return g.where(F.col("versions") >= 2)


def fetch_errors(pages: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Failed portal fetches by portal, kind and status."""
    p = distinct_pages(pages.select("page_id", "domain", "dataset_id", "http_status", "fetched_at")) \
        .select("domain", F.lit("page").alias("kind"), "http_status", "dataset_id", "fetched_at")
    d = descriptors.select("domain", F.lit("descriptor").alias("kind"), "http_status", "dataset_id",
                           "fetched_at")
    both = p.unionByName(d).where(F.col("http_status") != 200)
    return both.groupBy("domain", "kind", "http_status").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("dataset_id").alias("datasets"),
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))


def portal_load_hourly(pages: DataFrame) -> DataFrame:
    """Fetches, failures and bytes received per portal and hour of fetch."""
    # byte lengths are taken where bodies sit; bodies are never shuffled
    p = distinct_pages(pages.select("page_id", "domain", "dataset_id", "http_status", "fetched_at",
                                    F.octet_length("body").alias("body_bytes")))
    return hourly_load(p)


def hourly_load(distinct: DataFrame) -> DataFrame:
    """Hourly load of page_id-distinct responses with their ``body_bytes``."""
    return distinct.groupBy("domain", hour_start("fetched_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("http_status") != 200, True)).alias("failed"),
        F.coalesce(F.sum("body_bytes"), F.lit(0)).cast("long").alias("body_bytes"),
        F.countDistinct("dataset_id").alias("datasets"))


def late_pages(pages: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Page responses that reached the lake more than an hour after being fetched."""
    lag = F.expr("timestampdiff(SECOND, fetched_at, received_at)")
    p = pages.select("page_id", "domain", "dataset_id", "fetched_at", "received_at") \
        .where(F.expr("timestampdiff(MICROSECOND, fetched_at, received_at)") > threshold_seconds * 1_000_000)
    p = p.dropDuplicates(["page_id"])
    return p.withColumn("lag_seconds", lag)


# Reference SQL (DuckDB) for the page health reports over portal_pages and
# dataset_descriptors; tests compare the jobs with it.
LATE_PAGES_SQL = """
SELECT DISTINCT page_id, domain, dataset_id, fetched_at, received_at,
       (epoch_us(received_at) - epoch_us(fetched_at)) // 1000000 AS lag_seconds
FROM portal_pages
WHERE epoch_us(received_at) - epoch_us(fetched_at) > CAST(3600000000 AS BIGINT)
"""

PORTAL_LOAD_HOURLY_SQL = """
WITH p AS (SELECT DISTINCT ON (page_id) * FROM portal_pages)
SELECT domain, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
       count(*) FILTER (WHERE http_status <> 200) AS failed,
       CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes,
       count(DISTINCT dataset_id) AS datasets
FROM p GROUP BY 1, 2
"""

FETCH_ERRORS_SQL = """
WITH f AS (
  SELECT domain, 'page' AS kind, http_status, dataset_id, fetched_at
  FROM (SELECT DISTINCT ON (page_id) * FROM portal_pages)
  UNION ALL
  SELECT domain, 'descriptor' AS kind, http_status, dataset_id, fetched_at FROM dataset_descriptors)
SELECT domain, kind, http_status, count(*) AS failures, count(DISTINCT dataset_id) AS datasets,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM f WHERE http_status <> 200 GROUP BY 1, 2, 3
"""

CRAWL_CONSISTENCY_SQL = """
WITH p AS (SELECT DISTINCT ON (page_id) * FROM portal_pages WHERE http_status = 200 AND body IS NOT NULL)
SELECT domain, dataset_id, page_limit, page_offset, count(*) AS fetches, count(DISTINCT body) AS versions,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM p GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT body) >= 2
"""
