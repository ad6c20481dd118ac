"""Reports that combine the page log with the descriptor log and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.json import json_long
from lakeferry.functions.ranking import next_non_null_within
from lakeferry.operators import descriptors as desc
from lakeferry.operators.pages import accepted_pages, chosen_requests, decode_accepted


def chosen_rows(pages: DataFrame) -> DataFrame:
    """Decoded rows of each dataset's latest complete crawl, with its domain.

    Accepted pages are narrowed to the chosen requests before anything is
    decoded.
    """
    chosen = chosen_requests(pages).select("request_id", "domain")
    return decode_accepted(accepted_pages(pages).drop("domain").join(chosen, on="request_id"), carry=("domain",))


def page_field_coverage(pages: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Fields the pages carry against the fields the latest descriptor declares."""
    rows = chosen_rows(pages)
    present = (rows.select("domain", "dataset_id", F.explode("fields").alias("field_name", "v"))
               .groupBy("domain", "dataset_id", "field_name")
               .agg(F.count("v").alias("rows_with_value")))
    declared = (desc.column_types(descriptors).where(F.col("field_name").isNotNull())
                .select("domain", "dataset_id", "field_name").distinct()
                .withColumn("declared", F.lit(True)))
    both = (chosen_requests(pages).select("domain", "dataset_id")
            .join(desc.latest_good_descriptors(descriptors).select("domain", "dataset_id"),
                  on=["domain", "dataset_id"]))
    out = present.join(declared, on=["domain", "dataset_id", "field_name"], how="full")
    out = out.join(both, on=["domain", "dataset_id"], how="left_semi")
    declared_col = F.coalesce("declared", F.lit(False))
    rwv = F.coalesce("rows_with_value", F.lit(0)).cast("long")
    status = (F.when(~declared_col, "not_declared").when(rwv == 0, "never_present").otherwise("ok"))
    return out.select("domain", "dataset_id", "field_name", declared_col.alias("declared"),
                      rwv.alias("rows_with_value"), status.alias("status"))


def crawl_snapshot_check(pages: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Whether each crawl saw one version of its dataset.

    ``updated_before`` comes from the latest good descriptor fetch made by the
    request; ``updated_after`` from the first good fetch of the dataset after
    the request's last page. The "first fetch after" is an as-of lookup: request
    and fetch events of a dataset are ordered in time and each request takes the
    next fetch event (``next_non_null_within``, range-partitioned so a busy
    dataset is split over tasks); no request is paired with every fetch.
    """
    good = desc.good_fetches(descriptors).select(
        "domain", "dataset_id", "request_id", "fetch_id", "fetched_at",
        F.expr(json_long(desc.DOC, "$.rowsUpdatedAt")).alias("rows_updated"))
    reqs = pages.groupBy("request_id").agg(
        F.first("domain").alias("domain"), F.first("dataset_id").alias("dataset_id"),
        F.max("fetched_at").alias("last_page_at"))
    own = (good.where(F.col("request_id").isNotNull())
           .groupBy("request_id")
           .agg(F.max(F.struct("fetched_at", (-F.col("fetch_id")).alias("neg_id"), "rows_updated"))
                .alias("b"))
           .select("request_id", F.col("b.rows_updated").alias("updated_before")))
    r = reqs.join(own, on="request_id")
    events = (good.select("domain", "dataset_id", F.col("fetched_at").alias("t"), F.lit(0).alias("kind"),
                          F.col("fetch_id").alias("tie"), F.lit(None).cast("long").alias("request_id"),
                          F.struct("fetch_id", "rows_updated").alias("fetch"))
              .unionByName(r.select("domain", "dataset_id", F.col("last_page_at").alias("t"),
                                    F.lit(1).alias("kind"), F.col("request_id").alias("tie"),
                                    "request_id", F.lit(None).cast("struct<fetch_id:bigint,rows_updated:bigint>")
                                    .alias("fetch"))))
    nxt = next_non_null_within(events, ["domain", "dataset_id"], ["t", "kind", "tie"], "fetch",
                               "next_fetch").where("kind = 1")
    out = r.join(nxt.select("request_id", F.col("next_fetch.rows_updated").alias("updated_after"),
                            F.col("next_fetch").isNotNull().alias("has_after")), on="request_id")
    consistent = F.when(F.col("updated_after").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("updated_before").eqNullSafe(F.col("updated_after")))
    return out.select("request_id", "dataset_id", "updated_before", "updated_after",
                      consistent.alias("consistent"))


def freshness_report(descriptors: DataFrame, pages: DataFrame) -> DataFrame:
    """How far each dataset's lake copy lags behind the portal's last data update."""
    d = desc.with_document(desc.latest_good_descriptors(descriptors)).select(
        "domain", "dataset_id",
        desc.epoch_to_utc(F.expr(json_long(desc.DOC, "$.rowsUpdatedAt"))).alias("rows_updated_at"))
    c = chosen_requests(pages).select("domain", "dataset_id", "crawled_at")
    out = d.join(c, on=["domain", "dataset_id"], how="left")
    stale = F.when(F.col("rows_updated_at").isNull() | F.col("crawled_at").isNull(),
                   F.lit(None).cast("boolean")).otherwise(F.col("rows_updated_at") > F.col("crawled_at"))
    lag = F.when(stale, F.expr("timestampdiff(HOUR, crawled_at, rows_updated_at)"))
    return out.select("domain", "dataset_id", "rows_updated_at", "crawled_at", stale.alias("stale"),
                      lag.cast("long").alias("lag_hours"))


def portal_inventory(portals: DataFrame, descriptors: DataFrame, pages: DataFrame,
                     listing: DataFrame, entries: DataFrame) -> DataFrame:
    """Per portal: datasets described, columns, datasets crawled, staged and registered."""
    from lakeferry.functions import paths
    from lakeferry.operators.catalog import catalog_current

    fields = desc.descriptor_fields(descriptors)
    described = fields.groupBy("domain").agg(
        F.countDistinct("dataset_id").alias("described"),
        F.coalesce(F.sum("column_count"), F.lit(0)).cast("long").alias("columns"))
    crawled = pages.groupBy("domain").agg(F.countDistinct("dataset_id").alias("crawled"))
    folders = listing.select(paths.stage_folder_of(F.col("path")).alias("dataset_id")).distinct() \
        .where(F.col("dataset_id") != "")
    fetched = descriptors.select("domain", "dataset_id").distinct()
    staged = folders.join(fetched, "dataset_id").groupBy("domain").agg(
        F.countDistinct("dataset_id").alias("staged"))
    registered = (catalog_current(entries)
                  .select(F.regexp_extract("table_path", r"/delta/([^/]+)/", 1).alias("domain"))
                  .groupBy("domain").agg(F.count(F.lit(1)).alias("registered")))
    out = portals.select("portal_id", "domain")
    for part in (described, crawled, staged, registered):
        out = out.join(part, "domain", "left")
    return out.select("portal_id", "domain",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ("described", "columns", "crawled", "staged", "registered")])
