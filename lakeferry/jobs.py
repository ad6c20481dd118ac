"""Jobs over a lake's crawl log folder.

Each job takes a session and the folder holding the crawl log tables
(``portals``, ``ingest_requests``, ``dataset_descriptors``, ``portal_pages``,
``staged_files``, ``catalog_entries``, ``lake_files``, one Parquet table each) and returns a
DataFrame. Jobs that write (staging, publishing, registering) take their output
locations from the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.time import ntz_literal
from lakeferry.operators import catalog as cat
from lakeferry.operators import descriptors as desc
from lakeferry.operators import lake
from lakeferry.operators import pages as pg
from lakeferry.operators import reports as rep
from lakeferry.operators import requests as req
from lakeferry.operators import staged as stg
from lakeferry.sources.tables import CrawlTables

# The run time stamped on catalog records by the registering jobs when the
# caller gives none: the end of the crawl window the logs cover.
DEFAULT_RUN_TIME = dt.datetime(2026, 7, 1, 0, 0, 0)


def _t(spark: SparkSession, base_dir: str) -> CrawlTables:
    return CrawlTables(spark, base_dir)


# ------------------------------------------------------------ descriptors

def fetch_latest_descriptors(spark: SparkSession, base_dir: str) -> DataFrame:
    return desc.latest_good_descriptors(_t(spark, base_dir).dataset_descriptors)


def descriptor_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return desc.descriptor_fields(_t(spark, base_dir).dataset_descriptors)


def descriptor_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return desc.descriptor_contacts(_t(spark, base_dir).dataset_descriptors)


def descriptor_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return desc.descriptor_validation(_t(spark, base_dir).dataset_descriptors)


def column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return desc.column_types(_t(spark, base_dir).dataset_descriptors)


def integer_profile_descriptor(spark: SparkSession, base_dir: str) -> DataFrame:
    return desc.integer_profile_descriptor(_t(spark, base_dir).dataset_descriptors)


def dataset_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    return desc.dataset_schemas(_t(spark, base_dir).dataset_descriptors)


def cast_expressions(spark: SparkSession, base_dir: str) -> DataFrame:
    return desc.cast_expressions(_t(spark, base_dir).dataset_descriptors)


def type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return desc.type_mix(_t(spark, base_dir).dataset_descriptors)


def license_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return desc.license_breakdown(_t(spark, base_dir).dataset_descriptors)


def tag_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    return desc.tag_facets(_t(spark, base_dir).dataset_descriptors)


def lake_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return desc.lake_locations(_t(spark, base_dir).dataset_descriptors)


def catalog_entry_build(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return desc.catalog_entry_build(t.dataset_descriptors, t.portals)


def descriptor_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return desc.descriptor_versions(_t(spark, base_dir).dataset_descriptors)


def descriptor_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return desc.descriptor_changes(_t(spark, base_dir).dataset_descriptors)


# ------------------------------------------------------------------ requests

def request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return req.request_validation(t.ingest_requests, t.portals).drop("requested_at")


def latest_request_per_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return req.latest_request_per_dataset(t.ingest_requests, t.portals)


def page_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return req.page_plan(t.ingest_requests, t.portals, t.portal_pages)


def request_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return req.request_backlog(t.ingest_requests, t.portals, t.portal_pages)


def request_turnaround(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return req.request_turnaround(t.ingest_requests, t.portal_pages)


# --------------------------------------------------------------------- pages

def decode_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.decode_pages(_t(spark, base_dir).portal_pages)


def page_sequence_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.page_sequence_audit(_t(spark, base_dir).portal_pages)


def dataset_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.dataset_row_counts(_t(spark, base_dir).portal_pages)


def resume_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.resume_requests(_t(spark, base_dir).portal_pages)


def find_dataset_end(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.find_dataset_end(_t(spark, base_dir).portal_pages)


def crawl_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.crawl_consistency(_t(spark, base_dir).portal_pages)


def fetch_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return pg.fetch_errors(t.portal_pages, t.dataset_descriptors)


def portal_load_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.portal_load_hourly(_t(spark, base_dir).portal_pages)


def late_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.late_pages(_t(spark, base_dir).portal_pages)


def page_field_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rep.page_field_coverage(t.portal_pages, t.dataset_descriptors)


def crawl_snapshot_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rep.crawl_snapshot_check(t.portal_pages, t.dataset_descriptors)


def freshness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rep.freshness_report(t.dataset_descriptors, t.portal_pages)


# ------------------------------------------------------------------- catalog

def catalog_current(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.catalog_current(_t(spark, base_dir).catalog_entries)


def catalog_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.catalog_duplicates(_t(spark, base_dir).catalog_entries)


def catalog_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return cat.catalog_orphans(t.catalog_entries, t.dataset_descriptors)


def refresh_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return cat.refresh_candidates(t.dataset_descriptors, t.catalog_entries, t.portals)


# --------------------------------------------------------------- stage area

def staged_file_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg.staged_file_list(_t(spark, base_dir).staged_files)


def invalid_staged_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg.invalid_staged_files(_t(spark, base_dir).staged_files)


def header_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg.header_groups(_t(spark, base_dir).staged_files)


def header_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg.header_mismatches(_t(spark, base_dir).staged_files)


def cast_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg.cast_failures(_t(spark, base_dir).staged_files)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg.null_profile(_t(spark, base_dir).staged_files)


def integer_profile_data(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg.integer_profile_data(_t(spark, base_dir).staged_files)


def numeric_column_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg.numeric_column_ranges(_t(spark, base_dir).staged_files)


def column_top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg.column_top_values(_t(spark, base_dir).staged_files)


def stage_layout_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg.stage_layout_check(_t(spark, base_dir).staged_files)


def read_saved_descriptors(spark: SparkSession, base_dir: str) -> DataFrame:
    return stg.read_saved_descriptors(_t(spark, base_dir).staged_files)


def largest_staged_dataset(listing: DataFrame) -> str | None:
    """The stage folder with the most accepted CSV bytes (ties: smallest id)."""
    acc = stg.accepted_files(listing).groupBy("dataset_id").agg(F.sum("length").alias("bytes"))
    row = acc.orderBy(F.col("bytes").desc(), F.col("dataset_id")).select("dataset_id").first()
    return row["dataset_id"] if row else None


def typed_csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest staged dataset read as a table typed by its descriptor."""
    listing = _t(spark, base_dir).staged_files
    return stg.typed_csv_scan(listing, largest_staged_dataset(listing))


def union_staged_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest staged dataset's parts concatenated by header name, as text."""
    listing = _t(spark, base_dir).staged_files
    return stg.union_by_name(listing, largest_staged_dataset(listing))


# ----------------------------------------------------------- copy & catalog

def stage_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the data pages of each dataset's newest valid request; one row per part."""
    from lakeferry.plans import ingest
    return ingest.stage_pages(spark, _t(spark, base_dir), ingest.fresh_lake(spark))


def publish_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every staged folder of the stage area listing as a typed table."""
    from lakeferry.plans import copy, ingest
    t = _t(spark, base_dir)
    return copy.publish_staged(spark, t.staged_files, t.dataset_descriptors, ingest.fresh_lake(spark))


def ingest_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole copy for every requested dataset, with one summary row each."""
    from lakeferry.plans import ingest
    return ingest.ingest_datasets(spark, _t(spark, base_dir), ingest.fresh_lake(spark),
                                  run_time=DEFAULT_RUN_TIME)


def publish_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every complete crawl of every dataset as a version of its table; one row per version."""
    from lakeferry.plans import ingest, typed_tables
    t = _t(spark, base_dir)
    return typed_tables.publish_versions(spark, t.portal_pages, t.dataset_descriptors, ingest.fresh_lake(spark))


def combined_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish datasets with the same columns, from all portals, as one table; one row per table."""
    from lakeferry.plans import combined, ingest
    t = _t(spark, base_dir)
    return combined.combined_tables(spark, t.portal_pages, t.dataset_descriptors, ingest.fresh_lake(spark))


def published_table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish each dataset's latest complete crawl and query the largest table with SQL."""
    from lakeferry.plans import ingest
    return ingest.published_table_scan(spark, _t(spark, base_dir), ingest.fresh_lake(spark))


def publish_empty_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish datasets whose complete crawl has no rows as empty typed tables."""
    from lakeferry.plans import ingest
    return ingest.publish_empty_datasets(spark, _t(spark, base_dir), ingest.fresh_lake(spark))


def save_descriptors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save each latest good descriptor as a document in the stage area."""
    from lakeferry.plans import ingest
    return ingest.save_descriptors(spark, _t(spark, base_dir), ingest.fresh_lake(spark))


def register_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append one catalog record per dataset with a valid descriptor; return the appended records."""
    from lakeferry.plans import copy, ingest
    t = _t(spark, base_dir)
    catalog_dir = f"{ingest.fresh_lake(spark)}/catalog"
    copy.seed_catalog(t.catalog_entries, catalog_dir)
    built = desc.catalog_entry_build(t.dataset_descriptors, t.portals)
    table = copy.append_catalog_records(spark, catalog_dir, built, DEFAULT_RUN_TIME)
    at = ntz_literal(DEFAULT_RUN_TIME)
    return table.where(F.col("registered_at") == at).select(*copy.ENTRY_FIELDS, "registered_at")


def catalog_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert freshly built records into the catalog's current view and write it."""
    from lakeferry.plans import ingest
    t = _t(spark, base_dir)
    merged = cat.merge_current(cat.catalog_current(t.catalog_entries),
                               desc.catalog_entry_build(t.dataset_descriptors, t.portals), DEFAULT_RUN_TIME)
    out_dir = f"{ingest.fresh_lake(spark)}/catalog-current"
    merged.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


# ------------------------------------------------------------ lake upkeep

def table_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lake.table_manifest(t.lake_files, t.catalog_entries)


def stage_gc_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lake.stage_gc_candidates(t.lake_files, t.catalog_entries)


def compaction_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lake.compaction_plan(t.lake_files, t.catalog_entries)


def copy_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return lake.copy_reconciliation(t.lake_files, t.catalog_entries, t.portal_pages)


# ------------------------------------------------------- profiles & models

def portal_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rep.portal_inventory(t.portals, t.dataset_descriptors, t.portal_pages, t.staged_files,
                                t.catalog_entries)


def column_cardinality_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    from lakeferry.operators import profiles
    return profiles.column_cardinality_approx(_t(spark, base_dir).portal_pages)


def approx_top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    from lakeferry.operators import profiles
    return profiles.approx_top_values(_t(spark, base_dir).portal_pages)


def numeric_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    from lakeferry.operators import profiles
    t = _t(spark, base_dir)
    return profiles.numeric_quantiles_approx(t.portal_pages, t.dataset_descriptors)


def category_suggestion(spark: SparkSession, base_dir: str) -> DataFrame:
    from lakeferry.operators import classify
    return classify.category_suggestion(_t(spark, base_dir).dataset_descriptors)


# ---------------------------------------------------------------- streaming

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    from lakeferry.session import fresh_dir
    root = fresh_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_decode_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode the page log as a stream and return the decoded table it keeps."""
    from lakeferry.streaming import jobs as sj
    out, ck = _stream_dirs(spark, "stream-decode")
    sj.run_decode_pages(sj.table_stream(spark, base_dir, "portal_pages"), out, ck)
    return sj.decoded_view(spark, out)


def stream_hourly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly portal load kept up to date from the page stream."""
    from lakeferry.streaming import jobs as sj
    out, ck = _stream_dirs(spark, "stream-hourly")
    sj.run_hourly_load(sj.table_stream(spark, base_dir, "portal_pages"), out, ck)
    return sj.hourly_view(spark, out)


def stream_catalog_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog's current view kept in step with the descriptor fetch stream."""
    from lakeferry.streaming import jobs as sj
    out, ck = _stream_dirs(spark, "stream-catalog")
    sj.run_catalog_upsert(sj.table_stream(spark, base_dir, "dataset_descriptors"), out, ck)
    return sj.catalog_view(spark, out, _t(spark, base_dir).portals)


def stream_crawl_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's resume state tracked from the page stream."""
    from lakeferry.streaming import jobs as sj
    out, ck = _stream_dirs(spark, "stream-progress")
    sj.run_crawl_progress(sj.table_stream(spark, base_dir, "portal_pages"), out, ck)
    return sj.progress_view(spark, out)


def stream_publish_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables published from the page stream whenever a crawl is complete; one row per dataset."""
    from lakeferry.streaming import jobs as sj
    from lakeferry.streaming import publish
    lake, ck = _stream_dirs(spark, "stream-publish")
    publish.run_publish_datasets(sj.table_stream(spark, base_dir, "portal_pages"), _t(spark, base_dir).dataset_descriptors, lake, ck)
    return publish.published_view(spark, lake)
