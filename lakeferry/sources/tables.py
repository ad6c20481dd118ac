"""Readers for the crawl log tables kept as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class CrawlTables:
    """The crawl log of one lake: portals, requests, descriptor fetches,
    page responses, the stage area listing, the catalog records and the inventory
    of the lake's objects.

    Each attribute reads its table lazily, so a job only scans what it uses and
    Spark prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def portals(self) -> DataFrame:
        return self._read("portals")

    @property
    def ingest_requests(self) -> DataFrame:
        return self._read("ingest_requests")

    @property
    def dataset_descriptors(self) -> DataFrame:
        return self._read("dataset_descriptors")

    @property
    def portal_pages(self) -> DataFrame:
        return self._read("portal_pages")

    @property
    def staged_files(self) -> DataFrame:
        return self._read("staged_files")

    @property
    def catalog_entries(self) -> DataFrame:
        return self._read("catalog_entries")

    @property
    def lake_files(self) -> DataFrame:
        return self._read("lake_files")
