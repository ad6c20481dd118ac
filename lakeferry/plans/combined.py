"""Combined tables: datasets with the same columns, from all portals, as one table."""

from __future__ import annotations

import hashlib
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.paths import quote_identifier
from lakeferry.operators.pages import chosen_requests
from lakeferry.plans import publish, typed_tables


def common_columns(tables: list[typed_tables.Columns]) -> typed_tables.Columns:
    """The columns that fit tables with the same column names, sorted by the names' UTF-8 bytes.

    Where types differ, a column is DOUBLE if all of them are numbers, else STRING.
    """
    kinds: dict[str, set[str]] = {}
    for columns in tables:
        for name, kind in columns:
            kinds.setdefault(name, set()).add(kind)
    return tuple((name, found.pop() if len(found) == 1 else "DOUBLE" if found == {"BIGINT", "DOUBLE"} else "STRING")
                 for name, found in sorted(kinds.items(), key=lambda item: item[0].encode()))


def combined_tables(spark: SparkSession, pages: DataFrame, descriptors: DataFrame, lake_root: str) -> DataFrame:
    """Publish one table for every set of column names, from the latest complete crawl of each dataset.

    Every row names its portal and dataset. A dataset with a value that does not fit its table's types is left out whole.
    Returns one row per table: ddl, datasets, rejected and row_count.
    """
    rows = chosen_requests(pages).join(typed_tables.table_columns(descriptors), ["domain", "dataset_id"]).collect()
    groups: dict[frozenset, list[typed_tables.Crawl]] = {}
    for row in rows:  # one small row per dataset
        crawl = typed_tables.as_crawl(row, "")
        groups.setdefault(frozenset(name for name, _ in crawl.columns), []).append(crawl)
    tables = {}
    for crawls in groups.values():
        columns = common_columns([crawl.columns for crawl in crawls])
        tables[columns] = [typed_tables.Crawl(crawl.domain, crawl.dataset_id, crawl.request_id, columns, "") for crawl in crawls]
    written = typed_tables.write_crawls(spark, pages, [crawl for crawls in tables.values() for crawl in crawls],
                                        f"{lake_root}/crawls-{uuid.uuid4().hex[:12]}") if tables else {}

    def combine(table: tuple[typed_tables.Columns, list[typed_tables.Crawl]]) -> tuple[str, int, int, int]:
        columns, crawls = table
        names = [name for name, _ in columns]
        request, portal, dataset = (publish.free_name(name, names) for name in ("request", "portal", "dataset"))
        schema = publish.table_schema([(portal, "STRING"), (dataset, "STRING"), *columns])
        ddl = ", ".join(f"{quote_identifier(name)} {kind}" for name, kind in columns)
        sound = [crawl for crawl in crawls if not written[crawl.request_id].bad_rows]
        filled = [crawl for crawl in sound if written[crawl.request_id].rows]
        rows = spark.createDataFrame([], schema)
        if filled:
            folders = [written[crawl.request_id].folder for crawl in filled]
            origin = spark.createDataFrame([(crawl.request_id, crawl.domain, crawl.dataset_id) for crawl in filled],
                                           f"{request} long, {portal} string, {dataset} string")
            typed = (spark.read.schema(publish.table_schema([*columns, (request, "BIGINT")]))
                     .option("basePath", os.path.dirname(os.path.dirname(folders[0]))).parquet(*folders))
            rows = typed.join(origin, request).select(*[quote_identifier(field.name) for field in schema])
        count = publish.publish_table(rows, f"{lake_root}/combined/{hashlib.sha256(ddl.encode()).hexdigest()[:16]}")
        return ddl, len(sound), len(crawls) - len(sound), count

    with ThreadPoolExecutor(typed_tables.JOBS) as pool:
        return spark.createDataFrame(list(pool.map(combine, tables.items())), "ddl string, datasets long, rejected long, row_count long")
