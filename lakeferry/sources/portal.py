"""The paged portal source: a Spark data source with one partition per page.

A portal serves a dataset in pages of ``page_size`` rows at offsets 0,
page_size, 2*page_size, ... as a JSON array of records or as CSV text with a
header. Spark needs its partitions up front, so the source first looks for the
end of the dataset, with a number of requests that grows with the logarithm of
its pages; each task then fetches and decodes its own page, so pages are
fetched in parallel. ``start_offset`` lets a stopped read go on where it ended.

Two transports:

- files: ``path`` points at a folder whose files each hold one page body, in
  Spark's partition layout ``.../page_offset={n}/...`` (as written by
  ``DataFrameWriter.partitionBy("page_offset").text``);
- http: ``domain`` and ``dataset_id`` name a live portal. Each request asks for
  a stable order so pages do not overlap. The app token is sent as a header and
  never logged.

Rows come out as ``page_offset BIGINT, row_index INT, fields MAP<STRING,
STRING>`` with the same value rules as ``decode_pages``: every record is kept,
including the first of each page, and a record keeps exactly its own fields.

Usage::

    spark.dataSource.register(PortalPagesSource)
    df = (spark.read.format("portal_pages").option("path", folder)
          .option("format", "csv").load())
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from lakeferry.functions.csv_text import csv_reader
from lakeferry.sources.client import HttpPortal, Portal, ask, first_empty, page_files
from lakeferry.sources.files import open_store

SCHEMA = "page_offset bigint, row_index int, fields map<string,string>"


class _Num(str):
    """A JSON number kept as the text it was written with."""


def _compact(value) -> str:
    if isinstance(value, _Num):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(v) for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_compact(v) for v in value) + "]"
    return json.dumps(value, ensure_ascii=False)


def _text_value(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str) and not isinstance(value, _Num):
        return value
    return _compact(value)


def decode_json_page(body: str) -> list[dict]:
    records = json.loads(body, parse_float=_Num, parse_int=_Num)
    return [{k: _text_value(v) for k, v in rec.items()} if isinstance(rec, dict) else {}
            for rec in records]


def decode_csv_page(body: str) -> list[dict]:
    if body.startswith("\ufeff"):
        body = body[1:]
    rows = [r for r in csv_reader(body) if r]
    if not rows:
        return []
    header, out = rows[0], []
    for rec in rows[1:]:
        fields = {}
        for i, name in enumerate(header):
            if name in fields:
                continue
            value = rec[i] if i < len(rec) else ""
            fields[name] = value if value != "" else None
        out.append(fields)
    return out


def page_rows(body: str, content_type: str) -> list[dict]:
    """The records of a page body."""
    return decode_csv_page(body) if content_type == "csv" else decode_json_page(body)


class _Page(InputPartition):
    def __init__(self, offset: int, location: str):
        super().__init__(offset)
        self.offset = offset
        self.location = location


class _Reader(DataSourceReader):
    def __init__(self, options: dict, portal: Portal | None = None):
        self.options = options
        self.fmt = options.get("format", "json").lower()
        self.size = int(options.get("page_size", "1000"))
        self.start = int(options.get("start_offset", "0"))
        self.portal = portal or HttpPortal(options.get("app_token"), float(options.get("timeout", "60")), self.fmt)

    def partitions(self):
        if "path" in self.options:
            return [_Page(offset, path) for offset, paths in page_files(self.options["path"])[1].items()
                    for path in paths if offset >= self.start]
        pages = first_empty(lambda page: bool(page_rows(self._fetch(self.start + page * self.size, 1), self.fmt)))
        return [_Page(self.start + page * self.size, "") for page in range(pages)] or [_Page(self.start, "")]

    def _body(self, page: _Page) -> str:
        if "path" in self.options:
            store, _ = open_store(self.options["path"])
            with store.open_input_stream(page.location) as stream:
                return stream.read().decode("utf-8")
        return self._fetch(page.offset, self.size)

    def _fetch(self, offset: int, limit: int) -> str:
        answer = ask(lambda: self.portal.page(self.options["domain"], self.options["dataset_id"], offset, limit))
        if answer.status != 200:
            raise ConnectionError(f"{self.options['domain']} answered {answer.status} for rows from {offset} on")
        return answer.body

    def read(self, partition: _Page):
        rows = page_rows(self._body(partition), self.fmt)
        yield pa.record_batch([
            pa.array([partition.offset] * len(rows), pa.int64()), pa.array(range(len(rows)), pa.int32()),
            pa.array([list(fields.items()) for fields in rows], pa.map_(pa.string(), pa.string())),
        ], ["page_offset", "row_index", "fields"])


class PortalPagesSource(DataSource):
    """``spark.read.format("portal_pages")``: a dataset's pages, one partition each."""

    @classmethod
    def name(cls):
        return "portal_pages"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return _Reader(dict(self.options))


def register(spark) -> None:
    spark.dataSource.register(PortalPagesSource)
