"""CSV documents held in a single cell: page bodies and staged file contents.

A page body or a staged part is a whole CSV document (header first, quoted
fields that may hold commas, quotes and line breaks). Spark's CSV reader works
on files, not on cells, so documents are split into records by Python's C
``csv`` parser inside Arrow UDFs: each Spark task parses the documents of its
own rows, so the work spreads with the rows, and holds the records of a few
documents at a time.

Dialect: fields separated by commas, optionally enclosed in double quotes, a
quote inside a quoted field doubled, LF or CRLF line ends. One leading UTF-8
byte-order mark is dropped. Blank lines are not records.

The UDF returns ``array<array<string>>``: element 0 is the header, the rest are
the data records exactly as written (empty fields are '').
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType

_BOM = "\ufeff"
_RECORDS = pa.list_(pa.list_(pa.string()))
CHUNK_BYTES = 1 << 21  # of text, whose records a task holds at a time


def csv_reader(text: str):
    """Python's CSV parser over a whole document, with no limit on the length of a value."""
    csv.field_size_limit(sys.maxsize)
    return csv.reader(io.StringIO(text, newline=""), strict=False)


def split_csv_document(text: str | None) -> list[list[str]] | None:
    """Split one CSV document into records; None for None. Header is record 0."""
    if text is None:
        return None
    if text.startswith(_BOM):
        text = text[1:]
    return [row for row in csv_reader(text) if row]


def decode_utf8(data: bytes | None) -> str | None:
    """Decode bytes as strict UTF-8; None when they are not valid UTF-8."""
    if data is None:
        return None
    try:
        return bytes(data).decode("utf-8")
    except UnicodeDecodeError:
        return None


def first_record(text: str | None) -> list[str] | None:
    """The header (first record) of a CSV document, without reading the rest."""
    if text is None:
        return None
    if text.startswith(_BOM):
        text = text[1:]
    for row in csv_reader(text):
        if row:
            return row
    return None


def record_count(text: str | None) -> int | None:
    """How many records a CSV document has, the header among them, without keeping any."""
    return None if text is None else sum(1 for row in csv_reader(text.removeprefix(_BOM)) if row)


def split_in_chunks(batches: Iterator[pa.Array], split: Callable, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split documents and hand their records on after every ``chunk_bytes`` of text.

    Records take many times the memory of their text, and a batch may hold thousands of documents.
    """
    for batch in batches:
        chunk, held = [], 0
        for value in batch:
            document = value.as_py()
            chunk.append(split(document))
            held += len(document or "")
            if held >= chunk_bytes:
                yield pa.array(chunk, _RECORDS)
                chunk, held = [], 0
        yield pa.array(chunk, _RECORDS)


def parser(kind: DataType) -> Callable:
    """Make an Arrow UDF that reads each document once.

    It is declared nondeterministic, for Spark would else copy it into the filters on its result and evaluate it there too.
    """
    return lambda function: F.arrow_udf(function, kind).asNondeterministic()


@parser(ArrayType(StringType()))
def _header_bytes(contents: pa.Array) -> pa.Array:
    return pa.array([first_record(decode_utf8(value.as_py())) for value in contents], pa.list_(pa.string()))


@parser(LongType())
def _count_text(texts: pa.Array) -> pa.Array:
    return pa.array([record_count(value.as_py()) for value in texts], pa.int64())


@parser(ArrayType(ArrayType(StringType())))
def _split_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return split_in_chunks(batches, split_csv_document)


@parser(ArrayType(ArrayType(StringType())))
def _split_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return split_in_chunks(batches, lambda content: split_csv_document(decode_utf8(content)))


def csv_record_count(text: Column) -> Column:
    """Number of records of a CSV document given as STRING, with its header."""
    return _count_text(text)


def csv_records(text: Column) -> Column:
    """Records of a CSV document given as STRING (header first)."""
    return _split_text(text)


def csv_records_from_bytes(content: Column) -> Column:
    """Records of a CSV document given as BINARY; NULL when it is not UTF-8."""
    return _split_bytes(content)


def csv_header_from_bytes(content: Column) -> Column:
    """Header of a CSV document given as BINARY; NULL when it is not UTF-8 or empty."""
    return _header_bytes(content)


def render_csv_line(values: Column) -> Column:
    """One CSV record from an array of strings: every value quoted, quotes
    doubled, NULL written as an empty unquoted field. A record whose only value is
    NULL is written as "", because an empty line is no record. Runs on the JVM."""
    line = F.array_join(
        F.transform(values, lambda v: F.when(v.isNull(), F.lit(""))
                    .otherwise(F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')))),
        ",")
    return F.when((F.size(values) == 1) & F.get(values, F.lit(0)).isNull(), F.lit('""')).otherwise(line)
