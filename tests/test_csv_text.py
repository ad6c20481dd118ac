"""CSV documents in cells: splitting, rendering and their round trip."""

from __future__ import annotations

import csv
import io

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from lakeferry.functions import csv_text
from lakeferry.functions.csv_text import decode_utf8, render_csv_line, split_csv_document


def test_split_handles_bom_crlf_quotes_and_blank_lines():
    text = '\ufeff"a","b"\r\n"x, y","line\r\nbreak"\r\n\r\n,"q""uote"\n'
    assert split_csv_document(text) == [["a", "b"], ["x, y", "line\r\nbreak"], ["", 'q"uote']]


def test_split_edge_cases():
    assert split_csv_document(None) is None
    assert split_csv_document("") == []
    assert split_csv_document("h1,h2\n") == [["h1", "h2"]]
    assert decode_utf8(b"\xff\xfe") is None
    assert decode_utf8("é".encode()) == "é"


def _render_py(values):
    """Render with the same dialect in Python (every value quoted, NULL empty)."""
    return ",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in values)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.text()), min_size=3, max_size=3), min_size=1, max_size=5))
def test_rendered_lines_read_back(records):
    lines = "\n".join(_render_py(r) for r in records) + "\n"
    back = list(csv.reader(io.StringIO(lines, newline="")))
    expected = [["" if v is None else v for v in r] for r in records]
    assert back == expected


def test_jvm_rendering_matches_python(spark):
    values = [["a", None, 'say "hi"'], ["x,y", "", "line\nbreak"], ["ü", " pad ", "\\"]]
    df = spark.createDataFrame([(v,) for v in values], "v array<string>")
    got = [r["line"] for r in df.select(render_csv_line("v").alias("line")).collect()]
    assert got == [_render_py(v) for v in values]


def test_values_of_any_length_are_read():
    value = "x" * 1_000_000
    assert csv_text.split_csv_document(f'a\n"{value}"\n') == [["a"], [value]]


def test_a_record_with_only_a_null_stays_a_record(spark):
    line = csv_text.render_csv_line(F.array(F.lit(None).cast("string")))
    written = spark.range(1).select(line.alias("line")).first()["line"]
    assert csv_text.split_csv_document(f"a\n{written}\n") == [["a"], [""]]


def test_records_are_handed_on_before_a_whole_batch_is_split():
    texts = ["a\n1\n", None, "", "a\n2\n3\n", "a\n4\n"]
    chunks = list(csv_text.split_in_chunks(iter([pa.array(texts), pa.array([], pa.string())]), split_csv_document, chunk_bytes=8))
    assert [len(chunk) for chunk in chunks] == [4, 1, 0]
    assert [records for chunk in chunks for records in chunk.to_pylist()] == [split_csv_document(text) for text in texts]


def test_records_are_counted_as_they_are_split(spark):
    texts = [None, "", "a,b\n", '\ufeff"a"\r\n"x\r\ny"\r\n\r\n"q""uote"\n', "a\n1\n2"]
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select(
        csv_text.csv_record_count(F.col("t")).alias("n"), csv_text.csv_records(F.col("t")).alias("records")).collect()
    assert [row["n"] for row in rows] == [None, 0, 1, 3, 3]
    assert [row["records"] for row in rows] == [split_csv_document(text) for text in texts]
