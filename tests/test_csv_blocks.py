"""A CSV file read in blocks of any size gives the records that one reader finds in the whole file."""

from __future__ import annotations

import csv
import io
import tracemalloc

import pytest

from lakeferry.plans import versions
from lakeferry.plans.load import load_export
from lakeferry.sources import csv_blocks
from lakeferry.sources.files import open_store

# Made up for the test: values that look like records, quotes at the edges, blank lines, and one long value.
VALUES = ["plain", 'say "hi"', "a,b", "x\ny\r\nz\r", '"', '""', '\n\n"\n', "", " pad ", "1,2\n3,4\n", "é😀" * 9, "line\n" * 200, '"\n' * 60]


def document(ending: str, last: str) -> str:
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=ending)
    writer.writerow(["id", "text"])
    for i in range(40):
        writer.writerow([i, VALUES[i % len(VALUES)]])
        if i % 11 == 5:
            out.write(ending)
    return out.getvalue().removesuffix(ending) + last


@pytest.mark.parametrize("ending,last,mark", [("\n", "\n", ""), ("\n", "", "\ufeff"), ("\r\n", "\r\n", "")])
def test_blocks_of_any_size_give_the_same_records(tmp_path, ending, last, mark):
    text = mark + document(ending, last)
    path = tmp_path / "export.csv"
    path.write_bytes(text.encode())
    data = text.encode()
    expected = [row for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")) if row]
    store, inner = open_store(str(path))
    with store.open_input_file(inner) as file:
        for size in [1, 2, 3, 7, 50, 64, 333, 1000, len(data), len(data) + 5]:
            found, inside, ended = [], False, 0
            for start in range(0, len(data), size):
                skipped, owned = csv_blocks.owned_text(file, start, size, inside)
                rows = [row for row in csv.reader(io.StringIO(owned.removeprefix("\ufeff"), newline="")) if row]
                assert not rows or ended + skipped == len(found)
                found += rows
                block = data[start: start + size]
                ended += int(csv_blocks.record_ends(block, inside, csv_blocks.bytes_before(file, start))[1].sum())
                inside = (inside + block.count(b'"')) % 2 == 1
            assert found == expected, size
    assert csv_blocks.header(str(path)) == ["id", "text"]


def test_load(spark, tmp_path, scratch):
    path = tmp_path / "export.csv"
    path.write_text(document("\n", "\n"), newline="")
    assert load_export(spark, str(path), [("text", "STRING"), ("id", "BIGINT"), ("record", "DOUBLE")], f"{scratch}/t", block_size=100) == "record_"
    rows = versions.read(spark, f"{scratch}/t").orderBy("record_").collect()
    assert [tuple(row) for row in rows] == [(i + 1, VALUES[i % len(VALUES)] or None, i, None) for i in range(40)]
    with pytest.raises(Exception, match="text is no BIGINT in record"):
        load_export(spark, str(path), [("text", "BIGINT")], f"{scratch}/t")
    assert versions.read(spark, f"{scratch}/t").count() == 40
    path.write_text("")
    load_export(spark, str(path), [("id", "BIGINT")], f"{scratch}/t")
    assert versions.read(spark, f"{scratch}/t").count() == 0


def test_finding_records_takes_a_few_times_the_memory_of_a_block():
    data = b'1,"a ""b""\n"\n' * 100_000
    tracemalloc.start()
    places, full = csv_blocks.record_ends(data, False, b"\n\n")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(places) == 100_000 and full.all()
    assert peak < 8 * len(data)
