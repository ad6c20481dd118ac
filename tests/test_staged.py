"""Stage-area jobs on a built listing with odd parts."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from lakeferry.operators import staged as stg

SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"
ROOT = "s3a://lake/stage"


def f(path: str, data: bytes):
    return (f"{ROOT}/{path}", dt.datetime(2026, 1, 1), len(data), bytearray(data))


DESCRIPTOR = {"id": "abcd-0001", "name": "Built", "columns": [
    {"fieldName": "n", "dataTypeName": "number", "cachedContents": {"top": [{"item": "1"}]}},
    {"fieldName": "x", "dataTypeName": "number"},
    {"fieldName": "when", "dataTypeName": "date"},
    {"fieldName": "ok", "dataTypeName": "boolean"},
    {"fieldName": "s", "dataTypeName": "text"},
]}


@pytest.fixture
def listing(spark):
    rows = [
        f("abcd-0001/metadata.json", json.dumps(DESCRIPTOR).encode()),
        f("abcd-0001/PART-000.csv", b"n,x,when,ok,s\n1,1.5,2024-03-05T00:00:00.000,True,a\n2,,2024-03-06,False,\n"),
        # reordered header, BOM, CRLF, a quoted value with a comma
        f("abcd-0001/PART-001.csv", "\ufeffs,ok,n\r\n\"c, d\",y,3\r\n".encode()),
        # missing columns and an extra one; a value breaking its type
        f("abcd-0001/PART-003.csv", b"n,extra\n1.5,zzz\n"),
        f("abcd-0001/PART-004.csv", b""),
        f("abcd-0001/PART-005.csv", b"\xff\xfe\x00"),
        f("abcd-0001/PART-006.csv", b"a,b\n1,2\n"),
        f("abcd-0001/notes.txt", b"made up note for this test"),
        f("abcd-0001/PART-007.csv.tmp", b"n\n1\n"),
        f("nodc-0002/PART-000.csv", b"n\n1\n"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_file_list_and_rejects(listing):
    names = {r["file_name"] for r in stg.staged_file_list(listing).collect()}
    assert "PART-007.csv.tmp" not in names and "notes.txt" not in names and "PART-004.csv" in names
    rejected = {r["path"].rsplit("/", 2)[-2] + "/" + r["path"].rsplit("/", 1)[-1]: r["reason"]
                for r in stg.invalid_staged_files(listing).collect()}
    assert rejected == {"abcd-0001/PART-004.csv": "empty", "abcd-0001/PART-005.csv": "not_utf8",
                        "abcd-0001/PART-006.csv": "no_known_column", "nodc-0002/PART-000.csv": "no_descriptor"}


def test_binding_by_header_name(listing):
    rows = stg.union_by_name(listing, "abcd-0001").orderBy("_path", "_record").collect()
    assert [(r["n"], r["s"], r["ok"]) for r in rows] == [
        ("1", "a", "True"), ("2", None, "False"), ("3", "c, d", "y"), ("1.5", None, None)]
    typed = stg.typed_csv_scan(listing, "abcd-0001")
    assert [f.dataType.simpleString() for f in typed.schema.fields] == [
        "bigint", "double", "timestamp_ntz", "boolean", "string"]


def test_cast_failures_and_profiles(listing):
    fails = {(r["path"].rsplit("/", 1)[-1], r["record"], r["field_name"]): r["value"]
             for r in stg.cast_failures(listing).collect()}
    assert fails == {("PART-003.csv", 1, "n"): "1.5"}
    nulls = {r["field_name"]: (r["records"], r["nulls"]) for r in stg.null_profile(listing).collect()}
    assert nulls["n"] == (4, 0) and nulls["x"] == (4, 3) and nulls["s"] == (4, 2)
    ints = {r["field_name"]: (r["all_integer"], r["descriptor_integer"])
            for r in stg.integer_profile_data(listing).collect()}
    assert ints == {"n": (False, True), "x": (False, False)}
    mism = {r["path"].rsplit("/", 1)[-1]: (list(r["missing"]), list(r["extra"]), r["reordered"])
            for r in stg.header_mismatches(listing).collect()}
    assert mism["PART-001.csv"] == (["x", "when"], [], True)
    assert mism["PART-003.csv"] == (["x", "when", "ok", "s"], ["extra"], False)


def test_layout(listing):
    lay = {r["dataset_id"]: r.asDict() for r in stg.stage_layout_check(listing).collect()}
    a = lay["abcd-0001"]
    assert a["has_descriptor"] and a["max_part"] == 6 and list(a["missing_parts"]) == [2]
    assert list(a["stray_files"]) == ["PART-007.csv.tmp", "notes.txt"]


def test_top_values_match_brute_force(spark):
    import random
    from collections import Counter

    from lakeferry.operators.staged import top_k_per_group

    rnd = random.Random(3)
    rows = [("g" + str(rnd.randint(0, 3)), rnd.choice("abcdefghij" * 3 + "ab")) for _ in range(2000)]
    counts = spark.createDataFrame(rows, "g string, item string").groupBy("g", "item").count()
    got = {(r["g"], r["rank"]): (r["item"], r["count"]) for r in top_k_per_group(counts, ["g"], 5).collect()}
    for g in {r[0] for r in rows}:
        c = Counter(item for gg, item in rows if gg == g)
        best = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        for rank, (item, n) in enumerate(best, start=1):
            assert got[(g, rank)] == (item, n)


@pytest.fixture
def joins_by_shuffle(spark):
    """A session that keeps the planned shuffles, as large tables do."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def one_folder(spark):
    parts = [f(f"abcd-0001/PART-{i:03}.csv", f"n,s\n{i},a\n".encode()) for i in range(40)]
    return spark.createDataFrame([f("abcd-0001/metadata.json", json.dumps(DESCRIPTOR).encode()), *parts], SCHEMA)


def test_a_large_folder_is_read_by_many_tasks(spark, joins_by_shuffle):
    read = stg.accepted_files(one_folder(spark)).select("path", F.spark_partition_id().alias("task")).collect()
    assert len(read) == 40 and len({row["task"] for row in read}) > 1
