"""Staged parts and descriptor copies, byte for byte."""

from __future__ import annotations

import glob
import json

from pyspark.sql import functions as F

from lakeferry.operators import descriptors as desc


def texts(folder: str) -> dict[str, str]:
    """The text of every file below a folder, by the folder it lies in."""
    found = {}
    for path in glob.glob(f"{folder.removeprefix('file:')}/**/part-*.txt", recursive=True):
        with open(path, encoding="utf-8", newline="") as file:
            assert found.setdefault(path.rsplit("/", 1)[0].split("/", folder.removeprefix("file:").count("/") + 1)[-1], text := file.read()) == text
    return found


def test_schema_and_cast_list_of_a_descriptor(spark):
    columns = [{"fieldName": "n", "dataTypeName": "number", "cachedContents": {"top": [{"item": "3"}]}}, {"fieldName": "x y", "dataTypeName": "number"},
               {"fieldName": "w`hen", "dataTypeName": "date"}, {"fieldName": "ok", "dataTypeName": "boolean"}, {"fieldName": "N", "dataTypeName": "point"}]
    raw = json.dumps({"id": "aaaa-0001", "name": "T", "columns": columns})
    log = spark.createDataFrame([(1, "p", "aaaa-0001", 200, raw), (2, "p", "bbbb-0002", 200, '{"id": "bbbb-0002", "columns": []}')],
                                "fetch_id long, domain string, dataset_id string, http_status int, raw string").withColumn(
        "fetched_at", F.lit("2026-01-01").cast("timestamp_ntz"))
    schema, = desc.dataset_schemas(log).collect()
    assert (schema["ddl"], schema["column_count"], schema["has_duplicate_names"]) == (
        "`n` BIGINT, `x y` DOUBLE, `w``hen` TIMESTAMP_NTZ, `ok` BOOLEAN, `N` STRING", 5, True)
    casts, = desc.cast_expressions(log).collect()
    assert casts["casts"] == ("CAST(n AS INTEGER) AS n, CAST(x y AS FLOAT) AS x y, CAST(w`hen AS TIMESTAMP) AS w`hen, "
                              "CAST(ok AS BOOLEAN) AS ok, CAST(N AS VARCHAR) AS N")
