"""Lake locations and names derived from a dataset id.

Layout of the lake for dataset ``id`` on portal ``domain``:

    stage/{id}/                       stage folder
    stage/{id}/metadata.json          descriptor copy
    stage/{id}/PART-000.csv ...       one CSV part per page, numbered from 0
    s3://{bucket}/delta/{domain}/{id} published table

The table name is the id with every '-' replaced by '_'; it may start with a
digit, so it is always quoted as an identifier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def table_name(dataset_id: Column) -> Column:
    return F.translate(dataset_id, "-", "_")


def stage_path(dataset_id: Column) -> Column:
    return F.concat(F.lit("stage/"), dataset_id, F.lit("/"))


def descriptor_path(stage: Column) -> Column:
    """The descriptor copy inside a stage folder; trailing slashes are trimmed to one."""
    return F.concat(F.regexp_replace(stage, "/+$", ""), F.lit("/metadata.json"))


def part_file_name(part: Column) -> Column:
    """'PART-' + the part number as at least three digits + '.csv' (1234 stays 1234)."""
    return F.format_string("PART-%03d.csv", part)


def part_path(dataset_id: Column, part: Column) -> Column:
    return F.concat(stage_path(dataset_id), part_file_name(part))


def table_path(bucket: str | Column, domain: Column, dataset_id: Column) -> Column:
    bucket_col = F.lit(bucket) if isinstance(bucket, str) else bucket
    return F.concat(F.lit("s3://"), bucket_col, F.lit("/delta/"), domain, F.lit("/"), dataset_id)


def stage_folder_of(path: Column) -> Column:
    """The dataset id of a stage area path: the segment after '/stage/'."""
    return F.regexp_extract(path, r"/stage/([^/]+)/", 1)


def file_name_of(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def quote_identifier(name: str) -> str:
    """Quote a column or table name for SQL, doubling embedded backquotes."""
    return "`" + name.replace("`", "``") + "`"
