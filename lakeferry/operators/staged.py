"""Stage area operators.

The stage area holds, per dataset folder ``.../stage/{dataset_id}/``, a copy of
the descriptor (``metadata.json``) and CSV parts (``PART-nnn.csv``), plus
whatever strays earlier runs left. It is read as a binary file listing
(``path, modification_time, length, content``) -- the shape of
``spark.read.format("binaryFile")`` -- so the same jobs run over a live folder
or over a saved listing.

A part is read by dropping one leading UTF-8 byte-order mark and parsing
standard quoted CSV; its first record is the header. Columns bind to the
folder descriptor's columns by exact header name (the first occurrence wins),
so reordered, missing and extra columns need no per-layout read. A part is
*rejected*, with a reason, when it is empty, not UTF-8, has no usable folder
descriptor, or names no descriptor column; every other ``.csv`` is *accepted*
and only accepted parts feed the data jobs.

Each part is parsed once inside a pandas UDF; binding, type checks and
profiles are JVM expressions and map-side-combined aggregations keyed by
(dataset_id, field_name), so a dataset holding a third of all rows is spread
over as many tasks as it has files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions import paths
from lakeferry.functions.csv_text import csv_header_from_bytes, csv_records_from_bytes
from lakeferry.functions.json import json_array, json_long, json_string, license_name
from lakeferry.functions.strict_cast import as_double_expr, cast_text, fails
from lakeferry.functions.types import is_integer_text
from lakeferry.operators import descriptors as desc

PART_NAME = r"^PART-([0-9]{3,})\.csv$"
FILE_GROUPS = 1024  # of a folder, whose files are joined with its descriptor in different tasks
KNOWN_HEADER = "coalesce(exists(header, h -> array_contains(field_names, h)), false)"


def from_binary_files(files: DataFrame) -> DataFrame:
    """Normalize a ``binaryFile`` read to the listing shape used here."""
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def _text(content: str = "content") -> F.Column:
    """Content as text when it is valid UTF-8, else NULL."""
    raw = F.col(content).cast("string")
    return F.when(F.is_valid_utf8(raw), raw)


def staged_file_list(listing: DataFrame) -> DataFrame:
    """The CSV parts of every folder: paths ending in '.csv' (case-sensitive)."""
    files = listing.where(F.col("path").endswith(".csv"))
    return files.select("path", paths.stage_folder_of(F.col("path")).alias("dataset_id"),
                        paths.file_name_of(F.col("path")).alias("file_name"), "length")


def folder_descriptors(listing: DataFrame) -> DataFrame:
    """Per folder, its metadata.json when that is a JSON object with a columns array.

    Columns: dataset_id, raw, doc, columns (entries with inferred types),
    field_names (in list order), bind (distinct named columns, first wins).
    """
    meta = listing.where(F.col("path").endswith("/metadata.json")).select(
        paths.stage_folder_of(F.col("path")).alias("dataset_id"), _text().alias("raw"))
    d = desc.described(meta).where(F.col("columns").isNotNull())
    d = d.withColumn("field_names", F.expr("transform(columns, c -> c.field_name)"))
    bind = ("filter(transform(columns, (c, i) -> named_struct('ordinal', i, 'field_name', c.field_name, "
            "'data_type_name', c.data_type_name, 'spark_type', c.spark_type, 'all_integer', c.all_integer)), "
            "(c, i) -> c.field_name IS NOT NULL AND "
            "array_position(transform(columns, x -> x.field_name), c.field_name) = i + 1)")
    return d.withColumn("bind", F.expr(bind))


def classified_files(listing: DataFrame, *keep: str) -> DataFrame:
    """Every .csv file with its folder descriptor, header and reject reason.

    Headers are read where the files lie; only they are joined with the descriptors, not the contents, unless
    ``keep`` names ``content``.
    """
    utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    files = listing.where(F.col("path").endswith(".csv")).select(
        "path", paths.stage_folder_of(F.col("path")).alias("dataset_id"), "length", utf8.alias("utf8"),
        csv_header_from_bytes(F.when((F.col("length") > 0) & utf8, F.col("content"))).alias("header"), *keep)
    d = folder_descriptors(listing).select("dataset_id", "field_names", "bind", "columns")
    reason = (F.when(F.col("length") == 0, "empty")
              .when(~F.col("utf8"), "not_utf8")
              .when(F.col("field_names").isNull(), "no_descriptor")
              .when(~F.expr(KNOWN_HEADER), "no_known_column"))
    if keep:  # contents are joined by folder and group of files, so that no task gets a whole folder
        group = F.pmod(F.xxhash64("path"), F.lit(FILE_GROUPS)).alias("_group")
        files = files.select("*", group)
        d = files.select("dataset_id", "_group").distinct().join(d, "dataset_id")
    joined = files.join(d, on=["dataset_id", "_group"] if keep else "dataset_id", how="left")
    return joined.withColumn("reason", reason).drop("utf8", "_group")


def invalid_staged_files(listing: DataFrame) -> DataFrame:
    """Parts that cannot be read as their dataset's CSV, with the first reason."""
    return classified_files(listing).where(F.col("reason").isNotNull()).select("path", "dataset_id", "reason")


def accepted_headers(listing: DataFrame) -> DataFrame:
    """Accepted parts with their header and the folder's column binding, without their contents."""
    return classified_files(listing).where(F.col("reason").isNull()).drop("reason")


def accepted_files(listing: DataFrame) -> DataFrame:
    """Accepted parts with header, records and the folder's column binding."""
    acc = classified_files(listing, "content").where(F.col("reason").isNull()).drop("reason")
    return acc.withColumn("records", csv_records_from_bytes(F.col("content"))).drop("content")


def header_groups(listing: DataFrame) -> DataFrame:
    """Accepted parts grouped by their exact header."""
    acc = accepted_headers(listing)
    g = acc.groupBy("dataset_id", "header").agg(F.count(F.lit(1)).alias("files"),
                                               F.first("field_names").alias("field_names"))
    return g.select("dataset_id", "header", "files",
                    (F.col("header") == F.col("field_names")).alias("matches_descriptor"))


def header_mismatches(listing: DataFrame) -> DataFrame:
    """How each accepted part's header departs from the descriptor's columns."""
    acc = accepted_headers(listing).where(F.col("header") != F.col("field_names"))
    return acc.select(
        "path", "dataset_id",
        F.expr("filter(field_names, f -> NOT array_contains(header, f))").alias("missing"),
        F.expr("filter(header, h -> NOT array_contains(field_names, h))").alias("extra"),
        F.expr("array_distinct(filter(header, h -> array_contains(field_names, h))) <> "
               "array_distinct(filter(field_names, f -> array_contains(header, f)))").alias("reordered"))


def bound_values(listing: DataFrame) -> DataFrame:
    """One row per (accepted part, data record, descriptor column) with its text value.

    Columns: path, dataset_id, record (1-based), ordinal, field_name,
    data_type_name, spark_type, descriptor_integer, value (NULL when the field is
    empty or the part lacks the column).
    """
    acc = accepted_files(listing)
    rows = acc.select("path", "dataset_id", "header", "bind", F.posexplode(
        F.expr("slice(records, 2, greatest(size(records) - 1, 0))")).alias("i", "rec"))
    cells = rows.select("path", "dataset_id", (F.col("i") + 1).alias("record"), "header", "rec",
                        F.explode("bind").alias("c"))
    value = F.expr("nullif(try_element_at(rec, CAST(nullif(array_position(header, c.field_name), 0) AS INT)), '')")
    return cells.select("path", "dataset_id", F.col("record").cast("long").alias("record"),
                        F.col("c.ordinal").alias("ordinal"), F.col("c.field_name").alias("field_name"),
                        F.col("c.data_type_name").alias("data_type_name"),
                        F.col("c.spark_type").alias("spark_type"),
                        F.col("c.all_integer").alias("descriptor_integer"), value.alias("value"))


def _dataset_columns(listing: DataFrame) -> DataFrame:
    """(dataset_id, column) pairs of every dataset with at least one accepted part."""
    acc = accepted_headers(listing).select("dataset_id", "bind").dropDuplicates(["dataset_id"])
    return acc.select("dataset_id", F.explode("bind").alias("c")).select(
        "dataset_id", F.col("c.field_name").alias("field_name"),
        F.col("c.data_type_name").alias("data_type_name"), F.col("c.spark_type").alias("spark_type"),
        F.col("c.all_integer").alias("descriptor_integer"))


def cast_failures(listing: DataFrame) -> DataFrame:
    """Every staged value that does not convert to its column's type, with its location."""
    v = bound_values(listing)
    return v.where(fails("value", "spark_type")).select(
        "path", "dataset_id", "record", "field_name", "spark_type", "value")


def field_counts(listing: DataFrame) -> DataFrame:
    """Records and values of every field that staged parts carry, by dataset and header.

    Columns: dataset_id, header, field_name, records, non_null and all_integer (of the values). Parts are parsed and counted
    where they lie, before anything is joined with them: what is shuffled is a row per task, header and field. Of a
    name that a header repeats, the first column counts.
    """
    content = F.when(F.is_valid_utf8(F.col("content").cast("string")), F.col("content"))
    files = listing.where(F.col("path").endswith(".csv") & (F.col("length") > 0)).select(
        paths.stage_folder_of(F.col("path")).alias("dataset_id"), csv_records_from_bytes(content).alias("records"))
    # Positions are looked up once per part.
    fields = F.expr("transform(array_distinct(records[0]), h -> struct(h AS name, CAST(array_position(records[0], h) AS INT) AS at))")
    parts = files.where("size(records) > 1").select(
        "dataset_id", F.col("records")[0].alias("header"), fields.alias("fields"), F.expr("slice(records, 2, size(records))").alias("records"))
    rows = parts.select("dataset_id", "header", "fields", F.explode("records").alias("rec"))
    cells = rows.select("dataset_id", "header", "rec", F.explode("fields").alias("field")).select(
        "dataset_id", "header", F.col("field.name").alias("field_name"), F.expr("nullif(try_element_at(rec, field.at), '')").alias("value"))
    return cells.groupBy("dataset_id", "header", "field_name").agg(
        F.count(F.lit(1)).alias("records"), F.count("value").alias("non_null"),
        F.bool_and(F.when(F.col("value").isNotNull(), F.expr(is_integer_text("value")))).alias("all_integer"))


def null_profile(listing: DataFrame) -> DataFrame:
    """Nulls and filled values of every descriptor column over the staged rows."""
    by_header = field_counts(listing).groupBy("dataset_id", "header").agg(
        F.max("records").alias("records"), F.map_from_entries(F.collect_list(F.struct("field_name", "non_null"))).alias("filled"))
    known = folder_descriptors(listing).select("dataset_id", "field_names", "bind")
    columns = by_header.join(known, "dataset_id").where(KNOWN_HEADER).select(
        "dataset_id", "records", "filled", F.explode("bind.field_name").alias("field_name"))
    counts = columns.groupBy("dataset_id", "field_name").agg(
        F.sum("records").alias("records"), F.sum(F.try_element_at("filled", "field_name")).alias("non_null"))
    out = _dataset_columns(listing).join(counts, ["dataset_id", "field_name"], "left")
    records, non_null = (F.coalesce(name, F.lit(0)).cast("long") for name in ("records", "non_null"))
    return out.select("dataset_id", "field_name", records.alias("records"),
                      (records - non_null).alias("nulls"), non_null.alias("non_null"))


def integer_profile_data(listing: DataFrame) -> DataFrame:
    """Whether each 'number' column's staged values are all integers, against the descriptor."""
    agg = field_counts(listing).groupBy("dataset_id", "field_name").agg(
        F.sum("non_null").alias("value_count"), F.bool_and("all_integer").alias("all_int"))
    cols = _dataset_columns(listing).where(F.col("data_type_name") == "number")
    out = cols.join(agg, ["dataset_id", "field_name"], "left")
    all_int = F.coalesce("all_int", F.lit(True))
    return out.select("dataset_id", "field_name",
                      F.coalesce("value_count", F.lit(0)).cast("long").alias("value_count"),
                      all_int.alias("all_integer"), F.col("descriptor_integer"),
                      (all_int == F.col("descriptor_integer")).alias("agree"))


def numeric_column_ranges(listing: DataFrame) -> DataFrame:
    """Smallest and largest convertible value of each numeric column."""
    v = bound_values(listing).where(F.col("spark_type").isin("BIGINT", "DOUBLE"))
    v = v.withColumn("x", F.expr(as_double_expr("value", "spark_type")))
    agg = v.groupBy("dataset_id", "field_name").agg(
        F.count("x").alias("counted"), F.min("x").alias("smallest"), F.max("x").alias("largest"))
    cols = _dataset_columns(listing).where(F.col("spark_type").isin("BIGINT", "DOUBLE"))
    out = cols.join(agg, ["dataset_id", "field_name"], "left")
    return out.select("dataset_id", "field_name",
                      F.coalesce("counted", F.lit(0)).cast("long").alias("counted"), "smallest", "largest")


def top_k_per_group(counts: DataFrame, keys: list[str], k: int, salt_buckets: int = 64) -> DataFrame:
    """Exact top ``k`` rows per key by (count desc, item asc), skew-safe.

    Candidates are first cut to ``k`` per (key, hash bucket of item), then to
    ``k`` per key: no key's distinct items ever sit in one task.
    """
    order = [F.col("count").desc(), F.col("item").asc()]
    salted = counts.withColumn("_b", F.pmod(F.xxhash64("item"), F.lit(salt_buckets)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_b").orderBy(*order)))
    cands = first.where(F.col("_r") <= k).drop("_r", "_b")
    ranked = cands.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def column_top_values(listing: DataFrame, k: int = 5) -> DataFrame:
    """Each column's most frequent staged values, as the portal caches them."""
    v = bound_values(listing).where(F.col("value").isNotNull())
    counts = v.groupBy("dataset_id", "field_name", F.col("value").alias("item")).agg(
        F.count(F.lit(1)).alias("count"))
    top = top_k_per_group(counts, ["dataset_id", "field_name"], k)
    return top.select("dataset_id", "field_name", F.col("rank").cast("int").alias("rank"), "item",
                      F.col("count").cast("long").alias("count"))


def stage_layout_check(listing: DataFrame) -> DataFrame:
    """Per folder: descriptor copy present, part numbering gaps, stray files."""
    f = listing.select(paths.stage_folder_of(F.col("path")).alias("dataset_id"),
                       paths.file_name_of(F.col("path")).alias("name"))
    f = f.where(F.col("dataset_id") != "")
    num = F.regexp_extract("name", PART_NAME, 1)
    f = f.withColumn("part", F.when(F.col("name").rlike(PART_NAME), num.try_cast("int")))
    g = f.groupBy("dataset_id").agg(
        F.max(F.col("name") == "metadata.json").alias("has_descriptor"),
        F.count("part").cast("int").alias("parts"),
        F.max("part").alias("max_part"),
        F.collect_set("part").alias("_present"),
        F.sort_array(F.collect_list(F.when(F.col("part").isNull() & (F.col("name") != "metadata.json"),
                                           F.col("name")))).alias("stray_files"))
    missing = F.when(F.col("max_part").isNull(), F.array().cast("array<int>")).otherwise(
        F.expr("array_except(sequence(0, max_part), _present)"))
    return g.select("dataset_id", "has_descriptor", "parts", "max_part", missing.alias("missing_parts"),
                    "stray_files")


def read_saved_descriptors(listing: DataFrame) -> DataFrame:
    """The main fields of every descriptor copy saved in the stage area."""
    meta = listing.where(F.col("path").endswith("/metadata.json")).select(
        "path", F.regexp_extract("path", r"stage/([^/]+)", 1).alias("dataset_id"), _text().alias("raw"))
    d = desc.with_document(meta).where(F.expr(desc.json_is_object(desc.DOC)))
    doc = desc.DOC
    return d.select(
        "path", "dataset_id",
        F.expr(json_string(doc, "$.id")).alias("id"),
        F.expr(json_string(doc, "$.name")).alias("name"),
        F.expr(json_string(doc, "$.description")).alias("description"),
        F.expr(json_long(doc, "$.publicationDate")).alias("publication_date"),
        F.expr(f"size({json_array(doc, '$.columns')})").cast("int").alias("column_count"),
        F.expr(license_name(doc)).alias("license_name"),
    )


def dataset_binding(listing: DataFrame, dataset_id: str) -> list[tuple[str, str]]:
    """(field_name, spark_type) of a folder descriptor's columns, in order.

    Only the descriptor's column list (metadata, a few hundred entries at most)
    reaches the driver.
    """
    row = (folder_descriptors(listing).where(F.col("dataset_id") == dataset_id)
           .select("bind").first())
    if row is None:
        raise ValueError(f"stage folder {dataset_id!r} has no usable descriptor")
    return [(c["field_name"], c["spark_type"]) for c in row["bind"]]


def union_by_name(listing: DataFrame, dataset_id: str) -> DataFrame:
    """Concatenate a dataset's accepted parts by header name, values kept as text.

    Duplicates are kept; a column a part lacks is NULL and a column the
    descriptor does not name is dropped. Columns follow the descriptor's order,
    after ``_path`` and ``_record`` (1-based record number in the part). The
    binding is known when the parts are read, so nothing is shuffled.
    """
    names = [name for name, _ in dataset_binding(listing, dataset_id)]
    content = F.when(F.is_valid_utf8(F.col("content").cast("string")), F.col("content"))
    parts = listing.where(F.col("path").endswith(".csv") & (paths.stage_folder_of(F.col("path")) == dataset_id) & (F.col("length") > 0))
    literals = ", ".join(desc.sql_literal(name) for name in names)
    # Positions are looked up once per part; none is found for a column that the part lacks.
    at = F.expr(f"transform(array({literals}), n -> CAST(nullif(array_position(records[0], n), 0) AS INT))")
    rows = parts.select("path", csv_records_from_bytes(content).alias("records")).select("path", "records", at.alias("at")).where(
        "exists(at, i -> i IS NOT NULL)").select("path", "at", F.posexplode(F.expr("slice(records, 2, size(records))")).alias("i", "rec"))
    return rows.select(F.col("path").alias("_path"), (F.col("i") + 1).cast("long").alias("_record"),
                       *[F.expr(f"nullif(try_element_at(rec, at[{i}]), '')").alias(name) for i, name in enumerate(names)])


def typed_csv_scan(listing: DataFrame, dataset_id: str, keep_path: bool = False) -> DataFrame:
    """A dataset's staged parts as a table typed by its descriptor.

    Values that do not convert read as NULL here; ``cast_failures`` lists them.
    With ``keep_path`` the part's path comes first as ``_path``.
    """
    binding = dataset_binding(listing, dataset_id)
    text = union_by_name(listing, dataset_id)
    cols = [cast_text(F.col(paths.quote_identifier(name)), t).alias(name) for name, t in binding]
    return text.select(*(["_path"] if keep_path else []), *cols)


def part_number(path: F.Column) -> F.Column:
    """The number n of a part file named PART-n.csv."""
    return F.regexp_extract(path, r"PART-([0-9]+)\.csv$", 1).cast("int")


# Reference SQL (DuckDB) over the staged_files listing; tests compare with it.
STAGED_FILE_LIST_SQL = """
SELECT path, regexp_extract(path, '/stage/([^/]+)/', 1) AS dataset_id,
       regexp_extract(path, '([^/]*)$', 1) AS file_name, length
FROM staged_files WHERE suffix(path, '.csv')
"""
