"""Descriptor log operators.

Input is the descriptor fetch log: one row per fetch of a dataset's metadata
document (``fetch_id, domain, dataset_id, request_id, fetched_at, http_status,
raw``). A fetch is *good* when its status is 200 and ``raw`` parses as a JSON
object whose ``id`` is a string. The *latest good descriptor* of a
(domain, dataset_id) is its good fetch with the greatest (fetched_at, fetch_id);
most jobs start from it.

Every field is read from the parsed VARIANT on the executors; per-descriptor
lists (columns, tags) are handled with higher-order array functions on the
descriptor's own row, so deriving schemas and types needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import paths
from lakeferry.functions.json import (
    has_string_id, json_array, json_is_object, json_long, json_string, json_text, license_name,
    sql_literal, vget, vtype,
)
from lakeferry.functions.ranking import latest_by, sequence_within
from lakeferry.functions.types import spark_type_of, sql_type_of, top_all_integer, trim_blanks

DOC = "doc"

DEFAULT_CATALOG = "PublicHealth"
DEFAULT_SCHEMA = "sdoh"
DEFAULT_BUCKET = "lake-raw"


def with_document(df: DataFrame, raw: str = "raw") -> DataFrame:
    """Add the parsed document as VARIANT column ``doc`` (NULL for non-JSON).

    Of a key that a document repeats, the last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(DOC, F.try_parse_json(F.col(raw)))


def good_fetches(descriptors: DataFrame) -> DataFrame:
    """Fetches with status 200 whose document is an object with a string id.

    Failed fetches, error documents and unparsable text are dropped.
    Keeps the parsed ``doc`` column.
    """
    parsed = with_document(descriptors.where(F.col("http_status") == 200))
    return parsed.where(F.expr(has_string_id(DOC)))


def latest_good_descriptors(descriptors: DataFrame) -> DataFrame:
    """One row per (domain, dataset_id) with its latest good fetch.

    Columns: domain, dataset_id, fetch_id, fetched_at, raw. The document's own
    id may differ from dataset_id; the row is kept anyway.
    """
    good = good_fetches(descriptors).select("domain", "dataset_id", "fetch_id", "fetched_at", "raw")
    latest = latest_by(good, ["domain", "dataset_id"], ["fetched_at", "fetch_id"], ["raw"])
    return latest.select("domain", "dataset_id", "fetch_id", "fetched_at", "raw")


def _column_info() -> str:
    """SQL: the descriptor's column entries with their inferred types, in list order."""
    entry = "c"
    top = json_array(entry, "$.cachedContents.top")
    fields = {
        "field_name": json_string(entry, "$.fieldName"),
        "data_type_name": json_string(entry, "$.dataTypeName"),
        "spark_type": spark_type_of(entry),
        "has_cache": f"{vget(entry, '$.cachedContents')} IS NOT NULL",
        "top_size": f"size({top})",
        "missing_items": (f"size(filter({top}, e -> coalesce({vtype('e', '$.item')}, 'VOID') = 'VOID'))"),
        "all_integer": top_all_integer(entry),
    }
    body = ", ".join(f"'{k}', {v}" for k, v in fields.items())
    return f"transform({json_array(DOC, '$.columns')}, {entry} -> named_struct({body}))"


def described(latest: DataFrame) -> DataFrame:
    """Parse latest descriptors and add ``columns`` (entries with inferred types)."""
    return with_document(latest).withColumn("columns", F.expr(_column_info()))


def _field_names_ok() -> F.Column:
    """The columns array is non-empty and every entry has a string fieldName."""
    return F.expr("size(columns) > 0 AND forall(columns, c -> c.field_name IS NOT NULL)")


# ---------------------------------------------------------------- field access

def descriptor_fields(descriptors: DataFrame) -> DataFrame:
    """The fields the copy uses, as typed columns, for every latest good descriptor."""
    d = with_document(latest_good_descriptors(descriptors))
    return d.select(
        "domain", "dataset_id",
        F.expr(json_string(DOC, "$.id")).alias("id"),
        F.expr(json_string(DOC, "$.name")).alias("name"),
        F.expr(json_string(DOC, "$.description")).alias("description"),
        F.expr(json_string(DOC, "$.category")).alias("category"),
        F.expr(json_long(DOC, "$.publicationDate")).alias("publication_date"),
        F.expr(json_long(DOC, "$.rowsUpdatedAt")).alias("rows_updated_at"),
        F.expr(license_name(DOC)).alias("license_name"),
        F.expr(f"size({json_array(DOC, '$.columns')})").cast("int").alias("column_count"),
        F.expr(f"coalesce(size({json_array(DOC, '$.tags')}), 0)").cast("int").alias("tag_count"),
    )


def descriptor_contacts(descriptors: DataFrame) -> DataFrame:
    """Contact fields found under nested keys that contain spaces."""
    d = with_document(latest_good_descriptors(descriptors))
    core = "$.metadata.custom_fields['Common Core']"
    return d.select(
        "domain", "dataset_id",
        F.expr(json_string(DOC, f"{core}['Contact Email']")).alias("contact_email"),
        F.expr(json_string(DOC, f"{core}['Contact Name']")).alias("contact_name"),
        F.expr(json_string(DOC, f"{core}['Publisher']")).alias("publisher"),
        F.expr(json_string(DOC, "$.owner.id")).alias("owner_id"),
    )


# ------------------------------------------------------------------ validation

def _problems() -> str:
    name = json_string(DOC, "$.name")
    checks = [
        ("id_mismatch", f"NOT ({json_string(DOC, '$.id')} <=> dataset_id)"),
        ("missing_name", f"{name} IS NULL OR {trim_blanks(name)} = ''"),
        ("missing_columns", "columns IS NULL"),
        ("empty_columns", "size(columns) = 0"),
        ("missing_field_name", "exists(columns, c -> c.field_name IS NULL)"),
        ("duplicate_field_name",
         "size(array_distinct(transform(filter(columns, c -> c.field_name IS NOT NULL), "
         "c -> lower(c.field_name)))) < size(filter(columns, c -> c.field_name IS NOT NULL))"),
    ]
    items = ", ".join(f"CASE WHEN coalesce({cond}, false) THEN '{label}' END" for label, cond in checks)
    return f"filter(array({items}), p -> p IS NOT NULL)"


def validated(descriptors: DataFrame) -> DataFrame:
    """Latest good descriptors, parsed, with ``problems`` and ``valid``."""
    d = described(latest_good_descriptors(descriptors))
    d = d.withColumn("problems", F.expr(_problems()))
    return d.withColumn("valid", F.size("problems") == 0)


def descriptor_validation(descriptors: DataFrame) -> DataFrame:
    """Check each latest descriptor before any write; invalid ones are quarantined."""
    return validated(descriptors).select("domain", "dataset_id", "fetch_id", "valid", "problems")


def valid_descriptors(descriptors: DataFrame) -> DataFrame:
    """Latest good descriptors that pass validation (parsed, with columns)."""
    return validated(descriptors).where("valid")


# ------------------------------------------------------------- types & schemas

def column_types(descriptors: DataFrame) -> DataFrame:
    """One row per column entry of every latest good descriptor, with both type names."""
    d = described(latest_good_descriptors(descriptors))
    cols = d.select("domain", "dataset_id", F.posexplode("columns").alias("ordinal", "c"))
    return cols.select(
        "domain", "dataset_id", F.col("ordinal").cast("int").alias("ordinal"),
        F.col("c.field_name").alias("field_name"),
        F.col("c.data_type_name").alias("data_type_name"),
        F.expr(sql_type_of("c.spark_type")).alias("sql_type"),
        F.col("c.spark_type").alias("spark_type"),
    )


def integer_profile_descriptor(descriptors: DataFrame) -> DataFrame:
    """For every 'number' column: does its cached top list say integer, and why."""
    d = described(latest_good_descriptors(descriptors))
    cols = d.select("domain", "dataset_id", F.explode("columns").alias("c"))
    return cols.where(F.col("c.data_type_name") == "number").select(
        "domain", "dataset_id",
        F.col("c.field_name").alias("field_name"),
        F.col("c.has_cache").alias("has_cache"),
        F.col("c.top_size").cast("int").alias("top_size"),
        F.when(F.col("c.top_size").isNotNull(), F.col("c.missing_items")).cast("int").alias("missing_items"),
        F.col("c.all_integer").alias("all_integer"),
    )


def schemas(descriptors: DataFrame) -> DataFrame:
    """Descriptors whose columns can form a schema, with DDL and cast list."""
    d = described(latest_good_descriptors(descriptors)).where(_field_names_ok())
    ddl = F.expr("array_join(transform(columns, c -> concat('`', replace(c.field_name, '`', '``'), "
                 "'` ', c.spark_type)), ', ')")
    casts = F.expr(f"array_join(transform(columns, c -> concat('CAST(', c.field_name, ' AS ', "
                   f"{sql_type_of('c.spark_type')}, ') AS ', c.field_name)), ', ')")
    dup = F.expr("size(array_distinct(transform(columns, c -> lower(c.field_name)))) < size(columns)")
    return d.select("domain", "dataset_id", "columns", ddl.alias("ddl"), casts.alias("casts"),
                    F.size("columns").cast("int").alias("column_count"), dup.alias("has_duplicate_names"))


def dataset_schemas(descriptors: DataFrame) -> DataFrame:
    """Each dataset's ordered table schema as DDL, flagging names that would clash."""
    return schemas(descriptors).select("domain", "dataset_id", "ddl", "column_count", "has_duplicate_names")


def cast_expressions(descriptors: DataFrame) -> DataFrame:
    """The SQL cast list of each dataset, one CAST per column in list order."""
    return schemas(descriptors).select("domain", "dataset_id", "casts")


def type_mix(descriptors: DataFrame) -> DataFrame:
    """How portal type names map to storage types, per portal."""
    return (column_types(descriptors)
            .groupBy("domain", "data_type_name", "spark_type")
            .agg(F.count(F.lit(1)).alias("columns"), F.countDistinct("dataset_id").alias("datasets")))


# ---------------------------------------------------------------- facets

def license_breakdown(descriptors: DataFrame) -> DataFrame:
    """Datasets per portal and license, licenses named the way the catalog names them."""
    d = with_document(latest_good_descriptors(descriptors))
    return (d.select("domain", "dataset_id", F.expr(license_name(DOC)).alias("license_name"))
            .groupBy("domain", "license_name").agg(F.countDistinct("dataset_id").alias("datasets")))


def tag_facets(descriptors: DataFrame) -> DataFrame:
    """Datasets per tag, tags compared without case and surrounding blanks."""
    d = with_document(latest_good_descriptors(descriptors))
    tags = d.select("domain", "dataset_id", F.explode(F.expr(json_array(DOC, "$.tags"))).alias("t"))
    tags = tags.select("domain", "dataset_id",
                       F.lower(F.expr(trim_blanks(json_string("t", "$")))).alias("tag"))
    return (tags.where(F.col("tag").isNotNull() & (F.col("tag") != ""))
            .groupBy("domain", "tag").agg(F.countDistinct("dataset_id").alias("datasets")))


# --------------------------------------------------------- locations & catalog

def lake_locations(descriptors: DataFrame, bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Table name and stage, descriptor, part and table locations of each dataset."""
    d = with_document(latest_good_descriptors(descriptors))
    d = d.withColumn("id", F.expr(json_string(DOC, "$.id")))
    stage = paths.stage_path(F.col("id"))
    return d.select(
        "domain", "dataset_id",
        paths.table_name(F.col("id")).alias("table_name"),
        stage.alias("stage_path"),
        paths.descriptor_path(stage).alias("descriptor_path"),
        F.concat(stage, F.lit("PART-000.csv")).alias("first_part_path"),
        paths.table_path(bucket, F.col("domain"), F.col("id")).alias("table_path"),
    )


def epoch_to_wall_clock(epoch_seconds: F.Column, tz: str) -> F.Column:
    """Epoch seconds as the wall-clock time (TIMESTAMP_NTZ) in zone ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_to_utc(epoch_seconds))


def epoch_to_utc(epoch_seconds: F.Column) -> F.Column:
    """Epoch seconds as a UTC TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", epoch_seconds, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def catalog_entry_build(descriptors: DataFrame, portals: DataFrame, tz: str = "UTC",
                        bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """The catalog record of every dataset with a valid latest descriptor.

    catalog and schema_name come from the dataset's portal (defaults when the
    portal leaves them null or the domain is not a portal). The portals table
    has one row per portal, so it is broadcast.
    """
    d = valid_descriptors(descriptors)
    d = d.withColumn("id", F.expr(json_string(DOC, "$.id")))
    p = F.broadcast(portals.select("domain", F.col("catalog").alias("p_catalog"),
                                   F.col("schema_name").alias("p_schema")))
    d = d.join(p, on="domain", how="left")
    return d.select(
        F.coalesce("p_catalog", F.lit(DEFAULT_CATALOG)).alias("catalog"),
        F.coalesce("p_schema", F.lit(DEFAULT_SCHEMA)).alias("schema_name"),
        paths.table_name(F.col("id")).alias("table_name"),
        F.expr(json_string(DOC, "$.name")).alias("name"),
        F.expr(json_string(DOC, "$.description")).alias("description"),
        paths.table_path(bucket, F.col("domain"), F.col("id")).alias("table_path"),
        F.expr(license_name(DOC)).alias("license_name"),
        epoch_to_wall_clock(F.expr(json_long(DOC, "$.publicationDate")), tz).alias("pub_date"),
        "domain", "dataset_id",
    )


# ------------------------------------------------------------- history

def descriptor_versions(descriptors: DataFrame) -> DataFrame:
    """The distinct documents of each dataset, numbered by first appearance."""
    good = good_fetches(descriptors).select("domain", "dataset_id", "raw", "fetch_id", "fetched_at")
    versions = good.groupBy("domain", "dataset_id", "raw").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min(F.struct("fetched_at", "fetch_id")).alias("_first"),
        F.max("fetched_at").alias("last_at"),
    ).select("domain", "dataset_id", "raw", "fetches", "last_at",
             F.col("_first.fetch_id").alias("first_fetch_id"), F.col("_first.fetched_at").alias("first_at"))
    numbered = sequence_within(versions, ["domain", "dataset_id"], ["first_at", "first_fetch_id"], "version")
    return numbered.select("domain", "dataset_id", F.col("version").cast("int").alias("version"),
                           "first_fetch_id", "first_at", "last_at", "fetches", "raw")


def descriptor_changes(descriptors: DataFrame) -> DataFrame:
    """What changed between consecutive good fetches of each dataset's descriptor.

    Fetches are numbered per dataset (skew-safe) and each is joined to its
    predecessor on (domain, dataset_id, number - 1), so no dataset's history
    has to sit in a single task.
    """
    good = good_fetches(descriptors)
    snap = good.select(
        "domain", "dataset_id", "fetch_id", "fetched_at",
        F.struct(
            F.expr(json_text(DOC, "$.rowsUpdatedAt")).alias("rows_updated"),
            F.expr(json_text(DOC, "$.name")).alias("name"),
            F.expr(json_text(DOC, "$.description")).alias("description"),
            F.expr(license_name(DOC)).alias("license"),
            F.expr(f"transform(filter({json_array(DOC, '$.columns')}, "
                   f"c -> {json_string('c', '$.fieldName')} IS NOT NULL), "
                   f"c -> named_struct('f', {json_string('c', '$.fieldName')}, "
                   f"'t', {json_text('c', '$.dataTypeName')}))").alias("cols"),
        ).alias("s"),
    )
    numbered = sequence_within(snap, ["domain", "dataset_id"], ["fetched_at", "fetch_id"], "n")
    prev = numbered.select("domain", "dataset_id", (F.col("n") + 1).alias("n"),
                           F.col("fetch_id").alias("previous_fetch_id"), F.col("s").alias("p"))
    pairs = numbered.join(prev, on=["domain", "dataset_id", "n"], how="inner")
    cur_names = "array_distinct(transform(coalesce(s.cols, array()), x -> x.f))"
    prev_names = "array_distinct(transform(coalesce(p.cols, array()), x -> x.f))"

    def type_of(side: str, name: str) -> str:
        return f"element_at(filter({side}.cols, x -> x.f = {name}), 1).t"

    scalar = ", ".join(
        f"CASE WHEN NOT (s.{k} <=> p.{k}) THEN named_struct('change', '{label}', "
        f"'field_name', CAST(NULL AS STRING)) END"
        for k, label in [("rows_updated", "rows_updated"), ("name", "name"),
                         ("description", "description"), ("license", "license")])
    changes = F.expr(
        f"concat("
        f"filter(array({scalar}), x -> x IS NOT NULL), "
        f"transform(array_except({cur_names}, {prev_names}), "
        f"  f -> named_struct('change', 'column_added', 'field_name', f)), "
        f"transform(array_except({prev_names}, {cur_names}), "
        f"  f -> named_struct('change', 'column_removed', 'field_name', f)), "
        f"transform(filter(array_intersect({cur_names}, {prev_names}), "
        f"  f -> NOT ({type_of('s', 'f')} <=> {type_of('p', 'f')})), "
        f"  f -> named_struct('change', 'column_type', 'field_name', f)))")
    out = pairs.select("domain", "dataset_id", "fetch_id", "previous_fetch_id",
                       F.explode(changes).alias("x"))
    return out.select("domain", "dataset_id", "fetch_id", "previous_fetch_id",
                      F.col("x.change").alias("change"), F.col("x.field_name").alias("field_name"))


# Reference SQL (DuckDB) over dataset_descriptors and portals; tests compare
# the jobs with it. LATEST_GOOD_SQL is the latest good descriptor selection.
LATEST_GOOD_SQL = """
SELECT domain, dataset_id, fetch_id, fetched_at, raw FROM (
  SELECT *, row_number() OVER (PARTITION BY domain, dataset_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM dataset_descriptors
  WHERE http_status = 200 AND coalesce(json_valid(raw), false)
    AND json_type(raw) = 'OBJECT' AND json_type(raw, '$.id') = 'VARCHAR')
WHERE rn = 1
"""


def _duck_string(path: str) -> str:
    return f"CASE WHEN json_type(raw, '{path}') = 'VARCHAR' THEN raw ->> '{path}' END"


def _duck_long(path: str) -> str:
    return (f"CASE WHEN json_type(raw, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(raw, '{path}') AS BIGINT) END")


DESCRIPTOR_FIELDS_SQL = f"""
SELECT domain, dataset_id,
       {_duck_string('$.id')} AS id, {_duck_string('$.name')} AS name,
       {_duck_string('$.description')} AS description, {_duck_string('$.category')} AS category,
       {_duck_long('$.publicationDate')} AS publication_date, {_duck_long('$.rowsUpdatedAt')} AS rows_updated_at,
       coalesce({_duck_string('$.license.name')}, 'Unknown') AS license_name,
       CAST(CASE WHEN json_type(raw, '$.columns') = 'ARRAY' THEN json_array_length(raw, '$.columns') END
            AS INTEGER) AS column_count,
       CAST(coalesce(CASE WHEN json_type(raw, '$.tags') = 'ARRAY' THEN json_array_length(raw, '$.tags') END, 0)
            AS INTEGER) AS tag_count
FROM ({LATEST_GOOD_SQL})
"""

LICENSE_BREAKDOWN_SQL = f"""
SELECT domain, coalesce({_duck_string('$.license.name')}, 'Unknown') AS license_name,
       count(DISTINCT dataset_id) AS datasets
FROM ({LATEST_GOOD_SQL}) GROUP BY 1, 2
"""

LAKE_LOCATIONS_SQL = f"""
SELECT domain, dataset_id, replace(id, '-', '_') AS table_name, 'stage/' || id || '/' AS stage_path,
       regexp_replace('stage/' || id || '/', '/+$', '') || '/metadata.json' AS descriptor_path,
       'stage/' || id || '/PART-000.csv' AS first_part_path,
       's3://lake-raw/delta/' || domain || '/' || id AS table_path
FROM (SELECT *, raw ->> '$.id' AS id FROM ({LATEST_GOOD_SQL}))
"""

COLUMN_TYPES_SQL = f"""
WITH l AS ({LATEST_GOOD_SQL}),
c AS (
  SELECT l.domain, l.dataset_id, i AS ordinal, json_extract(l.raw, '$.columns[' || i || ']') AS c
  FROM l, range(CAST(CASE WHEN json_type(l.raw, '$.columns') = 'ARRAY'
                     THEN json_array_length(l.raw, '$.columns') ELSE 0 END AS BIGINT)) AS t(i)),
t AS (
  SELECT c.*,
    CASE WHEN json_type(c, '$.fieldName') = 'VARCHAR' THEN c ->> '$.fieldName' END AS field_name,
    CASE WHEN json_type(c, '$.dataTypeName') = 'VARCHAR' THEN c ->> '$.dataTypeName' END AS data_type_name,
    json_type(c, '$.cachedContents.top') = 'ARRAY' AND coalesce((
      SELECT bool_and(coalesce(json_type(e, '$.item') = 'VARCHAR'
                  AND regexp_full_match(trim(e ->> '$.item'), '[+-]?[0-9]+')
                  AND TRY_CAST(trim(e ->> '$.item') AS BIGINT) IS NOT NULL, false))
      FROM (SELECT unnest(CAST(json_extract(c, '$.cachedContents.top') AS JSON[])) AS e)), true) AS all_int
  FROM c)
SELECT domain, dataset_id, CAST(ordinal AS INTEGER) AS ordinal, field_name, data_type_name,
  CASE spark_type WHEN 'BIGINT' THEN 'INTEGER' WHEN 'DOUBLE' THEN 'FLOAT' WHEN 'STRING' THEN 'VARCHAR'
                  WHEN 'TIMESTAMP_NTZ' THEN 'TIMESTAMP' ELSE 'BOOLEAN' END AS sql_type,
  spark_type
FROM (SELECT t.*, CASE data_type_name WHEN 'text' THEN 'STRING' WHEN 'date' THEN 'TIMESTAMP_NTZ'
        WHEN 'boolean' THEN 'BOOLEAN'
        WHEN 'number' THEN CASE WHEN coalesce(all_int, false) THEN 'BIGINT' ELSE 'DOUBLE' END
        ELSE 'STRING' END AS spark_type FROM t)
"""

TAG_FACETS_SQL = f"""
SELECT domain, tag, count(DISTINCT dataset_id) AS datasets FROM (
  SELECT domain, dataset_id, lower(trim(t ->> '$')) AS tag
  FROM ({LATEST_GOOD_SQL}),
       unnest(CASE WHEN json_type(raw, '$.tags') = 'ARRAY'
                   THEN CAST(json_extract(raw, '$.tags') AS JSON[]) ELSE CAST([] AS JSON[]) END) AS u(t)
  WHERE json_type(t) = 'VARCHAR')
WHERE tag <> '' GROUP BY 1, 2
"""

TYPE_MIX_SQL = f"""
SELECT domain, data_type_name, spark_type, count(*) AS columns, count(DISTINCT dataset_id) AS datasets
FROM ({COLUMN_TYPES_SQL}) GROUP BY 1, 2, 3
"""

DESCRIPTOR_VERSIONS_SQL = """
WITH g AS (
  SELECT * FROM dataset_descriptors
  WHERE http_status = 200 AND coalesce(json_valid(raw), false)
    AND json_type(raw) = 'OBJECT' AND json_type(raw, '$.id') = 'VARCHAR'),
v AS (
  SELECT domain, dataset_id, raw, fetch_id AS first_fetch_id, fetched_at AS first_at,
         count(*) OVER w AS fetches, max(fetched_at) OVER w AS last_at,
         row_number() OVER (PARTITION BY domain, dataset_id, raw ORDER BY fetched_at, fetch_id) AS rn
  FROM g WINDOW w AS (PARTITION BY domain, dataset_id, raw))
SELECT domain, dataset_id,
       CAST(row_number() OVER (PARTITION BY domain, dataset_id ORDER BY first_at, first_fetch_id) AS INTEGER)
         AS version,
       first_fetch_id, first_at, last_at, fetches, raw
FROM v WHERE rn = 1
"""
