"""Publishing: staged text rows -> typed table, and table inspection.

A dataset is published only after every staged value has passed the strict
cast to its column's type; a dataset with a failing value is reported as
``cast_error`` and its existing table is left as it is. The write replaces the
table in full (rows missing from the new copy disappear) by a new version (see
``versions``), caps the rows per Parquet row group, and registers the table with
the dataset's name as its comment.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lakeferry.functions import paths
from lakeferry.functions.json import sql_literal
from lakeferry.functions.strict_cast import cast_text
from lakeferry.plans import versions
from lakeferry.sources.files import open_store

DEFAULT_MAX_ROWS_PER_GROUP = 100_000


def publish_table(df: DataFrame, table_dir: str, table_name: str | None = None,
                  comment: str | None = None, max_rows_per_group: int = DEFAULT_MAX_ROWS_PER_GROUP,
                  partition_by: Sequence[str] = ()) -> int:
    """Replace the table at ``table_dir`` with ``df``; return the rows written.

    The row count is observed during the write, not by a second pass. When
    ``table_name`` is given, readers find the new rows under that name in the
    session catalog, with ``comment``.

    The rows go to a new folder, which becomes the table's current version once
    they are all written: a failed write leaves the old table as it is.
    """
    obs = Observation("published")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        observed = observed.repartition(*partition_by)
    folder = f"{table_dir}/data-{uuid.uuid4().hex[:12]}"
    (observed.write.partitionBy(*partition_by)
     .option("parquet.block.row.count.limit", str(max_rows_per_group)).parquet(folder))
    rows = int(obs.get.get("rows", 0))
    versions.commit(df.sparkSession, table_dir, folder, rows, df.schema)
    if table_name:
        register_table(df.sparkSession, table_name, folder, comment)
    return rows


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores added until no column has it."""
    taken = {other.lower() for other in taken}
    while name in taken:
        name += "_"
    return name


def write_tables(rows: DataFrame, columns: Sequence[tuple[str, str]], values: Sequence[Column], keys: dict[str, Column],
                 folder: str, max_rows_per_group: int = DEFAULT_MAX_ROWS_PER_GROUP) -> list[str]:
    """Write the rows of many tables with the same columns by one job, in one folder for each value of ``keys``.

    ``values`` are the texts of ``columns``, which are cast to their types. Returns the names that the keys have in the
    folders' names; they differ from those given where a column has one already.
    """
    names = [name for name, _ in columns]
    folders = [free_name(key, names) for key in keys]
    (rows.select(*[cast_text(value, kind).alias(name) for value, (name, kind) in zip(values, columns, strict=True)],
                 *[key.alias(name) for name, key in zip(folders, keys.values(), strict=True)])
     .write.partitionBy(*folders).option("parquet.block.row.count.limit", str(max_rows_per_group)).parquet(folder))
    return folders


def table_schema(columns: Sequence[tuple[str, str]]) -> StructType:
    return StructType.fromDDL(", ".join(f"{paths.quote_identifier(name)} {kind}" for name, kind in columns))


def register_table(spark: SparkSession, table_name: str, folder: str, comment: str | None, schema: StructType | None = None) -> None:
    """Let a catalog name show the rows in ``folder``, in one step for those who read it.

    The name is a view. With a ``schema`` it shows an external table made for this copy, whose columns are known without
    a job that reads its files: a run may register thousands of tables.
    """
    source = f"parquet.{paths.quote_identifier(folder)}"
    if schema is not None:
        source = paths.quote_identifier(f"{table_name}_{uuid.uuid4().hex[:12]}")
        spark.catalog.createTable(source, path=folder, source="parquet", schema=schema)
    comment_sql = f" COMMENT {sql_literal(comment)}" if comment is not None else ""
    spark.sql(f"CREATE OR REPLACE VIEW {paths.quote_identifier(table_name)}{comment_sql} AS SELECT * FROM {source}")


def create_empty_table(spark: SparkSession, ddl: str, table_dir: str, table_name: str | None = None,
                       comment: str | None = None) -> None:
    """Publish an empty table with exactly the columns of ``ddl``."""
    empty = spark.createDataFrame([], ddl)
    publish_table(empty, table_dir, table_name, comment)


def table_manifest(spark: SparkSession, table_dir: str, partition_columns: Sequence[str] = ()) -> DataFrame:
    """The data files of a published table with their row counts.

    Uses the ``_metadata`` file column, so only partition values (never data
    columns) are read.
    """
    df = versions.read(spark, table_dir)
    return df.groupBy(F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_size").alias("file_size"), *partition_columns).agg(
        F.count(F.lit(1)).alias("row_count"))


_ROW_GROUPS = StructType([StructField("file_path", StringType()), StructField("row_group", LongType()),
                          StructField("row_count", LongType())])


def _footer_row_groups(batches):
    import pandas as pd
    import pyarrow.parquet as pq

    for pdf in batches:
        out = []
        for path in pdf["file_path"]:
            filesystem, inner = open_store(path)
            with filesystem.open_input_file(inner) as handle:
                meta = pq.ParquetFile(handle).metadata
                for i in range(meta.num_row_groups):
                    out.append((path, i, meta.row_group(i).num_rows))
        yield pd.DataFrame(out, columns=["file_path", "row_group", "row_count"])


def row_group_layout(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per row group of every data file of a Parquet table, read from footers.

    Footers are read by Spark tasks, one group of files per task; only file
    names are listed on the driver.
    """
    files = versions.read(spark, table_dir).inputFiles()
    listing = spark.createDataFrame([(f,) for f in sorted(files)], "file_path string")
    return listing.mapInPandas(_footer_row_groups, _ROW_GROUPS)
