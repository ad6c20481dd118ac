"""Compaction: rewrite a table of many small files so that its row groups keep a minimum and a maximum size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeferry.functions.paths import quote_identifier
from lakeferry.plans import versions

ROWS_PER_FILE = 8_000_000  # about; a file holds whole row groups
ANY_SIZE = 1 << 40  # row groups are closed by their number of rows, never by their bytes


def numbered_rows(table: DataFrame) -> DataFrame:
    """Every row of a table as ``row``, with its ``position`` in the table from 0, files taken by name.

    A row's place in its file is known to the Parquet reader, so rows are not sorted: only the files' row counts are
    added up.
    """
    file = F.col("_metadata.file_path").alias("file")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = table.groupBy(file).agg(F.count("*").alias("rows")).select(
        "file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    columns = F.struct(*[F.col(quote_identifier(name)) for name in table.columns]).alias("row")
    rows = table.select(columns, file, F.col("_metadata.row_index").alias("at"))
    return rows.join(files, "file").select("row", (F.col("before") + F.col("at")).alias("position"))


def rows_per_group(rows: int, least: int, most: int) -> int:
    """The size that cuts ``rows`` into groups of ``least`` to ``most`` rows; the last group takes what is left."""
    if not 0 <= least <= most or not most:
        raise ValueError(f"no row group can hold {least} to {most} rows")
    groups = -(-rows // most) or 1
    return max(least, -(-rows // groups), 1)


def compact_table(spark: SparkSession, table_dir: str, min_rows_per_group: int = 0, max_rows_per_group: int = 100_000) -> None:
    """Rewrite a table's current version with row groups of ``min_rows_per_group`` to ``max_rows_per_group`` rows.

    Only one group of the whole table may be smaller. Each task gets whole groups, so it writes nothing but full groups
    and at most that one. The rows stay the same, repeated ones included; readers see the old files until all new ones are
    written.
    """
    table, current = versions.read(spark, table_dir), versions.latest(spark, table_dir)
    if not current.rows:
        return
    size = rows_per_group(current.rows, min_rows_per_group, max_rows_per_group)
    groups = numbered_rows(table).withColumn("group", F.expr(f"position div {size}"))
    files = -(-current.rows // max(size, ROWS_PER_FILE // size * size))
    folder = f"{table_dir}/data-{uuid.uuid4().hex[:12]}"
    (groups.repartition(files, "group").sortWithinPartitions("position").select("row.*")
     .write.option("parquet.block.row.count.limit", str(size)).option("parquet.block.size", str(ANY_SIZE)).parquet(folder))
    versions.commit(spark, table_dir, folder, current.rows, table.schema, label=f"compacted {current.number}")
