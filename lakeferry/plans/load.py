"""Loading a dataset that a portal exports as one single CSV file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.strict_cast import cast_text, fails
from lakeferry.plans.publish import free_name, publish_table
from lakeferry.sources.csv_blocks import BLOCK, read_large_csv


def load_export(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]], table_dir: str, block_size: int = BLOCK) -> str:
    """Publish a CSV file of any size as a table with these columns (names and types), bound by the file's header.

    The table also numbers the file's records from 1; the name of that column is returned. Columns that the file lacks are
    null, others of the file are dropped. A value that does not fit its type fails the load and leaves the old table as it is.
    """
    header, records = read_large_csv(spark, path, block_size)
    number = free_name("record", [name for name, _ in columns])

    def typed(name: str, kind: str) -> Column:
        if name not in header:
            return F.lit(None).cast(kind)
        message = F.concat(F.lit(f"{name} is no {kind} in record "), F.col("record"))
        text = F.get("values", F.lit(header.index(name)))
        return F.when(fails(f"get(values, {header.index(name)})", f"'{kind}'"), F.raise_error(message)).otherwise(cast_text(text, kind))

    publish_table(records.select(F.col("record").alias(number), *[typed(name, kind).alias(name) for name, kind in columns]), table_dir)
    return number
