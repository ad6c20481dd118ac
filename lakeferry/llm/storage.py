"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeferry.session import fresh_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame once and read it back, so that several uses do not compute it again.

    The table also cuts the lineage: a lost executor costs only the work since it was written.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
