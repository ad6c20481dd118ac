"""Skew-safe ordering helpers.

``latest_by`` keeps one row per key with the greatest ordering tuple using an
aggregate of a struct, so Spark combines map-side before the shuffle: a key
holding a third of the rows still sends one row per task, never the group.

``sequence_within`` numbers rows 1, 2, ... within each key by an ordering, like
``row_number()`` over a window, without putting a whole key into one task. The
rows are range-partitioned on (key, order), numbered inside each range, and
shifted by the row counts of the earlier ranges of the same key.
``next_non_null_within`` looks ahead the same way. Both checkpoint the range
assignment, which the later steps read several times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.session import work_root


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              payload: Sequence[str], descending: bool = True) -> DataFrame:
    """One row per ``keys`` with the greatest (or least) ``order`` tuple.

    ``order`` must identify a row within its key (ties are broken by later
    order columns). Returns ``keys + order + payload`` columns.
    """
    packed = F.struct(*[F.col(c) for c in [*order, *payload]])
    pick = F.max(packed) if descending else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias("_pick"))
    return out.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in [*order, *payload]])


def _frozen_ranges(ranged: DataFrame) -> DataFrame:
    """Tag rows with their range partition and checkpoint the result.

    Later steps read the tagged rows several times; the reliable checkpoint (in
    the shared checkpoint folder) makes every read see the same assignment.
    """
    work_root(ranged.sparkSession)
    return ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def sequence_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                    name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key by ``order``.

    ``order`` must be a total order within a key. Works for any key size: the
    largest task holds one range partition, not one key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = _frozen_ranges(df.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range", *keys).orderBy(*order_cols)))
    counts = local.groupBy("_range", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    joined = local.join(before, on=["_range", *keys], how="inner")
    return joined.withColumn(name, (F.col("_local") + F.col("_before")).cast("long")).drop(
        "_range", "_local", "_before")


def next_non_null_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                         name: str = "next_value", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the first non-null ``value`` after each row within its key, by ``order``.

    Like ``first(value, ignorenulls) OVER (PARTITION BY keys ORDER BY order ROWS
    BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)`` but skew-safe: rows are
    range-partitioned on (key, order), looked up inside each range, and rows
    whose answer lies in a later range take the first value of the nearest
    later range of the same key. ``order`` must be a total order within a key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = _frozen_ranges(df.repartitionByRange(n, *[F.col(k) for k in keys], *[F.col(c) for c in order]))
    after = (Window.partitionBy("_range", *keys).orderBy(*order)
             .rowsBetween(1, Window.unboundedFollowing))
    local = ranged.withColumn("_local", F.first(value, ignorenulls=True).over(after))
    # no filter on ``ranged`` here: a filter would be pushed below the range
    # repartition and change its bounds; rows without a value get a NULL ordering
    has_value = F.col(value).isNotNull()
    firsts = (ranged.groupBy("_range", *keys)
              .agg(F.min_by(F.col(value), F.when(has_value, F.struct(*order))).alias("_first")))
    later = (Window.partitionBy(*keys).orderBy("_range").rowsBetween(1, Window.unboundedFollowing))
    carry = (ranged.select("_range", *keys).distinct()
             .join(firsts, ["_range", *keys], "left")
             .withColumn("_carry", F.first("_first", ignorenulls=True).over(later))
             .select("_range", *keys, "_carry"))
    out = local.join(carry, ["_range", *keys], "left")
    return out.withColumn(name, F.coalesce("_local", "_carry")).drop("_range", "_local", "_carry")
