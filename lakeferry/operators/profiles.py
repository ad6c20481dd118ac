"""One-pass approximate profiles of every field of every crawled dataset.

Rows are the decoded rows of each dataset's latest complete crawl. Each
profile is one aggregation keyed by (dataset_id, field_name) whose state is a
mergeable sketch, so partial aggregation bounds what any task sends for a
field no matter how many rows it has:

- distinct counts: HyperLogLog++ (``approx_count_distinct``), 1% relative
  standard error;
- frequent values: a frequent-items sketch (``approx_top_k``) tracking up to
  ``max_tracked`` items, whose count error is at most about 3.5 / max_tracked
  of the field's values; a value is reported when its estimate reaches
  ``report_share`` of them;
- quantiles: the Greenwald-Khanna style summary of ``percentile_approx`` with
  rank error 1 / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.strict_cast import as_double_expr
from lakeferry.operators import descriptors as desc
from lakeferry.operators.reports import chosen_rows


def field_values(pages: DataFrame) -> DataFrame:
    """(domain, dataset_id, field_name, value) of every field of the chosen crawls."""
    rows = chosen_rows(pages)
    return rows.select("domain", "dataset_id", F.explode("fields").alias("field_name", "value"))


def column_cardinality_approx(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact non-null counts and estimated distinct counts per field."""
    v = field_values(pages)
    return v.groupBy("dataset_id", "field_name").agg(
        F.count("value").alias("non_null"),
        F.approx_count_distinct("value", rsd).cast("long").alias("distinct_estimate"))


def approx_top_values(pages: DataFrame, report_share: float = 0.01, max_tracked: int = 16384) -> DataFrame:
    """Frequent values of every field with estimated counts.

    Values holding at least twice ``report_share`` of a field's values are
    always reported; values under half of it never are.
    """
    v = field_values(pages).where(F.col("value").isNotNull())
    k = int(2 / report_share) + 1  # no more values than this can hold half the share each
    g = v.groupBy("dataset_id", "field_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(value, {k}, {max_tracked})").alias("top"))
    items = g.select("dataset_id", "field_name", "n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("n") * report_share).select(
        "dataset_id", "field_name", F.col("t.item").alias("item"),
        F.col("t.count").cast("long").alias("count_estimate"))


def numeric_quantiles_approx(pages: DataFrame, descriptors: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and upper percentiles of every numeric field of every crawled dataset."""
    numeric = (desc.column_types(descriptors).where(F.col("spark_type").isin("BIGINT", "DOUBLE"))
               .select("domain", "dataset_id", "field_name", "spark_type")
               .dropDuplicates(["domain", "dataset_id", "field_name"]))
    v = field_values(pages).join(numeric, ["domain", "dataset_id", "field_name"])
    v = v.withColumn("x", F.expr(as_double_expr("value", "spark_type"))).where(F.col("x").isNotNull())
    g = v.groupBy("dataset_id", "field_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("dataset_id", "field_name", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
