"""URL filter: fixed host and path rules first, then a logistic regression on character n-grams.

The model learns from a small table of labelled URLs. Its features are the n-grams of a URL's host
and path, hashed to a fixed number of columns, so unseen hosts are judged by how they are spelled.
Splitting, rules, features and predictions all run on the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.columns import lower_ascii, packed
from lakeferry.session import fresh_dir

GRAMS = (3, 4, 5)
FEATURES = 1 << 16
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty for a null or a text without ``://``."""
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, PARTS, 1)), F.regexp_extract(text, PARTS, 2)


def grams(host: Column, path: Column) -> Column:
    """The n-grams of host and path, each marked with the part it comes from."""
    def of(text: Column, mark: str) -> list[Column]:
        return [F.when(F.char_length(text) >= n, F.transform(
            F.sequence(F.lit(1), F.char_length(text) - n + 1),
            lambda i, n=n: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))).otherwise(
                F.array().cast("array<string>")) for n in GRAMS]

    return F.concat(*of(F.concat(F.lit("."), host, F.lit(".")), "host "), *of(path, "path "))


def features(urls: DataFrame) -> DataFrame:
    """Add the hashed n-grams of ``host`` and ``path`` as ``features``."""
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(urls.withColumn("grams", grams(F.col("host"), F.col("path")))).drop("grams")


def train(labelled: DataFrame, strength: float = 0.001) -> LogisticRegressionModel:
    """Fit on ``url`` and ``blocked`` (boolean); ``strength`` is the weight of the L2 penalty.

    The model is saved and loaded, which leaves its training summary behind. The summary holds the session, which cannot
    be sent to tasks once the session has observed a query.
    """
    host, path = url_parts(F.col("url"))
    rows = features(labelled.select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("label")))
    saved = fresh_dir(labelled.sparkSession, "url-model")
    LogisticRegression(regParam=strength, standardization=False, maxIter=50).fit(rows).save(saved)
    return LogisticRegressionModel.load(saved)


def judge(pages: DataFrame, model: LogisticRegressionModel, rules: list[Rule]) -> DataFrame:
    """One row per input row: ``doc`` (the input's row), ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    Of the rules that fit, the longest gives the verdict and is named in ``rule``; without one, a
    page is blocked when its ``score``, the model's probability, is at least a half. A null URL has an
    empty host and path and is judged by the model like any other.
    """
    host, path = url_parts(F.col("doc.url"))
    scored = model.transform(features(packed(pages).select("doc", host.alias("host"), path.alias("path"))))
    fitting = [F.when(rule.fits(F.col("host"), F.col("path")), F.struct(
        F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in sorted(rules, key=lambda r: -len(r.host + r.path))]
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    score = vector_to_array("probability")[1]
    return scored.select("doc", "host", "path", F.coalesce(*fitting, none).alias("ruled"), score.alias("score")).select(
        "doc", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", F.when(F.col("score") >= 0.5, "block").otherwise("allow")).alias("verdict"), "score")
