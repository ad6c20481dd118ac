"""Language identification with a convolutional network over bytes.

The network learns from pieces of labelled texts and judges every whole text in overlapping
windows of fixed length.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.byte_network import ByteNetwork
from lakeferry.llm.columns import packed
from lakeferry.llm.labelled_sample import choose_rows, pieces

UNKNOWN = "und"


def train(labelled: DataFrame, per_language: int = 600, per_text: int = 3) -> ByteNetwork | None:
    """Learn the values of ``lang`` from ``text``; None when no row has both.

    At most 1.2 x ``per_language`` texts of each language are used, ``per_text`` pieces of each.
    """
    rows = choose_rows(labelled.select("doc_id", "lang", "text"), "lang", per_language)
    texts, languages = pieces(rows, "lang", 256, per_text)
    return ByteNetwork(sorted(set(languages))).fit(texts, languages) if texts else None


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """One row per input row: ``doc`` (the input's row), ``lang_pred`` and ``score``.

    A text that is null, empty or without any letter, and every text when there is no network,
    gets ``und`` with score 0. Repeated rows are judged alike.
    """
    @F.pandas_udf("lang string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        chances = network.predict([text.encode() for text in texts])
        return pd.DataFrame({"lang": [network.classes[i] for i in chances.argmax(axis=1)],
                             "score": chances.max(axis=1)})

    has_letter = F.coalesce(F.col("doc.text").rlike(r"\p{L}"), F.lit(False))
    found = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network:
        found = F.when(has_letter, judge(F.coalesce("doc.text", F.lit("")))).otherwise(found)
    return packed(docs).select("doc", found.alias("found")).select(
        "doc", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
