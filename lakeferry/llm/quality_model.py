"""Document quality as a learned probability, from a convolutional network over bytes.

Filters slide over overlapping chunks that together cover the whole text; each chunk keeps its
strongest responses, and the chunks' evidence is averaged into one probability per document.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.byte_network import ByteNetwork
from lakeferry.llm.columns import packed
from lakeferry.llm.labelled_sample import choose_rows, pieces


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1200, per_text: int = 3) -> ByteNetwork | None:
    """Learn ``labels.quality`` (0 or 1) from the texts of ``docs``; None without both classes.

    At most 1.2 x ``per_class`` labelled documents of each class are used. The labels are chosen
    first, so only these few rows are sent to the texts.
    """
    chosen = choose_rows(labels.select("doc_id", "quality"), "quality", per_class)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts, quality = pieces(rows, "quality", 256, per_text)
    return ByteNetwork([0, 1], widths=(3, 5), filters=12).fit(texts, quality) if len(set(quality)) == 2 else None


def score(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """One row per input row: ``doc`` (the input's row) and ``score``, the chance of label 1.

    Null and empty texts score 0; without a network every text scores 0. Repeated rows score alike.
    """
    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series(network.predict([text.encode() for text in texts])[:, 1])

    text = F.coalesce("doc.text", F.lit(""))
    value = F.when(text != "", judge(text)).otherwise(0.0) if network else F.lit(0.0)
    return packed(docs).select("doc", value.alias("score"))
