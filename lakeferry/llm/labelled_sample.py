"""Bounded training samples: pieces of labelled texts, chosen by hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 17


def choose_rows(labelled: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every label, and never more than 1.2 times as many.

    One pass counts the labels, then rows are kept by the hash of their ``doc_id``, so the
    choice does not depend on how the table is partitioned.
    """
    counts = labelled.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    chosen = None
    for row in sorted(counts, key=lambda r: str(r[0])):
        share = min(1.0, per_class / row["count"])
        of_class = labelled.where((F.col(label) == row[0]) & (
            F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1_000_000)) < int(share * 1_000_000) + 1))
        of_class = of_class.limit(per_class * 6 // 5)
        chosen = of_class if chosen is None else chosen.unionAll(of_class)
    return labelled.limit(0) if chosen is None else chosen


def pieces(rows: DataFrame, label: str, length: int, per_text: int) -> tuple[list[bytes], list]:
    """Up to ``per_text`` pieces of ``length`` characters from all over each text, with its label."""
    spread = F.floor(F.greatest(F.char_length("text") - length, F.lit(0)) * F.col("at") / max(1, per_text - 1))
    cut = (rows.where(F.char_length("text") > 0)
           .select(label, "doc_id", "text", F.explode(F.sequence(F.lit(0), F.lit(per_text - 1))).alias("at"))
           .select(label, "doc_id", "at", F.substring("text", spread.cast("int") + 1, F.lit(length)).alias("piece"))
           .dropDuplicates([label, "doc_id", "piece"]))
    found = sorted(cut.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"], r["at"]))
    return [r["piece"].encode() for r in found], [r[label] for r in found]
