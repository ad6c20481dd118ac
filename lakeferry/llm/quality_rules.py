"""Line-first quality rules: drop bad lines, then reject documents that lost too much.

Each line of a text is judged on its own by three rules:

* punctuation: it holds a finished sentence and carries no more than three marks on two words;
* navigation: it is not a list of short entries between separators such as ``|`` or ``>``;
* boilerplate: it is no short line with a stock phrase of site footers, banners and licences.

Lines that fail are removed. A document is rejected when less than ``min_left`` of its text
is left, when it has too few words, or when runs of its own words repeat too much.
Everything is built from SQL functions, so a text never leaves the JVM and no row is moved.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.columns import let, packed, split_words

RUN = 8  # words in a run that must not repeat within a text
MARKS = r"[^\p{L}\p{M}\p{N}\s]"
FINISHED = r"[.!?…。！？][\p{Pe}\p{Pf}\"']*(\s|$)"
SEPARATORS = r"[|»›•·>]"
HAS_WORD = r"[^ \t-\r]"

SHORT_LINE = 40  # words; a longer line is prose, whatever phrases it holds

# Stock phrases of footers, banners and licence lines, in lower case.
BOILERPLATE = [
    "all rights reserved",
    "click here",
    "cookie policy",
    "copyright ©",
    "enable javascript",
    "licensed under",
    "log in to",
    "privacy policy",
    "sign up for",
    "subscribe to our",
    "terms of service",
    "terms of use",
]


def line_passes(line: Column) -> Column:
    """True for a line that every rule accepts; a line without a word is accepted."""
    words = F.char_length(line) - F.char_length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    few_separators = F.regexp_count(line, F.lit(SEPARATORS)) * 4 < words
    stock = let(F.lower(line), lambda low: reduce(or_, [low.contains(p) for p in BOILERPLATE]))
    # Separators are marks too, so most lines need only the first count.
    few_marks = let(F.regexp_count(line, F.lit(MARKS)), lambda marks: (marks * 2 <= words * 3) & (
        (marks * 4 < words) | few_separators))
    return ~line.rlike(HAS_WORD) | (line.rlike(FINISHED) & few_marks & ((words > SHORT_LINE) | ~stock))


def repeated_run_words(words: Column) -> Column:
    """Words inside an 8-word run that occurs twice or more in the same text, the first included."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - RUN), lambda i: F.xxhash64(*[h[i + k] for k in range(RUN)])))

    def covered(runs: Column) -> Column:
        # Sorted by hash, equal runs are neighbours; their places, in order, give the words covered.
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def places(s: Column) -> Column:
            same = F.filter(s, lambda x, i: ((i > 0) & (F.get(s, i - 1)["h"] == x["h"]))
                            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
            return F.sort_array(F.transform(same, lambda x: x["at"]))

        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
        return F.aggregate(let(ordered, places), start, lambda a, at: F.struct(
            (a["total"] + at + RUN - F.greatest(a["reach"], at)).alias("total"),
            (at + RUN).alias("reach")), lambda a: a["total"])

    counted = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
    return F.when(F.size(words) > RUN, counted).otherwise(0)


def apply_rules(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30,
                min_left: float = 0.5) -> DataFrame:
    """Judge every document and clean its text line by line.

    Returns one row per input row: ``doc`` (the input's row), ``clean_text`` (the lines that
    passed), the figures ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (long), ``left`` (share of characters kept), ``base_failed`` and ``kept``.

    A null or empty text has no words and is rejected; its clean text is empty. Repeated rows
    are judged alike, one by one. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    rows = packed(docs).withColumns({"words": split_words(F.col("doc.text")), "lines": F.split(text, "\n")})
    filled = let(F.filter("lines", lambda x: x.rlike(HAS_WORD)), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    rows = rows.select(
        "doc",
        F.array_join(F.filter("lines", line_passes), "\n").alias("clean_text"),
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        filled.cast("long").alias("n_dup_lines"),
        repeated_run_words(F.col("words")).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    left = F.coalesce(F.char_length("clean_text") / F.nullif(F.char_length(text), F.lit(0)), F.lit(0.0))
    return (rows.withColumns({"left": left, "base_failed": failed})
            .withColumn("kept", ~F.col("base_failed") & (F.col("left") >= min_left)))
