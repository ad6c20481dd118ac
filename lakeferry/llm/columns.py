"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[ \t-\r]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also when body uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def packed(docs: DataFrame, *more: Column) -> DataFrame:
    """The input's row as one struct ``doc``, so that results beside it cannot clash with its columns."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"), *more)


def with_text(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of a packed ``doc`` with its text replaced, and its length where it is kept."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return [new.get(name, F.col("doc").getField(name)).alias(name) for name in docs.columns]
