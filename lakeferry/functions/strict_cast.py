"""Strict text-to-type conversion of staged values.

A staged value converts to its column's storage type only when its text,
trimmed of blanks, has the exact shape of that type:

    BIGINT         optional sign and digits, within 64 bits ('1.5', '17.0' fail)
    DOUBLE         decimal number with optional exponent, NaN or Infinity
    TIMESTAMP_NTZ  yyyy-MM-dd, optionally T or a space and HH:mm:ss with up to
                   six fraction digits, naming a real calendar instant
    BOOLEAN        true/false/t/f/yes/no/y/n/1/0 in any case
    STRING         anything

Empty fields are null and never fail. Conversions are Spark casts guarded by a
pattern, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeferry.functions.types import is_integer_text, trim_blanks
from lakeferry.functions.json import sql_literal

_DOUBLE_TEXT = sql_literal(r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity|NaN)$")
_TIMESTAMP_TEXT = sql_literal(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$")
_BOOLEAN_WORDS = "('true', 'false', 't', 'f', 'yes', 'no', 'y', 'n', '1', '0')"

SUPPORTED_TYPES = ("BIGINT", "DOUBLE", "STRING", "TIMESTAMP_NTZ", "BOOLEAN")


def passes_expr(value: str, spark_type: str) -> str:
    """SQL: true when the non-null ``value`` converts to ``spark_type`` (both expressions)."""
    t = trim_blanks(value)
    return (f"CASE {spark_type} "
            f"WHEN 'BIGINT' THEN {is_integer_text(value)} "
            f"WHEN 'DOUBLE' THEN coalesce(regexp_like({t}, {_DOUBLE_TEXT}), false) "
            f"WHEN 'TIMESTAMP_NTZ' THEN coalesce(regexp_like({t}, {_TIMESTAMP_TEXT}) "
            f"  AND try_cast({t} AS TIMESTAMP_NTZ) IS NOT NULL, false) "
            f"WHEN 'BOOLEAN' THEN lower({t}) IN {_BOOLEAN_WORDS} "
            f"ELSE true END")


def fails(value: str, spark_type: str) -> Column:
    """True for a non-empty value that does not convert to its type."""
    return F.expr(f"{value} IS NOT NULL AND {value} <> '' AND NOT ({passes_expr(value, spark_type)})")


def as_double_expr(value: str, spark_type: str) -> str:
    """SQL: the value as DOUBLE when it passes a numeric strict cast, else NULL."""
    t = trim_blanks(value)
    return (f"CASE WHEN {value} IS NOT NULL AND {value} <> '' AND ({passes_expr(value, spark_type)}) "
            f"THEN try_cast({t} AS DOUBLE) END")


def cast_text(value: Column, spark_type: str) -> Column:
    """Convert text to a fixed storage type; NULL for empty text.

    Callers check ``fails`` first: a value that fails is not silently nulled.
    """
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    empty = value.isNull() | (value == "")
    if spark_type == "STRING":
        return F.when(~empty, value)
    if spark_type not in SUPPORTED_TYPES:
        raise ValueError(f"unsupported storage type {spark_type}")
    return F.when(~empty, trimmed.try_cast(spark_type.lower()))
