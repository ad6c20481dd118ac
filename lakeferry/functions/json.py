"""Typed access to JSON documents held as text.

Descriptors are nested JSON documents of tens of kilobytes with optional,
sometimes mistyped, keys. They are parsed once per row into a VARIANT
(``try_parse_json``), and every field is read with ``variant_get`` on the JVM.
A value counts as present only when it has the JSON type the caller asks for:
a number never passes as text, and a JSON null is not a string.

All helpers take and return SQL expression text so they compose inside
``F.expr`` and inside higher-order functions such as ``transform``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant() names of the numeric variant types.
_NUMERIC_TYPES = "('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT')"


def sql_literal(text: str) -> str:
    """Quote a Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def vget(variant: str, path: str) -> str:
    """The sub-value at ``path`` as VARIANT; SQL NULL when the path is absent."""
    return f"variant_get({variant}, {sql_literal(path)})"


def vtype(variant: str, path: str = "$") -> str:
    """The variant type name of the value at ``path`` (e.g. STRING, OBJECT<...>, VOID)."""
    return f"schema_of_variant({vget(variant, path)})"


def json_string(variant: str, path: str) -> str:
    """The value at ``path`` when it is a JSON string, else NULL."""
    return (f"CASE WHEN {vtype(variant, path)} = 'STRING' "
            f"THEN variant_get({variant}, {sql_literal(path)}, 'string') END")


def json_long(variant: str, path: str) -> str:
    """The value at ``path`` as BIGINT when it is a JSON number, else NULL."""
    kind = vtype(variant, path)
    return (f"CASE WHEN {kind} IN {_NUMERIC_TYPES} OR {kind} LIKE 'DECIMAL%' "
            f"THEN try_variant_get({variant}, {sql_literal(path)}, 'bigint') END")


def json_array(variant: str, path: str) -> str:
    """The value at ``path`` as ARRAY<VARIANT> when it is a JSON array, else NULL."""
    return f"try_variant_get({variant}, {sql_literal(path)}, 'array<variant>')"


def json_is_object(variant: str, path: str = "$") -> str:
    return f"coalesce(startswith({vtype(variant, path)}, 'OBJECT<'), false)"


def json_text(variant: str, path: str) -> str:
    """Compact JSON text of the value at ``path``; NULL when absent.

    Two documents agree on a key exactly when these texts are equal (null-safe),
    so a missing key differs from a present one, even from a JSON null.
    """
    return f"to_json({vget(variant, path)})"


def parse_document(raw: str | Column) -> Column:
    """Parse JSON text to VARIANT; NULL for text that is not JSON."""
    raw_col = F.col(raw) if isinstance(raw, str) else raw
    return F.try_parse_json(raw_col)


def license_name(variant: str) -> str:
    """The catalog's license name: license.name when it is a string, else 'Unknown'.

    Covers an absent, null or empty license object and a null name.
    """
    return f"coalesce({json_string(variant, '$.license.name')}, 'Unknown')"


def has_string_id(variant: str) -> str:
    """True when the document is an object whose key ``id`` holds a string."""
    return f"coalesce({vtype(variant, '$.id')} = 'STRING', false)"


# A JSON number that is no part of a string, behind everything from the last one on. \G and the possessive marks (+)
# keep a match from starting inside a string and the matcher from going back.
_NUMBER = (r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+")*+)'
           r'(-?[0-9][0-9.eE+\-]*+)')
_MARK_ESCAPED = r"\u0001"  # goes before a number that is written as a string for a while


def json_records(body: Column) -> Column:
    """A JSON array of objects as ``array<map<string,string>>``, with numbers as they are written.

    Strings come as they are, booleans as 'true' and 'false', null as NULL, arrays and objects as compact JSON text.
    Spark's JSON reader would write numbers anew (1.50 as 1.5), so it gets them as marked strings, whose marks go again.
    """
    marked = F.regexp_replace(body, F.lit(_NUMBER), F.lit(f'$1"\\{_MARK_ESCAPED}$2"'))

    def unmarked(value: Column) -> Column:
        inside = F.regexp_replace(value, F.lit(r'"\\u0001(-?[0-9][0-9.eE+\-]*)"'), F.lit("$1"))
        return (F.when(value.startswith("\x01") & value.rlike(r"^\x01-?[0-9][0-9.eE+\-]*$"), F.substr(value, F.lit(2)))
                .when(value.contains(_MARK_ESCAPED), inside).otherwise(value))

    return F.transform(F.from_json(marked, "array<map<string,string>>"), lambda r: F.transform_values(r, lambda _, v: unmarked(v)))
