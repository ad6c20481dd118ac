"""Column type inference from a descriptor's column entries.

A portal column entry carries ``dataTypeName`` and, optionally, cached
statistics with the column's most frequent values. Storage types follow this
rule (names match exactly, case included):

    text    -> STRING          date    -> TIMESTAMP_NTZ     boolean -> BOOLEAN
    number  -> BIGINT when cachedContents.top is an array whose every entry has
               an ``item`` that is a JSON string holding, once trimmed, an
               optional sign and digits within 64 bits (an empty list passes);
               DOUBLE otherwise (no cache, no top, a missing or null item, a
               JSON number, '1.0', '1_000', values past 64 bits)
    other   -> STRING          (point, url, money, calendar_date, 'Number', ...)

The same types are also given in the SQL dialect of the cast lists
(INTEGER, FLOAT, VARCHAR, TIMESTAMP, BOOLEAN).

Everything is a SQL expression over a VARIANT column entry, so inference runs
inside ``transform`` over a descriptor's column array on the executors.
"""

from __future__ import annotations

from lakeferry.functions.json import json_array, json_string, sql_literal, vtype

# Storage type -> name in the SQL dialect of cast lists.
SQL_TYPE_NAMES = {
    "BIGINT": "INTEGER",
    "DOUBLE": "FLOAT",
    "STRING": "VARCHAR",
    "TIMESTAMP_NTZ": "TIMESTAMP",
    "BOOLEAN": "BOOLEAN",
}

_INTEGER_TEXT = sql_literal(r"^[+-]?[0-9]+$")
_EDGE_BLANKS = sql_literal(r"^\s+|\s+$")


def trim_blanks(expr: str) -> str:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return f"regexp_replace({expr}, {_EDGE_BLANKS}, '')"


def is_integer_text(expr: str) -> str:
    """True when the text, trimmed, is an optional sign and digits within 64 bits."""
    trimmed = trim_blanks(expr)
    return (f"coalesce(regexp_like({trimmed}, {_INTEGER_TEXT}) "
            f"AND try_cast({trimmed} AS BIGINT) IS NOT NULL, false)")


def item_is_integer(entry: str) -> str:
    """True when a top-values entry has a string ``item`` holding an integer."""
    item = json_string(entry, "$.item")
    return f"coalesce({vtype(entry, '$.item')} = 'STRING' AND {is_integer_text(item)}, false)"


def top_all_integer(column: str, entry_var: str = "e") -> str:
    """True when cachedContents.top is an array and all its items are integers."""
    top = json_array(column, "$.cachedContents.top")
    return f"coalesce(forall({top}, {entry_var} -> {item_is_integer(entry_var)}), false)"


def spark_type_of(column: str) -> str:
    """Storage type name (BIGINT, DOUBLE, STRING, TIMESTAMP_NTZ, BOOLEAN) of a column entry."""
    dtn = json_string(column, "$.dataTypeName")
    return (f"CASE {dtn} WHEN 'text' THEN 'STRING' WHEN 'date' THEN 'TIMESTAMP_NTZ' "
            f"WHEN 'boolean' THEN 'BOOLEAN' "
            f"WHEN 'number' THEN CASE WHEN {top_all_integer(column)} THEN 'BIGINT' ELSE 'DOUBLE' END "
            f"ELSE 'STRING' END")


def sql_type_of(spark_type: str) -> str:
    """Map a storage type name expression to the SQL dialect of cast lists."""
    branches = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SQL_TYPE_NAMES.items())
    return f"CASE {spark_type} {branches} END"
