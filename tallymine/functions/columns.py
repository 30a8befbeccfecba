"""Helpers for referencing and formatting columns.

The ``*_sql`` helpers return SQL strings. Saved models require them, and on wide tables they are much faster to
build than ``Column`` objects, where every operation is a JVM call.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    struct,
    unix_seconds,
)

UNKNOWN_CATEGORY = "?"

_SECONDS_PER_DAY = 86_400


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks from a file header."""
    return col(quoted(name))


def category_sql(name: str) -> str:
    """Return SQL that casts a column of any type to a string category, mapping null to ``UNKNOWN_CATEGORY``."""
    return f"coalesce(CAST({quoted(name)} AS STRING), '{UNKNOWN_CATEGORY}')"


def conditions_sql(column_names: Sequence[str]) -> str:
    """Return SQL for an array of ``column=category`` strings, one per column."""
    conditions = (
        string_literal_sql(f"{name}=") + " || " + category_sql(name)
        for name in column_names
    )
    return f"array({', '.join(conditions)})"


def format_array(values: Column | str, separator: str = "|") -> Column:
    """Format an array as a delimited string, for reports and other outputs that support only scalar values."""
    values = col(values) if isinstance(values, str) else values
    return array_join(values.cast("array<string>"), separator)


def string_literal_sql(value: str) -> str:
    """Return a SQL string literal, hex-encoded so that escaping rules and variable substitution cannot alter it."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def string_array_sql(values: Sequence[str]) -> str:
    """Return SQL for a constant string array, using a single literal regardless of its length."""
    return f"from_json({string_literal_sql(json.dumps(list(values)))}, 'array<string>')"


def string_array_literal(values: Sequence[str]) -> Column:
    """Return ``string_array_sql`` as a ``Column``."""
    return expr(string_array_sql(values))


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and positive or negative infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def concat_ws_strict(values: Sequence[Column | str], separator: str) -> Column:
    """Concatenate the values with ``separator``, returning null if any of them is null."""
    separator_lit = lit(separator)
    parts = [part for value in values for part in (separator_lit, value)]
    return concat(*parts[1:])


def commonest(value_col: str, count_col: str) -> Column:
    """Aggregate to the ``value_col`` of the row with the highest ``count_col``, breaking ties by smallest value."""
    return F.min(struct(-col(count_col), col(value_col)))[value_col]
