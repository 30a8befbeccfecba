"""Column expressions for parsing comma-separated records stored in a string column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    trim,
    when,
)

# Matches a quoted field (with "" as an escaped quote), a field that does not start with a quote, or an empty field.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'


def split_plain_fields(record: Column) -> Column:
    """Split a record on commas and trim spaces from each field, treating quotes as ordinary characters."""
    return transform(split(record, ","), lambda field: trim(field))


def head(fields: Column) -> Column:
    """Return the first field, or null if it is empty."""
    return nullif(get(fields, 0), lit(""))


def tail_fields(fields: Column) -> Column:
    """Return the non-empty fields after the first, preserving order."""
    return array_remove(F.slice(fields, 2, size(fields)), "")


def has_valid_quoting(record: Column) -> Column:
    """Check that every quoted field in a CSV record closes immediately before a comma or the end of the record."""
    return record.rlike(rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z")


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields, preserving their quotes. Return null if the quoting is malformed."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"({_CSV_FIELD_PATTERN}),"), 1
    )
    return when(has_valid_quoting(record), fields)


def unquote_csv_field(field: Column) -> Column:
    """Unquote and unescape a field from ``split_csv_fields``. Return null if the value is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
