"""Read, write and parse CSV files and records, using the common dialect where quotes are escaped by doubling."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, bool_and, coalesce, col, get, size, when
from pyspark.sql.types import StructType

from tallymine.functions import records
from tallymine.functions.columns import named, quoted
from tallymine.functions.keys import DECIMAL_PATTERN
from tallymine.sources import filesystem
from tallymine.sources.hidden import prepare_readable_paths
from tallymine.sources.text import BYTE_ORDER_MARK

ROWS_PER_FILE = 2_000_000

# Numeric types from narrowest to widest, each with the regex its values must match.
_NUMERIC_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]+\z",
    "decimal(38, 0)": r"\A[+-]?[0-9]+\z",
    "double": rf"\A(?:{DECIMAL_PATTERN}|NaN|[+-]?Infinity)\z",
}


@dataclass(frozen=True)
class CsvFormat:
    """Format options for CSV files."""

    header: bool = True
    delimiter: str = ","
    #: Allow line breaks inside quoted values. This makes files unsplittable, so each is read by a single task.
    multiline: bool = False
    #: Record separator. If None, it is auto-detected, and occurrences inside values are read as line feeds.
    line_end: str | None = None

    def options(self) -> dict[str, str | bool]:
        """Return the options for Spark's batch or streaming CSV reader."""
        # Spark reads any field equal to nullValue as null. With a random sentinel, only unquoted empty fields are null.
        dialect_options = {"sep": self.delimiter, "nullValue": uuid4().hex}
        # Unless the quote is set to escape itself, the parser uses NUL for that and drops any NUL before a quote.
        dialect_options |= {"escape": '"', "charToEscapeQuoteEscaping": '"'}
        layout_options = {
            "header": self.header,
            "multiLine": self.multiline,
            "enforceSchema": False,
        }
        return (
            dialect_options
            | layout_options
            | ({"lineSep": self.line_end} if self.line_end else {})
        )


#: A header followed by one record per line. This is the common case, and it keeps files splittable across tasks.
DEFAULT_CSV_FORMAT = CsvFormat()
#: The format that ``write_csv`` produces with ``header=True``.
OUTPUT_CSV_FORMAT = CsvFormat(multiline=True, line_end="\n")


def _scan(
    spark: SparkSession,
    paths: Sequence[str],
    csv_format: CsvFormat,
    schema: StructType | str | None,
) -> DataFrame:
    return spark.read.options(**csv_format.options()).csv(
        list(map(filesystem.literal, paths)), schema=schema
    )


def read_csv(
    spark: SparkSession,
    path: str,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read CSV files verbatim, with all columns as strings unless a ``schema`` is given.

    ``path`` is a file, a directory or a glob pattern. Names starting with a dot or an underscore are included.
    A header mismatch between files fails the job instead of misaligning the columns.
    """
    return _scan(
        spark,
        prepare_readable_paths(spark, path, recursive=False).paths,
        csv_format,
        schema,
    )


def write_csv(df: DataFrame, path: str, header: bool = False) -> DataFrame:
    """Write ``df`` to a new directory and return the data read back from it. All values round-trip exactly.

    Null is written as an empty field and the empty string as a quoted empty field. Files with quoted line
    breaks are not splittable on read, so each file is limited to ``ROWS_PER_FILE`` rows.
    """
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = df.write.options(maxRecordsPerFile=ROWS_PER_FILE, **whitespace_options)
    # The writer quotes a leading comment character. Setting it to the byte order mark stops readers from dropping one.
    writer.option("comment", BYTE_ORDER_MARK).csv(
        path, header=header, escape='"', lineSep=OUTPUT_CSV_FORMAT.line_end
    )
    return _scan(
        df.sparkSession, [path], replace(OUTPUT_CSV_FORMAT, header=header), df.schema
    )


def infer_types(df: DataFrame, keep_spelling: bool = False) -> DataFrame:
    """Cast each string column to the narrowest numeric type that fits all its non-empty values, if there is one.

    With ``keep_spelling``, a type fits only if every value round-trips to the same string, so that codes such
    as ``01`` and ``1`` stay distinct. Spark's built-in schema inference would even parse ``1d`` as a number.
    """
    string_cols = [quoted(name) for name, dtype in df.dtypes if dtype == "string"]
    unpivoted_df = df.unpivot([], string_cols, "name", "value").filter("value != ''")
    value = col("value")
    numeric_df = unpivoted_df.withColumn(
        "value", when(value.rlike(_NUMERIC_PATTERNS["double"]), value)
    )

    def get_type_if_all_castable(dtype: str) -> Column:
        cast_value = when(value.rlike(_NUMERIC_PATTERNS[dtype]), value.try_cast(dtype))
        is_castable = cast_value.isNotNull() & (
            cast_value.cast("string") == value if keep_spelling else True
        )
        return when(bool_and(is_castable), dtype)

    inferred_types = (
        numeric_df.groupBy("name")
        .agg(coalesce(*map(get_type_if_all_castable, _NUMERIC_PATTERNS)))
        .collect()
    )
    return df.withColumns(
        {name: named(name).try_cast(dtype) for name, dtype in inferred_types if dtype}
    )


def parse_csv_lines(
    lines: DataFrame, column: str, field_names: Sequence[str]
) -> DataFrame:
    """Replace a ``column`` of single-line CSV records with the string columns ``field_names`` and a ``status``.

    The status is ``ok``, ``short`` or ``long`` depending on the field count. Records with malformed quoting,
    which Spark's CSV parser would silently repair, are ``broken`` and have all-null values. Empty fields are null.
    """
    passthrough_cols = [named(name) for name in lines.columns if name != column]
    n_fields = array_size("_fields")
    status = (
        when(n_fields.isNull(), "broken")
        .when(n_fields < len(field_names), "short")
        .when(n_fields > len(field_names), "long")
        .otherwise("ok")
    )
    field_cols = (
        records.unquote_csv_field(get("_fields", i)).alias(name)
        for i, name in enumerate(field_names)
    )
    split_df = lines.withColumn("_fields", records.split_csv_fields(named(column)))
    return split_df.select(*passthrough_cols, *field_cols, status.alias("status"))


def parse_ragged_lines(lines: DataFrame, column: str) -> DataFrame:
    """Replace a ``column`` of unquoted variable-length records with ``n_fields``, ``name`` and ``members``.

    ``name`` is the first field and ``members`` holds the remaining non-empty fields. Null and empty records are
    dropped. Spark's CSV reader would truncate every record to the field count of the first.
    """
    passthrough_cols = [named(name) for name in lines.columns if name != column]
    fields = col("_fields")
    split_df = lines.filter(named(column) != "").withColumn(
        "_fields", records.split_plain_fields(named(column))
    )
    return split_df.select(
        *passthrough_cols,
        size(fields).alias("n_fields"),
        records.head(fields).alias("name"),
        records.tail_fields(fields).alias("members"),
    )
