"""Readers for plain UTF-8 text files. CRLF, CR and LF are all treated as line terminators.

All files are read regardless of name, except for the progress markers that jobs write to a directory. By default,
Spark would silently skip every name that starts with a dot or an underscore.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    substr,
    url_decode,
    when,
)

from tallymine.plans.bounds import join_lookup, create_local_dataframe
from tallymine.plans.scratch import materialize, new_scratch_path
from tallymine.session import unless_configured
from tallymine.sources import filesystem
from tallymine.sources.hidden import prepare_readable_paths

BYTE_ORDER_MARK = "\ufeff"

_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


def _scan(
    spark: SparkSession, paths: Sequence[str], **options: str | bool
) -> DataFrame:
    """Read text files recursively, failing on corrupt or missing files regardless of the session config."""
    reader = spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    # Cap listing parallelism: Spark would launch one task per subdirectory, and task startup would dominate.
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    with unless_configured(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks)},
    ):
        return reader.text(list(map(filesystem.literal, paths)), **options)


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], column: str = "line_text"
) -> DataFrame:
    """Return one row per line of the given files, glob patterns and directory trees, each of which must exist.

    A byte order mark (BOM) at the start of a file is treated as an encoding signature and stripped.
    """
    return _scan(spark, prepare_readable_paths(spark, paths).paths).withColumnRenamed(
        "value", column
    )


def _read_raw_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``uri`` and ``value`` for every line, restoring the byte order marks (BOMs) that Spark strips."""
    uri = col("_metadata.file_path").alias("uri")
    size = col("_metadata.file_size").alias("size")
    lines = _scan(spark, paths).select(
        uri, "value", (col("_metadata.file_block_start") == 0).alias("at_start")
    )
    # Counting one LF per line, the bytes read are two or three short of the file size only if the file had a BOM.
    uncompressed_lines = (
        _scan(spark, paths, lineSep="\n")
        .filter(~uri.rlike(_COMPRESSED_SUFFIX_PATTERN))
        .select(uri, size, "value")
    )
    byte_counts = uncompressed_lines.groupBy("uri", "size").agg(
        F.sum(octet_length("value") + 1).alias("n_read")
    )
    bom_files = materialize(
        byte_counts.filter(col("n_read") < col("size")).select("uri")
    )
    if bom_files.isEmpty():
        return lines
    numbered_lines = lines.withColumn(
        "number", when(col("at_start"), monotonically_increasing_id())
    )
    bom_file_lines = materialize(
        join_lookup(numbered_lines, bom_files, "uri", "left_semi")
    )
    with_first_number = join_lookup(
        bom_file_lines,
        bom_file_lines.groupBy("uri").agg(F.min("number").alias("first")),
        "uri",
    )
    bom_prefix = when(col("number") == col("first"), BYTE_ORDER_MARK)
    restored_lines = with_first_number.select("uri", concat_ws("", bom_prefix, "value"))
    return (
        join_lookup(lines, bom_files, "uri", "left_anti")
        .select("uri", "value")
        .union(restored_lines)
    )


def read_text_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return ``file_path`` (relative to ``root``) and the verbatim ``line_text`` for every line under ``root``.

    Byte order marks are preserved; detecting them requires an extra pass over the files.
    """
    paths, original_paths = prepare_readable_paths(spark, root)
    lines = _read_raw_lines(spark, paths)
    if original_paths:
        uri_pairs = (
            [filesystem.get_file_uri(spark, path) for path in pair]
            for pair in original_paths.items()
        )
        lines = join_lookup(
            lines,
            create_local_dataframe(spark, uri_pairs, "uri string, original string"),
            "uri",
            "left",
        )
        lines = lines.withColumn("uri", coalesce("original", "uri"))
    escaped_path = substr("uri", lit(len(filesystem.get_folder_uri(spark, root)) + 1))
    return lines.select(
        unescape_path(escaped_path).alias("file_path"), col("value").alias("line_text")
    )


def unescape_path(path: Column) -> Column:
    """Percent-decode a path, preserving plus signs, which ``url_decode`` alone would convert to spaces."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def read_stop_words(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return the distinct entries of the given stop word files as ``word``, one verbatim entry per line.

    Each file is read in ``wholetext`` mode, which also preserves a byte order mark.
    """
    file_contents = _scan(
        spark, prepare_readable_paths(spark, paths).paths, wholetext=True
    )
    entries = regexp_extract_all("value", lit(r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"))
    return file_contents.select(explode(entries).alias("word")).distinct()
