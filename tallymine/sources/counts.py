"""Read and write count files, where each line holds a word and its count separated by a tab.

In the ``tsv`` format the word is unescaped and may contain tabs, so the last tab is the delimiter.
In the ``json`` format the word is a JSON string. Both use the text writer, because Spark's CSV writer
would trim and quote punctuation tokens.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    concat_ws,
    from_json,
    left,
    length,
    lit,
    substring_index,
    to_json,
)

from tallymine.sources.text import read_lines

CountFormat = Literal["tsv", "json"]


def write_counts(
    counts: DataFrame,
    path: str,
    count_format: CountFormat = "tsv",
    by: Sequence[str] = (),
) -> DataFrame:
    """Write ``word`` and ``count`` to a new directory and return the lines read back from it.

    Each file is sorted by word in byte order, and ``by`` lists the partition columns. The write fails if the
    directory already exists. The ``_SUCCESS`` marker appears only after all files are committed.
    """
    word = col("word")
    if count_format == "json":
        word = btrim(to_json(array(word)), lit("[]"))
    lines = counts.sortWithinPartitions(*by, "word").select(
        *by, concat_ws("\t", word, "count").alias("line")
    )
    lines.write.partitionBy(*by).text(path)
    return read_counts(counts.sparkSession, path, count_format)


def read_counts(
    spark: SparkSession, paths: str | Sequence[str], count_format: CountFormat = "tsv"
) -> DataFrame:
    """Read all count files under ``paths`` into ``word``, ``count`` and the raw ``line_text``."""
    count_str = substring_index("line_text", "\t", -1)
    word = left("line_text", length("line_text") - length(count_str) - 1)
    if count_format == "json":
        word = from_json(
            concat(lit("["), word, lit("]")), "array<string>", {"mode": "FAILFAST"}
        )[0]
    count = count_str.cast("bigint")
    return read_lines(spark, paths).select(
        word.alias("word"), count.alias("count"), "line_text"
    )
