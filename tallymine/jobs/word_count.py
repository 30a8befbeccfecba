"""Word count jobs that write count files or incrementally update a table of counts.

Jobs that write count files fail if the output directory exists, and return the contents of the written files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tallymine.functions.tokens import BOUNDARY, NORMALIZED, PLAIN, Tokenizer
from tallymine.operators.sketches import build_vocabulary_sketches
from tallymine.operators.vocabulary import get_most_frequent
from tallymine.operators.words import count_words, explode_words, sum_counts
from tallymine.plans.scratch import materialize, scratch_scope, store
from tallymine.sources.counts import CountFormat, read_counts, write_counts
from tallymine.sources.filesystem import require_path_absent
from tallymine.sources.stored import KeyedTable
from tallymine.sources.text import read_lines, read_stop_words


def _write_word_counts(counts: DataFrame, output: str, form: CountFormat) -> DataFrame:
    require_path_absent(counts.sparkSession, output)
    return write_counts(counts, output, form).select("word", "count")


@scratch_scope()
def count_text_files(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer: Tokenizer = NORMALIZED,
    stop_files: Sequence[str] = (),
    form: CountFormat | None = None,
) -> DataFrame:
    """Write token counts for the file or directory ``source`` to ``output``, excluding stop words in ``stop_files``.

    The output format ``form`` defaults to ``tsv`` for the boundary and normalized tokenizers, and to ``json`` for
    the Unicode word tokenizers.
    """
    form = form or ("tsv" if tokenizer in (BOUNDARY, NORMALIZED) else "json")
    stop_words = read_stop_words(spark, stop_files) if stop_files else None
    return _write_word_counts(
        count_words(read_lines(spark, source), "line_text", tokenizer, stop_words),
        output,
        form,
    )


@scratch_scope()
def find_most_frequent_word(
    spark: SparkSession, source: str, output: str, tokenizer: Tokenizer = PLAIN
) -> DataFrame:
    """Write the most frequent word in ``source``, if any, and its count to ``output`` as one ``json`` line."""
    return _write_word_counts(
        get_most_frequent(
            count_words(read_lines(spark, source), "line_text", tokenizer)
        ),
        output,
        "json",
    )


@scratch_scope()
def merge_count_files(
    spark: SparkSession, sources: Sequence[str], output: str, form: CountFormat = "tsv"
) -> DataFrame:
    """Sum existing count files into ``output`` without rereading the source text."""
    return _write_word_counts(
        sum_counts(read_counts(spark, sources, form)), output, form
    )


def sketch_vocabulary(
    lines: DataFrame, output: str, tokenizer: Tokenizer = NORMALIZED
) -> DataFrame:
    """Write ``n_words`` and a mergeable distinct-word ``sketch`` for each top-level ``folder`` in ``file_path``.

    Returns the new Parquet table ``output``. Pass it to ``estimate_vocabulary_sizes`` for cardinality estimates.
    """
    require_path_absent(lines.sparkSession, output)
    lines_with_folder = lines.withColumn("folder", substring_index("file_path", "/", 1))
    return store(
        build_vocabulary_sketches(
            explode_words(lines_with_folder, "line_text", tokenizer, ["folder"]),
            "folder",
        ),
        output,
    )


@scratch_scope()
def add_text_delivery(
    lines: DataFrame,
    folder: str,
    delivery: str,
    tokenizer: Tokenizer = NORMALIZED,
    stop_words: DataFrame | None = None,
) -> None:
    """Add the word counts of ``line_text`` to the totals stored in ``folder``. Idempotent per ``delivery`` name.

    Only the new text is scanned, and only the words it contains are upserted.
    """
    table = KeyedTable(lines.sparkSession, folder, ["word"])
    if table.has(delivery):
        return
    counts = count_words(lines, "line_text", tokenizer, stop_words)
    if table.exists():
        counts = materialize(counts)
        counts = sum_counts(counts.unionByName(table.read(among=counts)))
    table.upsert(counts, delivery)


def get_counts_since(spark: SparkSession, folder: str, delivery: str) -> DataFrame:
    """Return each word in ``folder`` with its ``earlier_count`` before ``delivery``, ``added_count`` and ``count``."""
    table = KeyedTable(spark, folder, ["word"])
    current_df = table.read()
    previous_df = (
        table.read(before=delivery)
        if table.exists(before=delivery)
        else current_df.limit(0)
    )
    joined_df = current_df.join(
        previous_df.withColumnRenamed("count", "earlier_count"), "word", "left"
    ).fillna(0)
    added_count = col("count") - col("earlier_count")
    return joined_df.select(
        "word", "earlier_count", added_count.alias("added_count"), "count"
    )
