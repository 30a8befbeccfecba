"""Exact vocabulary statistics: top words, case variants and stop word coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit

from tallymine.functions.columns import commonest
from tallymine.functions.tokens import (
    APOSTROPHE,
    BOUNDARY,
    LOWERCASE,
    NORMALIZED,
    PLAIN,
    Tokenizer,
    lower_case,
)
from tallymine.operators.words import count_words, explode_words, sum_counts
from tallymine.plans.concurrency import union_all
from tallymine.plans.ranking import Ordering, top_n_per_group, top_n


def frequency_ordering() -> Ordering:
    """Return the sort order for all word rankings: descending count, with ties broken by code point."""
    return [desc("count"), "word"]


def get_most_frequent(counts: DataFrame, limit: int = 1) -> DataFrame:
    """Return the ``limit`` rows with the highest counts. Each task emits only its local top rows."""
    return counts.orderBy(*frequency_ordering()).limit(limit)


def top_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent words with their rank (``place``), ``share`` of all tokens and ``cumulative_share``."""
    total_count = counts.agg(F.sum("count")).scalar()
    cumulative_count = F.sum("count").over(Window.orderBy("place"))
    return top_n(counts, frequency_ordering(), limit).withColumns(
        {
            "share": col("count") / total_count,
            "cumulative_share": cumulative_count / total_count,
        }
    )


def rank_top_words_per_group(
    counts: DataFrame, group_col: str, limit: int
) -> DataFrame:
    """Return ``group_col``, ``place``, ``word`` and ``count`` for the most frequent words in each group."""
    return top_n_per_group(counts, group_col, frequency_ordering(), limit).select(
        group_col, "place", "word", "count"
    )


def find_case_variants(df: DataFrame, text_col: str) -> DataFrame:
    """Return words that appear with more than one casing, along with their most frequent spelling."""
    spelling_counts = count_words(df, text_col, APOSTROPHE).withColumnRenamed(
        "word", "spelling"
    )
    word_stats = spelling_counts.groupBy(lower_case(col("spelling")).alias("word")).agg(
        count("*").cast("int").alias("n_spellings"),
        F.sum("count").alias("count"),
        commonest("spelling", "count").alias("top_spelling"),
        F.max("count").alias("top_count"),
    )
    return word_stats.filter(col("n_spellings") > 1)


def compare_tokenizers(df: DataFrame, text_col: str) -> DataFrame:
    """Return one row per tokenizer with its token count, vocabulary size, number of words seen once and top word.

    The text is scanned twice instead of five times: three of the tokenizers never cross an ``APOSTROPHE``
    token boundary, so they run on that tokenizer's vocabulary instead of the raw text.
    """
    spelling_counts = count_words(df, text_col, APOSTROPHE)
    vocabularies = {
        BOUNDARY: count_words(df, text_col, BOUNDARY),
        APOSTROPHE: spelling_counts,
    }
    for tokenizer in (NORMALIZED, LOWERCASE, PLAIN):
        vocabularies[tokenizer] = sum_counts(
            explode_words(spelling_counts, "word", tokenizer, ["count"])
        )
    return union_all(
        counts.agg(
            lit(tokenizer.name).alias("tokenizer"),
            coalesce(F.sum("count"), lit(0)).alias("n_tokens"),
            count("*").alias("n_distinct"),
            count_if(col("count") == 1).alias("n_once"),
            commonest("word", "count").alias("top_word"),
            F.max("count").alias("top_count"),
        )
        for tokenizer, counts in vocabularies.items()
    )


def count_stop_word_hits(
    df: DataFrame, text_col: str, stop_words: DataFrame
) -> DataFrame:
    """Count the tokens each stop word removes with and without normalization; 0 indicates an unused entry."""

    def count_hits(tokenizer: Tokenizer, output_col: str) -> DataFrame:
        counts = count_words(df, text_col, tokenizer).withColumnRenamed(
            "count", output_col
        )
        return counts.join(stop_words.select("word"), "word", "left_semi")

    return (
        stop_words.select("word")
        .distinct()
        .join(count_hits(BOUNDARY, "case_sensitive_hits"), "word", "left")
        .join(count_hits(NORMALIZED, "normalized_hits"), "word", "left")
        .fillna(0)
    )


def find_stop_word_candidates(
    df: DataFrame,
    text_col: str,
    file_col: str,
    stop_words: DataFrame | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Return non-stop words that occur in at least ``min_share`` of all files, counting files with no words."""
    total_files = df.select(file_col).distinct().agg(count("*")).scalar()
    document_frequencies = (
        count_words(df, text_col, stop_words=stop_words, by=[file_col])
        .groupBy("word")
        .agg(count("*").alias("n_files"), F.sum("count").alias("count"))
    )
    file_shares = document_frequencies.select(
        "word", "n_files", (col("n_files") / total_files).alias("file_share"), "count"
    )
    return file_shares.filter(col("file_share") >= min_share)
