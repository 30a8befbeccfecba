"""Word counts and vocabulary reports over ``corpus_lines``, ``documents`` and ``stop_words``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    lit,
    size,
    split,
)

from tallymine.functions.columns import format_array
from tallymine.functions.tokens import (
    APOSTROPHE,
    BOUNDARY,
    LOWERCASE,
    NORMALIZED,
    PLAIN,
    is_word,
    normalize,
)
from tallymine.jobs.word_count import (
    add_text_delivery,
    get_counts_since,
    sketch_vocabulary,
)
from tallymine.operators import pivot, sketches, vocabulary, words
from tallymine.plans.bounds import join_lookup, create_local_dataframe
from tallymine.plans.scratch import new_scratch_path, store
from tallymine.queries.inputs import LINE_KEY, load_corpus, load_stop_words
from tallymine.sources.counts import write_counts
from tallymine.sources.tables import read_table_repartitioned

# English articles, conjunctions and other function words.
ENGLISH_STOP_WORDS = ("a", "an", "and", "but", "is", "or", "the", "to")
LAST_BATCH_START = "2024-03-22 00:00:00+00:00"


def word_count_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count normalized words across all documents, excluding English stop words."""
    stop_words = create_local_dataframe(spark, zip(ENGLISH_STOP_WORDS), "word string")
    return words.count_words(
        read_table_repartitioned(spark, sf_dir, "documents"),
        "text",
        NORMALIZED,
        stop_words,
    )


def word_count_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored counts before and after the latest batch, which includes all lines with a null timestamp."""
    lines = load_corpus(spark, sf_dir)
    stop_words = load_stop_words(spark, sf_dir)
    counts_path = new_scratch_path(spark, "counts")
    is_earlier = coalesce(
        col("written_at") < lit(LAST_BATCH_START).cast("timestamp"), lit(False)
    )
    add_text_delivery(
        lines.filter(is_earlier), counts_path, "earlier", stop_words=stop_words
    )
    add_text_delivery(
        lines.filter(~is_earlier), counts_path, "latest", stop_words=stop_words
    )
    return get_counts_since(spark, counts_path, "latest")


def merge_count_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write boundary token counts partitioned by folder, then compute totals from the written files."""
    counts = words.count_words(
        load_corpus(spark, sf_dir), "line_text", BOUNDARY, by=["folder"]
    )
    written_counts = write_counts(
        counts, new_scratch_path(spark, "counts"), by=["folder"]
    )
    return words.merge_counts(written_counts).withColumnRenamed(
        "n_outputs", "n_folders"
    )


def sink_counts_tsv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write boundary token counts as unquoted TSV and return each line with its parsed word and count."""
    return write_counts(
        words.count_words(load_corpus(spark, sf_dir), "line_text", BOUNDARY),
        new_scratch_path(spark, "counts"),
    )


def sink_counts_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write boundary token counts with JSON-encoded keys and return each line with its parsed word and count."""
    counts = words.count_words(load_corpus(spark, sf_dir), "line_text", BOUNDARY)
    return write_counts(counts, new_scratch_path(spark, "counts"), "json")


def sum_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate normalized word counts from a stored table of per-file counts."""
    file_counts = words.count_words(
        load_corpus(spark, sf_dir), "line_text", by=["file_path"]
    )
    return words.sum_counts(store(file_counts, new_scratch_path(spark, "counts")))


def pivot_words_by_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot word counts by folder, store the wide table and return each word's counts as a comma-separated string."""
    file_counts = words.count_words(
        load_corpus(spark, sf_dir), "line_text", by=["folder", "file_path"]
    )
    pivoted_df = pivot.pivot_sums(
        store(file_counts, new_scratch_path(spark, "counts")), "word", "folder", "count"
    )
    wide_df = store(pivoted_df, new_scratch_path(spark, "words-by-folder"))
    array_df = wide_df.selectExpr(
        "word",
        f"CAST(array({', '.join(wide_df.columns[1:])}) AS ARRAY<BIGINT>) AS sums",
    )
    return array_df.select(
        "word",
        array_join(col("sums").cast("array<string>"), ",", "").alias("cells"),
        size(array_compact("sums")).alias("n_folders"),
        aggregate(
            array_compact("sums"), lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("count"),
    )


def sort_counts_by_word(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return boundary token counts globally sorted by token in UTF-8 byte order."""
    return words.count_words(load_corpus(spark, sf_dir), "line_text", BOUNDARY).orderBy(
        "word"
    )


def argmax(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent word, excluding stop words."""
    counts = words.count_words(
        load_corpus(spark, sf_dir),
        "line_text",
        stop_words=load_stop_words(spark, sf_dir),
    )
    return vocabulary.get_most_frequent(counts)


def normalize_ascii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each line to lowercase ASCII alphanumerics: remove apostrophes and replace other characters with spaces."""
    return load_corpus(spark, sf_dir).select(
        *LINE_KEY, normalize(col("line_text")).alias("normalized")
    )


def filter_empty_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each normalized line on spaces, drop the empty tokens and report how many were dropped."""
    tokenized_df = normalize_ascii(spark, sf_dir).withColumn(
        "pieces", split("normalized", " ")
    )
    non_empty_tokens = array_remove("pieces", "")
    n_empty = array_size("pieces") - array_size(non_empty_tokens)
    return tokenized_df.select(
        *LINE_KEY,
        format_array(non_empty_tokens, " ").alias("tokens"),
        n_empty.alias("n_empty"),
    )


def tokenize_apostrophe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each word with its position in the line, preserving case and contractions."""
    return words.explode_tokens_with_position(
        load_corpus(spark, sf_dir), "line_text", APOSTROPHE, LINE_KEY
    )


def lowercase_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each lowercased word with its position in the line, preserving contractions."""
    return words.explode_tokens_with_position(
        load_corpus(spark, sf_dir), "line_text", LOWERCASE, LINE_KEY
    )


def tokenize_word(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each word with its position in the line, preserving case and splitting on apostrophes."""
    return words.explode_tokens_with_position(
        load_corpus(spark, sf_dir),
        "line_text",
        replace(PLAIN, lowercase=False),
        LINE_KEY,
    )


def tokenize_boundary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each word and punctuation sequence with its position in the line."""
    tokens = words.explode_tokens_with_position(
        load_corpus(spark, sf_dir), "line_text", BOUNDARY, LINE_KEY
    )
    return tokens.withColumn("is_word", is_word(col("token")))


def remove_stop_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each line, remove its stop words and report how many words were kept and removed."""
    lines = words.drop_stop_words(
        load_corpus(spark, sf_dir),
        "line_text",
        load_stop_words(spark, sf_dir),
        LINE_KEY,
    )
    n_kept = coalesce(array_size("words"), lit(0))
    return lines.select(
        *LINE_KEY,
        format_array("words", " ").alias("cleaned"),
        n_kept.alias("n_kept"),
        (col("n_tokens") - n_kept).alias("n_removed"),
    )


def top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most frequent words and their share of the total count, excluding stop words."""
    counts = words.count_words(
        load_corpus(spark, sf_dir),
        "line_text",
        stop_words=load_stop_words(spark, sf_dir),
    )
    return vocabulary.top_words(counts, 100)


def top_words_per_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each file's five most frequent words and its total word count, excluding stop words from both."""
    stop_words = load_stop_words(spark, sf_dir)
    counts = words.count_words(
        load_corpus(spark, sf_dir), "line_text", stop_words=stop_words, by=["file_path"]
    )
    file_totals = counts.groupBy("file_path").agg(F.sum("count").alias("file_words"))
    return vocabulary.rank_top_words_per_group(counts, "file_path", 5).join(
        file_totals, "file_path"
    )


def tokenizer_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare corpus token statistics across the five tokenizers."""
    return vocabulary.compare_tokenizers(load_corpus(spark, sf_dir), "line_text")


def case_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find words with multiple spellings that differ only in case."""
    return vocabulary.find_case_variants(load_corpus(spark, sf_dir), "line_text")


def stop_word_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each stop word's case-sensitive and normalized matches in the corpus."""
    return vocabulary.count_stop_word_hits(
        load_corpus(spark, sf_dir), "line_text", load_stop_words(spark, sf_dir)
    )


def stop_word_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find candidate stop words: unlisted words that appear in at least half of all files."""
    return vocabulary.find_stop_word_candidates(
        load_corpus(spark, sf_dir),
        "line_text",
        "file_path",
        load_stop_words(spark, sf_dir),
    )


def approx_vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct word counts per folder and for the whole corpus from one stored sketch per folder."""
    folder_sketches = sketch_vocabulary(
        load_corpus(spark, sf_dir), new_scratch_path(spark, "sketches")
    )
    folder_estimates = sketches.estimate_vocabulary_sizes(
        folder_sketches, ["folder"]
    ).select(lit("folder").alias("scope"), "*")
    overall_estimate = sketches.estimate_vocabulary_sizes(folder_sketches).withColumns(
        {"scope": lit("all"), "folder": lit("")}
    )
    return folder_estimates.unionByName(overall_estimate)


def approx_heavy_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate counts of heavy hitters: words that make up at least 0.1% of the tokens after stop word removal."""
    tokens = words.explode_words(load_corpus(spark, sf_dir), "line_text")
    return sketches.find_heavy_hitters(
        join_lookup(tokens, load_stop_words(spark, sf_dir), "word", "left_anti"), 0.001
    )
