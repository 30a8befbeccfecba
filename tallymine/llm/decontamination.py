"""Detect and remove benchmark contamination in training documents, using only Spark SQL expressions.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
A *window* is an n-gram of ``window_words`` consecutive words from a benchmark item; a shorter item forms a single
window of its own length. The window hashes are broadcast, every document position is looked up map-side, and each
hash match is verified by comparing the words. Only the matches are shuffled, along with, during removal, the
documents that a bitmap filter of the matched keys cannot rule out.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from tallymine.llm.frames import (
    eval_once,
    disable_broadcast,
    document_key,
    pack_rows,
    settle,
    materialize_result,
    split_by_key_bitmap,
    sanitize_text,
)
from tallymine.plans import bounds
from tallymine.plans.concurrency import union_all

WINDOW_WORDS = 10

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# Match the boundary between a separator and the start of a word, in text that has not been lowercased.
_SEPARATOR_CLASS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_START_PATTERN = f"(?<=[{_SEPARATOR_CLASS}])(?=[^{_SEPARATOR_CLASS}])"
_ENTRY_OVERHEAD_BYTES = 96


def normalized_words(text: Column) -> Column:
    """Tokenize ``text`` into an array of normalized words."""
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _hash_words(df: DataFrame, id_column: Column) -> DataFrame:
    tokenized = df.select(id_column, normalized_words(sanitize_text()).alias("words"))
    return tokenized.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )


def _explode_windows(tokenized: DataFrame) -> DataFrame:
    """Return one row per window of ``length`` words, with its 1-based ``start`` and its ``window_hash``.

    Generated code shares the arrays between rows by reference, so they must be dropped before any shuffle.
    """
    n_windows = size("words") - col("length") + 1
    windows = tokenized.withColumn(
        "start", explode(when(n_windows > 0, sequence(lit(1), n_windows)))
    )
    return windows.withColumn(
        "window_hash", xxhash64(F.slice("hashes", "start", "length"))
    )


def _window_text() -> Column:
    return array_join(F.slice("words", "start", "length"), " ")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct benchmark windows, each with the IDs of the ``items`` that contain it."""
    items = _hash_words(benchmark, col("item_id"))
    # Clamp the length to at least 1 so that an item with no words produces no windows.
    items = items.withColumn(
        "length", greatest(least(size("words"), lit(window_words)), lit(1))
    )
    windows = _explode_windows(items).select(
        "item_id", "length", "window_hash", _window_text().alias("window")
    )
    return windows.groupBy("window_hash", "window", "length").agg(
        collect_set("item_id").alias("items")
    )


def _find_verified_matches(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``key``, ``start``, ``length`` and ``items`` for every occurrence of a benchmark window.

    If the estimated size of the windows exceeds the broadcast limit, they are sharded and the documents are scanned
    once per shard.
    """
    entry_bytes = (
        octet_length("window")
        + octet_length(col("items").cast("string"))
        + _ENTRY_OVERHEAD_BYTES
    )
    total_bytes, lengths = windows.agg(
        F.sum(entry_bytes), collect_set("length")
    ).first()
    n_shards = math.ceil((total_bytes or 1) / bounds.BROADCAST_BYTES)
    tokenized = _hash_words(documents, document_key())
    doc_windows = _explode_windows(
        tokenized.withColumn("length", explode(lit(lengths).cast("array<int>")))
    )
    lookup = windows.select(col("window_hash").alias("known_hash"), "window", "items")
    # Use two inequalities: an equality would become part of the join key and build the text of non-matching windows too.
    join_condition = (col("window_hash") == col("known_hash")) & _window_text().between(
        lookup.window, lookup.window
    )
    shards = (
        lookup.filter(pmod("known_hash", lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    )
    matches = (
        doc_windows.join(broadcast(shard), join_condition).select(
            "key", "start", "length", "items"
        )
        for shard in shards
    )
    return union_all(map(settle, matches))


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return the sorted ``hit_words`` (1-based positions) and sorted ``item_ids`` for each contaminated ``key``."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")

    def aggregate_matches() -> DataFrame:
        matches = _find_verified_matches(
            documents, settle(_build_benchmark_windows(benchmark, window_words))
        )
        matched_words = matches.select(
            "key",
            "items",
            explode(expr("sequence(start, start + length - 1)")).alias("word"),
        )
        return matched_words.groupBy("key").agg(
            sort_array(collect_set("word")).alias("hit_words"),
            sort_array(array_distinct(flatten(collect_set("items")))).alias("item_ids"),
        )

    return materialize_result(documents.sparkSession, aggregate_matches)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` (1-based positions) and the matching ``item_ids`` for each row.

    A word is a hit if it is part of any matching window. Both arrays are sorted, and empty for a clean document.
    ``benchmark`` must have ``item_id`` and ``text`` columns. Null texts in either input have no words. An item with
    a null ID still matches but is omitted from ``item_ids``. Duplicate items have no effect, and duplicate
    documents each produce a row.
    """
    word_counts = documents.select(
        document_key(),
        size(normalized_words(sanitize_text())).cast("bigint").alias("n_words"),
    )
    joined = word_counts.join(
        disable_broadcast(_compute_contamination(documents, benchmark, window_words)),
        "key",
        "left",
    )
    array_columns = (
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return joined.select("key.doc_id", "n_words", *array_columns)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match and return the rest unchanged."""
    contaminated = _compute_contamination(documents, benchmark, window_words)
    candidates, clean = split_by_key_bitmap(pack_rows(documents), contaminated)
    return clean.unionByName(
        candidates.join(disable_broadcast(contaminated), "key", "left_anti")
    ).select("row.*")


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``. All rows are kept; clean texts are unchanged."""
    contaminated = _compute_contamination(documents, benchmark, window_words)
    candidates, clean = split_by_key_bitmap(pack_rows(documents), contaminated)
    joined = candidates.join(disable_broadcast(contaminated), "key", "left")

    def remove_matched_words(segments: Column) -> Column:
        positions = array_except(sequence(lit(0), size(segments) - 1), col("hit_words"))
        return array_join(transform(positions, lambda position: segments[position]), "")

    # Prepend a space so that segment 0 holds everything before the first word and segment n starts with word n.
    cleaned_text = substr(
        eval_once(
            split(concat(lit(" "), "row.text"), _WORD_START_PATTERN),
            remove_matched_words,
        ),
        lit(2),
    )
    text = when(col("hit_words").isNull(), col("row.text")).otherwise(cleaned_text)
    return (
        clean.select("row")
        .union(joined.select(col("row").withField("text", text)))
        .select("row.*")
    )
