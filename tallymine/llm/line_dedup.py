"""Deduplicate runs of lines across a corpus, using only Spark SQL expressions.

Each text is split on ``\\n`` and its lines are grouped by content-defined chunking. A rolling hash over pairs of
adjacent line hashes scores every line break. A chunk boundary is placed at each local minimum: a break that scores
lower than the previous one and no higher than the next. Boundaries therefore depend only on nearby lines, so a
passage is chunked the same way wherever it appears, except at its edges. Boundaries are never adjacent, so chunks
have at least two lines, and three on average.

Blank lines are not scored and stay with the preceding line, so double spacing does not affect the boundaries. When
a single line repeats, all scores tie and there is no local minimum. As a fallback, a span of more than
``MAX_CHUNK_LINES`` lines with no boundary is split every two lines, counting from its start.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    get,
    inline,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallymine.llm.frames import (
    eval_once,
    disable_broadcast,
    document_key,
    pack_rows,
    settle,
    materialize_result,
)

MIN_LINES = 2
MAX_CHUNK_LINES = 8


def _pairwise(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Apply ``combine`` to each pair of adjacent array elements."""

    def combine_adjacent(elements: Column) -> Column:
        n_pairs = size(elements) - 1
        return zip_with(
            F.slice(elements, 1, n_pairs), F.slice(elements, 2, n_pairs), combine
        )

    return eval_once(values, combine_adjacent)


def _find_chunk_boundaries(hashes: Column) -> Column:
    """Given a text's line hashes, return the start offset of each chunk followed by the total line count."""
    n_lines = size(hashes)

    def find_local_minima(scores: Column) -> Column:
        inner_breaks = when(n_lines >= 4, sequence(lit(2), n_lines - 2)).otherwise(
            array()
        )
        return F.filter(
            inner_breaks,
            lambda i: (scores[i] < scores[i - 1]) & (scores[i] <= scores[i + 1]),
        )

    def split_long_span(start: Column, stop: Column) -> Column:
        return when(
            stop - start > MAX_CHUNK_LINES, sequence(start, stop - 2, lit(2))
        ).otherwise(array(start))

    # scores[i] is the score of the line break after the first i lines.
    scores = transform(
        hashes, lambda line_hash, i: xxhash64(get(hashes, i - 1), line_hash)
    )
    span_offsets = concat(
        array(lit(0)), eval_once(scores, find_local_minima), array(n_lines)
    )
    return concat(flatten(_pairwise(span_offsets, split_long_span)), array(n_lines))


def _split_into_chunks(lines: Column) -> Column:
    def build_chunks(non_blank_indices: Column) -> Column:
        """Build the chunks from the indices of the non-blank lines."""

        def build_chunk(boundary: Column, next_boundary: Column) -> Column:
            start = when(boundary == 0, 0).otherwise(get(non_blank_indices, boundary))
            n_lines = (
                coalesce(get(non_blank_indices, next_boundary), size(lines)) - start
            )
            return struct(
                start.alias("first_line"),
                n_lines.alias("n_lines"),
                (next_boundary - boundary).alias("n_filled"),
                array_join(F.slice(lines, start + 1, n_lines), "\n").alias("chunk"),
            )

        return _pairwise(
            eval_once(
                transform(non_blank_indices, lambda i: xxhash64(lines[i])),
                _find_chunk_boundaries,
            ),
            build_chunk,
        )

    return eval_once(
        F.filter(sequence(lit(0), size(lines) - 1), lambda i: lines[i].rlike(r"\S")),
        build_chunks,
    )


def explode_line_chunks(documents: DataFrame) -> DataFrame:
    """Return one row per chunk with the document ``key``, ``first_line``, ``n_lines``, ``n_filled`` and ``chunk``.

    ``first_line`` is 0-based and ``n_filled`` counts non-blank lines. Joining a text's chunks with newlines
    reproduces the text. A null text produces no chunks.
    """
    texts = documents.select(document_key(), "text").dropna(subset="text")
    return texts.select(
        "key", inline(eval_once(split("text", "\n"), _split_into_chunks))
    )


def _find_lines_to_remove(documents: DataFrame, min_lines: int) -> DataFrame:
    """Return the ``removed_lines`` indices for each ``key`` that has lines to remove."""

    def find_duplicate_lines() -> DataFrame:
        chunks = (
            explode_line_chunks(documents)
            .filter(col("n_filled") >= min_lines)
            .withColumn("hash", xxhash64("chunk"))
        )
        # Materialize aggregates before joining so that AQE can split the skewed partition of a very common chunk.
        duplicate_hashes = settle(
            chunks.groupBy("hash").count().filter(col("count") > 1).select("hash")
        )
        location = struct(
            col("key.doc_id").isNull().alias("nameless"), "key", "first_line"
        ).alias("place")
        candidates = chunks.join(
            disable_broadcast(duplicate_hashes), "hash", "left_semi"
        )
        candidates = settle(candidates.select("hash", "chunk", location, "n_lines"))
        first_occurrences = settle(
            candidates.groupBy("hash", "chunk").agg(F.min("place").alias("first_place"))
        )
        duplicates = candidates.join(
            disable_broadcast(first_occurrences), ["hash", "chunk"]
        ).filter(col("place") != col("first_place"))
        line_indices = expr(
            "sequence(place.first_line, place.first_line + n_lines - 1)"
        )
        return duplicates.groupBy("place.key").agg(
            sort_array(flatten(collect_set(line_indices))).alias("removed_lines")
        )

    return materialize_result(documents.sparkSession, find_duplicate_lines)


def _deduplicate_packed_rows(documents: DataFrame, min_lines: int) -> DataFrame:
    """Return the packed rows with their ``removed_lines`` and deduplicated ``text``."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), col("removed_lines")
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    joined = pack_rows(documents).join(
        disable_broadcast(_find_lines_to_remove(documents, min_lines)), "key", "left"
    )
    text = when(col("removed_lines").isNull(), col("row.text")).otherwise(
        eval_once(split("row.text", "\n"), join_remaining_lines)
    )
    return joined.select(
        "row",
        text.alias("text"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )


def find_repeated_lines(documents: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``removed_lines`` (0-based indices) and the deduplicated ``text`` for each row.

    A chunk with at least ``min_lines`` non-blank lines is removed if an earlier chunk is byte-identical, so the
    first occurrence is always kept. Chunks are ordered by document ID (nulls last), then by position in the
    document. Exact duplicate rows are treated as one document, and each gets the same result.
    A null text has no lines and stays null; an empty text is a single blank line.
    """
    n_lines = coalesce(regexp_count("row.text", lit("\n")) + 1, lit(0)).cast("bigint")
    return _deduplicate_packed_rows(documents, min_lines).select(
        "row.doc_id", n_lines.alias("n_lines"), "removed_lines", "text"
    )


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = MIN_LINES
) -> DataFrame:
    """Replace ``text`` with the result of ``find_repeated_lines``, dropping documents that become empty."""
    deduplicated = _deduplicate_packed_rows(documents, min_lines).filter(
        (size("removed_lines") == 0) | (col("text") != "")
    )
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
