"""Test the word queries on the sample tables."""

import json

import pytest

from tallymine.queries import words, words_sql
from tests.support import assert_matches_sql, query_name, run_sql

SQL_REFERENCE_CASES = [
    (words.word_count_documents, words_sql.DOCUMENT_WORD_COUNTS),
    (words.sum_by_key, words_sql.NORMALIZED_COUNTS),
    (words.sort_counts_by_word, words_sql.BOUNDARY_COUNTS),
    (words.pivot_words_by_folder, words_sql.WORDS_BY_FOLDER),
    (words.argmax, words_sql.MOST_FREQUENT_CONTENT_WORD),
    (words.sink_counts_tsv, words_sql.BOUNDARY_COUNT_LINES),
    (words.normalize_ascii, words_sql.NORMALIZED_LINES),
    (words.filter_empty_tokens, words_sql.LINES_WITHOUT_EMPTY_TOKENS),
    (words.tokenize_apostrophe, words_sql.NUMBERED_APOSTROPHE_TOKENS),
    (words.lowercase_tokens, words_sql.NUMBERED_LOWERCASE_TOKENS),
    (words.tokenize_word, words_sql.NUMBERED_PLAIN_CASED_TOKENS),
    (words.word_count_incremental, words_sql.COUNTS_BY_BATCH),
    (words.merge_count_files, words_sql.MERGED_FOLDER_COUNTS),
    (words.tokenize_boundary, words_sql.NUMBERED_BOUNDARY_TOKENS),
    (words.remove_stop_words, words_sql.LINES_WITHOUT_STOP_WORDS),
    (words.top_words, words_sql.TOP_WORDS),
    (words.top_words_per_file, words_sql.TOP_WORDS_PER_FILE),
    (words.tokenizer_comparison, words_sql.TOKENIZER_COMPARISON),
    (words.case_variants, words_sql.CASE_VARIANTS),
    (words.stop_word_hits, words_sql.STOP_WORD_HITS),
    (words.stop_word_candidates, words_sql.STOP_WORD_CANDIDATES),
]


@pytest.mark.parametrize(("query", "sql"), SQL_REFERENCE_CASES, ids=query_name)
def test_query_matches_reference_sql(spark, sf_dir, query, sql):
    assert_matches_sql(query(spark, sf_dir), sql, sf_dir)


def test_json_count_lines_are_valid_json(spark, sf_dir):
    written_df = words.sink_counts_json(spark, sf_dir)
    assert_matches_sql(written_df.drop("line_text"), words_sql.BOUNDARY_COUNTS, sf_dir)
    assert all(
        [json.loads(field) for field in line.split("\t")] == [word, n]
        for word, n, line in written_df.collect()
    )


def test_counts_are_sorted_by_word_in_utf8_byte_order(spark, sf_dir):
    tokens = [
        row.word.encode() for row in words.sort_counts_by_word(spark, sf_dir).collect()
    ]
    assert tokens == sorted(tokens)


def test_vocabulary_estimates_are_within_tolerance(spark, sf_dir):
    exact_sizes = {
        (r["scope"], r["folder"]): r
        for r in run_sql(words_sql.EXACT_VOCABULARY_SIZES, sf_dir).to_pylist()
    }
    estimates = words.approx_vocabulary_size(spark, sf_dir).collect()
    assert sorted((row.scope, row.folder) for row in estimates) == sorted(exact_sizes)
    for row in estimates:
        expected = exact_sizes[row.scope, row.folder]
        assert row.n_words == expected["n_words"]
        assert row.distinct_estimate == pytest.approx(
            expected["n_distinct"], rel=0.05, abs=2
        )


def test_heavy_hitter_estimates_are_within_error_bounds(spark, sf_dir):
    exact_counts = {
        r["word"]: r["count"]
        for r in run_sql(words_sql.CONTENT_WORD_COUNTS, sf_dir).to_pylist()
    }
    total = sum(exact_counts.values())
    heavy_hitters = words.approx_heavy_words(spark, sf_dir).collect()
    assert {row.word for row in heavy_hitters} >= {
        word for word, n in exact_counts.items() if n >= 0.001 * total
    }
    for row in heavy_hitters:
        assert row.total_words == total
        assert exact_counts[row.word] >= 0.0005 * total
        assert abs(row.count_estimate - exact_counts[row.word]) <= 0.0005 * total
