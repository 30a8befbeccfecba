"""Test word counts, stop word lists and vocabulary reports on handwritten text."""

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit, raise_error

from tallymine.functions.tokens import APOSTROPHE, BOUNDARY
from tallymine.jobs import word_count
from tallymine.operators import sketches, vocabulary, words
from tallymine.plans.bounds import create_local_dataframe
from tallymine.plans.scratch import store
from tests.support import read_part_file_lines, rows_of, write_file


def make_lines_df(spark, *texts):
    return create_local_dataframe(
        spark, enumerate(texts), "line_no int, line_text string"
    )


def create_stop_words_df(spark, *entries):
    return create_local_dataframe(spark, zip(entries), "word string")


def test_stop_words_require_exact_match(spark):
    lines_df = make_lines_df(spark, "The cat, the hat.", None, "")
    stop_words_df = create_stop_words_df(spark, "The", "hat", "hat", ".", "cat ")
    assert rows_of(
        words.count_words(lines_df, "line_text", stop_words=stop_words_df)
    ) == [("cat", 1), ("the", 2)]
    assert rows_of(
        words.count_words(lines_df, "line_text", BOUNDARY, stop_words_df)
    ) == [(",", 1), ("cat", 1), ("the", 1)]
    hits_df = vocabulary.count_stop_word_hits(lines_df, "line_text", stop_words_df)
    assert rows_of(hits_df) == [
        (".", 1, 0),
        ("The", 1, 0),
        ("cat ", 0, 0),
        ("hat", 1, 1),
    ]


@pytest.mark.parametrize("inline_limit", [100, 1], ids=["short list", "long list"])
def test_drop_stop_words_preserves_rows_and_word_order(
    spark, monkeypatch, either_join, inline_limit
):
    monkeypatch.setattr(words, "INLINE_STOP_WORDS", inline_limit)
    lines_df = make_lines_df(spark, "z A b the z", "the a", "--", None)
    cleaned_df = words.drop_stop_words(
        lines_df,
        "line_text",
        create_stop_words_df(spark, "the", "a", "a", None),
        ["line_no"],
    )
    assert rows_of(cleaned_df) == [
        (0, ["z", "b", "z"], 5),
        (1, [], 2),
        (2, [], 0),
        (3, None, 0),
    ]


def test_rankings_break_ties_by_code_point(spark):
    counts_df = words.count_words(
        make_lines_df(spark, "b a 𝐀 ｚ B b a"), "line_text", APOSTROPHE
    )
    ranked = rows_of(vocabulary.top_words(counts_df, 4))
    assert [row[:3] for row in ranked] == [
        (1, "a", 2),
        (2, "b", 2),
        (3, "B", 1),
        (4, "ｚ", 1),
    ]
    assert ranked[-1][3:] == pytest.approx((1 / 7, 6 / 7))


def test_empty_text_yields_zero_totals_and_no_heavy_hitters(spark):
    lines_df = make_lines_df(spark, None, "")
    assert {
        row[1:] for row in rows_of(vocabulary.compare_tokenizers(lines_df, "line_text"))
    } == {(0, 0, 0, None, None)}
    assert sketches.find_heavy_hitters(
        words.explode_words(lines_df, "line_text"), 0.01
    ).isEmpty()


def test_document_frequency_denominator_includes_files_without_words(spark):
    lines_df = make_lines_df(spark, "up up down", "up", None, "!")
    assert rows_of(
        vocabulary.find_stop_word_candidates(lines_df, "line_text", "line_no")
    ) == [("up", 2, 0.5, 3)]


def test_sketches_from_separate_runs_are_mergeable(spark, tmp_path):
    word_dfs = [
        words.explode_words(make_lines_df(spark, text), "line_text", keep=["line_no"])
        for text in ("a b c a", "c d")
    ]
    first_df, second_df = (
        sketches.build_vocabulary_sketches(df, "line_no") for df in word_dfs
    )
    stored_df = store(first_df, str(tmp_path / "first"))
    assert rows_of(sketches.estimate_vocabulary_sizes(stored_df.union(second_df))) == [
        (6, 4)
    ]


def test_count_text_files_reads_recursively_and_writes_sorted_tsv(spark, tmp_path):
    write_file(tmp_path / "in" / "one.txt", "b a\r\nThe b\rc")
    write_file(tmp_path / "in" / "deeper" / "two words.txt", "B and\n\n")
    stop_files = [
        write_file(tmp_path / "first.txt", "the\r\n"),
        write_file(tmp_path / "second.txt", "c \nand"),
    ]
    word_count.count_text_files(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), stop_files=stop_files
    )
    assert read_part_file_lines(tmp_path / "out") == [["a\t1", "b\t3", "c\t1"]]
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_count_text_files_rejects_existing_output_and_missing_stop_word_file(
    spark, tmp_path
):
    input_path = write_file(tmp_path / "in.txt", "a")
    with pytest.raises(FileExistsError):
        word_count.count_text_files(spark, input_path, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        word_count.count_text_files(
            spark,
            input_path,
            str(tmp_path / "out"),
            stop_files=[input_path, f"{input_path}.missing"],
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("text", "expected"), [("Can't stop; can't STOP", ['"can"\t2']), ("...", [])]
)
def test_most_frequent_word(spark, tmp_path, text, expected):
    word_count.find_most_frequent_word(
        spark, write_file(tmp_path / "in.txt", text), str(tmp_path / "out")
    )
    assert read_part_file_lines(tmp_path / "out") == [expected]


def test_incremental_load_is_idempotent_and_failure_leaves_table_readable(
    spark, tmp_path
):
    table_path = str(tmp_path / "counts")
    word_count.add_text_delivery(make_lines_df(spark, "a b a"), table_path, "monday")
    failing_df = spark.range(1).select(
        raise_error(lit("disk gone")).cast("string").alias("line_text")
    )
    with pytest.raises(PySparkException, match="disk gone"):
        word_count.add_text_delivery(failing_df, table_path, "tuesday")
    assert rows_of(word_count.get_counts_since(spark, table_path, "monday")) == [
        ("a", 0, 2, 2),
        ("b", 0, 1, 1),
    ]
    for _ in range(2):
        word_count.add_text_delivery(make_lines_df(spark, "b c"), table_path, "tuesday")
    merged_df = word_count.get_counts_since(spark, table_path, "tuesday")
    assert rows_of(merged_df) == [("a", 2, 0, 2), ("b", 1, 1, 2), ("c", 0, 1, 1)]
