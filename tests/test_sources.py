"""Test lossless count file and CSV round trips, malformed record parsing, and stored tables."""

from itertools import chain, product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, count, count_distinct

from tallymine.jobs.word_count import count_text_files
from tallymine.operators.profiling import profile_columns
from tallymine.plans.bounds import create_local_dataframe
from tallymine.sources import delimited, stored
from tallymine.sources.counts import write_counts
from tallymine.sources.delimited import CsvFormat
from tallymine.sources.stored import KeyedTable, VersionedTable
from tallymine.sources.tables import read_table_repartitioned
from tallymine.sources.text import (
    BYTE_ORDER_MARK,
    read_lines,
    read_stop_words,
    read_text_tree,
)
from tests.support import read_part_file_lines, rows_of, write_file

# Synthetic data: every string of one to three characters drawn from those that file formats treat specially.
EDGE_CASE_STRINGS = [
    "".join(chars)
    for n in (1, 2, 3)
    for chars in product('a,"\\ \t#[]é😀\u2028\n\r', repeat=n)
]


@pytest.mark.parametrize("form", ["tsv", "json"])
def test_count_file_round_trip_preserves_tokens(spark, tmp_path, form):
    counts = [
        (word, 2**40 + n)
        for n, word in enumerate(EDGE_CASE_STRINGS)
        if "\n" not in word and "\r" not in word
    ]
    written_df = write_counts(
        create_local_dataframe(spark, counts, "word string, count bigint"),
        str(tmp_path / "out"),
        form,
    )
    assert rows_of(written_df.select("word", "count")) == sorted(counts)
    for lines in read_part_file_lines(tmp_path / "out"):
        keys = [line.rpartition("\t")[0] for line in lines]
        assert (
            keys == sorted(keys)
            if form == "tsv"
            else not any("\t" in key for key in keys)
        )


def test_failed_count_write_leaves_no_success_marker(spark, tmp_path):
    counts_df = spark.range(4, numPartitions=4).selectExpr(
        "string(id) AS word", "6 div (3 - id) AS count"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_counts(counts_df, str(tmp_path / "out"))
    assert not (tmp_path / "out" / "_SUCCESS").exists()


@pytest.mark.parametrize("header", [False, True])
def test_csv_round_trip_preserves_values(spark, tmp_path, header):
    values = [None, "", "007", "null", "\\N", *EDGE_CASE_STRINGS]
    rows = chain.from_iterable(
        [(value, "x", value), (None, value, None)] for value in values
    )
    df = create_local_dataframe(spark, rows, "`first-name` string, b string, c string")
    assert rows_of(delimited.write_csv(df, str(tmp_path / "out"), header)) == rows_of(
        df
    )
    assert {
        lines[0] == "first-name,b,c" for lines in read_part_file_lines(tmp_path / "out")
    } == {header}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        delimited.write_csv(df, str(tmp_path / "out"))


@pytest.mark.parametrize("header", [False, True])
def test_csv_round_trip_preserves_nul_and_leading_bom(spark, tmp_path, header):
    values = ["".join(chars) for chars in product(f'{BYTE_ORDER_MARK}a"\0,', repeat=4)]
    df = create_local_dataframe(spark, zip(values, values), "a string, b string")
    assert rows_of(
        delimited.write_csv(df, str(tmp_path / "out{1}*"), header)
    ) == rows_of(df)


@pytest.mark.parametrize("multiline", [False, True])
def test_external_csv_is_read_as_strings(spark, tmp_path, multiline):
    path = write_file(
        tmp_path / "in.csv", 'id;name\r\n007;"a;""b"""\r\n 8;c\\d\r\n9;\r\n'
    )
    df = delimited.read_csv(spark, path, CsvFormat(delimiter=";", multiline=multiline))
    assert df.dtypes == [("id", "string"), ("name", "string")]
    assert rows_of(df) == [(" 8", "c\\d"), ("007", 'a;"b"'), ("9", None)]


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    write_file(tmp_path / "one.csv", "a,b\n1,2\n")
    write_file(tmp_path / "two.csv", "b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        delimited.read_csv(spark, str(tmp_path)).collect()


def test_read_csv_includes_hidden_files(spark, tmp_path):
    for name in ("a.csv", "_late.csv", ".old.csv", "_temporary/part.csv"):
        write_file(tmp_path / name, f"name,n\n{name},1\n")
    write_file(tmp_path / "_SUCCESS", "")
    expected = [(".old.csv", "1"), ("_late.csv", "1"), ("a.csv", "1")]
    assert rows_of(delimited.read_csv(spark, str(tmp_path))) == expected
    assert rows_of(delimited.read_csv(spark, f"{tmp_path}/*.csv")) == expected
    assert rows_of(delimited.read_csv(spark, f"{tmp_path}/*")) == expected
    assert rows_of(delimited.read_csv(spark, f"{tmp_path}/_late.csv")) == [
        ("_late.csv", "1")
    ]


def test_type_inference_uses_all_rows(spark, tmp_path):
    rows = ["1,1,1,1,true,"] * 500 + ["-2,2.5,1d,2 ,false,", ",,,,,"]
    path = write_file(
        tmp_path / "in.csv",
        "\n".join(["whole,with.point,code-1,padded,flag,empty", *rows]),
    )
    typed_df = delimited.infer_types(delimited.read_csv(spark, path))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
        "string",
    ]
    assert rows_of(typed_df)[1] == (-2, 2.5, "1d", "2 ", "false", None)


def test_type_inference_can_preserve_numeric_string_formatting(spark):
    rows = [("1", "1", "1.5", "1"), ("2", "01", "2.0", "1.50")]
    df = create_local_dataframe(spark, rows, "a string, b string, c string, d string")
    assert rows_of(delimited.infer_types(df, keep_spelling=True)) == [
        (1, "1", 1.5, "1"),
        (2, "01", 2.0, "1.50"),
    ]


def test_integers_beyond_64_bits_keep_full_precision(spark):
    typed_df = delimited.infer_types(
        create_local_dataframe(spark, [("1",), (str(2**64 + 1),), ("",)], "id string")
    )
    assert rows_of(typed_df) == [(None,), (1,), (2**64 + 1,)]
    assert rows_of(profile_columns(typed_df)) == [(1, "id", "integer", 2, 2)]


def test_malformed_csv_records_are_flagged(spark):
    # Synthetic records, most of them deliberately malformed.
    expected = {
        '"a,""b""", c ': ('a,"b"', " c ", "ok"),
        '9" tray,\\': ('9" tray', "\\", "ok"),
        '"",': (None, None, "ok"),
        ' "a,b"': (' "a', 'b"', "ok"),
        "a": ("a", None, "short"),
        "a,b,": ("a", "b", "long"),
        "a,b" + ",x" * 20_000: ("a", "b", "long"),
        'a,"' + '""' * 20_000 + '"': ("a", '"' * 20_000, "ok"),
        'a,"b': (None, None, "broken"),
        '"a"x,b': (None, None, "broken"),
        'a,b,"c""': (None, None, "broken"),
    }
    lines_df = create_local_dataframe(
        spark, zip(expected, expected), "record string, text string"
    )
    parsed_df = delimited.parse_csv_lines(lines_df, "text", ["first", "second"])
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_ragged_records_keep_all_their_fields(spark):
    lines_df = create_local_dataframe(
        spark,
        zip(["moss", " reed , a,,b , a", ",c", " ", "\tx,y\t", "", None]),
        "text string",
    )
    assert rows_of(delimited.parse_ragged_lines(lines_df, "text")) == [
        (1, None, []),
        (1, "moss", []),
        (2, None, ["c"]),
        (2, "\tx", ["y\t"]),
        (5, "reed", ["a", "b", "a"]),
    ]


def test_read_text_tree_includes_relative_file_path(spark, tmp_path):
    root = tmp_path / "my corpus+1"
    names = ["top.txt", "a b/c d.txt", "a b/50% + x=1.txt", "key=value/deep/er.txt"]
    for name in names:
        write_file(root / name, "one\r\n\r two\t\n")
    expected = sorted((name, line) for name in names for line in ("one", "", " two\t"))
    assert rows_of(read_text_tree(spark, str(root))) == expected
    assert {
        row.file_path for row in read_text_tree(spark, str(root / names[1])).collect()
    } == {"c d.txt"}


def test_stop_word_files_are_read_verbatim(spark, tmp_path):
    paths = [
        write_file(tmp_path / "a.txt", "the\n\n The \n"),
        write_file(tmp_path / "b.txt", "the\n,"),
    ]
    assert rows_of(read_stop_words(spark, paths)) == [
        ("",),
        (" The ",),
        (",",),
        ("the",),
    ]


def test_text_readers_include_hidden_files_and_skip_job_artifacts(spark, tmp_path):
    root = tmp_path / "tree[1]"
    names = [
        "a/x.txt",
        "a/_z.txt",
        "_drafts/y.txt",
        ".h/q.txt",
        ".h/_i/.j k",
        "_metadata/m.txt",
        "_k=v/w.txt",
    ]
    for name in [*names, "_SUCCESS", "a/_temporary/0/part-0", "a/.other.crc"]:
        write_file(root / name, f"in {name}\n")
    assert rows_of(read_text_tree(spark, str(root))) == sorted(
        (name, f"in {name}") for name in names
    )
    assert rows_of(read_lines(spark, f"{tmp_path}/tree*/a/*.txt")) == [
        ("in a/_z.txt",),
        ("in a/x.txt",),
    ]


def test_text_readers_preserve_byte_order_marks(spark, tmp_path):
    texts = {
        "a.txt": "#one\r\n#two\rthree",
        "b.txt": "one\r\n#\n",
        "_c.txt": "##\n",
        "d.txt": "#\nx",
    }
    texts = {name: text.replace("#", BYTE_ORDER_MARK) for name, text in texts.items()}
    for name, text in texts.items():
        write_file(tmp_path / name, text)
    expected = sorted(
        (name, line) for name, text in texts.items() for line in text.splitlines()
    )
    assert rows_of(read_text_tree(spark, str(tmp_path))) == expected
    assert rows_of(read_stop_words(spark, str(tmp_path))) == sorted(
        {(line,) for _, line in expected}
    )


def test_all_stop_word_files_are_applied_and_missing_file_raises(spark, tmp_path):
    input_path = write_file(tmp_path / ".text", "the cat and a dog\n")
    stop_file_contents = {
        ".stopwords": "the\n",
        "_stop.txt": "and",
        "plain.txt": "a\n",
        "empty.txt": "",
    }
    stop_files = [
        write_file(tmp_path / name, text) for name, text in stop_file_contents.items()
    ]
    counts_df = count_text_files(
        spark, input_path, str(tmp_path / "out[1]"), stop_files=stop_files
    )
    assert rows_of(counts_df) == [("cat", 1), ("dog", 1)]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        count_text_files(
            spark,
            input_path,
            str(tmp_path / "other"),
            stop_files=[*stop_files, str(tmp_path / ".missing")],
        )


def test_key_lookup_prunes_part_files(spark, tmp_path):
    for step, n_parts in enumerate([16, 16, 12]):
        updates_df = spark.range(0, 2_000, step + 1).selectExpr(
            "string(id) AS key", f"{step} AS value"
        )
        KeyedTable(spark, str(tmp_path), ["key"], n_parts).upsert(
            updates_df, f"step-{step}"
        )
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for key, value in [("7", 0), ("8", 1), ("9", 2)]:
        matched_df = table.read(
            among=create_local_dataframe(spark, [(key,)], "key string")
        )
        assert rows_of(matched_df) == [(key, value)]
        assert len(matched_df.inputFiles()) <= 6 < 44 == len(table.read().inputFiles())
    assert (
        rows_of(table.read(among=create_local_dataframe(spark, [], "key string"))) == []
    )


def test_key_lookup_matches_full_scan_with_nulls_and_duplicate_keys(
    spark, tmp_path, either_join
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    schema = "key string, value int"
    batches = [
        [("kept", 1), ("kept", 2), ("merged", 1), ("merged", 2), ("", 1)],
        [],
        [("merged", 3)] * 2,
        [("", None)],
    ]
    for step, rows in enumerate(batches):
        table.upsert(create_local_dataframe(spark, rows, schema), f"step-{step}")
    keys_df = create_local_dataframe(
        spark, zip(["kept", "kept", "merged", "", "unknown", None]), "key string"
    )
    expected = [("", None), ("kept", 1), ("kept", 2), ("merged", 3)]
    assert rows_of(table.read(among=keys_df)) == rows_of(table.read()) == expected


def test_upsert_writes_prepartitioned_rows_to_correct_part_files(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["id"],
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    table.upsert(
        spark.range(100).groupBy((99 - col("id")).alias("id")).count(), "first"
    )
    assert [rows_of(table.read(among=spark.range(n, n + 1))) for n in range(4)] == [
        [(n, 1)] for n in range(4)
    ]


@pytest.mark.parametrize("n_files", [1, 64])
def test_table_is_repartitioned_only_when_parallelism_is_low(spark, tmp_path, n_files):
    spark.range(10_000, numPartitions=n_files).write.parquet(
        str(tmp_path / "numbers.parquet")
    )
    df = read_table_repartitioned(spark, str(tmp_path), "numbers")
    is_repartitioned = "Repartition" in df._jdf.queryExecution().analyzed().toString()
    assert is_repartitioned == (2 * n_files < spark.sparkContext.defaultParallelism)
    assert df.agg(count_distinct("id"), count("*")).first() == (10_000, 10_000)


def test_upsert_handles_snapshots_replays_and_partial_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MIN_CHANGES_PER_SNAPSHOT", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected_states = [{}]
    for step in range(5):
        changes = {"always": step, f"key{step % 3}": step}
        table.upsert(
            create_local_dataframe(spark, changes.items(), "key string, value int"),
            f"step-{step}",
        )
        table.upsert(
            create_local_dataframe(spark, [("always", -1)], "key string, value int"),
            "step-0",
        )
        expected_states.append(expected_states[-1] | changes)
    # Simulate the partial output of an interrupted write.
    write_file(
        tmp_path / "0000000099.changes.step-9.abcdef12" / "part-0.parquet", "torn"
    )
    assert len(list(tmp_path.glob("*.snapshot.*"))) == 2
    table = KeyedTable(spark, str(tmp_path), ["key"])
    assert rows_of(table.read()) == sorted(expected_states[5].items())
    assert rows_of(table.read(before="step-2")) == sorted(expected_states[2].items())
    assert rows_of(table.read(before="step-4", among=table.written("step-4"))) == [
        ("always", 3),
        ("key1", 1),
    ]
    assert table.labels() == {f"step-{step}" for step in range(5)}


def test_replace_supersedes_earlier_appends(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(0, 1), "a")
    table.replace(spark.range(1, 2), "b")
    table.append(spark.range(2, 3), "c")
    assert rows_of(table.read()) == [(1,), (2,)]
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")
