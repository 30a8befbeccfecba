"""End-to-end tests for each CLI subcommand and the process exit code."""

import os
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest

import tallymine
from tallymine.cli import main
from tallymine.plans.bounds import create_local_dataframe
from tallymine.sources.stored import KeyedTable, VersionedTable
from tests.support import read_part_file_lines, rows_of, write_file


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs and return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    write_file(tmp_path / "text" / "a.txt", "Don't stop. don't\n")
    write_file(tmp_path / "stop.txt", ".\nstop\n")
    write_file(
        tmp_path / "orders" / "a.csv", "order_id,product_id\n1,10\n1,20\n2,10\n2,99\n"
    )
    write_file(
        tmp_path / "products.csv", 'product_id,product_name\n10,"Tea,\ngreen"\n20,Jam\n'
    )
    write_file(tmp_path / "table" / "a.csv", "class,cap-size\n" + "p,1\ne,2\n" * 20)
    write_file(tmp_path / "plants" / "a.txt", "fern,a\nmoss,a,b\npalm,x,y,z\n")
    return lambda line: main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("count-words @text @out", ["dont\t2", "stop\t1"]),
        (
            "count-words @text @out --case-sensitive --stop-words @stop.txt",
            ["'\t2", "Don\t1", "don\t1", "t\t2"],
        ),
        ("count-words @text @out --tokenizer lowercase", ['"don\'t"\t2', '"stop"\t1']),
        ("top-word @text @out", ['"don"\t2']),
    ],
)
def test_word_commands(run, tmp_path, line, expected):
    assert run(line) == 0
    assert read_part_file_lines(tmp_path / "out") == [expected]


def test_counts_are_merged_and_stored(run, spark, tmp_path):
    assert run("count-words @text @one") == run("count-words @stop.txt @two") == 0
    assert run("merge-counts @one @two @out") == 0
    assert read_part_file_lines(tmp_path / "out") == [["dont\t2", "stop\t2"]]
    assert run("add-text @text @counts --delivery monday") == 0
    assert rows_of(KeyedTable(spark, f"{tmp_path}/counts", ["word"]).read()) == [
        ("dont", 2),
        ("stop", 1),
    ]


@pytest.mark.parametrize(
    ("line", "table", "n_rows"),
    [
        ("mine-baskets @orders @products.csv @out --thresholds 0.5 0.6", "rules", 1),
        ("check-orders @orders @products.csv @out", "outcome=quarantine", 1),
        ("sketch-words @text @out", "", 1),
        ("import-csv @table @out", "", 40),
        ("compare-models @table @out --features numeric", "scores", 8),
        ("cluster-species @plants @out -k 2 --header", "regions", 5),
        ("sweep-clusters @plants @out -k 2 3", "summary", 2),
    ],
)
def test_batch_commands(run, spark, tmp_path, line, table, n_rows):
    assert run(line) == 0
    assert spark.read.parquet(f"{tmp_path}/out/{table}").count() == n_rows


@pytest.mark.parametrize(
    ("line", "table", "n_rows"),
    [
        (
            "add-orders @orders @products.csv @out --delivery monday --min-support 0.5",
            "itemsets-0.5",
            3,
        ),
        ("watch-words @text @out --stop-words @stop.txt", "counts", 1),
        ("watch-daily-words @dated @out --top 1", "leaders", 1),
        ("watch-baskets @orders @products.csv @out", "baskets", 2),
        ("watch-rules @orders @products.csv @out", "rules", 2),
        ("watch-ranges @plants @out", "ranges", 3),
        ("watch-clusters @plants @out -k 2", "members", 3),
    ],
)
def test_incremental_commands_write_versioned_tables(
    run, spark, tmp_path, line, table, n_rows
):
    timestamped_df = create_local_dataframe(
        spark,
        [("a b a", datetime(2024, 3, 1))],
        "line_text string, written_at timestamp",
    )
    timestamped_df.write.parquet(str(tmp_path / "dated"))
    assert run(line) == 0
    assert VersionedTable(spark, f"{tmp_path}/out/{table}").read().count() == n_rows


def test_trained_model_scores_batch_and_streaming_input(run, spark, tmp_path):
    assert run("train @table @model --trees 1") == 0
    assert (
        run("score @table @model @batch")
        == run("watch-scores @table @model @stream")
        == 0
    )
    for table in ("batch", "stream/predictions"):
        assert (
            spark.read.parquet(f"{tmp_path}/{table}")
            .filter("class = predicted")
            .count()
            == 40
        )


def test_describes_and_clusters_parquet_table(run, spark, tmp_path, capsys):
    assert run("import-csv @table @typed") == run("describe @typed") == 0
    assert "|cap-size   |40      |0        |1.5 |" in capsys.readouterr().out
    assert run("cluster-rows @typed @out -k 2 --columns cap-size") == 0
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/centres").drop("cluster")) == [
        (20, 1.0),
        (20, 2.0),
    ]


def test_report_command_writes_parquet(run, spark, sf_dir, tmp_path):
    assert main(["report", "top_words", sf_dir, "--output", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 100


@pytest.mark.parametrize(
    "line", ["count-words @missing @out", "count-words @text @plants"]
)
def test_failure_prints_error_to_stderr(run, capsys, line):
    assert run(line) == 1
    assert "tallymine count-words: " in capsys.readouterr().err


def test_failure_sets_process_exit_code(tmp_path):
    submit_env = {
        "PYSPARK_SUBMIT_ARGS": "--master local[1] --conf spark.ui.enabled=false pyspark-shell"
    }
    command = [
        sys.executable,
        "-m",
        "tallymine",
        "top-word",
        str(tmp_path / "missing"),
        str(tmp_path / "out"),
    ]
    project_root = Path(tallymine.__file__).parents[1]
    env = os.environ | submit_env
    result = subprocess.run(
        command, env=env, cwd=project_root, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 1
    assert "tallymine top-word: " in result.stderr
