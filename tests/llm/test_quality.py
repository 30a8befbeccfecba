"""Tests for quality metrics, quantile sketches and per-source outlier thresholds."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tallymine.llm import queries
from tallymine.llm.quality import drop_low_quality, evaluate_quality
from tallymine.llm.quantiles import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from tallymine.plans.bounds import create_local_dataframe
from tallymine.sources.tables import read_table
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    load_sample_documents,
)
from tests.support import get_final_plan, rows_of

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeated_words > 20 * len(words)
    repeat_counts = (
        len(lines) - len(set(lines)),
        n_repeated_words,
        sum(first == second for first, second in pairwise(words)),
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        *repeat_counts,
        base_failed,
    )


def make_symbol_heavy_text(seed):
    """Return synthetic text with a high symbol-to-word ratio."""
    return make_random_text(seed, 60).replace(" ", " | ")


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    rng = random.Random(3)
    values = [0.0] * 300 + [rng.lognormvariate(0, 4) for _ in range(2_000)]
    rows = [(1, i % 7, value) for i, value in enumerate([*values, None])]
    sketches = build_sketches(
        create_local_dataframe(spark, rows, "whole int, part int, x double"),
        ["whole", "part"],
        "x",
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99, "top": 1.0}
    [estimates] = estimate_quantiles(
        merge_sketches(sketches, ["whole"]), ["whole"], probabilities
    ).collect()
    assert estimates.n_values == len(values)
    for name, probability in probabilities.items():
        assert estimates[name] == pytest.approx(
            sorted(values)[math.ceil(probability * len(values)) - 1], rel=RELATIVE_ERROR
        )


def test_metrics_match_reference_on_edge_cases(spark):
    at_limit, over_limit = (
        f"a b c d e {make_random_text(1, n_between)} a b c d e"
        for n_between in (40, 39)
    )
    documents = [
        *make_edge_case_documents(),
        (1, at_limit),
        (2, over_limit),
        (3, "x " * 6),
        (4, "<a>\n\n \n<a>\n<a> \n \n<a>\r\n<a>"),
    ]
    result = evaluate_quality(make_documents_df(spark, documents))
    assert rows_of(result.drop("kept")) == sort_rows(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in documents
    )
    assert not any(row.kept and row.base_failed for row in result.collect())


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(
    spark, either_join
):
    inliers = [
        *((n, make_random_text(n, 60), "en", "news") for n in range(300)),
        *((n, make_symbol_heavy_text(n), "xx", "tables") for n in range(300, 360)),
        (400, make_symbol_heavy_text(400), "xx", "tiny"),
        (401, make_random_text(401, 60), "rare", None),
        *[(None, make_random_text(402, 60), None, None)] * 2,
    ]
    outliers = [
        (400, make_symbol_heavy_text(400), "en", "news"),
        (501, make_symbol_heavy_text(501), "en", "tiny"),
        (502, make_symbol_heavy_text(502), None),
    ]
    outliers += [
        (
            503,
            " ".join(make_random_text(n, 9).replace(" ", "") for n in range(20)),
            "en",
            "news",
        ),
        (504, None),
        (505, ""),
    ]
    filtered_df = drop_low_quality(make_documents_df(spark, inliers + outliers))
    assert rows_of(filtered_df) == rows_of(make_documents_df(spark, inliers))


def test_rejects_consecutive_duplicate_words_without_repeated_ngrams(spark):
    # Synthetic inputs: one text with every word doubled, and one with a single doubled word.
    all_doubled = " ".join(f"{word} {word}" for word in make_random_text(1, 30).split())
    one_doubled = f"{make_random_text(2, 10)} the the"
    valid_documents = [
        *((n, make_random_text(n, 60)) for n in range(100, 160)),
        (1, one_doubled),
        (2, f"the {make_random_text(3, 10)}"),
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, [*valid_documents, (3, all_doubled)])
    )
    assert rows_of(quality_df.filter("not kept").select("doc_id", "base_failed")) == [
        (3, False)
    ]
    assert rows_of(quality_df.filter("doc_id < 4").select("doc_id", "n_stutters")) == [
        (1, 1),
        (2, 0),
        (3, 30),
    ]


def test_drop_low_quality_handles_empty_input(no_documents):
    assert rows_of(drop_low_quality(no_documents)) == []


def test_filter_matches_evaluation_in_one_pass_without_shuffle(spark, sf_dir):
    documents = read_table(spark, sf_dir, "documents")
    filtered_df = drop_low_quality(documents)
    plan = get_final_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "ShuffleQueryStage" not in plan
    assert rows_of(filtered_df.select("doc_id")) == rows_of(
        evaluate_quality(documents).filter("kept").select("doc_id")
    )


def test_report_matches_reference_metrics_and_labels(spark, sf_dir):
    rows = rows_of(queries.quality_verdicts(spark, sf_dir))
    expected = (
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in load_sample_documents(sf_dir)
    )
    assert [row[:-1] for row in rows] == sort_rows(
        row[:4] + row[5:7] + row[8:] for row in expected
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sf_dir}/labels.parquet").to_pylist()
    }
    label_matches = [
        is_kept == labels[doc_id]
        for doc_id, *_, base_failed, is_kept in rows
        if doc_id in labels and not base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches) > 100
