"""Test the full pipeline on a synthetic corpus with a case for each stage, and each stage on edge-case rows."""

import pytest

import corpus_pipeline
from tallymine.plans.bounds import create_local_dataframe
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import rows_of

BENCHMARK_QUESTION = make_random_text(77, 25)
CLEANING_STAGES = dict(corpus_pipeline.STAGES[:-1])
# Indices into ``make_edge_case_documents()`` of the rows that each stage retains.
EDGE_CASE_RETAINED_ROWS = {
    "quality_rules": [4, 5, 6, 7, 8, 9],
    "line_dedup": range(12),
    "simhash_near_dedup": [0, 3, 4, 5, 7, 8, 9, 11],
    "benchmark_decontamination": range(12),
}


@pytest.fixture
def folder(spark, tmp_path):
    create_local_dataframe(
        spark, [(0, BENCHMARK_QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_removes_dirty_content_and_encodes_clean_documents_unchanged(
    spark, folder, library_bpe
):
    page = "\n".join(make_random_text(n, 8) for n in range(100, 130))
    clean_docs = [
        (1, page),
        (2, make_random_text(2, 3_000)),
        *((n, make_random_text(n, 50)) for n in range(10, 30)),
    ]
    dirty_docs = [
        (3, "too short"),
        (4, make_random_text(4, 50).replace(" ", "$$$ ")),
        (5, page),
        (6, f"{make_random_text(2, 3_000)} more"),
    ]
    dirty_docs += [
        (7, f"{make_random_text(7, 40)} {BENCHMARK_QUESTION}"),
        (8, f"{make_random_text(8, 200)}\n{page}"),
    ]
    make_documents_df(spark, clean_docs + dirty_docs).write.parquet(
        f"{folder}/documents.parquet"
    )
    ids_by_doc = {
        row.doc_id: row.ids for row in corpus_pipeline.run(spark, folder).collect()
    }
    trimmed_ids = ids_by_doc.pop(8)
    prefix_ids = library_bpe(make_random_text(8, 200))
    assert (
        trimmed_ids[: len(prefix_ids)] == prefix_ids
        and len(trimmed_ids) < len(prefix_ids) + len(library_bpe(page)) / 4
    )
    assert ids_by_doc == {doc_id: library_bpe(text) for doc_id, text in clean_docs}


@pytest.mark.parametrize("name", CLEANING_STAGES)
def test_cleaning_stage_handles_edge_cases_and_empty_input(
    spark, folder, no_documents, name
):
    cleaned_df = CLEANING_STAGES[name](
        spark, make_documents_df(spark, make_edge_case_documents()), folder
    )
    assert cleaned_df.dtypes == no_documents.dtypes
    assert rows_of(cleaned_df) == rows_of(
        make_documents_df(
            spark,
            [make_edge_case_documents()[i] for i in EDGE_CASE_RETAINED_ROWS[name]],
        )
    )
    assert rows_of(CLEANING_STAGES[name](spark, no_documents, folder)) == []


def test_encoding_stage_handles_edge_cases_and_empty_input(
    spark, folder, no_documents, library_bpe
):
    encoded_df = corpus_pipeline.encode(
        spark, make_documents_df(spark, make_edge_case_documents()), folder
    ).drop("n_tokens")
    assert rows_of(encoded_df) == sort_rows(
        (doc_id, library_bpe(text or "")) for doc_id, text in make_edge_case_documents()
    )
    assert rows_of(corpus_pipeline.encode(spark, no_documents, folder)) == []
