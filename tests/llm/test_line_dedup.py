"""Test line deduplication against a pure-Python reference that chunks one document at a time."""

import struct
from itertools import pairwise

from xxhash import xxh64_intdigest

from tallymine.llm import queries
from tallymine.llm.line_dedup import (
    MAX_CHUNK_LINES,
    find_repeated_lines,
    explode_line_chunks,
    remove_repeated_lines,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    load_sample_documents,
)
from tests.support import rows_of


def make_lines(seed, n_lines):
    return [make_random_text(100 * seed + n, 6) for n in range(n_lines)]


def reference_chunk_bounds(lines):
    non_blank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]

    def hash_window(i):
        rolling_hash = 42
        for line_index in non_blank_indices[i - 1 : i + 1]:
            rolling_hash = xxh64_intdigest(
                struct.pack("<Q", xxh64_intdigest(lines[line_index].encode(), 42)),
                rolling_hash,
            )
        return rolling_hash ^ 2**63

    boundaries = [
        i
        for i in range(2, len(non_blank_indices) - 1)
        if hash_window(i - 1) > hash_window(i) <= hash_window(i + 1)
    ]
    for start, stop in pairwise([0, *boundaries, len(non_blank_indices)]):
        if stop - start > MAX_CHUNK_LINES:
            boundaries += range(start + 2, stop - 1, 2)
    return pairwise(
        [
            0,
            *(non_blank_indices[boundary] for boundary in sorted(boundaries)),
            len(lines),
        ]
    )


def reference_line_dedup(documents):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda document: (document[0] is None, document[0] or 0)
    ):
        lines, removed = [] if text is None else text.split("\n"), []
        for start, stop in reference_chunk_bounds(lines):
            chunk = tuple(lines[start:stop])
            if (
                chunk in seen
                and sum(bool(line.encode().strip()) for line in chunk) >= 2
            ):
                removed += range(start, stop)
            seen.add(chunk)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = doc_id, len(lines), removed, text and deduplicated_text
    return [results[document] for document in documents]


def test_chunks_reconstruct_text_and_are_shift_resistant(spark):
    passage = make_lines(1, 60)
    documents = [(n, "\n".join(make_lines(10 + n, n) + passage)) for n in range(5)]
    chunks = rows_of(
        explode_line_chunks(make_documents_df(spark, documents)).select(
            "key.doc_id", "first_line", "chunk"
        )
    )
    chunks_by_doc = [
        [chunk for doc_id, _, chunk in chunks if doc_id == n] for n in range(5)
    ]
    assert ["\n".join(doc_chunks) for doc_chunks in chunks_by_doc] == [
        text for _, text in documents
    ]
    assert all("\n" in chunk for _, _, chunk in chunks)
    assert all(
        doc_chunks[-len(chunks_by_doc[0]) + 1 :] == chunks_by_doc[0][1:]
        for doc_chunks in chunks_by_doc
    )


def test_removes_duplicate_chunks_and_keeps_first_occurrence(spark):
    block = make_lines(2, 12)
    documents = [
        *make_edge_case_documents(),
        *(
            (
                n,
                "\n".join(
                    make_lines(20 + n, n % 5) + block + make_lines(40 + n, n % 3)
                ),
            )
            for n in range(12)
        ),
        (None, "\n".join(block)),
        (30, "\n".join(make_lines(3, 15) * 2)),
        (31, "same\n" * 50),
        *((n, "one line\n\n") for n in (32, 33)),
    ]
    expected = reference_line_dedup(documents)
    modified_doc_ids = {doc_id for doc_id, _, removed, _ in expected if removed}
    assert modified_doc_ids == {*range(1, 12), 30, 31, None}
    assert rows_of(
        find_repeated_lines(make_documents_df(spark, documents))
    ) == sort_rows(expected)


def test_collapses_runs_of_identical_lines_regardless_of_length(spark):
    documents = [
        (
            n,
            "\n".join(
                [*make_lines(n, 3), *[f"buy now {n}"] * n, *make_lines(n + 1, 3)]
            ),
        )
        for n in (20, 51, 100_000)
    ]
    for doc_id, _, _, text in rows_of(
        find_repeated_lines(make_documents_df(spark, documents))
    ):
        assert 2 <= text.count("buy now") <= MAX_CHUNK_LINES
        assert [
            line for line in text.split("\n") if "buy now" not in line
        ] == make_lines(doc_id, 3) + make_lines(doc_id + 1, 3)


def test_blank_lines_do_not_shift_boundaries_or_mask_duplicates(spark):
    passage = make_lines(5, 40)
    documents = [
        (1, "\n".join(passage)),
        *((n, "\n" + "\n\n \n".join(passage) + "\n") for n in (2, 3)),
        (4, None),
    ]
    documents_df = make_documents_df(spark, documents)
    chunks = rows_of(
        explode_line_chunks(documents_df).select("key.doc_id", "first_line", "chunk")
    )
    compact_chunks, spaced_chunks, _, null_text_chunks = (
        [chunk for doc_id, _, chunk in chunks if doc_id == n] for n, _ in documents
    )
    assert [chunk.split() for chunk in spaced_chunks] == [
        chunk.split() for chunk in compact_chunks
    ]
    assert ("\n".join(spaced_chunks), null_text_chunks) == (documents[1][1], [])
    assert rows_of(remove_repeated_lines(documents_df).select("doc_id", "text")) == [
        *documents[:2],
        (4, None),
    ]


def test_drops_fully_duplicated_documents_and_preserves_other_rows(spark):
    original_docs = [(1, "\n".join(make_lines(4, 9))), *make_edge_case_documents()]
    result = remove_repeated_lines(
        make_documents_df(spark, [*original_docs, (2, original_docs[0][1])])
    )
    assert rows_of(result) == rows_of(make_documents_df(spark, original_docs))


def test_empty_input_returns_no_rows(no_documents):
    assert rows_of(remove_repeated_lines(no_documents)) == []


def test_report_matches_reference_implementation(spark, sf_dir):
    expected = [
        (doc_id, n_lines, len(removed), text)
        for doc_id, n_lines, removed, text in reference_line_dedup(
            load_sample_documents(sf_dir)
        )
    ]
    assert rows_of(queries.line_chunk_dedup(spark, sf_dir)) == sort_rows(expected)
