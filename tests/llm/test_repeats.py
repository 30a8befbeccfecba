"""Tests for substring deduplication against brute-force window counts and substring enumeration."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymine.llm import anchors, queries
from tallymine.llm.arrays import flatten_bytes
from tallymine.llm.repeats import find_repeat_groups, remove_repeats
from tallymine.llm.suffix_array import build_suffix_array, maximal_repeats
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    load_sample_documents,
)
from tests.support import rows_of

BYTE_STRING_LISTS = st.lists(
    st.text("ab\0", min_size=1, max_size=30).map(str.encode), min_size=1, max_size=5
)


def reference_remove_repeats(documents, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    counts = Counter(
        data[i : i + length] for _, data in texts for i in range(len(data) - length + 1)
    )
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        deduplicated = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"\1+", removal_mask)
        ], deduplicated


@settings(deadline=None, max_examples=200)
@given(BYTE_STRING_LISTS, st.integers(1, 4))
def test_maximal_repeats_and_occurrences_match_brute_force(strings, min_length):
    data, offsets = flatten_bytes(pa.array(strings))
    contexts = defaultdict(list)
    for text_index, text in enumerate(strings):
        for start in range(len(text)):
            for stop in range(start + min_length, len(text) + 1):
                # Use the string index as a boundary sentinel: it differs from every byte and every other string's sentinel.
                neighbors = (
                    text[max(start - 1, 0) : start] or text_index,
                    text[stop : stop + 1] or text_index,
                )
                contexts[text[start:stop]].append(
                    (offsets[text_index] + start, *neighbors)
                )
    expected = [
        (len(substring), [position for position, _, _ in occurrences])
        for substring, occurrences in contexts.items()
        if len({left for _, left, _ in occurrences}) > 1
        and len({right for _, _, right in occurrences}) > 1
    ]
    suffix_array = build_suffix_array(data, offsets, np.arange(len(data)))
    actual = [
        (length, sorted(suffix_array.positions[i : i + size]))
        for length, i, size in maximal_repeats(suffix_array, min_length)
    ]
    assert sorted(actual) == sorted(expected)


@settings(deadline=None, max_examples=200)
@given(BYTE_STRING_LISTS, st.integers(1, 12), st.integers(0, 6))
def test_segments_cover_each_window_once_and_equal_windows_share_a_key(
    strings, anchor_bytes, extra_bytes
):
    width = anchor_bytes + extra_bytes
    windows = []
    keys_by_window = defaultdict(set)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_WINDOWS_PER_STEP", 7)
        segments = anchors.split_into_segments(
            *flatten_bytes(pa.array(strings)), width, anchor_bytes
        )
    for text_index, start, length, key in zip(*segments, strict=True):
        for i in range(start, start + length - width + 1):
            windows.append((text_index, i))
            keys_by_window[strings[text_index][i : i + width]].add(key)
    assert windows == [
        (text_index, i)
        for text_index, text in enumerate(strings)
        for i in range(len(text) - width + 1)
    ]
    assert all(len(keys) == 1 for keys in keys_by_window.values())


def test_removes_all_repeated_bytes_with_oversized_buckets(spark):
    passage = make_random_text(1, 120)
    boundary_text = (
        "0123456789" * 3 + make_random_text(2, 90).encode("ascii", "ignore").decode()
    )
    documents = [
        *make_edge_case_documents(),
        *(
            (
                n,
                f"{make_random_text(100 + n, n)} {passage} {make_random_text(200 + n, 40 - n)}",
            )
            for n in range(40)
        ),
        (50, "a" * 3_000),
        (51, "é" * 150 + "|" + "abc" * 67),
        (52, f"<{boundary_text[:200]}> [{boundary_text[300:499]}]"),
        (53, f"({boundary_text[:200]}) {{{boundary_text[300:499]}}}"),
        (
            54,
            f"{make_random_text(3, 50)}!{make_random_text(4, 50)}?{make_random_text(3, 50)}",
        ),
    ]
    result = remove_repeats(make_documents_df(spark, documents), max_bucket=3)
    assert rows_of(result) == sort_rows(reference_remove_repeats(documents, 200))


def test_repeat_groups_list_all_occurrences(spark):
    shared = make_random_text(5, 12)
    texts = {
        n: f"{make_random_text(n, 9)} {shared[n:]} {make_random_text(50 + n, 9)}".encode()
        for n in range(10, 16)
    }
    groups = defaultdict(set)
    for row in find_repeat_groups(
        make_documents_df(spark, texts.items()), min_length=30
    ).collect():
        groups[row.group, texts[row.doc_id][row.start : row.start + row.length]].add(
            (row.doc_id, row.start)
        )
    assert len({group_id for group_id, _ in groups}) == len(groups) and max(
        map(len, groups.values())
    ) == len(texts)
    for (_, repeat), occurrences in groups.items():
        assert occurrences == {
            (n, text.index(repeat)) for n, text in texts.items() if repeat in text
        }
        assert len(occurrences) > 1 and len(repeat) >= 30


def test_remove_repeats_handles_empty_input(no_documents):
    assert rows_of(remove_repeats(no_documents)) == []


def test_report_matches_brute_force(spark, sf_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in reference_remove_repeats(
            load_sample_documents(sf_dir), 200
        )
    ]
    assert rows_of(queries.repeated_substrings(spark, sf_dir)) == sort_rows(expected)
