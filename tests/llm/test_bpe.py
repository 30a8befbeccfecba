"""Test byte-level BPE against tiktoken and a reference implementation that merges one pair at a time."""

import random
import struct
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymine.llm import queries
from tallymine.llm.bpe import (
    Vocabulary,
    decode_documents,
    decode_ids,
    encode_documents,
    encode_texts,
)
from tallymine.llm.rank_queue import RankQueue
from tallymine.plans.bounds import create_local_dataframe
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    load_sample_documents,
)
from tests.support import rows_of

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(queries.get_tokenizer_path(queries.BYTE_RANKS_FILE))


def encoded(vocabulary, texts):
    ids, offsets = encode_texts(vocabulary, pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def reference_bpe_encode(ranks, pre_token):
    parts = [pre_token] if pre_token in ranks else [bytes([byte]) for byte in pre_token]
    while pairs := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@given(st.lists(st.integers(0, 300_000)))
def test_queue_pops_buckets_in_rank_order(ranks):
    queue, popped = RankQueue(300_000), []
    queue.push(np.array(ranks, np.int64), np.arange(len(ranks)))
    while queue:
        rank, positions = queue.pop()
        popped += [(rank, position) for position in sorted(positions)]
    assert popped == sorted(
        (rank, position) for position, rank in enumerate(ranks) if rank < 300_000
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=3, max_size=25
    ),
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=5),
)
def test_merges_lowest_rank_then_leftmost_for_any_rank_order(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert encoded(Vocabulary(ranks), texts) == [
        reference_bpe_encode(ranks, text.encode()) for text in texts
    ]


def test_long_pre_tokens_and_unicode_scripts_match_tiktoken(vocabulary, library_bpe):
    letters = "".join(random.Random(1).choices("etaoinshr", k=60_000))
    texts = [
        "a" * 50_001,
        " " * 9_999 + "x",
        letters,
        *(f"a{c} {c}{c}1 .{c}" for c in map(chr, range(0x3100))),
    ]
    assert encoded(vocabulary, texts) == list(map(library_bpe, texts))


def test_rejects_incomplete_vocabulary_and_unknown_ids():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    for unknown_id in (260, 999):
        with pytest.raises(IndexError):
            decode_ids(
                Vocabulary(BYTE_RANKS | {b"ab": 300}),
                np.array([unknown_id]),
                np.array([0, 1]),
            )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_documents_round_trip(spark, vocabulary, library_bpe, packed):
    result = encode_documents(
        make_documents_df(spark, make_edge_case_documents()), vocabulary, packed
    )
    reference_ids = [
        (doc_id, library_bpe(text or "")) for doc_id, text in make_edge_case_documents()
    ]
    expected = [
        (doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids) if packed else ids)
        for doc_id, ids in reference_ids
    ]
    assert rows_of(result) == sort_rows(expected)
    expected_bytes = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_documents()
    ]
    assert rows_of(decode_documents(result, vocabulary)) == sort_rows(expected_bytes)


def test_handles_empty_input_and_null_token_ids(spark, vocabulary, no_documents):
    assert (
        rows_of(
            decode_documents(encode_documents(no_documents, vocabulary), vocabulary)
        )
        == []
    )
    null_ids_df = create_local_dataframe(
        spark, [(1, None)], "doc_id bigint, ids array<int>"
    )
    assert rows_of(decode_documents(null_ids_df, vocabulary)) == [(1, b"")]


def test_report_hashes_token_ids_and_decoded_bytes(spark, sf_dir, library_bpe):
    def compute_digests(text):
        ids = library_bpe(text)
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in load_sample_documents(sf_dir)
    ]
    assert rows_of(queries.bpe_round_trip(spark, sf_dir)) == sort_rows(expected)
