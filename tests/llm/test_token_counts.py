"""Tests for unigram token counts against per-word Viterbi search and the tokenizers library."""

import math

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tallymine.llm import queries, token_counts
from tallymine.llm.token_counts import (
    COST_SCALE,
    FALLBACK_PENALTY,
    UnigramModel,
    build_trie,
    count_tokens,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    load_sample_documents,
)
from tests.support import rows_of


def reference_viterbi(scores, word):
    costs = {piece.encode(): -score for piece, score in scores.items()}
    fallback_cost = max(costs.values()) + FALLBACK_PENALTY
    best = [(0, 0)]
    for stop in range(1, len(word) + 1):
        candidates = [
            (i, costs[word[i:stop]])
            for i in range(max(stop - 12, 0), stop)
            if word[i:stop] in costs
        ]
        best.append(
            min(
                (best[start][0] + cost, best[start][1] + 1)
                for start, cost in [*candidates, (stop - 1, fallback_cost)]
            )
        )
    return best[-1]


@given(st.lists(st.binary(max_size=6)))
def test_trie_has_one_node_per_distinct_prefix(strings):
    trie = build_trie(pa.array(strings, pa.binary()))
    prefixes = [b""]
    for parent, label in zip(trie.parents[1:], trie.labels[1:], strict=True):
        prefixes.append(prefixes[parent] + bytes([label]))
    assert sorted(prefixes) == sorted(
        {b""} | {text[:stop] for text in strings for stop in range(len(text) + 1)}
    )
    assert [prefixes[end] for end in trie.ends] == strings


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("abcé\0", max_size=12)),
    st.integers(1, 4),
)
def test_batch_segmentation_matches_per_word_viterbi(scores, words, wide_level):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "_WIDE_LEVEL", wide_level)
        costs, counts = UnigramModel(scores).segment(pa.array(words, pa.string()))
    assert list(zip(costs / COST_SCALE, counts, strict=True)) == [
        reference_viterbi(scores, word.encode()) for word in words
    ]


def test_count_tokens_handles_edge_cases_and_empty_input(spark, no_documents):
    scores = {"▁": -2, "kalo": -6, "▁ka": -5} | dict.fromkeys(SYLLABLES, -3)
    documents = [*make_edge_case_documents(), (1, "kalo" * 50_000)]
    expected = []
    for doc_id, text in documents:
        word_results = [
            reference_viterbi(scores, "▁".encode() + word)
            for word in (text or "").encode().split()
        ]
        expected.append(
            (
                doc_id,
                len(word_results),
                sum(n for _, n in word_results),
                -sum(cost for cost, _ in word_results),
            )
        )
    assert rows_of(
        count_tokens(make_documents_df(spark, documents), UnigramModel(scores))
    ) == sort_rows(expected)
    assert rows_of(count_tokens(no_documents, UnigramModel(scores))) == []


def test_report_matches_tokenizers_library(spark, sf_dir):
    model = sentencepiece.SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    ids = [
        n
        for n in range(len(model))
        if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
    ]
    ids.sort(key=lambda n: -model.get_score(n))
    harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
    reference_model = Unigram(
        [
            (model.id_to_piece(n), -math.log(rank * harmonic_sum))
            for rank, n in enumerate(ids, 1)
        ],
        0,
    )
    expected = [
        (
            doc_id,
            sum(len(reference_model.tokenize(f"▁{word}")) for word in text.split()),
        )
        for doc_id, text in load_sample_documents(sf_dir)
    ]
    assert rows_of(
        queries.unigram_token_counts(spark, sf_dir).select("doc_id", "n_tokens")
    ) == sort_rows(expected)
