"""Count unigram tokenizer tokens per document without materializing the tokens.

A pre-token is a run of characters other than ASCII whitespace, prefixed with the word-start marker. Its tokens are
the pieces of its minimum-cost (Viterbi) segmentation, which is derived from the best segmentations of its prefixes.
Each task therefore inserts a batch's distinct pre-tokens into a trie and computes the forward score once per node,
for all words with that prefix. A word's terminal node holds its token count. No shuffle is needed.
"""

import math
from collections.abc import Mapping
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tallymine.llm.arrays import (
    Batches,
    limit_batch_size,
    find_sorted,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_words,
    sum_ranges,
)
from tallymine.llm.frames import document_id, sanitize_text

WORD_START_MARKER = "▁"
#: Cost units per nat. Costs are fixed-point integers, so sums and tie comparisons are exact.
COST_SCALE = 1_000_000
#: Extra cost in nats, relative to the rarest piece, of falling back to a single byte when no piece matches.
FALLBACK_PENALTY = 10

_BATCH_BYTES = 8 * 2**20
_ROOT_NODE = 0
_WIDE_LEVEL = 16


class Trie(NamedTuple):
    """A trie with nodes numbered in level order from the root at 0. ``ends`` holds each string's terminal node."""

    parents: np.ndarray
    labels: np.ndarray
    level_offsets: np.ndarray
    ends: np.ndarray


def build_trie(strings: pa.Array) -> Trie:
    """Build a byte trie. Strings are inserted in sorted order, each adding the nodes not shared with the previous."""
    order = pc.sort_indices(strings).to_numpy()
    data, offsets = flatten_bytes(strings.take(order))
    string_ids = np.arange(len(strings))
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths, np.append(0, lengths)[:-1])
    owner_ids = np.repeat(string_ids, lcp)
    depths = concat_ranges(0, lcp)
    mismatches = (
        data[starts[owner_ids] + depths] != data[starts[owner_ids - 1] + depths]
    )
    np.minimum.at(lcp, owner_ids[mismatches], depths[mismatches])
    # Nodes are keyed by (depth, inserting string). A later string reuses the last node inserted at that depth.
    node_keys = np.sort(
        np.append(
            _ROOT_NODE,
            concat_ranges(lcp + 1, lengths - lcp) << 32
            | np.repeat(string_ids, lengths - lcp),
        )
    )
    depths, owner_ids = np.divmod(node_keys[1:], 2**32)
    parents = np.append(
        _ROOT_NODE,
        np.searchsorted(node_keys, (depths - 1) << 32 | owner_ids, side="right") - 1,
    )
    labels = np.append(np.uint8(0), data[starts[owner_ids] + depths - 1])
    ends = np.searchsorted(node_keys, lengths << 32 | string_ids, side="right") - 1
    return Trie(
        parents,
        labels,
        np.append(find_run_starts(node_keys >> 32), len(node_keys)),
        ends[order.argsort()],
    )


class UnigramModel:
    """A vocabulary of pieces with log-probabilities. A byte not covered by any piece becomes its own token."""

    def __init__(self, log_probabilities: Mapping[str, float]) -> None:
        if not log_probabilities or "" in log_probabilities:
            raise ValueError("a unigram model needs pieces, and none may be empty")
        costs = np.array(
            [round(-score * COST_SCALE) for score in log_probabilities.values()]
        )
        self.fallback_cost = int(costs.max()) + FALLBACK_PENALTY * COST_SCALE
        # Pieces are matched in reverse, last byte first, while walking from a word's node up to the root.
        reversed_trie = build_trie(
            pa.array([piece.encode()[::-1] for piece in log_probabilities])
        )
        self._edges = np.append(
            -1, (reversed_trie.parents << 8 | reversed_trie.labels)[1:]
        )
        self._costs = np.full(len(self._edges), self.fallback_cost)
        self._costs[reversed_trie.ends] = costs

    @classmethod
    def load(cls, path: str, ranked: bool = False) -> "UnigramModel":
        """Load the non-special pieces from a SentencePiece model file.

        Unigram model scores are log-probabilities, but BPE model scores only rank the pieces. With ``ranked``,
        the n-th piece is assigned a probability proportional to 1 / n, following Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        if not ranked:
            return cls(
                {
                    model.id_to_piece(piece_id): model.get_score(piece_id)
                    for piece_id in ids
                }
            )
        ids.sort(key=model.get_score, reverse=True)
        harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
        return cls(
            {
                model.id_to_piece(piece_id): -math.log(rank * harmonic_sum)
                for rank, piece_id in enumerate(ids, 1)
            }
        )

    def last_tokens(self, trie: Trie) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the candidate tokens ending at each node. Return their start nodes, costs and per-node offsets."""
        nodes = np.arange(1, len(trie.parents), dtype=np.int32)
        states = find_sorted(self._edges, trie.labels[nodes].astype(np.int64))
        ancestors = trie.parents[nodes]
        matches = [
            (
                nodes,
                ancestors,
                np.where(states < 0, self.fallback_cost, self._costs[states]),
            )
        ]
        while (active := (states >= 0) & (ancestors != _ROOT_NODE)).any():
            nodes = nodes[active]
            states = states[active]
            ancestors = ancestors[active]
            states = find_sorted(self._edges, states << 8 | trie.labels[ancestors])
            ancestors = trie.parents[ancestors]
            is_piece = (states >= 0) & (self._costs[states] < self.fallback_cost)
            matches.append(
                (nodes[is_piece], ancestors[is_piece], self._costs[states[is_piece]])
            )
        nodes, sources, costs = map(np.concatenate, zip(*matches, strict=True))
        order = nodes.argsort(kind="stable")
        return (
            sources[order],
            costs[order],
            lengths_to_offsets(np.bincount(nodes, minlength=1)),
        )

    def segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost and token count of each word's minimum-cost segmentation. Ties go to the fewest tokens."""
        trie = build_trie(words)
        sources, costs, offsets = self.last_tokens(trie)
        scores, counts = np.zeros((2, len(trie.parents)), np.int64)
        last_wide_level = np.flatnonzero(
            np.diff(trie.level_offsets) >= _WIDE_LEVEL
        ).max(initial=0)
        for start, stop in pairwise(
            trie.level_offsets[1 : last_wide_level + 2].tolist()
        ):
            edges, bounds = (
                slice(offsets[start], offsets[stop]),
                offsets[start : stop + 1] - offsets[start],
            )
            path_costs = scores[sources[edges]] + costs[edges]
            scores[start:stop] = np.minimum.reduceat(path_costs, bounds[:-1])
            is_best = path_costs == scores[start:stop].repeat(np.diff(bounds))
            prefix_counts = np.where(is_best, counts[sources[edges]], len(counts))
            counts[start:stop] = np.minimum.reduceat(prefix_counts, bounds[:-1]) + 1
        # The deepest levels come from a few very long words and have too few nodes to benefit from vectorization.
        score, count, source, cost, offset = map(
            memoryview, (scores, counts, sources, costs, offsets)
        )
        for node in range(trie.level_offsets[last_wide_level + 1], len(scores)):
            edges = range(offset[node], offset[node + 1])
            score[node], count[node] = min(
                (score[source[edge]] + cost[edge], count[source[edge]] + 1)
                for edge in edges
            )
        return scores[trie.ends], counts[trie.ends]


def _count_batches(batches: Batches, model: UnigramModel) -> Batches:
    for batch in limit_batch_size(batches, "text", _BATCH_BYTES):
        words, offsets = split_words(batch["text"])
        words = words.dictionary_encode()
        costs, counts = model.segment(
            pc.utf8_replace_slice(words.dictionary, 0, 0, WORD_START_MARKER)
        )
        word_indices = words.indices.to_numpy()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "n_tokens": sum_ranges(counts[word_indices], offsets),
                "log_probability": -sum_ranges(costs[word_indices], offsets)
                / COST_SCALE,
            }
        )


def count_tokens(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_tokens`` and the ``log_probability`` of its tokens.

    Duplicate rows and rows with null ids are kept. All metrics are zero for a null, empty or blank text.
    """
    schema = "doc_id bigint, n_words bigint, n_tokens bigint, log_probability double"
    return documents.select(document_id(), sanitize_text()).mapInArrow(
        partial(_count_batches, model=model), schema
    )
