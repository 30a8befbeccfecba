"""Byte-level BPE encoding and decoding that produces the same token ids as tiktoken for the same ranks.

Each task concatenates the distinct pre-tokens of a batch into one linked list of bytes and pushes every adjacent
pair onto a ``RankQueue``. It then drains the queue lowest rank first, one whole bucket per step. Running time is
roughly linear in the number of bytes, whether they form many short pre-tokens or one huge one. No shuffle is needed.
"""

import base64
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tallymine.llm.arrays import (
    Batches,
    build_binary_array,
    limit_batch_size,
    find_sorted,
    flatten_bytes,
    build_list_array,
    lengths_to_offsets,
)
from tallymine.llm.frames import document_id, sanitize_text
from tallymine.llm.rank_queue import RankQueue
from tallymine.llm.token_ids import flatten_ids, build_id_column, get_id_column_type

# Standard byte-level BPE pre-tokenization: English contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_BYTES = 8 * 2**20


class Vocabulary:
    """Maps byte strings to ranks. A token's rank is both its id and its merge priority; lower ranks merge first."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self.pattern = pattern
        #: The highest id plus one. Also the sentinel for "no token" and "no merge".
        self.size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(tokens_by_rank.get, range(self.size)), pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_index]] << 32 | ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        )
        # Append a sentinel so that a failed lookup (index -1) resolves to "no merge".
        self._pairs, self._merged = np.array(
            [*merges, (np.iinfo(np.int64).max, self.size)]
        ).T.copy()

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merge_ranks(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray:
        """Return the rank of the merged token for each pair, or ``size`` if the pair cannot be merged."""
        return self._merged[find_sorted(self._pairs, np.int64(left) << 32 | right)]


class _TokenLinkedList:
    """A doubly linked list of the tokens in all pre-tokens. Sentinels around each pre-token stop merges across them."""

    def __init__(self, vocabulary: Vocabulary, pieces: pa.Array) -> None:
        data, offsets = flatten_bytes(pieces)
        self._vocabulary = vocabulary
        self._gaps = offsets + np.arange(len(offsets))
        self._tokens = np.insert(vocabulary.byte_ids[data], offsets, vocabulary.size)
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._previous = positions - 1
        self._next = positions + 1
        self._pair_ranks = vocabulary.merge_ranks(
            self._tokens[:-1], self._tokens[1:]
        ).astype(np.int32)
        self._queue = RankQueue(vocabulary.size)
        self._queue.push(self._pair_ranks, positions[:-1])

    def merge_all(self) -> pa.ListArray:
        """Merge adjacent pairs until no merge applies, and return the token ids of each pre-token."""
        while self._queue:
            rank, queued_positions = self._queue.pop()
            # Skip stale entries, whose pair was changed by an adjacent merge after they were queued.
            candidates = np.sort(
                queued_positions[self._pair_ranks[queued_positions] == rank]
            )
            if len(candidates):
                self._merge_bucket(rank, candidates)
        is_token = self._tokens < self._vocabulary.size
        return build_list_array(
            self._tokens[is_token], lengths_to_offsets(is_token)[self._gaps]
        )

    def _merge_bucket(self, rank: int, candidates: np.ndarray) -> None:
        """Merge the pairs at the positions in ``candidates``, with the same result as a sequential left-to-right pass."""
        positions = self._without_overlaps(candidates)
        right_positions = self._next[positions]
        left_tokens = self._tokens[self._previous[positions]]
        left_tokens[1:][self._previous[positions[1:]] == right_positions[:-1]] = rank
        left_ranks = self._vocabulary.merge_ranks(left_tokens, rank)
        right_ranks = self._vocabulary.merge_ranks(
            rank, self._tokens[self._next[right_positions]]
        )
        preempts = np.minimum(left_ranks, right_ranks) < rank
        if preempts.any():
            # A new pair has higher priority than this bucket, so defer the remaining merges in its pre-token.
            piece_indices = np.searchsorted(self._gaps, positions)
            prior_preemptions = np.cumsum(preempts) - preempts
            is_ready = (
                prior_preemptions
                == prior_preemptions[np.searchsorted(piece_indices, piece_indices)]
            )
            positions = positions[is_ready]
            right_positions = right_positions[is_ready]
            left_ranks = left_ranks[is_ready]
            right_ranks = right_ranks[is_ready]
            self._queue.push(np.full(len(candidates), rank), candidates)
        self._tokens[positions] = rank
        self._tokens[right_positions] = self._pair_ranks[right_positions] = (
            self._vocabulary.size
        )
        self._next[positions] = self._next[right_positions]
        self._previous[self._next[positions]] = positions
        self._pair_ranks[positions] = right_ranks
        self._pair_ranks[self._previous[positions]] = left_ranks
        self._queue.push(
            np.concatenate((right_ranks, left_ranks)),
            np.concatenate((positions, self._previous[positions])),
        )

    def _without_overlaps(self, candidates: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs (as in ``aaaa``), starting from the left."""
        overlaps = self._next[candidates[:-1]] == candidates[1:]
        if not overlaps.any():
            return candidates
        indices = np.arange(len(candidates))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return candidates[(indices - run_starts) % 2 == 0]


def encode_texts(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode one or more texts, and return the flattened token ids with each text's offsets."""
    pre_tokenize = regex.compile(vocabulary.pattern).findall
    piece_to_index = defaultdict(count().__next__)
    indices_per_text = [
        np.fromiter(
            map(piece_to_index.__getitem__, pre_tokenize(text.as_py())), np.int32
        )
        for text in texts
    ]
    pieces = pa.array(list(piece_to_index), pa.binary())
    piece_to_index.clear()
    # A pre-token that is in the vocabulary encodes as one token, even if no sequence of merges produces it.
    exact_match_ids = pc.index_in(pieces, value_set=vocabulary.tokens)
    merged_ids = _TokenLinkedList(vocabulary, pieces).merge_all()
    ids_per_piece = pc.if_else(
        exact_match_ids.is_valid(),
        build_list_array(exact_match_ids, np.arange(len(exact_match_ids) + 1)),
        merged_ids,
    )
    ids, piece_offsets = flatten_ids(
        ids_per_piece.take(np.concatenate(indices_per_text))
    )
    return (
        ids,
        piece_offsets[
            lengths_to_offsets([len(indices) for indices in indices_per_text])
        ],
    )


def decode_ids(
    vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Decode the token ids between each pair of consecutive offsets into bytes."""
    tokens = vocabulary.tokens.take(ids)
    if tokens.null_count:
        raise IndexError("an id is not in the vocabulary")
    data, token_offsets = flatten_bytes(tokens)
    return build_binary_array(data, token_offsets[offsets])


def _encode_batches(
    batches: Batches, vocabulary: Vocabulary, packed: bool, round_trip: bool
) -> Batches:
    for batch in limit_batch_size(batches, "text", _BATCH_BYTES):
        ids, offsets = encode_texts(vocabulary, batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "ids": build_id_column(ids, offsets, packed),
        }
        if round_trip:
            columns["decoded"] = decode_ids(vocabulary, ids, offsets)
        yield pa.record_batch(columns)


def _decode_batches(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in limit_batch_size(batches, "ids", _BATCH_BYTES):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "decoded": decode_ids(vocabulary, *flatten_ids(batch["ids"])),
            }
        )


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for every row, including duplicates and rows with a null ``doc_id``.

    Special tokens are not supported and are encoded as ordinary text. Null or empty text produces no token ids.
    ``packed`` returns the ids as bytes (see ``token_ids``) instead of an array. ``round_trip`` also decodes them in
    the same task, into the binary column ``decoded``.
    """
    schema = f"doc_id bigint, n_tokens bigint, ids {get_id_column_type(packed)}" + (
        ", decoded binary" if round_trip else ""
    )
    encode = partial(
        _encode_batches, vocabulary=vocabulary, packed=packed, round_trip=round_trip
    )
    return documents.select(document_id(), sanitize_text()).mapInArrow(encode, schema)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's packed or unpacked ``ids``, and return ``doc_id`` and ``decoded``.

    ``decoded`` is binary because a slice of ids may end mid-character. Null ids give empty bytes; unknown ids raise.
    """
    decode = partial(_decode_batches, vocabulary=vocabulary)
    return encoded_df.select(document_id(), "ids").mapInArrow(
        decode, "doc_id bigint, decoded binary"
    )
