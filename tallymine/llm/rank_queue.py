"""A bucket priority queue for small integer ranks, indexed by a hierarchical bitmap."""

from itertools import pairwise

import numpy as np

from tallymine.llm.arrays import find_run_starts

_WORD_BITS = 64


class RankQueue:
    """A min-priority queue of positions, with one bucket per rank.

    Each bit in the lowest level marks a non-empty bucket, and each bit in a higher level marks a non-zero 64-bit word
    in the level below. Finding the lowest rank takes one find-first-set per level: three for 262,144 ranks.
    """

    def __init__(self, n_ranks: int) -> None:
        self._n_ranks = n_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (n_ranks // _WORD_BITS + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // _WORD_BITS + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank. Ranks of ``n_ranks`` or more are sentinels and are skipped."""
        valid_indices = np.flatnonzero(ranks < self._n_ranks)
        order = valid_indices[ranks[valid_indices].argsort()]
        ranks, positions = ranks[order], positions[order]
        run_starts = find_run_starts(ranks)
        for rank, (start, stop) in zip(
            ranks[run_starts].tolist(),
            pairwise([*run_starts.tolist(), len(ranks)]),
            strict=True,
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest rank, and return it with all its positions in no particular order."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] |= 1 << bit
