"""Find maximal repeats in short strings with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Suffixes with a common prefix are adjacent in a suffix array. They form intervals that nest like the nodes of a
suffix tree. Given the longest common prefix (LCP) array, a single stack-based pass visits all of these intervals.
An interval's prefix is always right-maximal. If the interval is left-diverse (its suffixes are not all preceded by
the same byte), the prefix is also left-maximal: it is a maximal repeat, and the interval lists all its occurrences.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallymine.llm.arrays import find_run_starts

#: Sentinel left byte for a suffix at the start of its string, or an interval whose suffixes have different left bytes.
LEFT_DIVERSE = -1


class SuffixArray(NamedTuple):
    """Sorted suffixes: their ``positions``, ``lcp`` with the previous suffix, and preceding (``left``) byte."""

    positions: np.ndarray
    lcp: np.ndarray
    left: np.ndarray


def build_suffix_array(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> SuffixArray:
    """Sort the suffixes starting at ``positions``. Each ends where its string does, as delimited by ``offsets``."""
    string_indices = np.searchsorted(offsets, positions, side="right") - 1
    lengths = offsets[string_indices + 1] - positions
    left_bytes = np.where(
        positions == offsets[string_indices],
        LEFT_DIVERSE,
        data[positions - 1].astype(np.int16),
    )
    width = int(lengths.max())
    # Sort key layout: suffix, zero padding, suffix length (so that "a" sorts before "a\0"), and one spare byte.
    sort_keys = sliding_window_view(np.pad(data, (0, width + 5)), width + 5)[positions]
    sort_keys &= sliding_window_view(
        np.repeat(np.uint8([255, 0]), width + 5), width + 5
    )[width + 5 - lengths]
    sort_keys[:, width:-1] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = sort_keys.view(f"V{width + 5}").ravel().argsort()
    sort_keys = sort_keys[order]
    lengths = lengths[order]
    mismatches = sort_keys[1:] != sort_keys[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])
    return SuffixArray(positions[order], np.append(0, lcp), left_bytes[order])


def _find_candidate_entries(suffix_array: SuffixArray, min_length: int) -> np.ndarray:
    """Return the entries of the outermost intervals with an LCP of at least ``min_length`` that are left-diverse.

    The other outermost intervals cannot contain a left-diverse interval, so they are skipped.
    """
    interval_ids = np.cumsum(suffix_array.lcp < min_length) - 1
    starts = find_run_starts(interval_ids)
    min_left = np.minimum.reduceat(suffix_array.left, starts)
    max_left = np.maximum.reduceat(suffix_array.left, starts)
    is_left_diverse = (min_left != max_left) | (min_left == LEFT_DIVERSE)
    return np.flatnonzero(
        (is_left_diverse & (np.bincount(interval_ids) > 1))[interval_ids]
    )


def maximal_repeats(
    suffix_array: SuffixArray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, first entry, entry count)`` for every maximal repeat of at least ``min_length`` bytes."""
    entries = _find_candidate_entries(suffix_array, min_length)
    next_lcps = np.append(
        np.where(suffix_array.lcp < min_length, 0, suffix_array.lcp), 0
    )[entries + 1]
    # Open intervals as (prefix length, first entry, left byte so far), each nested in the one below it.
    stack = [(0, 0, LEFT_DIVERSE)]
    for entry, left, next_lcp in zip(
        entries.tolist(),
        suffix_array.left[entries].tolist(),
        next_lcps.tolist(),
        strict=True,
    ):
        start = entry
        while stack and stack[-1][0] >= next_lcp:
            length, start, previous_left = stack.pop()
            if previous_left != left:
                left = LEFT_DIVERSE
            if length > next_lcp and left == LEFT_DIVERSE:
                yield length, start, entry - start + 1
        stack.append((next_lcp, start, left))
