"""Split texts into overlapping segments by minimizer, so that identical byte windows always get the same key.

A window's *anchor* (minimizer) is its shorter, fixed-length substring with the lowest hash, the leftmost on a tie.
It depends only on the window's content, and adjacent windows usually share it. A *segment* is the span of text
covered by consecutive windows with the same anchor, and its key is the hash of that anchor.
"""

from typing import NamedTuple

import numpy as np

from tallymine.llm.arrays import find_run_starts

# Small enough for the arrays of one step to fit in the CPU cache.
_WINDOWS_PER_STEP = 2**15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Segments(NamedTuple):
    """Parallel arrays holding each segment's text index, start offset within that text, length and key."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position, starting with eight bytes and doubling the span at each step."""
    span = min(length, 8)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray(len(data) - span + 1, "<u8", padded, strides=1)
    hashes = (words & np.uint64(256**span - 1)) * _ODD_MULTIPLIER
    while span < length:
        step = min(span, length - span)
        mixed = hashes[:-step] >> 31
        mixed ^= hashes[:-step]
        mixed += hashes[step:]
        mixed *= _ODD_MULTIPLIER
        hashes, span = mixed, span + step
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the high 32 bits."""
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Segments:
    """Split the texts delimited by ``offsets`` into segments. Each window of a text belongs to exactly one segment."""
    n_windows = len(data) - window_bytes + 1
    runs = [np.empty((3, 0), np.int64)]
    for chunk_start in range(0, n_windows, _WINDOWS_PER_STEP):
        hashes = _hash_substrings(
            data[chunk_start : chunk_start + _WINDOWS_PER_STEP + window_bytes - 1],
            anchor_bytes,
        )
        min_indices = _sliding_argmin(hashes, window_bytes - anchor_bytes + 1)
        boundaries = find_run_starts(min_indices)
        runs.append(
            np.stack(
                (
                    chunk_start + boundaries,
                    chunk_start + min_indices[boundaries],
                    hashes[min_indices[boundaries]].view(np.int64),
                )
            )
        )
    runs = np.concatenate(runs, axis=1)
    run_starts, anchors, keys = runs[:, find_run_starts(runs[1])]
    # The texts were scanned as one concatenated buffer, so clip each run to the text that contains its anchor.
    text_indices = np.searchsorted(offsets, anchors, side="right") - 1
    starts = np.maximum(run_starts, offsets[text_indices])
    stops = np.minimum(
        np.append(run_starts, n_windows)[1:] + window_bytes - 1,
        offsets[text_indices + 1],
    )
    has_full_window = stops - starts >= window_bytes
    return Segments(
        text_indices[has_full_window],
        (starts - offsets[text_indices])[has_full_window],
        (stops - starts)[has_full_window],
        keys[has_full_window],
    )
