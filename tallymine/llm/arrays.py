"""Executor-side helpers for ragged arrays (flat NumPy arrays with offsets) and size-bounded Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert element lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, start + 1, ...`` of all ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def sum_ranges(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted, non-empty ``keys``, or -1 if it is not found."""
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, and return the flattened non-empty words with each text's offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding each slice's last row, is below ``limit``."""
    boundaries = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return (slice(start, stop) for start, stop in pairwise([*boundaries, len(sizes)]))


def limit_batch_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Batches:
    """Split batches so that each holds up to roughly ``limit`` bytes or list elements in ``column``."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_by_size(sizes, limit))


def rebatch_by_group(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Rebatch rows sorted by the non-null ``keys`` so that no group spans batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_run_starts(
            *(combined[key].to_numpy(zero_copy_only=False) for key in keys)
        )[-1]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending
