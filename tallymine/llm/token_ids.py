"""Token id columns, stored as integer arrays or *packed* into bytes as little-endian unsigned 32-bit integers.

Trainers memory-map the packed format, and Spark can move and hash it without per-element processing.
"""

import numpy as np
import pyarrow as pa

from tallymine.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    build_list_array,
    lengths_to_offsets,
)

PACKED_ID_DTYPE = np.dtype("<u4")


def get_id_column_type(packed: bool) -> str:
    """Return the Spark SQL type of a token id column."""
    return "binary" if packed else "array<int>"


def build_id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build a column in which row ``i`` holds ``ids[offsets[i]:offsets[i + 1]]``."""
    if packed:
        return build_binary_array(
            ids.astype(PACKED_ID_DTYPE), offsets * PACKED_ID_DTYPE.itemsize
        )
    return build_list_array(ids.astype(np.int32, copy=False), offsets)


def flatten_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat ids and row offsets, inverting ``build_id_column`` for either format. Nulls count as empty."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(), lengths_to_offsets(
            column.value_lengths().fill_null(0).to_numpy()
        )
    data, offsets = flatten_bytes(column.fill_null(b""))
    return data.view(PACKED_ID_DTYPE), offsets // PACKED_ID_DTYPE.itemsize
