"""Pack rows into binary blobs to reduce shuffle size when string values repeat heavily.

Spark serializes every shuffled row in full. Each blob is a small in-memory Parquet file, whose dictionary encoding
stores a repeated string only once.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "partition int, rows binary"
#: Buffer size in bytes at which a task packs and flushes its rows.
BYTES_PER_STEP = 32 * 2**20


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= BYTES_PER_STEP:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group rows by their first column, the target ``partition``, and serialize each group as a Parquet blob."""
    for batch in _coalesce_batches(batches):
        partitions = batch.column(0).to_numpy()
        rows = batch.remove_column(0)
        sort_idx = np.argsort(partitions, kind="stable")
        partition_ids, starts = np.unique(partitions[sort_idx], return_index=True)
        for partition_id, row_idx in zip(
            partition_ids, np.split(sort_idx, starts)[1:], strict=True
        ):
            sink = pa.BufferOutputStream()
            pq.write_table(
                pa.table(rows.take(row_idx)),
                sink,
                compression="zstd",
                write_statistics=False,
            )
            yield pa.record_batch(
                {
                    "partition": pa.array([partition_id], pa.int32()),
                    "rows": [sink.getvalue().to_pybytes()],
                }
            )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the Parquet blobs into record batches, one blob at a time."""
    for batch in batches:
        for blob in batch["rows"]:
            yield from pq.ParquetFile(pa.BufferReader(blob.as_buffer())).iter_batches(
                use_threads=False
            )
