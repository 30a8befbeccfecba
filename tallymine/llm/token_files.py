"""Read and write a tokenized corpus: token ids in ascending ``doc_id`` order, in compressed shards (see ``planes``).

::

    ids/         one file per shard, each holding a range of doc_ids
    documents/   Parquet: doc_id, file, offset of the document's first token in that file, n_tokens
    shards/      Parquet, written last: file, start offset of the shard in the whole corpus

Each task attempt writes to a unique file name, and Spark commits the ``documents`` rows of only one attempt.
Orphaned files left in ``ids`` by a lost executor are therefore never read.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, xxhash64

from tallymine.llm.arrays import (
    Batches,
    limit_batch_size,
    lengths_to_offsets,
    find_run_starts,
)
from tallymine.llm.frames import document_id, settle, sanitize_text
from tallymine.llm.planes import BlockLayout, PlaneReader, PlaneWriter
from tallymine.llm.token_ids import build_id_column, get_id_column_type
from tallymine.llm.word_encoder import TextEncoder
from tallymine.plans.bounds import join_lookup
from tallymine.sources import filesystem
from tallymine.sources.tables import read_parquet

SHARD_TEXT_BYTES = 256 * 2**20

_BATCH_BYTES = 4 * 2**20
_IDS_PER_READ = 2**20
_READS_PER_TASK = 32
_DOCUMENTS_SCHEMA = "doc_id bigint, file string, offset bigint, n_tokens bigint"
_SHARDS_SCHEMA = "file string, start bigint, n_ids bigint"


@dataclass(frozen=True)
class Encoding:
    """A serialized ``tokenizers`` tokenizer and its end-of-document token id. See ``TextEncoder`` for ``by_word``."""

    tokenizer_json: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(cls, path: str, end_id: int, by_word: bool = False) -> "Encoding":
        """Read a ``tokenizer.json`` file. Its contents are serialized with the tasks, so executors need no copy."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)


def _resolve_path(folder_uri: str, file_name: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        folder_uri.replace("s3a://", "s3://", 1) + quote(file_name)
    )


def _write_shard(
    batches: Batches, folder_uri: str, encoding: Encoding, layout: BlockLayout
) -> Batches:
    batches = limit_batch_size(batches, "text", _BATCH_BYTES)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = TextEncoder(encoding.tokenizer_json, encoding.by_word)
    file_name = f"shard-{TaskContext.get().partitionId():09d}-{uuid4().hex}.planes"
    arrow_fs, path = _resolve_path(folder_uri, file_name)
    with arrow_fs.open_output_stream(path) as stream:
        writer = PlaneWriter(stream, layout)
        for batch in chain([first_batch], batches):
            ids, offsets = encoder.encode(batch["text"])
            lengths = np.diff(offsets) + 1
            locations = {
                "file": [file_name] * len(batch),
                "offset": writer.n_ids + lengths_to_offsets(lengths)[:-1],
            }
            writer.append(np.insert(ids, offsets[1:], encoding.end_id))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **locations, "n_tokens": lengths}
            )
        writer.finish()


def write_token_files(
    documents: DataFrame,
    path: str,
    encoding: Encoding,
    layout: BlockLayout = BlockLayout(),
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each document, append ``encoding.end_id`` and write the corpus to the new folder ``path``.

    A null or empty text produces only the end id. Rows with a null id sort first, rows with the same id are adjacent
    and deterministically ordered, and duplicate rows are kept. Tasks write through PyArrow, so ``path`` must be on
    a file system that PyArrow can also access: a shared mount, HDFS, S3, GCS or Azure.
    """
    spark = documents.sparkSession
    texts = documents.select(document_id(), sanitize_text())
    filesystem.require_path_absent(spark, path)
    hadoop_fs, ids_folder = filesystem.get_filesystem_and_path(spark, f"{path}/ids")
    hadoop_fs.mkdirs(ids_folder)
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(text_bytes / shard_text_bytes), spark.sparkContext.defaultParallelism
    )
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_texts = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    write_partition = partial(
        _write_shard,
        folder_uri=filesystem.get_folder_uri(spark, f"{path}/ids"),
        encoding=encoding,
        layout=layout,
    )
    locations = settle(
        sorted_texts.mapInArrow(write_partition, _DOCUMENTS_SCHEMA), f"{path}/documents"
    )
    # There is only one row per shard, so an unpartitioned window is safe at any corpus size.
    shard_sizes = locations.groupBy("file").agg(F.sum("n_tokens").alias("n_ids"))
    shard_start = F.sum("n_ids").over(Window.orderBy("file")) - col("n_ids")
    shard_sizes.select("file", shard_start.alias("start"), "n_ids").write.parquet(
        f"{path}/shards"
    )


def _read_contiguous_ranges(batches: Batches, folder_uri: str, packed: bool) -> Batches:
    """Read token ids, coalescing adjacent documents that start in the same file chunk (``stretch``) into one read."""
    for batch in batches:
        file_indices = batch["file"].dictionary_encode().indices.to_numpy()
        for row_indices in np.split(
            np.arange(len(batch)),
            find_run_starts(file_indices, batch["stretch"].to_numpy())[1:],
        ):
            locations = batch.take(row_indices)
            offsets = lengths_to_offsets(locations["n_tokens"].to_numpy())
            start = locations["offset"][0].as_py()
            arrow_fs, path = _resolve_path(folder_uri, locations["file"][0].as_py())
            with arrow_fs.open_input_file(path) as file:
                ids = PlaneReader(file).read(start, start + int(offsets[-1]))
            yield locations.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", build_id_column(ids, offsets, packed)
            )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a stored corpus as ``doc_id``, ``start`` (token offset in the whole corpus), ``n_tokens`` and ``ids``.

    With ``packed``, the ids are returned as bytes (see ``token_ids``) instead of an array.
    """
    shards = read_parquet(spark, f"{path}/shards", _SHARDS_SCHEMA)
    locations = join_lookup(
        read_parquet(spark, f"{path}/documents", _DOCUMENTS_SCHEMA), shards, "file"
    )
    locations = locations.withColumns(
        {
            "start": expr("start + offset"),
            "stretch": expr(f"offset div {_IDS_PER_READ}"),
        }
    )
    n_ids = shards.agg(F.sum("n_ids")).first()[0] or 0
    # Derive the task count from the number of ids to read. Spark would size partitions by the tiny index rows.
    n_tasks = max(
        n_ids // (_IDS_PER_READ * _READS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    partitioned = locations.repartition(
        n_tasks, "file", "stretch"
    ).sortWithinPartitions("start")
    read_partition = partial(
        _read_contiguous_ranges,
        folder_uri=filesystem.get_folder_uri(spark, f"{path}/ids"),
        packed=packed,
    )
    return partitioned.mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, ids {get_id_column_type(packed)}",
    )
