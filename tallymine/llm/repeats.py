"""Exact substring deduplication: find and remove every long repeat in a corpus using suffix arrays.

A single suffix array would be many times the size of the corpus. Instead, suffixes are partitioned into buckets by
the anchor of their first ``min_length`` bytes (see ``anchors``), so all occurrences of a repeat share a bucket:

1. Only the segment keys are shuffled. A key that occurs once cannot contain a repeat, which filters out most text.
2. The remaining segments are extracted and deduplicated, with the number of copies stored as a weight.
3. Tasks build enhanced suffix arrays over whole buckets and scan them for maximal repeats (``suffix_array``).
4. The segments of an oversized bucket are processed recursively as texts, using a longer anchor. The longest anchor
   is the whole window, which leaves one distinct segment per bucket, so bucket size is bounded.

Suffixes are compared only up to the end of their segment, which is shorter than twice ``min_length``. A longer
passage is therefore reported as a chain of overlapping groups. The set of bytes covered by the groups is exact.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
)

from tallymine.llm.anchors import split_into_segments
from tallymine.llm.arrays import (
    Batches,
    build_binary_array,
    limit_batch_size,
    flatten_bytes,
    build_list_array,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    find_run_starts,
    sum_ranges,
    rebatch_by_group,
)
from tallymine.llm.frames import (
    disable_broadcast,
    document_key,
    settle,
    materialize_result,
    sanitize_text,
)
from tallymine.llm.suffix_array import build_suffix_array, maximal_repeats
from tallymine.plans.bounds import join_lookup

MIN_LENGTH = 200
MAX_BUCKET_SIZE = 256

_BATCH_BYTES = 4 * 2**20
_SUFFIX_BYTES_PER_ARRAY = 4 * 2**20
_REPEATS_TYPE = "array<struct<start: int, length: int, group: binary>>"
_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


class _SearchConfig(NamedTuple):
    """Repeat search settings. ``spans_only`` merges a segment's nested groups before joining them to its copies."""

    min_length: int
    max_bucket: int
    spans_only: bool


def _digest(data: bytes | np.ndarray) -> bytes:
    return blake2b(data, digest_size=16).digest()


def _extract_anchor_keys(
    batches: Batches, anchor_bytes: int, search: _SearchConfig
) -> Batches:
    """Emit one row per text ``id`` and ``anchor`` key, with ``twice`` set if the key's weighted count exceeds one."""
    for batch in limit_batch_size(batches, "data", _BATCH_BYTES):
        segments = split_into_segments(
            *flatten_bytes(batch["data"]), search.min_length, anchor_bytes
        )
        order = np.lexsort((segments.keys, segments.texts))
        text_indices = segments.texts[order]
        keys = segments.keys[order]
        run_starts = find_run_starts(text_indices, keys)
        is_repeated = (
            np.diff(run_starts, append=len(keys))
            * batch["weight"].to_numpy()[text_indices[run_starts]]
            > 1
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(text_indices[run_starts]),
                "anchor": keys[run_starts],
                "twice": is_repeated,
            }
        )


def _extract_segments(
    batches: Batches, anchor_bytes: int, search: _SearchConfig
) -> Batches:
    """Emit each text's distinct segments whose key is in ``anchors``, with their ``starts`` offsets in that text."""
    for batch in limit_batch_size(batches, "data", _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        segments = split_into_segments(data, offsets, search.min_length, anchor_bytes)
        is_candidate = np.isin(segments.keys, batch["anchors"].flatten().to_numpy())
        buffer = data.tobytes()
        text_offsets = offsets.tolist()
        starts_by_segment = defaultdict(list)
        for text_idx, start, length, key in zip(
            *(memoryview(column[is_candidate]) for column in segments), strict=True
        ):
            starts = starts_by_segment[
                text_idx,
                key,
                buffer[
                    text_offsets[text_idx]
                    + start : text_offsets[text_idx]
                    + start
                    + length
                ],
            ]
            # In periodic text, an occurrence covered by its two neighbours does not affect the spans, so drop it.
            if search.spans_only and len(starts) > 1 and start <= starts[-2] + length:
                starts.pop()
            starts.append(start)
        text_indices, keys, segment_bytes = map(
            list, zip(*starts_by_segment, strict=True)
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(text_indices),
                "weight": batch["weight"].take(text_indices),
                "anchor": keys,
                "segment": list(map(_digest, segment_bytes)),
                "data": segment_bytes,
                "starts": pa.array(starts_by_segment.values(), pa.list_(pa.int32())),
            }
        )


def _merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row. The spans must be sorted by start offset."""
    max_ends = np.maximum.accumulate(starts + lengths)
    run_starts = find_run_starts(
        row_indices, np.cumsum(starts > np.append(0, max_ends)[:-1])
    )
    return (
        row_indices[run_starts],
        starts[run_starts],
        max_ends[np.append(run_starts, len(max_ends))[1:] - 1] - starts[run_starts],
    )


def _scan(
    segments: pa.RecordBatch, n_suffixes: np.ndarray, search: _SearchConfig
) -> pa.RecordBatch:
    """Build one suffix array over complete buckets and return the ``repeats`` of each segment that has any."""
    data, offsets = flatten_bytes(segments["data"])
    # Add segments with multiple copies a second time so that they are detected as repeats of themselves.
    duplicate_starts = offsets[:-1][segments["weight"].to_numpy() > 1]
    suffix_array = build_suffix_array(
        data,
        offsets,
        np.concatenate((concat_ranges(offsets[:-1], n_suffixes), duplicate_starts)),
    )
    lengths, first_ranks, group_sizes = (
        np.array(list(maximal_repeats(suffix_array, search.min_length)), np.int64)
        .reshape(-1, 3)
        .T
    )
    starts = suffix_array.positions[concat_ranges(first_ranks, group_sizes)]
    order = starts.argsort()
    starts = starts[order]
    group_indices = np.repeat(np.arange(len(group_sizes)), group_sizes)[order]
    segment_indices = np.searchsorted(offsets, starts, side="right") - 1
    if search.spans_only:
        segment_indices, starts, lengths = _merge_spans(
            segment_indices, starts, lengths[group_indices]
        )
        group_ids = pa.nulls(len(starts), pa.binary())
    else:
        digests = [
            _digest(data[pos : pos + n])
            for pos, n in zip(suffix_array.positions[first_ranks], lengths, strict=True)
        ]
        lengths, group_ids = lengths[group_indices], pa.array(
            digests, pa.binary()
        ).take(group_indices)
    fields = (np.int32(starts - offsets[segment_indices]), np.int32(lengths), group_ids)
    run_starts = find_run_starts(segment_indices)
    occurrences = pa.StructArray.from_arrays(fields, ["start", "length", "group"])
    repeats = build_list_array(occurrences, np.append(run_starts, len(segment_indices)))
    return pa.record_batch(
        {"id": segments["id"].take(segment_indices[run_starts]), "repeats": repeats}
    )


def _scan_buckets(batches: Batches, search: _SearchConfig) -> Batches:
    for batch in rebatch_by_group(batches, "anchor"):
        bucket_offsets = np.append(
            find_run_starts(batch["anchor"].to_numpy()), len(batch)
        )
        n_windows = np.diff(flatten_bytes(batch["data"])[1]) - search.min_length + 1
        # A single-segment bucket needs only its first suffix: all copies of a later suffix follow the same byte.
        n_suffixes = np.where(
            np.repeat(np.diff(bucket_offsets), np.diff(bucket_offsets)) > 1,
            n_windows,
            1,
        )
        for bucket_slice in slice_by_size(
            sum_ranges(n_suffixes, bucket_offsets) * search.min_length,
            _SUFFIX_BYTES_PER_ARRAY,
        ):
            row_slice = slice(
                bucket_offsets[bucket_slice.start], bucket_offsets[bucket_slice.stop]
            )
            yield _scan(batch[row_slice], n_suffixes[row_slice], search)


def _find_shared_segments(
    texts: DataFrame, anchor_bytes: int, search: _SearchConfig
) -> DataFrame:
    """Return the segments whose anchor key occurs more than once in ``texts``."""
    anchor_kwargs = {"anchor_bytes": anchor_bytes, "search": search}
    id_type = dict(texts.dtypes)["id"]

    def find_shared_keys() -> DataFrame:
        keys = settle(
            texts.mapInArrow(
                partial(_extract_anchor_keys, **anchor_kwargs),
                f"id {id_type}, anchor bigint, twice boolean",
            )
        )
        key_flags = keys.groupBy("anchor").agg(
            ((count("*") > 1) | F.max("twice")).alias("shared")
        )
        # Both join sides are materialized, which lets adaptive query execution split skewed keys.
        shared_keys = disable_broadcast(
            settle(key_flags.filter("shared").select("anchor"))
        )
        return (
            keys.join(shared_keys, "anchor", "left_semi")
            .groupBy("id")
            .agg(collect_set("anchor").alias("anchors"))
        )

    candidate_texts = texts.join(
        disable_broadcast(materialize_result(texts.sparkSession, find_shared_keys)),
        "id",
    )
    schema = f"id {id_type}, weight bigint, anchor bigint, segment binary, data binary, starts array<int>"
    return candidate_texts.mapInArrow(
        partial(_extract_segments, **anchor_kwargs), schema
    )


def _find_text_repeats(
    texts: DataFrame, anchor_sizes: Sequence[int], search: _SearchConfig
) -> DataFrame:
    """Return ``id`` and ``repeats`` for each text with a repeat. ``texts`` needs ``id``, ``data`` and ``weight``."""
    anchor_bytes, *remaining_sizes = anchor_sizes
    segments = settle(_find_shared_segments(texts, anchor_bytes, search))
    total_weight = F.sum(col("weight") * size("starts")).alias("weight")
    distinct_segments = settle(
        segments.groupBy("anchor", col("segment").alias("id"), "data").agg(total_weight)
    )
    oversized_buckets = settle(
        distinct_segments.groupBy("anchor")
        .count()
        .filter(col("count") > search.max_bucket)
        .select("anchor")
    )

    def partition_and_scan(df: DataFrame) -> DataFrame:
        partitioned = df.repartition("anchor").sortWithinPartitions("anchor")
        return partitioned.mapInArrow(
            partial(_scan_buckets, search=search), f"id binary, repeats {_REPEATS_TYPE}"
        )

    if remaining_sizes and not oversized_buckets.isEmpty():
        oversized_bucket_segments = settle(
            join_lookup(
                distinct_segments, oversized_buckets, "anchor", "left_semi"
            ).drop("anchor")
        )
        segment_repeats = partition_and_scan(
            join_lookup(distinct_segments, oversized_buckets, "anchor", "left_anti")
        )
        segment_repeats = segment_repeats.union(
            _find_text_repeats(oversized_bucket_segments, remaining_sizes, search)
        )
    else:
        segment_repeats = partition_and_scan(distinct_segments)
    joined = segments.join(
        disable_broadcast(settle(segment_repeats).withColumnRenamed("id", "segment")),
        "segment",
    )
    occurrences = joined.select(
        "id", "repeats", explode("starts").alias("base")
    ).select("id", "base", inline("repeats"))
    repeat = struct((col("base") + col("start")).alias("start"), "length", "group")
    return occurrences.groupBy("id").agg(collect_set(repeat).alias("repeats"))


def _prepare_texts(documents: DataFrame) -> DataFrame:
    data = sanitize_text().cast("binary")
    weight = lit(1).cast("bigint")
    return documents.select(
        document_key().alias("id"), data.alias("data"), weight.alias("weight")
    )


def _find_document_repeats(documents: DataFrame, search: _SearchConfig) -> DataFrame:
    min_length = search.min_length
    if min_length < 1:
        raise ValueError("a repeat needs at least one byte")
    anchor_sizes = sorted(
        {min_length // 6 + 1, min_length - min_length // 8, min_length}
    )
    return materialize_result(
        documents.sparkSession,
        partial(_find_text_repeats, _prepare_texts(documents), anchor_sizes, search),
    )


def find_repeat_groups(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all occurrences of repeats of at least ``min_length`` bytes: ``group``, ``length``, ``doc_id``, ``start``.

    ``group`` is a digest of the repeated bytes. Occurrences may overlap but never cross document boundaries. An exact
    duplicate row counts as a repeat of its own text, but its occurrences are listed only once.
    """
    repeats = _find_document_repeats(
        documents, _SearchConfig(min_length, max_bucket, spans_only=False)
    )
    return repeats.select("id.doc_id", inline("repeats")).select(
        "group", "length", "doc_id", "start"
    )


def _remove_repeat_spans(batches: Batches) -> Batches:
    for batch in limit_batch_size(batches, "data", _BATCH_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        repeats = batch["repeats"].flatten()
        text_indices = batch["repeats"].value_parent_indices().to_numpy()
        starts = offsets[text_indices] + repeats.field("start").to_numpy()
        order = starts.argsort()
        text_indices, starts, span_lengths = _merge_spans(
            text_indices, starts[order], repeats.field("length").to_numpy()[order]
        )
        span_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
        relative_starts = starts - offsets[text_indices]
        spans = pa.StructArray.from_arrays(
            [relative_starts, relative_starts + span_lengths], ["start", "stop"]
        )
        run_lengths = np.diff(
            np.column_stack((starts, starts + span_lengths)).ravel(),
            prepend=0,
            append=len(data),
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["id"].field("doc_id"),
                "n_bytes": np.diff(offsets),
                "spans": build_list_array(spans, span_offsets),
                "kept": build_binary_array(
                    data[keep_mask],
                    offsets - lengths_to_offsets(span_lengths)[span_offsets],
                ),
            }
        )


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Remove repeats and return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes per row.

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs elsewhere in the input, even in
    the same document. All occurrences are removed, including the first, and this also applies to exact duplicate rows.
    Null or empty text has zero bytes. ``kept`` is binary because a span may start or end inside a multi-byte character.
    """
    repeats = disable_broadcast(
        _find_document_repeats(
            documents, _SearchConfig(min_length, max_bucket, spans_only=True)
        )
    )
    texts = _prepare_texts(documents).drop("weight").join(repeats, "id", "left")
    return texts.mapInArrow(
        _remove_repeat_spans,
        f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary",
    )
