"""Hamming-distance similarity join of 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

The bits are arranged as a ring of m segments. If two fingerprints differ in at most d bits, there is a start segment
from which every chain of l consecutive segments has at most l * d / m differing bits. With m = 2d + 1, the threshold
for the first two segments is below one, so they must match exactly. This *head* is used as the bucket key. Within a
bucket, each longer chain prunes the candidate pairs, and the rest are verified with the full Hamming distance.

Fingerprints in an oversized bucket share its head, so they can only differ in the remaining bits. Those bits form a
smaller ring that is used to split the bucket again. This bounds the bucket size per task without losing any edges.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, bitwise_not, col, lit, xxhash64

from tallymine.llm.arrays import Batches, rebatch_by_group
from tallymine.llm.components import union_sets
from tallymine.llm.frames import settle
from tallymine.plans.bounds import join_lookup
from tallymine.plans.concurrency import union_all

MAX_BUCKET_SIZE = 1_024

_HEAD_SEGMENTS = 2
_ALL_BITS_MASK = -1


def build_chain_masks(ring_mask: int, max_distance: int) -> np.ndarray:
    """Build the chain bitmasks for ``ring_mask``. Entry ``[start, l - 1]`` covers l segments from ``start``."""
    n_segments = 2 * max_distance + 1
    bits = [1 << bit for bit in range(64) if ring_mask >> bit & 1]
    segments = [sum(bits[segment_idx::n_segments]) for segment_idx in range(n_segments)]
    chains = [
        list(accumulate(segments[start:] + segments[:start]))
        for start in range(n_segments)
    ]
    return np.array(chains, np.uint64)


def _build_batch_masks(
    batch: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chain masks for each distinct ring in the batch, and each row's index into them."""
    rings, ring_indices = np.unique(batch["ring"].to_numpy(), return_inverse=True)
    return (
        np.stack([build_chain_masks(ring, max_distance) for ring in rings.tolist()]),
        ring_indices,
    )


def _explode_chain_starts(batches: Batches, max_distance: int) -> Batches:
    """Emit one row per fingerprint and chain ``start``, with that chain's ``head`` mask."""
    for batch in filter(len, batches):
        masks, ring_indices = _build_batch_masks(batch, max_distance)
        for start in range(masks.shape[1]):
            head_masks = masks[ring_indices, start, _HEAD_SEGMENTS - 1].view(np.int64)
            yield batch.append_column(
                "start", pa.repeat(start, len(batch))
            ).append_column("head", pa.array(head_masks))


def _link_buckets(batches: Batches, max_distance: int) -> Batches:
    """Emit a spanning forest of each bucket's matching pairs, so a bucket always yields fewer edges than rows."""
    for batch in rebatch_by_group(batches, "bucket"):
        fingerprints = batch["fingerprint"].to_numpy()
        buckets = batch["bucket"].to_numpy()
        masks, ring_indices = _build_batch_masks(batch, max_distance)
        chain_masks = masks[ring_indices, batch["start"].to_numpy()].T.copy()
        row_indices = roots = left_indices = np.arange(len(batch))
        n_following = np.searchsorted(buckets, buckets, side="right") - row_indices - 1
        for offset in range(1, n_following.max() + 1):
            left_indices = candidates = left_indices[
                n_following[left_indices] >= offset
            ]
            diff_bits = (
                fingerprints[left_indices] ^ fingerprints[left_indices + offset]
            ).view(np.uint64)
            for length in range(_HEAD_SEGMENTS + 1, len(chain_masks)):
                chain_distances = np.bitwise_count(
                    diff_bits & chain_masks[length - 1, candidates]
                )
                within_threshold = chain_distances <= length * max_distance // len(
                    chain_masks
                )
                candidates = candidates[within_threshold]
                diff_bits = diff_bits[within_threshold]
            matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
            if len(matches):
                roots = union_sets(roots, matches, matches + offset)
        is_non_root = roots != row_indices
        yield pa.record_batch(
            {
                "fingerprint": fingerprints[is_non_root],
                "partner": fingerprints[roots[is_non_root]],
            }
        )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return (``fingerprint``, ``partner``) edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and have a ``fingerprint`` column of distinct 64-bit integers.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must be from 0 to 31 bits")
    if max_distance == 0:
        return fingerprints.select(
            "fingerprint", col("fingerprint").alias("partner")
        ).limit(0)
    explode_fn, link_fn = (
        partial(fn, max_distance=max_distance)
        for fn in (_explode_chain_starts, _link_buckets)
    )
    pending = fingerprints.select(
        "fingerprint", lit(_ALL_BITS_MASK).cast("bigint").alias("ring")
    )
    small_buckets = []
    remaining_mask = col("ring").bitwiseXOR(col("head"))
    while True:
        chains = pending.mapInArrow(
            explode_fn, "fingerprint bigint, ring bigint, start bigint, head bigint"
        )
        fixed_bits = col("fingerprint").bitwiseAND(bitwise_not(remaining_mask))
        entries = chains.withColumn("bucket", xxhash64("ring", "start", fixed_bits))
        # A bucket with fewer remaining bits than segments cannot be split, but those few bits already bound its size.
        splittable = entries.filter(bit_count(remaining_mask) > 2 * max_distance)
        oversized_buckets = settle(
            splittable.groupBy("bucket")
            .count()
            .filter(col("count") > max_bucket)
            .select("bucket")
        )
        if oversized_buckets.isEmpty():
            break
        small_buckets.append(
            join_lookup(entries, oversized_buckets, "bucket", "left_anti")
        )
        oversized_entries = join_lookup(
            entries, oversized_buckets, "bucket", "left_semi"
        )
        pending = settle(
            oversized_entries.select(
                "fingerprint", remaining_mask.alias("ring")
            ).distinct()
        )
    bucketed = (
        union_all([*small_buckets, entries])
        .drop("head")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return bucketed.mapInArrow(link_fn, "fingerprint bigint, partner bigint")
