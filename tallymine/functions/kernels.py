"""Vectorized kernels that process Arrow batches inside Spark tasks.

Each replaces a join whose intermediate result (one row per item pair or point-centroid pair) would be far larger
than its input. Spark still partitions the input and aggregates the results.
"""

import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BITMAP_BITS = 2**28
_WORDS_PER_CHUNK = 2**16
_DISTANCES_PER_CHUNK = 2**17
_ENTRIES_PER_CHUNK = 2**22
# Relative tolerance for coordinates. Smaller differences are rounding error, e.g. from averaging identical points.
_PRECISION = 1e-13


def _build_item_bitmaps(baskets: pa.Array, items: pa.Array) -> np.ndarray:
    """Build one bitmap per item, as a row of 64-bit words in which bit b is set if basket b contains the item."""
    codes = pc.index_in(baskets.flatten(), value_set=items).fill_null(-1).to_numpy()
    basket_idx = np.repeat(
        np.arange(len(baskets)), baskets.value_lengths().fill_null(0).to_numpy()
    )
    codes, basket_idx = codes[codes >= 0], basket_idx[codes >= 0]
    bitmaps = np.zeros((len(items), len(baskets) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (codes, basket_idx // 64),
        np.uint64(1) << (basket_idx % 64).astype(np.uint64),
    )
    return bitmaps


def _iter_bitmap_batches(
    batches: Iterable[pa.RecordBatch], items: pa.Array
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of baskets with their item bitmaps, sized to keep the bitmaps within ``_MAX_BITMAP_BITS``."""
    chunk_size = _MAX_BITMAP_BITS // len(items)
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, _build_item_bitmaps(chunk["items"], items)


def _split_by_weight(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Decompose weights into signed powers of two, yielding each power with the baskets whose weight includes it."""
    for batch in batches:
        for sign in (1, -1):
            weights = np.maximum(sign * batch["weight"].to_numpy(), 0)
            for bit in range(int(weights.max(initial=0)).bit_length()):
                yield sign << bit, batch.filter(weights >> bit & 1 == 1)


def code_items(
    batches: Iterator[pa.RecordBatch], items: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each row's itemset as sorted indices into ``items``, dropping unknown items."""
    for batch in batches:
        codes = (
            pc.index_in(batch["items"].flatten(), value_set=items)
            .fill_null(-1)
            .to_numpy()
        )
        row_idx = np.repeat(
            np.arange(len(batch)),
            batch["items"].value_lengths().fill_null(0).to_numpy(),
        )
        packed_keys = np.sort((row_idx << 32 | codes)[codes >= 0])
        offsets = np.searchsorted(packed_keys, np.arange(len(batch) + 1) << 32)
        encoded = pa.ListArray.from_arrays(offsets, packed_keys.astype(np.int32))
        yield batch.set_column(batch.schema.get_field_index("items"), "items", encoded)


def count_itemsets(
    batches: Iterator[pa.RecordBatch],
    items: pa.Array,
    itemsets: np.ndarray,
    itemset_rows: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Compute the weighted frequency of each itemset in a partition's baskets.

    ``itemsets`` holds indices into ``items`` and is aligned with ``itemset_rows``. Yields those rows with a ``freq``
    column appended, omitting any whose frequency is zero.
    """
    freq = np.zeros(len(itemsets), np.int64)
    for weight, baskets in _split_by_weight(batches):
        for _, bitmaps in _iter_bitmap_batches([baskets], items):
            chunk_size = _WORDS_PER_CHUNK // bitmaps.shape[1] + 1
            for start in range(0, len(itemsets), chunk_size):
                matches = np.bitwise_and.reduce(
                    bitmaps[itemsets[start : start + chunk_size].T]
                )
                freq[start : start + chunk_size] += weight * np.bitwise_count(
                    matches
                ).sum(axis=1, dtype=np.int64)
    yield from itemset_rows.append_column("freq", pa.array(freq)).filter(
        freq != 0
    ).to_batches()


def count_item_orderings(
    batches: Iterator[pa.RecordBatch], itemsets: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Count the strict orderings in which each itemset appears in a partition's carts.

    Yields ``items``, ``set_freq`` and ``freq`` for each observed ordering.
    """
    encoded = itemsets["items"].combine_chunks().flatten().dictionary_encode()
    counts = Counter()
    items = encoded.dictionary
    encoded_itemsets = np.split(
        encoded.indices.to_numpy(),
        pc.list_value_length(itemsets["items"]).to_numpy().cumsum()[:-1],
    )
    for carts, bitmaps in _iter_bitmap_batches(batches, items):
        codes = (
            pc.index_in(carts["items"].flatten(), value_set=items)
            .fill_null(len(items))
            .to_numpy()
        )
        packed_keys = (
            np.repeat(np.arange(len(carts)), carts["items"].value_lengths().to_numpy())
            << 32
            | codes
        )
        packed_keys, positions = (
            np.sort(packed_keys),
            carts["places"].flatten().to_numpy()[packed_keys.argsort()],
        )
        for itemset, set_freq in zip(
            encoded_itemsets, itemsets["freq"].to_pylist(), strict=True
        ):
            matches = np.unpackbits(
                np.bitwise_and.reduce(bitmaps[itemset]).view(np.uint8),
                bitorder="little",
            )
            item_positions = positions[
                np.searchsorted(
                    packed_keys, np.flatnonzero(matches)[:, None] << 32 | itemset
                )
            ]
            untied_positions = item_positions[
                (np.diff(np.sort(item_positions)) > 0).all(axis=1)
            ]
            counts.update(
                (*ordering, set_freq)
                for ordering in itemset[untied_positions.argsort()].tolist()
            )
    if counts:
        orderings = pa.array([key[:-1] for key in counts])
        decoded = pa.ListArray.from_arrays(
            orderings.offsets, items.take(orderings.values)
        )
        yield pa.record_batch(
            {
                "items": decoded,
                "set_freq": [key[-1] for key in counts],
                "freq": [*counts.values()],
            }
        )


def apply_rules(
    batches: Iterator[pa.RecordBatch],
    items: pa.Array,
    rules: np.ndarray,
    confidences: np.ndarray,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Recommend items for each basket from the first ``limit`` matching rules that each add a new item.

    Each rule is a row of indices into ``items``: the antecedent followed by the consequent. Yields the basket
    ``key``, ``place`` (1-based rank), ``item`` and ``confidence`` for each recommendation.
    """
    for baskets, bitmaps in _iter_bitmap_batches(batches, items):
        eligible = ~bitmaps
        selected = np.full((baskets.num_rows, limit), -1)
        n_selected = np.zeros(baskets.num_rows, np.int64)
        for rule_idx, rule in enumerate(rules):
            matches = np.bitwise_and.reduce(bitmaps[rule[:-1]]) & eligible[rule[-1]]
            eligible[rule[-1]] ^= matches
            rows = np.flatnonzero(
                np.unpackbits(matches.view(np.uint8), bitorder="little").view(bool)
            )
            rows = rows[n_selected[rows] < limit]
            selected[rows, n_selected[rows]] = rule_idx
            n_selected[rows] += 1
        rows, ranks = np.nonzero(selected >= 0)
        matched_rules = selected[rows, ranks]
        recommendations = {
            "item": items.take(rules[matched_rules, -1]),
            "confidence": confidences[matched_rules],
        }
        yield pa.record_batch(
            {
                "key": baskets["key"].take(rows),
                "place": ranks.astype(np.int32) + 1,
                **recommendations,
            }
        )


def copy_to_groups(
    batches: Iterator[pa.RecordBatch],
    n_groups: int,
    pieces: Mapping[int, int],
    entry_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Replicate encoded baskets to each ``group`` that owns one of their items.

    Baskets are packed per group as ``weights``, ``sizes`` and ``entries``. An entry is twice the item's code, plus
    one if the group owns the item. ``pieces`` maps each skewed item to the number of groups its baskets are spread
    across, using ``draw`` as the salt. Salted groups have negative ids.
    """
    skewed_items = pa.array(list(pieces), pa.int32())
    salt_counts = np.array([*pieces.values(), 1])
    for batch in filter(len, batches):
        baskets = batch["items"]
        sizes = batch["items"].value_lengths().to_numpy()
        codes = baskets.flatten().to_numpy().astype(np.int64)
        basket_idx = np.repeat(np.arange(len(batch)), sizes)
        n_salts = salt_counts[
            pc.index_in(baskets.flatten(), value_set=skewed_items)
            .fill_null(-1)
            .to_numpy()
        ]
        buckets = (
            (codes * 0x9E3779B1 % 2**32 * n_groups >> 32)
            + batch["draw"].to_numpy()[basket_idx] % n_salts
        ) % n_groups
        groups = np.where(n_salts > 1, -1 - buckets, buckets)
        basket_starts = sizes.cumsum() - sizes
        group_basket_keys = np.unique(groups << 32 | basket_idx)
        chunk_ids = sizes[group_basket_keys % 2**32].cumsum() // _ENTRIES_PER_CHUNK
        for chunk in np.split(
            group_basket_keys, np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            target_groups, rows = chunk >> 32, chunk % 2**32
            lengths = sizes[rows]
            offsets = np.append(0, lengths.cumsum())
            flat_idx = np.arange(offsets[-1]) + (
                basket_starts[rows] - offsets[:-1]
            ).repeat(lengths)
            entries = (
                2 * codes[flat_idx]
                + (groups[flat_idx] == target_groups.repeat(lengths))
            ).astype(entry_type)
            group_ids, group_starts = np.unique(target_groups, return_index=True)
            bounds = np.append(group_starts, len(chunk))
            yield pa.record_batch(
                {
                    "group": group_ids,
                    "weights": pa.ListArray.from_arrays(
                        bounds, batch["weight"].take(rows)
                    ),
                    "sizes": pa.ListArray.from_arrays(bounds, lengths),
                    "entries": [
                        entries[start:stop].tobytes()
                        for start, stop in pairwise(offsets[bounds].tolist())
                    ],
                }
            )


def count_cooccurrences(
    group: pa.Table,
    entry_type: np.dtype,
    limit: int | None,
    min_freq: int,
    upper_triangle_only: bool,
) -> pa.Table:
    """Return ``code``, ``partner_code`` and ``freq`` for the items owned by one group from ``copy_to_groups``.

    A salted group (negative id) sees only some of its items' baskets, so its counts are partial and ``limit`` and
    ``min_freq`` must be applied downstream.
    """
    group_id = group["group"][0].as_py()
    weights, sizes = (
        pc.list_flatten(group[name]).to_numpy() for name in ("weights", "sizes")
    )
    entries = np.frombuffer(b"".join(group["entries"].to_pylist()), entry_type)
    item_codes = (entries >> 1).astype(np.int32)
    is_owned = entries & 1 == 1
    baskets = pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), item_codes)
    owned_codes = item_codes[is_owned]
    basket_idx = pc.list_parent_indices(baskets).to_numpy()[is_owned][
        np.argsort(owned_codes)
    ]
    codes, basket_counts = np.unique(owned_codes, return_counts=True)
    results = []
    for code, rows in zip(
        codes, np.split(basket_idx, np.cumsum(basket_counts)[:-1]), strict=True
    ):
        partners, inverse_idx = np.unique(
            baskets.take(rows).flatten().to_numpy(), return_inverse=True
        )
        freq = np.bincount(inverse_idx, weights[rows].repeat(sizes[rows])).astype(
            np.int64
        )
        selected = np.flatnonzero(
            partners > code if upper_triangle_only else partners != code
        )
        if group_id >= 0:
            selected = selected[freq[selected] >= min_freq]
            selected = selected[np.argsort(-freq[selected], kind="stable")[:limit]]
        results.append(
            (np.full(len(selected), code), partners[selected], freq[selected])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["code", "partner_code", "freq"],
    )


def compute_cluster_distances(
    vectors: pa.Array,
    assignments: pa.Array,
    labels: Sequence,
    centroids: np.ndarray,
    variances: np.ndarray,
    sizes: np.ndarray,
) -> pa.StructArray:
    """Compute each vector's mean squared distance to the members of its own cluster and of the nearest other cluster.

    ``assignments`` holds each vector's cluster label, if any. In the result, ``own`` excludes the vector itself and
    is null if no other member remains; ``distance`` and ``label`` describe the nearest other cluster, with ties
    broken by order in ``labels``.
    """
    points = vectors.flatten().to_numpy().reshape(len(vectors), centroids.shape[1])
    label_array = pa.array(labels, assignments.type)
    own_idx = pc.index_in(assignments, value_set=label_array).fill_null(-1).to_numpy()
    nearest_idx = np.zeros(len(points), np.int64)
    chunk_size = _DISTANCES_PER_CHUNK // len(centroids) + 1
    for start in range(0, len(points), chunk_size):
        chunk = slice(start, start + chunk_size)
        nearest_idx[chunk] = _find_nearest_other_cluster(
            points[chunk], own_idx[chunk], centroids, variances
        )
    own_dist, nearest_dist = (
        _rowwise_distances(points, centroids[idx], variances[idx])
        for idx in (own_idx, nearest_idx)
    )
    n_other_members = np.where(own_idx < 0, 0, sizes[own_idx] - 1)
    own_dist = pa.array(
        own_dist * sizes[own_idx] / np.maximum(n_other_members, 1),
        mask=n_other_members == 0,
    )
    fields = [
        own_dist,
        np.where(nearest_idx == own_idx, np.inf, nearest_dist),
        label_array.take(nearest_idx),
    ]
    return pa.StructArray.from_arrays(fields, ["own", "distance", "label"])


def _rowwise_distances(
    points: np.ndarray, centroids: np.ndarray, variances: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to the centroid in the same row, plus that cluster's variance."""
    distances = np.square(points - centroids).sum(axis=1) + variances
    return np.where(
        distances < _PRECISION**2 * np.square(centroids).sum(axis=1), 0.0, distances
    )


def _find_nearest_other_cluster(
    points: np.ndarray,
    own_idx: np.ndarray,
    centroids: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """Return the index of the nearest cluster to each point, excluding its own.

    A matrix product compares all pairs quickly but loses precision, so near ties are recomputed directly.
    """
    point_norms = np.square(points).sum(axis=1)
    centroid_norms = np.square(centroids).sum(axis=1) + variances
    approx = centroid_norms - 2 * points @ centroids.T
    approx[own_idx >= 0, own_idx[own_idx >= 0]] = np.inf
    tolerance = _PRECISION * centroids.shape[1] * (point_norms + centroid_norms.max())
    rows, candidates = np.nonzero(approx <= (approx.min(axis=1) + tolerance)[:, None])
    exact = np.full(approx.shape, np.inf)
    exact[rows, candidates] = _rowwise_distances(
        points[rows], centroids[candidates], variances[candidates]
    )
    return exact.argmin(axis=1)
