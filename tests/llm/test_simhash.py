"""Tests for SimHash deduplication against reference fingerprints and brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tallymine.llm import queries
from tallymine.llm.components import connected_components, union_sets
from tallymine.llm.pigeonring import build_chain_masks, link_fingerprints
from tallymine.llm.simhash import drop_near_duplicates, find_near_duplicates
from tallymine.plans.bounds import create_local_dataframe
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    make_random_text,
    load_sample_documents,
)
from tests.support import get_final_plan, rows_of


def to_signed_int64(number):
    return number - (number >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = zip(*(f"{value:064b}" for value in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(hashes)] for column in bits), 2
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def reference_near_pairs(fingerprints, distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_duplicate_groups(documents):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in documents]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    roots = reference_connected_components(distinct, reference_near_pairs(distinct, 2))
    members = {}
    for doc_id, fingerprint in fingerprints:
        members.setdefault(roots[fingerprint], set()).add(doc_id)
    return [
        (doc_id, value, min(members[roots[value]] - {None}, default=None))
        for doc_id, value in fingerprints
    ]


def make_near_duplicates():
    words = make_random_text(1, 1_500).split()
    edits = [
        (n, " ".join([*words[: 40 * n], "EDIT", *words[40 * n :]]))
        for n in range(10, 30)
    ]
    return [
        *make_edge_case_documents(),
        *edits,
        (None, edits[0][1]),
        (40, "Two Words"),
        (41, "two\n\twords "),
        (42, "Ünder"),
    ]


@given(
    st.integers(1, 5).flatmap(
        lambda d: st.tuples(st.just(d), st.sets(st.integers(0, 63), max_size=d))
    ),
    st.data(),
)
def test_pairs_within_hamming_distance_pass_at_least_one_chain(case, data):
    distance = case[0]
    diff_mask = sum(1 << bit for bit in case[1])
    chains = build_chain_masks(
        data.draw(st.integers(0, 2**64 - 1)) | diff_mask, distance
    )
    thresholds = np.arange(1, len(chains) + 1) * distance // len(chains)
    assert (
        thresholds[1] == 0
        and (np.bitwise_count(chains & np.uint64(diff_mask)) <= thresholds)
        .all(axis=1)
        .any()
    )


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_union_sets_uses_smallest_member_as_root(edges):
    assert union_sets(np.arange(30), *np.array(edges).T).tolist() == list(
        reference_connected_components(range(30), edges).values()
    )


@pytest.mark.parametrize(("distance", "max_bucket"), [(0, 1_024), (2, 40), (3, 1_024)])
def test_linked_fingerprints_form_same_components_as_brute_force(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 2), rng.randint(2, 5)))
        for _ in range(900)
    )
    fingerprints = {to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks}
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    ).coalesce(2)
    edges = rows_of(link_fingerprints(fingerprints_df, distance, max_bucket))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, reference_near_pairs(fingerprints, distance)
    )


def test_connected_components_on_long_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(100), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, n) for n in range(200, 230)),
        (7_000, 7_000),
        (201, 500),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    del expected[7_000]
    assert rows_of(
        connected_components(create_local_dataframe(spark, edges, "a bigint, b bigint"))
    ) == sorted(expected.items())


def test_duplicate_groups_match_brute_force(spark):
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in reference_duplicate_groups(
            make_near_duplicates()
        )
    ]
    assert len({value for _, value, group_id in expected if group_id == 10}) > 3
    assert rows_of(
        find_near_duplicates(make_documents_df(spark, make_near_duplicates()))
    ) == sort_rows(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    result = drop_near_duplicates(make_documents_df(spark, make_near_duplicates()))
    assert (
        get_final_plan(result).count("Exchange hashpartitioning") == 2
    ), "one for the documents, one for the leaders"
    rows = result.collect()
    fingerprints = {reference_simhash(text) for _, text in make_near_duplicates()}
    roots = reference_connected_components(
        fingerprints, reference_near_pairs(fingerprints, 2)
    )
    assert sorted(roots[reference_simhash(row.text)] for row in rows) == sorted(
        set(roots.values())
    )
    assert {
        (row.doc_id, reference_simhash(row.text), row.doc_id) for row in rows
    } <= set(reference_duplicate_groups(make_near_duplicates()))
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def test_drop_near_duplicates_handles_empty_input(no_documents):
    assert rows_of(drop_near_duplicates(no_documents)) == []


def test_report_matches_brute_force(spark, sf_dir):
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_duplicate_groups(
            load_sample_documents(sf_dir)
        )
    ]
    assert rows_of(queries.simhash_groups(spark, sf_dir)) == sort_rows(expected)
