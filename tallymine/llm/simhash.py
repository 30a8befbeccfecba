"""Near-duplicate detection with SimHash.

Each text is lowercased (ASCII only) and split on ASCII whitespace. Its shingles are all sequences of
``shingle_words`` consecutive words, joined by spaces and including duplicates; a shorter text is a single shingle.
A fingerprint bit is set if it is set in the XXH64 hash of more than half of the shingles. Documents whose
fingerprints are within Hamming distance ``max_distance`` are linked, and each connected component forms a group.
Fingerprints are deduplicated before the similarity search, so a group of exact duplicates costs no more than a
single document. The search itself is implemented in ``pigeonring``.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from xxhash import xxh64_intdigest

from tallymine.llm.arrays import Batches
from tallymine.llm.components import connected_components
from tallymine.llm.frames import (
    KEY_TYPE,
    disable_broadcast,
    document_key,
    pack_rows,
    settle,
    materialize_result,
    sanitize_text,
)
from tallymine.llm.pigeonring import link_fingerprints

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the fingerprint of a UTF-8 text as a signed 64-bit integer, or zero if the text has no words."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprints = [
            simhash(text.as_py(), shingle_words)
            for text in batch["text"].cast(pa.large_binary())
        ]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )


def _group_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the key of its group's representative."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def build_groups() -> DataFrame:
        compute_fingerprints = partial(
            _fingerprint_batches, shingle_words=shingle_words
        )
        texts = documents.select(document_key(), sanitize_text())
        fingerprints = settle(
            texts.mapInArrow(
                compute_fingerprints, f"key {KEY_TYPE}, fingerprint bigint"
            )
        )
        sort_key = struct(col("key.doc_id").isNull().alias("nameless"), "key")
        distinct = settle(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        )
        components = connected_components(link_fingerprints(distinct, max_distance))
        linked = settle(
            distinct.join(
                components.withColumnRenamed("node", "fingerprint"), "fingerprint"
            )
        )
        # Both sides of these joins are shuffled from materialized tables, so AQE can split skewed groups.
        min_keys = settle(linked.groupBy("root").agg(F.min("first").alias("first")))
        candidates = distinct.union(
            linked.drop("first").join(min_keys, "root").select("fingerprint", "first")
        )
        representatives = settle(
            candidates.groupBy("fingerprint").agg(F.min("first")["key"].alias("leader"))
        )
        return fingerprints.join(representatives, "fingerprint")

    return materialize_result(documents.sparkSession, build_groups)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``, the smallest id in its group.

    Null texts and texts with no words have fingerprint zero and are linked like any other. Duplicate rows belong
    to the same group. ``component_id`` is null only if every id in the group is null.
    """
    groups = _group_near_duplicates(documents, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicates`` group: one whose id is the ``component_id``."""
    representatives = (
        _group_near_duplicates(documents, shingle_words, max_distance)
        .select(col("leader").alias("key"))
        .distinct()
    )
    return (
        pack_rows(documents)
        .dropDuplicates(["key"])
        .join(disable_broadcast(representatives), "key")
        .select("row.*")
    )
