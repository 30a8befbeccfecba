"""Compute digests of formatted conversations to validate a training set against its source."""

from collections import Counter
from collections.abc import Iterable
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tallymine.llm.arrays import Batches, limit_batch_size
from tallymine.llm.chat import INSTRUCT, ChatTemplate, parse_chats

_BATCH_BYTES = 4 * 2**20
_ROWS_PER_BATCH = 4_096
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_HASH_COLUMNS = ("turns_sha256", "loss_sha256")
_DIGEST_SCHEMA = "conv_id long, n_turns long, loss_chars long, formatted_chars long, turns_sha256 string, loss_sha256 string"


def _digest_conversation(parts: Iterable[dict]) -> dict:
    """Return a conversation's counts and digests. Unless ``is_whole`` is set, the input hash columns hold raw text."""
    counts = Counter()
    hashers = {name: sha256() for name in _HASH_COLUMNS}
    for part in parts:
        counts.update({name: part[name] for name in _COUNT_COLUMNS})
        if part["is_whole"]:
            return {**counts, **{name: part[name] for name in _HASH_COLUMNS}}
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
    return {**counts, **{name: hasher.hexdigest() for name, hasher in hashers.items()}}


def _digest_batches(batches: Batches) -> Batches:
    parts = (
        part
        for batch in limit_batch_size(batches, "turns_sha256", _BATCH_BYTES)
        for part in batch.to_pylist()
    )
    digests = (
        (conv_id, _digest_conversation(group))
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    for digest_batch in batched(digests, _ROWS_PER_BATCH):
        conv_ids, rows = zip(*digest_batch, strict=True)
        yield pa.RecordBatch.from_pylist(rows).add_column(
            0, "conv_id", pa.array(conv_ids, pa.int64())
        )


def digest_chats(formatted: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Return one digest row per conversation, using only the texts and loss masks produced by ``format_chats``.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` are the length and hash of the unescaped text in the loss spans, and ``formatted_chars``
    counts all code points. Single-part conversations are hashed before the shuffle. SHA-256 is sequential, so the
    parts of a longer conversation are streamed through a single task, one at a time.
    """
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    hash_inputs = {
        "turns_sha256": array_join(lines, ""),
        "loss_sha256": array_join("loss_texts", ""),
    }
    parts = parse_chats(formatted, template).select(
        "conv_id",
        "part",
        "is_whole",
        size("turns").alias("n_turns"),
        length(hash_inputs["loss_sha256"]).alias("loss_chars"),
        length("text").alias("formatted_chars"),
        *(
            when(col("is_whole"), sha2(text, 256)).otherwise(text).alias(name)
            for name, text in hash_inputs.items()
        ),
    )
    digests = (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_batches, _DIGEST_SCHEMA)
    )
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
