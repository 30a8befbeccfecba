"""Values derived from a row's key alone: its numeric reading, its side of a split and its fold."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring, when

# The default split: its seed, and the share of the rows that trains.
SPLIT_SEED = 2022
TRAIN_FRACTION = 0.8

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def numeric_key(key: Column) -> Column:
    """A text key as a number, ignoring spaces at its edges; null if it is not written as one.

    A plain cast would also take ids such as ``12d`` or ``NaN`` for numbers.
    """
    return when(key.rlike(rf"\A *{DECIMAL_PATTERN} *\z"), key.try_cast("double"))


def _seeded_md5(key: Column, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), key.cast("string")))


def key_hash(key: Column, seed: int = SPLIT_SEED) -> Column:
    """The first 32 bits of the MD5 of ``seed:key``, which any other tool can recompute."""
    return conv(substring(_seeded_md5(key, seed), 1, 8), 16, 10).cast("bigint")


def is_training(
    key: Column, share: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """True for about ``share`` of all keys.

    Unlike ``randomSplit``, a row keeps its side when the table grows or is partitioned differently.
    """
    # Hex digits sort as their numbers do, so this compares the ``key_hash`` without the cost of converting it.
    bound = math.ceil(max(share, 0) * 2**32)
    return _seeded_md5(key, seed) < (f"{bound:08x}" if bound < 2**32 else "g")


def fold_number(key: Column, n_folds: int, seed: int = SPLIT_SEED) -> Column:
    """The key's cross-validation fold, from 0."""
    return (key_hash(key, seed) % n_folds).cast("int")
