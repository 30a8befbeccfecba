"""Word counting and stop word removal.

A stop word list is a DataFrame with a ``word`` column. Its entries are matched verbatim against the tokenizer's
output, so ``The`` or ``.`` can only match with a tokenizer that preserves case or punctuation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from tallymine.functions.tokens import NORMALIZED, Tokenizer
from tallymine.plans.bounds import collect_if_small, join_lookup

INLINE_STOP_WORDS = 2_000


def explode_words(
    df: DataFrame,
    text: str,
    tokenizer: Tokenizer = NORMALIZED,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode column ``text`` into one row per token, with the ``keep`` columns and ``word``."""
    raw_tokens_df = df.select(
        *keep, explode(tokenizer.spellings(col(text))).alias("word")
    )
    return raw_tokens_df.withColumn("word", tokenizer.fold(col("word")))


def count_words(
    df: DataFrame,
    text: str,
    tokenizer: Tokenizer = NORMALIZED,
    stop_words: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the tokens in column ``text``, returning the ``by`` columns, ``word`` and ``count`` (batch or streaming).

    Partial aggregation runs before the single shuffle, so a very frequent word costs no more than a rare
    one. Stop words are removed after counting, where a list of any size joins without skew; Spark pushes
    that join below the shuffle automatically when the list is small enough to broadcast.
    """
    counts = explode_words(df, text, tokenizer, by).groupBy(*by, "word").count()
    return (
        counts
        if stop_words is None
        else counts.join(stop_words.select("word"), "word", "left_anti")
    )


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts into one ``count`` per ``word``."""
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum word counts across several runs; ``n_outputs`` is the number of run outputs containing each word."""
    return counts.groupBy("word").agg(
        F.sum("count").alias("count"), count("*").alias("n_outputs")
    )


def explode_tokens_with_position(
    df: DataFrame, text: str, tokenizer: Tokenizer, keys: Sequence[str]
) -> DataFrame:
    """Explode column ``text`` into one row per token, with the ``keys`` columns, 1-based ``token_no`` and ``token``."""
    raw_tokens_df = df.select(
        *keys, posexplode(tokenizer.spellings(col(text))).alias("token_no", "token")
    )
    return raw_tokens_df.withColumns(
        {"token_no": col("token_no") + 1, "token": tokenizer.fold(col("token"))}
    )


def drop_stop_words(
    df: DataFrame,
    text: str,
    stop_words: DataFrame,
    keys: Sequence[str],
    tokenizer: Tokenizer = NORMALIZED,
) -> DataFrame:
    """Remove stop words, returning each row's ``keys``, remaining ``words`` in order and ``n_tokens`` before removal.

    ``keys`` must uniquely identify a row. Null text yields null ``words`` and zero tokens. A short stop word list
    is applied as an array filter, without a shuffle; a long one is joined to the tokens, which are then re-sorted.
    """
    distinct_stop_words = stop_words.select("word").dropna().distinct()
    tokens_df = df.select(*keys, tokenizer.tokens(col(text)).alias("tokens"))
    stop_word_rows = collect_if_small(distinct_stop_words, INLINE_STOP_WORDS)
    if stop_word_rows is not None:
        words = F.filter(
            "tokens", lambda token: ~token.isin([row.word for row in stop_word_rows])
        )
        return tokens_df.select(
            *keys, words.alias("words"), array_size("tokens").alias("n_tokens")
        ).fillna({"n_tokens": 0})
    exploded_df = tokens_df.select(
        *keys,
        col("tokens").isNotNull().alias("has_text"),
        posexplode_outer("tokens").alias("at", "word"),
    )
    flagged_df = join_lookup(
        exploded_df, distinct_stop_words.withColumn("listed", lit(True)), "word", "left"
    )
    retained_token = when(
        col("word").isNotNull() & col("listed").isNull(), struct("at", "word")
    )
    return flagged_df.groupBy(*keys).agg(
        when(
            bool_or("has_text"), sort_array(collect_list(retained_token))["word"]
        ).alias("words"),
        count("word").cast("int").alias("n_tokens"),
    )
