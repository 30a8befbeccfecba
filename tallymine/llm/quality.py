"""Quality filtering with adaptive thresholds per language and source.

Documents that are too short or too repetitive fail the base rule. The rest are checked for outliers within their peer
group: a quantile sketch of each signal is built per ``lang`` and ``source``, thresholds (Tukey fences) are set a
multiple of the interquartile range (IQR) beyond the quartiles, and the thresholds are joined back to the documents.
Unlike a fixed percentile cutoff, this rejects nothing in a clean source. Unlike a fixed threshold, it accepts symbols
in a code source, or long words in a language where they are common.

Only the sketches are shuffled. Document text is not, as long as the thresholds table is small enough to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tallymine.llm.arrays import (
    slice_by_size,
    concat_ranges,
    find_run_starts,
    split_words,
    sum_ranges,
)
from tallymine.llm.frames import document_id, settle, materialize_result, sanitize_text
from tallymine.llm.quantiles import build_sketches, merge_sketches, estimate_quantiles
from tallymine.plans.bounds import join_lookup

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 5

# Bytes to skip when counting word characters: ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_BATCH_BYTES = 2**20
_OWN, _LANGUAGE, _CORPUS = range(3)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two ``COUNT_COLUMNS``. High values are outliers, and so are low values if ``two_sided`` is set.

    ``least_spread`` is the minimum IQR, which applies to peer groups with almost no variance.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio, or null if the denominator is zero."""
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", least_spread=1.5, two_sided=True
    ),
    QualitySignal("symbols_per_word", "n_symbols", "n_words", least_spread=0.04),
    QualitySignal("dup_line_share", "n_dup_lines", "n_lines", least_spread=0.17),
    QualitySignal("repeat_word_share", "n_repeat_words", "n_words", least_spread=0.07),
    QualitySignal("stutter_share", "n_stutters", "n_words", least_spread=0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings: the base rule limits, the signals, and the IQR multiplier for the outlier bounds.

    A source with fewer than ``min_peers`` documents passing the base rule falls back to the merged sketch of its
    language, and a language with too few falls back to the sketch of the whole corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    signals: Sequence[QualitySignal] = SIGNALS
    fence_spreads: float = 3.0
    min_peers: int = 50


def _flag_repeated_words(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag each word that is part of an n-gram occurring more than once in its text."""
    n_windows = np.maximum(np.diff(offsets) - REPEAT_WINDOW_WORDS + 1, 0)
    starts = concat_ranges(offsets[:-1], n_windows)
    group_ids = np.repeat(np.arange(len(n_windows)), n_windows)
    for word_offset in range(REPEAT_WINDOW_WORDS):
        # Windows in a group share the same prefix. A window alone in its group has no duplicate and can be dropped.
        group_ids = (
            pa.array(np.int64(group_ids) << 32 | codes[starts + word_offset])
            .dictionary_encode()
            .indices.to_numpy()
        )
        has_duplicate = np.bincount(group_ids)[group_ids] > 1
        starts = starts[has_duplicate]
        group_ids = group_ids[has_duplicate]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return is_repeated


def _flag_consecutive_duplicates(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag each word that equals the previous word in its text."""
    is_duplicate = np.ones(len(codes), bool)
    is_duplicate[find_run_starts(np.repeat(offsets[:-1], np.diff(offsets)), codes)] = (
        False
    )
    return is_duplicate


def _count_characters_and_lines(text: bytes) -> tuple[int, int, int, int]:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
    )


def _count_slice(texts: pa.Array) -> pa.StructArray:
    words, offsets = split_words(texts)
    codes = words.dictionary_encode().indices.to_numpy()
    repeat_counts = (
        sum_ranges(flag_fn(codes, offsets), offsets)
        for flag_fn in (_flag_repeated_words, _flag_consecutive_duplicates)
    )
    char_line_counts = np.array(
        [
            _count_characters_and_lines(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), *char_line_counts.T, *repeat_counts], COUNT_COLUMNS
    )


def _count_batch(texts: pa.Array) -> pa.Array:
    sizes = pc.binary_length(texts).to_numpy()
    return pa.concat_arrays(
        [
            _count_slice(texts[row_slice])
            for row_slice in slice_by_size(sizes, _BATCH_BYTES)
        ]
    )


def _peer_group_key() -> Column:
    return struct(
        *(col(name).cast("string").alias(name) for name in ("lang", "source"))
    ).alias("peers")


def compute_quality_metrics(
    documents: DataFrame, passthrough_col: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``passthrough_col``, ``peers`` (``lang`` and ``source``), ``COUNT_COLUMNS`` and ``base_failed`` per row.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts non-blank
    lines and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in any 5-gram
    that occurs more than once in the text, and ``n_stutters`` the words that equal the previous word.
    """
    # Mark the UDF nondeterministic, or Catalyst would inline it into every filter on its result and evaluate it twice.
    count_udf = arrow_udf(
        _count_batch, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    ).asNondeterministic()
    counts = documents.select(
        passthrough_col, _peer_group_key(), count_udf(sanitize_text()).alias("counts")
    )
    counts = counts.select("*", "counts.*").drop("counts")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return counts.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )


def _explode_peer_scopes() -> Column:
    """Explode a peer group into one row per fallback scope: language and source, language only, and whole corpus."""
    lang = col("peers.lang")
    source = col("peers.source")
    wildcard = lit(None).cast("string")
    scope_keys = (
        (_OWN, lang, source),
        (_LANGUAGE, lang, wildcard),
        (_CORPUS, wildcard, wildcard),
    )
    scopes = (
        struct(
            lit(level).alias("level"),
            lang_col.alias("lang"),
            source_col.alias("source"),
        )
        for level, lang_col, source_col in scope_keys
    )
    return explode(array(*scopes)).alias("scope")


def _compute_outlier_bounds(signal: QualitySignal, rules: QualityRules) -> Column:
    """Return an aggregate expression that computes a signal's ``low`` and ``high`` bounds from a scope's quartiles."""
    margin = rules.fence_spreads * greatest(
        col("upper") - col("lower"), lit(signal.least_spread)
    )
    low = col("lower") - margin if signal.two_sided else lit(0.0)
    bounds = struct(low.alias("low"), (col("upper") + margin).alias("high"))
    return F.max(when(col("signal") == signal.name, bounds)).alias(signal.name)


def fit_thresholds(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``fences``, a struct of each signal's ``low`` and ``high`` bounds, per ``peers`` group.

    Groups in which no document passes the base rule are omitted.
    """
    signal_map = create_map(
        *(
            expr
            for signal in rules.signals
            for expr in (lit(signal.name), signal.value())
        )
    )
    signal_values = metrics.filter(~col("base_failed")).select(
        "peers", explode(signal_map).alias("signal", "value")
    )
    sketches = settle(build_sketches(signal_values, ["peers", "signal"], "value"))
    merged = merge_sketches(
        sketches.select("*", _explode_peer_scopes()), ["scope", "signal"]
    )
    quartiles = estimate_quantiles(
        merged, ["scope", "signal"], {"lower": 0.25, "upper": 0.75}
    )
    eligible = quartiles.filter(
        (col("n_values") >= rules.min_peers) | (col("scope.level") == _CORPUS)
    )
    scope_bounds = eligible.groupBy("scope").agg(
        struct(
            *(_compute_outlier_bounds(signal, rules) for signal in rules.signals)
        ).alias("fences")
    )
    candidates = (
        sketches.select("peers")
        .distinct()
        .select("peers", _explode_peer_scopes())
        .join(settle(scope_bounds), "scope")
    )
    return candidates.groupBy("peers").agg(
        min_by("fences", "scope.level").alias("fences")
    )


def _apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: QualityRules
) -> DataFrame:
    """Join the thresholds to the metrics and add a ``kept`` flag for documents that pass every check."""
    signal_bounds = (
        (signal.value(), col("fences")[signal.name]) for signal in rules.signals
    )
    range_checks = (
        coalesce(value.between(bounds.low, bounds.high), lit(True))
        for value, bounds in signal_bounds
    )
    passes_checks = reduce(and_, range_checks, ~col("base_failed"))
    return join_lookup(metrics, thresholds, "peers", "left").withColumn(
        "kept", passes_checks
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the counts from ``compute_quality_metrics``, ``base_failed`` and the ``kept`` flag per row.

    ``documents`` must also have ``lang`` and ``source`` columns, where null is treated as a regular value. Null or
    empty text has no words and fails. Duplicate rows are each counted and get the same result. Bounds are inclusive.
    """

    def evaluate() -> DataFrame:
        metrics = settle(compute_quality_metrics(documents, document_id(), rules))
        results = _apply_thresholds(
            metrics, settle(fit_thresholds(metrics, rules)), rules
        )
        return results.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")

    return materialize_result(documents.sparkSession, evaluate)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass ``evaluate_quality``, unchanged.

    Metrics are computed twice, to fit the thresholds and to apply them, which avoids joining results back to the text.
    """
    metrics = compute_quality_metrics(documents, struct("*").alias("row"), rules)
    thresholds = materialize_result(
        documents.sparkSession, lambda: fit_thresholds(metrics, rules)
    )
    return _apply_thresholds(metrics, thresholds, rules).filter("kept").select("row.*")
