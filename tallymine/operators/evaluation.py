"""Classification metrics, mostly computed from a confusion matrix of ``actual``, ``predicted`` and ``n_rows``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from tallymine.functions.columns import (
    category_sql,
    commonest,
    named,
    string_array_literal,
)
from tallymine.plans.bounds import create_local_dataframe
from tallymine.plans.ranking import with_running_totals
from tallymine.plans.scratch import materialize


def compute_confusion_matrix(
    predictions: DataFrame, classes: Sequence[str] = ()
) -> DataFrame:
    """Count rows per ``actual`` and ``predicted`` class, with zeros for pairs of ``classes`` that never occur."""
    actual_classes = create_local_dataframe(
        predictions.sparkSession, zip(classes), "actual string"
    )
    zero_counts = actual_classes.withColumn(
        "predicted", explode(string_array_literal(classes))
    ).withColumn("n_rows", lit(0))
    observed = predictions.filter(col("actual").isNotNull()).select(
        "actual", "predicted", lit(1).alias("n_rows")
    )
    return (
        observed.unionByName(zero_counts)
        .groupBy("actual", "predicted")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def compute_baseline_confusion_matrix(
    df: DataFrame, feature: str, label: str
) -> DataFrame:
    """Compute the confusion matrix of a baseline that predicts the majority class for each value of ``feature``."""
    labelled = df.filter(named(label).isNotNull())
    counts = labelled.groupBy(
        expr(category_sql(feature)).alias("category"), named(label).alias("actual")
    ).count()
    majority_classes = counts.groupBy("category").agg(
        commonest("actual", "count").alias("predicted")
    )
    return (
        counts.join(majority_classes, "category")
        .groupBy("actual", "predicted")
        .agg(F.sum("count").alias("n_rows"))
    )


def compute_class_metrics(confusion_matrix: DataFrame) -> DataFrame:
    """Compute counts, precision, recall and F1 per ``label``, with the overall ``accuracy`` and ``f1`` on every row.

    ``f1`` is weighted by each class's actual row count. Ratios with a zero denominator are reported as 0.
    """
    n_rows = col("n_rows")
    zero = lit(0).cast("bigint")
    true_positives = when(col("actual") == col("predicted"), n_rows).otherwise(zero)
    stacked = stack(
        lit(2), "actual", n_rows, zero, true_positives, "predicted", zero, n_rows, zero
    )
    count_cols = ("n_actual", "n_predicted", "n_correct")
    unpivoted = confusion_matrix.select(stacked.alias("label", *count_cols))
    class_counts = unpivoted.groupBy("label").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    n_actual, n_predicted, n_correct = map(col, count_cols)
    class_f1 = try_divide(2 * n_correct, n_actual + n_predicted)
    overall_agg = struct(
        try_divide(F.sum(n_correct), F.sum(n_actual)).alias("accuracy"),
        try_divide(F.sum(class_f1 * n_actual), F.sum(n_actual)).alias("f1"),
    )
    overall_metrics = class_counts.agg(overall_agg).scalar()
    return class_counts.withColumns(
        {
            "class_precision": try_divide(n_correct, n_predicted),
            "class_recall": try_divide(n_correct, n_actual),
            "class_f1": class_f1,
            "accuracy": overall_metrics["accuracy"],
            "f1": overall_metrics["f1"],
        }
    ).fillna(0)


def compute_threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute precision-recall and ROC points from rows with ``cutoff`` and ``is_positive``.

    Each distinct ``cutoff`` is used as a threshold, flagging the rows at or above it. The metrics are ``n_flagged``,
    ``cutoff_precision``, ``cutoff_recall``, ``false_positive_rate`` and ``roc_area``. The ROC AUC is the same on
    every row and gives ties half credit. Ratios with a zero denominator are null.
    """
    count_aggs = count_if("is_positive").alias("n_positive"), count_if(
        ~col("is_positive")
    ).alias("n_negative")
    cutoff_counts = materialize(scored.groupBy("cutoff").agg(*count_aggs))
    total_positives, total_negatives = (
        lit(float(n or 0))
        for n in cutoff_counts.agg(F.sum("n_positive"), F.sum("n_negative")).first()
    )
    cumulative = with_running_totals(
        cutoff_counts,
        [desc("cutoff")],
        {"n_true": "n_positive", "n_false": "n_negative"},
    )
    true_positives = col("n_true")
    false_positives = col("n_false")
    concordant_pairs = F.sum(
        col("n_negative") * (true_positives - col("n_positive") / 2)
    )
    return cumulative.select(
        "cutoff",
        (true_positives + false_positives).alias("n_flagged"),
        (true_positives / (true_positives + false_positives)).alias("cutoff_precision"),
        try_divide(true_positives, total_positives).alias("cutoff_recall"),
        try_divide(false_positives, total_negatives).alias("false_positive_rate"),
        cumulative.agg(try_divide(concordant_pairs, total_positives * total_negatives))
        .scalar()
        .alias("roc_area"),
    )
