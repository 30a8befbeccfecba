"""Test trees and forests on synthetic data with a known labelling rule, and check metrics against MLlib."""

import random
from dataclasses import replace

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import lit
from tallymine.operators import encoding, evaluation, trees
from tallymine.operators.classifiers import (
    RANDOM_FOREST,
    DECISION_TREE,
    TrainingSet,
    predict,
)
from tallymine.plans.bounds import create_local_dataframe
from tests.support import rows_of

SCHEMA = "id int, class string, `cap.color` string, `gill-size` string, noise int"
FEATURES = ["cap.color", "gill-size", "noise"]
# More categories than a tree's default maxBins, including null, blank and special-character values.
COLORS = [None, "", " ", "it's", "a=b", *(f"c{n}" for n in range(35))]


def generate_labelled_rows(n_rows):
    rng = random.Random(4)
    for row_id in range(n_rows):
        color_index = rng.randrange(len(COLORS))
        size = rng.choice("bn")
        yield row_id, "p" if color_index % 2 or size == "n" else "e", COLORS[
            color_index
        ], size, rng.randrange(3)


@pytest.mark.parametrize(
    ("style", "learner"),
    [
        ("indexed", RANDOM_FOREST),
        ("one_hot", DECISION_TREE),
        ("numeric", DECISION_TREE),
    ],
)
def test_trains_on_single_labelled_row(spark, style, learner):
    df = create_local_dataframe(
        spark, [(1, "e", "a", "b", 0), (2, None, "x", "y", 1)], SCHEMA
    )
    classifier = TrainingSet.prepare(df, ["noise"], "class", style).train(learner)
    assert rows_of(predict(classifier, df, ["id"])) == [
        (1, "e", 1.0, {"e": 1.0}),
        (2, "e", 1.0, {"e": 1.0}),
    ]


def test_missing_numeric_values_are_imputed_with_training_mean(spark):
    complete_rows = [("low", 1.0), ("middle", 5.0), ("high", 9.0)] * 3
    incomplete_rows = [("middle", None), (None, float("nan")), (None, float("inf"))]
    df = create_local_dataframe(
        spark, complete_rows + incomplete_rows, "class string, length double"
    )
    predictions = predict(
        TrainingSet.prepare(df, ["length"], "class", "numeric").train(DECISION_TREE), df
    ).collect()
    assert [row.predicted for row in predictions] == [
        label for label, _ in complete_rows
    ] + ["middle"] * 3
    with pytest.raises(ValueError, match="has a number in"):
        TrainingSet.prepare(
            df.withColumn("length", lit("long")), ["length"], "class", "numeric"
        )


def test_tree_handles_cardinality_above_collect_limit(spark):
    df = spark.range(260_000).selectExpr(
        "if(id < 10000, id % 500, id) AS shop", "id div 500 % 5 = 0 AS is_noise"
    )
    df = df.selectExpr(
        "shop", "if((hash(shop) > 0) != (shop < 500 AND is_noise), 'p', 'e') AS class"
    )
    classifier = TrainingSet.prepare(df, ["shop"], "class", "indexed").train(
        DECISION_TREE
    )
    assert (
        classifier.encoder.dictionary.count() > 250_000 > encoding.MAX_LISTED_CATEGORIES
    )
    assert predict(classifier, df).filter("class != predicted").count() == 2_000


def test_threshold_curve_groups_tied_scores(spark, uncoalesced):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.5, True), (0.1, False)]
    scored_df = create_local_dataframe(
        spark, rows, "cutoff double, is_positive boolean"
    )
    assert rows_of(evaluation.compute_threshold_curve(scored_df)) == [
        (0.1, 5, 3 / 5, 1.0, 1.0, 5 / 6),
        (0.5, 4, 3 / 4, 1.0, 0.5, 5 / 6),
        (0.9, 1, 1.0, 1 / 3, 0.0, 5 / 6),
    ]
    assert rows_of(evaluation.compute_threshold_curve(scored_df.limit(1))) == [
        (0.9, 1, 1.0, 1.0, None, None)
    ]


def test_training_requires_a_labelled_row(spark):
    with pytest.raises(ValueError, match="no training row"):
        TrainingSet.prepare(
            create_local_dataframe(spark, [(1, None, "a", "b", 0)], SCHEMA),
            FEATURES,
            "class",
            "indexed",
        )


def test_tree_nodes_report_split_conditions(spark):
    rows = [(0, "p", "red", "b", 0)] * 3 + [
        (0, "e", None, "b", 0),
        (0, "e", "white", "b", 0),
    ]
    assert rows_of(
        trees.train_interpretable_tree(
            create_local_dataframe(spark, rows, SCHEMA), FEATURES, "class"
        )
    ) == [
        (1, "cap.color", "red", 5, pytest.approx(0.48), "p"),
        (2, None, None, 3, 0.0, "p"),
        (3, None, None, 2, 0.0, "e"),
    ]


def test_class_metrics_match_mllib(spark):
    pairs = [("0", "0")] * 3 + [("1", "0"), ("1", "1"), ("2", "1"), ("0", "3")]
    predictions_df = create_local_dataframe(
        spark, [*pairs, (None, "0")], "actual string, predicted string"
    )
    metrics = {
        row.label: row
        for row in evaluation.compute_class_metrics(
            evaluation.compute_confusion_matrix(predictions_df)
        ).collect()
    }
    numeric_df = predictions_df.dropna().selectExpr(
        "double(actual) AS label", "double(predicted) AS prediction"
    )
    for metric in ("f1", "accuracy"):
        expected = MulticlassClassificationEvaluator(metricName=metric).evaluate(
            numeric_df
        )
        assert metrics["0"][metric] == pytest.approx(expected)
    assert metrics["1"][1:7] == (2, 2, 1, 0.5, 0.5, 0.5)
    assert metrics["2"][1:7] == (1, 0, 0, 0.0, 0.0, 0.0)
