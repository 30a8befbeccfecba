"""Tests for the feature encoding and classification reports on the sample tables."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from tallymine.queries import classification, classification_sql
from tallymine.queries.inputs import FEATURES, MEASUREMENTS
from tests.support import assert_matches_sql, query_name

SQL_REFERENCE_CASES = [
    (classification.train_test_split, classification_sql.SPLIT_ASSIGNMENTS),
    (classification.index_categories, classification_sql.CATEGORY_INDEXES),
    (classification.index_label, classification_sql.LABEL_INDEXES),
    (classification.assemble_features, classification_sql.INDEX_VECTORS),
    (classification.one_hot_encode, classification_sql.ONE_HOT_VECTORS),
    (classification.encode_held_out, classification_sql.HELD_OUT_VECTORS),
    (classification.encode_mixed_features, classification_sql.MIXED_ORDER_VECTORS),
    (classification.describe_columns, classification_sql.INDEX_STATISTICS),
    (classification.split_impurities, classification_sql.SPLIT_IMPURITIES),
    (classification.class_association_rules, classification_sql.CLASS_RULES),
    (classification.evaluate_classifier, classification_sql.ODOR_BASELINE_SCORES),
]


def key_hash(key):
    return int(hashlib.md5(f"2022:{key}".encode()).hexdigest()[:8], 16)


def gini(labels):
    return 1 - (labels.value_counts(normalize=True) ** 2).sum()


def roc_area(scores, is_positive):
    n_positive = is_positive.sum()
    return (scores.rank()[is_positive].mean() - (n_positive + 1) / 2) / (
        len(scores) - n_positive
    )


@pytest.fixture(scope="module")
def specimens(sf_dir):
    df = pd.read_parquet(f"{sf_dir}/mushroom_specimens.parquet").fillna(
        dict.fromkeys(FEATURES, "?")
    )
    return (
        df.assign(hash=df.specimen_id.map(key_hash))
        .set_index("specimen_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def held_out(specimens):
    return specimens[specimens.edibility.notna() & (specimens.hash >= 0.8 * 2**32)]


@pytest.mark.parametrize(("query", "sql"), SQL_REFERENCE_CASES, ids=query_name)
def test_report_matches_sql(spark, sf_dir, query, sql):
    assert_matches_sql(query(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize(
    "query",
    [classification.decision_tree, classification.random_forest],
    ids=query_name,
)
def test_classifier_scores_all_held_out_specimens_and_meets_min_accuracy(
    spark, sf_dir, held_out, query
):
    predictions = query(spark, sf_dir).toPandas().set_index("specimen_id").sort_index()
    assert predictions.actual.to_dict() == held_out.edibility.to_dict()
    assert len(predictions) == len(held_out)
    assert (predictions.actual == predictions.predicted).mean() >= 0.85
    assert predictions.probability.between(0.5, 1).all()
    assert (
        held_out.join(predictions)
        .groupby(list(FEATURES))[["predicted", "probability"]]
        .nunique()
        == 1
    ).all(axis=None)


def test_saved_forest_scores_labeled_and_unlabeled_specimens(spark, sf_dir, specimens):
    predictions = classification.score_with_saved_model(spark, sf_dir).toPandas()
    assert sorted(predictions.specimen_id) == list(specimens.index)
    assert predictions.actual.isna().any()
    assert predictions.predicted.notna().all()
    assert predictions.dropna().eval("actual == predicted").mean() >= 0.9


def test_tree_nodes_have_correct_statistics_and_best_splits(spark, sf_dir, specimens):
    nodes = {
        node.node_id: node
        for node in classification.decision_tree_nodes(spark, sf_dir).collect()
    }
    rows_by_node = {1: specimens.dropna(subset="edibility")}
    for node_id, node in sorted(nodes.items()):
        rows = rows_by_node.pop(node_id)
        class_counts = rows.edibility.value_counts()
        assert (node.n_rows, node.gini) == (
            len(rows),
            pytest.approx(gini(rows.edibility), abs=1e-12),
        )
        assert class_counts[node.predicted] == class_counts.max()
        if node.column_name is None:
            continue
        left_counts = pd.concat(
            {name: pd.crosstab(rows[name], rows.edibility) for name in FEATURES}
        )
        purity = sum(
            ((counts**2).sum(axis=1) / counts.sum(axis=1)).fillna(0)
            for counts in (left_counts, class_counts - left_counts)
        )
        split_impurity = 1 - purity / len(rows)
        assert split_impurity[node.column_name, node.category] == pytest.approx(
            split_impurity.min(), abs=1e-9
        )
        assert split_impurity.min() < node.gini
        left_mask = rows[node.column_name] == node.category
        rows_by_node |= {
            2 * node_id: rows[left_mask],
            2 * node_id + 1: rows[~left_mask],
        }
    assert not rows_by_node
    assert 32 <= max(nodes) < 64


def test_feature_importances_sum_to_one_and_rank_odor_first(spark, sf_dir):
    ranked = (
        classification.forest_feature_importance(spark, sf_dir)
        .toPandas()
        .sort_values("place")
    )
    assert sorted(ranked.column_name) == sorted(FEATURES)
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == pytest.approx(1)
    assert ranked.column_name.iloc[0] == "odor"


def test_cross_validation_tests_each_specimen_once_per_depth(spark, sf_dir, specimens):
    scores = classification.cross_validate_tree_depth(spark, sf_dir).toPandas()
    fold_sizes = (specimens.dropna(subset="edibility").hash % 5).value_counts()
    assert len(scores) == 20
    assert (scores.n_test == scores.fold.map(fold_sizes)).all()
    accuracy_by_depth = (
        (scores.n_correct / scores.n_test).groupby(scores.max_depth).mean()
    )
    np.testing.assert_allclose(
        scores.mean_accuracy, scores.max_depth.map(accuracy_by_depth)
    )
    assert (scores.is_best == (scores.max_depth == accuracy_by_depth.idxmax())).all()
    assert accuracy_by_depth[5] >= 0.9
    assert accuracy_by_depth[5] > accuracy_by_depth[1]


def test_tree_and_forest_classify_flower_species(spark, sf_dir):
    flowers = pd.read_parquet(f"{sf_dir}/flower_measurements.parquet").dropna()
    expected = sorted(flowers.flower_id[flowers.flower_id.map(key_hash) >= 0.8 * 2**32])
    predictions_by_model = dict(
        list(
            classification.flower_species_classifiers(spark, sf_dir)
            .toPandas()
            .groupby("model")
        )
    )
    assert predictions_by_model.keys() == {"tree", "forest"}
    for rows in predictions_by_model.values():
        assert sorted(rows.flower_id) == expected
        np.testing.assert_allclose(
            rows.accuracy, (rows.actual == rows.predicted).mean()
        )
        assert rows.accuracy.min() >= 0.85


def test_bin_cut_points_are_within_rank_error(spark, sf_dir):
    flowers = pd.read_parquet(f"{sf_dir}/flower_measurements.parquet")
    cuts = classification.approx_measurement_bins(spark, sf_dir).collect()
    assert sorted(cut[:2] for cut in cuts) == [
        (name, n) for name in sorted(MEASUREMENTS) for n in range(1, 32)
    ]
    for cut in cuts:
        values = flowers[cut.column_name].dropna()
        assert cut.n_values == len(values)
        assert (values == cut.cut_value).any()
        assert (
            (values < cut.cut_value).mean() - 0.005
            <= cut.cut_no / 32
            <= (values <= cut.cut_value).mean() + 0.005
        )


def test_cutoff_metrics_are_computed_over_all_held_out_specimens(
    spark, sf_dir, held_out
):
    curve = classification.classifier_cutoff_curve(spark, sf_dir).toPandas()
    assert sorted(curve.specimen_id) == list(held_out.index)
    is_poisonous = curve.actual == "p"
    is_flagged = curve.cutoff.to_numpy() >= curve.cutoff.to_numpy()[:, None]
    assert (curve.n_flagged == is_flagged.sum(axis=1)).all()
    np.testing.assert_allclose(
        curve.cutoff_precision,
        is_flagged[:, is_poisonous].sum(axis=1) / curve.n_flagged,
    )
    np.testing.assert_allclose(
        curve.cutoff_recall, is_flagged[:, is_poisonous].mean(axis=1)
    )
    np.testing.assert_allclose(
        curve.false_positive_rate, is_flagged[:, ~is_poisonous].mean(axis=1)
    )
    np.testing.assert_allclose(curve.roc_area, roc_area(curve.cutoff, is_poisonous))
    assert curve.roc_area.min() >= 0.95


def test_reorder_classifiers_use_numeric_and_categorical_features(spark, sf_dir):
    key_cols = ["order_id", "product_id"]
    numeric_cols = ["order_size", "popularity"]
    categorical_cols = ["aisle_id", "department_id"]
    lines = (
        pd.read_parquet(f"{sf_dir}/order_lines.parquet")
        .query("reordered in ('0', '1')")
        .dropna(subset=key_cols)
    )
    pairs = lines.sort_values("reordered").drop_duplicates(key_cols, keep="last")
    pairs = pairs.assign(
        **{
            name: pairs.groupby(key)[key].transform("size")
            for name, key in zip(numeric_cols, key_cols)
        }
    )
    expected = pairs[pairs.order_id.map(key_hash) >= 0.8 * 2**32][
        [*key_cols, *numeric_cols, "reordered"]
    ]
    predictions = classification.reorder_classifiers(spark, sf_dir).toPandas()
    assert sorted(
        predictions[[*key_cols, *numeric_cols, "actual"]].values.tolist()
    ) == sorted(expected.values.tolist())
    assert predictions.tree_probability.nunique() <= 32
    for probability_col in ("tree_probability", "forest_probability"):
        assert roc_area(predictions[probability_col], predictions.actual == "1") >= 0.54
        assert (
            predictions.groupby(numeric_cols + categorical_cols)[probability_col]
            .nunique()
            .max()
            == 1
        )
        assert (
            min(
                predictions.groupby(cols)[probability_col].nunique().max()
                for cols in (numeric_cols, categorical_cols)
            )
            > 1
        )
