"""Decision tree inspection: node structure, feature importances and depth selection."""

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from functools import partial
from itertools import chain, islice
from statistics import mean

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, get

from tallymine.functions.columns import named, string_array_literal
from tallymine.functions.keys import fold_number
from tallymine.operators.classifiers import (
    RANDOM_FOREST,
    DECISION_TREE,
    Classifier,
    LearnerConfig,
    TrainingSet,
)
from tallymine.operators.encoding import FeatureStyleSpec
from tallymine.plans.bounds import create_local_dataframe
from tallymine.plans.concurrency import MAX_CONCURRENT_JOBS, run_concurrently
from tallymine.plans.scratch import new_scratch_path
from tallymine.sources.tables import read_parquet

#: Maximum training examples per core across all folds that are trained concurrently.
EXAMPLES_PER_CORE = 1_000_000


def _load_tree_nodes(spark: SparkSession, classifier: Classifier) -> dict[int, Row]:
    """Load a tree's nodes from left to right, keyed by heap index: the root is 1 and node i has children 2i and 2i + 1.

    PySpark exposes the tree structure only through the saved model, a table with one row per node.
    """
    path = new_scratch_path(spark, "tree")
    classifier.model.save(path)
    heap_index_by_id, nodes = {0: 1}, {}
    for node in sorted(
        read_parquet(spark, f"{path}/data").collect(), key=lambda row: row.id
    ):
        heap_index = heap_index_by_id[node.id]
        nodes[heap_index] = node
        heap_index_by_id |= {
            node.leftChild: 2 * heap_index,
            node.rightChild: 2 * heap_index + 1,
        }
    return nodes


def train_interpretable_tree(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    max_depth: int = 5,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Train a decision tree with binary splits on categorical features and return one row per ``node_id``.

    Node i routes rows whose ``column_name`` equals ``category`` to node 2i and all others to 2i + 1; leaves have
    no split. ``n_rows``, ``gini`` and the ``predicted`` class describe the rows that reach the node.
    """
    classifier = TrainingSet.prepare(
        df, feature_cols, label_col, "one_hot", keys
    ).train(replace(DECISION_TREE, max_depth=max_depth))
    nodes = _load_tree_nodes(df.sparkSession, classifier)
    classes = classifier.classes
    one_hot_features = [
        (name, category)
        for name in feature_cols
        for category in classifier.encoder.values_of(name)
    ]

    def flatten_subtree(heap_index: int, node_id: int) -> list[tuple]:
        node = nodes[heap_index]
        node_stats = (
            round(sum(node.impurityStats)),
            node.impurity,
            classes[int(node.prediction)],
        )
        if 2 * heap_index not in nodes:
            return [(node_id, None, None, *node_stats)]
        true_child = 2 * heap_index
        false_child = 2 * heap_index + 1
        if node.split.leftCategoriesOrThreshold != [1.0]:
            true_child, false_child = false_child, true_child
        split_row = (node_id, *one_hot_features[node.split.featureIndex], *node_stats)
        return [
            split_row,
            *flatten_subtree(true_child, 2 * node_id),
            *flatten_subtree(false_child, 2 * node_id + 1),
        ]

    schema = "node_id int, column_name string, category string, n_rows bigint, gini double, predicted string"
    return create_local_dataframe(df.sparkSession, flatten_subtree(1, 1), schema)


def compute_feature_importances(
    training_set: TrainingSet, learner: LearnerConfig = RANDOM_FOREST
) -> DataFrame:
    """Rank features by their share of the impurity decrease, returning ``place``, ``column_name`` and ``importance``.

    All trees are weighted equally. Importances are summed over the vector slots of a one-hot encoded feature.
    """
    slot_importances = iter(
        training_set.train(learner).model.featureImportances.toArray().tolist()
    )
    importances = {
        name: sum(islice(slot_importances, width))
        for name, width in training_set.encoder.widths.items()
    }
    ranked = sorted(importances.items(), key=lambda entry: (-entry[1], entry[0]))
    rows = [(rank, *entry) for rank, entry in enumerate(ranked, 1)]
    return create_local_dataframe(
        training_set.examples.sparkSession,
        rows,
        "place int, column_name string, importance double",
    )


def cross_validate_depths(
    df: DataFrame,
    key: str,
    feature_cols: Sequence[str],
    label_col: str,
    depths: Sequence[int],
    n_folds: int = 5,
    style: FeatureStyleSpec = "indexed",
) -> DataFrame:
    """Return ``n_test`` and ``n_correct`` per ``max_depth`` and non-empty ``fold``, with the depth's ``mean_accuracy``.

    ``is_best`` marks the smallest depth with the highest mean accuracy. Trees are grown greedily, so a shallow tree
    is a truncation of a deeper one and each fold is fitted and scored only once, at the maximum depth.
    """
    spark = df.sparkSession
    labeled_df = df.filter(named(label_col).isNotNull())
    row_fold = fold_number(named(key), n_folds)

    def evaluate_fold(fold: int) -> list[tuple[int, int, int, int]]:
        training_set = TrainingSet.prepare(
            labeled_df.filter(row_fold != fold), feature_cols, label_col, style, [key]
        )
        classifier = training_set.train(replace(DECISION_TREE, max_depth=max(depths)))
        nodes = _load_tree_nodes(spark, classifier)
        classes = classifier.classes
        leaves = [heap_index for heap_index in nodes if 2 * heap_index not in nodes]

        def predict_at_depth(leaf: int, depth: int) -> str:
            ancestor = leaf >> max(leaf.bit_length() - 1 - depth, 0)
            return classes[int(nodes[ancestor].prediction)]

        predictions_df = classifier.model.setLeafCol("_leaf").transform(
            classifier.inputs(labeled_df.filter(row_fold == fold))
        )
        is_correct = (
            get(
                string_array_literal(
                    [predict_at_depth(leaf, depth) for leaf in leaves]
                ),
                col("_leaf").cast("int"),
            )
            == named(label_col).cast("string")
            for depth in depths
        )
        n_test, *n_correct = predictions_df.agg(
            count("*"), *map(count_if, is_correct)
        ).first()
        return [
            (depth, fold, n_test, n)
            for depth, n in zip(depths, n_correct, strict=True)
            if n_test
        ]

    # Limit concurrency: MLlib caches the examples of every running fit and rereads spilled ones at each depth.
    fold_capacity = (
        EXAMPLES_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(labeled_df.count(), 1)
    )
    max_workers = min(max(fold_capacity, 1), MAX_CONCURRENT_JOBS)
    scores = list(
        chain(
            *run_concurrently(
                spark,
                [partial(evaluate_fold, fold) for fold in range(n_folds)],
                max_workers,
            )
        )
    )
    mean_accuracies = {
        depth: mean(Fraction(n, n_test) for d, _, n_test, n in scores if d == depth)
        for depth in depths
    }
    best_depth = max(sorted(depths), key=mean_accuracies.get)
    return create_local_dataframe(
        spark,
        [
            (depth, *counts, float(mean_accuracies[depth]), depth == best_depth)
            for depth, *counts in sorted(scores)
        ],
        "max_depth int, fold int, n_test bigint, n_correct bigint, mean_accuracy double, is_best boolean",
    )
