"""Feature encoding, training and evaluation queries over ``mushroom_specimens``, ``flower_measurements`` and orders.

Vectors are formatted as comma-separated strings.
"""

from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, lit, size, unwrap_udt, when

from tallymine.functions.columns import format_array
from tallymine.functions.keys import is_training
from tallymine.jobs import classification as jobs
from tallymine.jobs.classification import LabelledTable
from tallymine.operators import (
    encoding,
    evaluation,
    order_lines,
    profiling,
    rules,
    sketches,
    trees,
)
from tallymine.operators.classifiers import (
    RANDOM_FOREST,
    DECISION_TREE,
    LearnerConfig,
    TrainingSet,
)
from tallymine.operators.encoding import Encoder, FeatureStyle
from tallymine.plans.concurrency import run_concurrently, union_all
from tallymine.plans.scratch import materialize, new_scratch_path
from tallymine.queries.inputs import (
    FEATURES,
    KEY,
    LABEL,
    MEASUREMENTS,
    VARYING_FEATURES,
    load_valid_flowers,
    load_specimens,
)
from tallymine.sources.tables import read_table_repartitioned, read_table


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each specimen to the training or held-out set using a deterministic 80/20 split."""
    split_name = when(is_training(col(KEY)), "train").otherwise("held_out")
    return load_specimens(spark, sf_dir).select(KEY, LABEL, split_name.alias("side"))


def index_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the category index of each label and feature value."""
    return encoding.index_categories(load_specimens(spark, sf_dir), FEATURES, LABEL)


def index_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each specimen's label and label index."""
    specimens = load_specimens(spark, sf_dir)
    encoded = Encoder.fit(specimens, [], LABEL).encode(specimens)
    return encoded.select(KEY, LABEL, col("label_index").alias("label"))


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each specimen as a label index and a vector of category indexes."""
    specimens = load_specimens(spark, sf_dir)
    encoded = Encoder.fit(specimens, VARYING_FEATURES, LABEL).encode(specimens)
    return encoded.select(
        KEY,
        col("label_index").alias("label"),
        format_array("indexes", ",").alias("features"),
    )


def one_hot_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each specimen as a label index and a sparse one-hot vector with one slot per feature value."""
    specimens = load_specimens(spark, sf_dir)
    encoder = Encoder.fit(specimens, FEATURES, LABEL, "one_hot")
    return encoder.vectorize(specimens).select(
        KEY,
        col("label").cast("int"),
        lit(encoder.width).alias("width"),
        format_array(unwrap_udt("features")["indices"], ",").alias("active"),
    )


def encode_held_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode held-out specimens with an encoder fitted on the training set, counting unseen categories per row."""
    specimens = load_specimens(spark, sf_dir)
    is_train = is_training(col(KEY))
    encoded = Encoder.fit(specimens.filter(is_train), FEATURES).encode(
        specimens.filter(~is_train)
    )
    return encoded.select(
        KEY, format_array("indexes", ",").alias("features"), "n_unseen"
    )


def describe_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics for the indexed columns and flag constant columns."""
    return profiling.describe_encoded_columns(
        Encoder.fit(load_specimens(spark, sf_dir), FEATURES, LABEL)
    )


def split_impurities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Gini impurity of edibility after splitting on each feature and on each individual value."""
    return profiling.compute_split_impurities(
        load_specimens(spark, sf_dir), FEATURES, LABEL
    )


def class_association_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine class association rules with at least 10% support among the labelled specimens."""
    class_rules = rules.mine_class_rules(
        load_specimens(spark, sf_dir), VARYING_FEATURES, LABEL, 0.1, 0.1
    )
    conditions = format_array("antecedent").alias("conditions")
    return class_rules.select(
        conditions, col("consequent").alias(LABEL), "freq", "confidence", "lift"
    )


def evaluate_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute classification metrics for a baseline that predicts edibility from odor alone."""
    confusion_matrix = evaluation.compute_baseline_confusion_matrix(
        load_specimens(spark, sf_dir), "odor", LABEL
    )
    return evaluation.compute_class_metrics(confusion_matrix).withColumnRenamed(
        "label", LABEL
    )


def _predict_held_out(
    table: LabelledTable, style: FeatureStyle, learner: LearnerConfig
) -> DataFrame:
    training, held_out = table.split()
    return held_out.predictions(training.training_set(style).train(learner)).drop(
        "probabilities"
    )


def decision_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the class of each held-out specimen with a decision tree on unordered categorical features."""
    table = LabelledTable(load_specimens(spark, sf_dir), KEY, VARYING_FEATURES, LABEL)
    return _predict_held_out(table, "indexed", DECISION_TREE)


def random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the class of each held-out specimen with a random forest on one-hot features."""
    return _predict_held_out(
        LabelledTable(load_specimens(spark, sf_dir), KEY, FEATURES, LABEL),
        "one_hot",
        RANDOM_FOREST,
    )


def score_with_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all specimens, including unlabelled ones, with a saved and reloaded random forest."""
    specimens = load_specimens(spark, sf_dir)
    model_path = new_scratch_path(spark, "model")
    jobs.train_and_save(
        LabelledTable(specimens, KEY, FEATURES, LABEL),
        "one_hot",
        RANDOM_FOREST,
        model_path,
    )
    scored = jobs.score_table(
        specimens, model_path, new_scratch_path(spark, "predictions"), keep=[KEY, LABEL]
    )
    return scored.select(KEY, col(LABEL).alias("actual"), "predicted", "probability")


def decision_tree_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a depth-5 decision tree on all labelled specimens and return its nodes in human-readable form."""
    return trees.train_interpretable_tree(
        load_specimens(spark, sf_dir), FEATURES, LABEL, keys=[KEY]
    )


def forest_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank features by their importance in a 20-tree random forest."""
    return trees.compute_feature_importances(
        TrainingSet.prepare(
            load_specimens(spark, sf_dir), FEATURES, LABEL, "indexed", [KEY]
        )
    )


def cross_validate_tree_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 5-fold cross-validation accuracy for tree depths 1, 3, 5 and 8, and identify the best depth."""
    return trees.cross_validate_depths(
        load_specimens(spark, sf_dir), KEY, VARYING_FEATURES, LABEL, (1, 3, 5, 8)
    )


def flower_species_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict held-out flower species with a decision tree and a random forest, and report each model's accuracy."""
    flowers = LabelledTable(
        load_valid_flowers(spark, sf_dir), "flower_id", MEASUREMENTS, "species"
    )
    training, held_out = flowers.split()
    training_set = training.training_set("numeric")

    def train_and_evaluate(learner: LearnerConfig) -> DataFrame:
        scored = held_out.predictions(training_set.train(learner))
        predictions = materialize(
            scored.select(
                lit(learner.name).alias("model"), "flower_id", "actual", "predicted"
            )
        )
        accuracy = predictions.agg(
            avg((col("actual") == col("predicted")).cast("double"))
        )
        return predictions.withColumn("accuracy", accuracy.scalar())

    return union_all(
        run_concurrently(
            spark,
            [
                partial(train_and_evaluate, learner)
                for learner in (DECISION_TREE, RANDOM_FOREST)
            ],
        )
    )


def approx_measurement_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 31 candidate split thresholds per measurement for a decision tree with 32 bins."""
    return sketches.compute_quantile_splits(
        read_table_repartitioned(spark, sf_dir, "flower_measurements"), MEASUREMENTS
    )


def classifier_cutoff_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a random forest's precision-recall curve for the poisonous class.

    Each held-out specimen's predicted probability is used as a threshold.
    """
    table = LabelledTable(load_specimens(spark, sf_dir), KEY, FEATURES, LABEL)
    return jobs.trace_cutoffs(
        table, "one_hot", RANDOM_FOREST, "p", new_scratch_path(spark, "cutoffs")
    )


def reorder_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the reorder probability of each product in held-out orders with a decision tree and a random forest."""
    lines = read_table_repartitioned(spark, sf_dir, "order_lines")
    products = read_table(spark, sf_dir, "products")
    styles = {
        "order_size": "numeric",
        "popularity": "numeric",
        "aisle_id": "indexed",
        "department_id": "indexed",
    }
    table = LabelledTable(
        order_lines.build_reorder_examples(lines, products),
        "order_id",
        list(styles),
        "reordered",
    )
    scored = jobs.rate_held_out(table, styles, "1", new_scratch_path(spark, "reorders"))
    actual = col("reordered").alias("actual")
    return scored.select(
        "order_id",
        "product_id",
        *styles,
        actual,
        "tree_probability",
        "forest_probability"
    )


def encode_mixed_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each order's status label and price, customer and priority features with a saved and reloaded encoder."""
    orders = read_table_repartitioned(spark, sf_dir, "orders")
    encoder_path = new_scratch_path(spark, "encoder")
    styles = {
        "o_totalprice": "numeric",
        "o_custkey": "indexed",
        "o_orderpriority": "one_hot",
    }
    training_orders = orders.filter(is_training(col("o_orderkey")))
    Encoder.fit(training_orders, list(styles), "o_orderstatus", styles, fill=0.0).save(
        encoder_path
    )
    vectors = jobs.encode_table(
        orders, encoder_path, new_scratch_path(spark, "vectors"), ["o_orderkey"]
    )
    return vectors.withColumn("slots", vector_to_array("features")).select(
        "o_orderkey",
        col("label").cast("int"),
        size("slots").alias("width"),
        get("slots", 0).alias("price"),
        format_array(F.slice("slots", 2, size("slots")).cast("array<int>"), ",").alias(
            "codes"
        ),
    )
