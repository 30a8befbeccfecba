"""MLlib decision tree and random forest classifiers, trained on feature vectors from an ``Encoder``."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    col,
    count,
    explode,
    get,
    least,
    lit,
    map_from_arrays,
    pandas_udf,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymine.functions.columns import named, quoted, string_array_literal
from tallymine.operators.encoding import Encoder, FeatureStyleSpec, count_categories
from tallymine.plans.concurrency import run_concurrently
from tallymine.plans.layout import repartition_deterministically
from tallymine.plans.ranking import with_row_number
from tallymine.plans.scratch import materialize
from tallymine.sources.filesystem import require_path_absent

NUMERIC_BINS = 32
#: Duplicates are merged into weighted examples above this many rows and ``MERGE_MIN_REDUCTION_FACTOR`` per distinct row.
MERGE_MIN_ROWS = 4_000_000
MERGE_MIN_REDUCTION_FACTOR = 5
#: Maximum weight of a merged example, as a multiple of the mean weight.
_WEIGHT_SPREAD = 4


@dataclass(frozen=True)
class LearnerConfig:
    """Hyperparameters for a single Gini tree, or a forest of ``n_trees`` trees each fit on a bootstrap sample."""

    name: str
    n_trees: int
    max_depth: int = 5
    seed: int = 2022

    def estimator(self, max_bins: int) -> Estimator:
        """Build the MLlib estimator. Its column names are prefixed to avoid collisions with input columns."""
        estimator = (
            DecisionTreeClassifier()
            if self.n_trees == 1
            else RandomForestClassifier(numTrees=self.n_trees)
        )
        return estimator.setParams(
            maxDepth=self.max_depth,
            maxBins=max_bins,
            seed=self.seed,
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_prediction",
            probabilityCol="_probabilities",
            rawPredictionCol="",
        )


DECISION_TREE = LearnerConfig("tree", 1)
RANDOM_FOREST = LearnerConfig("forest", 20)


@dataclass(frozen=True)
class Classifier:
    """A fitted ``model`` and the ``encoder`` that converts raw columns into its inputs."""

    encoder: Encoder
    model: Model

    def save(self, folder: str) -> None:
        """Save the encoder and model to ``folder``, which must not already exist."""
        require_path_absent(self.encoder.dictionary.sparkSession, folder)
        self.encoder.save(f"{folder}/encoder")
        PipelineModel([self.model]).save(f"{folder}/model")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a classifier written to ``folder`` by ``save``."""
        return cls(
            Encoder.load(spark, f"{folder}/encoder"),
            PipelineModel.load(f"{folder}/model").stages[0],
        )

    @property
    def classes(self) -> list[str]:
        """The label values, most frequent first."""
        return self.encoder.values_of(self.encoder.label)

    def inputs(self, df: DataFrame) -> DataFrame:
        """Add the model's input columns to ``df``."""
        return self.encoder.vectorize(df, "_features", "_label")


@dataclass(frozen=True)
class TrainingSet:
    """Encoded ``examples`` and the ``encoder`` fitted on them, reusable across models.

    Merged examples have a ``_weight`` column with the number of duplicate rows that each represents.
    """

    encoder: Encoder
    examples: DataFrame

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        style: FeatureStyleSpec,
        keys: Sequence[str] = (),
    ) -> Self:
        """Fit the encoder on the rows with a non-null ``label``, and encode those rows.

        MLlib samples per partition. The examples are therefore partitioned only by a hash of their ``keys`` and
        values, so that a seed produces the same model regardless of the input file layout or cluster.
        """
        labeled_df = df.where(named(label).isNotNull())
        columns = ["_features", "_label"]
        weight_expr = "1"
        if (
            merged_df := _merge_duplicate_examples(labeled_df, features, label, style)
        ) is not None:
            labeled_df = merged_df
            keys = ["_before"]
            columns = [*columns, "_weight"]
            weight_expr = "_weight"
        encoder = _merge_pure_categories(
            Encoder.fit(labeled_df, features, label, style, weight=weight_expr),
            labeled_df,
            weight_expr,
        )
        n_rows = (
            encoder.dictionary.where(col("column_name") == label)
            .agg(F.sum("n_rows"))
            .first()[0]
        )
        if not n_rows:
            raise ValueError(f"no training row has a value in {label!r}")
        examples = encoder.vectorize(labeled_df, "_features", "_label")
        n_examples = n_rows if merged_df is None else merged_df.count()
        # MLlib's trees store every row densely, even if its feature vector is sparse.
        return cls(
            encoder,
            repartition_deterministically(
                examples, n_examples, columns, list(map(named, keys)), encoder.width
            ),
        )

    @property
    def is_merged(self) -> bool:
        """Whether duplicate rows were merged into weighted examples."""
        return "_weight" in self.examples.columns

    def train(self, learner: LearnerConfig) -> Classifier:
        """Fit a model with enough bins for every category of each indexed feature, regardless of cardinality."""
        cardinalities = (
            self.encoder.sizes[name]
            for name, style in self.encoder.styles.items()
            if style == "indexed"
        )
        max_bins = max([NUMERIC_BINS, *cardinalities])
        examples = self.examples
        estimator = learner.estimator(max_bins)
        if self.is_merged and learner.n_trees > 1:
            examples = examples.withColumn("_draws", _bootstrap_weights(learner))
            fit = partial(_fit_merged_forest, learner, max_bins)
        else:
            fit = (
                estimator.setWeightCol("_weight") if self.is_merged else estimator
            ).fit
        # MLlib evaluates its input more than once, so persist it to avoid repeating the encoding and shuffle.
        # DISK_ONLY leaves memory free for MLlib's own copy, which it reads at every tree depth.
        examples.persist(StorageLevel.DISK_ONLY)
        try:
            return Classifier(self.encoder, fit(examples))
        finally:
            examples.unpersist()


def predict(
    classifier: Classifier, df: DataFrame, keep_columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``keep_columns`` (default: all), the ``predicted`` class, its ``probability`` and all ``probabilities``.

    Scores every row of ``df``, which may be batch or streaming. A tree split treats an unseen value like any other
    category outside its category set.
    """
    probabilities = vector_to_array(col("_probabilities"))
    classes = string_array_literal(classifier.classes)
    return classifier.model.transform(classifier.inputs(df)).select(
        *map(quoted, df.columns if keep_columns is None else keep_columns),
        get(classes, col("_prediction").cast("int")).alias("predicted"),
        array_max(probabilities).alias("probability"),
        map_from_arrays(classes, probabilities).alias("probabilities"),
    )


def feature_values(features: Sequence[str], style: FeatureStyleSpec) -> list[Column]:
    """Return the feature columns, with categoricals cast to string. A model cannot distinguish rows equal in these."""
    styles = {
        name: style if isinstance(style, str) else style[name] for name in features
    }
    return [
        (
            named(name)
            if styles[name] == "numeric"
            else named(name).cast("string").alias(name)
        )
        for name in styles
    ]


def _merge_duplicate_examples(
    df: DataFrame, features: Sequence[str], label: str, style: FeatureStyleSpec
) -> DataFrame | None:
    """Merge duplicate rows into examples with a ``_weight``, or return None if the saving would be too small.

    MLlib chooses numeric bins from a uniform row sample, so high-weight examples are split into several rows.
    """
    columns = list(dict.fromkeys([*features, label]))
    values_df = df.select(
        *feature_values(features, style), *([] if label in features else [named(label)])
    )
    n_rows, n_distinct = values_df.agg(
        count("*"), approx_count_distinct(xxhash64(*map(named, columns)))
    ).first()
    if n_rows <= max(MERGE_MIN_ROWS, MERGE_MIN_REDUCTION_FACTOR * n_distinct):
        return None
    merged_df = materialize(
        values_df.groupBy(*map(named, columns)).agg(count("*").alias("_weight"))
    )
    weight = col("_weight")
    max_weight = lit(_WEIGHT_SPREAD * n_rows // n_distinct)
    split_df = merged_df.withColumn(
        "_before", explode(sequence(lit(0), weight - 1, max_weight))
    )
    return split_df.withColumn("_weight", least(max_weight, weight - col("_before")))


def _bootstrap_weights(learner: LearnerConfig) -> Column:
    """Return a merged example's bootstrap count for each tree: the sum of the Poisson draws of its original rows."""
    seed = learner.seed % 2**64
    n_trees = learner.n_trees

    @pandas_udf("array<bigint>")
    def sample_counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for weights in batches:
            yield pd.Series(
                list(rng.poisson(weights.to_numpy()[:, None], (len(weights), n_trees)))
            )

    return sample_counts("_weight")


def _fit_merged_forest(
    learner: LearnerConfig, max_bins: int, examples: DataFrame
) -> Model:
    """Fit a forest in which each tree is weighted by its own entry in ``_draws``.

    MLlib's built-in bootstrap would sample either all or none of the rows behind a merged example.
    """

    def fit_tree(tree_index: int) -> Model:
        estimator = learner.estimator(max_bins).setParams(
            numTrees=1,
            bootstrap=False,
            featureSubsetStrategy="sqrt",
            seed=learner.seed + tree_index,
            weightCol="_weight",
        )
        return estimator.fit(examples.withColumn("_weight", get("_draws", tree_index)))

    spark = examples.sparkSession
    first_model, *_ = models = run_concurrently(
        spark, [partial(fit_tree, tree_index) for tree_index in range(learner.n_trees)]
    )
    # PySpark has no API for combining fitted trees into a forest, so build it through the JVM.
    java_package = spark._jvm.org.apache.spark.ml.classification
    java_trees = spark.sparkContext._gateway.new_array(
        java_package.DecisionTreeClassificationModel, len(models)
    )
    for tree_index, model in enumerate(models):
        java_trees[tree_index] = model._java_obj.trees()[0]
    java_forest = java_package.RandomForestClassificationModel(
        first_model.uid, java_trees, first_model.numFeatures, first_model.numClasses
    )
    forest = learner.estimator(max_bins)._copyValues(
        RandomForestClassificationModel(java_forest)
    )
    forest._transfer_params_to_java()
    return forest


def _merge_pure_categories(
    encoder: Encoder, df: DataFrame, weight_expr: str
) -> Encoder:
    """In high-cardinality indexed columns, assign one index to all categories whose rows share the same single class.

    An optimal Gini split never needs to separate them, and MLlib's split search is quadratic in the category count.
    """
    high_cardinality_columns = [
        name
        for name, style in encoder.styles.items()
        if style == "indexed" and name not in encoder.categories
    ]
    if not high_cardinality_columns:
        return encoder
    counts = count_categories(
        df.withColumn("_class", named(encoder.label)),
        high_cardinality_columns,
        by=["_class"],
        weight=weight_expr,
    )
    is_pure = count("*") == 1
    group_key = struct(
        when(is_pure, F.min("_class")), when(~is_pure, col("category"))
    ).alias("pool")
    category_groups = materialize(
        counts.groupBy("column_name", "category").agg(
            F.sum("n_rows").alias("n_rows"), group_key
        )
    )
    distinct_groups = category_groups.select("column_name", "pool").distinct()
    indexed_groups = materialize(
        with_row_number(distinct_groups, ["column_name"], ["pool"], "category_index")
    )
    unchanged_entries = encoder.dictionary.where(
        ~col("column_name").isin(high_cardinality_columns)
    )
    dictionary = materialize(
        unchanged_entries.unionByName(
            category_groups.join(indexed_groups, ["column_name", "pool"]).drop("pool")
        )
    )
    sizes = encoder.sizes | dict(
        indexed_groups.groupBy("column_name").count().collect()
    )
    return replace(encoder, sizes=sizes, dictionary=dictionary)
