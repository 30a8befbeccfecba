"""Euclidean k-means on numeric vectors or binary-encoded itemsets, from scratch or warm-started from centres."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get

from tallymine.operators.centres import Centres, nearest_centre
from tallymine.operators.presence import build_item_vectorizer
from tallymine.operators.silhouette import mean_silhouette
from tallymine.plans.bounds import create_local_dataframe
from tallymine.plans.layout import repartition_deterministically
from tallymine.plans.scratch import materialize

MAX_ITERATIONS = 20
TOLERANCE = 1e-4


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector(col("vector")))


@dataclass(frozen=True)
class FeatureSpace:
    """Deduplicated rows as ``points``, with ``features`` from ``vectorize`` and the row count as ``weight``.

    The cost of fitting and scoring then depends on the number of distinct points, regardless of duplicates.
    """

    vectorize: Callable[[DataFrame], DataFrame]
    points: DataFrame
    n_points: int

    @classmethod
    def of_sets(cls, df: DataFrame, items: Sequence[str]) -> Self:
        """Build a space of sparse binary vectors from a DataFrame whose ``items`` column holds sorted itemsets."""
        return cls._of(df, "items", build_item_vectorizer(items).transform)

    @classmethod
    def of_vectors(cls, rows: DataFrame) -> Self:
        """Build a space from a DataFrame whose ``vector`` column holds numeric arrays of equal length."""
        return cls._of(rows, "vector", _with_features)

    @classmethod
    def _of(
        cls,
        rows: DataFrame,
        input_col: str,
        vectorize: Callable[[DataFrame], DataFrame],
    ) -> Self:
        weighted = rows.groupBy(input_col).agg(count("*").alias("weight"))
        points = materialize(vectorize(weighted).drop(input_col))
        return cls(vectorize, points, points.count())

    def cluster(self, k: int, seed: int = 0) -> "Clustering":
        """Fit up to ``k`` clusters, or fewer if there are not enough distinct points.

        A given seed yields the same initial centres regardless of how the input is partitioned.
        """
        points = repartition_deterministically(
            self.points, self.n_points, ["features", "weight"]
        )
        if not self.n_points:
            # MLlib cannot fit an empty DataFrame. Fit on a dummy point; the model will have no rows to assign.
            points = _with_features(
                create_local_dataframe(
                    points.sparkSession,
                    [([0.0], 1)],
                    "vector array<double>, weight long",
                )
            )
        # The block solver, which MLlib would choose for dense data, fails if it finds fewer than k centres.
        estimator = KMeans(
            k=k,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            weightCol="weight",
            solver="row",
        )
        return Clustering(self, estimator.setPredictionCol("cluster").fit(points))


@dataclass(frozen=True)
class Clustering:
    """A k-means model fitted on a ``FeatureSpace``."""

    space: FeatureSpace
    model: KMeansModel

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a ``cluster`` column to ``rows`` by applying the model directly, which avoids a join."""
        return self.model.transform(self.space.vectorize(rows)).drop("features")

    def assigned_points(self) -> DataFrame:
        """Return ``cluster``, ``weight`` and ``vector`` for each distinct point."""
        assigned = self.model.transform(self.space.points)
        return assigned.select(
            "cluster", "weight", vector_to_array("features").alias("vector")
        )

    def silhouette(self) -> float | None:
        """Return the mean silhouette score over all input rows of the space, or None for a single cluster."""
        return mean_silhouette(self.assigned_points())


def refine_centres(
    points: DataFrame, centres: Centres, max_iterations: int = MAX_ITERATIONS
) -> Centres:
    """Run Lloyd's algorithm from the given centres until none moves by more than ``TOLERANCE``.

    MLlib's DataFrame API does not accept initial centres. Each iteration aggregates the materialized ``points``
    into one row per centre. The centre of an empty cluster is left unchanged.
    """
    if not centres:
        return centres
    weight = col("weight")
    dimensions = range(len(next(iter(centres.values()))))
    weighted_mean = array(
        *(F.sum(weight * get("vector", dim)) / F.sum(weight) for dim in dimensions)
    )
    for _ in range(max_iterations):
        new_centres = dict(
            points.groupBy(nearest_centre(centres)["label"])
            .agg(weighted_mean)
            .collect()
        )
        converged = all(
            math.dist(centres[label], centre) <= TOLERANCE
            for label, centre in new_centres.items()
        )
        centres = {**centres, **new_centres}
        if converged:
            break
    return centres
