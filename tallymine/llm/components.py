"""Connected components: in-memory union-find within a task, and a distributed algorithm for edge tables of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from tallymine.llm.frames import settle


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``left``/``right`` pair and return each element's root, the smallest member of its set.

    ``roots`` holds the roots before the merge; pass ``np.arange(n)`` to start from singleton sets.
    """
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_min_parents(edges: DataFrame) -> DataFrame:
    # Materialize the aggregate: AQE only splits a skewed key when both sides of the join are freshly shuffled.
    return settle(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    joined = edges.join(
        _find_min_parents(edges).withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other parents to its minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    reparented = edges.join(_find_min_parents(edges), "node").select(
        child.alias("node"), col("lowest").alias("parent")
    )
    return reparented.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    role_counts = endpoints.groupBy("end").agg(
        (F.sum("is_child") + 1 - F.min("is_child")).alias("n_roles")
    )
    return role_counts.filter(col("n_roles") > 1).count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return every ``node`` connected to another node, with the smallest node in its component as ``root``.

    ``edge_list`` has two node columns. Large-star and small-star steps alternate (Kiveris et al., 2014), so the
    number of iterations is roughly logarithmic in the component size, and no step collects a node's adjacency list.
    """
    node_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*node_columns).alias("node"), least(*node_columns).alias("parent")
    )
    edges = settle(edges.filter(col("node") != col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = settle(_large_star(settle(_small_star(edges))))
    roots = edges.select(col("parent").alias("node"), "parent").distinct()
    return edges.union(roots).withColumnRenamed("parent", "root")
