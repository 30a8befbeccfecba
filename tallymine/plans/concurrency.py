"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 5


def run_concurrently[R](
    spark: SparkSession,
    jobs: Iterable[Callable[[], R]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[R]:
    """Run up to ``max_workers`` of ``jobs`` at a time on the cluster and return their results in input order.

    An iterative fit leaves executors idle between iterations; concurrent jobs use that spare capacity.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each job separately so that threads do not share Spark local properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
