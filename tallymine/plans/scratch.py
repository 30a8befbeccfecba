"""Intermediate tables materialized on shared storage, so that results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallymine.session import is_local
from tallymine.sources import filesystem
from tallymine.sources.tables import read_parquet

_scope_paths: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "scope_paths", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _generate_run_name(application_id: str) -> str:
    return f"tallymine-{application_id}-{uuid4().hex}"


def _get_run_dir(spark: SparkSession) -> str:
    run_dir = f"{_get_scratch_root(spark)}/{_generate_run_name(spark.sparkContext.applicationId)}"
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, run_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return run_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts until the application or the ``scratch_scope`` ends."""
    path = f"{_get_run_dir(spark)}/{prefix}-{uuid4().hex}"
    if (tracked_paths := _scope_paths.get()) is not None:
        tracked_paths.append((spark, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created by a ``with`` block or decorated job when it exits.

    Any returned DataFrame must therefore read from another location, such as the job's output directory.
    """
    tracked_paths = []
    token = _scope_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for spark, path in tracked_paths:
            fs, hadoop_path = filesystem.get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table at ``path`` and read it back."""
    rows.write.parquet(path)
    return read_parquet(rows.sparkSession, path, rows.schema)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table so that downstream steps can reuse it without recomputation."""
    return store(rows, new_scratch_path(rows.sparkSession, "step"))
