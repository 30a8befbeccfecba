"""Support for reading hidden files (names starting with a dot or an underscore), which Spark silently skips."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallymine.plans.scratch import new_scratch_path
from tallymine.sources import filesystem

_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)
_JOB_MARKER_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc", re.DOTALL
)


class ReadablePaths(NamedTuple):
    """The ``paths`` to pass to a reader, with ``originals`` mapping each scratch copy to its source path."""

    paths: list[str]
    originals: dict[str, str]


def _resolve_input_path(spark: SparkSession, path: str) -> list[filesystem.FileEntry]:
    """Resolve ``path`` to file entries. Job markers are included only if named explicitly, not if matched by a glob."""
    basename = path.rstrip("/").rpartition("/")[2]
    matches = filesystem.resolve_glob(spark, path)
    return [
        entry
        for entry in matches
        if entry.name == basename or not _JOB_MARKER_PATTERN.fullmatch(entry.name)
    ]


def _find_hidden_entries(
    spark: SparkSession, input_entries: Sequence[filesystem.FileEntry], recursive: bool
) -> list[filesystem.FileEntry]:
    """Find the hidden files and directories under ``input_entries`` that Spark's file listing would skip."""
    hidden_entries, pending_dirs = [], [
        entry for entry in input_entries if entry.is_folder
    ]
    while pending_dirs:
        candidates = (
            entry
            for entry in filesystem.list_children(spark, pending_dirs.pop())
            if recursive or not entry.is_folder
        )
        children = [
            entry
            for entry in candidates
            if not _JOB_MARKER_PATTERN.fullmatch(entry.name)
        ]
        hidden_entries += [
            entry for entry in children if _HIDDEN_NAME_PATTERN.fullmatch(entry.name)
        ]
        pending_dirs += [entry for entry in children if entry.is_folder]
    return hidden_entries


def prepare_readable_paths(
    spark: SparkSession, paths: str | Sequence[str], recursive: bool = True
) -> ReadablePaths:
    """Return paths that let Spark read every file under ``paths``, including hidden files but not job markers.

    Spark reads a hidden directory if it is passed explicitly but never reads a hidden file, so hidden files
    are copied to scratch storage. Subdirectories are searched only if ``recursive`` is true.
    """
    input_entries = [
        entry
        for path in ([paths] if isinstance(paths, str) else paths)
        for entry in _resolve_input_path(spark, path)
    ]
    direct_paths, originals = [], {}
    for entry in dict.fromkeys(
        input_entries + _find_hidden_entries(spark, input_entries, recursive)
    ):
        if entry.is_folder or not _HIDDEN_NAME_PATTERN.fullmatch(entry.name):
            direct_paths.append(entry.path)
        else:
            copy_path = f"{new_scratch_path(spark, 'hidden')}/copy{entry.name}"
            filesystem.copy_file(spark, entry.path, copy_path)
            originals[copy_path] = entry.path
    return ReadablePaths([*direct_paths, *originals], originals)
