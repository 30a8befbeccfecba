"""Versioned Parquet tables with atomic, idempotent writes for the incremental and streaming jobs.

Each write goes to its own subdirectory and is committed only once Spark's ``_SUCCESS`` marker exists.
Nothing is renamed, overwritten or deleted, so interrupted writes are invisible and earlier versions stay
readable. Each write has a label that identifies its batch or micro-batch. Writing again with the same
label is a no-op, so a job can safely be rerun after a failure.

A table instance sees the versions that existed at first use, plus its own writes. Concurrent writers are not supported.
"""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tallymine.plans.bounds import fits_broadcast, split_by_bloom_filter
from tallymine.plans.layout import repartition_packed
from tallymine.sources import filesystem

MIN_CHANGES_PER_SNAPSHOT = 16

_LABEL_PATTERN = r"[A-Za-z0-9_-]+"
# Sequence number, kind, label, attempt ID and, for keyed tables, the number of buckets.
_VERSION_NAME_PATTERN = re.compile(
    rf"(\d{{10}})\.(changes|snapshot)\.({_LABEL_PATTERN})\.[0-9a-f]+(?:\.(\d+))?"
)


class _Version(NamedTuple):
    path: str
    number: int
    kind: str
    label: str
    n_parts: int


class VersionedTable:
    """A versioned table that supports labelled append and replace operations."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._schema: StructType | None = None

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        return {version.label for version in self._versions}

    def has(self, label: str) -> bool:
        """Return whether a write with this ``label`` has been committed."""
        return label in self.labels()

    def exists(self, before: str | None = None) -> bool:
        """Return whether any write has been committed, optionally only counting those preceding the label ``before``."""
        return bool(self._versions) and self._versions[0].label != before

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` to the table."""
        if not self.has(label):
            self._write(rows, "changes", label)

    def replace(self, rows: DataFrame, label: str) -> None:
        """Replace the table's contents with ``rows``."""
        if not self.has(label):
            self._write(rows, "snapshot", label)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table, or its state just before the write labelled ``before``."""
        return self._scan(self._live_versions(before))

    def written(self, label: str) -> DataFrame:
        """Read only the rows of the committed write with this ``label``."""
        return self._scan(
            [next(version for version in self._versions if version.label == label)]
        )

    @cached_property
    def _versions(self) -> list[_Version]:
        """The committed versions, oldest first.

        A sequence number with a single attempt and a successor must have committed, so its marker is not checked.
        """
        dir_names = filter(
            _VERSION_NAME_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, self.folder),
        )
        attempts = list(map(self._describe, dir_names))
        attempt_counts = Counter(attempt.number for attempt in attempts)

        def is_committed(attempt: _Version) -> bool:
            is_commit_implied = (
                attempt_counts[attempt.number] == 1
                and attempt.number + 1 in attempt_counts
            )
            return is_commit_implied or filesystem.exists(
                self.spark, f"{attempt.path}/_SUCCESS"
            )

        return list(filter(is_committed, attempts))

    def _describe(self, name: str) -> _Version:
        version_number, kind, label, n_parts = _VERSION_NAME_PATTERN.fullmatch(
            name
        ).groups()
        return _Version(
            f"{self.folder}/{name}", int(version_number), kind, label, int(n_parts or 0)
        )

    def _write(self, rows: DataFrame, kind: str, label: str, suffix: str = "") -> None:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold only letters, digits, '-' and '_': {label!r}"
            )
        previous_versions = self._versions
        version_number = previous_versions[-1].number + 1 if previous_versions else 0
        dir_name = f"{version_number:010d}.{kind}.{label}.{uuid4().hex[:8]}{suffix}"
        # Invalidate the cache: if the write is interrupted, only the file system can show whether it committed.
        del self._versions
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(f"{self.folder}/{dir_name}")
        self._versions, self._schema = [
            *previous_versions,
            self._describe(dir_name),
        ], rows.schema

    def _live_versions(self, before: str | None = None) -> list[_Version]:
        """Return the latest snapshot and all subsequent changes, oldest first."""
        versions = list(
            takewhile(lambda version: version.label != before, self._versions)
        )
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        return versions[
            max(
                (i for i, version in enumerate(versions) if version.kind == "snapshot"),
                default=0,
            ) :
        ]

    def _scan(self, versions: Sequence[_Version], file_glob: str = "*") -> DataFrame:
        paths = [filesystem.literal(version.path) for version in versions]
        self._schema = self._schema or self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self._schema).parquet(
            *paths, pathGlobFilter=file_glob
        )


class KeyedTable(VersionedTable):
    """A versioned table with upsert semantics: reads return the latest row for each key. Keys must not be null.

    Each write is hash-partitioned by key into ``n_parts`` bucket files, so a lookup reads only the buckets that
    contain its keys. The default is one bucket per cluster core, and the bucket count may change between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        n_parts: int | None = None,
    ):
        super().__init__(spark, folder)
        self.keys = list(keys)
        self.n_parts = n_parts or spark.sparkContext.defaultParallelism

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Update rows with matching keys and insert rows with new keys.

        Only ``rows`` are written. The table is compacted into a new snapshot once the changes outgrow the previous
        one, which keeps read cost proportional to the table size and total write cost proportional to the changes.
        """
        if not self.has(label):
            self._write_parts(rows, "changes", label)
            base_version, *change_versions = self._live_versions()
            if change_versions and len(change_versions) % MIN_CHANGES_PER_SNAPSHOT == 0:
                base_bytes, *change_bytes = (
                    filesystem.get_size_bytes(self.spark, version.path)
                    for version in (base_version, *change_versions)
                )
                if sum(change_bytes) >= base_bytes:
                    self._write_parts(self.read(), "snapshot", label)

    def read(
        self, before: str | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state just before the write labelled ``before``.

        If ``among`` is given, return only the rows whose keys appear in it.
        """
        base_version, *change_versions = versions = self._live_versions(before)
        file_glob = self._files_with(among, versions)
        filter_by_keys = self._restriction(among)
        if not change_versions:
            return filter_by_keys(self._scan([base_version], file_glob))
        # A version's directory name starts with its sequence number.
        version_number = substring_index(
            substring_index("_metadata.file_path", "/", -2), ".", 1
        ).cast("int")
        change_order = when(
            version_number > base_version.number,
            struct(version_number, "_metadata.row_index"),
        )
        if among is not None:
            return self._latest(
                filter_by_keys(
                    self._scan(versions, file_glob).withColumn("_change", change_order)
                )
            )
        base_df = self._scan([base_version])
        changes_df = self._scan(change_versions).withColumn("_change", change_order)
        if not _has_array_columns(base_df):
            return self._overlay(base_df, changes_df)
        # Rows with array columns are much larger than their keys, so shuffle only those whose key may be duplicated.
        grouped_keys = (
            base_df.select(*self.keys)
            .union(changes_df.select(*self.keys))
            .groupBy(*self.keys)
        )
        duplicate_keys = (
            grouped_keys.agg(count("*").alias("_n_rows"))
            .filter(col("_n_rows") > 1)
            .drop("_n_rows")
        )
        (matched_df, unchanged_df), (updates_df, inserts_df) = split_by_bloom_filter(
            base_df, duplicate_keys
        ), split_by_bloom_filter(changes_df, duplicate_keys)
        return (
            self._overlay(matched_df, updates_df)
            .unionByName(unchanged_df)
            .unionByName(inserts_df.drop("_change"))
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        """Keep the row with the highest ``_change`` for each key.

        Rows from the base version have a null ``_change`` and are kept only if their key has no later change.
        """
        is_latest = col("_change").eqNullSafe(
            F.max("_change").over(Window.partitionBy(*self.keys))
        )
        return (
            rows.withColumn("_is_latest", is_latest)
            .filter("_is_latest")
            .drop("_change", "_is_latest")
        )

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge ``changes_df`` into ``base_df``.

        The changes are scanned twice so that a large base does not need to be shuffled when they are small.
        """
        return self._latest(changes_df).unionByName(
            base_df.join(changes_df, self.keys, "left_anti")
        )

    def _part(self, n_parts: int) -> Column:
        return pmod(F.hash(*self.keys), lit(n_parts))

    def _write_parts(self, rows: DataFrame, kind: str, label: str) -> None:
        bucket_id = self._part(self.n_parts)
        # After an aggregation on the same keys, Spark would skip a plain ``repartition`` and then coalesce partitions.
        bucketed_df = (
            repartition_packed(rows, self.n_parts, bucket_id)
            if _has_array_columns(rows)
            else rows.repartitionById(self.n_parts, bucket_id)
        )
        self._write(bucketed_df, kind, label, f".{self.n_parts}")

    def _files_with(self, among: DataFrame | None, versions: Sequence[_Version]) -> str:
        """Build a glob matching the files that may contain the keys in ``among``.

        As with Spark bucketing, each file name includes its partition ID.
        """
        bucket_counts = {version.n_parts for version in versions}
        if among is None or 0 in bucket_counts:
            return "*"
        bucket_ids = explode(array(*map(self._part, bucket_counts)))
        return (
            "part-{"
            + ",".join(
                f"{bucket_id:05d}"
                for (bucket_id,) in among.select(bucket_ids).distinct().collect()
            )
            + "}-*"
        )

    def _restriction(self, among: DataFrame | None) -> Callable[[DataFrame], DataFrame]:
        """Return a function that filters rows to the keys in ``among`` without shuffling the whole table.

        It uses a broadcast semi join, or prefilters with a Bloom filter if there are too many keys to broadcast.
        """
        if among is None:
            return lambda df: df
        keys_df = among.select(*self.keys)
        if fits_broadcast(keys_df):
            return lambda df: df.join(broadcast(keys_df), self.keys, "left_semi")
        return lambda df: split_by_bloom_filter(df, keys_df)[0].join(
            keys_df, self.keys, "left_semi"
        )


def _has_array_columns(rows: DataFrame) -> bool:
    return any(isinstance(field.dataType, ArrayType) for field in rows.schema)
