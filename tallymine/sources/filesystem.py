"""Path operations on any Hadoop-compatible file system, using Spark's Hadoop client."""

import re
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_SMALL_LISTING_THRESHOLD = 100


@dataclass(frozen=True)
class FileEntry:
    """A file or directory returned by a listing."""

    path: str
    is_folder: bool
    system: JavaObject = field(compare=False)

    @property
    def name(self) -> str:
        """The final component of the path."""
        return self.path.rpartition("/")[2]


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists, so that a job fails before computing its output."""
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def _entries(system: JavaObject, statuses: JavaObject) -> list[FileEntry]:
    return [
        FileEntry(status.getPath().toString(), status.isDirectory(), system)
        for status in statuses
    ]


def resolve_glob(spark: SparkSession, path: str) -> list[FileEntry]:
    """Return the entry at ``path`` if it exists, otherwise its glob matches.

    Like Spark's readers, raise ``AnalysisException`` if nothing matches.
    """
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    statuses = (
        [fs.getFileStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else fs.globStatus(hadoop_path)
    )
    if not statuses:
        raise AnalysisException(f"[PATH_NOT_FOUND] Path does not exist: {path}")
    return _entries(fs, statuses)


def list_children(spark: SparkSession, folder: FileEntry) -> list[FileEntry]:
    """List the files and directories directly under ``folder``."""
    hadoop_path = _hadoop_path(spark, folder.path)
    statuses = folder.system.listStatus(hadoop_path)
    if (
        len(statuses) <= _SMALL_LISTING_THRESHOLD
        or folder.system.getContentSummary(hadoop_path).getDirectoryCount() > 1
    ):
        return _entries(folder.system, statuses)
    # All entries are files, so fetch their paths from the JVM as one string to avoid several Py4J calls per file.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [FileEntry(path, False, folder.system) for path in joined_paths.split("\0")]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Stream the file at ``source`` to ``target``, which must not already exist."""
    (source_fs, source_path), (target_fs, target_path) = get_filesystem_and_path(
        spark, source
    ), get_filesystem_and_path(spark, target)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    delete_source = False
    overwrite = False
    file_util.copy(
        source_fs,
        source_path,
        target_fs,
        target_path,
        delete_source,
        overwrite,
        source_fs.getConf(),
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory tree at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_uri(spark: SparkSession, path: str) -> str:
    """Return the percent-encoded URI of an existing ``path``, as Spark reports it in ``_metadata.file_path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return (
        _hadoop_path(spark, fs.getFileStatus(hadoop_path).getPath().toString())
        .toUri()
        .toString()
    )


def get_folder_uri(spark: SparkSession, path: str) -> str:
    """Return ``get_file_uri`` of the directory ``path`` (or of its parent, for a file) with a trailing slash."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    uri = get_file_uri(spark, path).rstrip("/")
    return (
        uri if fs.getFileStatus(hadoop_path).isDirectory() else uri.rpartition("/")[0]
    ) + "/"
