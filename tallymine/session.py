"""SparkSession helpers. The CLI creates its own session; library code uses the one passed by the caller."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def session_builder(app_name: str = "tallymine") -> SparkSession.Builder:
    """A builder that leaves the master, the resources and ``spark.checkpoint.dir`` to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        # Recording the Python call site of every column expression makes plans on wide tables slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # The JVM does not JIT-compile methods above this size, which Spark would otherwise generate for wide tables.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        # Iterative jobs repeatedly generate the same code, and more of it than the default codegen cache holds.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Per-session class loaders slow down every compilation and are unnecessary in a single-session application.
        .config("spark.sql.artifact.isolation.enabled", "false")
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, skipping any keys already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
