"""Start, resume and read streaming jobs, and build their append, foreachBatch and upsert sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymine.plans.scratch import scratch_scope
from tallymine.session import is_local, unless_configured
from tallymine.sources.stored import KeyedTable
from tallymine.sources.tables import read_parquet

# Late data is always accepted, so state is never evicted. RocksDB keeps state on disk instead of the heap,
# and changelog checkpointing keeps the commit cost proportional to the batch size.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``result`` callable that reads the output written so far."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, then stop and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def follow(self, interval: str) -> StreamingQuery:
        """Start a long-running query with a processing-time trigger ``interval`` such as ``"1 minute"``."""
        return self._start(processingTime=interval)

    def _start(self, **trigger_options) -> StreamingQuery:
        config = dict(STATE_STORE_CONFIG)
        if is_local(self.spark):
            # Spark does not coalesce small streaming partitions, so it would open 200 state stores on one machine.
            config["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        # A query copies the session config when it starts.
        with unless_configured(self.spark, config):
            return (
                self.writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger_options)
                .start()
            )


def build_append_job(
    stream_df: DataFrame, output_dir: str, table_name: str
) -> StreamJob:
    """Build a job that appends each row exactly once to the Parquet table ``<output_dir>/<table_name>``."""
    spark = stream_df.sparkSession
    path = f"{output_dir}/{table_name}"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, output_dir, writer, lambda: read_parquet(spark, path, stream_df.schema)
    )


def build_foreach_batch_job(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, str], None],
    result: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that calls ``process_batch`` with each micro-batch's new or updated rows and its label.

    An interrupted batch is replayed with the same label.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, f"batch-{batch_id}")

    return StreamJob(
        stream_df.sparkSession,
        output_dir,
        stream_df.writeStream.outputMode("update").foreachBatch(run_batch),
        result,
    )


def build_upsert_job(
    aggregated_df: DataFrame,
    output_dir: str,
    table: KeyedTable,
    then: Callable[[str], None] | None = None,
    result: Callable[[], DataFrame] | None = None,
) -> StreamJob:
    """Build a job that upserts each micro-batch's updated rows of a streaming aggregation into ``table``.

    ``then`` is called with the batch label after the upsert, to refresh derived tables. ``result`` defaults
    to reading ``table``.
    """

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        if table.has(batch_label):
            # The rows are already written, but Spark only updates its state store if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_label)
        if then:
            then(batch_label)

    return build_foreach_batch_job(
        aggregated_df, output_dir, upsert_batch, result or table.read
    )
