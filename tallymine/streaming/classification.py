"""Streaming classification with a saved model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallymine.operators.classifiers import Classifier, predict
from tallymine.streaming.job import StreamJob, build_append_job


def predictions(
    stream_df: DataFrame,
    model_dir: str,
    output_dir: str,
    keep_columns: Sequence[str] | None = None,
) -> StreamJob:
    """Build a job that appends each row's ``keep_columns`` (default: all) and prediction to ``predictions``.

    The encoder is saved with the model, so identical features get the same class across batches and runs.
    """
    return build_append_job(
        predict(
            Classifier.load(stream_df.sparkSession, model_dir), stream_df, keep_columns
        ),
        output_dir,
        "predictions",
    )
