"""Streaming word counts over the ``line_text`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymine.functions.columns import utc_date
from tallymine.functions.tokens import NORMALIZED, Tokenizer
from tallymine.operators.vocabulary import rank_top_words_per_group
from tallymine.operators.words import count_words
from tallymine.sources.stored import KeyedTable, VersionedTable
from tallymine.streaming.job import StreamJob, build_upsert_job


def build_word_counts_job(
    lines: DataFrame,
    output_dir: str,
    tokenizer: Tokenizer = NORMALIZED,
    stop_words: DataFrame | None = None,
) -> StreamJob:
    """Build a job that maintains a running ``count`` per ``word`` in the ``counts`` table."""
    counts_table = KeyedTable(lines.sparkSession, f"{output_dir}/counts", ["word"])
    return build_upsert_job(
        count_words(lines, "line_text", tokenizer, stop_words), output_dir, counts_table
    )


def build_daily_top_words_job(
    lines: DataFrame,
    output_dir: str,
    limit: int = 10,
    tokenizer: Tokenizer = NORMALIZED,
    stop_words: DataFrame | None = None,
) -> StreamJob:
    """Build a job that maintains daily word ``counts`` and, as its result, each day's top words in ``leaders``.

    Lines are grouped by ``written_on``, the UTC date of ``written_at``; lines with a null timestamp are skipped.
    No watermark is set, since it would drop late data. Counts only increase, so a day's new top words must come
    from its previous top words or the current batch, and ranking never has to scan the historical counts.
    """
    key_columns = ["written_on", "word"]
    counts_table = KeyedTable(lines.sparkSession, f"{output_dir}/counts", key_columns)
    top_words_table = VersionedTable(lines.sparkSession, f"{output_dir}/leaders")

    def update_top_words(batch_label: str) -> None:
        candidates = counts_table.written(batch_label)
        if top_words_table.exists():
            candidates = candidates.unionByName(top_words_table.read().drop("place"))
            candidates = candidates.groupBy(*key_columns).agg(
                F.max("count").alias("count")
            )
        top_words_table.replace(
            rank_top_words_per_group(candidates, "written_on", limit), batch_label
        )

    dated_lines = lines.withColumn("written_on", utc_date(col("written_at"))).filter(
        col("written_at").isNotNull()
    )
    daily_counts = count_words(
        dated_lines, "line_text", tokenizer, stop_words, by=["written_on"]
    )
    return build_upsert_job(
        daily_counts,
        output_dir,
        counts_table,
        then=update_top_words,
        result=top_words_table.read,
    )
