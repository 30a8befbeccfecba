"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage consumes the previous stage's output, and all but the last preserve the schema.
``sf_dir`` contains ``documents.parquet`` and ``benchmark.parquet``. See the operators' docstrings for edge-case
handling; every stage returns an empty table for empty input and passes extra columns through unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallymine.llm.bpe import Vocabulary, encode_documents
from tallymine.llm.decontamination import drop_contaminated
from tallymine.llm.frames import settle
from tallymine.llm.line_dedup import remove_repeated_lines
from tallymine.llm.quality import drop_low_quality
from tallymine.llm.queries import BYTE_RANKS_FILE, get_tokenizer_path
from tallymine.llm.simhash import drop_near_duplicates
from tallymine.plans.scratch import new_scratch_path, scratch_scope
from tallymine.session import session_builder
from tallymine.sources.filesystem import require_path_absent
from tallymine.sources.tables import read_table_repartitioned, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or an outlier for its language and source."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left empty as a result.

    ``n_chars`` is recomputed, and is null for null text.
    """
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Documents with null text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the byte-level BPE ``ids`` for each row. Null text produces no ids."""
    return encode_documents(docs, Vocabulary.load(get_tokenizer_path(BYTE_RANKS_FILE)))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents, write the result to a new Parquet table at ``output`` and return it.

    ``output`` defaults to a scratch path. Each stage's result is materialized and read back, so losing an executor
    does not trigger recomputation of earlier stages.
    """
    output = output or new_scratch_path(spark, "encoded")
    require_path_absent(spark, output)
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_scope():
        docs = read_table_repartitioned(spark, sf_dir, "documents")
        for stage in cleaning_stages:
            docs = settle(stage(spark, docs, sf_dir))
        return settle(final_stage(spark, docs, sf_dir), output)


def main() -> None:
    """Run the pipeline with the input and output paths given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the Parquet table to write, which must not exist"
    )
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.tables, args.output)


if __name__ == "__main__":
    main()
