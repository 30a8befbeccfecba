"""Reports that each run one operator over ``documents.parquet`` and summarize its output per document.

Vocabularies are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    crc32,
    format_string,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tallymine.llm.bpe import Vocabulary, encode_documents
from tallymine.llm.decontamination import find_contamination
from tallymine.llm.licenses import scan_licenses
from tallymine.llm.line_dedup import find_repeated_lines
from tallymine.llm.quality import evaluate_quality
from tallymine.llm.repeats import remove_repeats
from tallymine.llm.simhash import find_near_duplicates
from tallymine.llm.token_counts import UnigramModel, count_tokens
from tallymine.llm.token_files import Encoding, read_token_files, write_token_files
from tallymine.plans.scratch import new_scratch_path
from tallymine.sources.tables import read_table_repartitioned, read_table

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table_repartitioned(spark, sf_dir, "documents")


def _array_size(col_name: str) -> Column:
    return size(col_name).cast("bigint")


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded bytes."""
    vocabulary = Vocabulary.load(get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    encoded = encode_documents(
        _read_documents(spark, sf_dir), vocabulary, packed=True, round_trip=True
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def token_file_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset, length and checksum."""
    encoding = Encoding.load(
        get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    path = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, sf_dir, "documents"), path, encoding)
    stored = read_token_files(spark, path, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes, and summarize the removed and retained bytes per document."""
    return remove_repeats(_read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and the benchmark items they match."""
    contamination = find_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    return evaluate_quality(_read_documents(spark, sf_dir)).drop(
        "n_lines", "n_stutters"
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the licenses whose notices appear in each document, with the highest containment score."""
    return scan_licenses(_read_documents(spark, sf_dir)).select(
        "doc_id",
        _array_size("matches").alias("n_licenses"),
        array_join("matches.license", ",").alias("licenses"),
        array_max("matches.containment").alias("containment"),
    )


def line_chunk_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and return each document's remaining text."""
    deduplicated = find_repeated_lines(read_table(spark, sf_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        _array_size("removed_lines").alias("n_removed_lines"),
        "text",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(_read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def unigram_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and tokens, using a unigram model over a SentencePiece vocabulary."""
    model = UnigramModel.load(
        get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir), ranked=True
    )
    return count_tokens(_read_documents(spark, sf_dir), model)
