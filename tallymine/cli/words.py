"""Subcommands that count words."""

from argparse import Namespace
from typing import get_args

from pyspark.sql import SparkSession

from tallymine.cli import options
from tallymine.cli.options import OUTPUT_DIR_HELP, TEXT_FILES_HELP, add_command
from tallymine.functions.tokens import TOKENIZERS
from tallymine.jobs import word_count
from tallymine.operators.sketches import estimate_vocabulary_sizes
from tallymine.sources.counts import CountFormat
from tallymine.sources.text import read_lines, read_text_tree


def count_words(spark: SparkSession, args: Namespace) -> None:
    """Count the words of text files."""
    tokenizer = TOKENIZERS[args.tokenizer]
    word_count.count_text_files(
        spark, args.source, args.output, tokenizer, args.stop_words, args.format
    )


def top_word(spark: SparkSession, args: Namespace) -> None:
    """Find the most frequent word of text files."""
    word_count.find_most_frequent_word(spark, args.source, args.output).show(
        truncate=False
    )


def merge_counts(spark: SparkSession, args: Namespace) -> None:
    """Add up the outputs of several counts."""
    word_count.merge_count_files(spark, args.counts, args.output, args.format)


def sketch_words(spark: SparkSession, args: Namespace) -> None:
    """Store a mergeable sketch of each top folder's vocabulary, and estimate the size of the whole one."""
    estimate_vocabulary_sizes(
        word_count.sketch_vocabulary(read_text_tree(spark, args.source), args.output)
    ).show()


def add_text(spark: SparkSession, args: Namespace) -> None:
    """Add the words of newly delivered text to a stored table of counts."""
    lines = read_lines(spark, args.source)
    stop_words = options.stop_words(spark, args)
    word_count.add_text_delivery(
        lines, args.table, args.delivery, TOKENIZERS[args.tokenizer], stop_words
    )


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    parser = add_command(
        subparsers, count_words, source=TEXT_FILES_HELP, output=OUTPUT_DIR_HELP
    )
    options.add_word_options(parser)
    parser.add_argument(
        "--format",
        choices=get_args(CountFormat),
        help="default: depends on the tokenizer",
    )

    add_command(subparsers, top_word, source=TEXT_FILES_HELP, output=OUTPUT_DIR_HELP)

    parser = add_command(subparsers, merge_counts)
    parser.add_argument("counts", nargs="+", help="folders written by count-words")
    parser.add_argument("output", help=OUTPUT_DIR_HELP)
    parser.add_argument(
        "--format",
        choices=get_args(CountFormat),
        default="tsv",
        help="default: %(default)s",
    )

    add_command(
        subparsers, sketch_words, source=TEXT_FILES_HELP, output=OUTPUT_DIR_HELP
    )

    parser = add_command(
        subparsers,
        add_text,
        source=TEXT_FILES_HELP,
        table="the folder that keeps the counts",
    )
    options.add_word_options(parser)
    options.add_delivery_option(parser)
