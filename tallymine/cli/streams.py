"""Streaming subcommands that watch a directory and ingest each new file once."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallymine.cli import options
from tallymine.cli.options import (
    ORDER_FILES_HELP,
    PRODUCT_FILES_HELP,
    RECORD_FILES_HELP,
    add_command,
)
from tallymine.functions.tokens import TOKENIZERS
from tallymine.jobs.clustering import DEFAULT_K
from tallymine.jobs.market_basket import DEFAULT_SETTINGS, read_products
from tallymine.sources.delimited import read_csv
from tallymine.streaming import baskets, classification, clustering, words
from tallymine.streaming.job import StreamJob


def _create_stream_reader(spark: SparkSession, args: Namespace) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=args.files_per_batch
    )


def _read_text_stream(spark: SparkSession, args: Namespace, column: str) -> DataFrame:
    return (
        _create_stream_reader(spark, args)
        .text(args.source)
        .withColumnRenamed("value", column)
    )


def _read_csv_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a CSV stream. Streaming sources need a schema up front, so it is taken from the existing files' header."""
    csv_format = options.get_csv_format(args)
    return (
        _create_stream_reader(spark, args)
        .options(**csv_format.options())
        .csv(args.source, read_csv(spark, args.source, csv_format).schema)
    )


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.follow(args.every).awaitTermination()
    else:
        job.catch_up()


def watch_words(spark: SparkSession, args: Namespace) -> None:
    """Keep word counts current as text files arrive."""
    lines = _read_text_stream(spark, args, "line_text")
    stop_words = options.stop_words(spark, args)
    _run_streaming_job(
        words.build_word_counts_job(
            lines, args.store, TOKENIZERS[args.tokenizer], stop_words
        ),
        args,
    )


def watch_daily_words(spark: SparkSession, args: Namespace) -> None:
    """Keep each day's most frequent words current as dated lines arrive."""
    lines = (
        _create_stream_reader(spark, args)
        .schema("line_text string, written_at timestamp")
        .parquet(args.source)
    )
    stop_words = options.stop_words(spark, args)
    _run_streaming_job(
        words.build_daily_top_words_job(
            lines, args.store, args.top, TOKENIZERS[args.tokenizer], stop_words
        ),
        args,
    )


def watch_baskets(spark: SparkSession, args: Namespace) -> None:
    """Keep baskets current as order lines arrive."""
    products = read_products(spark, args.products, options.get_csv_format(args))
    _run_streaming_job(
        baskets.build_baskets_job(_read_csv_stream(spark, args), products, args.store),
        args,
    )


def watch_rules(spark: SparkSession, args: Namespace) -> None:
    """Keep baskets and the rules between pairs of products current as order lines arrive."""
    products = read_products(spark, args.products, options.get_csv_format(args))
    _run_streaming_job(
        baskets.build_pair_rules_job(
            _read_csv_stream(spark, args), products, args.store, *args.thresholds
        ),
        args,
    )


def watch_scores(spark: SparkSession, args: Namespace) -> None:
    """Classify rows with a saved classifier as they arrive."""
    _run_streaming_job(
        classification.predictions(
            _read_csv_stream(spark, args), args.model, args.store
        ),
        args,
    )


def watch_ranges(spark: SparkSession, args: Namespace) -> None:
    """Keep each species' regions current as records arrive."""
    _run_streaming_job(
        clustering.build_species_ranges_job(
            _read_text_stream(spark, args, "record_text"), args.store
        ),
        args,
    )


def watch_clusters(spark: SparkSession, args: Namespace) -> None:
    """Keep species ranges and their k-means clusters current as records arrive."""
    _run_streaming_job(
        clustering.build_species_clusters_job(
            _read_text_stream(spark, args, "record_text"), args.store, args.k
        ),
        args,
    )


def _add_stream_command(subparsers, run, **input_args: str) -> ArgumentParser:
    parser = add_command(
        subparsers,
        run,
        **input_args,
        store="the folder that keeps the job's progress and tables",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '1 minute'; default: stop when done",
    )
    parser.add_argument(
        "--files-per-batch", type=int, default=10_000, help="default: %(default)s"
    )
    return parser


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    options.add_word_options(
        _add_stream_command(
            subparsers, watch_words, source="a folder of UTF-8 text files"
        )
    )

    parser = _add_stream_command(
        subparsers,
        watch_daily_words,
        source="Parquet files with line_text and written_at",
    )
    options.add_word_options(parser)
    parser.add_argument(
        "--top",
        type=int,
        default=10,
        help="how many words per day; default: %(default)s",
    )

    options.add_csv_options(
        _add_stream_command(
            subparsers,
            watch_baskets,
            source=ORDER_FILES_HELP,
            products=PRODUCT_FILES_HELP,
        )
    )

    parser = _add_stream_command(
        subparsers, watch_rules, source=ORDER_FILES_HELP, products=PRODUCT_FILES_HELP
    )
    options.add_csv_options(parser)
    parser.add_argument(
        "--thresholds",
        nargs=2,
        type=float,
        default=DEFAULT_SETTINGS[-1],
        metavar=("SUPPORT", "CONFIDENCE"),
    )

    parser = _add_stream_command(
        subparsers,
        watch_scores,
        source="CSV files with a header",
        model="a folder written by train",
    )
    options.add_csv_options(parser)

    _add_stream_command(subparsers, watch_ranges, source=RECORD_FILES_HELP)

    parser = _add_stream_command(subparsers, watch_clusters, source=RECORD_FILES_HELP)
    parser.add_argument(
        "-k",
        type=int,
        default=DEFAULT_K,
        help="how many clusters; default: %(default)s",
    )
