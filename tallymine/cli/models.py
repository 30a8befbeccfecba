"""Subcommands for table import, classification and clustering."""

from argparse import ArgumentParser, Namespace
from typing import get_args

from pyspark.sql import SparkSession

from tallymine.cli import options
from tallymine.cli.options import OUTPUT_DIR_HELP, RECORD_FILES_HELP, add_command
from tallymine.jobs import classification, clustering, importing
from tallymine.jobs.classification import LabelledTable
from tallymine.operators.classifiers import RANDOM_FOREST, LearnerConfig
from tallymine.operators.encoding import FeatureStyle
from tallymine.operators.profiling import describe_numbers
from tallymine.sources.delimited import read_csv
from tallymine.sources.tables import read_parquet

_TABLE_FILES_HELP = "CSV files with a header"


def _read_labelled_table(spark: SparkSession, args: Namespace) -> LabelledTable:
    return LabelledTable.from_csv(
        spark,
        args.source,
        args.key,
        args.label,
        args.ignore,
        options.get_csv_format(args),
    )


def import_csv(spark: SparkSession, args: Namespace) -> None:
    """Infer the column types of CSV files and store them as a Parquet table."""
    schema_df = importing.import_csv(
        spark, args.source, args.output, options.get_csv_format(args)
    )
    schema_df.orderBy("ordinal").show(
        len(read_parquet(spark, args.output).columns), truncate=False
    )


def compare_models(spark: SparkSession, args: Namespace) -> None:
    """Train a decision tree and a random forest and compare them on held-out rows."""
    metrics = classification.compare_models(
        _read_labelled_table(spark, args), args.features, args.output
    )
    metrics.select("model", "accuracy", "f1").distinct().show()


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier on all labelled rows and save it with its encoders."""
    learner_config = LearnerConfig("model", args.trees, args.max_depth)
    classification.train_and_save(
        _read_labelled_table(spark, args), args.features, learner_config, args.model
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Classify every row with a saved classifier."""
    classification.score_table(
        read_csv(spark, args.source, options.get_csv_format(args)),
        args.model,
        args.output,
    )


def cluster_species(spark: SparkSession, args: Namespace) -> None:
    """Save the presence matrix of species records, cluster the species and score the clustering."""
    records = clustering.read_species_records(spark, args.source)
    clustering.cluster_species(records, args.output, args.k, args.seed, args.header)
    read_parquet(spark, f"{args.output}/summary").show()


def sweep_clusters(spark: SparkSession, args: Namespace) -> None:
    """Cluster the species for several k and give each clustering its silhouette."""
    clustering.sweep_cluster_counts(
        clustering.read_species_records(spark, args.source),
        args.output,
        args.k,
        args.seed,
    )
    read_parquet(spark, f"{args.output}/summary").orderBy("k").show(len(args.k))


def cluster_rows(spark: SparkSession, args: Namespace) -> None:
    """Cluster the rows of a Parquet table by numeric columns, and save the centres."""
    clustering.cluster_measurements(
        read_parquet(spark, args.source), args.columns, args.output, args.k, args.seed
    )
    read_parquet(spark, f"{args.output}/centres").orderBy("cluster").show(args.k)


def describe(spark: SparkSession, args: Namespace) -> None:
    """Summarize every numeric column of a Parquet table."""
    df = read_parquet(spark, args.source)
    describe_numbers(df).show(len(df.columns), truncate=False)


def _add_training_options(parser: ArgumentParser) -> None:
    options.add_csv_options(parser)
    parser.add_argument(
        "--key", help="the column that identifies a row; default: the record number"
    )
    parser.add_argument(
        "--label", help="the class column; default: the first column other than the key"
    )
    parser.add_argument(
        "--ignore",
        metavar="COLUMN",
        action="append",
        default=[],
        help="no feature; may be repeated",
    )
    parser.add_argument(
        "--features",
        choices=get_args(FeatureStyle),
        default="indexed",
        help="default: %(default)s",
    )


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    options.add_csv_options(
        add_command(
            subparsers, import_csv, source=_TABLE_FILES_HELP, output=OUTPUT_DIR_HELP
        )
    )

    _add_training_options(
        add_command(
            subparsers, compare_models, source=_TABLE_FILES_HELP, output=OUTPUT_DIR_HELP
        )
    )

    parser = add_command(
        subparsers, train, source=_TABLE_FILES_HELP, model=OUTPUT_DIR_HELP
    )
    _add_training_options(parser)
    parser.add_argument(
        "--trees",
        type=int,
        default=RANDOM_FOREST.n_trees,
        help="1 for a decision tree; default: %(default)s",
    )
    parser.add_argument(
        "--max-depth",
        type=int,
        default=RANDOM_FOREST.max_depth,
        help="default: %(default)s",
    )

    parser = add_command(
        subparsers,
        score,
        source=_TABLE_FILES_HELP,
        model="a folder written by train",
        output=OUTPUT_DIR_HELP,
    )
    options.add_csv_options(parser)

    parser = add_command(
        subparsers, cluster_species, source=RECORD_FILES_HELP, output=OUTPUT_DIR_HELP
    )
    parser.add_argument(
        "-k",
        type=int,
        default=clustering.DEFAULT_K,
        help="how many clusters; default: %(default)s",
    )
    parser.add_argument("--seed", type=int, default=0)
    parser.add_argument(
        "--header", action="store_true", help="give the matrix files a header"
    )

    parser = add_command(
        subparsers, sweep_clusters, source=RECORD_FILES_HELP, output=OUTPUT_DIR_HELP
    )
    parser.add_argument(
        "-k",
        type=int,
        nargs="+",
        default=clustering.SWEEP_K_VALUES,
        help="default: %(default)s",
    )
    parser.add_argument("--seed", type=int, default=0)

    parser = add_command(
        subparsers, cluster_rows, source="a Parquet table", output=OUTPUT_DIR_HELP
    )
    parser.add_argument(
        "--columns", nargs="+", required=True, help="the numeric columns to cluster by"
    )
    parser.add_argument(
        "-k",
        type=int,
        default=clustering.DEFAULT_K,
        help="how many clusters; default: %(default)s",
    )
    parser.add_argument("--seed", type=int, default=0)

    add_command(subparsers, describe, source="a Parquet table")
