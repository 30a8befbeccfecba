"""Subcommand for running the built-in reports."""

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from tallymine.cli.options import add_command
from tallymine.queries import baskets, classification, clustering, tables, words

REPORTS = {
    name: function
    for module in (words, baskets, classification, clustering, tables)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made report on a folder of Parquet tables."""
    result = REPORTS[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def add_commands(subparsers) -> None:
    """Register the ``report`` subcommand."""
    parser = add_command(subparsers, report)
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "reports:\n" + "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in REPORTS.items()
    )
    parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of the reports below"
    )
    parser.add_argument(
        "tables", help="the folder that holds the tables as <name>.parquet"
    )
    parser.add_argument(
        "--output",
        help="a new Parquet table for the result; default: show its first rows",
    )
