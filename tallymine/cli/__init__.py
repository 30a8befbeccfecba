"""The ``tallymine`` CLI, with one subcommand per job that reads input paths and writes to an output path."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import PySparkException

from tallymine.cli import baskets, models, reports, streams, words
from tallymine.plans.scratch import scratch_scope
from tallymine.session import session_builder


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        prog="tallymine", description="Text statistics and data mining on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (words, baskets, models, streams, reports):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. The exit status is 0 on success, 1 on failure and 2 for invalid arguments."""
    args = build_parser().parse_args(argv)
    spark = session_builder(f"tallymine {args.command}").getOrCreate()
    try:
        with scratch_scope():
            args.run(spark, args)
    except (OSError, ValueError, PySparkException) as error:
        print(f"tallymine {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
