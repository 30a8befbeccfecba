"""Command-line arguments shared across subcommands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymine.functions.tokens import BOUNDARY, NORMALIZED, TOKENIZERS
from tallymine.sources.delimited import CsvFormat
from tallymine.sources.text import read_stop_words

OUTPUT_DIR_HELP = "the folder to write, which must not exist"
TEXT_FILES_HELP = "a UTF-8 text file, or a folder tree of them"
ORDER_FILES_HELP = "CSV files with the columns order_id and product_id"
PRODUCT_FILES_HELP = "CSV files with the columns product_id and product_name"
RECORD_FILES_HELP = "headerless files of species,region,region,... records"


def add_command(
    subparsers, run: Callable[[SparkSession, Namespace], None], **path_args: str
) -> ArgumentParser:
    """Register ``run`` as a subcommand and return its parser.

    The subcommand's name and help text come from the function's name and docstring. ``path_args`` maps each
    positional argument to its help text.
    """
    parser = subparsers.add_parser(
        run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
    )
    parser.set_defaults(run=run)
    for name, help_text in path_args.items():
        parser.add_argument(name, help=help_text)
    return parser


def add_word_options(parser: ArgumentParser) -> None:
    """Add the ``--tokenizer``, ``--case-sensitive`` and ``--stop-words`` options."""
    tokenizer_group = parser.add_mutually_exclusive_group()
    tokenizer_group.add_argument(
        "--tokenizer",
        choices=TOKENIZERS,
        default=NORMALIZED.name,
        help="default: %(default)s",
    )
    tokenizer_group.add_argument(
        "--case-sensitive",
        dest="tokenizer",
        action="store_const",
        const=BOUNDARY.name,
        help="keep case and count punctuation too; short for --tokenizer boundary",
    )
    parser.add_argument(
        "--stop-words",
        metavar="FILE",
        action="append",
        default=[],
        help="tokens to leave out; may be repeated",
    )


def stop_words(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Read all ``--stop-words`` files, or return None if none were given."""
    return read_stop_words(spark, args.stop_words) if args.stop_words else None


def add_csv_options(parser: ArgumentParser) -> None:
    """Add the ``--delimiter`` and ``--multiline`` options."""
    parser.add_argument(
        "--delimiter", default=",", help="what separates fields; default: a comma"
    )
    parser.add_argument(
        "--multiline", action="store_true", help="quoted values may hold line breaks"
    )


def get_csv_format(args: Namespace) -> CsvFormat:
    """Build a ``CsvFormat`` from the options registered by ``add_csv_options``."""
    return CsvFormat(delimiter=args.delimiter, multiline=args.multiline)


def add_delivery_option(parser: ArgumentParser) -> None:
    """Add the ``--delivery`` option, the idempotency key for an incremental load."""
    parser.add_argument(
        "--delivery",
        required=True,
        help="a name for this input; it is applied only once",
    )
