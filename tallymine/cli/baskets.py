"""Subcommands for market basket analysis of order lines."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tallymine.cli import options
from tallymine.cli.options import (
    OUTPUT_DIR_HELP,
    ORDER_FILES_HELP,
    PRODUCT_FILES_HELP,
    add_command,
)
from tallymine.jobs import market_basket
from tallymine.jobs.market_basket import DEFAULT_SETTINGS, Thresholds
from tallymine.operators.baskets import build_baskets


def _read_orders_and_products(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return market_basket.read_order_files(
        spark, args.orders, args.products, options.get_csv_format(args)
    )


def mine_baskets(spark: SparkSession, args: Namespace) -> None:
    """Build baskets and mine their frequent itemsets and association rules."""
    settings = [Thresholds(*pair) for pair in args.thresholds or DEFAULT_SETTINGS]
    market_basket.mine_orders(
        *_read_orders_and_products(spark, args), args.output, settings
    ).show(len(settings))


def check_orders(spark: SparkSession, args: Namespace) -> None:
    """Set aside the order lines that would not reach a basket, each with its reason."""
    market_basket.validate_orders(
        *_read_orders_and_products(spark, args), args.output
    ).show()


def add_orders(spark: SparkSession, args: Namespace) -> None:
    """Bring stored frequent itemsets up to date with newly delivered orders."""
    baskets = build_baskets(*_read_orders_and_products(spark, args))
    changes = market_basket.add_order_delivery(
        baskets, args.store, args.delivery, args.min_support
    )
    changes.groupBy("status").count().show()


def add_commands(subparsers) -> None:
    """Register this module's subcommands."""
    input_args = {"orders": ORDER_FILES_HELP, "products": PRODUCT_FILES_HELP}

    parser = add_command(subparsers, mine_baskets, **input_args, output=OUTPUT_DIR_HELP)
    options.add_csv_options(parser)
    parser.add_argument(
        "--thresholds",
        nargs=2,
        type=float,
        action="append",
        metavar=("SUPPORT", "CONFIDENCE"),
        help="may be repeated; default: four pairs from 0.2 0.2 down to 0.005 0.001",
    )

    options.add_csv_options(
        add_command(subparsers, check_orders, **input_args, output=OUTPUT_DIR_HELP)
    )

    parser = add_command(
        subparsers,
        add_orders,
        **input_args,
        store="the folder that keeps baskets and itemsets"
    )
    options.add_csv_options(parser)
    options.add_delivery_option(parser)
    parser.add_argument(
        "--min-support", type=float, default=0.005, help="default: %(default)s"
    )
