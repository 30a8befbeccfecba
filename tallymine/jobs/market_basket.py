"""Market basket jobs: mining at multiple thresholds, order line validation, and incremental order ingestion."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    element_at,
    explode,
    lit,
    sequence,
    size,
    when,
)

from tallymine.operators import support
from tallymine.operators.baskets import (
    build_baskets,
    by_order_number,
    with_order_number,
)
from tallymine.operators.itemset_updates import diff_itemsets, update_itemsets
from tallymine.operators.itemsets import (
    Itemsets,
    find_frequent_itemsets,
    compute_min_freq,
)
from tallymine.operators.order_lines import classify_lines, summarize_statuses
from tallymine.operators.revisions import UpsertResult
from tallymine.operators.rules import generate_association_rules
from tallymine.plans.bounds import create_local_dataframe
from tallymine.plans.scratch import materialize, scratch_scope, store
from tallymine.sources.delimited import DEFAULT_CSV_FORMAT, CsvFormat, read_csv
from tallymine.sources.filesystem import require_path_absent
from tallymine.sources.stored import KeyedTable, VersionedTable
from tallymine.sources.tables import read_parquet


class Thresholds(NamedTuple):
    """Minimum support (fraction of baskets) for frequent itemsets and minimum confidence for association rules."""

    min_support: float
    min_confidence: float


#: Support and confidence thresholds, from strict to low enough to yield rules with multi-item antecedents.
DEFAULT_SETTINGS = (
    Thresholds(0.2, 0.2),
    Thresholds(0.1, 0.1),
    Thresholds(0.01, 0.005),
    Thresholds(0.005, 0.001),
)


def read_products(
    spark: SparkSession, path: str, csv_format: CsvFormat = DEFAULT_CSV_FORMAT
) -> DataFrame:
    """Read the product catalogue from CSV with all columns as strings. Product names may contain line breaks."""
    return read_csv(spark, path, replace(csv_format, multiline=True))


def read_order_files(
    spark: SparkSession,
    orders: str,
    products: str,
    csv_format: CsvFormat = DEFAULT_CSV_FORMAT,
) -> tuple[DataFrame, DataFrame]:
    """Read the order lines and the product catalogue from CSV with all columns as strings."""
    return read_csv(spark, orders, csv_format), read_products(
        spark, products, csv_format
    )


@scratch_scope()
def mine_orders(
    order_lines: DataFrame,
    products: DataFrame,
    output: str,
    settings: Sequence[Thresholds] = DEFAULT_SETTINGS,
) -> DataFrame:
    """Mine frequent itemsets and association rules for each setting (numbered from 1), and return a summary.

    Writes the Parquet tables ``baskets`` (sorted by order number), ``itemsets``, ``rules`` and, last, ``summary``
    to the new directory ``output``. Mining runs only once, since stricter settings just filter the results.
    """
    spark = order_lines.sparkSession
    require_path_absent(spark, output)
    # A global sort evaluates its input twice, first to sample range boundaries. Materialize to avoid recomputation.
    baskets = materialize(
        with_order_number(build_baskets(order_lines, products))
    ).orderBy(*by_order_number())
    min_support, min_support_setting = min(
        (s.min_support, setting_id) for setting_id, s in enumerate(settings, 1)
    )
    mined = find_frequent_itemsets(store(baskets, f"{output}/baskets"), min_support)
    support_filters = [
        col("freq") >= compute_min_freq(s.min_support, mined.n_baskets)
        for s in settings
    ]
    confidence_filters = [col("confidence") >= s.min_confidence for s in settings]

    def filter_per_setting(df: DataFrame, *filter_lists: Sequence) -> DataFrame:
        exploded_df = df.select(
            explode(sequence(lit(1), lit(len(settings)))).alias("setting"), "*"
        )
        for filters in filter_lists:
            exploded_df = exploded_df.filter(
                element_at(array(*filters), col("setting"))
            )
        return exploded_df

    itemsets = store(
        filter_per_setting(mined.with_support(), support_filters), f"{output}/itemsets"
    )
    stored_itemsets = replace(
        mined,
        sets=itemsets.filter(col("setting") == min_support_setting).select(
            "items", "freq"
        ),
    )
    rules = store(
        filter_per_setting(
            generate_association_rules(stored_itemsets, 0.0),
            support_filters,
            confidence_filters,
        ),
        f"{output}/rules",
    )
    settings_df = create_local_dataframe(
        spark,
        [
            (setting_id, *setting, mined.n_baskets)
            for setting_id, setting in enumerate(settings, 1)
        ],
        "setting int, min_support double, min_confidence double, n_baskets bigint",
    )
    itemset_counts = itemsets.groupBy("setting").agg(count("*").alias("n_itemsets"))
    rule_counts = rules.groupBy("setting").agg(
        count("*").alias("n_rules"), F.max(size("antecedent")).alias("max_antecedent")
    )
    summary = (
        settings_df.join(itemset_counts, "setting", "left")
        .join(rule_counts, "setting", "left")
        .fillna(0)
    )
    return store(
        summary.repartition(1).sortWithinPartitions("setting"), f"{output}/summary"
    )


@scratch_scope()
def validate_orders(
    order_lines: DataFrame, products: DataFrame, output: str
) -> DataFrame:
    """Split order lines into accepted and quarantined records, and return line and order counts per status.

    A single write creates the partitions ``outcome=accepted`` and ``outcome=quarantine`` in the new directory
    ``output``, so every line is in exactly one of them, unchanged apart from its added ``status``.
    """
    spark = order_lines.sparkSession
    require_path_absent(spark, output)
    outcome = when(col("status") == "accepted", "accepted").otherwise("quarantine")
    classified_df = classify_lines(order_lines, products).withColumn("outcome", outcome)
    classified_df.write.partitionBy("outcome").parquet(output)
    return summarize_statuses(read_parquet(spark, output, classified_df.schema))


@scratch_scope()
def add_order_delivery(
    baskets: DataFrame, folder: str, delivery: str, min_support: float
) -> DataFrame:
    """Upsert a batch of baskets into ``folder`` and incrementally update the itemsets stored there.

    New items for an existing order are merged into its basket, so the order still counts once. Returns a report of
    the itemsets kept, lost and gained. Idempotent per ``delivery`` name: a rerun changes nothing and returns the
    same report, and a retry after a failure completes the remaining work.
    """
    spark = baskets.sparkSession
    orders_table = KeyedTable(spark, f"{folder}/baskets", ["order_id"])
    table_names = ("items", f"changes-{min_support}", f"itemsets-{min_support}")
    items_table, reports_table, itemsets_table = (
        VersionedTable(spark, f"{folder}/{name}") for name in table_names
    )
    if (
        pending_deliveries := orders_table.labels()
        - itemsets_table.labels()
        - {delivery}
    ):
        raise ValueError(
            f"deliveries that were not mined at support {min_support}: {sorted(pending_deliveries)}"
        )
    if not reports_table.has(delivery):
        upsert_result = UpsertResult.merge(
            orders_table, baskets.select("order_id", "items"), delivery
        )
        item_counts = upsert_result.carry_into(
            items_table, support.count_items_and_baskets
        )
        if itemsets_table.exists():
            old_itemsets = Itemsets(
                itemsets_table.read(),
                support.get_basket_count(items_table.read(before=delivery)),
            )
            new_itemsets = update_itemsets(
                old_itemsets,
                orders_table.read(before=delivery),
                upsert_result.change(),
                item_counts,
                min_support,
            )
        else:
            new_itemsets = find_frequent_itemsets(upsert_result.written, min_support)
            old_itemsets = Itemsets(new_itemsets.sets.limit(0), 0)
        reports_table.replace(
            diff_itemsets(old_itemsets.sets, new_itemsets.sets, upsert_result.change()),
            delivery,
        )
    report = reports_table.written(delivery)
    itemsets_table.replace(
        report.filter(col("status") != "lost").select("items", "freq"), delivery
    )
    return report
