"""Association rules with an itemset as the antecedent and a single item as the consequent."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    sort_array,
    substr,
    transform,
)

from tallymine.functions import kernels
from tallymine.functions.columns import conditions_sql, named
from tallymine.operators import support
from tallymine.operators.item_codes import ItemCodes
from tallymine.operators.itemsets import (
    RAREST_FIRST,
    Itemsets,
    compute_min_freq,
    search_levelwise,
)
from tallymine.operators.pairs import generate_candidate_pairs
from tallymine.plans.concurrency import union_all
from tallymine.plans.ranking import top_n_per_group
from tallymine.plans.scratch import materialize


def generate_association_rules(itemsets: Itemsets, min_confidence: float) -> DataFrame:
    """Return ``antecedent``, ``consequent``, ``freq``, ``confidence``, ``lift`` and ``support`` for each rule.

    Confidence is the fraction of baskets with the antecedent that also contain the consequent. Lift is confidence
    divided by the consequent's support, so 1 means no association. The baskets are not scanned again.
    """
    candidates = (
        itemsets.sets.filter(F.size("items") > 1)
        .withColumn("consequent", explode("items"))
        .select(
            array_remove("items", col("consequent")).alias("antecedent"),
            "consequent",
            "freq",
        )
    )
    antecedents = itemsets.sets.select(
        col("items").alias("antecedent"), col("freq").alias("antecedent_freq")
    )
    consequents = itemsets.singles().withColumnRenamed("item", "consequent")
    confidence = col("freq") / col("antecedent_freq")
    return (
        candidates.join(antecedents, "antecedent")
        .join(consequents, "consequent")
        .filter(confidence >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            "freq",
            confidence.alias("confidence"),
            (confidence / (col("item_freq") / itemsets.n_baskets)).alias("lift"),
            (col("freq") / itemsets.n_baskets).alias("support"),
        )
    )


def find_productive_rules(itemsets: Itemsets, min_confidence: float) -> DataFrame:
    """Return rules whose confidence exceeds ``simpler_confidence``, the maximum over proper subsets of the antecedent.

    This includes the empty subset, whose confidence is the consequent's support. The running maximum is propagated
    level by level, so each rule is compared only with the rules that have one fewer antecedent item.
    """
    rules = materialize(
        generate_association_rules(itemsets, 0.0).drop("lift", "support")
    )
    subrules = itemsets.singles().select(
        array().alias("part"),
        col("item").alias("consequent"),
        (col("item_freq") / itemsets.n_baskets).alias("reached"),
    )
    subsets = explode(
        transform("antecedent", lambda item: array_remove("antecedent", item))
    )
    levels = []
    for size in range(1, (rules.agg(F.max(F.size("antecedent"))).first()[0] or 1) + 1):
        level_rules = rules.filter(F.size("antecedent") == size)
        with_subrules = level_rules.withColumn("part", subsets).join(
            subrules, ["part", "consequent"]
        )
        levels.append(
            materialize(
                with_subrules.groupBy(*rules.columns).agg(
                    F.max("reached").alias("simpler_confidence")
                )
            )
        )
        max_confidence = greatest("confidence", "simpler_confidence").alias("reached")
        subrules = levels[-1].select(
            col("antecedent").alias("part"), "consequent", max_confidence
        )
    confidence = col("confidence")
    return union_all(levels).filter(
        (confidence >= min_confidence) & (confidence > col("simpler_confidence"))
    )


def evaluate_rules(
    itemsets: Itemsets, min_confidence: float, held_out: DataFrame
) -> DataFrame:
    """Return the rules with ``held_out_freq`` and ``held_out_confidence`` measured on the held-out baskets.

    ``held_out_confidence`` is null if no held-out basket contains the antecedent.
    """
    counts = support.count_sets(held_out, itemsets.sets.select("items"))
    rules = generate_association_rules(itemsets, min_confidence)
    return (
        rules.withColumn(
            "both", sort_array(array_append("antecedent", col("consequent")))
        )
        .join(counts.toDF("both", "held_out_freq"), "both", "left")
        .join(counts.toDF("antecedent", "n_applicable"), "antecedent", "left")
        .fillna({"held_out_freq": 0})
        .withColumn("held_out_confidence", col("held_out_freq") / col("n_applicable"))
        .select(*rules.columns, "held_out_freq", "held_out_confidence")
    )


def recommend(
    baskets: DataFrame, key: str, itemsets: Itemsets, min_confidence: float, limit: int
) -> DataFrame:
    """Recommend the top items missing from each basket, as ``key``, ``place``, ``item`` and ``confidence``.

    Each task applies the rules, highest confidence first, to bitmaps of its own baskets, so no basket is shuffled or
    replicated. Rules that do not fit in one chunk take extra passes, whose recommendations are then ranked together.
    """
    rule_items = array_append("antecedent", col("consequent")).alias("members")
    rules = materialize(
        generate_association_rules(itemsets, min_confidence).select(
            rule_items, "consequent", "confidence"
        )
    )
    keyed_baskets = baskets.select(named(key).alias("key"), "items")
    schema = f"key {keyed_baskets.schema['key'].dataType.simpleString()}, place int, item string, confidence double"

    def apply_rule_chunk(chunk: pa.Table) -> DataFrame:
        sorted_rules = chunk.sort_by(
            [("confidence", "descending"), ("consequent", "ascending")]
        )
        items, encoded_rules = support.encode_sets(
            sorted_rules["members"].combine_chunks()
        )
        confidences = sorted_rules["confidence"].to_numpy()
        return keyed_baskets.mapInArrow(
            lambda batches: kernels.apply_rules(
                batches, items, encoded_rules, confidences, limit
            ),
            schema,
        )

    recommendations = support.process_in_chunks(rules, apply_rule_chunk, schema)
    if rules.count() > support.MAX_LISTED_SETS:
        deduplicated = recommendations.groupBy("key", "item").agg(
            F.max("confidence").alias("confidence")
        )
        recommendations = top_n_per_group(
            deduplicated, "key", [desc("confidence"), "item"], limit
        )
    return recommendations.select(col("key").alias(key), "place", "item", "confidence")


def mine_class_rules(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    min_support: float,
    min_confidence: float,
) -> DataFrame:
    """Mine class association rules from the labelled rows, predicting ``label`` from ``column=value`` conditions.

    Duplicate rows are merged into weighted baskets, and only frequent itemsets that include a class are extended. A
    final pass counts the antecedents alone. The output columns match those of ``generate_association_rules``.
    """
    row_counts = (
        df.filter(named(label).isNotNull())
        .groupBy(*map(named, [*features, label]))
        .agg(count("*").alias("_n"))
    )
    baskets = materialize(row_counts).selectExpr(
        f"{conditions_sql([*features, label])} AS items", "_n AS weight"
    )
    item_counts = materialize(support.count_items_and_baskets(baskets))
    n_rows = support.get_basket_count(item_counts)
    min_freq = compute_min_freq(min_support, n_rows)
    class_prefix = f"{label}="
    frequent_items = item_counts.dropna().filter(col("freq") >= min_freq)
    is_class = col("item").startswith(class_prefix)
    # Classes get the lowest codes, so every itemset extended from a class's pairs starts with that class.
    codes = ItemCodes.of(frequent_items, [~is_class, *RAREST_FIRST])
    encoded_baskets = codes.condense(baskets)
    classes = frequent_items.filter(is_class).toDF("class", "class_freq")
    count_frequent = partial(support.count_sets, encoded_baskets, min_freq=min_freq)
    itemsets = search_levelwise(
        count_frequent(
            generate_candidate_pairs(df.sparkSession, classes.count(), codes.size)
        ),
        count_frequent,
    )
    itemsets = itemsets.withColumn("conditions", F.slice("items", 2, F.size("items")))
    antecedent_counts = support.count_sets(
        encoded_baskets, itemsets.select(col("conditions").alias("items")).distinct()
    )
    rules = codes.decode(
        itemsets.join(antecedent_counts.toDF("conditions", "n_covered"), "conditions")
    )
    confidence = col("freq") / col("n_covered")
    return (
        rules.withColumn(
            "class", F.filter("items", lambda item: item.startswith(class_prefix))[0]
        )
        .join(classes, "class")
        .filter(confidence >= min_confidence)
        .select(
            array_remove("items", col("class")).alias("antecedent"),
            substr("class", lit(len(class_prefix) + 1)).alias("consequent"),
            "freq",
            confidence.alias("confidence"),
            (confidence / (col("class_freq") / n_rows)).alias("lift"),
            (col("freq") / n_rows).alias("support"),
        )
    )
