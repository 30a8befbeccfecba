"""DuckDB SQL for the encoding and evaluation queries. Trained models are covered by property tests instead."""

from tallymine.queries.baskets_sql import is_training_sql, mining_ctes
from tallymine.queries.inputs import FEATURES

IS_TRAINING_ROW = is_training_sql("specimen_id")

FEATURE_VALUES = f"""(
    SELECT specimen_id, edibility, unnest(range({len(FEATURES)})) AS ordinal,
           unnest({list(FEATURES)}) AS column_name, coalesce(unnest([{", ".join(FEATURES)}]), '?') AS category
    FROM mushroom_specimens)"""


def _category_index_sql(source_sql: str) -> str:
    return f"""
    SELECT column_name, category, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, category) - 1)::INT AS category_index
    FROM {source_sql} GROUP BY column_name, category
    """


_LABELS = "(SELECT 'edibility' AS column_name, edibility AS category FROM mushroom_specimens WHERE category NOTNULL)"
_FEATURE_AND_LABEL_VALUES = (
    f"(SELECT column_name, category FROM {FEATURE_VALUES} UNION ALL FROM {_LABELS})"
)

SPLIT_ASSIGNMENTS = f"SELECT specimen_id, edibility, if({IS_TRAINING_ROW}, 'train', 'held_out') AS side FROM mushroom_specimens"

CATEGORY_INDEXES = _category_index_sql(_FEATURE_AND_LABEL_VALUES)

LABEL_INDEXES = f"""
SELECT specimen_id, edibility, category_index AS label
FROM mushroom_specimens LEFT JOIN ({_category_index_sql(_LABELS)}) ON category = edibility
"""

INDEX_VECTORS = f"""
SELECT specimen_id, label, string_agg(category_index, ',' ORDER BY ordinal) AS features
FROM {FEATURE_VALUES} JOIN ({CATEGORY_INDEXES}) USING (column_name, category) JOIN ({LABEL_INDEXES}) USING (specimen_id)
WHERE column_name <> 'veil_type' GROUP BY specimen_id, label
"""

ONE_HOT_VECTORS = f"""
WITH slots AS (
    SELECT ordinal, category, row_number() OVER (ORDER BY ordinal, count(*) DESC, category) - 1 AS slot,
           count(*) OVER ()::INT AS width
    FROM {FEATURE_VALUES} GROUP BY ordinal, category)
SELECT specimen_id, label, width, string_agg(slot, ',' ORDER BY slot) AS active
FROM {FEATURE_VALUES} JOIN slots USING (ordinal, category) JOIN ({LABEL_INDEXES}) USING (specimen_id)
GROUP BY specimen_id, label, width
"""

HELD_OUT_VECTORS = f"""
WITH learned AS ({_category_index_sql(f"(FROM {FEATURE_VALUES} WHERE {IS_TRAINING_ROW})")})
SELECT specimen_id, string_agg(coalesce(category_index, size), ',' ORDER BY ordinal) AS features,
       count(*) FILTER (category_index IS NULL)::INT AS n_unseen
FROM {FEATURE_VALUES} LEFT JOIN learned USING (column_name, category)
JOIN (SELECT column_name, count(*) AS size FROM learned GROUP BY column_name) USING (column_name)
WHERE NOT {IS_TRAINING_ROW} GROUP BY specimen_id
"""

INDEX_STATISTICS = f"""
SELECT column_name, count(category_index) AS n_values, avg(category_index) AS mean,
       stddev_samp(category_index) AS stddev, min(category_index) AS min_value, max(category_index) AS max_value,
       count(DISTINCT category_index) = 1 AS is_constant
FROM {_FEATURE_AND_LABEL_VALUES} JOIN ({CATEGORY_INDEXES}) USING (column_name, category)
RIGHT JOIN unnest({["edibility", *FEATURES]}) AS names(column_name) USING (column_name) GROUP BY 1
"""

SPLIT_IMPURITIES = f"""
WITH counts AS (
    SELECT column_name, category, edibility, count(*) AS n FROM {FEATURE_VALUES} WHERE edibility NOTNULL GROUP BY ALL),
classes AS (SELECT edibility, count(*) AS size FROM mushroom_specimens WHERE edibility NOTNULL GROUP BY ALL),
grid AS (
    SELECT column_name, category, size, coalesce(n, 0) AS inside, size - inside AS outside
    FROM (SELECT DISTINCT column_name, category FROM counts) JOIN classes ON true
    LEFT JOIN counts USING (column_name, category, edibility)),
sides AS (
    SELECT column_name, category, sum(inside)::BIGINT AS n_rows, n_rows / sum(size) AS weight,
           1 - sum(size ** 2) / sum(size) ** 2 AS gini_before,
           1 - sum(inside ** 2) / sum(inside) ** 2 AS gini_inside,
           coalesce(1 - sum(outside ** 2) / nullif(sum(outside), 0) ** 2, 0) AS gini_outside
    FROM grid GROUP BY column_name, category)
SELECT column_name, category, n_rows, gini_before,
       weight * gini_inside + (1 - weight) * gini_outside AS gini_split,
       sum(weight * gini_inside) OVER (PARTITION BY column_name) AS gini_feature
FROM sides
"""

_SPECIMEN_ITEMS = f"""
SELECT specimen_id AS basket, column_name || '=' || category AS item
FROM {FEATURE_VALUES} WHERE edibility NOTNULL AND column_name <> 'veil_type'
UNION ALL SELECT specimen_id, '>' || edibility FROM mushroom_specimens WHERE edibility NOTNULL
"""

CLASS_RULES = f"""{mining_ctes(_SPECIMEN_ITEMS, 0.1)}
SELECT array_to_string(antecedent, '|') AS conditions, consequent[2:] AS edibility, freq, confidence, lift
FROM rules WHERE consequent[1] = '>' AND confidence >= 0.1
"""

ODOR_BASELINE_SCORES = """
WITH examined AS (SELECT edibility, coalesce(odor, '?') AS odor FROM mushroom_specimens WHERE edibility NOTNULL),
verdicts AS (
    SELECT odor, first(edibility ORDER BY n DESC, edibility) AS predicted
    FROM (SELECT *, count(*) AS n FROM examined GROUP BY ALL) GROUP BY odor),
judged AS (SELECT edibility AS actual, predicted FROM examined JOIN verdicts USING (odor)),
classes AS (
    SELECT actual AS edibility, count(*) AS n_actual,
           (SELECT count(*) FROM judged AS other WHERE other.predicted = judged.actual) AS n_predicted,
           count(*) FILTER (actual = predicted) AS n_correct
    FROM judged GROUP BY actual)
SELECT *, if(n_predicted = 0, 0, n_correct / n_predicted) AS class_precision, n_correct / n_actual AS class_recall,
       2 * n_correct / (n_actual + n_predicted) AS class_f1,
       sum(n_correct) OVER () / sum(n_actual) OVER () AS accuracy,
       sum(class_f1 * n_actual) OVER () / sum(n_actual) OVER () AS f1
FROM classes
"""

MIXED_ORDER_VECTORS = f"""
WITH cells AS (
    SELECT o_orderkey, unnest(['customer', 'priority', 'status']) AS column_name,
           unnest([coalesce(o_custkey::VARCHAR, '?'), coalesce(o_orderpriority, '?'), o_orderstatus]) AS category
    FROM orders),
numbering AS ({_category_index_sql(f"(FROM cells WHERE category NOTNULL AND {is_training_sql('o_orderkey')})")}),
sizes AS (
    SELECT count(*) FILTER (column_name = 'customer') AS customers,
           count(*) FILTER (column_name = 'priority') AS priorities
    FROM numbering),
numbers AS (
    SELECT o_orderkey, max(category_index) FILTER (column_name = 'customer') AS customer,
           max(category_index) FILTER (column_name = 'priority') AS priority,
           max(category_index) FILTER (column_name = 'status') AS label
    FROM cells LEFT JOIN numbering USING (column_name, category) GROUP BY o_orderkey)
SELECT o_orderkey, label, (2 + priorities)::INT AS width, if(isfinite(o_totalprice), o_totalprice, 0) AS price,
       array_to_string(
           [coalesce(customer, customers)] || [if(slot = priority, 1, 0) FOR slot IN range(priorities)], ',') AS codes
FROM orders JOIN numbers USING (o_orderkey), sizes
"""
