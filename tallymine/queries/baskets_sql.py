"""DuckDB SQL for the basket, frequent itemset and association rule queries."""

from tallymine.queries.words_sql import CONTENT_WORDS


def key_hash_sql(key: str) -> str:
    """Return a SQL expression for the first 32 bits of the seeded MD5 hash of ``key``."""
    return f"('0x' || left(md5('2022:' || {key}), 8))::BIGINT"


def is_training_sql(key: str) -> str:
    """Return a SQL predicate that is true when ``key`` belongs to the training split."""
    return f"({key_hash_sql(key)} < 0.8 * 4294967296)"


def _order_items_sql(item_column: str = "product_name", orders: str = "true") -> str:
    return f"""
    SELECT DISTINCT order_id AS basket, {item_column} AS item FROM order_lines JOIN products USING (product_id)
    WHERE order_id IS NOT NULL AND {item_column} IS NOT NULL AND {orders}
    """


def mining_ctes(basket_items_sql: str, min_support: float | str) -> str:
    """Build a ``WITH`` clause defining ``total(n)``, ``sets`` and ``rules`` from distinct (basket, item) rows."""
    return f"""
    WITH RECURSIVE members AS MATERIALIZED ({basket_items_sql}),
    total AS MATERIALIZED (SELECT count(DISTINCT basket) AS n, ceil({min_support} * n) AS min_freq FROM members),
    common AS MATERIALIZED (
        FROM members QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT min_freq FROM total)),
    held(basket, items) AS (
        SELECT basket, [item] FROM common
        UNION ALL
        SELECT basket, list_append(items, item) FROM held JOIN common USING (basket) WHERE item > items[-1]
        QUALIFY count(*) OVER (PARTITION BY items, item) >= (SELECT min_freq FROM total)),
    sets AS MATERIALIZED (SELECT items, count(*) AS freq FROM held GROUP BY items),
    splits AS (SELECT items, freq, unnest(items) AS consequent FROM sets),
    rules AS MATERIALIZED (
        SELECT given.items AS antecedent, consequent, splits.freq, splits.freq / given.freq AS confidence,
               confidence / (alone.freq / (SELECT n FROM total)) AS lift,
               splits.freq / (SELECT n FROM total) AS support
        FROM splits
        JOIN sets AS given ON given.items = list_filter(splits.items, lambda item: item <> consequent)
        JOIN sets AS alone ON alone.items = [consequent])
    """


ORDER_NUMBER = "if(regexp_full_match(order_id, ' *[-+.0-9eE]+ *'), try_cast(order_id AS DOUBLE), NULL)"
_BASKET_LISTS = f"SELECT basket AS order_id, list(item ORDER BY item) AS items FROM ({_order_items_sql()}) GROUP BY 1"
_FORMATTED_RULES = (
    "SELECT * REPLACE (array_to_string(antecedent, '|') AS antecedent) FROM rules"
)

BASKETS = f"""
SELECT order_id, {ORDER_NUMBER} AS order_number, len(items)::INT AS n_products,
       array_to_string(items, '|') AS products
FROM ({_BASKET_LISTS})
"""

FIRST_BASKETS = f"""
SELECT row_number() OVER (ORDER BY order_number NULLS LAST, order_id)::INT AS place,
       order_id, order_number, products
FROM ({BASKETS}) QUALIFY place <= 20
"""

ORDER_ENTRIES = """
SELECT order_id, string_agg(product_name, '|' ORDER BY product_name) AS products,
       count(*) AS n_entries, count(DISTINCT product_name) AS n_distinct
FROM order_lines JOIN products USING (product_id)
WHERE order_id IS NOT NULL AND product_name IS NOT NULL GROUP BY order_id
"""

BASKET_SIZES = f"""
SELECT n_products, count(*) AS n_baskets, n_baskets / sum(n_baskets) OVER () AS share,
       sum(n_baskets) OVER (ORDER BY n_products) / sum(n_baskets) OVER () AS cumulative_share
FROM ({BASKETS}) GROUP BY n_products
"""

ORDER_LINE_STATUSES = """
WITH lines AS (
    SELECT order_id, CASE
        WHEN order_id IS NULL THEN 'missing_order'
        WHEN product_id IS NULL THEN 'missing_product'
        WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
        WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_name IS NOT NULL)
            THEN 'unnamed_product'
        WHEN row_number() OVER (PARTITION BY order_id, product_id) = 1 THEN 'accepted'
        ELSE 'repeated' END AS status
    FROM order_lines)
SELECT status, count(lines.status) AS n_lines, count(DISTINCT order_id) AS n_orders
FROM unnest(['missing_order', 'missing_product', 'unknown_product', 'unnamed_product', 'accepted', 'repeated'])
    AS statuses(status)
LEFT JOIN lines USING (status) GROUP BY status
"""

TOP_PRODUCTS_PER_DEPARTMENT = """
SELECT department_id,
       row_number() OVER (PARTITION BY department_id ORDER BY n_orders DESC, product_name)::INT AS place,
       product_name, n_orders, n_reorders / n_orders AS reorder_share
FROM (
    SELECT department_id, product_name, count(DISTINCT order_id) AS n_orders,
           count(DISTINCT order_id) FILTER (reordered = '1') AS n_reorders
    FROM order_lines JOIN products USING (product_id)
    WHERE order_id IS NOT NULL AND department_id IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
"""

LINES_BY_DEPARTMENT = f"""
SELECT order_id,
       {", ".join(f"nullif(count(*) FILTER (department_id = '{n}'), 0) AS dept_{n}" for n in range(1, 19))},
       nullif(count(*) - count(*) FILTER (regexp_full_match(department_id, '[1-9]|1[0-8]')), 0) AS dept_other
FROM order_lines JOIN products USING (product_id) WHERE order_id IS NOT NULL GROUP BY order_id
"""

THRESHOLD_SUMMARY = f"""{mining_ctes(_order_items_sql(), 0.005)}
SELECT setting, min_support::DOUBLE AS min_support, min_confidence::DOUBLE AS min_confidence, n AS n_baskets,
       (SELECT count(*) FROM sets WHERE freq >= min_support * n) AS n_itemsets, n_rules, max_antecedent
FROM (VALUES (1, 0.2, 0.2), (2, 0.1, 0.1), (3, 0.01, 0.005), (4, 0.005, 0.001))
        AS settings(setting, min_support, min_confidence),
    total,
    LATERAL (SELECT count(*) AS n_rules, coalesce(max(len(antecedent)), 0)::INT AS max_antecedent
             FROM rules WHERE freq >= min_support * n AND confidence >= min_confidence)
"""

FREQUENT_ITEMSETS = f"""{mining_ctes(_order_items_sql(), 0.005)}
SELECT array_to_string(sets.items, '|') AS items, len(sets.items)::INT AS n_items, freq, freq / n AS support
FROM sets, total
"""

CLOSED_ITEMSETS = f"""{mining_ctes(_order_items_sql(), 0.005)}
SELECT array_to_string(own.items, '|') AS items, len(own.items)::INT AS n_items, own.freq,
       count(wider.freq) = 0 AS is_maximal
FROM sets AS own
LEFT JOIN sets AS wider ON len(wider.items) > len(own.items) AND list_has_all(wider.items, own.items)
GROUP BY own.items, own.freq HAVING coalesce(max(wider.freq), 0) < own.freq
"""

# An itemset that is less frequent than the 100th most frequent pair cannot rank in the top 100.
_HUNDREDTH_PAIR_SUPPORT = """(
    SELECT (if(count(*) = 100, min(freq), 1) - 0.5) / (SELECT count(DISTINCT basket) FROM members)
    FROM (SELECT count(*) AS freq FROM members AS a JOIN members AS b USING (basket) WHERE a.item < b.item
          GROUP BY a.item, b.item ORDER BY freq DESC LIMIT 100))"""

TOP_ITEMSETS = f"""{mining_ctes(_order_items_sql(), _HUNDREDTH_PAIR_SUPPORT)}
SELECT row_number() OVER (ORDER BY freq DESC, n_items, items)::INT AS place, *
FROM (SELECT array_to_string(sets.items, '|') AS items, len(sets.items)::INT AS n_items, freq FROM sets)
WHERE n_items > 1 QUALIFY place <= 100
"""

ITEMSET_CHANGES = f"""
WITH earlier AS ({mining_ctes(_order_items_sql(orders=is_training_sql("order_id")), 0.005)} FROM sets),
overall AS ({mining_ctes(_order_items_sql(), 0.005)} FROM sets),
either AS MATERIALIZED (
    SELECT items AS members,
           CASE WHEN overall.freq IS NULL THEN 'lost' WHEN earlier.freq IS NULL THEN 'gained' ELSE 'kept' END
               AS status
    FROM earlier FULL JOIN overall USING (items))
SELECT array_to_string(members, '|') AS items, count(*) FILTER ({is_training_sql("order_id")}) AS earlier_freq,
       count(*) AS freq, status
FROM either JOIN ({_BASKET_LISTS}) AS baskets ON list_has_all(baskets.items, members) GROUP BY members, status
"""

_LINE_WORDS = f"SELECT DISTINCT byte_offset || ':' || file_path AS basket, word AS item FROM {CONTENT_WORDS}"

FREQUENT_WORD_SETS = f"""{mining_ctes(_LINE_WORDS, 0.005)}
SELECT array_to_string(items, '|') AS words, len(items)::INT AS n_words, freq, freq / n AS support
FROM sets, total
"""

PRODUCT_RULES = f"{mining_ctes(_order_items_sql(), 0.01)} {_FORMATTED_RULES} WHERE confidence >= 0.005"

AISLE_RULES = f"{mining_ctes(_order_items_sql('aisle_id'), 0.01)} {_FORMATTED_RULES} WHERE confidence >= 0.005"

SIZED_PRODUCT_RULES = f"""{mining_ctes(_order_items_sql(), 0.005)}
SELECT * REPLACE (array_to_string(antecedent, '|') AS antecedent), len(rules.antecedent)::INT AS n_antecedent
FROM rules WHERE confidence >= 0.001
"""

MULTI_ITEM_RULES = f"FROM ({SIZED_PRODUCT_RULES}) WHERE n_antecedent >= 2"

IMPROVING_RULES = f"""{mining_ctes(_order_items_sql(), 0.005)}
SELECT array_to_string(own.antecedent, '|') AS antecedent, own.consequent, own.freq, own.confidence,
       greatest(max(simpler.confidence), alone.freq / (SELECT n FROM total)) AS simpler_confidence
FROM rules AS own
JOIN sets AS alone ON alone.items = [own.consequent]
LEFT JOIN rules AS simpler ON simpler.consequent = own.consequent
    AND len(simpler.antecedent) < len(own.antecedent) AND list_has_all(own.antecedent, simpler.antecedent)
GROUP BY own.antecedent, own.consequent, own.freq, own.confidence, alone.freq
HAVING own.confidence >= 0.001 AND own.confidence > simpler_confidence
"""

HELD_OUT_RULES = f"""{mining_ctes(_order_items_sql(orders=is_training_sql("order_id")), 0.01)}
SELECT array_to_string(rules.antecedent, '|') AS antecedent, consequent, freq, confidence,
       count(*) FILTER (list_contains(items, consequent)) AS held_out_freq,
       held_out_freq / nullif(count(order_id), 0) AS held_out_confidence
FROM rules
LEFT JOIN (FROM ({_BASKET_LISTS}) WHERE NOT {is_training_sql("order_id")}) ON list_has_all(items, rules.antecedent)
WHERE confidence >= 0.005 GROUP BY rules.antecedent, consequent, freq, confidence
"""

RECOMMENDATIONS = f"""{mining_ctes(_order_items_sql(), 0.005)}
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY confidence DESC, product_name)::INT AS place,
       product_name, confidence
FROM (SELECT order_id, consequent AS product_name, max(confidence) AS confidence
      FROM rules JOIN ({_BASKET_LISTS}) ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
      WHERE rules.confidence >= 0.001 GROUP BY order_id, consequent)
QUALIFY place <= 3
"""

PRODUCT_COOCCURRENCES = f"""
WITH members AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM ({_order_items_sql()}))
SELECT own.item AS product_name,
       row_number() OVER (PARTITION BY own.item ORDER BY count(*) DESC, other.item)::INT AS place,
       other.item AS companion, count(*) AS freq, freq / own.n AS confidence,
       confidence / (other.n / (SELECT count(DISTINCT basket) FROM members)) AS lift
FROM members AS own JOIN members AS other USING (basket) WHERE own.item <> other.item
GROUP BY own.item, own.n, other.item, other.n HAVING freq >= 2 QUALIFY place <= 5
"""

CART_SEQUENCES = """
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT order_id, product_name AS item, min(try_cast(add_to_cart_order AS INT)) AS place
    FROM order_lines JOIN products USING (product_id)
    WHERE order_id NOTNULL AND item NOTNULL AND regexp_full_match(add_to_cart_order, '[0-9]{1,9}') GROUP BY ALL),
total AS MATERIALIZED (SELECT count(DISTINCT order_id) AS n, ceil(0.005 * n) AS min_freq FROM entries),
common AS MATERIALIZED (FROM entries QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT min_freq FROM total)),
held(order_id, items, last_place) AS (
    SELECT order_id, [item], place FROM common
    UNION ALL
    SELECT order_id, list_append(items, item), place FROM held JOIN common USING (order_id) WHERE place > last_place
    QUALIFY count(*) OVER (PARTITION BY items, item) >= (SELECT min_freq FROM total)),
members AS (SELECT items, count(*) AS freq, unnest(items) AS item FROM held WHERE len(items) > 1 GROUP BY items),
holders AS (
    SELECT items, freq FROM members JOIN common USING (item) GROUP BY items, freq, order_id
    HAVING count(*) = len(items))
SELECT array_to_string(items, '|') AS items, len(items)::INT AS n_items, freq, freq / (SELECT n FROM total) AS support,
       count(*) AS set_freq, freq / set_freq AS order_share
FROM holders GROUP BY holders.items, freq
"""
