"""DuckDB reference SQL for the contamination report. The other reports are tested against brute-force Python."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_HITS_SQL = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS MATERIALIZED (FROM (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark) WHERE n > 0),
windows AS (
    SELECT DISTINCT item_id, unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS words FROM items),
runs AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS first_word,
           unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS words
    FROM texts, (SELECT DISTINCT n FROM items)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + n)) AS word
    FROM runs JOIN windows USING (words))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
