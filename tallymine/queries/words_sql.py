"""DuckDB SQL equivalents of the word count and vocabulary queries."""

BOUNDARY_TOKENS = r"""list_filter(
    regexp_split_to_array(
        regexp_replace(line_text, '[ \t\v\f]*([\p{L}\p{Nd}_]+)[ \t\v\f]*', chr(10) || '\1' || chr(10), 'g'),
        '[\r\n]'),
    lambda token: token <> '')"""
NORMALIZED_TOKENS = """list_transform(
    regexp_extract_all(replace(line_text, '''', ''), '[A-Za-z0-9]+'), lambda token: lower(token))"""
APOSTROPHE_TOKENS = r"regexp_extract_all(line_text, '[\p{L}\p{N}_'']+')"
LOWERCASE_TOKENS = f"list_transform({APOSTROPHE_TOKENS}, lambda token: lower(token))"
PLAIN_CASED_TOKENS = r"regexp_extract_all(line_text, '[\p{L}\p{N}_]+')"
PLAIN_TOKENS = f"list_transform({PLAIN_CASED_TOKENS}, lambda token: lower(token))"

NOT_STOP_WORD = "word NOT IN (SELECT word FROM stop_words)"
CONTENT_WORDS = f"(FROM (SELECT *, unnest({NORMALIZED_TOKENS}) AS word FROM corpus_lines) WHERE {NOT_STOP_WORD})"


def _word_counts_sql(tokens_expr: str, table: str = "corpus_lines") -> str:
    return f"SELECT word, count(*) AS count FROM (SELECT unnest({tokens_expr}) AS word FROM {table}) GROUP BY word"


BOUNDARY_COUNTS = _word_counts_sql(BOUNDARY_TOKENS)
NORMALIZED_COUNTS = _word_counts_sql(NORMALIZED_TOKENS)
APOSTROPHE_COUNTS = _word_counts_sql(APOSTROPHE_TOKENS)
LOWERCASE_COUNTS = _word_counts_sql(LOWERCASE_TOKENS)
PLAIN_COUNTS = _word_counts_sql(PLAIN_TOKENS)
CONTENT_WORD_COUNTS = f"FROM ({NORMALIZED_COUNTS}) WHERE {NOT_STOP_WORD}"
MOST_FREQUENT_CONTENT_WORD = f"{CONTENT_WORD_COUNTS} ORDER BY count DESC, word LIMIT 1"
BOUNDARY_COUNT_LINES = (
    f"SELECT *, word || chr(9) || count AS line_text FROM ({BOUNDARY_COUNTS})"
)

DOCUMENT_WORD_COUNTS = f"""
FROM ({_word_counts_sql(NORMALIZED_TOKENS, "(SELECT text AS line_text FROM documents)")})
WHERE word NOT IN ('a', 'an', 'and', 'but', 'is', 'or', 'the', 'to')
"""

COUNTS_BY_BATCH = f"""
SELECT word,
       count(*) FILTER (written_at < TIMESTAMPTZ '2024-03-22 00:00:00+00') AS earlier_count,
       count(*) - earlier_count AS added_count,
       count(*) AS count
FROM {CONTENT_WORDS} GROUP BY word
"""

MERGED_FOLDER_COUNTS = f"""
SELECT word, count(*) AS count, count(DISTINCT split_part(file_path, '/', 1)) AS n_folders
FROM (SELECT file_path, unnest({BOUNDARY_TOKENS}) AS word FROM corpus_lines) GROUP BY word
"""


def numbered_tokens_sql(tokens_expr: str) -> str:
    """Build a query that unnests the list expression ``tokens_expr`` into one row per token with its position in the line."""
    return f"""
    SELECT file_path, byte_offset, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token
    FROM (SELECT *, {tokens_expr} AS tokens FROM corpus_lines)
    """


NUMBERED_BOUNDARY_TOKENS = rf"""
SELECT *, regexp_full_match(token, '[\p{{L}}\p{{Nd}}_]+') AS is_word FROM ({numbered_tokens_sql(BOUNDARY_TOKENS)})
"""

NUMBERED_APOSTROPHE_TOKENS = numbered_tokens_sql(APOSTROPHE_TOKENS)
NUMBERED_LOWERCASE_TOKENS = numbered_tokens_sql(LOWERCASE_TOKENS)
NUMBERED_PLAIN_CASED_TOKENS = numbered_tokens_sql(PLAIN_CASED_TOKENS)

NORMALIZED_LINES = """
SELECT file_path, byte_offset,
       lower(regexp_replace(replace(line_text, '''', ''), '[^a-zA-Z0-9]', ' ', 'g')) AS normalized
FROM corpus_lines
"""

LINES_WITHOUT_EMPTY_TOKENS = f"""
SELECT file_path, byte_offset, trim(regexp_replace(normalized, ' +', ' ', 'g')) AS tokens,
       len(list_filter(string_split(normalized, ' '), lambda token: token = ''))::INT AS n_empty
FROM ({NORMALIZED_LINES})
"""

LINES_WITHOUT_STOP_WORDS = f"""
WITH tokens AS (SELECT *, token AS word, {NOT_STOP_WORD} AS kept FROM ({numbered_tokens_sql(NORMALIZED_TOKENS)}))
SELECT file_path, byte_offset,
       if(line_text IS NULL, NULL, coalesce(string_agg(word, ' ' ORDER BY token_no) FILTER (kept), '')) AS cleaned,
       count(*) FILTER (kept)::INT AS n_kept,
       count(*) FILTER (NOT kept)::INT AS n_removed
FROM corpus_lines LEFT JOIN tokens USING (file_path, byte_offset)
GROUP BY file_path, byte_offset, line_text
"""

TOP_WORDS = f"""
SELECT row_number() OVER ranking::INT AS place, word, count,
       count / sum(count) OVER () AS share,
       sum(count) OVER ranking / sum(count) OVER () AS cumulative_share
FROM ({CONTENT_WORD_COUNTS})
WINDOW ranking AS (ORDER BY count DESC, word)
QUALIFY place <= 100
"""

TOP_WORDS_PER_FILE = f"""
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY count DESC, word)::INT AS place,
       word, count, sum(count) OVER (PARTITION BY file_path)::BIGINT AS file_words
FROM (SELECT file_path, word, count(*) AS count FROM {CONTENT_WORDS} GROUP BY ALL)
QUALIFY place <= 5
"""

TOKENIZER_COMPARISON = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS tokenizer, coalesce(sum(count), 0)::BIGINT AS n_tokens, count(*) AS n_distinct,
           count(*) FILTER (count = 1) AS n_once,
           first(word ORDER BY count DESC, word) AS top_word, max(count) AS top_count
    FROM ({counts_sql})
    """
    for name, counts_sql in {
        "boundary": BOUNDARY_COUNTS,
        "normalized": NORMALIZED_COUNTS,
        "apostrophe": APOSTROPHE_COUNTS,
        "lowercase": LOWERCASE_COUNTS,
        "plain": PLAIN_COUNTS,
    }.items()
)

CASE_VARIANTS = f"""
SELECT lower(spelling) AS word, count(*)::INT AS n_spellings, sum(n)::BIGINT AS count,
       first(spelling ORDER BY n DESC, spelling) AS top_spelling, max(n) AS top_count
FROM ({APOSTROPHE_COUNTS}) AS spellings(spelling, n)
GROUP BY 1 HAVING count(*) > 1
"""

STOP_WORD_HITS = f"""
SELECT word, coalesce(written.count, 0) AS case_sensitive_hits, coalesce(folded.count, 0) AS normalized_hits
FROM (SELECT DISTINCT word FROM stop_words)
LEFT JOIN ({BOUNDARY_COUNTS}) AS written USING (word)
LEFT JOIN ({NORMALIZED_COUNTS}) AS folded USING (word)
"""

STOP_WORD_CANDIDATES = f"""
SELECT word, count(DISTINCT file_path) AS n_files,
       n_files / (SELECT count(DISTINCT file_path) FROM corpus_lines) AS file_share, count(*) AS count
FROM {CONTENT_WORDS} GROUP BY word HAVING file_share >= 0.5
"""

EXACT_VOCABULARY_SIZES = f"""
SELECT if(grouping(folder) = 1, 'all', 'folder') AS scope, coalesce(folder, '') AS folder,
       count(*) AS n_words, count(DISTINCT word) AS n_distinct
FROM (SELECT split_part(file_path, '/', 1) AS folder, unnest({NORMALIZED_TOKENS}) AS word FROM corpus_lines)
GROUP BY ROLLUP (folder)
"""

WORDS_BY_FOLDER = f"""
WITH sums AS (
    SELECT word, split_part(file_path, '/', 1) AS folder, count(*) AS n
    FROM (SELECT file_path, unnest({NORMALIZED_TOKENS}) AS word FROM corpus_lines) GROUP BY ALL)
SELECT word, string_agg(coalesce(n::VARCHAR, ''), ',' ORDER BY folder) AS cells, count(n)::INT AS n_folders,
       sum(n)::BIGINT AS count
FROM (SELECT DISTINCT word FROM sums) CROSS JOIN (SELECT DISTINCT folder FROM sums) LEFT JOIN sums USING (word, folder)
GROUP BY word
"""
