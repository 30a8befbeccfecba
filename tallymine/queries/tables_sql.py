"""DuckDB SQL for the parsing and reshaping queries."""

from tallymine.queries.baskets_sql import BASKETS, LINES_BY_DEPARTMENT, ORDER_NUMBER
from tallymine.queries.clustering_sql import RECORD_FIELDS, REGION_MENTIONS
from tallymine.queries.inputs import DEPARTMENTS, FEATURES

# Each recursive step consumes one leading field. Any unconsumed input means the record has a malformed field.
PRODUCT_RECORDS = """
WITH RECURSIVE steps(file_name, line_no, fields, rest) AS (
    SELECT file_name, line_no, []::VARCHAR[], line_text || ','
    FROM product_csv_lines WHERE line_no <> 1 AND line_text <> ''
    UNION ALL
    SELECT file_name, line_no,
           list_append(fields, nullif(if(field[1] = '"', replace(field[2:-3], '""', '"'), field[:-2]), '')),
           substr(rest, len(field) + 1)
    FROM (SELECT *, regexp_extract(rest, '^("([^"]|"")*"|[^",][^,]*|),') AS field FROM steps) WHERE field <> ''),
parsed AS (SELECT file_name, line_no, any_value(fields) FILTER (rest = '') AS f FROM steps GROUP BY ALL)
SELECT file_name, line_no, f[1] AS product_id, f[2] AS product_name, f[3] AS aisle_id, f[4] AS department_id,
       CASE WHEN len(f) = 4 THEN 'ok' WHEN len(f) < 4 THEN 'short' WHEN len(f) > 4 THEN 'long' ELSE 'broken' END
           AS status
FROM parsed
"""

_LOCATIONS = "list_filter(fields[2:], lambda field: field <> '')"

SPECIES_RECORDS = f"""
SELECT record_id, len(fields)::INT AS n_fields, nullif(fields[1], '') AS species,
       coalesce(array_to_string({_LOCATIONS}, ', '), '') AS locations
FROM {RECORD_FIELDS}
"""

NAMED_ORDER_LINES = "SELECT order_lines.*, product_name FROM order_lines JOIN products USING (product_id)"

TABLE_SHAPES = f"""
SELECT 'order_lines' AS table_name, count(*) AS n_rows, 4 AS n_columns FROM order_lines
UNION ALL SELECT 'products', count(*), 4 FROM products
UNION ALL SELECT 'baskets', count(*), 2 FROM ({BASKETS})
UNION ALL SELECT 'presence_matrix', count(DISTINCT species), count(DISTINCT region_code)::INT + 1 FROM {REGION_MENTIONS}
"""

CAP_FEATURES = "SELECT specimen_id, edibility AS label, cap_shape, cap_surface, cap_color FROM mushroom_specimens"

SPECIMENS_WITHOUT_VEIL_TYPE = "SELECT * EXCLUDE (veil_type) FROM mushroom_specimens"

FLAGGED_ORDER_LINES = """
SELECT *, if(add_to_cart_order = '1', 1, 0) AS is_first, if(reordered = '1', 1, 0) AS is_reorder FROM order_lines
"""

FEATURE_RECORDS = f"""
SELECT specimen_id, {" || ',' || ".join(FEATURES)} AS strict_text, concat_ws(',', {", ".join(FEATURES)}) AS lenient_text
FROM mushroom_specimens
"""

FILLED_LINES_BY_DEPARTMENT = f"""
SELECT order_id, {", ".join(f"coalesce(dept_{name}, 0) AS dept_{name}" for name in [*DEPARTMENTS, "other"])}
FROM ({LINES_BY_DEPARTMENT})
"""

ORDER_NUMBERS = f"SELECT order_id, {ORDER_NUMBER} AS order_number, count(*) AS n_lines FROM order_lines GROUP BY 1"

FIRST_SPECIMENS = """
SELECT row_number() OVER (ORDER BY specimen_id)::INT AS place, * FROM mushroom_specimens QUALIFY place <= 20
"""

RECORD_WIDTHS = f"SELECT len(fields)::INT AS n_fields, count(*) AS n_records FROM {RECORD_FIELDS} GROUP BY ALL"

RECORD_SUMMARIES = f"""
SELECT record_id, nullif(fields[1], '') AS species, len({_LOCATIONS})::INT AS n_locations FROM {RECORD_FIELDS}
"""

REFORMATTED_RECORDS = f"SELECT record_id, array_to_string(fields, ', ') AS record_text FROM {RECORD_FIELDS}"

NUMBERED_FIELDS = f"""
SELECT record_id, generate_subscripts(fields, 1)::INT - 1 AS field_no, unnest(fields) AS field FROM {RECORD_FIELDS}
"""

NUMERIC_SUMMARIES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, count(x) AS n_values, count(*) - count(x) AS n_missing,
           avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
    FROM (
        SELECT column_name, if(isfinite(cell), cell, NULL) AS x
        FROM (SELECT try_cast(COLUMNS(*)::VARCHAR AS DOUBLE) FROM {table})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
    JOIN (DESCRIBE {table}) USING (column_name)
    WHERE regexp_matches(column_type, 'INT$|INTEGER|FLOAT|DOUBLE|DECIMAL') GROUP BY column_name
    """ for table in ("flower_measurements", "lineitem"))
