"""Test the parsing and reshaping queries on the sample tables."""

import pytest

from tallymine.queries import tables, tables_sql
from tests.support import assert_matches_sql, query_name

SQL_REFERENCE_CASES = [
    (tables.scan_csv_header, tables_sql.PRODUCT_RECORDS),
    (tables.scan_csv_headerless, tables_sql.SPECIES_RECORDS),
    (tables.join_inner, tables_sql.NAMED_ORDER_LINES),
    (tables.sink_csv, tables_sql.NAMED_ORDER_LINES),
    (tables.table_shape, tables_sql.TABLE_SHAPES),
    (tables.describe_numeric_columns, tables_sql.NUMERIC_SUMMARIES),
    (tables.project_columns, tables_sql.CAP_FEATURES),
    (tables.drop_columns, tables_sql.SPECIMENS_WITHOUT_VEIL_TYPE),
    (tables.derive_column, tables_sql.FLAGGED_ORDER_LINES),
    (tables.concat_columns, tables_sql.FEATURE_RECORDS),
    (tables.fill_nulls, tables_sql.FILLED_LINES_BY_DEPARTMENT),
    (tables.cast_numeric_key, tables_sql.ORDER_NUMBERS),
    (tables.sort_by_numeric_key, tables_sql.ORDER_NUMBERS),
    (tables.limit_rows, tables_sql.FIRST_SPECIMENS),
    (tables.split_string, tables_sql.RECORD_WIDTHS),
    (tables.array_head_tail, tables_sql.RECORD_SUMMARIES),
    (tables.array_to_string, tables_sql.REFORMATTED_RECORDS),
    (tables.explode_array, tables_sql.NUMBERED_FIELDS),
]


@pytest.mark.parametrize(("query", "sql"), SQL_REFERENCE_CASES, ids=query_name)
def test_query_matches_reference_sql(spark, sf_dir, query, sql):
    assert_matches_sql(query(spark, sf_dir), sql, sf_dir)


def test_order_ids_are_sorted_numerically(spark, sf_dir):
    numbers = [
        row.order_number for row in tables.sort_by_numeric_key(spark, sf_dir).collect()
    ]
    assert numbers == sorted(numbers, key=lambda number: (number is None, number))
