"""Parsing, reshaping and export queries that prepare raw tables for pattern mining and model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, expr, lit, posexplode, size

from tallymine.functions import records
from tallymine.functions.columns import format_array, concat_ws_strict
from tallymine.functions.keys import numeric_key
from tallymine.operators import baskets, presence, profiling
from tallymine.plans.bounds import join_lookup
from tallymine.plans.concurrency import union_all
from tallymine.plans.ranking import top_n
from tallymine.plans.scratch import new_scratch_path
from tallymine.queries.baskets import pivot_sum
from tallymine.queries.inputs import (
    FEATURES,
    KEY,
    LABEL,
    load_orders_and_products,
    load_plant_records,
    load_specimens,
)
from tallymine.sources.delimited import parse_csv_lines, parse_ragged_lines, write_csv
from tallymine.sources.tables import read_table_repartitioned, read_table

PRODUCT_COLUMNS = ("product_id", "product_name", "aisle_id", "department_id")


def scan_csv_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse raw product CSV lines into columns, with a status flagging wrong field counts and malformed quoting."""
    lines = read_table_repartitioned(spark, sf_dir, "product_csv_lines")
    data_lines = lines.filter((col("line_no") != 1) & (col("line_text") != ""))
    return parse_csv_lines(data_lines, "line_text", PRODUCT_COLUMNS)


def scan_csv_headerless(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each species record into its name and a variable-length list of locations."""
    parsed = parse_ragged_lines(load_plant_records(spark, sf_dir), "record_text")
    locations = format_array("members", ", ").alias("locations")
    return parsed.select(
        "record_id", "n_fields", col("name").alias("species"), locations
    )


def join_inner(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join order lines to product names, returning one row per catalogue match and dropping unmatched lines."""
    lines, products = load_orders_and_products(spark, sf_dir)
    joined = join_lookup(
        lines, products.select("product_id", "product_name"), "product_id"
    )
    return joined.select(*lines.columns, "product_name")


def sink_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the order lines with their product names to CSV and read them back."""
    return write_csv(join_inner(spark, sf_dir), new_scratch_path(spark, "order-lines"))


def table_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row and column counts for the order lines, products, baskets and presence matrix."""
    lines, products = load_orders_and_products(spark, sf_dir)
    matrix_shape = presence.compute_matrix_shape(
        load_plant_records(spark, sf_dir)
    ).withColumn("table_name", lit("presence_matrix"))
    tables = {
        "order_lines": read_table(spark, sf_dir, "order_lines"),
        "products": products,
        "baskets": baskets.build_baskets(lines, products),
    }
    return union_all(
        profiling.shape(df, name) for name, df in tables.items()
    ).unionByName(matrix_shape)


def describe_numeric_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min and max for each numeric column of ``flower_measurements`` and ``lineitem``."""
    return union_all(
        profiling.describe_numbers(read_table(spark, sf_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("flower_measurements", "lineitem")
    )


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each specimen's key, its class as ``label`` and its cap features."""
    cap_features = [name for name in FEATURES if name.startswith("cap_")]
    return read_table(spark, sf_dir, "mushroom_specimens").select(
        KEY, col(LABEL).alias("label"), *cap_features
    )


def drop_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the constant ``veil_type`` column from the specimens."""
    return read_table(spark, sf_dir, "mushroom_specimens").drop("veil_type")


def derive_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add summable 0/1 flags to the order lines for the first item in the cart and for reorders."""
    flags = {"is_first": "add_to_cart_order <=> '1'", "is_reorder": "reordered <=> '1'"}
    lines = read_table(spark, sf_dir, "order_lines")
    return lines.withColumns(
        {name: expr(condition).cast("int") for name, condition in flags.items()}
    )


def concat_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate each specimen's features in strict (null-propagating) and lenient (null-skipping) modes."""
    strict = concat_ws_strict(FEATURES, ",")
    lenient = concat_ws(",", *FEATURES)
    return load_specimens(spark, sf_dir).select(
        KEY, strict.alias("strict_text"), lenient.alias("lenient_text")
    )


def fill_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill nulls with 0 in the line counts per order and department so they can be used as feature vectors."""
    return pivot_sum(spark, sf_dir).fillna(0)


def cast_numeric_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each order id with its numeric value (null if non-numeric) and its line count."""
    orders = (
        read_table_repartitioned(spark, sf_dir, "order_lines")
        .groupBy("order_id")
        .agg(count("*").alias("n_lines"))
    )
    return orders.select(
        "order_id", numeric_key(col("order_id")).alias("order_number"), "n_lines"
    )


def sort_by_numeric_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the output of ``cast_numeric_key`` numerically by order id, so that 9 precedes 10."""
    return cast_numeric_key(spark, sf_dir).orderBy(*baskets.by_order_number())


def limit_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 specimens with the lowest ids as a deterministic preview."""
    return top_n(read_table(spark, sf_dir, "mushroom_specimens"), [KEY], 20)


def _load_record_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    non_empty_records = load_plant_records(spark, sf_dir).filter(
        col("record_text") != ""
    )
    return non_empty_records.select(
        "record_id", records.split_plain_fields(col("record_text")).alias("fields")
    )


def split_string(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count species records by number of fields, which shows why they do not fit a fixed schema."""
    by_field_count = _load_record_fields(spark, sf_dir).groupBy(
        size("fields").alias("n_fields")
    )
    return by_field_count.agg(count("*").alias("n_records"))


def array_head_tail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each species record's first field and the number of non-empty fields after it."""
    fields = col("fields")
    species = records.head(fields)
    n_locations = size(records.tail_fields(fields))
    return _load_record_fields(spark, sf_dir).select(
        "record_id", species.alias("species"), n_locations.alias("n_locations")
    )


def array_to_string(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each species record with normalized spacing, as ``name, region, region``."""
    return _load_record_fields(spark, sf_dir).select(
        "record_id", format_array("fields", ", ").alias("record_text")
    )


def explode_array(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each species record into one row per field, with the species name at position 0."""
    return _load_record_fields(spark, sf_dir).select(
        "record_id", posexplode("fields").alias("field_no", "field")
    )
