"""Input table loaders and column constants shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, substring_index

from tallymine.operators.centres import measured_vector
from tallymine.plans.scratch import materialize
from tallymine.sources.tables import read_table_repartitioned, read_table

LINE_KEY = ("file_path", "byte_offset")
DEPARTMENTS = tuple(str(number) for number in range(1, 19))
KEY, LABEL = "specimen_id", "edibility"
# Specimen feature columns, in schema order.
FEATURES = (
    "cap_shape",
    "cap_surface",
    "cap_color",
    "bruises",
    "odor",
    "gill_attachment",
    "gill_spacing",
    "gill_size",
    "gill_color",
    "stalk_shape",
    "stalk_root",
    "stalk_surface_above_ring",
    "stalk_surface_below_ring",
    "stalk_color_above_ring",
    "stalk_color_below_ring",
    "veil_type",
    "veil_color",
    "ring_number",
    "ring_type",
    "spore_print_color",
    "population",
    "habitat",
)
# Exclude veil_type because it is constant across all specimens.
VARYING_FEATURES = tuple(name for name in FEATURES if name != "veil_type")
MEASUREMENTS = (
    "sepal_length_cm",
    "sepal_width_cm",
    "petal_length_cm",
    "petal_width_cm",
)


def load_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the corpus lines and add each file's top-level directory as ``folder``."""
    return read_table_repartitioned(spark, sf_dir, "corpus_lines").withColumn(
        "folder", substring_index("file_path", "/", 1)
    )


def load_stop_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the words from all stop word lists."""
    return read_table(spark, sf_dir, "stop_words").select("word")


def load_orders_and_products(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the order lines and the product catalogue."""
    return read_table_repartitioned(spark, sf_dir, "order_lines"), read_table(
        spark, sf_dir, "products"
    )


def load_specimens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the mushroom specimens."""
    return read_table_repartitioned(spark, sf_dir, "mushroom_specimens")


def load_valid_flowers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the flowers whose measurements are all non-null and finite."""
    return read_table_repartitioned(spark, sf_dir, "flower_measurements").filter(
        measured_vector(MEASUREMENTS).isNotNull()
    )


def load_flower_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid flowers as distinct points weighted by row count, with their species as ``cluster``."""
    flowers = (
        load_valid_flowers(spark, sf_dir)
        .groupBy("species", *MEASUREMENTS)
        .agg(count("*").alias("weight"))
    )
    vector = array(*MEASUREMENTS).alias("vector")
    return materialize(
        flowers.select(col("species").alias("cluster"), vector, "weight")
    )


def load_plant_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw, unparsed species records."""
    return read_table_repartitioned(spark, sf_dir, "plant_records")
