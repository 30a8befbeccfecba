"""Test categorical encoding, column profiling and key-based train/test splits."""

import hashlib

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, expr

from tallymine.functions.keys import fold_number, is_training
from tallymine.operators import encoding, profiling
from tallymine.operators.encoding import Encoder
from tallymine.operators.sketches import compute_quantile_splits
from tallymine.plans.bounds import create_local_dataframe
from tests.support import rows_of

SCHEMA = "id int, class string, `cap.shape` string, `veil-type` string"
FEATURES = ["cap.shape", "veil-type"]
# Synthetic category containing characters that have special meaning in SQL strings.
ADVERSARIAL_VALUE = "it's \\ ${x} __THIS__"
ROWS = [
    (1, "p", "b", "v"),
    (2, "e", None, "v"),
    (3, "p", "?", "v"),
    (4, None, "b", "v"),
    (5, None, ADVERSARIAL_VALUE, "v"),
    (6, None, "", "v"),
]


@pytest.mark.parametrize(
    ("inline", "max_listed"),
    [(256, 1_000), (1, 1_000), (256, 2)],
    ids=["in the row", "partly joined", "all joined"],
)
def test_encodes_known_and_unseen_categories(spark, monkeypatch, inline, max_listed):
    monkeypatch.setattr(encoding, "INLINE_CATEGORIES", inline)
    monkeypatch.setattr(encoding, "MAX_LISTED_CATEGORIES", max_listed)
    encoder = Encoder.fit(
        create_local_dataframe(spark, ROWS, SCHEMA), FEATURES, "class", "one_hot"
    )
    encoded_df = encoder.encode(
        create_local_dataframe(
            spark, [*ROWS, (7, "new", "B", "v"), (8, "e", "b ", None)], SCHEMA
        )
    )
    encoded_df = encoder.vectorize(encoded_df).withColumn(
        "slots", vector_to_array("features")
    )
    encoded_df = encoded_df.withColumn(
        "active", expr("filter(sequence(0, size(slots) - 1), at -> slots[at] = 1)")
    )
    assert encoder.width == 5
    assert rows_of(
        encoded_df.select("id", "label_index", "indexes", "n_unseen", "active")
    ) == [
        (1, 0, [1, 0], 0, [1, 4]),
        (2, 1, [0, 0], 0, [0, 4]),
        (3, 0, [0, 0], 0, [0, 4]),
        (4, None, [1, 0], 0, [1, 4]),
        (5, None, [3, 0], 0, [3, 4]),
        (6, None, [2, 0], 0, [2, 4]),
        (7, 2, [4, 0], 1, [4]),
        (8, 1, [4, 1], 2, []),
    ]


@pytest.mark.parametrize("inline", [256, 0], ids=["in the row", "joined"])
def test_reloaded_encoder_vectorizes_numeric_and_categorical_features(
    spark, monkeypatch, tmp_path, inline
):
    monkeypatch.setattr(encoding, "INLINE_CATEGORIES", inline)
    schema = "id int, class string, size double, shop int, color string"
    encoder_path = str(tmp_path / "encoder")
    training_rows = [
        (1, "p", 1.0, 7, "red"),
        (2, "e", 5.0, 10, None),
        (3, "p", None, 7, "red"),
    ]
    encodings = {"size": "numeric", "color": "one_hot", "shop": "indexed"}
    Encoder.fit(
        create_local_dataframe(spark, training_rows, schema),
        list(encodings),
        "class",
        encodings,
    ).save(encoder_path)
    df = create_local_dataframe(
        spark, [*training_rows, (4, "new", float("inf"), 99, "blue")], schema
    )
    assert rows_of(
        Encoder.load(spark, encoder_path)
        .vectorize(df)
        .select("id", "label", vector_to_array("features"))
    ) == [
        (1, 0, [1, 1, 0, 0]),
        (2, 1, [5, 0, 1, 1]),
        (3, 0, [3, 1, 0, 0]),
        (4, None, [3, 0, 0, 2]),
    ]


def test_encoder_fitted_on_empty_input_treats_all_categories_as_unseen(spark):
    df = create_local_dataframe(spark, ROWS[:1], SCHEMA)
    encodings = dict(zip(FEATURES, ["one_hot", "indexed"]), id="numeric")
    vectors_df = Encoder.fit(
        df.limit(0), list(encodings), "class", encodings, fill=0.0
    ).vectorize(df)
    assert rows_of(vectors_df.select("label", vector_to_array("features"))) == [
        (None, [0, 1])
    ]


def test_numeric_columns_are_selected_by_type_and_profiled_independently(spark):
    rows = [
        (1, "a", 2.0, None),
        (3, "b", float("nan"), None),
        (-1, "c", float("-inf"), None),
    ]
    df = create_local_dataframe(
        spark, rows, "`a.id` int, name string, size float, empty double"
    )
    assert rows_of(profiling.describe_numbers(df)) == [
        ("a.id", 3, 0, 1.0, 2.0, -1.0, 3.0),
        ("empty", 0, 3, None, None, None, None),
        ("size", 1, 2, 2.0, None, 2.0, 2.0),
    ]
    assert rows_of(profiling.describe_numbers(df.select("name"))) == []


def test_category_order_matches_string_indexer(spark):
    df = create_local_dataframe(spark, zip("bacCcbdé"), "value string")
    labels = StringIndexer(inputCol="value", outputCol="index").fit(df).labels
    assert Encoder.fit(df, ["value"]).categories == {"value": labels}


def test_column_summaries_flag_constant_and_empty_columns(spark):
    encoder = Encoder.fit(
        create_local_dataframe(spark, ROWS[3:], SCHEMA), FEATURES, "class"
    )
    assert rows_of(profiling.describe_encoded_columns(encoder)) == [
        ("cap.shape", 3, 1.0, 1.0, 0, 2, False),
        ("class", 0, None, None, None, None, False),
        ("veil-type", 3, 0.0, 0.0, 0, 0, True),
    ]


def test_constant_feature_does_not_reduce_impurity(spark):
    impurities = rows_of(
        profiling.compute_split_impurities(
            create_local_dataframe(spark, ROWS, SCHEMA), FEATURES, "class"
        )
    )
    assert impurities == [
        pytest.approx(("cap.shape", "?", 2, 4 / 9, 1 / 3, 1 / 3)),
        pytest.approx(("cap.shape", "b", 1, 4 / 9, 1 / 3, 1 / 3)),
        pytest.approx(("veil-type", "v", 3, 4 / 9, 4 / 9, 4 / 9)),
    ]


def test_train_test_split_and_folds_depend_only_on_key(spark):
    keys = [-1, *range(200), 2**40]
    hashes = [
        int(hashlib.md5(f"2022:{key}".encode()).hexdigest()[:8], 16) for key in keys
    ]
    df = create_local_dataframe(spark, zip(keys), "id bigint").repartition(3)
    actual = rows_of(df.select("id", is_training(col("id")), fold_number(col("id"), 5)))
    assert actual == [
        (key, key_hash < 0.8 * 2**32, key_hash % 5)
        for key, key_hash in zip(keys, hashes, strict=True)
    ]


def test_quantile_splits_are_accurate_at_high_cardinality_and_skip_empty_columns(spark):
    df = spark.range(400_000, numPartitions=5).selectExpr(
        "id AS rising", "double('nan') AS missing"
    )
    splits = rows_of(compute_quantile_splits(df, ["rising", "missing"], n_bins=8))
    assert splits == [
        ("rising", n, 400_000, pytest.approx(n * 50_000, abs=400)) for n in range(1, 8)
    ]
