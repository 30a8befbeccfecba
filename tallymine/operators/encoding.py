"""Encode DataFrame columns as category indexes and feature vectors.

Within a column, categories are indexed from 0 by descending frequency, with ties broken by code point. A null
feature is treated as the category ``?``; a null label is not a class and stays null.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import Literal, Self

from pyspark.ml.feature import CountVectorizerModel, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, get, when

from tallymine.functions.columns import (
    category_sql,
    conditions_sql,
    named,
    quoted,
    string_array_literal,
    string_array_sql,
)
from tallymine.plans.bounds import collect_if_small, join_lookup, create_local_dataframe
from tallymine.plans.ranking import with_row_number
from tallymine.plans.scratch import materialize
from tallymine.sources.filesystem import require_path_absent
from tallymine.sources.tables import read_parquet

#: Dictionaries with up to this many categories across all columns are indexed on the driver, saving a Spark job.
MAX_LISTED_CATEGORIES = 20_000
#: Columns with up to this many categories use an inline array lookup; higher-cardinality columns use a join.
INLINE_CATEGORIES = 256

#: How a feature is encoded in the vector: as a category index, one-hot, or as its numeric value.
FeatureStyle = Literal["indexed", "one_hot", "numeric"]
#: A single style for all features, or a mapping from feature name to style.
FeatureStyleSpec = FeatureStyle | Mapping[str, FeatureStyle]


def count_categories(
    table: DataFrame,
    features: Sequence[str],
    label: str | None = None,
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Count the categories of all features and the label in a single pass.

    Returns the ``by`` columns, ``column_name``, ``category`` and ``n_rows``. ``weight`` is a SQL expression for
    the number of rows that each row of ``table`` represents.
    """
    column_names = list(features)
    category_exprs = [category_sql(name) for name in features]
    if label:
        column_names.append(label)
        category_exprs.append(f"CAST({quoted(label)} AS STRING)")
    explode_expr = f"posexplode(CAST(array({', '.join(category_exprs)}) AS ARRAY<STRING>)) AS (at, category)"
    exploded = table.selectExpr(*by, f"{weight} AS n_rows", explode_expr)
    counts = (
        exploded.dropna(subset="category")
        .groupBy(*by, "at", "category")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return counts.select(
        *by,
        get(string_array_literal(column_names), "at").alias("column_name"),
        "category",
        "n_rows",
    )


def index_categories(
    table: DataFrame,
    features: Sequence[str],
    label: str | None = None,
    weight: str = "1",
) -> DataFrame:
    """Return the output of ``count_categories`` with a ``category_index`` column. Scales to any cardinality."""
    counts = count_categories(table, features, label, weight=weight)
    return with_row_number(
        counts, ["column_name"], [desc("n_rows"), "category"], "category_index"
    )


@dataclass(frozen=True)
class Encoder:
    """Feature encodings fitted on one DataFrame that can be saved and applied to others, batch or streaming.

    An unseen category gets the index after its column's last one, and an all-zero one-hot encoding.
    """

    #: Encoding style of each feature, in vector order.
    styles: dict[str, FeatureStyle]
    label: str | None
    #: Cardinality of each categorical column, including the label.
    sizes: dict[str, int]
    #: Categories in index order, for columns with at most ``INLINE_CATEGORIES`` of them.
    categories: dict[str, list[str]]
    #: Value imputed for missing or infinite values of each numeric feature.
    fills: dict[str, float]
    #: The output of ``index_categories``.
    dictionary: DataFrame

    @classmethod
    def fit(
        cls,
        table: DataFrame,
        features: Sequence[str],
        label: str | None = None,
        style: FeatureStyleSpec = "indexed",
        fill: float | None = None,
        weight: str = "1",
    ) -> Self:
        """Fit an encoder on ``table``. Missing numeric values are imputed with ``fill``, by default the column mean.

        ``weight`` is a SQL expression for the number of rows that each row represents.
        """
        styles = {
            name: style if isinstance(style, str) else style[name] for name in features
        }
        if unknown_styles := set(styles.values()) - {"indexed", "one_hot", "numeric"}:
            raise ValueError(f"unknown feature style {sorted(unknown_styles)}")
        numeric = [name for name in features if styles[name] == "numeric"]
        fills = (
            _compute_means(table, numeric, weight)
            if numeric and fill is None
            else dict.fromkeys(numeric, fill)
        )
        categorical = [name for name in features if name not in fills]
        sizes, categories, dictionary = _fit_categories(
            table, categorical, label, weight
        )
        return cls(styles, label, sizes, categories, fills, dictionary)

    def save(self, folder: str) -> None:
        """Write the encoder to ``folder``, which must not exist, as Parquet tables ``dictionary`` and ``settings``."""
        spark = self.dictionary.sparkSession
        require_path_absent(spark, folder)
        self.dictionary.write.parquet(f"{folder}/dictionary")
        settings = {
            name: value for name, value in vars(self).items() if name != "dictionary"
        }
        create_local_dataframe(
            spark, [(json.dumps(settings),)], "json string"
        ).write.parquet(f"{folder}/settings")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load an encoder that ``save`` wrote to ``folder``."""
        settings = json.loads(read_parquet(spark, f"{folder}/settings").first().json)
        return cls(**settings, dictionary=read_parquet(spark, f"{folder}/dictionary"))

    @property
    def widths(self) -> dict[str, int]:
        """The number of vector slots used by each feature."""
        return {
            name: self.sizes[name] if style == "one_hot" else 1
            for name, style in self.styles.items()
        }

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return sum(self.widths.values())

    def values_of(self, name: str) -> list[str]:
        """Return the categories of a feature or label column in index order."""
        if name in self.categories:
            return self.categories[name]
        return (
            self._entries(name)
            .toArrow()
            .sort_by("category_index")["category"]
            .to_pylist()
        )

    def encode(self, table: DataFrame) -> DataFrame:
        """Add the following columns to ``table``. Spark prunes any that are not selected downstream.

        - ``indexes``: the category indexes of the categorical features, in order
        - ``n_unseen``: the number of those features with an unseen category
        - ``label_index``: the index of the label, if the encoder has one
        """
        joined, indexes = self._look_up(table, self.sizes)
        features = [name for name in self.styles if name in self.sizes]
        unseen_flags = [
            f"int({indexes[name]} = {self.sizes[name]})" for name in features
        ]
        encoded_cols = {
            "indexes": _typed_array(map(indexes.get, features), "INT"),
            "n_unseen": expr(" + ".join(["0", *unseen_flags])),
        }
        if self.label:
            encoded_cols["label_index"] = when(
                named(self.label).isNotNull(), expr(indexes[self.label])
            )
        return joined.select(
            *map(quoted, table.columns),
            *(column.alias(name) for name, column in encoded_cols.items()),
        )

    def vectorize(
        self, table: DataFrame, features_col: str = "features", label_col: str = "label"
    ) -> DataFrame:
        """Add a feature vector and a label index to ``table``, in the format MLlib estimators expect.

        The label index is null for null or unseen labels, and is omitted if ``table`` has no label column.
        """
        labels = [self.label] if self.label in table.columns else []
        lookup_features = [
            name
            for name in self.styles
            if name in self.sizes and self._block_of(name) != "listed"
        ]
        rows, indexes = self._look_up(table, lookup_features + labels)
        block_cols = []
        for kind, column_names in groupby(self.styles, self._block_of):
            block_cols.append(f"_block_{len(block_cols)}")
            rows = self._with_block(
                rows, block_cols[-1], kind, list(column_names), indexes
            )
        if len(block_cols) > 1:
            rows = VectorAssembler(inputCols=block_cols, outputCol="_blocks").transform(
                rows
            )
            block_cols = ["_blocks"]
        encoded_cols = [
            col(block_cols[0]).alias(features_col, metadata=self._vector_attributes())
        ]
        for name in labels:
            label_index = expr(f"double(nullif({indexes[name]}, {self.sizes[name]}))")
            encoded_cols.append(
                label_index.alias(
                    label_col, metadata=_nominal_metadata(self.sizes[name])
                )
            )
        return rows.select(*map(quoted, table.columns), *encoded_cols)

    def _entries(self, name: str) -> DataFrame:
        return self.dictionary.filter(col("column_name") == name).select(
            "category", "category_index"
        )

    def _look_up(
        self, table: DataFrame, column_names: Iterable[str]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return ``table``, joined to the dictionary for high-cardinality columns, and SQL for each column's index."""
        indexes = {}
        for name in column_names:
            cardinality = self.sizes[name]
            index_col = f"_index_{len(indexes)}"
            if name in self.categories:
                # The array is short and sorted by descending frequency, so the linear search usually exits early.
                position = f"array_position({string_array_sql(self.categories[name])}, {category_sql(name)})"
                indexes[name] = f"int(pmod({position} - 1, {cardinality + 1}))"
            else:
                keyed = table.withColumn("_value", expr(category_sql(name)))
                table = join_lookup(
                    keyed,
                    self._entries(name).toDF("_value", index_col),
                    "_value",
                    "left",
                ).drop("_value")
                indexes[name] = f"coalesce({index_col}, {cardinality})"
        return table, indexes

    def _block_of(self, name: str) -> str:
        """Return the kind of vector block that a feature belongs to.

        Adjacent features of the same kind share a block, which is much faster than building a vector per feature.
        """
        if self.styles[name] != "one_hot":
            return "dense"
        return "listed" if name in self.categories else "joined"

    def _with_block(
        self,
        rows: DataFrame,
        block_col: str,
        kind: str,
        column_names: list[str],
        indexes: dict,
    ) -> DataFrame:
        if kind == "dense":
            slot_exprs = (
                indexes.get(name)
                or f"coalesce({_finite_or_null_sql(name)}, {self.fills[name]!r}D)"
                for name in column_names
            )
            return rows.withColumn(
                block_col, array_to_vector(_typed_array(slot_exprs, "DOUBLE"))
            )
        if kind == "listed":
            vocabulary = [
                f"{name}={category}"
                for name in column_names
                for category in self.categories[name]
            ]
            if not vocabulary:
                return rows.withColumn(
                    block_col, array_to_vector(_typed_array([], "DOUBLE"))
                ).withMetadata(block_col, _vector_metadata(0))
            with_conditions = rows.withColumn(
                "_conditions", expr(conditions_sql(column_names))
            )
            return CountVectorizerModel.from_vocabulary(
                vocabulary, "_conditions", block_col
            ).transform(with_conditions)
        index_cols, vector_cols = (
            [f"{block_col}_{role}_{i}" for i in range(len(column_names))]
            for role in ("number", "vector")
        )
        for index_col, name in zip(index_cols, column_names, strict=True):
            rows = rows.withColumn(index_col, expr(indexes[name])).withMetadata(
                index_col, _nominal_metadata(self.sizes[name])
            )
        # Cardinalities come from the metadata, so fit() scans no data. dropLast drops the slot for unseen categories.
        one_hot_model = OneHotEncoder(
            inputCols=index_cols,
            outputCols=vector_cols,
            handleInvalid="keep",
            dropLast=True,
        ).fit(rows)
        return VectorAssembler(inputCols=vector_cols, outputCol=block_col).transform(
            one_hot_model.transform(rows)
        )

    def _vector_attributes(self) -> dict:
        """Build the column metadata that tells MLlib which vector slots are nominal."""
        # MLlib rejects binary features on a single row. If all rows have the same categories, treat them as numeric.
        one_hot_arity = (
            2 if any(self.sizes.get(name, 0) > 1 for name in self.styles) else 0
        )
        nominal = []
        for (name, width), stop in zip(
            self.widths.items(), accumulate(self.widths.values()), strict=True
        ):
            n_values = (
                one_hot_arity
                if self.styles[name] == "one_hot"
                else self.sizes.get(name, 0)
            )
            nominal += [
                {"idx": slot, "num_vals": n_values}
                for slot in range(stop - width, stop)
                if n_values
            ]
        return _vector_metadata(self.width, nominal)


def _fit_categories(
    table: DataFrame, features: Sequence[str], label: str | None, weight: str
) -> tuple[dict[str, int], dict[str, list[str]], DataFrame]:
    """Compute the ``sizes``, ``categories`` and ``dictionary`` fields of an ``Encoder``."""
    categories = {name: [] for name in ([*features, label] if label else features)}
    collected_counts = collect_if_small(
        count_categories(table, features, label, weight=weight), MAX_LISTED_CATEGORIES
    )
    if collected_counts is None:
        dictionary = materialize(index_categories(table, features, label, weight))
        sizes = dict.fromkeys(categories, 0) | dict(
            dictionary.groupBy("column_name").count().collect()
        )
        for row in (
            dictionary.filter(col("category_index") < INLINE_CATEGORIES)
            .orderBy("category_index")
            .collect()
        ):
            categories[row.column_name].append(row.category)
    else:
        entries = []
        for name, category, n_rows in sorted(
            collected_counts, key=lambda row: (-row.n_rows, row.category)
        ):
            entries.append((name, category, n_rows, len(categories[name])))
            categories[name].append(category)
        schema = (
            "column_name string, category string, n_rows bigint, category_index int"
        )
        dictionary = create_local_dataframe(table.sparkSession, entries, schema)
        sizes = {name: len(values) for name, values in categories.items()}
    return (
        sizes,
        {
            name: values
            for name, values in categories.items()
            if sizes[name] <= INLINE_CATEGORIES
        },
        dictionary,
    )


def _finite_or_null_sql(name: str) -> str:
    cast_expr = f"try_cast({quoted(name)} AS DOUBLE)"
    return f"if(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"


def _compute_means(
    table: DataFrame, column_names: Sequence[str], weight: str
) -> dict[str, float]:
    mean_exprs = (
        f"sum({value} * ({weight})) / sum(nvl2({value}, {weight}, NULL))"
        for value in map(_finite_or_null_sql, column_names)
    )
    means = dict(zip(column_names, table.selectExpr(*mean_exprs).first(), strict=True))
    if empty_cols := [name for name, mean in means.items() if mean is None]:
        raise ValueError(f"no training row has a number in {empty_cols}")
    return means


def _typed_array(elements: Iterable[str], element_type: str) -> Column:
    return expr(f"CAST(array({', '.join(elements)}) AS ARRAY<{element_type}>)")


def _nominal_metadata(n_values: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}


def _vector_metadata(width: int, nominal: Sequence[dict] = ()) -> dict:
    return {
        "ml_attr": {
            "num_attrs": width,
            "attrs": {"nominal": nominal} if nominal else {},
        }
    }
