"""Helpers for comparing Spark results with SQL and plain Python reference implementations."""

import random
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import combinations
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallymine.plans.bounds import create_local_dataframe


def run_sql(sql: str, sf_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``sf_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(sf_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_matches_sql(result: DataFrame, sql: str, sf_dir: str) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats to nine digits."""
    actual = _sort_table(result.toArrow())
    expected = _sort_table(run_sql(sql, sf_dir))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            assert (
                next((pair for pair in pairs if pair[0] != pair[1]), None) is None
            ), name


def rows_of(table: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, table.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def get_final_plan(table: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    table.collect()
    return (
        table._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


class StageMetrics(NamedTuple):
    """A stage's input records, shuffle read records, shuffle write records and shuffle write bytes."""

    read: int
    fetched: int
    sent: int
    sent_bytes: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run ``action`` and return the metrics of each stage it executes."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage
        for job in jvm_sc.statusTracker().getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Jobs also list skipped stages, which a long-running session evicts from the status store immediately.
    executed_ids = [
        info.stageId
        for info in map(tracker.getStageInfo, sorted(stage_ids))
        if info and info.numCompletedTasks
    ]
    return [
        StageMetrics(
            attempt.inputRecords(),
            attempt.shuffleReadRecords(),
            attempt.shuffleWriteRecords(),
            attempt.shuffleWriteBytes(),
        )
        for attempt in map(jvm_sc.statusStore().lastStageAttempt, executed_ids)
    ]


def query_name(value) -> str:
    """Return the pytest ID for a value in a (query, SQL) parametrization."""
    return getattr(value, "__name__", "sql")


def write_file(path: Path, text: str) -> str:
    """Write ``text`` as UTF-8, preserving line endings, and return the path as a string for Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_part_file_lines(directory: Path) -> list[list[str]]:
    """Return the lines of each part file that Spark wrote to ``directory``."""
    return [
        part.read_bytes().decode().split("\n")[:-1]
        for part in sorted(directory.rglob("part-*"))
    ]


def make_random_baskets(seed: int, n_baskets: int) -> list[list[str]]:
    """Generate baskets with edge-case item names of decreasing frequency, plus one basket containing every item."""
    items = ["milk", "Milk", "milk ", "", "a,b", "é", "😀", "\uffee", "tea"]
    rng = random.Random(seed)
    baskets = [
        [item for rank, item in enumerate(items, 1) if rng.random() < 0.8 / rank]
        for _ in range(n_baskets)
    ]
    return [sorted(basket) for basket in [*baskets, items] if basket]


def make_baskets_df(
    spark: SparkSession, baskets: Iterable[list[str]], first_id: int = 0
) -> DataFrame:
    """Create a DataFrame of ``order_id`` and ``items``, with sequential IDs starting at ``first_id``."""
    rows = [
        (str(order_id), basket) for order_id, basket in enumerate(baskets, first_id)
    ]
    return create_local_dataframe(
        spark, rows, "order_id string, items array<string>"
    ).coalesce(2)


def count_subsets(baskets: Iterable[list[str]], min_freq: float = 1) -> Counter:
    """Count the baskets containing each non-empty itemset by brute force, dropping counts below ``min_freq``."""
    counts = Counter(
        itemset
        for basket in baskets
        for n in range(len(basket))
        for itemset in combinations(basket, n + 1)
    )
    return Counter(
        {itemset: freq for itemset, freq in counts.items() if freq >= min_freq}
    )


def collect_itemset_counts(table: DataFrame) -> dict[tuple[str, ...], int]:
    """Collect ``items`` and ``freq`` into a dict, asserting that there are no duplicate itemsets."""
    rows = table.select("items", "freq").collect()
    counts = {tuple(items): freq for items, freq in rows}
    assert len(counts) == len(rows)
    return counts


def compute_rule_confidences(
    counts: Counter,
) -> dict[tuple[tuple[str, ...], str], float]:
    """Return the confidence of every single-consequent rule derived from the itemset counts."""
    splits = (
        (items[:i] + items[i + 1 :], items[i], n)
        for items, n in counts.items()
        for i in range(len(items))
    )
    return {
        (antecedent, consequent): n / counts[antecedent]
        for antecedent, consequent, n in splits
        if antecedent
    }
