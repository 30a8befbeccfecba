"""Test that array rows are shuffled to keyed table partitions in packed batches and round-trip unchanged."""

import pyarrow as pa

from tallymine.functions import parcels
from tallymine.jobs.market_basket import add_order_delivery
from tallymine.plans.bounds import create_local_dataframe
from tallymine.sources.stored import KeyedTable
from tests.support import rows_of


def measure_shuffle_bytes(df):
    """Execute a join-free plan and return the compressed bytes written by its last shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    stage = execution.executedPlan().executedPlan().plan().collectLeaves().head()
    return stage.shuffle().metrics().apply("shuffleBytesWritten").value()


def test_batch_write_shuffles_fewer_bytes_than_plain_repartition(
    spark, tmp_path, monkeypatch
):
    items_expr = "array_sort(array_distinct(transform(sequence(1, 8), n -> md5(string(pmod(hash(id, n), 3000))))))"
    baskets_df = spark.range(30_000, numPartitions=1).selectExpr(
        "string(id) AS order_id", f"{items_expr} AS items"
    )
    original_write = KeyedTable._write
    shuffle_bytes = []

    def measure_and_write(table, df, *args):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        original_write(table, df, *args)

    monkeypatch.setattr(KeyedTable, "_write", measure_and_write)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    add_order_delivery(baskets_df, str(tmp_path), "first", 0.003)
    assert (
        0
        < sum(shuffle_bytes)
        < measure_shuffle_bytes(baskets_df.repartition(4, "order_id")) / 4
    )
    assert rows_of(
        KeyedTable(spark, f"{tmp_path}/baskets", ["order_id"]).read()
    ) == rows_of(baskets_df)


def test_edge_case_arrays_round_trip_and_are_partitioned_by_key(spark, tmp_path):
    arrays = [
        None,
        [],
        [None],
        ["", " "],
        ["b", "a", "b"],
        ["thé", "茶", "a|b"],
        ["long" * 500_000],
    ]
    rows = [(str(i), items, i or None) for i, items in enumerate(arrays)]
    schema = "id string, `the.items` array<string>, rows int"
    KeyedTable(spark, str(tmp_path), ["id"], 16).upsert(
        create_local_dataframe(spark, [], schema), "empty"
    )
    table = KeyedTable(spark, str(tmp_path), ["id"], 16)
    assert rows_of(table.read()) == []
    table.upsert(create_local_dataframe(spark, rows, schema), "full")
    assert sorted(map(tuple, table.written("full").collect())) == rows
    for row in rows:
        files = table._files_with(
            create_local_dataframe(spark, [row[:1]], "id string"), table._versions
        )
        assert row in map(tuple, table._scan(table._versions, files).collect())


def test_pack_buffers_a_bounded_number_of_bytes(monkeypatch):
    arrow_table = pa.table(
        {
            "part": pa.array([n % 3 for n in range(1_000)], pa.int32()),
            "id": range(1_000),
        }
    )
    batches = arrow_table.to_batches(100)
    monkeypatch.setattr(parcels, "BYTES_PER_STEP", 3 * batches[0].nbytes)
    packed = list(parcels.pack(batches))
    assert [batch["partition"][0].as_py() for batch in packed] == [0, 1, 2] * 4
    for partition in range(3):
        assert pa.Table.from_batches(parcels.unpack(packed[partition::3]))[
            "id"
        ].to_pylist() == list(range(partition, 1_000, 3))
    assert not list(parcels.pack([batches[0].slice(0, 0)]))
