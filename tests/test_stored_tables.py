from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from ringtally.scratch import materialize, get_checkpoint_root
from ringtally.sources.stored import StoredTable
from tests.support.faults import Stopped, stopping_while_swapping
from tests.support.tables import get_data_file_mtimes, to_sorted_tuples

SCHEMA = "day date, key string, value int"
MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


@pytest.fixture
def table(spark, rows, output_dir):
    table = StoredTable(spark, output_dir, SCHEMA, "day")
    table.replace(
        rows((None, "a", 0), (MONDAY, None, 1), (MONDAY, "a", 2), (TUESDAY, "a", 3))
    )
    return table


def values(rows) -> list[int]:
    return [value for (value,) in to_sorted_tuples(rows, "value")]


def test_replace_leaves_other_partitions_unchanged(table, rows):
    mtimes_before = get_data_file_mtimes(f"{table.path}/day={TUESDAY}")
    table.replace(rows((MONDAY, "b", 9)))
    assert values(table.read()) == [0, 3, 9]
    assert get_data_file_mtimes(f"{table.path}/day={TUESDAY}") == mtimes_before


def test_upsert_matches_null_keys_and_null_partitions(table, rows):
    table.upsert(
        rows((MONDAY, None, 7), (None, "a", 8), (date(2024, 1, 17), "a", 9)),
        ["day", "key"],
    )
    assert values(table.read()) == [2, 3, 7, 8, 9]


def test_table_is_readable_as_plain_parquet_after_emptying_partitions(
    spark, table, rows
):
    table.upsert(
        rows(), ["day", "key"], scope=rows((TUESDAY, "a", None), (None, "a", None))
    )
    assert values(table.read()) == values(spark.read.parquet(table.path)) == [1, 2]


def test_interrupted_partition_swap_recovers_without_data_loss(table, rows):
    with stopping_while_swapping(table.path), pytest.raises(Stopped):
        table.upsert(rows((MONDAY, "a", 9)), ["day", "key"])
    assert values(table.read()) == [0, 3]
    table.upsert(rows((TUESDAY, "b", 4)), ["day", "key"])
    assert values(table.read()) == [0, 1, 3, 4, 9]


def test_failed_rewrite_leaves_table_unchanged(table):
    failing_expr = raise_error("made to fail").cast("int")
    with pytest.raises(Exception, match="made to fail"):
        table.rewrite([str(MONDAY)], lambda df: df.withColumn("value", failing_expr))
    table.recover()
    assert values(table.read()) == [0, 1, 2, 3]


def test_insert_new_is_idempotent_after_interrupted_insert(table, rows):
    incoming_df = rows((MONDAY, None, 8), (MONDAY, "b", 9))
    committed_task_dir = f"{table.path}/_temporary/0/task_202401150000_0000_m_000000"
    incoming_df.filter("key = 'b'").write.partitionBy("day").parquet(committed_task_dir)
    for _ in range(2):
        table.insert_new(incoming_df, ["day", "key"])
    assert values(table.read()) == [0, 1, 2, 3, 9]


def test_add_batch_overwrites_existing_batch(spark, rows, output_dir):
    batch_table = StoredTable(spark, output_dir, SCHEMA, "day")
    for batch_id in (0, 1, 1):
        batch_table.add_batch(rows((MONDAY, "a", batch_id)), batch_id)
    assert values(batch_table.read()) == [0, 1]
    assert values(batch_table.read(batch=1)) == [1]


def test_rejects_string_partition_column(spark, output_dir):
    with pytest.raises(TypeError):
        StoredTable(spark, output_dir, SCHEMA, "key")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_root)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
