"""Skew-resistant joins and prefix sums that avoid concentrating a hot key in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from ringtally.operators.joins import join_null_safe
from ringtally.scratch import materialize

SALT_BUCKETS = 1024
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `BROADCAST_ROWS` rows.

    Expects a materialized DataFrame with a few numeric columns. Broadcasting avoids shuffling the other side of the
    join; above the limit, both sides are shuffled.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def materialize_and_broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df`, then apply `broadcast_if_small`."""
    return broadcast_if_small(materialize(df))


def salted_left_join(
    df: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join to a `table` with one row per `key`, salting on `spread_by`, a column that varies within a key.

    Each table row is replicated only for the salts that occur with its key, so rare keys add no overhead. The
    replicated rows are materialized first so Spark can broadcast them if they are small. The join is null-safe.
    """
    salted = df.withColumn("salt", pmod(xxhash64(spread_by), SALT_BUCKETS))
    salted_table = materialize(
        join_null_safe(salted.select(key, "salt").distinct(), table, [key])
    )
    return join_null_safe(salted, salted_table, [key, "salt"], "left").drop("salt")


def with_exclusive_prefix_sums(
    df: DataFrame, order_by: list[Column], **values: Column
) -> DataFrame:
    """Add a column for each of `values`, holding its sum over all preceding rows when sorted by `order_by`.

    Sums are computed within range partitions. Only the partition totals, one row per shuffle partition, pass through
    a single task and are broadcast.
    """

    def sum_preceding(window: Window, value: Column) -> Column:
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    totals = partitioned.groupBy("range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = struct(
        *(
            sum_preceding(Window.orderBy("range"), col(name)).alias(name)
            for name in values
        )
    )
    with_offsets = partitioned.join(
        broadcast(totals.select("range", offsets.alias("earlier_ranges"))), "range"
    )
    partition_window = Window.partitionBy("range").orderBy(*order_by)
    sums = {
        name: col("earlier_ranges")[name] + sum_preceding(partition_window, value)
        for name, value in values.items()
    }
    return with_offsets.withColumns(sums).drop("range", "earlier_ranges")
