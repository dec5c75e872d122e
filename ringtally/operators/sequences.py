"""Skew-safe window functions for groups that may be too large for one task.

A window partitioned by a key sorts all of that key's rows in one task. These helpers instead split the
ordered rows into *blocks*, such as the days of a lead's history. Each block is sorted independently, and
only one or two boundary rows per block are combined across blocks. The block expression must be non-null
and non-decreasing in the sort order. The input is scanned once, with no joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of `amount` within each key, including the current row."""
    block_window = Window.partitionBy(*keys, "_block")
    running_window = block_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_first_in_block = col("_place") == 1
    preceding_blocks_window = (
        Window.partitionBy(*keys, when(~is_first_in_block, col("_block")))
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_block", block)
        .withColumns(
            {
                "_place": row_number().over(running_window),
                output_col: F.sum(amount).over(running_window),
            }
        )
        .withColumn("_size", F.sum(amount).over(block_window))
        .withColumn(
            "_before",
            when(is_first_in_block, F.sum("_size").over(preceding_blocks_window)),
        )
        .withColumn(
            output_col,
            col(output_col) + coalesce(F.max("_before").over(block_window), lit(0)),
        )
        .drop("_block", "_place", "_size", "_before")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each key, like `row_number`."""
    return with_running_total(df, keys, block, order_by, lit(1), output_col)


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `previous` and `next` structs holding the `value_cols` of the adjacent rows, like `lag` and `lead`.

    `order_by` must uniquely identify each row within a key.
    """
    value_struct = struct(*value_cols)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    is_interior = col("previous").isNotNull() & col("next").isNotNull()
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(*order_by)
    return (
        df.withColumn("_block", block)
        .withColumns(
            {
                "previous": lag(value_struct).over(block_window),
                "next": lead(value_struct).over(block_window),
            }
        )
        .withColumn("_lane", when(is_interior, col("_block")))
        .withColumns(
            {
                "previous": coalesce(
                    "previous", lag(value_struct).over(boundary_window)
                ),
                "next": coalesce("next", lead(value_struct).over(boundary_window)),
            }
        )
        .drop("_block", "_lane")
    )
