"""Leaderboards and ranks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, row_number, when

from ringtally.operators.calls import having

BOARD_SIZE = 10
BOARDS = ("top", "bottom")


def leaderboards(
    rows: DataFrame,
    metric: str,
    keys: Sequence[str] = ("report_id",),
    tie_break: str = "row_pos",
    size: int = BOARD_SIZE,
    boards: Sequence[str] = BOARDS,
) -> DataFrame:
    """Return the full rows with the highest and lowest `metric` per key, adding `board` and a 1-based `position`.

    Both leaderboards break ties by ascending `tie_break`, and a row may appear on both. Rows with a null
    metric are excluded. Each task applies the limit locally before the shuffle, regardless of group size.
    """
    top_order = when(col("board") == "top", col(metric)).desc()
    rank_window = Window.partitionBy(*keys, "board").orderBy(
        top_order, metric, tie_break
    )
    return (
        having(rows, metric)
        .withColumn("board", explode(lit(list(boards))))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= size)
    )


def top_k(
    rows: DataFrame,
    metric: str,
    k: int = BOARD_SIZE,
    keys: Sequence[str] = ("report_id",),
) -> DataFrame:
    """Return the `k` rows with the highest `metric` per key; ties keep their page order."""
    return leaderboards(rows, metric, keys, size=k, boards=["top"])


def bottom_k(
    rows: DataFrame,
    metric: str,
    k: int = BOARD_SIZE,
    keys: Sequence[str] = ("report_id",),
) -> DataFrame:
    """Return the `k` rows with the lowest `metric` per key, including zeros; ties keep their page order."""
    return leaderboards(rows, metric, keys, size=k, boards=["bottom"])


def rank_distinct_values(
    rows: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Return one row per key and distinct `value_col` value, with its row count (`holders`) and descending rank.

    Joining the result back ranks any number of rows while sorting only their distinct values.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc(value_col))
    return (
        rows.groupBy(*keys, value_col)
        .agg(count("*").alias("holders"))
        .withColumn(rank_col, F.sum("holders").over(rank_window) - col("holders") + 1)
    )
