"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys, such as a missing agent, match each other."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_skew_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join without sending all rows for a skewed key in `left` to a single task. Null keys match each other.

    Spark broadcasts `right` if its measured size is below the session's threshold. Otherwise adaptive query
    execution splits the skewed partitions, but only if the join shares no shuffle with an upstream or
    downstream aggregation. A null-safe join partitions by derived keys, so it never shares one.
    """
    return join_null_safe(left, right, keys, how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window over `keys` but without moving a whole group to one partition."""
    return join_skew_safe(df, df.groupBy(*keys).agg(*aggregates), keys)
