"""Build edges between a client's matching names, and cluster the names by connected component.

An edge DataFrame has the columns `client`, `name` and `linked`, where `linked` sorts before `name`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    right,
    sequence,
    struct,
    transform,
    xxhash64,
)

from ringtally.operators.components import find_connected_components
from ringtally.operators.joins import join_skew_safe

NAME = ["client", "name"]

# Shorter names, and numbered ones like 'desk 1', can differ by one character without being misspelt.
MIN_FUZZY_MATCH_LENGTH = 8


def build_bucket_edges(bucketed_names: DataFrame) -> DataFrame:
    """Connect each name to the smallest name in its `bucket`, which avoids generating all pairs."""
    bucket_bounds = bucketed_names.groupBy("bucket", "client").agg(
        F.min("name").alias("linked"), F.max("name").alias("last")
    )
    edges = join_skew_safe(
        bucketed_names,
        bucket_bounds.filter(col("linked") < col("last")),
        ["bucket", "client"],
    )
    return edges.filter(col("name") > col("linked")).select(*NAME, "linked")


def build_edit_distance_edges(names: DataFrame) -> DataFrame:
    """Build edges connecting exactly the names that differ by one inserted, deleted or substituted character.

    Each name is split at every position, with and without deleting the character there. Two names
    are one edit apart if and only if they share a (prefix, suffix) pair, which is used as the blocking key.
    """
    name = col("name")

    def build_blocking_keys(num_deleted: int) -> Column:
        def hash_split(position: Column) -> Column:
            prefix = left(name, position)
            suffix = right(name, length(name) - position - num_deleted)
            return struct(
                xxhash64(prefix, suffix).alias("both"), xxhash64(suffix).alias("right")
            )

        return transform(sequence(lit(0), length(name) - num_deleted), hash_split)

    eligible = names.filter(
        (length(name) >= MIN_FUZZY_MATCH_LENGTH) & ~name.rlike("[0-9]")
    )
    return build_bucket_edges(
        eligible.select(
            *NAME,
            explode(concat(build_blocking_keys(0), build_blocking_keys(1))).alias(
                "bucket"
            )
        )
    )


def assign_name_clusters(names: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `group`: the smallest name in the connected component, or the name itself if it has no edges."""
    components = find_connected_components(
        edges.withColumnRenamed("name", "node"), ["client"]
    ).withColumnRenamed("node", "name")
    return (
        names.join(components, NAME, "left")
        .withColumn("group", coalesce("linked", "name"))
        .drop("linked")
    )
