"""Connected components using large-star/small-star steps (Kiveris et al., 2014), which never increase the edge count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from ringtally.operators.joins import join_skew_safe, with_group_aggregates
from ringtally.scratch import alternating_folders, materialize


def _contract_edges(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    node_keys = [*group_keys, "node"]
    min_neighbor = F.min("linked").alias("smallest")
    parents = (
        edges.groupBy(*node_keys).agg(min_neighbor).withColumnRenamed("node", "linked")
    )
    relinked = join_skew_safe(edges, parents, [*group_keys, "linked"], "left")
    relinked = relinked.select(
        *node_keys, coalesce("smallest", "linked").alias("linked")
    )
    source_node = when(col("linked") == col("smallest"), col("node")).otherwise(
        col("linked")
    )
    return (
        with_group_aggregates(relinked, node_keys, min_neighbor)
        .select(*group_keys, source_node, "smallest")
        .toDF(*node_keys, "linked")
    )


def _is_star_forest(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    endpoints = edges.select(
        *group_keys, posexplode(array("node", "linked")).alias("is_hub", "node")
    )
    degrees = endpoints.groupBy(*group_keys, "node").agg(
        count("*").alias("links"), F.min("is_hub").alias("only_hub")
    )
    return degrees.filter((col("links") > 1) & (col("only_hub") == 0)).isEmpty()


def find_connected_components(
    edges: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Given edges from `node` to a smaller `linked`, return one edge from each node to its component's minimum node.

    The minimum node itself has no output row. Each combination of `group_keys` values is a separate graph.
    """
    for scratch_dir in alternating_folders(edges.sparkSession):
        edges = materialize(edges.distinct(), scratch_dir)
        if _is_star_forest(edges, group_keys):
            return edges
        edges = _contract_edges(edges, group_keys)
