"""Build an approximate k-NN graph with NN-descent (Dong et al., 2011), which explores neighbours of neighbours.

A node's candidate group (the `circle` column) contains its neighbours and a sample of its reverse neighbours. Each
iteration joins the groups with their vectors, compares the members of each group pairwise (the local join), and keeps
every node's nearest neighbours. Nodes are hash-partitioned into blocks, and a vector is sent once to each block that
needs it. Distances are squared Euclidean distances between unit vectors.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from ringtally.scratch import alternating_folders, materialize

_PROPOSAL_SCHEMA = "node long, neighbours array<long>, distances array<float>"
_GRAPH_SCHEMA = f"{_PROPOSAL_SCHEMA}, are_new array<boolean>"
_GROUPS_PER_BATCH = 128
_RANDOM_NEIGHBOURS = 4


@dataclass(frozen=True)
class NNDescentConfig:
    """Each node keeps `degree` neighbours and gets up to `introductions` proposals from each of its candidate groups.

    NN-descent converges when an iteration replaces at most `settled_share` of the edges. `block_nodes` limits the
    memory used per task.
    """

    degree: int = 32
    introductions: int = 4
    settled_share: float = 0.1
    block_nodes: int = 8192


@dataclass(frozen=True)
class Blocks:
    """A hash partitioning into `count` blocks, where `nodes` is the total number of nodes."""

    nodes: int
    count: int

    @classmethod
    def of(cls, nodes: DataFrame, block_nodes: int) -> "Blocks":
        num_nodes = nodes.count()
        return cls(
            num_nodes,
            max(
                nodes.sparkSession.sparkContext.defaultParallelism,
                math.ceil(num_nodes / block_nodes),
            ),
        )

    def holding(self, node_col: str) -> Column:
        return pmod(xxhash64(node_col), self.count).cast("int").alias("block")

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition by `block`, with one partition per block."""
        return df.repartitionById(self.count, "block")

    def random_circle(self, node_col: str, group_size: int, seed: int) -> Column:
        """Hash a node into a group of about `group_size` nodes. Each seed gives an independent grouping."""
        num_groups = math.ceil(self.nodes / group_size) or 1
        return pmod(xxhash64(node_col, lit(seed)), num_groups) + seed * num_groups


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _parent_indices(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the source row index of each value returned by `flatten_lists`."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(vectors).reshape(len(vectors), -1)


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    changes = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(keys[0]), 1), bool), changes])
    )


def _top_k_edge_indices(
    nodes: np.ndarray, neighbours: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each node's `k` shortest edges, sorted by node and distance.

    Only the first occurrence of a duplicate edge is considered.
    """
    order = np.lexsort((neighbours, nodes))
    order = order[_run_starts(nodes[order], neighbours[order])]
    order = order[np.lexsort((distances[order], nodes[order]))]
    starts = _run_starts(nodes[order])
    return order[
        np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
        < k
    ]


def _group_into_lists(
    key_col: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per run of equal keys, collecting the values of each column into a list."""
    starts = _run_starts(keys)
    offsets = np.append(starts, len(keys)).astype(np.int32)
    return pa.table(
        {
            key_col: keys[starts],
            **{
                name: pa.ListArray.from_arrays(offsets, v)
                for name, v in columns.items()
            },
        }
    )


def _propose_neighbours(members: pa.Table, config: NNDescentConfig) -> pa.Table:
    """Run the local join on one block's groups, proposing members nearer than each node's `farthest` neighbour.

    Pairs in which neither member is new to the group are skipped, as they have already been compared.
    """
    members = members.sort_by("node")
    nodes = members["node"].to_numpy()
    vectors = to_matrix(members["vector"])
    farthest = members["farthest"].to_numpy()
    group_ids = flatten_lists(members["circles"])
    are_new = flatten_lists(members["are_new"])
    order = np.lexsort((are_new, group_ids))
    rows = _parent_indices(members["circles"])[order]
    are_new = are_new[order]
    starts = _run_starts(group_ids[order])
    sizes = np.diff(starts, append=len(rows))
    proposals = []
    for i in range(0, len(starts), _GROUPS_PER_BATCH):
        start = starts[i : i + _GROUPS_PER_BATCH, None]
        size = sizes[i : i + _GROUPS_PER_BATCH, None]
        offsets = np.arange(size.max())
        is_valid = offsets < size
        indices = start + np.minimum(offsets, size - 1)
        group_rows = rows[indices]
        is_new = are_new[indices]
        # Centre each group on its first member to avoid float32 cancellation between nearly identical vectors.
        centred = vectors[group_rows] - vectors[group_rows[:, :1]]
        sq_norms = np.einsum("csd,csd->cs", centred, centred) + np.where(
            is_valid, 0, np.inf
        ).astype(np.float32)
        distances = (
            sq_norms[:, :, None]
            + sq_norms[:, None, :]
            - 2 * centred @ centred.transpose(0, 2, 1)
        )
        distances[
            ~(is_new[:, :, None] | is_new[:, None, :])
            | (group_rows[:, :, None] == group_rows[:, None, :])
        ] = np.inf
        for _ in range(config.introductions):
            nearest = distances.argmin(axis=2)[:, :, None]
            distance = np.take_along_axis(distances, nearest, 2)[:, :, 0]
            np.put_along_axis(distances, nearest, np.inf, 2)
            is_closer = distance < farthest[group_rows]
            proposals.append(
                (
                    group_rows[is_closer],
                    np.take_along_axis(group_rows, nearest[:, :, 0], 1)[is_closer],
                    distance[is_closer],
                )
            )
    src_rows, dst_rows, distance = map(np.concatenate, zip(*proposals))
    top_k = _top_k_edge_indices(src_rows, nodes[dst_rows], distance, config.degree)
    return _group_into_lists(
        "node",
        nodes[src_rows[top_k]],
        neighbours=nodes[dst_rows[top_k]],
        distances=distance[top_k],
    )


def _merge_proposed_edges(
    graph: pa.Table, proposals: pa.Table, degree: int
) -> pa.Table:
    """Merge one block's existing and proposed edges, keeping the `degree` shortest per node."""
    combined = pa.concat_tables(
        [graph.select(proposals.column_names), proposals], promote_options="permissive"
    )
    nodes = combined["node"].to_numpy()[_parent_indices(combined["neighbours"])]
    neighbours = flatten_lists(combined["neighbours"])
    distances = flatten_lists(combined["distances"])
    are_new = np.arange(len(nodes)) >= len(flatten_lists(graph["neighbours"]))
    # Two groups may round the same distance differently, so sort to make the result independent of input order.
    order = np.lexsort((distances, are_new))
    top_k = order[
        _top_k_edge_indices(nodes[order], neighbours[order], distances[order], degree)
    ]
    return _group_into_lists(
        "node",
        nodes[top_k],
        neighbours=neighbours[top_k],
        distances=distances[top_k],
        are_new=are_new[top_k],
    )


def random_candidate_groups(
    nodes: DataFrame, blocks: Blocks, group_size: int, draws: int
) -> DataFrame:
    """Hash all nodes into groups of about `group_size`, once per draw. Returns `circle` (the group id) and `node`."""
    group_ids = (
        blocks.random_circle("node", group_size, seed) for seed in range(draws)
    )
    return nodes.select(explode(array(*group_ids)).alias("circle"), "node")


def _neighbour_candidate_groups(graph: DataFrame, degree: int, seed: int) -> DataFrame:
    """Build each node's candidate group, sampling at most `degree` reverse neighbours to cap the group size of hubs."""
    edges = graph.select("node", inline(arrays_zip("neighbours", "are_new"))).toDF(
        "source", "target", "is_new"
    )
    edge_hash = xxhash64("source", "target", lit(seed))
    buckets = edges.groupBy("target", pmod(edge_hash, degree).alias("seat"))
    reverse_edges = buckets.agg(
        min_by("source", edge_hash), min_by("is_new", edge_hash)
    ).drop("seat")
    return edges.union(reverse_edges).toDF("circle", "node", "is_new")


def _refine_graph(
    graph: DataFrame,
    groups: DataFrame,
    nodes: DataFrame,
    blocks: Blocks,
    config: NNDescentConfig,
) -> DataFrame:
    group_set = collect_set(struct("circle", "is_new")).alias("in")
    memberships = groups.groupBy(blocks.holding("circle"), "node").agg(group_set)
    farthest = graph.select(
        "node", get("distances", config.degree - 1).alias("farthest")
    )
    members = (
        memberships.join(nodes, "node")
        .join(farthest, "node", "left")
        .fillna(math.inf, "farthest")
    )
    members = members.withColumns(
        {"circles": col("in.circle"), "are_new": col("in.is_new")}
    ).drop("in")
    proposals = (
        blocks.dealt(members)
        .groupBy("block")
        .applyInArrow(
            lambda block: _propose_neighbours(block, config), _PROPOSAL_SCHEMA
        )
    )
    existing, proposed = (
        blocks.dealt(df.select("*", blocks.holding("node")))
        for df in (graph, proposals)
    )
    cogrouped = existing.groupBy("block").cogroup(proposed.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda edges, new_edges: _merge_proposed_edges(edges, new_edges, config.degree),
        _GRAPH_SCHEMA,
    )


def build_graph(nodes: DataFrame, blocks: Blocks, config: NNDescentConfig) -> DataFrame:
    """Build the search graph from rows of a unique `node` and its unit `vector`. Returns `node` and `neighbours`.

    A node's neighbours are its final candidate group plus a few random nodes, which connect separate tight clusters.
    """
    graph = nodes.sparkSession.createDataFrame([], _GRAPH_SCHEMA).limit(0)
    groups = random_candidate_groups(nodes, blocks, config.degree, draws=4).withColumn(
        "is_new", lit(True)
    )
    for seed, folder in enumerate(alternating_folders(nodes.sparkSession)):
        graph = materialize(_refine_graph(graph, groups, nodes, blocks, config), folder)
        groups = _neighbour_candidate_groups(graph, config.degree, seed)
        (num_replaced,) = graph.agg(
            F.sum(F.size(array_remove("are_new", False)))
        ).first()
        if (num_replaced or 0) <= config.settled_share * config.degree * blocks.nodes:
            break
    random_members = random_candidate_groups(nodes, blocks, _RANDOM_NEIGHBOURS, draws=1)
    random_groups = random_members.groupBy("circle").agg(
        collect_list("node").alias("all")
    )
    random_edges = random_groups.select(explode("all").alias("circle"), "all").select(
        "circle", explode("all")
    )
    edges = groups.drop("is_new").union(random_edges).toDF("node", "neighbour")
    return materialize(
        edges.groupBy("node").agg(collect_set("neighbour").alias("neighbours"))
    )
