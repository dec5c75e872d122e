"""Approximate nearest neighbour search by cosine similarity, using greedy beam search over an NN-descent graph.

All queries are processed together. In each iteration, a query expands its nearest unexpanded nodes and keeps the
nearest candidates seen so far. Neither the graph nor the queries are ever collected or broadcast.

The required beam width depends on the size and distribution of the data, so a sample of the queries is also searched
by brute force, and the width is doubled until the sample reaches the target recall.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    stddev_pop,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from ringtally.llm.arrays import let, total
from ringtally.llm.neighbour_graph import (
    Blocks,
    NNDescentConfig,
    build_graph,
    flatten_lists,
    to_matrix,
    random_candidate_groups,
)
from ringtally.operators.joins import join_skew_safe
from ringtally.scratch import alternating_folders, materialize

_log = logging.getLogger(__name__)

_ENTRY_NODES = 32
# The accuracy of the recall estimate depends on the sample size, not on the total number of queries.
_RECALL_SAMPLE_QUERIES = 256
# Larger than any single-precision rounding error in a distance.
_DISTANCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Index:
    """Materialized index tables: all `rows` with their node, the `nodes` (one per distinct vector) and the `graph`."""

    rows: DataFrame
    nodes: DataFrame
    graph: DataFrame
    blocks: Blocks
    dimensions: int


def _dot(left: Column | str, right: Column | str) -> Column:
    return total(zip_with(left, right, lambda x, y: x * y))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id`, `embedding` (as doubles), `norm` and `node` for rows with an id and a finite, non-zero norm."""
    rows = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    rows = rows.withColumns(
        {"norm": sqrt(_dot("embedding", "embedding")), "node": xxhash64("embedding")}
    )
    return rows.filter(
        col("vec_id").isNotNull() & (col("norm") > 0) & (col("norm") < float("inf"))
    )


def _unit_vectors(rows: DataFrame) -> DataFrame:
    unit_vector = let(
        col("norm"),
        lambda norm: transform("embedding", lambda value: (value / norm).cast("float")),
    )
    return materialize(
        rows.select("node", unit_vector.alias("vector")).dropDuplicates(["node"])
    )


def build_index(
    embeddings: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> Index:
    """Build an index over `vec_id` and `embedding`. Duplicate vectors share a node so they cannot dominate the graph.

    A row is skipped if its id or vector is null, if the vector is zero or has a null or non-finite component, or if
    its dimension differs from the most common one. Other columns are ignored.
    """
    rows = materialize(_filter_valid_embeddings(embeddings))
    most_common = (
        rows.groupBy(size("embedding").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    dimensions = most_common.size if most_common else 0
    rows = rows.filter(size("embedding") == dimensions)
    nodes = _unit_vectors(rows)
    blocks = Blocks.of(nodes, config.block_nodes)
    return Index(rows, nodes, build_graph(nodes, blocks, config), blocks, dimensions)


def _search_block(
    batches: Iterator[pa.RecordBatch], beam: int
) -> Iterator[pa.RecordBatch]:
    """Buffer a block's vectors, then stream the queries and yield the nearest of each query's candidate `nodes`.

    The block's vectors must precede the queries. A query with null `nodes` searches the whole block.
    """
    node_batches, nodes = [], None
    for batch in batches:
        num_node_rows = batch["query"].null_count
        node_batches += [batch[:num_node_rows]] if num_node_rows else []
        if not node_batches or not len(queries := batch[num_node_rows:]):
            continue
        if nodes is None:
            block = pa.Table.from_batches(node_batches)
            order = np.argsort(flatten_lists(block["nodes"]))
            nodes = flatten_lists(block["nodes"])[order]
            vectors = to_matrix(block["vector"])[order]
        results = []
        for query, vector, candidates in zip(
            queries["query"].to_numpy(), to_matrix(queries["vector"]), queries["nodes"]
        ):
            indices = (
                np.sort(np.searchsorted(nodes, candidates.values.to_numpy()))
                if candidates.is_valid
                else slice(None)
            )
            distances = np.square(vectors[indices] - vector).sum(axis=1)
            top_k = np.argsort(distances, kind="stable")[:beam]
            results.append(
                (np.full(len(top_k), query), nodes[indices][top_k], distances[top_k])
            )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*results))),
            names=["query", "node", "distance"],
        )


def _search_blocks(index: Index, requests: DataFrame, beam: int) -> DataFrame:
    """Return `query`, `node` and `distance` for requests of `block`, `query`, `vector` and candidate `nodes`."""
    node_rows = index.nodes.select(
        index.blocks.holding("node"), array("node").alias("nodes"), "vector"
    )
    partitioned = index.blocks.dealt(
        requests.unionByName(node_rows, allowMissingColumns=True)
    )
    sorted_rows = partitioned.sortWithinPartitions(asc_nulls_first("query"))
    return sorted_rows.mapInArrow(
        lambda batches: _search_block(batches, beam),
        "query long, node long, distance float",
    )


def _compute_probe_distances(
    index: Index, probes: DataFrame, queries: DataFrame, beam: int
) -> DataFrame:
    """Compute the `distance` of (`query`, `node`) pairs, sending each query vector once to each block it probes."""
    requests = probes.groupBy(index.blocks.holding("node"), "query").agg(
        collect_set("node").alias("nodes")
    )
    return _search_blocks(index, requests.join(queries, "query"), beam)


def _brute_force_search(index: Index, queries: DataFrame, nearest: int) -> DataFrame:
    """Find each query's exact `nearest` nodes by scanning every block. Returns the same columns as a beam."""
    requests = queries.withColumn(
        "block", explode(sequence(lit(0), lit(index.blocks.count - 1)))
    )
    rank = row_number().over(Window.partitionBy("query").orderBy("distance", "node"))
    return materialize(
        _search_blocks(index, requests, nearest)
        .withColumn("place", rank)
        .filter(col("place") <= nearest)
    )


def _beam_search(index: Index, queries: DataFrame, beam: int) -> DataFrame:
    """Return each query's final beam as `query`, `node`, `distance` and `place` (rank by distance).

    A query starts from a few random entry nodes and, if its vector is indexed, from that node. Each iteration expands
    up to half of the beam.
    """
    entry_groups = queries.select(
        "query", index.blocks.random_circle("query", _ENTRY_NODES, 0).alias("circle")
    )
    probes = entry_groups.join(
        random_candidate_groups(index.nodes, index.blocks, _ENTRY_NODES, draws=1),
        "circle",
    ).drop("circle")
    probes = probes.union(
        queries.select("query", col("query").alias("node")).join(
            index.nodes, "node", "semi"
        )
    )
    by_distance = Window.partitionBy("query").orderBy("distance", "node")
    is_expanded = col("followed")
    beams = None
    for folder in alternating_folders(queries.sparkSession):
        candidates = _compute_probe_distances(index, probes, queries, beam).withColumn(
            "followed", lit(False)
        )
        if beams is not None:
            candidates = candidates.union(
                beams.select("query", "node", "distance", is_expanded | col("is_next"))
            )
        merged = candidates.repartition("query").groupBy("query", "node")
        merged = merged.agg(
            F.min("distance").alias("distance"), F.max(is_expanded).alias("followed")
        )
        in_frontier = ~is_expanded & (
            count_if(~is_expanded).over(by_distance) <= (beam + 1) // 2
        )
        ranked = merged.withColumns(
            {"place": row_number().over(by_distance), "is_next": in_frontier}
        )
        beams = materialize(ranked.filter(col("place") <= beam), folder)
        frontier = beams.filter("is_next").select("query", "node")
        if frontier.isEmpty():
            return beams
        probes = join_skew_safe(frontier, index.graph, ["node"]).select(
            "query", explode("neighbours").alias("node")
        )


def _recall_lower_bound(beams: DataFrame, ground_truth: DataFrame) -> float:
    """Return the mean recall of `beams` against `ground_truth`, minus two standard errors.

    Any node as near as a true neighbour counts as a hit. A query's own node is excluded, since its search starts there.
    """
    expected = ground_truth.filter("query != node").groupBy("query")
    expected = expected.agg(
        count("*").alias("wanted"), F.max("distance").alias("reach")
    )
    retrieved = expected.join(beams.filter("query != node"), "query", "left").groupBy(
        "query", "wanted"
    )
    query_recalls = retrieved.agg(
        (least(count_if(expr("distance <= reach")), "wanted") / col("wanted")).alias(
            "share"
        )
    )
    recall, std_error = query_recalls.agg(
        avg("share"), try_divide(stddev_pop("share"), sqrt(count("*")))
    ).first()
    return 1.0 if recall is None else max(recall - 2 * std_error, 0.0)


def _adaptive_beam_search(
    index: Index, queries: DataFrame, nearest: int, beam: int, min_recall: float
) -> DataFrame:
    """Return each query's final beam, doubling the width until a sample of the queries reaches `min_recall`.

    Intermediate widths are evaluated on the sample only.
    """
    sample = materialize(
        queries.orderBy(xxhash64("query"), "query").limit(_RECALL_SAMPLE_QUERIES)
    )
    ground_truth = _brute_force_search(index, sample, nearest + 1)

    def meets_min_recall(beams: DataFrame, width: int) -> bool:
        recall = _recall_lower_bound(beams, ground_truth)
        _log.info(
            "a beam of %d over %d nodes has an assured recall of %.4f",
            width,
            index.blocks.nodes,
            recall,
        )
        return recall >= min_recall

    if meets_min_recall(beams := _beam_search(index, queries, beam), beam):
        return beams
    while beam < index.blocks.nodes:
        beam *= 2
        if meets_min_recall(_beam_search(index, sample, beam), beam):
            return _beam_search(index, queries, beam)
    # The beam was wide enough for every node, so the missed nodes are unreachable. Fall back to brute force.
    return _brute_force_search(index, queries, beam)


def search(
    index: Index,
    queries: DataFrame,
    nearest: int,
    beam: int = 192,
    min_recall: float = 0.95,
) -> DataFrame:
    """Find the approximate `nearest` indexed rows for each query, excluding rows with the query's own `vec_id`.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the double-precision cosine similarity of the original
    vectors. Ties are broken by the smaller id, and a query returns fewer rows if the index is too small.

    `beam` is the initial beam width. It grows without limit until a sample of the queries reaches `min_recall` against
    a brute-force search. The target applies to mean recall and is not a per-query guarantee.

    Queries are filtered by the same rules as in `build_index`. Rows that share an id are treated as a single query or
    candidate, with the best score of any of their vectors.
    """
    valid_queries = materialize(
        _filter_valid_embeddings(queries)
        .filter(size("embedding") == index.dimensions)
        .distinct()
    )
    query_vectors = _unit_vectors(valid_queries).withColumnRenamed("node", "query")
    beams = _adaptive_beam_search(
        index, query_vectors, nearest, max(beam, nearest + 1), min_recall
    )
    # Keep one extra result, since a query may match itself.
    cutoff = F.max(when(col("place") <= nearest + 1, col("distance"))).over(
        Window.partitionBy("query")
    )
    candidate_nodes = beams.withColumn("cutoff", cutoff).filter(
        col("distance") <= col("cutoff") + _DISTANCE_TOLERANCE
    )
    duplicate_rank = row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    capped_rows = (
        index.rows.distinct()
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= nearest + 1)
    )

    candidate_rows = join_skew_safe(
        candidate_nodes.select("query", "node"), capped_rows, ["node"]
    )
    pairs = join_skew_safe(
        valid_queries.toDF("query_id", "query_embedding", "query_norm", "query"),
        candidate_rows,
        ["query"],
    )
    cosine = _dot("query_embedding", "embedding") / (col("query_norm") * col("norm"))
    scored = (
        pairs.filter("query_id != vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max(cosine).alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= nearest
    )
