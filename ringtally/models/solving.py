"""Solvers for many independent systems of equations, such as one per client.

Each system is solved in memory in one task, so iterations need no shuffle. Oversized systems fall back to iterative joins.
"""

import logging
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ringtally.operators.joins import join_skew_safe
from ringtally.scratch import alternating_folders, materialize
from ringtally.session import spread

log = logging.getLogger(__name__)

# Maximum row count for a system to be solved in a single task.
TASK_LIMIT = 2_000_000
# In-memory iterations are cheap, so a task may continue until the error is this fraction of the tolerance.
MARGIN = 0.01
_STEPS_PER_PASS = 12
_MAX_PASSES = 2_000


class ConvergenceError(RuntimeError):
    """Raised instead of returning an approximate result when an iterative solver does not reach its tolerance."""


def passes(description: str, most: int = _MAX_PASSES) -> Iterator[int]:
    """Yield up to `most` iteration numbers, then raise `ConvergenceError`. Callers exit the loop on convergence."""
    for iteration in range(most):
        log.info("%s: pass %d", description, iteration + 1)
        yield iteration
    raise ConvergenceError(f"{description} did not converge in {most} passes")


def dictionary_encode_columns(*columns: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Encode columns of one table with a shared dictionary. Return the distinct values and each column's indices."""
    encoded = pa.concat_arrays(
        [chunk for column in columns for chunk in column.chunks]
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64).reshape(
        len(columns), -1
    )


def solve_per_key(
    df: DataFrame,
    keys: Sequence[str],
    in_memory_solver: Callable[[pa.Table], pa.Table],
    distributed_solver: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Solve each key's system with `in_memory_solver`, or with `distributed_solver` if it exceeds `TASK_LIMIT` rows."""
    large_keys = materialize(
        df.groupBy(*keys).count().filter(col("count") > TASK_LIMIT).drop("count")
    )
    small_systems = spread(join_skew_safe(df, large_keys, keys, "anti"), *keys)
    solved = materialize(
        small_systems.groupBy(*keys).applyInArrow(in_memory_solver, schema)
    )
    if large_keys.isEmpty():
        return solved
    return solved.unionByName(
        distributed_solver(materialize(join_skew_safe(df, large_keys, keys, "semi")))
    )


def _solve_flow_in_memory(
    flows: pa.Table, damping: float, tolerance: float
) -> pa.Table:
    nodes, (source, target) = dictionary_encode_columns(flows["node"], flows["target"])
    weights = flows["share"].to_numpy()
    values = np.full(len(nodes), 1 / (1 - damping))
    for _ in passes("a flow", _STEPS_PER_PASS * _MAX_PASSES):
        values, previous_values = (
            1 + np.bincount(target, weights * values[source], len(nodes)),
            values,
        )
        if np.abs(values - previous_values).max() <= tolerance:
            return pa.table(
                {
                    "client": pa.repeat(flows["client"][0], len(nodes)),
                    "node": nodes,
                    "value": values,
                }
            )


def _solve_flow_distributed(
    flows: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    updated_value = (1 + F.sum(col("share") * col("value"))).alias("value")
    previous_value = F.max(when(col("node") == col("target"), col("value"))).alias(
        "before"
    )
    values = (
        flows.select("client", "node")
        .distinct()
        .withColumn("value", lit(1 / (1 - damping)))
    )
    checkpoint_dirs = alternating_folders(flows.sparkSession)
    for _ in passes("a flow"):
        for _ in range(_STEPS_PER_PASS):
            values = (
                values.join(flows, ["client", "node"])
                .groupBy("client", "target")
                .agg(updated_value, previous_value)
            )
            values = values.withColumnRenamed("target", "node")
        values = materialize(values, next(checkpoint_dirs))
        if values.filter(F.abs(col("value") - col("before")) > tolerance).isEmpty():
            return values.drop("before")


def solve_flows(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-9
) -> DataFrame:
    """Solve, per client, for the `value` of each `node`: 1 plus `damping` times the weighted sum of its sources' values.

    `edges` holds `client`, `source`, `target` and the weight `share`. A source's weights sum to at most 1, so each
    iteration shrinks the error by a factor of `damping`. The same non-negative linear map takes a vector of ones to the
    values and the residuals to the errors. Hence the largest residual bounds every value's relative error, regardless
    of graph size.
    """
    damped_edges = edges.select("client", "source", "target", damping * col("share"))
    # Zero-weight self-loops retain nodes with no incoming edges, and expose each node's previous value.
    self_loops = nodes.select("client", "node", "node", lit(0.0))
    flows = materialize(
        damped_edges.union(self_loops).toDF("client", "node", "target", "share")
    )
    return solve_per_key(
        flows,
        ["client"],
        lambda table: _solve_flow_in_memory(table, damping, tolerance),
        lambda df: _solve_flow_distributed(df, damping, tolerance),
        f"client string, node {flows.schema['node'].dataType.simpleString()}, value double",
    )
