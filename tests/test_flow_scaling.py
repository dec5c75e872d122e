"""The flow solver avoids a shuffle per hop unless a client's graph is too large for a single task."""

from unittest.mock import patch

from ringtally.models import solving
from tests.support.tables import assert_same_rows
from tests.support.writes import count_parquet_writes


def check_path_graph_flows(spark, damping: float, **lengths: int) -> None:
    nodes = [
        (client, node, node + 1 < length)
        for client, length in lengths.items()
        for node in range(length)
    ]
    nodes_df = spark.createDataFrame(nodes, "client string, node bigint, gives boolean")
    edges_df = nodes_df.filter("gives").selectExpr(
        "client", "node AS source", "node + 1 AS target", "1D AS share"
    )
    expected = [
        {
            "client": client,
            "node": node,
            "value": (1 - damping ** (node + 1)) / (1 - damping),
        }
        for client, node, _ in nodes
    ]
    assert_same_rows(solving.solve_flows(nodes_df, edges_df, damping), expected, 1e-8)


def test_small_graph_is_not_materialized_per_hop(spark):
    with count_parquet_writes() as writes:
        check_path_graph_flows(spark, 0.85, North=60)
    assert writes.call_count <= 3


def test_graph_over_task_limit_is_solved_alongside_small_graphs(spark):
    with patch.object(solving, "TASK_LIMIT", 5), count_parquet_writes() as writes:
        check_path_graph_flows(spark, 0.5, North=6, South=2)
    assert writes.call_count > 3
