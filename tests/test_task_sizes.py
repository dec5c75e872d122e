"""Check that call versions are sorted in tasks of bounded size, never as whole input splits."""

import re
from unittest.mock import patch

from pyspark.sql.functions import count, spark_partition_id

from ringtally import session
from ringtally.models import cleaned_scorecard
from tests.support.tables import frame, get_physical_plan, to_sorted_tuples

CALLS = [{"call_id": i % 100, "agent": "Ana"} for i in range(300)]


def has_sort_before_shuffle(df) -> bool:
    operators = re.findall(r"- (\w+)", get_physical_plan(df).partition("Scan")[0])[::-1]
    return any(
        "Sort" in operator for operator in operators[: operators.index("Exchange")]
    )


def test_cleaned_scorecard_does_not_sort_calls_before_shuffle(spark):
    inputs = (
        frame(spark, "calls", CALLS),
        frame(spark, "call_changes", []),
        frame(spark, "brand_model", []),
    )
    with patch.object(
        cleaned_scorecard, "apply_changes", wraps=cleaned_scorecard.apply_changes
    ) as apply_changes_spy:
        scorecard_df = cleaned_scorecard.cleaned_agent_scorecard(*inputs)
    assert not has_sort_before_shuffle(apply_changes_spy.call_args.args[0])
    assert to_sorted_tuples(scorecard_df, "agent", "total_calls") == [("Ana", 100)]


def test_cleaned_scorecard_scales_join_partitions_with_call_count(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    num_tasks = 2 * max(8, spark.sparkContext.defaultParallelism)
    original_conf = spark.conf.getAll
    calls = [
        {"agent": "desk 0"},
        *({"call_id": i, "agent": f"Desk {i}"} for i in range(100 * num_tasks)),
    ]
    inputs = (
        frame(spark, "calls", calls),
        frame(spark, "call_changes", []),
        frame(spark, "brand_model", []),
    )
    build_scorecard = cleaned_scorecard.agent_daily_scorecard
    partition_sizes = []

    def spy(joined_df, lookup_df):
        partition_sizes.extend(
            n
            for _, n in joined_df.groupBy(spark_partition_id())
            .agg(count("agent"))
            .collect()
        )
        return build_scorecard(joined_df, lookup_df)

    with patch.object(session, "ROWS_PER_TASK", 100), patch.object(
        cleaned_scorecard, "agent_daily_scorecard", spy
    ):
        scorecard_df = cleaned_scorecard.cleaned_agent_scorecard(*inputs)
    assert sum(partition_sizes) == len(calls)
    assert max(partition_sizes) <= 150
    assert scorecard_df.count() == 100 * num_tasks
    assert to_sorted_tuples(
        scorecard_df.filter("total_calls != 1"), "agent", "total_calls"
    ) == [("Desk 0", 2)]
    assert spark.conf.getAll == original_conf
