"""Tests for the physical plan properties required to run at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ringtally import catalog
from ringtally.operators.brands import attach_brand
from ringtally.operators.joins import with_group_aggregates
from ringtally.operators.reports import booking_report, insurance_report
from ringtally.operators.scorecard import agent_daily_scorecard
from ringtally.plans.reports import get_latest_captures
from ringtally.sources.pages import parse_pages
from ringtally.sources.tables import read_table, read_tables
from tests.support.tables import DEFAULT_DATE, frame, get_physical_plan


def test_scorecard_pushes_down_date_filters_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(
        agent_daily_scorecard(
            *read_tables(spark, sample_dir, "calls", "brand_model"),
            DEFAULT_DATE,
            DEFAULT_DATE,
        )
    )
    assert (
        f"GreaterThanOrEqual(call_date,{DEFAULT_DATE}), LessThanOrEqual(call_date,{DEFAULT_DATE})"
        in plan
    )
    assert "recorded_at" not in plan
    assert "BroadcastHashJoin" in plan
    assert not re.search("Expand|Python|Arrow|SinglePartition", plan)


def test_scorecard_prunes_date_partitions(spark, tmp_path):
    calls = frame(spark, "calls", [{}, {"call_date": date(2024, 1, 16)}])
    calls.write.partitionBy("call_date").parquet(f"{tmp_path}/calls.parquet")
    calls = read_table(spark, str(tmp_path), "calls")
    lookup = frame(spark, "brand_model", [])
    assert re.search(
        f"PartitionFilters: .*>= {DEFAULT_DATE}",
        get_physical_plan(
            agent_daily_scorecard(calls, lookup, DEFAULT_DATE, DEFAULT_DATE)
        ),
    )


def test_scorecard_does_not_sort_before_aggregation(spark, sample_dir):
    tree = get_physical_plan(
        agent_daily_scorecard(*read_tables(spark, sample_dir, "calls", "brand_model"))
    ).partition("\n\n")[0]
    nodes_bottom_up = re.findall(r"- (\w+)", tree.partition("Scan parquet")[0])[::-1]
    assert not any(
        "Sort" in node
        for node in nodes_bottom_up[: nodes_bottom_up.index("Exchange") + 2]
    )


def test_daily_run_parses_only_latest_pages_with_full_parallelism(spark, tmp_path):
    pages = [{"report_id": i, "client": f"Client {i % 40}"} for i in range(80)]
    frame(spark, "report_pages", pages).coalesce(1).write.partitionBy(
        "report_date"
    ).parquet(f"{tmp_path}/pages")
    captures = get_latest_captures(
        spark.read.parquet(f"{tmp_path}/pages"), DEFAULT_DATE, DEFAULT_DATE
    )
    assert re.search(
        r"(?s)MapInArrow.*Window.*Scan parquet",
        get_physical_plan(captures).partition("\n\n")[0],
    )
    assert captures.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("report", [booking_report, insurance_report])
def test_page_report_requires_no_shuffle(spark, sample_dir, report):
    plan = get_physical_plan(
        report(parse_pages(read_table(spark, sample_dir, "report_pages")))
    )
    assert "Exchange" not in plan
    assert len(re.findall(r"\) MapInArrow", plan)) == 1


@pytest.mark.parametrize(
    "name", ["leaderboards", "call_log_leaderboards", "call_audit_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(catalog.queries()[name](spark, sample_dir)),
    )


def test_missing_reports_prunes_html_column(spark, sample_dir):
    assert "html" not in get_physical_plan(
        catalog.queries()["missing_reports"](spark, sample_dir)
    )


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with auto-broadcast disabled and low skew thresholds to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


@pytest.fixture
def skewed(without_broadcasts):
    return without_broadcasts.range(30_000, numPartitions=4).selectExpr(
        "id", "string(if(id % 2 = 0, 0, id)) AS model"
    )


def test_group_aggregate_join_splits_skewed_partition(skewed):
    with_counts = with_group_aggregates(skewed, ["model"], count("*").alias("calls"))
    totals = with_counts.groupBy("model").agg(F.sum(col("id") / col("calls")))
    totals.collect()
    assert "skew=true" in get_physical_plan(totals)


def test_brand_join_splits_skewed_partition_without_broadcast(
    without_broadcasts, skewed
):
    with_brand = attach_brand(
        skewed,
        frame(without_broadcasts, "brand_model", [{"model": "0", "brand": "Hot"}]),
    )
    assert sum(call.brand == "Hot" for call in with_brand.collect()) == 15_000
    assert "skew=true" in get_physical_plan(with_brand)
