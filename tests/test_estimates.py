"""Validate sketch estimates and samples against exact results."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from ringtally.analytics import estimates
from ringtally.analytics.agents import call_audit_sample
from ringtally.sources.tables import read_calls
from tests.support.tables import (
    assert_same_rows,
    frame,
    group_rows,
    records,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def many_leads_dir(spark, tmp_path_factory):
    """Generate enough leads per week to exceed sketch capacity and force estimation. Both clients use the same IDs."""
    template = frame(spark, "calls", [{"primary_disposition": "Contacts"}])
    calls = template.withColumn(
        "n", explode(sequence(lit(0), lit(400_000)))
    ).withColumns(
        {
            "client": expr("if(n % 2 = 0, 'North', 'South')"),
            "agent": expr("string(n % 97)"),
            "call_date": expr("date_add(call_date, n % 21)"),
            "call_time": expr(
                "concat_ws(':', pmod(hash(n, 1), 24), pmod(hash(n, 2), 60), pmod(hash(n, 3), 60))"
            ),
            "interaction_id": expr("pmod(xxhash64(n), 100000)"),
        }
    )
    input_dir = write_tables(tmp_path_factory.mktemp("many_leads"))
    pq.write_table(calls.drop("n").toArrow(), f"{input_dir}/calls.parquet")
    return input_dir


@pytest.fixture(params=["awkward", "many_leads"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def pair_by_key(estimated, exact, *keys):
    estimated, exact = group_rows(estimated, *keys), group_rows(exact, *keys)
    assert estimated.keys() == exact.keys()
    assert exact
    return [(*estimated[key], *exact[key]) for key in exact]


def test_unique_contacts(spark, data_dir):
    exact_sql = """
        SELECT client, grain, CASE grain WHEN 'week' THEN week_start WHEN 'month' THEN month_start END AS period_start,
               count(*) AS contacts, count(DISTINCT (client, interaction_id)) AS leads
        FROM dated, (VALUES ('week'), ('month'), ('all')) AS grains(grain)
        WHERE is_contact AND interaction_id NOT NULL GROUP BY grain, period_start, ROLLUP (client)"""
    result = estimates.run_approx_unique_contacts(spark, data_dir)
    for actual, expected in pair_by_key(
        result, fetch_sql_rows(data_dir, exact_sql), "client", "grain", "period_start"
    ):
        assert actual["contacts"] == expected["contacts"]
        assert actual["unique_contacts"] == pytest.approx(
            expected["leads"], rel=0.03, abs=1
        )


def test_weekly_overlap(spark, data_dir):
    weeks = """SELECT client, week_start, list(DISTINCT interaction_id) AS leads
               FROM dated WHERE interaction_id NOT NULL GROUP BY ALL"""
    weeks = fetch_sql_rows(data_dir, weeks)
    exact = [
        {
            "client": earlier["client"],
            "earlier_week": earlier["week_start"],
            "later_week": later["week_start"],
        }
        | {"earlier": set(earlier["leads"]), "later": set(later["leads"])}
        for earlier in weeks
        for later in weeks
        if earlier["client"] == later["client"]
        and earlier["week_start"] < later["week_start"]
    ]
    result = estimates.run_approx_weekly_lead_overlap(spark, data_dir)
    for actual, expected in pair_by_key(
        result, exact, "client", "earlier_week", "later_week"
    ):
        assert actual["earlier_leads"] == pytest.approx(
            len(expected["earlier"]), rel=0.03
        )
        assert actual["later_leads"] == pytest.approx(len(expected["later"]), rel=0.03)
        intersection = expected["earlier"] & expected["later"]
        union = expected["earlier"] | expected["later"]
        assert actual["shared_leads"] == pytest.approx(
            len(intersection), abs=0.02 * len(union)
        )


def test_gap_quantiles(spark, data_dir):
    exact_sql = """
        SELECT client, list(gap ORDER BY gap) AS gaps
        FROM (SELECT client, call_second - lag(call_second) OVER shift AS gap
              FROM timed WHERE agent NOT NULL
              WINDOW shift AS (PARTITION BY client, agent_key, call_date ORDER BY call_second))
        WHERE gap > 0 GROUP BY ROLLUP (client)"""
    result = estimates.run_approx_call_gap_quantiles(spark, data_dir)
    for actual, expected in pair_by_key(
        result, fetch_sql_rows(data_dir, exact_sql), "client"
    ):
        gaps, n = expected["gaps"], len(expected["gaps"])
        assert (actual["gaps"], actual["longest"]) == (n, gaps[-1])
        for percentile in (50, 90, 99):
            low = max(math.floor((percentile - 0.2) * n / 100), 1)
            high = min(math.ceil((percentile + 0.2) * n / 100), n)
            assert gaps[low - 1] <= actual[f"p{percentile}"] <= gaps[high - 1]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_audit_sample_covers_all_strata_and_is_unbiased_and_deterministic(
    request, spark, tables
):
    input_dir = request.getfixturevalue(tables)
    strata_keys = ("client", "agent_key", "week_start")
    eligible_sql = """SELECT DISTINCT client, agent_key, week_start, call_id FROM dated
                  WHERE is_contact AND agent NOT NULL AND call_id NOT NULL ORDER BY call_id"""
    populations = group_rows(fetch_sql_rows(input_dir, eligible_sql), *strata_keys)
    calls = read_calls(spark, input_dir)
    sample = records(call_audit_sample(calls))
    assert group_rows(sample, *strata_keys).keys() == populations.keys()
    relative_ranks = []
    for key, sampled_rows in group_rows(sample, *strata_keys).items():
        ids = [row["call_id"] for row in populations[key]]
        assert sorted(row["pick"] for row in sampled_rows) == list(
            range(1, min(len(ids), 5) + 1)
        )
        assert len({row["call_id"] for row in sampled_rows} & set(ids)) == len(
            sampled_rows
        )
        assert {row["population"] for row in sampled_rows} == {len(ids)}
        relative_ranks += [
            (ids.index(row["call_id"]) + 0.5) / len(ids) for row in sampled_rows
        ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) < 1 / math.sqrt(
        len(relative_ranks)
    )
    assert_same_rows(call_audit_sample(calls.union(calls).repartition(5)), sample)
