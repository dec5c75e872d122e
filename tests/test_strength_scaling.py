"""Check that strength ratings run a Spark job per iteration only when a dashboard is too large for one task."""

from unittest.mock import patch

import pytest

from ringtally.models import solving
from ringtally.models.strength import run_agent_strength_ratings
from tests.support.tables import assert_same_rows, write_tables
from tests.support.writes import count_parquet_writes
from tests.test_solved_models import strengths


@pytest.fixture
def teams_dir(tmp_path):
    reports = [
        {
            "report_id": size,
            "client": f"Team {size}",
            "headers": ["creName", "Fresh Appt"],
        }
        for size in (2, 5)
    ]
    rows = [
        {
            "report_id": size,
            "row_pos": row_pos,
            "cells": [f"agent {row_pos}", str(row_pos % 3)],
        }
        for size in (2, 5)
        for row_pos in range(size)
    ]
    return write_tables(tmp_path, scraped_reports=reports, scraped_rows=rows)


def test_iterations_do_not_materialize_intermediate_results(spark, teams_dir):
    with count_parquet_writes() as write_spy:
        ratings_df = run_agent_strength_ratings(spark, teams_dir)
    assert write_spy.call_count <= 4
    assert_same_rows(ratings_df, list(strengths(teams_dir)), 2e-3)


def test_rates_dashboards_above_and_below_task_limit(spark, teams_dir):
    with patch.object(solving, "TASK_LIMIT", 3), count_parquet_writes() as write_spy:
        ratings_df = run_agent_strength_ratings(spark, teams_dir)
    assert write_spy.call_count > 4
    assert_same_rows(ratings_df, list(strengths(teams_dir)), 2e-3)
