import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from ringtally.operators.dashboard import KPI_LABELS, kpi_dashboard
from ringtally.operators.ranking import bottom_k, top_k
from ringtally.operators.scraped import build_typed_scorecard
from tests.support.tables import frame, to_sorted_tuples

HEADERS = ["creName", "Calls", "Contacts", "Fresh Appt", "Cancel", "Re-Appt"]
ROWS = [line.split() for line in """agent_a 20 9 5 1 0
                   agent_b 15 6 3 0 1
                   agent_c 15 6 3 0 0
                   agent_d 5 1 0 0 0
                   agent_e 0 0 0 0 0
                   agent_f 5 1 0 1 0
                   agent_g 30 18 12 2 3
                   agent_h 10 3 1 0 0
                   agent_i 10 3 1 0 1
                   agent_j 20 7 3 0 0
                   agent_k 5 1 0 0 0
                   agent_a 15 5 2 0 1""".splitlines()]


def test_validation_failure_nulls_all_kpis_of_affected_report_only(spark):
    max_bigint_row = ["agent_z", str(2**63 - 1), "0", "0", "0", "0"]
    cases = [
        ("ok", "1,250", HEADERS, ROWS),
        ("bad_page", None, HEADERS, ROWS),
        ("bad_page", "1", HEADERS, [*ROWS, [*ROWS[0], "extra"]]),
        ("missing_column", "1", [*HEADERS[:4], "Cancelled", "Re-Appt"], ROWS),
        ("no_rows", "1", HEADERS, []),
        ("bad_metric", "1", HEADERS, [*ROWS, ["agent_z", "1", "", "0", "0", "0"]]),
        ("bad_metric", "1", HEADERS, [*ROWS, ["agent_z", "1"]]),
        ("bad_metric", "1", HEADERS, [max_bigint_row, max_bigint_row]),
        ("zero_calls", "1", HEADERS, [ROWS[4]]),
    ]
    runs, rows = [], []
    for report_id, (_, data_avail, headers, table) in enumerate(cases):
        runs.append(
            {"report_id": report_id, "data_avail": data_avail, "headers": headers}
        )
        rows += [
            {"report_id": report_id, "row_pos": row_pos, "cells": cells}
            for row_pos, cells in enumerate(table)
        ]
    runs = frame(spark, "scraped_reports", runs)
    dashboard = kpi_dashboard(
        runs, build_typed_scorecard(runs, frame(spark, "scraped_rows", rows))
    )
    assert to_sorted_tuples(dashboard, "report_id", "status", *KPI_LABELS) == [
        # 150 calls / 12 agents = 12.5, which rounds half-to-even to 12.
        (0, "ok", 12, "1,250", 150, 12, 60, 40, 30, 4, 6),
        *(
            (report_id, case[0], *[None] * 9)
            for report_id, case in enumerate(cases)
            if report_id
        ),
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.integers(-2, 3), min_size=1, max_size=30), st.integers(1, 12))
def test_top_k_and_bottom_k_match_stable_sort(spark, bookings, k):
    df = spark.createDataFrame(
        list(enumerate(bookings)), "row_pos int, bookings int"
    ).repartition(3)
    for rank_fn, ascending in ((top_k, False), (bottom_k, True)):
        expected = (
            pd.Series(bookings)
            .sort_values(ascending=ascending, kind="stable")
            .index[:k]
        )
        assert to_sorted_tuples(
            rank_fn(df, "bookings", k, keys=[]), "position", "row_pos"
        ) == list(enumerate(expected, 1))
