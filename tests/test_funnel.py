"""Validate the renewal funnel against hand-calculated results for one week."""

from datetime import date, datetime

from ringtally.analytics.funnel import run_renewal_funnel
from tests.support.tables import (
    DEFAULT_DATE,
    get_physical_plan,
    to_sorted_tuples,
    write_tables,
)

HEADERS = ["creName", "Calls", "Contacts", "Fresh Appt", "Cancel", "Re-Appt"]


def test_booking_rate_uses_only_calls_from_days_with_a_valid_run(spark, tmp_path):
    tuesday = date(2024, 1, 16)
    base_run = {"headers": HEADERS, "data_avail": "5"}
    contact = {"agent": "Ana", "interaction_id": 1, "primary_disposition": "Contacts"}
    data_dir = write_tables(
        tmp_path,
        interactions=[
            {"agent": "ANA", "assigned_at": datetime(2024, 1, 21, 23)},
            {"agent": "Ana"},
        ],
        calls=[
            contact,
            contact,
            {"agent": "ana"},
            {"agent": "Ana", "interaction_id": 2, "call_date": tuesday},
            {},
        ],
        scraped_reports=[
            base_run | {"report_id": report_id} for report_id in (1, 2, 3)
        ],
        scraped_rows=[
            {"report_id": 1, "row_pos": 0, "cells": ["Ana", "1", "1", "9", "0", "0"]},
            {"report_id": 2, "row_pos": 0, "cells": ["Ana", "3", "2", "3", "1", "4"]},
            {"report_id": 2, "row_pos": 1, "cells": ["", "1", "1", "1", "1", "0"]},
            {"report_id": 3, "row_pos": 0, "cells": ["Ana", "3", "2", "n/a", "1", "4"]},
        ],
    )
    funnel = run_renewal_funnel(spark, data_dir)
    assert get_physical_plan(funnel).count("primary_disposition:string") == 1
    assert to_sorted_tuples(funnel, *funnel.columns[1:]) == [
        (None, DEFAULT_DATE, 0, 1, 0, 0, 0, None, None, None, None),
        ("", DEFAULT_DATE, 0, 0, 0, 0, 1, 1, 1, 0, None),
        ("ana", DEFAULT_DATE, 1, 4, 2, 1, 1, 3, 1, 4, 1.5),
    ]
