from datetime import date

import pyarrow.parquet as pq
import pytest

from ringtally.operators.scorecard import SCORECARD_LABELS, agent_daily_scorecard
from ringtally.sources.tables import CALL_DETAIL_FIELDS, MissingColumnError, read_calls
from tests.support.tables import DEFAULT_DATE, make_arrow_table, frame, to_sorted_tuples

PREVIOUS_DATE = date(2024, 1, 14)


@pytest.fixture
def calls(spark):
    rows = [
        (1, "agent_a", DEFAULT_DATE, "09:05:59", "initiated", "Contacts", 100, 1, "m1"),
        (2, "agent_a", DEFAULT_DATE, "12:00:00", "initiated", "Contacts", 100, 6, "m1"),
        (
            3,
            "agent_a",
            DEFAULT_DATE,
            "17:30:00",
            "failed",
            "NonContacts",
            101,
            None,
            "m2",
        ),
        (
            4,
            "agent_a",
            PREVIOUS_DATE,
            "08:00:00",
            "initiated",
            "Contacts",
            102,
            1,
            "m1",
        ),
        (5, "agent_b", DEFAULT_DATE, "8:15:00", "initiated", "Contacts", None, 2, "m9"),
        (
            6,
            "Agent_B",
            DEFAULT_DATE,
            "10:00:00",
            "INITIATED",
            "contacts",
            200,
            43,
            "m9",
        ),
        (7, "agent_c", DEFAULT_DATE, "00:00:00", "initiated", "Contacts", 300, 3, "M3"),
        (None, "agent_d", DEFAULT_DATE, "junk", None, None, 400, 1, None),
        (9, None, DEFAULT_DATE, "11:00:00", "initiated", "NonContacts", 500, 5, "m2"),
        (
            None,
            None,
            DEFAULT_DATE,
            "23:59:59",
            "initiated",
            "NonContacts",
            501,
            11,
            "m2",
        ),
        (10, "agent_a", None, "09:00:00", "initiated", "Contacts", 103, 1, "m1"),
    ]
    return frame(
        spark,
        "calls",
        [dict(zip(["call_id", *CALL_DETAIL_FIELDS], row)) for row in rows],
    )


@pytest.fixture
def lookup(spark):
    rows = [("m1", "BrandA"), ("m2", "BrandB"), ("m3", "BrandA"), ("m3", "BrandC")]
    return frame(
        spark,
        "brand_model",
        [{"model": model, "brand": brand} for model, brand in rows],
    )


def test_daily_scorecard_matches_hand_computed_values(calls, lookup):
    assert to_sorted_tuples(
        agent_daily_scorecard(calls, lookup, DEFAULT_DATE, DEFAULT_DATE),
        "position",
        *SCORECARD_LABELS
    ) == [
        # An invalid time sorts first. With no non-null call IDs, the contact rate's denominator is zero.
        (1, None, "agent_d", None, None, 1, 0, 0, 0, None),
        # A duplicate model in the lookup fans out the join, so one call is counted twice.
        (2, "BrandA", "agent_c", "12:00 AM", "12:00 AM", 2, 2, 1, 2, "100%"),
        # Two calls are labelled as contacts, but only one has a code that counts as a contact.
        (3, "BrandA", "agent_a", "09:05 AM", "05:30 PM", 3, 2, 1, 2, "33%"),
        # This agent starts earlier, but the sort key is the lexicographic minimum: '10:00:00' < '8:15:00'.
        (4, None, "Agent_B", "08:15 AM", "10:00 AM", 2, 2, 1, 2, "50%"),
        (5, "BrandB", None, "11:00 AM", "11:59 PM", 2, 2, 0, 0, "200%"),
    ]


@pytest.mark.parametrize(
    ("bounds", "dates"),
    [
        ({}, [PREVIOUS_DATE, DEFAULT_DATE]),
        ({"start": DEFAULT_DATE}, [DEFAULT_DATE]),
        ({"end": PREVIOUS_DATE}, [PREVIOUS_DATE]),
    ],
)
def test_date_bounds_are_inclusive_and_optional(calls, lookup, bounds, dates):
    assert (
        sorted(
            {
                row.report_date
                for row in agent_daily_scorecard(calls, lookup, **bounds).collect()
            }
        )
        == dates
    )


def test_excluded_codes_are_configurable(calls, lookup):
    scorecard = agent_daily_scorecard(calls, lookup, end=PREVIOUS_DATE, excluded=[1])
    assert to_sorted_tuples(scorecard, "contacts", "contact_pct") == [(1, "0%")]


def test_error_lists_missing_columns(calls, lookup):
    with pytest.raises(
        MissingColumnError, match="call log lacks the column.s. call_time, model"
    ):
        agent_daily_scorecard(calls.drop("call_time", "model"), lookup)


def test_read_calls_raises_when_file_lacks_schema_column(spark, tmp_path):
    pq.write_table(
        make_arrow_table("calls", [{}]).drop_columns("agent"),
        tmp_path / "calls.parquet",
    )
    with pytest.raises(
        MissingColumnError, match="calls.parquet lacks the column.s. agent"
    ):
        read_calls(spark, str(tmp_path))
