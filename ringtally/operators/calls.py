"""Base views of the call log and the grouping keys used by reports."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, lower, when

from ringtally.functions.clock import (
    hour_of,
    is_clock_time,
    to_epoch_seconds,
    parse_clock_time,
)
from ringtally.functions.outcomes import is_contact

# Agent names and lead ids are only unique within a client.
CLIENT_DAY_KEYS = ["client", "call_date"]
AGENT_KEYS = ["client", "agent_key"]
AGENT_DAY_KEYS = ["client", "agent_key", "call_date"]
LEAD_KEYS = ["client", "interaction_id"]


def filter_report_date(
    rows: DataFrame,
    start: date | None = None,
    end: date | None = None,
    column: str = "call_date",
) -> DataFrame:
    """Keep rows with a non-null date between `start` and `end`, inclusive. Either bound may be omitted."""
    date_col = col(column)
    rows = rows.filter(date_col.isNotNull())
    if start is not None:
        rows = rows.filter(date_col >= start)
    return rows if end is None else rows.filter(date_col <= end)


def filter_call_dates(calls: DataFrame, dates: Iterable[date | str]) -> DataFrame:
    """Keep calls on the given dates. The filter prunes the scan."""
    return calls.filter(
        col("call_date").isin([lit(str(day)).cast("date") for day in dates])
    )


def normalize_calls(calls: DataFrame) -> DataFrame:
    """Add `agent_key` (the lower-cased login), `is_contact` and `contacted_lead` (null for non-contacts)."""
    return calls.withColumns(
        {
            "agent_key": lower("agent"),
            "is_contact": is_contact(),
            "contacted_lead": when(is_contact(), col("interaction_id")),
        }
    )


def get_dated_calls(calls: DataFrame) -> DataFrame:
    """Return normalized calls with a non-null date."""
    return normalize_calls(filter_report_date(calls))


def get_timed_calls(calls: DataFrame) -> DataFrame:
    """Return dated calls with a valid time, adding `call_second` of the day, `call_hour` and `moment` (epoch seconds)."""
    call_second = col("call_second")
    return (
        get_dated_calls(calls)
        .filter(is_clock_time(col("call_time")))
        .withColumn("call_second", parse_clock_time(col("call_time")))
        .withColumns(
            {
                "call_hour": hour_of(call_second),
                "moment": to_epoch_seconds(col("call_date"), call_second),
            }
        )
    )


def having(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the scan."""
    for column in columns:
        rows = rows.filter(col(column).isNotNull())
    return rows


def call_and_contact_aggregates() -> list[Column]:
    """Return aggregate expressions that count `calls` and `contacts` over normalized calls."""
    return [count("*").alias("calls"), count_if("is_contact").alias("contacts")]
