"""Individual scorecard measures, for reports that need only a subset or define them differently.

Each returns one row per client, lower-cased agent and date. Applied to `join_brand(calls, lookup)`
they match `agent_daily_scorecard`; applied to the raw call log they count every call once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from ringtally.functions.clock import parse_clock_time
from ringtally.functions.numbers import percent_half_up
from ringtally.functions.outcomes import NOT_REACHED_CODES, flag_reached
from ringtally.operators.calls import AGENT_DAY_KEYS, get_dated_calls


def _aggregate_by_agent_day(calls: DataFrame, *measures: Column) -> DataFrame:
    return get_dated_calls(calls).groupBy(*AGENT_DAY_KEYS).agg(*measures)


def count_agent_calls(calls: DataFrame) -> DataFrame:
    """Compute `total_calls`. Calls with a null agent form one group, and agents without calls are omitted."""
    return _aggregate_by_agent_day(calls, count("*").alias("total_calls"))


def get_first_last_call(calls: DataFrame) -> DataFrame:
    """Compute `first_second` and `last_second` of the day, ignoring calls without a valid time."""
    call_second = parse_clock_time(col("call_time"))
    return _aggregate_by_agent_day(
        calls,
        F.min(call_second).alias("first_second"),
        F.max(call_second).alias("last_second"),
    )


def count_calls_by_condition(
    calls: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the calls that meet each named condition."""
    return _aggregate_by_agent_day(
        calls,
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def unique_contacts(calls: DataFrame) -> DataFrame:
    """Compute `unique_contacts`, the exact count of distinct leads contacted."""
    return _aggregate_by_agent_day(
        calls, count_distinct("contacted_lead").alias("unique_contacts")
    )


def compute_contact_rate(
    calls: DataFrame, excluded_codes: Sequence[int] = NOT_REACHED_CODES
) -> DataFrame:
    """Compute `contact_pct`: calls with a code not in `excluded_codes`, as a percentage of calls with a `call_id`.

    The rate uses the outcome code rather than the label, and can exceed 100 when calls have a null `call_id`.
    """
    reached_count = count_if(flag_reached(col("disposition_id"), excluded_codes))
    return _aggregate_by_agent_day(
        calls, percent_half_up(reached_count, count("call_id")).alias("contact_pct")
    )


def get_agent_brand(calls_with_brand: DataFrame) -> DataFrame:
    """Select one `brand` to display for the agent, using the minimum so the result is deterministic."""
    return _aggregate_by_agent_day(calls_with_brand, F.min("brand").alias("brand"))
