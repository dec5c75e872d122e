"""Weekly agent funnel across leads, calls and dashboards: assignments, calls, contacts and net bookings."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    getbit,
    lit,
    lower,
    try_subtract,
    try_sum,
    when,
    zeroifnull,
)

from ringtally.functions.clock import week_start
from ringtally.layouts import INSURANCE
from ringtally.operators.calls import AGENT_KEYS, get_dated_calls, having
from ringtally.operators.dashboard import kpi_dashboard
from ringtally.operators.scraped import get_latest_runs, build_typed_scorecard
from ringtally.sources.tables import read_scraped, read_tables

_AGENT_WEEK = [*AGENT_KEYS, "week_start"]
_WEEKDAY_CALLS = [f"calls_{weekday}" for weekday in range(7)]
_COUNTS = ["assigned", "leads_called", "leads_contacted", *_WEEKDAY_CALLS]
_REPORTED = ["bookings", "cancelled", "rescheduled"]


def _assignments(interactions: DataFrame) -> DataFrame:
    return having(interactions, "assigned_at").select(
        "client",
        lower("agent").alias("agent_key"),
        week_start(col("assigned_at").cast("date")).alias("week_start"),
        lit(1).alias("assigned"),
    )


def _aggregate_weekly_lead_calls(calls: DataFrame) -> DataFrame:
    """Count calls by weekday for each agent, week and lead. Calls with a null lead ID are grouped into one row."""
    by_weekday = (
        count_if(F.weekday("call_date") == day).alias(name)
        for day, name in enumerate(_WEEKDAY_CALLS)
    )
    return (
        get_dated_calls(calls)
        .withColumn("week_start", week_start(col("call_date")))
        .groupBy(*_AGENT_WEEK, "interaction_id")
        .agg(
            *by_weekday,
            (count("contacted_lead") > 0).cast("int").alias("leads_contacted"),
        )
        .withColumn("leads_called", col("interaction_id").isNotNull().cast("int"))
    )


def _get_latest_valid_report_rows(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the rows of each day's latest insurance run, considering only runs with valid KPIs."""
    runs = runs.filter(col("kind") == INSURANCE.kind)
    valid_runs = (
        kpi_dashboard(runs, build_typed_scorecard(runs, rows))
        .filter(col("status") == "ok")
        .select(*runs.columns)
    )
    return build_typed_scorecard(get_latest_runs(valid_runs), rows).select(
        "client",
        # As in the call log, an empty name and a null name are treated as different agents.
        lower("agent").alias("agent_key"),
        week_start(col("report_date")).alias("week_start"),
        call_function("shiftleft", lit(1), F.weekday("report_date")).alias(
            "weekday_bit"
        ),
        col("fresh_bookings").alias("bookings"),
        "cancelled",
        "rescheduled",
    )


def renewal_funnel(
    interactions: DataFrame, calls: DataFrame, runs: DataFrame, rows: DataFrame
) -> DataFrame:
    """Return one row per client, lowercased agent and week (starting Monday) found in any source.

    Rows with a null date are dropped, and duplicates are counted. Counts default to 0 when a source has no rows, while
    dashboard sums are null when `reported_days` is 0. `calls_per_booking` divides calls on reported days only by
    bookings net of cancellations, so a missed capture doesn't inflate it; it is null unless net bookings are positive.

    The sources are unioned and aggregated rather than joined. Calls are carried as seven weekday sums and reported days
    as a bitmask, so the log is scanned once and the auto dialler's skewed week is pre-aggregated before the shuffle.
    """
    sources = [
        _assignments(interactions),
        _aggregate_weekly_lead_calls(calls),
        _get_latest_valid_report_rows(runs, rows),
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
    weekly_totals = unioned.groupBy(*_AGENT_WEEK).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _COUNTS),
        *(try_sum(name).alias(name) for name in _REPORTED),
        zeroifnull(bit_or("weekday_bit")).alias("reported"),
    )
    reported_calls = sum(
        col(name) * getbit("reported", lit(day))
        for day, name in enumerate(_WEEKDAY_CALLS)
    )
    net_bookings = try_subtract("bookings", "cancelled")
    return weekly_totals.select(
        *_AGENT_WEEK,
        "assigned",
        sum(map(col, _WEEKDAY_CALLS)).alias("calls"),
        "leads_called",
        "leads_contacted",
        bit_count("reported").cast("long").alias("reported_days"),
        *_REPORTED,
        when(net_bookings > 0, reported_calls / net_bookings).alias(
            "calls_per_booking"
        ),
    )


def run_renewal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each agent's weekly funnel from assigned leads to net bookings, including calls per booking."""
    return renewal_funnel(
        *read_tables(spark, data_dir, "interactions", "calls"),
        *read_scraped(spark, data_dir),
    )
