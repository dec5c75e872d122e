"""Standalone queries that run each step of the call-log scorecard on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ringtally.functions.clock import format_clock_12h, parse_clock_time
from ringtally.functions.numbers import percent_half_up, percent_label
from ringtally.functions.outcomes import is_contact, is_initiated, is_reached
from ringtally.operators import measures
from ringtally.operators.brands import enrich_calls, join_brand
from ringtally.operators.calls import (
    AGENT_DAY_KEYS,
    call_and_contact_aggregates,
    get_dated_calls,
    filter_report_date,
)
from ringtally.operators.render import project_labels
from ringtally.operators.scorecard import (
    SCORECARD_LABELS,
    agent_daily_scorecard,
    sort_by_first_call,
)
from ringtally.sources.tables import read_calls, read_tables


def run_enriched_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every call with its brand, parsed time and outcome flags."""
    return enrich_calls(*read_tables(spark, data_dir, "calls", "brand_model"))


def run_filter_report_date(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter calls to a report date range, by default keeping all calls with a non-null date."""
    return filter_report_date(read_calls(spark, data_dir), start, end)


def run_join_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join calls to the brand lookup by model, repeating a call for each matching lookup row."""
    return join_brand(*read_tables(spark, data_dir, "calls", "brand_model"))


def run_flag_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per dial status and outcome label, with each pair's initiated and contact flags."""
    by_status = read_calls(spark, data_dir).groupBy(
        "dial_status", "primary_disposition"
    )
    flags = {"is_initiated": is_initiated(), "is_contact": is_contact()}
    return by_status.agg(count("*").alias("calls")).withColumns(flags)


def run_flag_reached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per client and outcome code, and flag the codes that count as reached."""
    by_code = read_calls(spark, data_dir).groupBy("client", "disposition_id")
    return by_code.agg(count("*").alias("calls")).withColumn("is_reached", is_reached())


def run_parse_clock_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per raw time string and parse it to seconds since midnight, or null if invalid."""
    time_counts = (
        read_calls(spark, data_dir).groupBy("call_time").agg(count("*").alias("calls"))
    )
    return time_counts.withColumn("call_second", parse_clock_time(col("call_time")))


def run_agent_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total calls per agent and day."""
    return measures.count_agent_calls(run_join_brand(spark, data_dir))


def run_first_last_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last call times per agent and day, in seconds since midnight."""
    return measures.get_first_last_call(read_calls(spark, data_dir))


def run_format_clock_12h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last call times per agent and day, in 12-hour format."""
    labels = (
        format_clock_12h(col(f"{prefix}_second")).alias(f"{prefix}_call_time")
        for prefix in ("first", "last")
    )
    return run_first_last_call(spark, data_dir).select(*AGENT_DAY_KEYS, *labels)


def run_conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count initiated calls and contacts per agent and day."""
    conditions = {"initiated_calls": is_initiated(), "contacts": is_contact()}
    return measures.count_calls_by_condition(
        run_join_brand(spark, data_dir), conditions
    )


def run_unique_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct leads contacted per agent and day."""
    return measures.unique_contacts(read_calls(spark, data_dir))


def run_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of calls whose outcome code counts as reached, per agent and day."""
    return measures.compute_contact_rate(run_join_brand(spark, data_dir))


def run_percent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact rate per agent and day with its scorecard display label."""
    return run_contact_rate(spark, data_dir).withColumn(
        "label", percent_label(col("contact_pct"))
    )


def run_percent_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of calls labelled as contacts per agent and day, rounded half up."""
    daily_counts = (
        get_dated_calls(read_calls(spark, data_dir))
        .groupBy(*AGENT_DAY_KEYS)
        .agg(*call_and_contact_aggregates())
    )
    return daily_counts.withColumn(
        "contacts_pct", percent_half_up(col("contacts"), col("calls"))
    )


def run_agent_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display brand per agent and day."""
    return measures.get_agent_brand(run_join_brand(spark, data_dir))


def run_sort_by_first_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's position on their client's daily scorecard."""
    by_agent_day = get_dated_calls(read_calls(spark, data_dir)).groupBy(*AGENT_DAY_KEYS)
    return sort_by_first_call(
        by_agent_day.agg(
            F.min("agent").alias("agent"), F.min("call_time").alias("least_time_text")
        )
    )


def run_project_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily scorecard with columns renamed to their display labels."""
    scorecard = agent_daily_scorecard(
        *read_tables(spark, data_dir, "calls", "brand_model")
    )
    return project_labels(
        scorecard, SCORECARD_LABELS, keep=["client", "report_date", "position"]
    )
