"""Agent-level metrics from the call log. Duplicate rows are counted unless noted otherwise."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    first,
    greatest,
    lag,
    lit,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from ringtally.functions.clock import HOUR, month_start, to_timestamp_ntz, week_start
from ringtally.functions.numbers import (
    array_median,
    integer_divide,
    sum_if,
    sum_columns,
)
from ringtally.functions.outcomes import NOT_REACHED_CODES, is_reached
from ringtally.operators.calls import (
    AGENT_KEYS,
    AGENT_DAY_KEYS,
    CLIENT_DAY_KEYS,
    call_and_contact_aggregates,
    get_dated_calls,
    having,
    normalize_calls,
    get_timed_calls,
)
from ringtally.operators.ranking import leaderboards
from ringtally.scratch import materialize
from ringtally.sources.tables import read_calls


def _aggregate_daily_activity(
    calls: DataFrame, truncate_date: Callable[[Column], Column]
) -> DataFrame:
    """Count `calls`, `contacts` and `new_contacts` (leads not yet contacted in the period) per agent and day.

    Attributing each lead to its first contact date lets distinct counts over a period be computed as sums.
    """
    dated_calls = get_dated_calls(calls)
    call_events = dated_calls.select(
        *AGENT_DAY_KEYS, lit(True).alias("is_call"), "is_contact"
    )
    first_contacts = (
        having(dated_calls, "contacted_lead")
        .groupBy(*AGENT_KEYS, truncate_date(col("call_date")), "contacted_lead")
        .agg(F.min("call_date").alias("call_date"))
        .select(
            *AGENT_DAY_KEYS, lit(False).alias("is_call"), lit(False).alias("is_contact")
        )
    )
    conditions = {
        "calls": col("is_call"),
        "contacts": col("is_contact"),
        "new_contacts": ~col("is_call"),
    }
    return (
        call_events.union(first_contacts)
        .groupBy(*AGENT_DAY_KEYS)
        .agg(*(count_if(cond).alias(name) for name, cond in conditions.items()))
    )


def agent_weekly_scorecard(calls: DataFrame) -> DataFrame:
    """Compute each agent's weekly totals, distinct contacted leads, best day and week-over-week change in calls."""
    previous_week_window = (
        Window.partitionBy(*AGENT_KEYS)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        _aggregate_daily_activity(calls, week_start)
        .groupBy(*AGENT_KEYS, week_start(col("call_date")).alias("week_start"))
        .agg(
            count("*").alias("active_days"),
            *sum_columns("calls", "contacts"),
            F.sum("new_contacts").alias("unique_contacts"),
            F.min(struct(-col("contacts"), "call_date"))["call_date"].alias("best_day"),
        )
        .withColumn(
            "calls_change", col("calls") - first("calls").over(previous_week_window)
        )
    )


def agent_month_to_date(calls: DataFrame) -> DataFrame:
    """Compute month-to-date calls, contacts and distinct contacted leads per agent and working day."""
    mtd_window = Window.partitionBy(*AGENT_KEYS, month_start(col("call_date"))).orderBy(
        "call_date"
    )
    return _aggregate_daily_activity(calls, month_start).select(
        *AGENT_DAY_KEYS,
        F.sum("calls").over(mtd_window).alias("mtd_calls"),
        F.sum("contacts").over(mtd_window).alias("mtd_contacts"),
        F.sum("new_contacts").over(mtd_window).alias("mtd_unique_contacts"),
        "new_contacts",
    )


def call_log_leaderboards(calls: DataFrame) -> DataFrame:
    """Return each client's daily top and bottom ten agents by distinct contacted leads, breaking ties by name."""
    daily_totals = (
        get_dated_calls(having(calls, "agent"))
        .groupBy(*AGENT_DAY_KEYS)
        .agg(
            count_distinct("contacted_lead").alias("unique_contacts"),
            count("*").alias("calls"),
        )
    )
    boards = leaderboards(
        daily_totals, "unique_contacts", CLIENT_DAY_KEYS, tie_break="agent_key"
    )
    return boards.select(
        *CLIENT_DAY_KEYS, "board", "position", "agent_key", "unique_contacts", "calls"
    )


def disposition_mix(calls: DataFrame) -> DataFrame:
    """Compare each agent's disposition distribution with the pooled distribution of the client's other agents.

    `mix_distance` is the total variation distance, from 0 to 1. It equals the sum of the positive
    differences between agent and peer shares, so codes that the agent never uses need no rows.
    """
    code_keys = ["client", "disposition_id"]
    agent_code_counts = materialize(
        normalize_calls(having(calls, "agent", "disposition_id"))
        .groupBy(*code_keys, "agent_key")
        .count()
    )
    client_code_counts = (
        agent_code_counts.groupBy(*code_keys)
        .agg(F.sum("count").alias("code_calls"))
        .withColumn(
            "client_calls", F.sum("code_calls").over(Window.partitionBy("client"))
        )
    )
    agent_share = col("count") / col("calls")
    peer_share = try_divide(
        col("code_calls") - col("count"), col("client_calls") - col("calls")
    )
    share_diff = agent_share - peer_share
    return (
        agent_code_counts.join(client_code_counts, code_keys)
        .withColumn("calls", F.sum("count").over(Window.partitionBy(*AGENT_KEYS)))
        .groupBy(*AGENT_KEYS, "calls")
        .agg(
            *(
                sum_if(col("disposition_id") == code, "count").alias(f"code_{code}")
                for code in NOT_REACHED_CODES
            ),
            sum_if(is_reached(), "count").alias("reached"),
            F.min(struct(-col("count"), "disposition_id"))["disposition_id"].alias(
                "top_code"
            ),
            F.round(F.sum(share_diff + F.abs(share_diff)) / 2, 14).alias(
                "mix_distance"
            ),
        )
    )


def agent_work_sessions(calls: DataFrame, max_gap_seconds: int = 1_800) -> DataFrame:
    """Sessionize each agent's daily calls, starting a new session after a gap longer than `max_gap_seconds`.

    Calls in a time bucket of that length always belong to the same session. Pre-aggregating by bucket
    before the shuffle leaves only a few dozen rows to sort per day, even for an auto dialler.
    """
    day_window = Window.partitionBy(*AGENT_DAY_KEYS).orderBy("started")
    gap = col("started") - lag("ended").over(day_window)
    return (
        get_timed_calls(having(calls, "agent"))
        .groupBy(
            *AGENT_DAY_KEYS, integer_divide(col("call_second"), max_gap_seconds + 1)
        )
        .agg(
            F.min("moment").alias("started"),
            F.max("moment").alias("ended"),
            *call_and_contact_aggregates(),
        )
        .withColumn("break_seconds", when(gap > max_gap_seconds, gap))
        .withColumn(
            "session_no", (count("break_seconds").over(day_window) + 1).cast("int")
        )
        .groupBy(*AGENT_DAY_KEYS, "session_no")
        .agg(
            to_timestamp_ntz(F.min("started")).alias("started_at"),
            to_timestamp_ntz(F.max("ended")).alias("ended_at"),
            *sum_columns("calls", "contacts", "break_seconds"),
        )
    )


def agent_attendance(calls: DataFrame, grace_seconds: int = HOUR) -> DataFrame:
    """Count each agent's absences on client working days and starts more than `grace_seconds` later than usual.

    A working day has a call from any of the client's agents. The usual start is the lower median of first-call times.
    """
    daily_starts = (
        get_timed_calls(having(calls, "agent"))
        .groupBy(*AGENT_DAY_KEYS)
        .agg(F.min("call_second").alias("start"))
    )
    daily_starts = materialize(daily_starts)
    working_days = daily_starts.select(*CLIENT_DAY_KEYS).distinct()
    numbered_days = working_days.withColumn(
        "day_no", row_number().over(Window.partitionBy("client").orderBy("call_date"))
    )
    agent_window = Window.partitionBy(*AGENT_KEYS)
    absent_days = coalesce(
        col("day_no") - lag("day_no").over(agent_window.orderBy("day_no")) - 1, lit(0)
    )
    is_median = row_number().over(agent_window.orderBy("start")) == integer_divide(
        count("*").over(agent_window) + 1, 2
    )
    return (
        daily_starts.join(numbered_days, CLIENT_DAY_KEYS)
        .withColumns(
            {
                "absence": absent_days.cast("long"),
                "median": when(is_median, col("start")),
            }
        )
        .withColumn("usual_start", F.max("median").over(agent_window))
        .groupBy(*AGENT_KEYS)
        .agg(
            F.min("call_date").alias("first_day"),
            F.max("call_date").alias("last_day"),
            count("*").alias("active_days"),
            F.sum("absence").alias("absent_days"),
            F.max("absence").alias("longest_absence"),
            F.max("usual_start").alias("usual_start"),
            count_if(col("start") > col("usual_start") + grace_seconds).alias(
                "late_starts"
            ),
        )
    )


def agent_volume_anomalies(
    calls: DataFrame,
    history_days: int = 14,
    min_history_days: int = 7,
    threshold: float = 4,
) -> DataFrame:
    """Return days on which an agent's call volume is over `threshold` MADs from the median of their recent working days.

    Using the median and the median absolute deviation (MAD, with a minimum of 1) prevents one
    outlier from masking the next.
    """
    history_window = (
        Window.partitionBy(*AGENT_KEYS)
        .orderBy("call_date")
        .rowsBetween(-history_days, -1)
    )
    deviations = transform("history", lambda volume: F.abs(volume - col("usual_calls")))
    return (
        get_dated_calls(having(calls, "agent"))
        .groupBy(*AGENT_DAY_KEYS)
        .agg(count("*").alias("calls"))
        .withColumn("history", collect_list("calls").over(history_window))
        .filter(size("history") >= min_history_days)
        .withColumn("usual_calls", array_median(col("history")))
        .withColumn("spread", greatest(array_median(deviations), lit(1.0)))
        .withColumn("score", (col("calls") - col("usual_calls")) / col("spread"))
        .filter(F.abs("score") > threshold)
        .withColumn("direction", when(col("score") > 0, "high").otherwise("low"))
        .drop("history")
    )


def call_audit_sample(
    calls: DataFrame, sample_size: int = 5, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of `sample_size` contacts per agent and week for quality review.

    Selects the distinct call ids with the smallest seeded hashes, so duplicates do not bias the
    sample and the result is independent of row order and partitioning.
    """
    group_keys = [*AGENT_KEYS, "week_start"]
    contacts = get_dated_calls(having(calls, "client", "agent", "call_id")).filter(
        "is_contact"
    )
    call_ids = contacts.select(
        *AGENT_KEYS, week_start(col("call_date")).alias("week_start"), "call_id"
    ).distinct()
    sample_window = Window.partitionBy(*group_keys).orderBy(
        xxhash64(lit(seed), *group_keys, "call_id"), "call_id"
    )
    sampled_ids = call_ids.withColumn("pick", row_number().over(sample_window)).filter(
        col("pick") <= sample_size
    )
    population_sizes = call_ids.groupBy(*group_keys).agg(count("*").alias("population"))
    return sampled_ids.join(population_sizes, group_keys).select(
        *group_keys, "pick", "population", "call_id"
    )


def run_agent_weekly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly agent scorecards with a week-over-week comparison."""
    return agent_weekly_scorecard(read_calls(spark, data_dir))


def run_agent_month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date totals for each agent."""
    return agent_month_to_date(read_calls(spark, data_dir))


def run_call_log_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's daily top and bottom ten agents by distinct contacted leads."""
    return call_log_leaderboards(read_calls(spark, data_dir))


def run_disposition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agent's disposition distribution with that of their peers."""
    return disposition_mix(read_calls(spark, data_dir))


def run_agent_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's work sessions and the breaks between them."""
    return agent_work_sessions(read_calls(spark, data_dir))


def run_agent_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's absences and late starts."""
    return agent_attendance(read_calls(spark, data_dir))


def run_agent_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with unusually high or low call volume for each agent."""
    return agent_volume_anomalies(read_calls(spark, data_dir))


def run_call_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of five contacts per agent and week."""
    return call_audit_sample(read_calls(spark, data_dir))
