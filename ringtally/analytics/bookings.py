"""Fresh booking trends from the scraped dashboards, using only the latest snapshot of each day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    first,
    row_number,
    try_divide,
    try_subtract,
    try_sum,
    unix_date,
    when,
)

from ringtally.functions.clock import month_start
from ringtally.functions.numbers import strict_sum
from ringtally.layouts import is_known_kind
from ringtally.operators.calls import having
from ringtally.operators.ranking import leaderboards, rank_distinct_values
from ringtally.operators.scraped import (
    DASHBOARD_KEYS,
    REPORT_KEYS,
    get_latest_runs,
    build_typed_scorecard,
)
from ringtally.scratch import materialize
from ringtally.sources.tables import read_scraped


def select_effective_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each client, known kind and date."""
    return get_latest_runs(runs.filter(is_known_kind()))


def booked_rows(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return typed rows from the latest runs, keeping those with an agent name and parseable bookings."""
    return having(
        build_typed_scorecard(select_effective_runs(runs), rows),
        "agent_key",
        "fresh_bookings",
    )


def dashboard_trend(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute daily team totals with the day-over-day change, week-over-week change and seven-day mean of bookings.

    A total is null if any of its cells cannot be parsed, and the null propagates to changes derived from it.
    """
    effective_runs = materialize(select_effective_runs(runs))
    totals = (
        build_typed_scorecard(effective_runs, rows)
        .groupBy("report_id")
        .agg(
            strict_sum("calls").alias("calls"),
            strict_sum("fresh_bookings").alias("bookings"),
        )
    )
    date_window = Window.partitionBy(*DASHBOARD_KEYS).orderBy("day")

    def compute_bookings_change(days: int) -> Column:
        return try_subtract(
            "bookings", first("bookings").over(date_window.rangeBetween(-days, -days))
        )

    return (
        effective_runs.join(totals, "report_id", "left")
        .withColumn("day", unix_date("report_date"))
        .select(
            *(*REPORT_KEYS, "report_id", "calls", "bookings"),
            compute_bookings_change(1).alias("day_change"),
            compute_bookings_change(7).alias("week_change"),
            avg("bookings")
            .over(date_window.rangeBetween(-6, 0))
            .alias("mean_bookings_7d"),
        )
    )


def leaderboard_streaks(
    runs: DataFrame, rows: DataFrame, min_reports: int = 3
) -> DataFrame:
    """Find streaks of consecutive reports in which an agent is only on the top or only on the bottom leaderboard.

    Dates without a report don't break a streak.
    """
    run_no = row_number().over(
        Window.partitionBy(*DASHBOARD_KEYS).orderBy("report_date")
    )
    boards = leaderboards(
        build_typed_scorecard(
            select_effective_runs(runs).withColumn("run_no", run_no), rows
        ),
        "fresh_bookings",
    )
    streak_keys = [*DASHBOARD_KEYS, "agent_key", "board"]
    return (
        having(boards, "agent_key")
        .groupBy(*REPORT_KEYS, "run_no", "agent_key")
        .agg(
            bool_or(col("board") == "top").alias("top"),
            bool_or(col("board") == "bottom").alias("bottom"),
        )
        .filter(col("top") != col("bottom"))
        .withColumn("board", when(col("top"), "top").otherwise("bottom"))
        .withColumn(
            "streak",
            col("run_no")
            - row_number().over(Window.partitionBy(*streak_keys).orderBy("run_no")),
        )
        .groupBy(*streak_keys, "streak")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            count("*").alias("reports"),
        )
        .filter(col("reports") >= min_reports)
        .drop("streak")
    )


def monthly_booking_leaderboards(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each dashboard's monthly top and bottom ten agents by fresh bookings, breaking ties by name."""
    month_keys = [*DASHBOARD_KEYS, "month_start"]
    totals = (
        booked_rows(runs, rows)
        .withColumn("month_start", month_start(col("report_date")))
        .groupBy(*month_keys, "agent_key")
        .agg(
            try_sum("fresh_bookings").alias("bookings"),
            count_distinct("report_date").alias("days_listed"),
        )
    )
    boards = leaderboards(totals, "bookings", month_keys, tie_break="agent_key")
    return boards.select(
        *month_keys, "board", "position", "agent_key", "bookings", "days_listed"
    )


def network_agent_ranking(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Rank agents by total bookings, both network-wide and within their client.

    `cumulative_share` is the fraction of all bookings made by agents with an equal or higher total. Ranks
    and shares are computed on distinct totals to avoid sorting all agents in a single task.
    """
    agent_keys = ["kind", "client", "agent_key"]
    totals = materialize(
        booked_rows(runs, rows)
        .groupBy(*agent_keys)
        .agg(try_sum("fresh_bookings").alias("bookings"))
    )
    kind_window = Window.partitionBy("kind")
    bookings_sum = F.sum(col("holders") * col("bookings").cast("double"))
    network_ranks = rank_distinct_values(
        totals, ["kind"], "bookings", "network_rank"
    ).withColumn(
        "cumulative_share",
        try_divide(
            bookings_sum.over(kind_window.orderBy(desc("bookings"))),
            bookings_sum.over(kind_window),
        ),
    )
    return (
        totals.join(network_ranks, ["kind", "bookings"], "left")
        .join(
            rank_distinct_values(totals, DASHBOARD_KEYS, "bookings", "client_rank"),
            [*DASHBOARD_KEYS, "bookings"],
            "left",
        )
        .select(
            *agent_keys, "bookings", "network_rank", "client_rank", "cumulative_share"
        )
    )


def run_dashboard_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily team totals with day-over-day and week-over-week changes."""
    return dashboard_trend(*read_scraped(spark, data_dir))


def run_leaderboard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agents on the top or bottom leaderboard for three or more consecutive reports."""
    return leaderboard_streaks(*read_scraped(spark, data_dir))


def run_monthly_booking_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's monthly top and bottom ten agents by fresh bookings."""
    return monthly_booking_leaderboards(*read_scraped(spark, data_dir))


def run_network_agent_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents across all clients by total fresh bookings."""
    return network_agent_ranking(*read_scraped(spark, data_dir))
