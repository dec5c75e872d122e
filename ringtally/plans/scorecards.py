"""Publish and backfill the scorecard table, and refresh it for late-arriving calls."""

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, lower

from ringtally.functions.numbers import sum_columns
from ringtally.operators.calls import (
    CLIENT_DAY_KEYS,
    filter_report_date,
    filter_call_dates,
)
from ringtally.operators.joins import join_null_safe, join_skew_safe
from ringtally.operators.scorecard import SCORECARD_SCHEMA, agent_daily_scorecard
from ringtally.scratch import materialize, new_output_path
from ringtally.sources.stored import StoredTable
from ringtally.sources.tables import read_tables

log = logging.getLogger(__name__)


def scorecard_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the published scorecard table, partitioned by report date."""
    return StoredTable(
        spark, f"{output_dir}/scorecard", SCORECARD_SCHEMA, "report_date"
    )


def backfill_checkpoint_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of completed backfill dates, partitioned by the attempt that published them."""
    return StoredTable(
        spark,
        f"{output_dir}/scorecard_backfill",
        "report_date date, attempt int",
        "attempt",
    )


def _list_call_dates(calls: DataFrame) -> list[date]:
    return sorted(
        day
        for (day,) in filter_report_date(calls).select("call_date").distinct().collect()
    )


def _recorded_before(cutoff: datetime) -> Column:
    return col("recorded_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")


def publish_scorecard(
    calls: DataFrame,
    brand_model: DataFrame,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> StoredTable:
    """Overwrite only the scorecard partitions from `start` through `end` (all dates by default).

    Dates in the range that no longer have calls are truncated, even if the range is open-ended.
    """
    table = scorecard_table(calls.sparkSession, output_dir)
    existing_partitions = table.partitions_between(start, end)
    scorecard = agent_daily_scorecard(calls, brand_model, start, end)
    table.replace(
        materialize(scorecard) if existing_partitions else scorecard,
        existing_partitions,
    )
    return table


def backfill_scorecard(
    calls: DataFrame,
    brand_model: DataFrame,
    output_dir: str,
    stop_after: date | None = None,
    dates_per_step: int = 31,
) -> list[date]:
    """Publish the dates not completed by an earlier attempt, oldest first, and return them.

    Dates are checkpointed only after their rows are written. Partial output that an interrupted attempt
    left for a date with no checkpoint is overwritten. Nothing is written if no dates are pending.
    """
    spark = calls.sparkSession
    checkpoint_table = backfill_checkpoint_table(spark, output_dir)
    attempt_by_date = dict(checkpoint_table.read().collect())
    attempt = max(attempt_by_date.values(), default=0) + 1
    pending_dates = [
        day for day in _list_call_dates(calls) if day not in attempt_by_date
    ]
    target_dates = [
        day for day in pending_dates if stop_after is None or day <= stop_after
    ]

    def write_checkpoint(dates: list[str | None], step: int) -> None:
        completed_dates = spark.range(1).select(
            explode(lit(dates).cast("array<date>")).alias("report_date")
        )
        checkpoint_table.add_batch(
            completed_dates.withColumn("attempt", lit(attempt)), step
        )

    for step, offset in enumerate(range(0, len(target_dates), dates_per_step)):
        dates = target_dates[offset : offset + dates_per_step]
        scorecard_table(spark, output_dir).replace(
            agent_daily_scorecard(filter_call_dates(calls, dates), brand_model)
        )
        write_checkpoint([str(day) for day in dates], step)
        log.info(
            "backfill attempt %d has finished %s through %s",
            attempt,
            dates[0],
            dates[-1],
        )
    if pending_dates and not target_dates:
        # Record the attempt even though it stopped before its first date.
        write_checkpoint([None], 0)
    return target_dates


def refresh_scorecard(
    calls: DataFrame, brand_model: DataFrame, output_dir: str, since: datetime
) -> DataFrame:
    """Recompute the client days that have a call recorded at or after `since`, and return their keys.

    Each client day is recomputed from all of its calls, so overlapping or repeated refreshes are idempotent.
    """
    late_calls = filter_report_date(calls.filter(~_recorded_before(since)))
    client_days = materialize(late_calls.select(*CLIENT_DAY_KEYS).distinct())
    affected_calls = join_skew_safe(
        filter_call_dates(calls, _list_call_dates(client_days)),
        client_days,
        CLIENT_DAY_KEYS,
        "semi",
    )
    refreshed_keys = client_days.withColumnRenamed("call_date", "report_date")
    table = scorecard_table(calls.sparkSession, output_dir)
    table.upsert(
        agent_daily_scorecard(affected_calls, brand_model),
        refreshed_keys.columns,
        scope=refreshed_keys,
    )
    return refreshed_keys


def run_agent_daily_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Publish the daily scorecard of every agent, and return the published table."""
    calls, brand_model = read_tables(spark, data_dir, "calls", "brand_model")
    return publish_scorecard(
        calls,
        brand_model,
        output_dir or new_output_path(spark, "scorecard"),
        start,
        end,
    ).read()


def run_scorecard_backfill_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: date = date(2024, 1, 21),
) -> DataFrame:
    """Backfill the scorecard in two attempts, and return each client day's totals and attempt number."""
    output_dir = output_dir or new_output_path(spark, "backfill")
    calls, brand_model = read_tables(spark, data_dir, "calls", "brand_model")
    backfill_scorecard(calls, brand_model, output_dir, stop_after)
    backfill_scorecard(calls, brand_model, output_dir)
    return (
        scorecard_table(spark, output_dir)
        .read()
        .groupBy("client", "report_date")
        .agg(count("*").alias("agents"), *sum_columns("total_calls", "contacts"))
        .join(backfill_checkpoint_table(spark, output_dir).read(), "report_date")
        .select("client", "report_date", "agents", "total_calls", "contacts", "attempt")
    )


def run_late_call_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2024, 2, 10),
) -> DataFrame:
    """Publish the scorecard as of `cutoff`, refresh it, and return before/after metrics per refreshed agent day."""
    output_dir = output_dir or new_output_path(spark, "refresh")
    calls, brand_model = read_tables(spark, data_dir, "calls", "brand_model")
    table = publish_scorecard(
        calls.filter(_recorded_before(cutoff)), brand_model, output_dir
    )

    def read_metrics(suffix: str) -> DataFrame:
        return table.read().select(
            *("client", "report_date", lower("agent").alias("agent_key")),
            col("total_calls").alias(f"calls_{suffix}"),
            col("contacts").alias(f"contacts_{suffix}"),
            col("unique_contacts").alias(f"unique_{suffix}"),
        )

    before = materialize(read_metrics("before"))
    refreshed_keys = refresh_scorecard(calls, brand_model, output_dir, cutoff)
    after = read_metrics("after").join(refreshed_keys, refreshed_keys.columns, "semi")
    join_keys = ["client", "report_date", "agent_key"]
    return join_null_safe(after, before, join_keys, "left").select(
        *before.columns, *after.drop(*join_keys).columns
    )
