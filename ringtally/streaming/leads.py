"""Streaming lead tables: the retry queue and response times for new assignments."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    date_add,
    explode,
    lit,
    size,
    when,
)

from ringtally.analytics.attempts import LEAD_DAY, lead_calls
from ringtally.functions.clock import (
    DAY,
    to_epoch_seconds,
    seconds_between,
    to_timestamp_ntz,
)
from ringtally.functions.numbers import sum_columns
from ringtally.operators.calls import LEAD_KEYS, having
from ringtally.operators.joins import join_skew_safe
from ringtally.scratch import new_output_path
from ringtally.streaming.live import RecountedTable, StatefulTable
from ringtally.streaming.replay import replay

# A lead is marked as exhausted once it reaches this many consecutive failed attempts.
MAX_FAILED_ATTEMPTS = 5


class StreamingRetryQueue(StatefulTable):
    """Leads with failed call attempts since their last contact. A late-arriving contact shortens or ends the streak.

    State and storage are keyed by lead and day, so even a hot key holds at most one entry per second of the day, and
    a call updates one stored row. A lead's result aggregates the days since its last contact; earlier days are dropped.
    """

    schema = (
        "client string, interaction_id bigint, call_date date, misses int, first_miss_at timestamp_ntz, "
        "last_miss_at timestamp_ntz, last_contact_at timestamp_ntz"
    )
    partition = "call_date"
    keys = (*LEAD_DAY,)

    def prepare(self, stream: DataFrame) -> DataFrame:
        def to_call_timestamp(second_of_day: Column) -> Column:
            return to_timestamp_ntz(to_epoch_seconds(col("call_date"), second_of_day))

        last_contact_second = F.max(when(col("is_contact"), col("call_second"))).alias(
            "contact"
        )
        lead_days = (
            lead_calls(stream)
            .groupBy(*LEAD_DAY)
            .agg(last_contact_second, collect_set("call_second").alias("seconds"))
        )
        failed_attempts = F.filter(
            "seconds", lambda second: second > coalesce("contact", lit(-1))
        )
        return lead_days.select(
            *LEAD_DAY,
            size(failed_attempts).alias("misses"),
            to_call_timestamp(array_min(failed_attempts)).alias("first_miss_at"),
            to_call_timestamp(array_max(failed_attempts)).alias("last_miss_at"),
            to_call_timestamp(col("contact")).alias("last_contact_at"),
        )

    def still_needed(self, df: DataFrame) -> DataFrame:
        last_contact_date = (
            F.max("last_contact_at").over(Window.partitionBy(*LEAD_KEYS)).cast("date")
        )
        is_obsolete = coalesce(col("call_date") < last_contact_date, lit(False))
        return (
            df.withColumn("is_over", is_obsolete)
            .filter(~col("is_over"))
            .drop("is_over")
        )

    def result(self) -> DataFrame:
        latest_timestamps = (
            F.max(column).alias(column)
            for column in ("last_miss_at", "last_contact_at")
        )
        return (
            self.still_needed(self.table.read())
            .groupBy(*LEAD_KEYS)
            .agg(
                *sum_columns("misses"),
                F.min("first_miss_at").alias("first_miss_at"),
                *latest_timestamps,
            )
            .filter(col("misses") > 0)
            .withColumn(
                "status",
                when(col("misses") >= MAX_FAILED_ATTEMPTS, "exhausted").otherwise(
                    "retry"
                ),
            )
        )


class StreamingAssignmentResponse(RecountedTable):
    """Every assigned lead with its first call within 24 hours. Calls may arrive before their assignment.

    A call can only match an assignment from the same or the previous day. The two streams are therefore joined using
    the stored events for a batch's dates and the adjacent dates, regardless of how far apart their rows arrive.
    """

    sources = ("interactions", "calls")
    schema = (
        "interaction_id bigint, client string, assigned_at timestamp_ntz, first_call_at timestamp_ntz, "
        "wait_seconds bigint, status string, assigned_on date"
    )
    partition = "assigned_on"
    shows_partition = False
    keys = (*LEAD_KEYS, "assigned_on")
    event_schema = "client string, interaction_id bigint, day date, assigned_at timestamp_ntz, call_second int"
    event_date = "day"

    def prepare(self, interactions: DataFrame, calls: DataFrame) -> DataFrame:
        day = col("assigned_at").cast("date").alias("day")
        assignments = having(interactions, "assigned_at").select(
            *LEAD_KEYS, day, "assigned_at"
        )
        call_events = lead_calls(calls).select(
            *LEAD_KEYS, col("call_date").alias("day"), "call_second"
        )
        return assignments.unionByName(call_events, allowMissingColumns=True)

    def recount(self, new_events: DataFrame) -> DataFrame:
        def explode_offset_dates(date_column: str, *offsets: int) -> Column:
            return explode(
                array(*(date_add(date_column, offset) for offset in offsets))
            ).alias("day")

        dates = self.events.partitions_of(
            new_events.select("day")
            .distinct()
            .select(explode_offset_dates("day", -1, 0, 1))
        )
        events = self.events.read(dates)
        assigned_at = col("assigned_at")
        latest_batch_id = F.max("batch_id").alias("batch_id")
        assignments = (
            having(events, "assigned_at")
            .groupBy(*LEAD_KEYS, col("day").alias("assigned_on"))
            .agg(F.min(assigned_at).alias("assigned_at"), latest_batch_id)
        )
        call_events = having(events, "call_second").select(
            *LEAD_KEYS, "day", "call_second", col("batch_id").alias("rung_in")
        )
        responses = (
            join_skew_safe(
                call_events,
                assignments.select("*", explode_offset_dates("assigned_on", 0, 1)),
                [*LEAD_KEYS, "day"],
            )
            .withColumn(
                "rung_at",
                to_timestamp_ntz(to_epoch_seconds(col("day"), col("call_second"))),
            )
            .filter(seconds_between(assigned_at, col("rung_at")).between(0, DAY - 1))
            .select(
                *self.keys, assigned_at, "rung_at", col("rung_in").alias("batch_id")
            )
        )
        return (
            assignments.unionByName(responses, allowMissingColumns=True)
            .groupBy(*self.keys, assigned_at)
            .agg(F.min("rung_at").alias("first_call_at"), latest_batch_id)
            .withColumn(
                "wait_seconds", seconds_between(assigned_at, col("first_call_at"))
            )
            .withColumn(
                "status",
                when(col("first_call_at").isNull(), "not_called").otherwise("called"),
            )
        )


def run_stream_lead_retry_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the call log as a stream into the lead retry queue."""
    return replay(
        StreamingRetryQueue(
            spark, output_dir or new_output_path(spark, "live-retries")
        ),
        data_dir,
    )


def run_stream_assignment_response(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay assignments and calls as two streams and report whether each lead was called within 24 hours."""
    return replay(
        StreamingAssignmentResponse(
            spark, output_dir or new_output_path(spark, "live-responses")
        ),
        data_dir,
    )
