"""Call attempt history per lead.

A catch-all lead can heavily skew the log, so a lead's calls are never all sorted in a single task.
Calls are pre-aggregated to one row per second and processed by day, which bounds group size by the
number of seconds in a day. Only one or two rows per day reach the lead-level step.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    inline,
    lag,
    least,
    lit,
    max_by,
    product,
    sequence,
    struct,
    when,
)

from ringtally.functions.clock import to_epoch_seconds, to_timestamp_ntz
from ringtally.functions.numbers import sum_if, sum_columns
from ringtally.operators.calls import (
    LEAD_KEYS,
    call_and_contact_aggregates,
    having,
    get_timed_calls,
)
from ringtally.operators.sequences import with_lag_and_lead
from ringtally.session import spread
from ringtally.sources.tables import read_calls

LEAD_DAY = [*LEAD_KEYS, "call_date"]

# Maximum number of attempts generated from one row in a single explode.
_ATTEMPTS_PER_ROW = 10_000
# Exceeds the calendar's range in seconds, so a count and a timestamp can be packed into one sort key.
_MOMENT_UPPER_BOUND = 10**12


def lead_calls(calls: DataFrame) -> DataFrame:
    """Return timestamped calls that have a lead id."""
    return get_timed_calls(having(calls, "interaction_id"))


def _merge_attempt_stats(partial_stats: DataFrame, keys: list[str]) -> DataFrame:
    """Merge a lead's stats across consecutive intervals, ignoring misses in intervals that start after first contact."""
    first_contact = F.min("first_contact").over(Window.partitionBy(*keys))
    return (
        partial_stats.withColumn(
            "counts", first_contact.isNull() | (col("first_attempt") <= first_contact)
        )
        .groupBy(*keys)
        .agg(
            *sum_columns("calls", "contacts"),
            *(F.min(name).alias(name) for name in ("first_attempt", "first_contact")),
            F.max("last_attempt").alias("last_attempt"),
            max_by("last_code", "last_attempt").alias("last_code"),
            *(
                sum_if(col("counts"), name).alias(name)
                for name in ("earlier_misses", "misses")
            ),
        )
    )


def _aggregate_lead_attempts(calls: DataFrame) -> DataFrame:
    """Aggregate calls to one row per lead.

    `misses` counts failed calls at or before the first contact time; `earlier_misses` counts those strictly before it.
    """
    call_time = col("moment")
    failed_calls = col("calls") - col("contacts")
    per_second_stats = (
        lead_calls(calls)
        .groupBy(*LEAD_DAY, "moment")
        .agg(*call_and_contact_aggregates(), F.max("disposition_id").alias("last_code"))
        .withColumns(
            {
                "first_attempt": call_time,
                "last_attempt": call_time,
                "first_contact": when(col("contacts") > 0, call_time),
                "earlier_misses": when(col("contacts") > 0, 0).otherwise(failed_calls),
                "misses": failed_calls,
            }
        )
    )
    return _merge_attempt_stats(
        _merge_attempt_stats(per_second_stats, LEAD_DAY), LEAD_KEYS
    )


def lead_attempt_history(calls: DataFrame) -> DataFrame:
    """Summarize each called lead's attempts, distinct agents, first contact and attempts before that contact."""
    agent_counts = (
        lead_calls(calls)
        .groupBy(*LEAD_KEYS)
        .agg(count_distinct("agent_key").alias("agents"))
    )
    timestamp_columns = ("first_attempt", "last_attempt", "first_contact")
    return (
        _aggregate_lead_attempts(calls)
        .join(agent_counts, LEAD_KEYS)
        .select(
            *(*LEAD_KEYS, col("calls").alias("attempts"), "contacts", "agents"),
            *(
                to_timestamp_ntz(col(name)).alias(f"{name}_at")
                for name in timestamp_columns
            ),
            when(col("contacts") > 0, col("earlier_misses")).alias(
                "attempts_before_contact"
            ),
            "last_code",
        )
    )


def contact_rate_by_attempt(calls: DataFrame) -> DataFrame:
    """Compute the number of leads still being tried and their first-contact rate per client and attempt number.

    The curve depends only on the attempt at which each lead is first contacted or last tried. It is
    computed at those few breakpoints, and the constant ranges between them are filled in parallel chunks.
    """
    is_contacted = col("contacts") > 0
    attempt_window = Window.partitionBy("client").orderBy("last")
    breakpoints = (
        _aggregate_lead_attempts(calls)
        .groupBy("client", (col("misses") + is_contacted.cast("int")).alias("last"))
        .agg(count("*").alias("leads"), count_if(is_contacted).alias("reached"))
        .withColumn(
            "leads_tried",
            F.sum("leads").over(Window.partitionBy("client").orderBy(desc("last"))),
        )
        .withColumn(
            "reach",
            1 - product(1 - col("reached") / col("leads_tried")).over(attempt_window),
        )
        .withColumn("first", lag("last", default=0).over(attempt_window) + 1)
        .withColumn("reach_before", lag("reach", default=0.0).over(attempt_window))
    )
    chunks = breakpoints.withColumn(
        "start", explode(sequence("first", "last", lit(_ATTEMPTS_PER_ROW)))
    )
    chunk_end = least(col("start") + _ATTEMPTS_PER_ROW - 1, col("last"))
    is_breakpoint = col("attempt") == col("last")
    first_contacts = when(is_breakpoint, col("reached")).otherwise(0)
    return (
        spread(chunks, "client", "start")
        .withColumn("attempt", explode(sequence("start", chunk_end)))
        .select(
            *("client", "attempt", "leads_tried"),
            first_contacts.alias("first_contacts"),
            (first_contacts / col("leads_tried")).alias("contact_share"),
            when(is_breakpoint, col("reach"))
            .otherwise(col("reach_before"))
            .alias("cumulative_reach"),
        )
    )


def repeat_call_bursts(calls: DataFrame, min_calls: int = 5) -> DataFrame:
    """Find leads called at `min_calls` or more distinct times within 24 hours, with their peak rolling count.

    Each call emits +1 at its timestamp and -1 at the same time the next day. The rolling count
    (`load`) is then a running sum within each day, offset by the previous day's call count.
    """
    distinct_calls = lead_calls(calls).select(*LEAD_DAY, "call_second").distinct()
    entry_event = struct("call_date", lit(1).alias("step"))
    exit_event = struct(
        date_add("call_date", 1).alias("call_date"), lit(-1).alias("step")
    )
    day_window = Window.partitionBy(*LEAD_DAY)
    rolling_count = F.sum("step").over(day_window.orderBy("call_second")) + count_if(
        col("step") < 0
    ).over(day_window)
    call_time = to_epoch_seconds(col("call_date"), col("call_second"))
    is_burst = col("load") >= min_calls
    return (
        distinct_calls.select(
            *LEAD_KEYS, "call_second", inline(array(entry_event, exit_event))
        )
        .withColumn("load", rolling_count)
        .filter(col("step") > 0)
        .groupBy(*LEAD_KEYS)
        .agg(
            count("*").alias("rings"),
            count_if(is_burst).alias("excess_rings"),
            to_timestamp_ntz(F.min(when(is_burst, call_time))).alias("first_excess_at"),
            F.max("load").alias("peak_load"),
            to_timestamp_ntz(
                max_by(call_time, col("load") * _MOMENT_UPPER_BOUND - call_time)
            ).alias("peak_at"),
        )
        .filter(col("excess_rings") > 0)
    )


def count_calls_by_step(timed_calls: DataFrame) -> DataFrame:
    """Count `calls` per lead, timestamp and disposition code."""
    calls_with_disposition = having(timed_calls, "disposition_id")
    return calls_with_disposition.groupBy(*LEAD_DAY, "moment", "disposition_id").agg(
        count("*").alias("calls")
    )


def compute_code_transitions(steps: DataFrame, *extra_columns: str) -> DataFrame:
    """Compute disposition transitions for each step of a lead: `from_code`, `to_code`, `transitions` and `wait`.

    Calls with the same timestamp and code are self-transitions with zero wait. A lead's last call has a null `to_code`.
    """
    order_columns = ["moment", "disposition_id"]
    self_transitions = struct(
        col("disposition_id").alias("to_code"),
        (col("calls") - 1).alias("transitions"),
        lit(0).alias("wait"),
    )
    next_transition = struct(
        col("next.disposition_id").alias("to_code"),
        lit(1).alias("transitions"),
        (col("next.moment") - col("moment")).alias("wait"),
    )
    return (
        with_lag_and_lead(
            steps, LEAD_KEYS, col("call_date"), order_columns, order_columns
        )
        .select(
            "client",
            *extra_columns,
            col("disposition_id").alias("from_code"),
            inline(array(self_transitions, next_transition)),
        )
        .filter(col("transitions") > 0)
    )


def disposition_transitions(calls: DataFrame) -> DataFrame:
    """Compute the frequency and mean wait of each disposition transition between consecutive calls to a lead."""
    from_code_window = Window.partitionBy("client", "from_code")
    return (
        having(
            compute_code_transitions(count_calls_by_step(lead_calls(calls))), "to_code"
        )
        .groupBy("client", "from_code", "to_code")
        .agg(*sum_columns("transitions", "wait"))
        .withColumn(
            "share", col("transitions") / F.sum("transitions").over(from_code_window)
        )
        .withColumn("mean_wait_seconds", col("wait") / col("transitions"))
        .drop("wait")
    )


def run_lead_attempt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the call history of each lead."""
    return lead_attempt_history(read_calls(spark, data_dir))


def run_contact_rate_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first-contact rate by attempt number."""
    return contact_rate_by_attempt(read_calls(spark, data_dir))


def run_repeat_call_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads called five or more times within 24 hours."""
    return repeat_call_bursts(read_calls(spark, data_dir))


def run_disposition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count disposition transitions between consecutive calls to the same lead."""
    return disposition_transitions(read_calls(spark, data_dir))
