"""Schedule the time and agent of each open lead's next call, using the contact propensity model."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    floor,
    lit,
    lower,
    map_from_entries,
    sequence,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from ringtally.analytics.leads import open_leads
from ringtally.functions.numbers import integer_divide
from ringtally.models.effects import EffectLevel, apply_effects, load_effects
from ringtally.models.propensity import (
    LEAD_LEVEL,
    SLOT_LEVELS,
    log_odds_to_probability,
    fit_log_odds,
    prepare_training_calls,
    aggregate_weekly_slots,
)
from ringtally.operators.calls import AGENT_KEYS, LEAD_KEYS, filter_report_date
from ringtally.operators.joins import join_skew_safe, with_group_aggregates
from ringtally.operators.sequences import with_row_number, with_running_total
from ringtally.scratch import materialize, new_output_path
from ringtally.sources.tables import read_tables

WEEKLY_LEVELS = (
    *SLOT_LEVELS,
    EffectLevel("client_weekday", ["client", "weekday"], 2_000),
)
LEAD_HOUR_LEVEL = EffectLevel("lead_hour", [*LEAD_KEYS, "call_hour"], 30)

_SEATS_PER_BUCKET = 32


def _filter_staffed_slots(slots: DataFrame, recent_days: int) -> DataFrame:
    """Keep the weekly slots that named agents have worked within their client's last `recent_days`."""
    agent_slots = slots.filter(trim("agent_key") != "")
    with_latest_date = with_group_aggregates(
        agent_slots, ["client"], F.max("last_worked").alias("latest")
    )
    return with_latest_date.filter(datediff("latest", "last_worked") < recent_days)


def _score_slot_for_lead(slot: Column) -> Column:
    """Add the current row's lead and lead-hour effects to the slot's score."""
    lead_hour_effect = coalesce(try_element_at("by_hour", slot["call_hour"]), lit(0.0))
    return slot.withField("score", slot["score"] + col("score") + lead_hour_effect)


def _with_best_owner_slot(leads: DataFrame, available_slots: DataFrame) -> DataFrame:
    """Add the struct `own`: the highest-scoring slot of the agent who owns the lead.

    A lead's effects vary only by hour, so pruning to the best slot per hour doesn't change the result.
    """
    best_slot = F.max(struct("score", "calls", "weekday", "call_hour")).alias("best")
    candidates = (
        available_slots.groupBy(*AGENT_KEYS, "call_hour")
        .agg(best_slot)
        .groupBy(*AGENT_KEYS)
        .agg(collect_list("best").alias("own"))
    )
    with_candidates = join_skew_safe(leads, candidates, AGENT_KEYS, "left")
    return with_candidates.withColumn(
        "own", array_max(transform("own", _score_slot_for_lead))
    )


def _allocate_slots(leads: DataFrame, available_slots: DataFrame) -> DataFrame:
    """Add the struct `booked` by assigning each client's leads, earliest due first, to its highest-scoring slots.

    Lead n gets the slot whose cumulative capacity range contains n. The range join uses fixed-size buckets,
    so the rows per join key stay bounded however large a client or a slot is.
    """
    due_date = coalesce("due_date", lit(date.max))
    # Break due date ties by hash, which distributes those leads over many blocks.
    ranked_leads = with_row_number(
        leads,
        ["client"],
        struct(due_date, F.hash("interaction_id") % 64),
        ["interaction_id"],
        "seat",
    )
    slot_order = [desc("score"), "agent_key", "weekday", "call_hour"]
    slot_ranges = with_running_total(
        available_slots,
        ["client"],
        floor(col("score") * -100),
        slot_order,
        col("capacity"),
        "last",
    )
    range_start = col("last") - col("capacity") + 1
    range_end = col("last")
    bucketed_slots = slot_ranges.select(
        col("client").alias("slot_client"),
        explode(
            sequence(
                integer_divide(range_start, _SEATS_PER_BUCKET),
                integer_divide(range_end, _SEATS_PER_BUCKET),
            )
        ).alias("page"),
        struct(
            "score",
            "agent_key",
            "weekday",
            "call_hour",
            "capacity",
            range_start.alias("first"),
            range_end,
        ).alias("booked"),
    )
    join_condition = [
        col("client") == col("slot_client"),
        integer_divide(col("seat"), _SEATS_PER_BUCKET) == col("page"),
        col("seat").between(col("booked.first"), col("booked.last")),
    ]
    return ranked_leads.join(bucketed_slots, join_condition, "left").withColumn(
        "booked", _score_slot_for_lead(col("booked"))
    )


def _slot_output_columns(slot: str, prefix: str = "") -> list[Column]:
    probability = when(
        col(slot).isNotNull(), log_odds_to_probability(col(f"{slot}.score"))
    ).alias(f"{prefix}probability")
    return [
        *(
            col(f"{slot}.{name}").alias(f"{prefix}{name}")
            for name in ("weekday", "call_hour")
        ),
        probability,
    ]


def plan_next_call_slots(
    calls: DataFrame,
    interactions: DataFrame,
    model_dir: str,
    as_of: date | None = None,
    recent_days: int = 14,
) -> DataFrame:
    """Build a weekly schedule with an agent, weekday (Monday is 1) and hour for every lead that is open on `as_of`.

    `as_of` defaults to the last date in the log. Only slots that an agent has recently worked are available, each up to
    its `capacity`: the agent's average call count in it. Slots fill in descending order of contact probability, earliest
    due leads first. `status` is 'booked', or the reason a lead has no slot: 'no_capacity' or 'no_staff'.

    The lead owner's best slot is also returned, without being booked, to show whether a handoff is worthwhile.
    """
    as_of = as_of or calls.agg(F.max("call_date")).first()[0]
    as_of = as_of or interactions.agg(F.max("assigned_at").cast("date")).first()[0]
    calls = filter_report_date(calls, end=as_of)
    capacity = integer_divide(count("*"), count_distinct("call_date")).alias("capacity")
    slots = aggregate_weekly_slots(
        calls, F.max("call_date").alias("last_worked"), capacity
    )
    fit_log_odds(slots, WEEKLY_LEVELS, model_dir)
    available_slots = materialize(
        apply_effects(
            _filter_staffed_slots(slots, recent_days), WEEKLY_LEVELS, model_dir
        )
    )

    pending_leads = open_leads(interactions, calls, as_of).select(
        *LEAD_KEYS, "due_date", lower("agent").alias("agent_key")
    )
    pending_leads = materialize(pending_leads)
    failed_calls = apply_effects(
        join_skew_safe(prepare_training_calls(calls), pending_leads, LEAD_KEYS, "semi"),
        WEEKLY_LEVELS,
        model_dir,
    )
    failed_calls = materialize(
        failed_calls.select(*LEAD_HOUR_LEVEL.keys, "calls", "contacts", "score")
    )
    fit_log_odds(failed_calls, [LEAD_LEVEL, LEAD_HOUR_LEVEL], model_dir)

    effect_by_hour = map_from_entries(
        collect_list(struct("call_hour", "effect"))
    ).alias("by_hour")
    hour_effects = (
        load_effects(failed_calls, LEAD_HOUR_LEVEL, model_dir)
        .groupBy(*LEAD_KEYS)
        .agg(effect_by_hour)
    )
    leads = apply_effects(pending_leads, [LEAD_LEVEL], model_dir).join(
        hour_effects, LEAD_KEYS, "left"
    )
    staffed_clients = available_slots.select(
        "client", lit(True).alias("is_staffed")
    ).distinct()
    leads = join_skew_safe(
        _with_best_owner_slot(_allocate_slots(leads, available_slots), available_slots),
        staffed_clients,
        ["client"],
        "left",
    )
    unbooked_reason = when(col("is_staffed"), "no_capacity").otherwise("no_staff")
    status = when(col("booked").isNotNull(), "booked").otherwise(unbooked_reason)
    booking_cols = [
        status.alias("status"),
        "booked.agent_key",
        *_slot_output_columns("booked"),
        "booked.capacity",
    ]
    owner_cols = [
        col("agent_key").alias("owner_key"),
        *_slot_output_columns("own", "owner_"),
    ]
    return leads.select(*LEAD_KEYS, "due_date", *booking_cols, *owner_cols)


def run_next_call_slot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend the weekday, hour and agent most likely to reach each open lead."""
    calls, interactions = read_tables(spark, data_dir, "calls", "interactions")
    return plan_next_call_slots(
        calls,
        interactions,
        f"{output_dir or new_output_path(spark, 'next-call')}/model",
    )
