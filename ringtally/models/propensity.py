"""Contact propensity model: the probability that a call reaches the lead.

The log-odds of a contact are the sum of hour, client, agent and lead effects.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, log

from ringtally.functions.clock import weekday_of
from ringtally.functions.numbers import logistic
from ringtally.models.effects import EffectLevel, apply_effects, fit_effects
from ringtally.operators.calls import (
    AGENT_KEYS,
    LEAD_KEYS,
    call_and_contact_aggregates,
    get_timed_calls,
)
from ringtally.scratch import materialize, new_output_path
from ringtally.sources.tables import read_calls

# Each prior is a pseudo-count of calls that shrinks the estimate towards the coarser levels' prediction.
OVERALL_LEVEL = EffectLevel("overall", [], 1)
SLOT_LEVELS = (
    OVERALL_LEVEL,
    EffectLevel("hour", ["call_hour"], 50),
    EffectLevel("client", ["client"], 200),
    EffectLevel("agent", AGENT_KEYS, 25),
    EffectLevel("client_hour", ["client", "call_hour"], 500),
)
LEAD_LEVEL = EffectLevel("lead", LEAD_KEYS, 7)

_MAX_LOG_ODDS = 12.0


def log_odds_to_probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability, clipping them so that the result is never exactly 0 or 1."""
    return logistic(greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS)))


def fit_log_odds(df: DataFrame, levels: Sequence[EffectLevel], model_dir: str) -> None:
    """Fit the given model levels on rows with `calls` and `contacts` counts, and save them."""

    def estimate_effect(prior: float) -> Column:
        predicted_rate = F.sum(
            col("calls") * log_odds_to_probability(col("score"))
        ) / F.sum("calls")
        smoothed_rate = (F.sum("contacts") + prior * predicted_rate) / (
            F.sum("calls") + prior
        )
        return log(
            smoothed_rate / (1 - smoothed_rate) * (1 - predicted_rate) / predicted_rate
        )

    fit_effects(df, levels, estimate_effect, model_dir)


def prepare_training_calls(calls: DataFrame) -> DataFrame:
    """Return the timed calls with `weekday` and the per-row counts `calls` (always 1) and `contacts` (0 or 1)."""
    return get_timed_calls(calls).withColumns(
        {
            "weekday": weekday_of(col("call_date")),
            "calls": lit(1),
            "contacts": col("is_contact").cast("int"),
        }
    )


def aggregate_weekly_slots(calls: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate calls per agent, weekday and hour. All levels except the lead levels are fitted on this small table."""
    slots = prepare_training_calls(calls).groupBy(*AGENT_KEYS, "weekday", "call_hour")
    return materialize(slots.agg(*call_and_contact_aggregates(), *extra_aggs))


def train_contact_model(calls: DataFrame, model_dir: str) -> None:
    """Fit the model on all timed calls, and save it."""
    fit_log_odds(aggregate_weekly_slots(calls), SLOT_LEVELS, model_dir)
    fit_log_odds(
        apply_effects(prepare_training_calls(calls), SLOT_LEVELS, model_dir),
        [LEAD_LEVEL],
        model_dir,
    )


def score_calls(calls: DataFrame, model_dir: str) -> DataFrame:
    """Predict the contact `probability` per agent, lead, date and hour with a saved model."""
    call_counts = (
        get_timed_calls(calls)
        .groupBy(*AGENT_KEYS, "interaction_id", "call_date", "call_hour")
        .agg(*call_and_contact_aggregates())
    )
    scored = apply_effects(call_counts, [*SLOT_LEVELS, LEAD_LEVEL], model_dir)
    return scored.select(
        *call_counts.columns, log_odds_to_probability(col("score")).alias("probability")
    )


def train_and_score_contact_model(
    calls: DataFrame, cutoff: date, output_dir: str
) -> DataFrame:
    """Train on the calls before `cutoff` and score those on or after it with the saved model.

    Writes the holdout log loss to `<output_dir>/metrics`, with a baseline that always predicts the training contact rate.
    """
    model_dir = f"{output_dir}/model"
    train_contact_model(calls.filter(col("call_date") < cutoff), model_dir)
    scored = materialize(
        score_calls(calls.filter(col("call_date") >= cutoff), model_dir)
    )

    def log_loss(predicted: Column) -> Column:
        failed_calls = col("calls") - col("contacts")
        return -F.sum(
            col("contacts") * log(predicted) + failed_calls * log(1 - predicted)
        ) / F.sum("calls")

    metrics = apply_effects(scored, [OVERALL_LEVEL], model_dir).agg(
        F.sum("calls").alias("calls"),
        log_loss(col("probability")).alias("log_loss"),
        log_loss(log_odds_to_probability(col("score"))).alias("baseline_log_loss"),
    )
    metrics.write.mode("overwrite").json(f"{output_dir}/metrics")
    return scored


def run_contact_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 2, 5),
) -> DataFrame:
    """Train the contact propensity model on the calls before a cutoff date, and score the calls on or after it."""
    return train_and_score_contact_model(
        read_calls(spark, data_dir),
        cutoff,
        output_dir or new_output_path(spark, "propensity"),
    )
