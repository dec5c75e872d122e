"""Predict an agent's bookings from their contacts, as a fair target to complement the leaderboard.

Bookings per contact are modeled as the product of network, dashboard and agent effects.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log

from ringtally.analytics.bookings import select_effective_runs
from ringtally.models.effects import EffectLevel, apply_effects, fit_effects
from ringtally.operators.scraped import (
    DASHBOARD_KEYS,
    REPORT_KEYS,
    build_typed_scorecard,
)
from ringtally.scratch import materialize, new_output_path
from ringtally.sources.tables import read_scraped

# Each prior is a pseudo-count of bookings that shrinks the estimate towards the coarser levels' prediction.
OVERALL_LEVEL = EffectLevel("overall", [], 1e-9)
LEVELS = (
    OVERALL_LEVEL,
    EffectLevel("dashboard", DASHBOARD_KEYS, 20),
    EffectLevel("agent", [*DASHBOARD_KEYS, "agent_key"], 5),
)


def _expected_bookings() -> Column:
    return col("contacts") * exp("score")


def _log_rate_effect(prior: float) -> Column:
    return log(
        (F.sum(col("bookings").cast("double")) + prior)
        / (F.sum(_expected_bookings()) + prior)
    )


def expected_bookings(
    runs: DataFrame, rows: DataFrame, cutoff: date, output_dir: str
) -> DataFrame:
    """Train on scorecards before `cutoff` and predict `expected_bookings` for rows on or after it.

    Writes the squared error of the model and of a global-rate baseline to `<output_dir>/metrics`.
    """
    model_dir = f"{output_dir}/model"
    valid_rows = materialize(
        build_typed_scorecard(select_effective_runs(runs), rows)
        .filter((col("contacts") >= 0) & (col("fresh_bookings") >= 0))
        .select(
            "report_id",
            "row_pos",
            *REPORT_KEYS,
            "agent_key",
            "contacts",
            col("fresh_bookings").alias("bookings"),
        )
    )
    fit_effects(
        valid_rows.filter(col("report_date") < cutoff),
        LEVELS,
        _log_rate_effect,
        model_dir,
    )
    predictions = apply_effects(
        valid_rows.filter(col("report_date") >= cutoff), LEVELS, model_dir
    ).select(
        "report_id",
        "row_pos",
        "contacts",
        "bookings",
        _expected_bookings().alias("expected_bookings"),
    )
    metrics = apply_effects(predictions, [OVERALL_LEVEL], model_dir).agg(
        count("*").alias("rows"),
        F.sum((col("expected_bookings") - col("bookings")) ** 2).alias("squared_error"),
        F.sum((_expected_bookings() - col("bookings")) ** 2).alias(
            "baseline_squared_error"
        ),
    )
    metrics.write.mode("overwrite").json(f"{output_dir}/metrics")
    return predictions


def run_expected_bookings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 2, 5),
) -> DataFrame:
    """Fit booking rates on scorecards before a cutoff date and predict a target for each row on or after it."""
    return expected_bookings(
        *read_scraped(spark, data_dir),
        cutoff,
        output_dir or new_output_path(spark, "targets"),
    )
