"""Bradley-Terry agent ratings, fitted to pairwise comparisons of same-day bookings.

In a run of n agents, each pair is compared with weight 1/(n-1), and the agent with more bookings wins.
Each agent also has one tie against a fixed opponent of strength 1, which anchors the scale.

The pairs are never materialized. Observed scores are derived from ranks. Expected scores use

    a / (a + b) = integral over t > 0 of a * exp(-a t) * exp(-b t),

which lets the opponent terms be summed once per run. The trapezoidal rule in log t is accurate to
about seven digits with a few dozen grid points, so the cost is linear in the size of a run.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    try_divide,
)

from ringtally.analytics.bookings import booked_rows
from ringtally.functions.numbers import logistic
from ringtally.models.solving import (
    MARGIN,
    dictionary_encode_columns,
    passes,
    solve_per_key,
)
from ringtally.operators.joins import with_group_aggregates
from ringtally.operators.ranking import rank_distinct_values
from ringtally.operators.scraped import DASHBOARD_KEYS
from ringtally.scratch import alternating_folders, materialize
from ringtally.sources.tables import read_scraped

ANCHOR_WEIGHT = 4.0

_PLAYER_KEYS = [*DASHBOARD_KEYS, "agent_key"]
_LOG_STEP = 0.55
# Without damping, the ratings of two agents compared only with each other would oscillate.
_DAMPING = 0.8
# Maximum number of (entry, grid point) pairs that a task holds in memory at once.
_MAX_POINTS_IN_MEMORY = 1 << 20
# The integral is only accurate to about seven digits, so a tighter tolerance is used only if explicitly requested.
_MIN_TOLERANCE = 1e-5


def _build_integration_grid(min_rating: float, max_rating: float) -> np.ndarray:
    """Return grid points covering the non-negligible part of the integrand for log-strengths in this range."""
    return np.exp(
        _LOG_STEP
        * np.arange((-max_rating - 18) // _LOG_STEP, (4 - min_rating) // _LOG_STEP)
    )


def _compute_expected_scores(
    entries: DataFrame, ratings: DataFrame, grid: np.ndarray
) -> DataFrame:
    rated = entries.join(
        ratings.select(*_PLAYER_KEYS, exp("rating").alias("strength")), _PLAYER_KEYS
    )
    points = rated.withColumn("time", explode(lit(grid))).withColumn(
        "rate", col("strength") * col("time")
    )
    decay = exp(-col("rate"))
    # The `field` sum includes the agent, so subtract the self-comparison score of 0.5.
    score_term = _LOG_STEP * col("rate") * decay * col("field") - 0.5 / len(grid)
    by_agent = with_group_aggregates(
        points, ["report_id", "time"], F.sum(decay).alias("field")
    ).groupBy(*_PLAYER_KEYS)
    return by_agent.agg(F.sum(col("weight") * score_term).alias("expected"))


def _fit_ratings_distributed(entries: DataFrame, tolerance: float) -> DataFrame:
    """Fit ratings for all dashboards together, with one write and one convergence check per iteration.

    Comparisons only pull ratings towards each other, so to first order the rating error is bounded by the largest
    residual between observed and expected score, each divided by the derivative of that agent's anchor term.
    """
    ratings = entries.groupBy(*_PLAYER_KEYS).agg(
        count("*").alias("reports"),
        (count_if(col("weight") > 0) + ANCHOR_WEIGHT).alias("played"),
        (F.sum("score") + ANCHOR_WEIGHT / 2).alias("won"),
        lit(0.0).alias("rating"),
    )
    wins = col("won")
    games = col("played")
    anchor_prob = logistic(col("rating"))
    updated_prob = logistic(col("moved"))
    expected = col("expected") + ANCHOR_WEIGHT * anchor_prob
    updates = {
        "moved": col("rating")
        + _DAMPING * log(wins / expected * (games - expected) / (games - wins)),
        "error": F.abs(wins - expected)
        / (ANCHOR_WEIGHT * anchor_prob * (1 - anchor_prob)),
    }
    shift = greatest(
        least(
            F.sum(0.5 - updated_prob) / F.sum(updated_prob * (1 - updated_prob)),
            lit(1.0),
        ),
        lit(-1.0),
    )
    scratch_dirs = alternating_folders(entries.sparkSession)
    min_rating = 0.0
    max_rating = 0.0
    for _ in passes("the strength ratings"):
        scored = ratings.join(
            _compute_expected_scores(
                entries,
                ratings,
                _build_integration_grid(min_rating - 1, max_rating + 1),
            ),
            _PLAYER_KEYS,
        )
        updated = materialize(
            scored.withColumns(updates).drop("expected"), next(scratch_dirs)
        )
        min_rating, max_rating, max_error = updated.agg(
            F.min("moved"), F.max("moved"), F.max("error")
        ).first()
        if (max_error or 0) <= tolerance:
            return updated.select(
                *_PLAYER_KEYS, "reports", exp("rating").alias("strength")
            )
        shifted = with_group_aggregates(updated, DASHBOARD_KEYS, shift.alias("shift"))
        ratings = shifted.withColumn("rating", col("moved") + col("shift")).drop(
            "shift"
        )


def _compute_expected_scores_in_memory(
    ratings: np.ndarray, agent_idx: np.ndarray, run_idx: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """NumPy equivalent of `_compute_expected_scores`. Entries must be in ascending order of zero-based `run_idx`."""
    grid = _build_integration_grid(ratings.min() - 1, ratings.max() + 1)
    batch_size = max(_MAX_POINTS_IN_MEMORY // len(run_idx), 1)
    run_starts = np.flatnonzero(np.diff(run_idx, prepend=-1))
    scores = np.full(len(run_idx), -0.5)
    for start in range(0, len(grid), batch_size):
        rate = np.outer(np.exp(ratings), grid[start : start + batch_size])
        decay = np.exp(-rate)
        run_sums = np.add.reduceat(decay[agent_idx], run_starts)
        scores += _LOG_STEP * np.einsum(
            "ij,ij->i", (rate * decay)[agent_idx], run_sums[run_idx]
        )
    return np.bincount(agent_idx, weights * scores)


def _fit_ratings_in_memory(entries: pa.Table, tolerance: float) -> pa.Table:
    """Fit ratings for one dashboard, using the same update rule and error bound as `_fit_ratings_distributed`."""
    entries = entries.sort_by([("report_id", "ascending"), ("agent_key", "ascending")])
    agents, (agent_idx,) = dictionary_encode_columns(entries["agent_key"])
    _, (run_idx,) = dictionary_encode_columns(entries["report_id"])
    weights = entries["weight"].to_numpy()
    ratings = np.zeros(len(agents))
    games = np.bincount(agent_idx, weights > 0) + ANCHOR_WEIGHT
    wins = np.bincount(agent_idx, entries["score"].to_numpy()) + ANCHOR_WEIGHT / 2
    effective_tolerance = min(tolerance, max(tolerance * MARGIN, _MIN_TOLERANCE))
    for _ in passes("the strength ratings"):
        anchor_prob = 1 / (1 + np.exp(-ratings))
        expected = (
            _compute_expected_scores_in_memory(ratings, agent_idx, run_idx, weights)
            + ANCHOR_WEIGHT * anchor_prob
        )
        if (
            np.max(
                np.abs(wins - expected)
                / (ANCHOR_WEIGHT * anchor_prob * (1 - anchor_prob))
            )
            <= effective_tolerance
        ):
            key_columns = {
                key: pa.repeat(entries[key][0], len(agents)) for key in DASHBOARD_KEYS
            }
            agent_columns = {
                "agent_key": agents,
                "reports": np.bincount(agent_idx),
                "strength": np.exp(ratings),
            }
            return pa.table(key_columns | agent_columns)
        ratings += _DAMPING * np.log(
            wins / expected * (games - expected) / (games - wins)
        )
        updated_prob = 1 / (1 + np.exp(-ratings))
        ratings += np.clip(
            np.sum(0.5 - updated_prob) / np.sum(updated_prob * (1 - updated_prob)),
            -1,
            1,
        )


def agent_strength_ratings(
    runs: DataFrame, rows: DataFrame, tolerance: float = 2e-3
) -> DataFrame:
    """Return each agent's `reports` count and the `strength` at which their expected and observed scores match.

    Each iteration updates a rating by the log-odds difference between the two scores, then recenters
    all of a dashboard's ratings against the anchor. `tolerance` is the maximum relative error
    in a strength.
    """
    bookings = F.sum(col("fresh_bookings").cast("decimal(28, 0)")).alias("bookings")
    agent_bookings = materialize(
        booked_rows(runs, rows).groupBy("report_id", *_PLAYER_KEYS).agg(bookings)
    )
    agent_count = F.sum("holders").over(Window.partitionBy("report_id"))
    rank_scores = (
        rank_distinct_values(agent_bookings, ["report_id"], "bookings", "rank")
        .withColumn("weight", coalesce(try_divide(lit(1), agent_count - 1), lit(0.0)))
        .withColumn(
            "score",
            col("weight") * (agent_count - col("rank") - (col("holders") - 1) / 2),
        )
    )
    entries = agent_bookings.join(rank_scores, ["report_id", "bookings"]).select(
        "report_id", *_PLAYER_KEYS, "weight", "score"
    )
    return solve_per_key(
        materialize(entries),
        DASHBOARD_KEYS,
        lambda rows: _fit_ratings_in_memory(rows, tolerance),
        lambda rows: _fit_ratings_distributed(rows, tolerance),
        "client string, kind string, agent_key string, reports bigint, strength double",
    )


def run_agent_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate agents by comparing their bookings with their colleagues' on the same days."""
    return agent_strength_ratings(*read_scraped(spark, data_dir))
