"""Additive models with one effect per group, such as per hour, per agent and per lead.

The number of effects grows with the data, so they are stored as tables: fitted by aggregation, saved
as Parquet and applied by joins. Levels are fitted from coarse to fine, each on the residuals of the
previous levels. A prior shrinks every effect towards 0, and unseen groups get an effect of 0.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ringtally.operators.calls import having
from ringtally.operators.joins import join_skew_safe

# The last digits of a floating-point sum depend on summation order. Rounding keeps reruns reproducible.
_ROUNDING_DIGITS = 8


@dataclass(frozen=True)
class EffectLevel:
    """Definition of one effects table: its name, grouping keys and prior weight."""

    name: str
    keys: Sequence[str]
    prior: float


def _add_effects(df: DataFrame, level: EffectLevel, effects: DataFrame) -> DataFrame:
    if level.keys:
        df = join_skew_safe(df, effects, level.keys, "left")
    else:
        df = df.withColumn("effect", lit(effects.first()["effect"]))
    return df.withColumn("score", col("score") + coalesce("effect", lit(0.0))).drop(
        "effect"
    )


def _with_default_score(df: DataFrame) -> DataFrame:
    return df if "score" in df.columns else df.withColumn("score", lit(0.0))


def fit_effects(
    df: DataFrame,
    levels: Sequence[EffectLevel],
    estimator: Callable[[float], Column],
    model_dir: str,
) -> None:
    """Fit and save each level in order, starting from the `score` column if present.

    `estimator(prior)` returns the aggregate expression for a group's effect, given its rows and their current scores.
    """
    df = _with_default_score(df)
    for level in levels:
        path = f"{model_dir}/{level.name}"
        grouped = having(df, *level.keys).groupBy(*level.keys)
        effects = grouped.agg(
            F.round(estimator(level.prior), _ROUNDING_DIGITS).alias("effect")
        )
        effects.write.mode("overwrite").parquet(path)
        df = _add_effects(
            df, level, df.sparkSession.read.schema(effects.schema).parquet(path)
        )


def load_effects(
    reference_df: DataFrame, level: EffectLevel, model_dir: str
) -> DataFrame:
    """Load a level's saved effects table, taking the key column types from `reference_df`."""
    schema = reference_df.select(*level.keys, lit(0.0).alias("effect")).schema
    return reference_df.sparkSession.read.schema(schema).parquet(
        f"{model_dir}/{level.name}"
    )


def apply_effects(
    df: DataFrame, levels: Sequence[EffectLevel], model_dir: str
) -> DataFrame:
    """Add the saved effects of the given levels to each row's `score`."""
    df = _with_default_score(df)
    for level in levels:
        df = _add_effects(df, level, load_effects(df, level, model_dir))
    return df
