"""The daily scorecard, recomputed after fixing the data quality issues that the audits detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from ringtally.models.identity import cluster_agent_names
from ringtally.operators.brands import deduplicate_brand_lookup
from ringtally.operators.changes import apply_changes, deciding_changes, dedupe_calls
from ringtally.operators.joins import join_skew_safe
from ringtally.operators.scorecard import agent_daily_scorecard
from ringtally.scratch import materialize
from ringtally.session import scaled_parallelism
from ringtally.sources.tables import read_tables


def cleaned_agent_scorecard(
    calls: DataFrame, changes: DataFrame, brand_model: DataFrame
) -> DataFrame:
    """Build the daily scorecard with each call counted once, under its canonical agent name.

    Deduplicates calls, applies corrections and merges misspelt logins. The brand lookup is also
    deduplicated, so a model listed twice does not fan out the join and double-count calls.

    The joins with the corrections and the name mapping may each sort the entire call log, so the scorecard is
    materialised eagerly, with parallelism scaled to bound the task size.
    """
    with scaled_parallelism(calls.sparkSession, calls.count() + changes.count()):
        corrected_calls = materialize(
            apply_changes(dedupe_calls(calls), deciding_changes(changes))
        )
        name_mapping = cluster_agent_names(corrected_calls).filter(
            col("agent") != col("canonical_agent")
        )
        cleaned_calls = join_skew_safe(
            corrected_calls, name_mapping, ["client", "agent"], "left"
        )
        cleaned_calls = cleaned_calls.withColumn(
            "agent", coalesce("canonical_agent", "agent")
        )
        brand_lookup = deduplicate_brand_lookup(brand_model).withColumnRenamed(
            "model_key", "model"
        )
        return materialize(agent_daily_scorecard(cleaned_calls, brand_lookup))


def run_cleaned_agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily scorecard after deduplicating calls, applying corrections and merging misspelt logins."""
    return cleaned_agent_scorecard(
        *read_tables(spark, data_dir, "calls", "call_changes", "brand_model")
    )
