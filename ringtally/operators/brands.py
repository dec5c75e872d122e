"""Vehicle brand joins on a manually maintained lookup. Model matching is case-insensitive but whitespace-sensitive.

The joins have no broadcast hint. Spark broadcasts the lookup if its measured size is below the
session's threshold. Otherwise it shuffles both sides and splits the skewed partitions of common models.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower

from ringtally.functions.clock import format_clock_12h, parse_clock_time
from ringtally.functions.outcomes import is_contact, is_initiated, is_reached
from ringtally.operators.calls import having
from ringtally.operators.joins import join_skew_safe


def join_brand(calls: DataFrame, brand_model: DataFrame) -> DataFrame:
    """Left join `brand` onto calls by model. A call appears once per matching lookup row, or once with a null brand."""
    lookup = brand_model.select(lower("model").alias("model_key"), "brand")
    return calls.join(lookup, lower("model") == col("model_key"), "left").drop(
        "model_key"
    )


def deduplicate_brand_lookup(brand_model: DataFrame) -> DataFrame:
    """Deduplicate the lookup to one row per `model_key`, with the minimum `brand` and a `lookup_rows` count."""
    return (
        having(brand_model, "model")
        .groupBy(lower("model").alias("model_key"))
        .agg(F.min("brand").alias("brand"), count("*").alias("lookup_rows"))
    )


def attach_brand(calls: DataFrame, brand_model: DataFrame) -> DataFrame:
    """Add the model's minimum `brand` and `lookup_rows` count without duplicating calls; both are null if unmatched."""
    keyed_calls = calls.withColumn("model_key", lower("model"))
    return join_skew_safe(
        keyed_calls, deduplicate_brand_lookup(brand_model), ["model_key"], "left"
    )


def enrich_calls(calls: DataFrame, brand_model: DataFrame) -> DataFrame:
    """Return the scorecard's detail rows: every joined call with its brand, parsed time and outcome flags."""
    return (
        join_brand(calls, brand_model)
        .withColumn("call_second", parse_clock_time(col("call_time")))
        .select(
            *(
                "call_id",
                "client",
                "agent",
                "call_date",
                "model",
                "brand",
                "call_second",
            ),
            format_clock_12h(col("call_second")).alias("clock_label"),
            is_initiated().alias("is_initiated"),
            is_contact().alias("is_contact"),
            is_reached().alias("is_reached"),
        )
    )
