"""Mix sources to target weights by upsampling or downsampling their documents.

Call `source_sizes`, add a `weight` column (for example with `assign_cyclic_weights`), then call `repetition_rates`
and `mix_sources`. A null source is treated like any other, and empty input produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from ringtally.llm.corpus import row_struct, sanitised_text, words
from ringtally.llm.skew import salted_left_join, with_exclusive_prefix_sums
from ringtally.scratch import materialize


def word_count() -> Column:
    """Return the number of words in a document, or 0 if its text is null."""
    return F.size(words(sanitised_text())).cast("long")


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum `size` (such as a word or token count) per `source` as `source_size`. Duplicate rows are all counted."""
    return materialize(
        docs.groupBy("source").agg(F.sum(coalesce(size, lit(0))).alias("source_size"))
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Add `weight` by assigning the values of `cycle` round-robin to the sources in code point order, nulls last."""
    ranked = with_exclusive_prefix_sums(sizes, [asc_nulls_last("source")], place=lit(1))
    weights = lit([float(weight) for weight in cycle])
    return ranked.withColumn("weight", weights[col("place") % len(cycle)]).drop("place")


def repetition_rates(
    sources: DataFrame, budget_share: float, max_repeats: float
) -> DataFrame:
    """Return `source`, `source_size`, `target` and the sampling `rate` (target / size, or 0 if the size is 0).

    The budget, `budget_share` times the total size, is allocated in proportion to `weight`. A source without a
    positive weight gets nothing. Each target is capped at `max_repeats` times its source's size. The excess is
    redistributed by weight, or left unused once every source is capped.

    This is a water-filling allocation: sources saturate in order of cap / weight. Assuming that the first n are
    saturated gives a level (target / weight) for the rest that never exceeds the true level and equals it for the
    correct n, so taking the maximum avoids iterating.
    """
    size = col("source_size")
    weight = when(col("weight") > 0, col("weight").cast("double"))
    cap = size * float(max_repeats)
    sources = materialize(sources.select("source", "source_size", "weight"))
    total_size, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()
    prefix_sums = with_exclusive_prefix_sums(
        sources.filter(weight.isNotNull()),
        [cap / weight, col("source")],
        full_caps=cap,
        full_weights=weight,
    )
    remaining_budget = lit(total_size) * float(budget_share) - col("full_caps")
    (level,) = prefix_sums.agg(
        F.max(try_divide(remaining_budget, lit(total_weight) - col("full_weights")))
    ).first()
    target = least(cap, coalesce(weight * lit(level), lit(0.0)))
    rate = coalesce(try_divide(target, size), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def plan_copies(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return each document as a `row` struct, with its source's columns from `rates` and its number of `copies`.

    The rate is rounded stochastically: its integer part, plus one with a probability equal to its fractional part.
    Sampling uses a hash of `doc_id` and `seed`, so it is deterministic across reruns, task retries and duplicate rows.
    A source without a rate gets no copies.
    """
    rows = docs.select(
        row_struct(), "source", xxhash64(lit(seed), "doc_id").alias("draw")
    )
    uniform_sample = shiftrightunsigned("draw", 11) / float(1 << 53)
    rate = coalesce("rate", lit(0.0))
    num_copies = floor(rate) + (uniform_sample < rate - floor(rate)).cast("int")
    return (
        salted_left_join(rows, rates, "source", spread_by="draw")
        .withColumn("copies", num_copies)
        .drop("draw")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document the number of times given by `plan_copies`, leaving all columns unchanged."""
    explode_copies = explode(array_repeat(lit(True), col("copies").cast("int")))
    return plan_copies(docs, rates, seed).select("row", explode_copies).select("row.*")
