"""Data quality checks for call log and brand lookup issues that distort the scorecard."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from ringtally.functions.clock import is_clock_time, seconds_between, to_timestamp_ntz
from ringtally.functions.numbers import integer_divide, sum_if, sum_columns
from ringtally.functions.outcomes import NO_CONTACT_LABEL, status_equals, is_contact
from ringtally.functions.text import as_text, fingerprint
from ringtally.operators.brands import deduplicate_brand_lookup
from ringtally.operators.calls import (
    CLIENT_DAY_KEYS,
    LEAD_KEYS,
    having,
    get_timed_calls,
)
from ringtally.operators.changes import dedupe_calls
from ringtally.scratch import materialize
from ringtally.sources.tables import (
    CALL_COLUMNS,
    CALL_DETAIL_FIELDS,
    read_calls,
    read_tables,
)


def call_quality_audit(calls: DataFrame, interactions: DataFrame) -> DataFrame:
    """Count the failures of each data quality check per client and date, including the null date."""
    checks = {
        "null_call_ids": col("call_id").isNull(),
        "blank_agents": trim(as_text(col("agent"))) == "",
        "bad_times": ~is_clock_time(as_text(col("call_time"))),
        "null_codes": col("disposition_id").isNull(),
        "odd_labels": ~is_contact()
        & ~status_equals(col("primary_disposition"), NO_CONTACT_LABEL),
    }
    row_hash = fingerprint(*map(col, CALL_DETAIL_FIELDS))
    per_call = (
        calls.groupBy(*CALL_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy(*CLIENT_DAY_KEYS, "call_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(col("copies") - 1).alias("exact_repeats"),
            (col("call_id").isNotNull() & (F.min(row_hash) != F.max(row_hash)))
            .cast("long")
            .alias("conflicting_ids"),
            *(
                sum_if(condition, "copies").alias(name)
                for name, condition in checks.items()
            ),
        )
    )
    unmatched = (
        having(calls, "interaction_id")
        .groupBy(*LEAD_KEYS, "call_date")
        .agg(count("*").alias("unknown_leads"))
        .join(interactions, LEAD_KEYS, "anti")
    )
    count_cols = [
        "row_count",
        "exact_repeats",
        "null_call_ids",
        "conflicting_ids",
        *list(checks)[1:],
        "unknown_leads",
    ]
    return (
        per_call.unionByName(unmatched, allowMissingColumns=True)
        .groupBy(*CLIENT_DAY_KEYS)
        .agg(*sum_columns(*count_cols))
        .fillna(0)
    )


def late_arrival_profile(calls: DataFrame) -> DataFrame:
    """Profile ingestion lag per client and date, and count the calls a same-day report would have missed.

    Exact percentiles are computed from a histogram of lags in seconds, which avoids sorting the calls.
    """
    day_window = Window.partitionBy(*CLIENT_DAY_KEYS)

    def lag_percentile(percent: int) -> Column:
        return F.min(
            when(col("so_far") * 100 >= col("total") * percent, col("lag"))
        ).alias(f"lag_p{percent}")

    return (
        get_timed_calls(calls)
        .groupBy(
            *CLIENT_DAY_KEYS,
            seconds_between(to_timestamp_ntz(col("moment")), col("recorded_at")).alias(
                "lag"
            ),
        )
        .agg(
            count("*").alias("calls"),
            count_if(col("recorded_at").cast("date") > col("call_date")).alias(
                "missed_calls"
            ),
            F.max("recorded_at").alias("complete_at"),
        )
        .withColumns(
            {
                "so_far": F.sum("calls").over(day_window.orderBy("lag")),
                "total": F.sum("calls").over(day_window),
            }
        )
        .groupBy(*CLIENT_DAY_KEYS)
        .agg(
            *sum_columns("calls"),
            sum_if(col("lag") < 0, "calls").alias("early_calls"),
            *(*sum_columns("missed_calls"), lag_percentile(50), lag_percentile(95)),
            F.max("lag").alias("lag_max"),
            F.max("complete_at").alias("complete_at"),
        )
    )


def _aggregate_called_models(calls: DataFrame, *measures: Column) -> DataFrame:
    by_model = having(calls, "model").groupBy(lower("model").alias("model_key"))
    return by_model.agg(count("*").alias("calls"), *measures)


def brand_lookup_audit(calls: DataFrame, brand_model: DataFrame) -> DataFrame:
    """Return each model in the calls or the lookup, with its lookup status and the scorecard rows added by fan-out."""
    lookup_stats = (
        having(brand_model, "model")
        .groupBy(lower("model").alias("model_key"))
        .agg(
            count("*").alias("lookup_rows"),
            sort_array(collect_set("brand")).alias("brands"),
        )
    )
    status = (
        when(col("lookup_rows") == 0, "unlisted")
        .when(size("brands") > 1, "conflict")
        .when(col("lookup_rows") > 1, "repeated")
        .when(size("brands") == 0, "no_brand")
        .when(col("calls") == 0, "unused")
        .otherwise("ok")
    )
    return (
        _aggregate_called_models(calls, count_distinct("client").alias("client_count"))
        .join(lookup_stats, "model_key", "full")
        .fillna(0)
        .withColumn("brands", coalesce("brands", array()))
        .withColumns(
            {
                "extra_rows": col("calls") * greatest(col("lookup_rows") - 1, lit(0)),
                "status": status,
            }
        )
    )


def _extract_segment(
    text: Column, num_segments: int, shift: Column | int = 0
) -> Column:
    """Extract segment `piece_no` from `text`, using the boundaries of a `length`-character string offset by `shift`."""
    start, end = (
        integer_divide(col("length") * (col("piece_no") + offset), num_segments).cast(
            "int"
        )
        for offset in (0, 1)
    )
    return when(start + shift >= 0, text.substr(start + shift + 1, end - start))


def model_match_suggestions(
    calls: DataFrame, brand_model: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each called model missing from the lookup to the nearest lookup model within `max_edits`, if any.

    When a lookup model is split into `max_edits` + 1 segments, any match contains at least one of them unchanged
    and shifted by at most `max_edits`. Joining on segments therefore finds every match without a cross join.
    """
    lookup = deduplicate_brand_lookup(brand_model)
    unmatched = materialize(
        _aggregate_called_models(calls).join(lookup, "model_key", "anti")
    )
    num_segments = max_edits + 1
    segment_numbers = explode(sequence(lit(0), lit(max_edits)))
    segment_index = (
        lookup.select(
            col("model_key").alias("suggestion"),
            "brand",
            length("model_key").alias("length"),
        )
        .withColumn("piece_no", segment_numbers)
        .withColumn("piece", _extract_segment(col("suggestion"), num_segments))
    )
    key_length = length("model_key")
    candidate_lengths = explode(
        sequence(key_length - max_edits, key_length + max_edits)
    )
    probes = (
        unmatched.select("model_key", candidate_lengths.alias("length"))
        .withColumn("shift", explode(sequence(lit(-max_edits), lit(max_edits))))
        .filter(
            F.abs("shift") + F.abs(key_length - col("length") - col("shift"))
            <= max_edits
        )
        .withColumn("piece_no", segment_numbers)
        .withColumn(
            "piece", _extract_segment(col("model_key"), num_segments, col("shift"))
        )
    )
    best_matches = (
        probes.join(segment_index, ["length", "piece_no", "piece"])
        .select("model_key", "suggestion", "brand")
        .distinct()
        .withColumn("distance", levenshtein("model_key", "suggestion"))
        .groupBy("model_key")
        .agg(F.min(struct("distance", "suggestion", "brand")).alias("best"))
        .filter(col("best.distance") <= max_edits)
    )
    suggestions = unmatched.join(best_matches, "model_key", "left")
    return suggestions.select(
        "model_key", "calls", "best.suggestion", "best.distance", "best.brand"
    )


def run_call_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the call log per client and date."""
    return call_quality_audit(*read_tables(spark, data_dir, "calls", "interactions"))


def run_dedupe_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the call log, keeping the latest version of each call."""
    return dedupe_calls(read_calls(spark, data_dir))


def run_late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile call ingestion lag per client and date."""
    return late_arrival_profile(read_calls(spark, data_dir))


def run_brand_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the brand lookup for missing models, duplicate entries and conflicting brands."""
    return brand_lookup_audit(*read_tables(spark, data_dir, "calls", "brand_model"))


def run_model_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest match for each called model that is missing from the brand lookup."""
    return model_match_suggestions(
        *read_tables(spark, data_dir, "calls", "brand_model")
    )
