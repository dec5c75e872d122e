"""Week-ahead forecast of hourly call volume per client, for staffing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from ringtally.functions.clock import explode_date_range
from ringtally.functions.numbers import integer_divide, sum_if
from ringtally.operators.calls import CLIENT_DAY_KEYS, get_timed_calls
from ringtally.scratch import materialize, new_output_path
from ringtally.sources.tables import read_calls

# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.85
# Prior weight, in calls, for smoothing a weekday's hourly profile towards the client's all-week profile.
PROFILE_PRIOR = 1_000


def forecast_call_volume(calls: DataFrame, start_date: date) -> DataFrame:
    """Forecast hourly call volume for the week beginning on `start_date`, for each client with earlier calls.

    Daily volume is the recency-weighted mean for that weekday since the client's first call, distributed
    across hours by the client's hourly profile. `naive_calls` (the same hour a week earlier) and
    `actual_calls` are included for comparison; the actuals are not used in the forecast.
    """
    end_date = start_date + timedelta(days=6)
    weeks_ago = integer_divide(datediff(lit(end_date), "call_date"), 7).cast("int")
    slot_keys = ["client", "forecast_date", "call_hour"]
    observed = materialize(
        get_timed_calls(calls.filter(col("call_date") <= end_date))
        .groupBy(*CLIENT_DAY_KEYS, "call_hour")
        .count()
        .withColumn("forecast_date", date_add("call_date", weeks_ago * 7))
        .groupBy(*slot_keys)
        .agg(
            sum_if(weeks_ago == 0, "count").alias("actual_calls"),
            sum_if(weeks_ago == 1, "count").alias("naive_calls"),
            F.sum(
                when(weeks_ago > 0, col("count") * F.pow(WEEKLY_DECAY, weeks_ago - 1))
            ).alias("recent"),
            F.min("call_date").alias("began"),
        )
    )
    grid = (
        observed.groupBy("client")
        .agg(F.min("began").alias("began"))
        .filter(col("began") < start_date)
        .withColumn("forecast_date", explode_date_range(lit(start_date), lit(end_date)))
        .withColumn("call_hour", explode(sequence(lit(0), lit(23))))
    )
    history_weeks = integer_divide(datediff("forecast_date", "began"), 7)
    by_week, by_day, by_hour = (
        Window.partitionBy("client", *keys)
        for keys in ((), ["forecast_date"], ["call_hour"])
    )
    week_total, day_total, hour_total = (
        F.sum("recent").over(window) for window in (by_week, by_day, by_hour)
    )
    # Clients with less than a week of history fall back to their daily mean for weekdays not yet observed.
    daily_volume = coalesce(
        try_divide(day_total, col("weeks")),
        24 * week_total / F.sum("weeks").over(by_week),
    )
    hour_share = (
        col("recent") + PROFILE_PRIOR * try_divide(hour_total, week_total)
    ) / (day_total + PROFILE_PRIOR)
    forecast = F.round(coalesce(daily_volume * hour_share, lit(0.0)), 8).alias(
        "forecast_calls"
    )
    return (
        grid.join(observed.drop("began"), slot_keys, "left")
        .fillna(0)
        .withColumn(
            "weeks", (1 - F.pow(WEEKLY_DECAY, history_weeks)) / (1 - WEEKLY_DECAY)
        )
        .repartition("client")
        .select(*slot_keys, "actual_calls", "naive_calls", forecast)
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return each client's sum of squared errors for the forecast and the seasonal naive baseline, and their ratio."""
    metrics = {
        "squared_error": "forecast_calls",
        "baseline_squared_error": "naive_calls",
    }
    return (
        forecast.groupBy("client")
        .agg(
            *(
                F.sum((col(pred_col) - col("actual_calls")) ** 2).alias(name)
                for name, pred_col in metrics.items()
            )
        )
        .withColumn("error_ratio", try_divide(*metrics))
    )


def run_call_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 2, 5),
) -> DataFrame:
    """Forecast the week beginning on `cutoff` and write per-client error metrics to `<output_dir>/metrics`."""
    forecast = materialize(forecast_call_volume(read_calls(spark, data_dir), cutoff))
    compute_forecast_errors(forecast).write.mode("overwrite").json(
        f"{output_dir or new_output_path(spark, 'forecast')}/metrics"
    )
    return forecast
