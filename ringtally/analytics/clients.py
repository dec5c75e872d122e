"""Team-level metrics from the call log. Duplicate rows are counted."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    grouping,
    grouping_id,
    inline,
    lag,
    lead,
    lit,
    percentile,
    row_number,
    struct,
    try_divide,
    when,
)

from ringtally.functions.clock import (
    explode_date_range,
    month_start,
    week_start,
    weekday_of,
)
from ringtally.functions.numbers import percent_half_up, sum_columns
from ringtally.functions.outcomes import is_initiated, is_reached
from ringtally.operators.brands import attach_brand
from ringtally.operators.calls import (
    AGENT_DAY_KEYS,
    CLIENT_DAY_KEYS,
    call_and_contact_aggregates,
    get_dated_calls,
    having,
    get_timed_calls,
)
from ringtally.operators.dashboard import calls_per_agent, overall_contact_rate
from ringtally.operators.ranking import rank_distinct_values
from ringtally.scratch import materialize
from ringtally.sources.tables import read_calls, read_tables


def call_log_dashboard(calls: DataFrame) -> DataFrame:
    """Compute each client's daily team totals, including mismatches between outcome label and disposition code."""
    return (
        get_dated_calls(calls)
        .groupBy(*CLIENT_DAY_KEYS)
        .agg(
            count_distinct("agent_key").alias("agents"),
            *call_and_contact_aggregates(),
            count_if(is_reached()).alias("reached"),
            count_if(col("is_contact") & ~is_reached()).alias("label_only"),
            count_if(is_reached() & ~col("is_contact")).alias("code_only"),
        )
        .select(
            *(*CLIENT_DAY_KEYS, "agents", "calls"),
            calls_per_agent(col("calls"), col("agents")).alias("calls_per_agent"),
            "contacts",
            overall_contact_rate(col("contacts"), col("calls")).alias("contacts_pct"),
            *("reached", "label_only", "code_only"),
        )
    )


def brand_daily_scorecard(calls: DataFrame, brand_model: DataFrame) -> DataFrame:
    """Compute daily call metrics per client and brand. Duplicate models in the lookup do not inflate the counts."""
    return (
        attach_brand(get_dated_calls(calls), brand_model)
        .groupBy(*CLIENT_DAY_KEYS, "brand")
        .agg(
            count_distinct("agent_key").alias("agents"),
            count("*").alias("calls"),
            count_if(is_initiated()).alias("initiated_calls"),
            count_if("is_contact").alias("contacts"),
            count_distinct("contacted_lead").alias("unique_contacts"),
            percent_half_up(count_if(is_reached()), count("call_id")).alias(
                "contact_pct"
            ),
        )
    )


def call_kpi_rollup(calls: DataFrame, brand_model: DataFrame) -> DataFrame:
    """Build a cube of calls, contacts, distinct agents and distinct contacted leads by client, brand and month.

    `level` is a bitmask of the rolled-up dimensions: 4 for client, 2 for brand and 1 for month. Each agent
    and lead belongs to one client, so exact distinct counts are computed per client and then summed.
    """
    branded_calls = attach_brand(get_dated_calls(calls), brand_model).withColumn(
        "month_start", month_start(col("call_date"))
    )
    keys = ["client", "brand", "month_start"]
    client_grouping_sets = [
        keys,
        ["client", "brand"],
        ["client", "month_start"],
        ["client"],
    ]

    def compute_subtotals(df: DataFrame, *measures: Column) -> DataFrame:
        return df.groupingSets(client_grouping_sets, *keys).agg(
            grouping_id().alias("level"), *measures
        )

    agent_totals = branded_calls.groupBy(*keys, "agent_key").agg(
        *call_and_contact_aggregates()
    )
    leads = having(branded_calls, "contacted_lead").select(*keys, "contacted_lead")
    subtotals = compute_subtotals(
        agent_totals,
        *sum_columns("calls", "contacts"),
        count_distinct("agent_key").alias("agents"),
    ).unionByName(
        compute_subtotals(
            leads, count_distinct("contacted_lead").alias("unique_contacts")
        ),
        allowMissingColumns=True,
    )
    measures = ["calls", "contacts", "agents", "unique_contacts"]
    return (
        subtotals.fillna(0, measures)
        .groupingSets([["level", *keys], ["level", *keys[1:]]], "level", *keys)
        .agg(grouping("client").alias("all_clients"), *sum_columns(*measures))
        .select(
            (col("level") + 4 * col("all_clients")).cast("int").alias("level"),
            *keys,
            *measures,
        )
    )


def _window_membership_deltas(
    dated_calls: DataFrame, member_column: str, delta_column: str, window_days: int
) -> DataFrame:
    """Emit +1 on the date a `member_column` value enters the rolling window and -1 on the date it exits."""
    member_window = Window.partitionBy("client", member_column).orderBy("call_date")
    call_date = col("call_date")
    is_previous_in_window = (
        datediff(call_date, lag(call_date).over(member_window)) <= window_days
    )
    is_next_in_window = (
        datediff(lead(call_date).over(member_window), call_date) <= window_days
    )
    entry_event = struct(
        call_date, when(col("stays_from_before"), 0).otherwise(1).alias(delta_column)
    )
    exit_event = struct(
        date_add(call_date, window_days).alias("call_date"),
        when(col("stays_on"), 0).otherwise(-1).alias(delta_column),
    )
    return (
        having(dated_calls, member_column)
        .select(*CLIENT_DAY_KEYS, member_column)
        .distinct()
        .withColumns(
            {"stays_from_before": is_previous_in_window, "stays_on": is_next_in_window}
        )
        .select("client", inline(array(entry_event, exit_event)))
    )


def client_rolling_week(calls: DataFrame, window_days: int = 7) -> DataFrame:
    """Count calls, contacts, agents and contacted leads over the trailing `window_days` per client and calendar day.

    Exact distinct counts are running sums of window entries and exits, which avoids replicating calls per window.
    """
    dated_calls = get_dated_calls(calls)
    daily_totals = materialize(
        dated_calls.groupBy(*CLIENT_DAY_KEYS).agg(*call_and_contact_aggregates())
    )
    date_spine = (
        daily_totals.groupBy("client")
        .agg(F.min("call_date").alias("first"), F.max("call_date").alias("last"))
        .select(
            "client",
            explode_date_range(col("first"), col("last")).alias("call_date"),
            lit(1).alias("listed"),
        )
    )
    deltas = (
        date_spine.unionByName(daily_totals, allowMissingColumns=True)
        .unionByName(
            _window_membership_deltas(dated_calls, "agent_key", "agents", window_days),
            allowMissingColumns=True,
        )
        .unionByName(
            _window_membership_deltas(
                dated_calls, "contacted_lead", "unique_contacts", window_days
            ),
            allowMissingColumns=True,
        )
    )
    cumulative_window = Window.partitionBy("client").orderBy("call_date")
    rolling_window = cumulative_window.rowsBetween(1 - window_days, 0)
    return (
        deltas.fillna(0)
        .groupBy(*CLIENT_DAY_KEYS)
        .agg(*sum_columns("listed", "calls", "contacts", "agents", "unique_contacts"))
        .filter(col("listed") > 0)
        .select(
            "client",
            col("call_date").alias("end_date"),
            *(
                F.sum(name).over(rolling_window).alias(name)
                for name in ("calls", "contacts")
            ),
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in ("agents", "unique_contacts")
            ),
        )
        .withColumn("contact_share", try_divide("contacts", "calls"))
    )


def hourly_contact_profile(calls: DataFrame, min_calls: int = 20) -> DataFrame:
    """Compute call volume and contact rate per client, weekday and hour, ranking hours with at least `min_calls`."""
    weekday_window = Window.partitionBy("client", "weekday")
    has_min_calls = col("calls") >= min_calls
    rank_window = weekday_window.orderBy(
        has_min_calls.desc(), desc("contact_share"), "call_hour"
    )
    return (
        get_timed_calls(calls)
        .groupBy("client", weekday_of(col("call_date")).alias("weekday"), "call_hour")
        .agg(*call_and_contact_aggregates())
        .withColumn("contact_share", col("contacts") / col("calls"))
        .withColumn("volume_share", col("calls") / F.sum("calls").over(weekday_window))
        .withColumn("hour_rank", when(has_min_calls, row_number().over(rank_window)))
    )


def client_benchmark(calls: DataFrame) -> DataFrame:
    """Compute exact quartiles of daily calls per agent for each client and week, alongside the network-wide median.

    Quantiles are computed from a workload histogram. A week of n calls has fewer than sqrt(2n)
    distinct workloads, so even the network-wide histogram stays small.
    """
    workloads = (
        get_dated_calls(having(calls, "agent"))
        .groupBy(*AGENT_DAY_KEYS)
        .agg(count("*").alias("workload"))
    )
    week = week_start(col("call_date")).alias("week_start")
    histogram = materialize(
        workloads.groupBy("client", week, "workload").agg(
            count("*").alias("agent_days")
        )
    )

    def compute_percentile(percent: int) -> Column:
        return percentile("workload", percent / 100, col("agent_days"))

    quartiles = [
        compute_percentile(percent).alias(f"p{percent}") for percent in (25, 50, 75)
    ]
    client_stats = histogram.groupBy("client", "week_start").agg(
        *sum_columns("agent_days"), *quartiles
    )
    return (
        client_stats.join(
            histogram.groupBy("week_start").agg(
                compute_percentile(50).alias("network_p50")
            ),
            "week_start",
        )
        .join(
            rank_distinct_values(client_stats, ["week_start"], "p50", "client_rank"),
            ["week_start", "p50"],
        )
        .select(*client_stats.columns, "network_p50", "client_rank")
    )


def run_call_log_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily team dashboard directly from the call log."""
    return call_log_dashboard(read_calls(spark, data_dir))


def run_brand_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily call metrics per client and vehicle brand."""
    return brand_daily_scorecard(*read_tables(spark, data_dir, "calls", "brand_model"))


def run_call_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call KPIs by client, brand and month, with all subtotals."""
    return call_kpi_rollup(*read_tables(spark, data_dir, "calls", "brand_model"))


def run_client_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day metrics per client and calendar day."""
    return client_rolling_week(read_calls(spark, data_dir))


def run_hourly_contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hours by contact rate for each client and weekday."""
    return hourly_contact_profile(read_calls(spark, data_dir))


def run_client_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each client's weekly workload distribution against the whole network."""
    return client_benchmark(read_calls(spark, data_dir))
