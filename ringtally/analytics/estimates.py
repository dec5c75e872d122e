"""Approximate metrics from small mergeable sketches, for call histories too large to rescan for every query."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    least,
    lit,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from ringtally.functions.clock import month_start, week_start
from ringtally.functions.numbers import sum_columns
from ringtally.operators.calls import (
    AGENT_DAY_KEYS,
    CLIENT_DAY_KEYS,
    LEAD_KEYS,
    get_dated_calls,
    having,
    get_timed_calls,
)
from ringtally.operators.joins import join_skew_safe
from ringtally.scratch import materialize, new_output_path
from ringtally.sources.stored import StoredTable
from ringtally.sources.tables import read_calls

# HyperLogLog and theta sketches both use 2^14 entries, for a standard error of about 0.8%.
SKETCH_BITS = 14
# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def contact_sketch_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of contact counts and HyperLogLog sketches of contacted leads per client and date."""
    schema = "client string, call_date date, contacts bigint, leads binary"
    return StoredTable(spark, f"{output_dir}/contact_sketches", schema, "call_date")


def daily_contact_sketches(calls: DataFrame) -> DataFrame:
    """Build rows for `contact_sketch_table`. Lead hashes include the client, so sketches merge across clients."""
    return (
        having(get_dated_calls(calls), "contacted_lead")
        .groupBy(*CLIENT_DAY_KEYS)
        .agg(
            count("*").alias("contacts"),
            hll_sketch_agg(xxhash64(*LEAD_KEYS), SKETCH_BITS).alias("leads"),
        )
    )


def approx_unique_contacts(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and all-time distinct contacted leads, per client and overall (null client)."""
    call_date = col("call_date")
    period_starts = {
        "week": week_start(call_date),
        "month": month_start(call_date),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    keys = ["client", "grain", "period_start"]
    return (
        sketches.select("client", "contacts", "leads", inline(array(*periods)))
        .groupingSets([keys, keys[1:]], *keys)
        .agg(
            *sum_columns("contacts"),
            hll_sketch_estimate(hll_union_agg("leads")).alias("unique_contacts"),
        )
    )


def approx_weekly_lead_overlap(calls: DataFrame) -> DataFrame:
    """For each client and pair of weeks, estimate the distinct leads called in each week and in both.

    Each week is aggregated to one theta sketch, so the self-join operates on weeks rather than leads.
    """
    weekly_sketches = materialize(
        having(calls, "call_date", "interaction_id")
        .groupBy("client", week_start(col("call_date")).alias("week"))
        .agg(theta_sketch_agg("interaction_id", SKETCH_BITS).alias("sketch"))
        .withColumn("leads", theta_sketch_estimate("sketch"))
    )
    earlier = weekly_sketches.toDF(
        "client", "earlier_week", "earlier_sketch", "earlier_leads"
    )
    later = weekly_sketches.toDF("client", "later_week", "later_sketch", "later_leads")
    overlap_estimate = theta_sketch_estimate(
        theta_intersection("earlier_sketch", "later_sketch")
    )
    return (
        earlier.join(later, "client")
        .filter(col("earlier_week") < col("later_week"))
        .select(
            *("client", "earlier_week", "later_week", "earlier_leads", "later_leads"),
            least(overlap_estimate, "earlier_leads", "later_leads").alias(
                "shared_leads"
            ),
        )
    )


def approx_call_gap_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 gaps between an agent's same-day calls, per client and overall (null client)."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "gap", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    previous_call_second = lag("call_second").over(
        Window.partitionBy(*AGENT_DAY_KEYS).orderBy("call_second")
    )
    call_times = (
        get_timed_calls(having(calls, "agent"))
        .select(*AGENT_DAY_KEYS, "call_second")
        .distinct()
    )
    return (
        having(
            call_times.withColumn("gap", col("call_second") - previous_call_second),
            "gap",
        )
        .rollup("client")
        .agg(
            count("*").alias("gaps"),
            F.max("gap").cast("long").alias("longest"),
            *(
                quantiles[i].cast("double").alias(f"p{percent}")
                for i, percent in enumerate(percents)
            ),
        )
    )


def overdialled_leads(calls: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Find heavy-hitter leads, such as catch-all records, with at least 1 / `share_denominator` of a client's calls.

    An exact count needs one shuffle of a few columns, with hot keys pre-aggregated map-side. A sketch
    would need a pass through Python, so `estimated_calls` is in fact exact.
    """
    calls_with_lead = having(calls, "interaction_id")
    client_totals = materialize(
        calls_with_lead.groupBy("client").agg(count("*").alias("client_calls"))
    )
    lead_totals = calls_with_lead.groupBy(*LEAD_KEYS).agg(
        count("*").alias("estimated_calls")
    )
    return (
        join_skew_safe(lead_totals, client_totals, ["client"])
        .filter(col("estimated_calls") * share_denominator >= col("client_calls"))
        .select(*LEAD_KEYS, "client_calls", "estimated_calls")
    )


def run_approx_unique_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily contacted-lead sketches per client, then estimate weekly, monthly and all-time distinct counts."""
    table = contact_sketch_table(
        spark, output_dir or new_output_path(spark, "sketches")
    )
    table.replace(daily_contact_sketches(read_calls(spark, data_dir)))
    return approx_unique_contacts(table.read())


def run_approx_weekly_lead_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many leads called in one week are called again in each later week."""
    return approx_weekly_lead_overlap(read_calls(spark, data_dir))


def run_approx_call_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of gaps between an agent's consecutive calls."""
    return approx_call_gap_quantiles(read_calls(spark, data_dir))


def run_approx_overdialled_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads that account for a significant share of a client's calls."""
    return overdialled_leads(read_calls(spark, data_dir))
