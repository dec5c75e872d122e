"""Build the daily agent scorecard from the raw call log.

All metrics except the distinct lead count are min, max or sum aggregates. These are associative and
commutative, so the batch and streaming jobs share the same metric definitions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    octet_length,
    row_number,
    when,
)

from ringtally.functions.clock import (
    format_clock_12h,
    format_clock_24h,
    parse_clock_time,
)
from ringtally.functions.numbers import percent_half_up, percent_label, sum_columns
from ringtally.functions.outcomes import NOT_REACHED_CODES, flag_reached, is_initiated
from ringtally.operators.brands import attach_brand
from ringtally.operators.calls import (
    AGENT_DAY_KEYS,
    CLIENT_DAY_KEYS,
    get_dated_calls,
    filter_report_date,
    having,
)
from ringtally.sources.tables import CALL_DETAIL_FIELDS, require_columns

SCORECARD_SCHEMA = (
    "client string, report_date date, position int, brand string, agent string, first_call_time string, "
    "last_call_time string, total_calls bigint, initiated_calls bigint, unique_contacts bigint, contacts bigint, "
    "contact_pct string"
)

# Display labels for the nine user-facing columns.
SCORECARD_LABELS = {
    "brand": "Brand",
    "agent": "CRE Name",
    "first_call_time": "First Call Time",
    "last_call_time": "Last Call Time",
    "total_calls": "Total Calls",
    "initiated_calls": "Initiated Calls",
    "unique_contacts": "Unique Contact",
    "contacts": "Contacts",
    "contact_pct": "Contact%",
}

_TEXT_MIN_COLUMNS = ("agent", "brand", "least_time_text")
_COUNT_COLUMNS = (
    "total_calls",
    "initiated_calls",
    "contacts",
    "reached_calls",
    "identified_calls",
)


def compute_call_metrics(
    calls: DataFrame,
    brand_model: DataFrame,
    excluded: Sequence[int] = NOT_REACHED_CODES,
) -> DataFrame:
    """Compute each dated call's contribution to its agent's daily metrics.

    A call counts once per brand lookup row matching its model. The match count is applied as a weight,
    so duplicate models in the lookup do not cause join fan-out.
    """
    weight = coalesce("lookup_rows", lit(1))

    def weight_if(condition: Column) -> Column:
        return when(condition, weight).otherwise(0)

    return (
        attach_brand(get_dated_calls(calls), brand_model)
        .withColumn("first_second", parse_clock_time(col("call_time")))
        .select(
            *(*AGENT_DAY_KEYS, "agent", "brand", "first_second"),
            col("first_second").alias("last_second"),
            col("call_time").alias("least_time_text"),
            weight.alias("total_calls"),
            weight_if(is_initiated()).alias("initiated_calls"),
            weight_if(col("is_contact")).alias("contacts"),
            weight_if(flag_reached(col("disposition_id"), excluded)).alias(
                "reached_calls"
            ),
            weight_if(col("call_id").isNotNull()).alias("identified_calls"),
        )
    )


def call_metric_aggregates(minima: Sequence[str] = _TEXT_MIN_COLUMNS) -> list[Column]:
    """Return name-preserving aggregates for `compute_call_metrics` rows; `minima` selects the string columns."""
    min_exprs = [F.min(column).alias(column) for column in (*minima, "first_second")]
    return [
        *min_exprs,
        F.max("last_second").alias("last_second"),
        *sum_columns(*_COUNT_COLUMNS),
    ]


def _pre_aggregate_metrics(call_metrics: DataFrame) -> DataFrame:
    """Pre-aggregate the output of `compute_call_metrics` to a few rows per agent and day.

    `min` on a string column forces a sort-based aggregation, so strings go in the grouping key instead. Zero-padded
    HH:MM:SS times sort the same as their value in seconds, so only other time strings need to be in the key.
    """
    time_text = col("least_time_text")
    seconds = col("first_second")
    is_padded = seconds.isNotNull() & (octet_length(time_text) == len("HH:MM:SS"))
    return (
        call_metrics.groupBy(
            *AGENT_DAY_KEYS,
            "agent",
            "brand",
            when(~is_padded, time_text).alias("other_text"),
        )
        .agg(
            *call_metric_aggregates(minima=()),
            F.min(when(is_padded, seconds)).alias("padded_second"),
        )
        .withColumn(
            "least_time_text",
            least("other_text", format_clock_24h(col("padded_second"))),
        )
    )


def get_distinct_contacted_leads(calls: DataFrame) -> DataFrame:
    """Return one row per agent, day and distinct contacted lead, with `unique_contacts` set to 1.

    Leads are deduplicated separately on a narrow projection. This distributes even skewed agents such as auto
    diallers, and shuffles half as much as a distinct count computed alongside all the other metrics.
    """
    leads = (
        having(get_dated_calls(calls), "contacted_lead")
        .select(*AGENT_DAY_KEYS, "contacted_lead")
        .distinct()
    )
    return leads.select(*AGENT_DAY_KEYS, lit(1).alias("unique_contacts"))


def agent_days(call_metrics: DataFrame, leads: DataFrame) -> DataFrame:
    """Aggregate call metrics and distinct contacted leads per agent and day, and add a numeric `contact_pct`."""
    return (
        call_metrics.unionByName(leads, allowMissingColumns=True)
        .groupBy(*AGENT_DAY_KEYS)
        .agg(
            *call_metric_aggregates(),
            coalesce(F.sum("unique_contacts"), lit(0)).alias("unique_contacts"),
        )
        .withColumn(
            "contact_pct",
            percent_half_up(col("reached_calls"), col("identified_calls")),
        )
    )


def sort_by_first_call(daily_metrics: DataFrame) -> DataFrame:
    """Add a 1-based `position` per client and date, ordered by first call and then agent, nulls first.

    The sort key is the *lexicographically* smallest time string, parsed afterwards, so '10:00:00' is chosen over
    '8:15:00'. This preserves the order users expect, although the displayed first call is the earliest parsed time.
    """
    window = Window.partitionBy(*CLIENT_DAY_KEYS).orderBy(
        parse_clock_time(col("least_time_text")), "agent"
    )
    return daily_metrics.withColumn("position", row_number().over(window))


def agent_daily_scorecard(
    calls: DataFrame,
    brand_model: DataFrame,
    start: date | None = None,
    end: date | None = None,
    excluded: Sequence[int] = NOT_REACHED_CODES,
) -> DataFrame:
    """Build one scorecard row per client, date and agent, optionally limited to `start` through `end` inclusive.

    Logins are grouped case-insensitively and displayed using the lexicographically smallest variant. `contacts` uses
    the outcome label, while `contact_pct` counts disposition codes not in `excluded`, per 100 calls with a `call_id`.
    """
    require_columns(calls, ["call_id", "client", *CALL_DETAIL_FIELDS], "the call log")
    require_columns(brand_model, ["model", "brand"], "the brand lookup")
    calls = filter_report_date(calls, start, end)
    lead_counts = (
        get_distinct_contacted_leads(calls)
        .groupBy(*AGENT_DAY_KEYS)
        .agg(*sum_columns("unique_contacts"))
    )
    daily_metrics = agent_days(
        _pre_aggregate_metrics(compute_call_metrics(calls, brand_model, excluded)),
        lead_counts,
    )
    return sort_by_first_call(daily_metrics).select(
        "client",
        col("call_date").alias("report_date"),
        *("position", "brand", "agent"),
        format_clock_12h(col("first_second")).alias("first_call_time"),
        format_clock_12h(col("last_second")).alias("last_call_time"),
        *("total_calls", "initiated_calls", "unique_contacts", "contacts"),
        percent_label(col("contact_pct")).alias("contact_pct"),
    )
