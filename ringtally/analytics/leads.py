"""Analytics for assigned leads: call coverage, daily backlog and reassignment chains."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    inline,
    least,
    lit,
    lower,
    struct,
    try_divide,
    unix_date,
    when,
)

from ringtally.functions.clock import week_start
from ringtally.functions.numbers import sum_columns
from ringtally.operators.calls import (
    LEAD_KEYS,
    get_dated_calls,
    having,
    normalize_calls,
)
from ringtally.operators.joins import join_skew_safe
from ringtally.scratch import alternating_folders, materialize
from ringtally.sources.tables import read_table, read_tables


def _first_contact_date() -> Column:
    return F.min(when(col("is_contact"), col("call_date"))).alias("contacted_on")


def lead_coverage(interactions: DataFrame, calls: DataFrame) -> DataFrame:
    """Count leads assigned, called, contacted and contacted by their due date, per owner and assignment week."""
    callers = (
        normalize_calls(having(calls, "interaction_id"))
        .groupBy(*LEAD_KEYS, col("agent_key").alias("caller"))
        .agg(F.max("is_contact").alias("got_through"), _first_contact_date())
    )
    stages = {
        "called": col("got_through").isNotNull(),
        "called_by_owner": col("caller") == col("agent_key"),
        "contacted": col("got_through"),
        "contacted_by_due": col("contacted_on") <= col("due_date"),
    }
    cohort = {
        "agent_key": lower("agent"),
        "week_start": week_start(col("assigned_at").cast("date")),
    }
    return (
        interactions.withColumns(cohort)
        .join(callers, LEAD_KEYS, "left")
        .groupBy(*LEAD_KEYS, *cohort)
        .agg(*(F.max(condition).alias(stage) for stage, condition in stages.items()))
        .groupBy("client", *cohort)
        .agg(
            count("*").alias("assigned"),
            *(count_if(stage).alias(stage) for stage in stages),
        )
    )


def open_leads(
    interactions: DataFrame, calls: DataFrame, day: date | None
) -> DataFrame:
    """Return the leads in the backlog as of `day`: already assigned, not overdue and not yet contacted."""
    day = lit(day).cast("date")
    contacts = get_dated_calls(having(calls, "interaction_id")).filter(
        col("is_contact") & (col("call_date") <= day)
    )
    is_active = (col("assigned_at").cast("date") <= day) & (
        coalesce("due_date", day) >= day
    )
    return interactions.filter(is_active).join(
        contacts.select(*LEAD_KEYS).distinct(), LEAD_KEYS, "anti"
    )


def lead_backlog_daily(interactions: DataFrame, calls: DataFrame) -> DataFrame:
    """Count the leads that were assigned, not overdue and not yet contacted, per client and date with calls.

    Each lead is open for one date interval and untouched for part of it. The interval boundaries become
    +1/-1 deltas whose running sums give the daily backlog, which avoids joining leads to a calendar.
    """
    first_dates = (
        get_dated_calls(having(calls, "interaction_id"))
        .groupBy(*LEAD_KEYS)
        .agg(F.min("call_date").alias("called_on"), _first_contact_date())
    )
    start_date = col("assigned_at").cast("date")
    close_date = least(date_add("due_date", 1), col("contacted_on"))

    def build_delta(day: Column, **deltas: int) -> Column:
        return struct(
            day.alias("report_date"),
            *(lit(delta).alias(name) for name, delta in deltas.items()),
        )

    boundary_deltas = array(
        build_delta(start_date, open_leads=1, untouched_leads=1),
        build_delta(close_date, open_leads=-1, untouched_leads=0),
        build_delta(
            least(close_date, col("called_on")), open_leads=0, untouched_leads=-1
        ),
    )
    backlog_deltas = (
        having(interactions, "assigned_at")
        .join(first_dates, LEAD_KEYS, "left")
        .filter(close_date.isNull() | (close_date > start_date))
        .select("client", start_date.alias("start"), inline(boundary_deltas))
        .filter(col("report_date").isNotNull())
        .withColumn("report_date", greatest("report_date", "start"))
        .withColumn("start_days", col("open_leads") * unix_date("start"))
    )
    call_dates = get_dated_calls(calls).select(
        "client", col("call_date").alias("report_date"), lit(1).alias("calls")
    )
    cumulative_cols = ["open_leads", "untouched_leads", "start_days"]
    cumulative_window = Window.partitionBy("client").orderBy("report_date")
    total_age = col("open_leads") * unix_date("report_date") - col("start_days")
    return (
        backlog_deltas.unionByName(call_dates, allowMissingColumns=True)
        .groupBy("client", "report_date")
        .agg(*sum_columns("calls", *cumulative_cols))
        .withColumns(
            {
                name: coalesce(F.sum(name).over(cumulative_window), lit(0))
                for name in cumulative_cols
            }
        )
        .filter(col("calls") > 0)
        .withColumn("mean_age_days", try_divide(total_age, col("open_leads")))
        .drop("calls", "start_days")
    )


def _apply_pointer_jump(links: DataFrame) -> DataFrame:
    """Point each unresolved lead at its ancestor's ancestor, doubling the path length traversed."""
    ancestors = links.select(
        "client",
        col("interaction_id").alias("root_id"),
        struct("root_id", "depth", "status").alias("onward"),
    )
    updated_links = (
        links.filter(col("status").isNull())
        .join(ancestors, ["client", "root_id"])
        .select(
            *LEAD_KEYS,
            "onward.root_id",
            (col("depth") + col("onward.depth")).alias("depth"),
            "onward.status",
        )
    )
    return having(links, "status").unionByName(updated_links)


def lead_reassignment_chains(interactions: DataFrame) -> DataFrame:
    """Return each lead's root lead (`root_id`), its `depth` below that root and the size of its reassignment tree.

    The status is 'complete', 'broken' if the root references a lead that doesn't exist for its client, or 'loop'
    if there is no root. Pointer jumping runs on reassigned leads only and takes about log2(longest chain)
    iterations. If an iteration resolves nothing, all remaining chains must end in a cycle.
    """
    is_root = col("replaces_id").isNull()
    parents = interactions.select(
        "client",
        col("interaction_id").alias("replaces_id"),
        is_root.alias("is_original"),
    )
    is_orphan = col("is_original").isNull()
    links = (
        interactions.filter(~is_root)
        .join(parents, ["client", "replaces_id"], "left")
        .select(
            *LEAD_KEYS,
            when(is_orphan, col("interaction_id"))
            .otherwise(col("replaces_id"))
            .alias("root_id"),
            (~is_orphan).cast("long").alias("depth"),
            when(is_orphan, "broken")
            .when(col("is_original"), "complete")
            .alias("status"),
        )
    )
    previous_unresolved_count = None
    for folder in alternating_folders(interactions.sparkSession):
        links = materialize(links, folder)
        unresolved_count = links.filter(col("status").isNull()).count()
        if unresolved_count in (0, previous_unresolved_count):
            break
        links = _apply_pointer_jump(links)
        previous_unresolved_count = unresolved_count

    roots = interactions.filter(is_root).withColumns(
        {"root_id": col("interaction_id"), "depth": lit(0), "status": lit("complete")}
    )
    resolved = having(links, "status")
    descendants = resolved.groupBy("client", "root_id").agg(
        count_if(col("depth") > 0).alias("descendants")
    )
    family_size = (coalesce("descendants", lit(0)) + 1).alias("family_size")
    cyclic_leads = links.filter(col("status").isNull()).select(
        "interaction_id", lit("loop").alias("status")
    )
    return (
        join_skew_safe(
            resolved.union(roots.select(*resolved.columns)),
            descendants,
            ["client", "root_id"],
            "left",
        )
        .select(
            "interaction_id", "root_id", col("depth").cast("int"), family_size, "status"
        )
        .unionByName(cyclic_leads, allowMissingColumns=True)
    )


def run_lead_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's assigned leads by funnel stage: called, contacted and contacted by the due date."""
    return lead_coverage(*read_tables(spark, data_dir, "interactions", "calls"))


def run_lead_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of leads awaiting contact."""
    return lead_backlog_daily(*read_tables(spark, data_dir, "interactions", "calls"))


def run_lead_reassignment_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lead to the root of its reassignment chain."""
    return lead_reassignment_chains(read_table(spark, data_dir, "interactions"))
