"""The nine team KPIs of an insurance scorecard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    forall,
    least,
    lit,
    size,
    try_add,
    try_divide,
    try_sum,
    when,
)

from ringtally.functions.numbers import round_half_even
from ringtally.layouts import METRICS
from ringtally.operators.captures import longest_row, page_cell, page_metric
from ringtally.operators.scraped import lacks_header

# The nine KPIs, with their display labels.
KPI_LABELS = {
    "agents": "CRE",
    "data_avail": "Data Avail",
    "calls": "Calls",
    "calls_per_agent": "Calls/CRE",
    "contacts": "Contacts",
    "contacts_pct": "Contacts %",
    "fresh_bookings": "FreshBookings",
    "cancelled": "Cancelled",
    "rescheduled": "Rescheduled",
}


def agent_headcount() -> Column:
    """Count rows with a non-null agent name, including duplicate and empty names."""
    return count("agent")


def calls_per_agent(calls: Column, agents: Column) -> Column:
    """Compute the team's calls per agent, rounded half to even; null if there are no agents."""
    return round_half_even(try_divide(calls, agents))


def overall_contact_rate(contacts: Column, calls: Column) -> Column:
    """Compute the team's contact percentage as a double-precision ratio of sums, rounded half to even."""
    return round_half_even(try_divide(contacts, calls) * 100)


def compute_scorecard_totals(
    scorecard: DataFrame, keys: Sequence[str] = ("report_id",)
) -> DataFrame:
    """Compute the headcount, five metric sums and two ratios for each typed scorecard.

    The sums skip unparseable cells; `all_readable` is true if every metric cell parsed and no sum overflowed.
    """
    sums = scorecard.groupBy(*keys).agg(
        agent_headcount().alias("agents"),
        *(try_sum(metric).alias(metric) for metric in METRICS),
        (least(*(count(metric) for metric in METRICS)) == count("*")).alias(
            "all_readable"
        ),
        F.max(size("cells")).alias("longest_row"),
    )
    return _with_ratios(sums)


def with_page_totals(captures: DataFrame) -> DataFrame:
    """Add the `compute_scorecard_totals` columns to parsed pages. Each table is one array, so no shuffle is needed."""

    def sum_metric(metric: str) -> Column:
        zero = lit(0).cast("long")
        return aggregate(
            "table_rows",
            zero,
            lambda acc, cells: try_add(acc, page_metric(metric, cells)),
        )

    agent_rows = F.filter(
        "table_rows", lambda cells: page_cell("agent", cells).isNotNull()
    )
    # An unparseable cell makes its sum null, so the overflow check in `_with_ratios` catches it too.
    base_columns = {
        "agents": size(agent_rows).cast("long"),
        "all_readable": lit(True),
        "longest_row": longest_row(),
    }
    return _with_ratios(
        captures.withColumns(
            base_columns | {metric: sum_metric(metric) for metric in METRICS}
        )
    )


def _with_ratios(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "calls_per_agent": calls_per_agent(col("calls"), col("agents")),
            "contacts_pct": overall_contact_rate(col("contacts"), col("calls")),
            "all_readable": col("all_readable")
            & forall(array(*METRICS), lambda total: total.isNotNull()),
        }
    )


def attach_kpi_tile(
    totals: DataFrame, tiles: DataFrame, keys: Sequence[str] = ("report_id",)
) -> DataFrame:
    """Left join each page's KPI tile to its totals. Pages without rows are kept with null totals."""
    return tiles.join(totals, list(keys), "left")


def kpi_dashboard(runs: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add a `status` and the nine KPIs to every run, given the typed rows of all runs."""
    return with_kpis(attach_kpi_tile(compute_scorecard_totals(scorecard), runs))


def with_kpis(run_totals: DataFrame) -> DataFrame:
    """Derive a `status` and the nine KPIs from each run's totals.

    The KPIs are all or nothing, because summing only the parseable cells would under-report.
    They are null unless the status is 'ok'. Any other status is the first failed check, in order:
    'bad_page', 'missing_column', 'no_rows', 'bad_metric', 'zero_calls'.
    """
    is_bad_page = (
        col("data_avail").isNull()
        | col("headers").isNull()
        | (col("longest_row") != size("headers"))
    )
    status = (
        when(is_bad_page, "bad_page")
        .when(lacks_header(), "missing_column")
        .when(col("longest_row").isNull(), "no_rows")
        .when(~col("all_readable"), "bad_metric")
        .when(col("calls") == 0, "zero_calls")
        .otherwise("ok")
    )
    return (
        run_totals.withColumn("status", status)
        .withColumns({kpi: when(col("status") == "ok", col(kpi)) for kpi in KPI_LABELS})
        .drop("all_readable", "longest_row")
    )
