"""Parse scraped scorecards by mapping positional text cells to columns by header and casting them strictly.

A *run* is one capture of a client's dashboard; its *rows* are the displayed rows of the agent table.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    desc,
    exists,
    lit,
    lower,
    nullif,
    row_number,
    when,
)

from ringtally.functions.cells import get_cell_by_header
from ringtally.functions.numbers import parse_metric
from ringtally.layouts import METRICS, is_known_kind, scorecard_headers
from ringtally.operators.joins import join_skew_safe

DASHBOARD_KEYS = ["client", "kind"]
REPORT_KEYS = ["client", "kind", "report_date"]


def has_header(header: Column) -> Column:
    """Check whether the row's `headers` array contains an exact match for `header`."""
    return array_position("headers", header) > 0


def lacks_header(*columns: str) -> Column:
    """Check whether the header of any given scorecard column (default: all six) is missing."""
    return exists(
        array(*scorecard_headers(*columns).values()), lambda header: ~has_header(header)
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run per client, kind and date by `captured_at`, breaking ties on the highest `report_id`."""
    window = Window.partitionBy(*REPORT_KEYS).orderBy(
        desc("captured_at"), desc("report_id")
    )
    return (
        runs.withColumn("_age", row_number().over(window))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def bind_columns(rows: DataFrame, column_headers: Mapping[str, Column]) -> DataFrame:
    """Add a column per entry in `column_headers` with the cell text under that header, or null if it is missing."""
    return rows.withColumns(
        {
            name: get_cell_by_header(header, col("headers"), col("cells"))
            for name, header in column_headers.items()
        }
    )


def cast_metrics(rows: DataFrame, column_headers: Mapping[str, Column]) -> DataFrame:
    """Cast the bound columns to integers, and list in `failed` those that have a header but no valid integer."""
    failures = (
        when(has_header(header) & col(name).isNull(), name)
        for name, header in column_headers.items()
    )
    return rows.withColumns(
        {name: parse_metric(col(name)) for name in column_headers}
    ).withColumn("failed", array_compact(array(*failures)))


def parse_scorecard_rows(rows: DataFrame) -> DataFrame:
    """Add `agent`, `agent_key`, the five metrics and `failed` to rows with `kind`, `headers` and `cells`.

    `agent_key` is the lowercased agent name, or null if the name is missing or empty.
    """
    typed_rows = cast_metrics(
        bind_columns(rows, scorecard_headers()), scorecard_headers(*METRICS)
    )
    return typed_rows.withColumn("agent_key", nullif(lower("agent"), lit("")))


def join_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Join scraped rows to their runs on `report_id`, dropping unmatched rows."""
    return join_skew_safe(rows, runs, ["report_id"])


def build_typed_scorecard(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return typed rows for all runs of a known kind, including the run columns and the raw `cells`."""
    return parse_scorecard_rows(join_runs(rows, runs.filter(is_known_kind())))
