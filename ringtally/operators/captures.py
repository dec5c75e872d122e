"""Validation and leaderboards for parsed pages. Each table is a single array value, so no shuffle is needed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bitwise_not,
    col,
    exists,
    sort_array,
    struct,
    transform,
    when,
)

from ringtally.functions.cells import get_cell_by_header
from ringtally.functions.numbers import parse_metric
from ringtally.layouts import scorecard_headers
from ringtally.operators.ranking import BOARD_SIZE
from ringtally.operators.scraped import lacks_header


def page_cell(column: str, cells: Column) -> Column:
    """Return a page row's cell text for the given scorecard column."""
    return get_cell_by_header(scorecard_headers(column)[column], col("headers"), cells)


def page_metric(column: str, cells: Column) -> Column:
    """Parse a page row's cell for the given scorecard column as an integer; null if missing or invalid."""
    return parse_metric(page_cell(column, cells))


def normalize_integer_cells(*metrics: str) -> Column:
    """Return a valid page's rows with these metrics normalized to canonical integer strings: '+007' becomes '7'."""
    metric_indices = [
        array_position("headers", header) - 1
        for header in scorecard_headers(*metrics).values()
    ]

    def normalize_cell(cell: Column, index: Column) -> Column:
        return when(
            index.isin(*metric_indices), parse_metric(cell).cast("string")
        ).otherwise(cell)

    return transform("table_rows", lambda cells: transform(cells, normalize_cell))


def longest_row() -> Column:
    """Return the maximum cell count across the page's rows, or null if there are no rows."""
    return array_max(transform("table_rows", lambda cells: F.size(cells)))


def page_status(*metrics: str) -> Column:
    """Validate a page against the required metrics, returning 'ok' or the first failed check.

    - 'bad_page': the table or a header label is missing, or the longest row doesn't match the header count.
    - 'missing_column': one of the metrics has no header.
    - 'bad_metric': a metric cell is missing or is not an integer.
    """

    def has_invalid_metric(cells: Column) -> Column:
        return exists(
            array(*(page_metric(metric, cells) for metric in metrics)),
            lambda value: value.isNull(),
        )

    return (
        when(
            (col("header_status") != "ok") | (longest_row() != F.size("headers")),
            "bad_page",
        )
        .when(lacks_header(*metrics), "missing_column")
        .when(exists("table_rows", has_invalid_metric), "bad_metric")
        .otherwise("ok")
    )


def leaderboard_row_positions(board: str, size: int = BOARD_SIZE) -> Column:
    """Return the `row_pos` values of a valid page's 'top' or 'bottom' leaderboard; ties keep their page order."""

    def build_sort_key(cells: Column, row_pos: Column) -> Column:
        bookings = page_metric("fresh_bookings", cells)
        # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
        key = bitwise_not(bookings) if board == "top" else bookings
        return struct(key.alias("key"), row_pos.alias("row_pos"))

    return F.slice(sort_array(transform("table_rows", build_sort_key)), 1, size)[
        "row_pos"
    ]
