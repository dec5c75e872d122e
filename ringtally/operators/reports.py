"""Build the three daily reports. Each output row contains a title and an HTML document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, transform, when

from ringtally.functions.markup import html_table, style_html
from ringtally.functions.text import dated_label
from ringtally.operators.captures import leaderboard_row_positions, page_status
from ringtally.operators.dashboard import KPI_LABELS, with_page_totals, with_kpis
from ringtally.operators.ranking import BOARD_SIZE, BOARDS
from ringtally.operators.render import (
    compose_report,
    collect_table_rows,
    display_cells,
    display_headers,
)
from ringtally.operators.scorecard import SCORECARD_LABELS

# Title template and date format for each report type. Templates take the client and the date.
TITLES = {
    "calls": ("Call Report - %s - %s", "yyyy-MM-dd"),
    "insurance": ("Call Report(INS) - %s - %s", "dd-MM-yyyy"),
    "booking": ("Call Report - %s - %s", "dd-MM-yyyy"),
}


def report_title(report_type: str) -> Column:
    """Format the title for a report type from the row's `client` and `report_date`."""
    template, date_pattern = TITLES[report_type]
    return dated_label(template, col("client"), col("report_date"), date_pattern)


def board_heading(board: str) -> str:
    """Return the heading for the 'top' or 'bottom' leaderboard."""
    return f"{board.capitalize()} {BOARD_SIZE} agents by fresh bookings"


def call_report(scorecard: DataFrame) -> DataFrame:
    """Render one styled HTML document per client and date, containing that day's full agent scorecard."""
    keys = ["client", "report_date"]
    tables = collect_table_rows(
        scorecard.withColumn("cells", display_cells(SCORECARD_LABELS)), keys, "position"
    )
    table_html = style_html(html_table(col("headers"), col("table_rows")))
    return tables.select(
        *keys,
        report_title("calls").alias("title"),
        display_headers(SCORECARD_LABELS).alias("headers"),
        "table_rows",
    ).withColumn("html", compose_report(col("title"), {"Calls by agent": table_html}))


def _with_leaderboards(
    captures: DataFrame,
    report_type: str,
    is_rankable: Column,
    sections: dict[str, Column],
) -> DataFrame:
    def render_leaderboard(board: str) -> Column:
        return html_table(
            col("headers"),
            transform(f"{board}_rows", lambda row_pos: get("table_rows", row_pos)),
        )

    sections = sections | {
        board_heading(board): render_leaderboard(board) for board in BOARDS
    }
    return (
        captures.withColumns(
            {"title": report_title(report_type), "rankable": is_rankable}
        )
        .withColumns(
            {
                f"{board}_rows": when(col("rankable"), leaderboard_row_positions(board))
                for board in BOARDS
            }
        )
        .withColumn(
            "html", when(col("rankable"), compose_report(col("title"), sections))
        )
        .drop("rankable")
    )


def insurance_report(captures: DataFrame) -> DataFrame:
    """Add `status`, the nine KPIs, `title`, `top_rows`, `bottom_rows` and `html` to parsed insurance pages.

    If a validation failure affects only the KPIs, the dashboard is blank but the leaderboards are still
    rendered. `html` is null when the page itself is invalid or its bookings cannot be ranked.
    """
    is_rankable = (col("status") != "bad_page") & (
        page_status("fresh_bookings") == "ok"
    )
    dashboard_html = html_table(
        display_headers(KPI_LABELS), array(display_cells(KPI_LABELS))
    )
    return _with_leaderboards(
        with_kpis(with_page_totals(captures)),
        "insurance",
        is_rankable,
        {"Dashboard": dashboard_html},
    )


def booking_report(captures: DataFrame) -> DataFrame:
    """Add `status`, `title`, `top_rows`, `bottom_rows` and `html` to parsed service-booking pages.

    `html` is null unless every row's calls and bookings are integers. The KPI tile is not required.
    """
    validated = captures.withColumn("status", page_status("fresh_bookings", "calls"))
    return _with_leaderboards(validated, "booking", col("status") == "ok", {})
