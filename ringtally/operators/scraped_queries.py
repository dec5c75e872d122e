"""Entry points that run the dashboard, leaderboards and their intermediate steps on a directory of scraped tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, first, transform, try_divide, when

from ringtally.functions.markup import html_table, style_html
from ringtally.functions.numbers import round_half_even
from ringtally.functions.text import strip_text
from ringtally.layouts import (
    INSURANCE,
    METRICS,
    get_layout_value,
    is_known_kind,
    scorecard_headers,
)
from ringtally.operators.dashboard import (
    KPI_LABELS,
    attach_kpi_tile,
    kpi_dashboard,
    compute_scorecard_totals,
)
from ringtally.operators.ranking import BOARDS, bottom_k, leaderboards, top_k
from ringtally.operators.render import (
    compose_report,
    collect_table_rows,
    render_html_table,
    display_cells,
    display_headers,
)
from ringtally.operators.reports import board_heading, report_title
from ringtally.operators.scraped import (
    bind_columns,
    cast_metrics,
    build_typed_scorecard,
    join_runs,
)
from ringtally.sources.tables import read_scraped, read_table

_ROW_KEYS = ("report_id", "row_pos")
_BOARD_COLUMNS = (
    "report_id",
    "board",
    "position",
    "row_pos",
    "agent",
    "fresh_bookings",
    "cells",
)


def _read_known_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    title = get_layout_value(lambda layout: report_title(layout.kind))
    return (
        read_table(spark, data_dir, "scraped_reports")
        .filter(is_known_kind())
        .withColumn("title", title)
    )


def _read_bound_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = join_runs(
        read_table(spark, data_dir, "scraped_rows"), _read_known_runs(spark, data_dir)
    )
    return bind_columns(rows, scorecard_headers())


def _read_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_typed_scorecard(*read_scraped(spark, data_dir))


def run_strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the headers and cells of each scraped row."""
    runs, rows = read_scraped(spark, data_dir)
    stripped_columns = (
        transform(column, strip_text).alias(column) for column in ("headers", "cells")
    )
    return join_runs(rows, runs).select(*_ROW_KEYS, *stripped_columns)


def run_bind_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each scraped row's cells to named string columns by header."""
    return _read_bound_rows(spark, data_dir).select(*_ROW_KEYS, "agent", *METRICS)


def run_cast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the five metrics of each scraped row to integers, and list those that fail to parse."""
    return cast_metrics(
        _read_bound_rows(spark, data_dir), scorecard_headers(*METRICS)
    ).select(*_ROW_KEYS, *METRICS, "failed")


def run_typed_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scraped row's agent, integer metrics, parse failures and raw cells."""
    return _read_typed_rows(spark, data_dir).select(
        *_ROW_KEYS, "agent", *METRICS, "failed", "cells"
    )


def run_agent_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the agents listed on each scraped scorecard."""
    return compute_scorecard_totals(_read_typed_rows(spark, data_dir)).select(
        "report_id", "agents"
    )


def run_scorecard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the five metrics per scraped scorecard, and flag whether all metric cells parsed."""
    return compute_scorecard_totals(_read_typed_rows(spark, data_dir)).select(
        "report_id", *METRICS, "all_readable"
    )


def run_calls_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average calls per listed agent for each scraped scorecard."""
    return compute_scorecard_totals(_read_typed_rows(spark, data_dir)).select(
        "report_id", "calls", "agents", "calls_per_agent"
    )


def run_overall_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the team's contacts as a percentage of calls for each scraped scorecard."""
    return compute_scorecard_totals(_read_typed_rows(spark, data_dir)).select(
        "report_id", "contacts", "calls", "contacts_pct"
    )


def run_round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fresh bookings as a percentage of contacts for each scraped row, rounded half to even."""
    percent = round_half_even(try_divide("fresh_bookings", "contacts") * 100)
    return _read_typed_rows(spark, data_dir).select(
        *_ROW_KEYS, "fresh_bookings", "contacts", percent.alias("bookings_pct")
    )


def run_attach_kpi_tile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scraped page's pending lead count with its table's call and contact totals."""
    pages = attach_kpi_tile(
        compute_scorecard_totals(_read_typed_rows(spark, data_dir)),
        _read_known_runs(spark, data_dir),
    )
    return pages.select("report_id", "data_avail", "calls", "contacts")


def run_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine team KPIs for each scraped insurance scorecard, with a status explaining blank KPIs."""
    runs, rows = read_scraped(spark, data_dir)
    runs = runs.filter(col("kind") == INSURANCE.kind)
    return kpi_dashboard(runs, build_typed_scorecard(runs, rows)).select(
        "report_id", "status", *KPI_LABELS
    )


def run_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows by fresh bookings for each scraped scorecard."""
    return top_k(_read_typed_rows(spark, data_dir), "fresh_bookings").select(
        *_BOARD_COLUMNS
    )


def run_bottom_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten rows by fresh bookings for each scraped scorecard."""
    return bottom_k(_read_typed_rows(spark, data_dir), "fresh_bookings").select(
        *_BOARD_COLUMNS
    )


def run_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten rows by fresh bookings for each scraped scorecard."""
    return leaderboards(_read_typed_rows(spark, data_dir), "fresh_bookings").select(
        *_BOARD_COLUMNS
    )


def run_render_html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each full scraped scorecard as an HTML table, both plain and styled for email clients."""
    tables = render_html_table(*read_scraped(spark, data_dir))
    return tables.select(
        "report_id", "html", style_html(col("html")).alias("styled_html")
    )


def run_style_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each scraped insurance scorecard's KPI dashboard as an HTML table styled for email clients."""
    table = html_table(display_headers(KPI_LABELS), array(display_cells(KPI_LABELS)))
    return run_kpi_dashboard(spark, data_dir).select(
        "report_id", style_html(table).alias("styled_html")
    )


def run_dated_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated report title for each scraped run."""
    return _read_known_runs(spark, data_dir).select("report_id", "title")


def run_compose_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an HTML report with both leaderboards for each scraped run, omitting them if there are no rows to rank."""
    tables = collect_table_rows(
        run_leaderboards(spark, data_dir), ["report_id", "board"], "position"
    )
    boards = tables.groupBy("report_id").agg(
        *(
            first(when(col("board") == board, col("table_rows")), True).alias(board)
            for board in BOARDS
        )
    )
    sections = {
        board_heading(board): html_table(col("headers"), col(board)) for board in BOARDS
    }
    runs = _read_known_runs(spark, data_dir).join(boards, "report_id", "left")
    return runs.select(
        "report_id", "title", compose_report(col("title"), sections).alias("html")
    )
