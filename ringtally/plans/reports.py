"""Publish the daily reports.

Each job writes the following under its output directory:

- `exports/`: the full table of each published report, as one CSV file with a dated name;
- `documents/`: one row per published report, with its title and HTML, ready to be emailed;
- `manifest/`: one row per report, including failed reports, with its status.

They are written in that order, so any report marked as published in the manifest is complete.

A run overwrites all reports of its kinds within its date range, which is unbounded by default.
An existing report in that scope that now fails, or whose input no longer exists, is unpublished: its
document is deleted and its export is truncated. Other kinds and dates are left unchanged.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, substring_index, when

from ringtally import filesystem
from ringtally.functions.text import file_name
from ringtally.layouts import BOOKING, INSURANCE
from ringtally.operators.calls import filter_report_date
from ringtally.operators.dashboard import KPI_LABELS
from ringtally.operators.reports import (
    TITLES,
    booking_report,
    call_report,
    insurance_report,
)
from ringtally.operators.scorecard import agent_daily_scorecard
from ringtally.operators.scraped import REPORT_KEYS, get_latest_runs
from ringtally.scratch import new_output_path
from ringtally.session import ensure_min_partitions, spread
from ringtally.sources.exports import (
    EXPORT_KEYS,
    export_nested_tables,
    list_exports,
    truncate_exports,
)
from ringtally.sources.pages import parse_pages, materialize_parsed_pages
from ringtally.sources.stored import StoredTable
from ringtally.sources.tables import read_table, read_tables

_REPORT_METADATA_SCHEMA = "report_date date, client string, report string, report_id bigint, title string, export_name string"
_PUBLISHED_COLUMNS = (
    *EXPORT_KEYS,
    "client",
    "report",
    "report_id",
    "title",
    "status",
    "html",
    "headers",
    "table_rows",
)


def document_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of published HTML documents."""
    return StoredTable(
        spark,
        f"{output_dir}/documents",
        f"{_REPORT_METADATA_SCHEMA}, html string",
        "report_date",
    )


def manifest_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the manifest table, which records the publication status of each report."""
    schema = f"{_REPORT_METADATA_SCHEMA}, status string, published boolean, export_rows bigint"
    return StoredTable(spark, f"{output_dir}/manifest", schema, "report_date")


def _publish(
    reports: DataFrame,
    output_dir: str,
    kinds: list[str],
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Overwrite all output for `kinds` from `start` through `end` with `reports`."""
    spark = reports.sparkSession
    exports_dir = f"{output_dir}/exports"
    reports = materialize_parsed_pages(reports)
    is_published = col("html").isNotNull()
    valid_reports = reports.filter(is_published)

    if filesystem.exists(spark, exports_dir):
        existing_files = list_exports(spark, exports_dir, start, end).filter(
            substring_index("export_name", "_", 1).isin(kinds)
        )
        truncate_exports(
            existing_files.join(valid_reports, list(EXPORT_KEYS), "anti"), exports_dir
        )
    export_nested_tables(valid_reports, exports_dir)

    def overwrite_reports(table: StoredTable, rows: DataFrame) -> None:
        rows, is_other_kind = rows.select(*table.schema.names), ~col("report").isin(
            kinds
        )
        table.rewrite(
            table.partitions_between(start, end),
            lambda existing: existing.filter(is_other_kind).union(rows),
        )

    export_row_count = when(is_published, size("table_rows")).otherwise(0).cast("long")
    manifest = reports.withColumns(
        {"published": is_published, "export_rows": export_row_count}
    )
    overwrite_reports(document_table(spark, output_dir), valid_reports)
    overwrite_reports(manifest_table(spark, output_dir), manifest)
    return reports


def _with_export_name(
    reports: DataFrame, report_kind: Column, *version_cols: str
) -> DataFrame:
    export_name = file_name("report", "client", "report_date", *version_cols)
    return reports.withColumn("report", report_kind).withColumn(
        "export_name", export_name
    )


def _build_call_reports(scorecard: DataFrame) -> DataFrame:
    reports = call_report(scorecard).withColumns(
        {"report_id": lit(None).cast("long"), "status": lit("ok")}
    )
    return _with_export_name(reports, lit("calls"))


def _filter_by_kind(pages: DataFrame, kind: str) -> DataFrame:
    return pages.filter(col("kind") == kind)


def _parse_captures(
    pages: DataFrame, kind: str, start: date | None, end: date | None
) -> DataFrame:
    filtered_pages = filter_report_date(
        _filter_by_kind(pages, kind), start, end, "report_date"
    )
    return parse_pages(ensure_min_partitions(filtered_pages, "report_id"))


def get_latest_captures(
    pages: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Parse only the latest page per dashboard and date from `start` through `end`, repartitioning to use all cores."""
    return parse_pages(
        get_latest_runs(
            spread(filter_report_date(pages, start, end, "report_date"), *REPORT_KEYS)
        )
    )


def build_daily_reports(
    calls: DataFrame,
    brand_model: DataFrame,
    pages: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build one report per client, kind and date, with its status, full table and `html` (null on failure)."""
    insurance, booking = (
        get_latest_captures(_filter_by_kind(pages, layout.kind), start, end)
        for layout in (INSURANCE, BOOKING)
    )
    reports = [
        _build_call_reports(agent_daily_scorecard(calls, brand_model, start, end)),
        _with_export_name(insurance_report(insurance), col("kind")),
        _with_export_name(booking_report(booking), col("kind")),
    ]
    return reduce(
        DataFrame.unionByName, (df.select(*_PUBLISHED_COLUMNS) for df in reports)
    )


def publish_call_reports(
    calls: DataFrame,
    brand_model: DataFrame,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Publish a scorecard document and export for each client and date in the call log."""
    reports = _build_call_reports(agent_daily_scorecard(calls, brand_model, start, end))
    return _publish(reports, output_dir, ["calls"], start, end)


def publish_insurance_reports(
    pages: DataFrame,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Publish a report for every captured insurance page. An invalid page fails only its own report."""
    reports = _with_export_name(
        insurance_report(_parse_captures(pages, INSURANCE.kind, start, end)),
        col("kind"),
        "report_id",
    )
    return _publish(reports, output_dir, [INSURANCE.kind], start, end)


def publish_booking_reports(
    pages: DataFrame,
    output_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Publish a report for every captured service-booking page. An invalid page fails only its own report."""
    reports = _with_export_name(
        booking_report(_parse_captures(pages, BOOKING.kind, start, end)),
        col("kind"),
        "report_id",
    )
    return _publish(reports, output_dir, [BOOKING.kind], start, end)


def publish_daily_reports(
    calls: DataFrame,
    brand_model: DataFrame,
    pages: DataFrame,
    output_dir: str,
    report_date: date,
) -> DataFrame:
    """Publish all three kinds of report for every client on one date, and return that date's manifest.

    Only the latest capture of each dashboard is used, even if it is invalid. Output names depend only
    on client, kind and date, so a newer capture overwrites an older one.
    """
    reports = build_daily_reports(calls, brand_model, pages, report_date, report_date)
    _publish(reports, output_dir, list(TITLES), report_date, report_date)
    return manifest_table(calls.sparkSession, output_dir).read([str(report_date)])


def run_call_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one scorecard document and export per client and date in the call log."""
    calls, brand_model = read_tables(spark, data_dir, "calls", "brand_model")
    reports = publish_call_reports(
        calls, brand_model, output_dir or new_output_path(spark, "call-reports")
    )
    return reports.select(
        "client", "report_date", "title", "headers", "table_rows", "html"
    )


def run_insurance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard and both leaderboards for every captured insurance page."""
    pages = read_table(spark, data_dir, "report_pages")
    reports = publish_insurance_reports(
        pages, output_dir or new_output_path(spark, "insurance")
    )
    return reports.select(
        "report_id", "status", "title", *KPI_LABELS, "top_rows", "bottom_rows", "html"
    )


def run_booking_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both leaderboards for every captured service-booking page."""
    pages = read_table(spark, data_dir, "report_pages")
    reports = publish_booking_reports(
        pages, output_dir or new_output_path(spark, "booking")
    )
    return reports.select(
        "report_id", "status", "title", "top_rows", "bottom_rows", "html"
    )


def run_daily_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = date(2024, 1, 15),
) -> DataFrame:
    """Publish all three kinds of report for one date, and return the manifest."""
    inputs = read_tables(spark, data_dir, "calls", "brand_model", "report_pages")
    manifest = publish_daily_reports(
        *inputs, output_dir or new_output_path(spark, "daily"), report_date
    )
    return manifest.select(
        "client", "report", "report_id", "status", "title", "published", "export_rows"
    )
