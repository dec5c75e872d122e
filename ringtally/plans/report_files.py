"""Published reports as files that a reader can open: `report_date=<date>/<client>/<report>-<date>.html` and `.csv`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    format_string,
    lit,
    substring_index,
    when,
)

from ringtally import filesystem
from ringtally.functions.text import file_name
from ringtally.layouts import BOOKING, INSURANCE
from ringtally.operators.captures import normalize_integer_cells
from ringtally.plans.reports import build_daily_reports
from ringtally.scratch import new_output_path
from ringtally.sources.exports import (
    EXPORT_KEYS,
    export_documents,
    export_nested_tables,
    list_exports,
    read_exports,
    truncate_exports,
)
from ringtally.sources.pages import materialize_parsed_pages
from ringtally.sources.tables import read_tables


def _prepare_file_exports(reports: DataFrame) -> DataFrame:
    kind = col("kind")
    export_name = format_string(
        "%s/%s-%s", file_name("client"), kind, date_format("report_date", "yyyy-MM-dd")
    )
    table_rows = (
        when(kind == INSURANCE.kind, normalize_integer_cells("fresh_bookings"))
        .when(kind == BOOKING.kind, normalize_integer_cells("fresh_bookings", "calls"))
        .otherwise(col("table_rows"))
    )
    return (
        reports.filter(col("html").isNotNull())
        .withColumn("kind", col("report"))
        .withColumns({"export_name": export_name, "table_rows": table_rows})
        .select(*EXPORT_KEYS, "client", "report", "html", "headers", "table_rows")
    )


def write_report_files(
    calls: DataFrame,
    brand_model: DataFrame,
    pages: DataFrame,
    path: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Write the HTML document and full CSV table of each publishable daily report, and return their identifying keys.

    Columns that a page's report parses as numbers are written as plain integers; all others keep their displayed
    text. Failed reports produce no files and do not affect other reports. The run overwrites all dates from `start`
    through `end`: existing files in that range are replaced, or truncated if their report is no longer published.
    """
    spark = calls.sparkSession
    files = materialize_parsed_pages(
        _prepare_file_exports(
            build_daily_reports(calls, brand_model, pages, start, end)
        )
    )
    if filesystem.exists(spark, path):
        for suffix in ("html", "csv"):
            existing_files = list_exports(spark, path, start, end, suffix)
            truncate_exports(
                existing_files.join(files, list(EXPORT_KEYS), "anti"), path, suffix
            )
    export_nested_tables(files, path)
    export_documents(files, path)
    return files.select("client", "report", *EXPORT_KEYS)


def run_dated_report_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each published report as dated HTML and CSV files, and read the CSV files back."""
    path = f"{output_dir or new_output_path(spark, 'reports')}/report_files"
    files = write_report_files(
        *read_tables(spark, data_dir, "calls", "brand_model", "report_pages"), path
    )
    csv_file_name = concat(substring_index("export_name", "/", -1), lit(".csv")).alias(
        "file_name"
    )
    records = read_exports(spark, path).join(files, list(EXPORT_KEYS))
    return records.select(
        "client", "report", "report_date", "record_no", csv_file_name, "fields"
    )
