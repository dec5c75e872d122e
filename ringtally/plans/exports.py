"""Export each full scorecard to its own file for use in spreadsheets or notebooks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from ringtally.functions.text import file_name
from ringtally.operators.render import project_labels
from ringtally.operators.scorecard import SCORECARD_LABELS, agent_daily_scorecard
from ringtally.operators.scraped import REPORT_KEYS, get_latest_runs
from ringtally.scratch import materialize, new_output_path
from ringtally.sources.exports import (
    EXPORT_KEYS,
    export_report,
    export_tables,
    read_exports,
    read_typed_exports,
)
from ringtally.sources.tables import read_scraped, read_tables


def export_call_scorecards(
    scorecard: DataFrame, path: str, file_format: str = "csv"
) -> DataFrame:
    """Write one file per client and date with display labels as headers, and return each file's identifying keys."""
    export_rows = scorecard.withColumn(
        "export_name", file_name("client", "report_date")
    )
    labelled_rows = project_labels(
        export_rows, SCORECARD_LABELS, keep=[*EXPORT_KEYS, "position"]
    )
    export_report(labelled_rows, path, "position", file_format=file_format)
    return export_rows.select("client", *EXPORT_KEYS).distinct()


def get_exportable_runs(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the latest valid run per client, kind and date.

    A run is valid if it has headers and its widest row, if any, has exactly one cell per header.
    """
    widths = rows.groupBy("report_id").agg(F.max(size("cells")).alias("longest_row"))
    has_valid_width = col("longest_row").isNull() | (
        col("longest_row") == size("headers")
    )
    return get_latest_runs(
        runs.filter(size("headers") > 0)
        .join(widths, "report_id", "left")
        .filter(has_valid_width)
    )


def export_scraped_scorecards(runs: DataFrame, rows: DataFrame, path: str) -> DataFrame:
    """Write one file per client, kind and date with the scraped headers, and return each file's identifying keys."""
    exportable = get_exportable_runs(runs, rows).withColumn(
        "export_name", file_name("kind", "client", "report_date")
    )
    tables = materialize(
        exportable.select("report_id", *REPORT_KEYS, "export_name", "headers")
    )
    export_tables(tables, rows.join(tables, "report_id"), path)
    return tables.select(*REPORT_KEYS, "export_name")


def run_export_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each client's daily scorecard as Parquet to preserve column types, and read the files back."""
    path = f"{output_dir or new_output_path(spark, 'exports')}/typed_call_scorecards"
    scorecard = materialize(
        agent_daily_scorecard(*read_tables(spark, data_dir, "calls", "brand_model"))
    )
    files = export_call_scorecards(scorecard, path, "parquet")
    schema = project_labels(scorecard, SCORECARD_LABELS).schema
    records = read_typed_exports(spark, path, schema).join(files, list(EXPORT_KEYS))
    return records.select("client", "report_date", *SCORECARD_LABELS.values())


def run_export_call_scorecards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rerun_date: date = date(2024, 1, 15),
) -> DataFrame:
    """Export each client's daily scorecard, re-export `rerun_date`, and read the files back."""
    path = f"{output_dir or new_output_path(spark, 'exports')}/call_scorecards"
    scorecard = materialize(
        agent_daily_scorecard(*read_tables(spark, data_dir, "calls", "brand_model"))
    )
    files = export_call_scorecards(scorecard, path)
    export_call_scorecards(scorecard.filter(col("report_date") == rerun_date), path)
    records = read_exports(spark, path).join(files, list(EXPORT_KEYS))
    return records.select("client", "report_date", "record_no", "fields")


def run_export_scraped_scorecards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each day's full scraped table, and read the files back."""
    path = f"{output_dir or new_output_path(spark, 'exports')}/scraped_scorecards"
    files = export_scraped_scorecards(*read_scraped(spark, data_dir), path)
    return (
        read_exports(spark, path)
        .join(files, list(EXPORT_KEYS))
        .select(*REPORT_KEYS, "record_no", "fields")
    )
