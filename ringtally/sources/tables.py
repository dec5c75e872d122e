"""Schemas and readers for the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringtally.session import ensure_min_partitions

# Call record attributes, excluding the call's key columns and the ingestion timestamp.
CALL_DETAIL_FIELDS = {
    "agent": "string",
    "call_date": "date",
    "call_time": "string",
    "dial_status": "string",
    "primary_disposition": "string",
    "interaction_id": "bigint",
    "disposition_id": "int",
    "model": "string",
}
CALL_COLUMNS = ("call_id", "client", *CALL_DETAIL_FIELDS, "recorded_at")

CALL_RECORD_SCHEMA = "call_id bigint, client string, " + ", ".join(
    f"{name} {data_type}" for name, data_type in CALL_DETAIL_FIELDS.items()
)
RUN_SCHEMA = "report_id bigint, client string, kind string, report_date date, captured_at timestamp_ntz"

SCHEMAS = {
    "calls": f"{CALL_RECORD_SCHEMA}, recorded_at timestamp_ntz",
    "brand_model": "model string, brand string",
    "interactions": (
        "interaction_id bigint, client string, agent string, assigned_at timestamp_ntz, due_date date, "
        "model string, replaces_id bigint"
    ),
    "call_changes": f"change_id bigint, op string, changed_at timestamp_ntz, {CALL_RECORD_SCHEMA}",
    "call_dump": "line_id bigint, file_name string, client string, line string",
    "report_pages": f"{RUN_SCHEMA}, html string",
    "scraped_reports": f"{RUN_SCHEMA}, data_avail string, headers array<string>",
    "scraped_rows": "report_id bigint, row_pos int, cells array<string>",
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise `MissingColumnError`, naming the source and all missing columns, if `df` lacks any of `columns`."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"{source} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema.

    The Parquet reader would fill a missing column with nulls, so one file's footer is validated first.
    """
    path = f"{data_dir}/{name}.parquet"
    schema = StructType.fromDDL(SCHEMAS[name])
    require_columns(spark.read.parquet(path), schema.names, path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw call log."""
    return read_table(spark, data_dir, "calls")


def read_scraped(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the scraped dashboard runs and their displayed rows."""
    return read_tables(spark, data_dir, "scraped_reports", "scraped_rows")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured pages. HTML compresses well and parses slowly, so even small files are repartitioned across all cores."""
    return ensure_min_partitions(
        read_table(spark, data_dir, "report_pages"), "report_id"
    )
