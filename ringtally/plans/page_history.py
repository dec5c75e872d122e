"""Maintain a typed history of captured dashboards, keeping the latest valid capture for each day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, struct, transform

from ringtally.layouts import is_known_kind
from ringtally.operators.captures import page_cell, page_metric, page_status
from ringtally.operators.scraped import REPORT_KEYS, get_latest_runs
from ringtally.scratch import new_output_path
from ringtally.sources.deliveries import by_arrival
from ringtally.sources.pages import parse_pages, materialize_parsed_pages
from ringtally.sources.stored import StoredTable
from ringtally.sources.tables import RUN_SCHEMA, read_pages


def capture_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table of latest valid captures per client, kind and date, with typed rows nested in `scorecard`.

    An empty capture is still stored, which prevents late-arriving older captures from being reinstated.
    """
    row_schema = "row_pos int, agent string, calls bigint, fresh_bookings bigint, cells array<string>"
    schema = (
        f"{RUN_SCHEMA}, headers array<string>, scorecard array<struct<{row_schema}>>"
    )
    return StoredTable(spark, f"{output_dir}/captures", schema, "report_date")


def rejected_pages_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the quarantine table of invalid captures with their rejection `reason`."""
    return StoredTable(
        spark,
        f"{output_dir}/rejected_pages",
        f"{RUN_SCHEMA}, reason string",
        "report_date",
    )


def upsert_latest_captures(table: StoredTable, captures: DataFrame) -> None:
    """Upsert captures into `table`, keeping the latest per client, kind and date."""
    captures = captures.select(*table.schema.names)
    table.rewrite(
        table.partitions_of(captures),
        lambda existing: get_latest_runs(existing.unionByName(captures)),
    )


def _parse_row(cells: Column, row_pos: Column) -> Column:
    metrics = (
        page_metric(metric, cells).alias(metric)
        for metric in ("calls", "fresh_bookings")
    )
    return struct(
        row_pos.alias("row_pos"),
        page_cell("agent", cells).alias("agent"),
        *metrics,
        cells.alias("cells"),
    )


def ingest_report_pages(pages: DataFrame, output_dir: str) -> None:
    """Upsert captured pages into the history. Ingestion is idempotent and order-independent.

    A page is valid if its table is well formed and all its call and booking values are integers. A newer valid
    page replaces the earlier one for that day; an invalid page is quarantined and leaves the history unchanged.
    """
    spark = pages.sparkSession
    parsed = parse_pages(pages.filter(is_known_kind()))
    validated = materialize_parsed_pages(
        parsed.withColumn("reason", page_status("calls", "fresh_bookings"))
    )
    rejected = validated.filter(col("reason") != "ok")
    rejected_pages_table(spark, output_dir).insert_new(
        rejected, ["report_date", "report_id"]
    )
    accepted = validated.filter(col("reason") == "ok").withColumn(
        "scorecard", transform("table_rows", _parse_row)
    )
    upsert_latest_captures(capture_table(spark, output_dir), accepted)


def read_scorecard_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored history, exploded to one row per scorecard row."""
    rows = (
        capture_table(spark, output_dir)
        .read()
        .select(*REPORT_KEYS, "report_id", "headers", inline("scorecard"))
    )
    return rows.select(
        *REPORT_KEYS,
        "row_pos",
        "report_id",
        "agent",
        "calls",
        "fresh_bookings",
        "headers",
        "cells",
    )


def run_ingest_report_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Ingest the captured pages in successive batches, and return the history."""
    output_dir = output_dir or new_output_path(spark, "page-history")
    for pages in by_arrival(read_pages(spark, data_dir), "report_pages", num_batches):
        ingest_report_pages(pages, output_dir)
    return read_scorecard_history(spark, output_dir)
