"""Tests for batch job output after reruns, interruptions and incremental loads."""

import csv
from datetime import date, datetime
from itertools import permutations
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from ringtally import catalog
from ringtally.operators.scorecard import SCORECARD_LABELS, agent_daily_scorecard
from ringtally.plans import dumps, exports, merge, page_history, scorecards
from ringtally.sources.exports import export_report, read_exports
from ringtally.sources.stored import StoredTable
from ringtally.sources.tables import read_table, read_tables
from tests.support.faults import Stopped, stopping_while_swapping
from tests.support.pages import make_dashboard_page, get_latest_pages, read_pages
from tests.support.tables import (
    DEFAULT_DATE,
    assert_same_rows,
    get_data_file_mtimes,
    frame,
    group_rows,
    run_sql,
    to_sorted_tuples,
)

NEXT_DATE = date(2024, 1, 16)


@pytest.fixture
def inputs(spark, awkward_dir):
    return read_tables(spark, awkward_dir, "calls", "brand_model")


@pytest.fixture
def full_scorecard(awkward_dir):
    return run_sql(awkward_dir, catalog.specifications()["agent_daily_scorecard"])


def test_scorecard_rerun_overwrites_only_partitions_in_date_range(inputs, output_dir):
    calls, lookup = inputs
    scorecards.publish_scorecard(calls, lookup, output_dir)
    mtimes_before = get_data_file_mtimes(output_dir)
    table = scorecards.publish_scorecard(
        calls.filter(col("call_date") != DEFAULT_DATE),
        lookup,
        output_dir,
        DEFAULT_DATE,
        NEXT_DATE,
    )
    changed_partitions = {
        Path(name).parent.name
        for name, _ in mtimes_before.items() ^ get_data_file_mtimes(output_dir).items()
    }
    assert changed_partitions == {
        f"report_date={DEFAULT_DATE}",
        f"report_date={NEXT_DATE}",
    }
    assert table.read([str(DEFAULT_DATE)]).isEmpty()


@pytest.mark.parametrize("bounds", [{}, {"start": DEFAULT_DATE}, {"end": NEXT_DATE}])
def test_rerun_with_open_ended_range_clears_stale_partition(spark, output_dir, bounds):
    lookup = frame(spark, "brand_model", [])
    scorecards.publish_scorecard(
        frame(spark, "calls", [{}, {"call_date": NEXT_DATE}]), lookup, output_dir
    )
    table = scorecards.publish_scorecard(
        frame(spark, "calls", [{}, {}]), lookup, output_dir, **bounds
    )
    assert to_sorted_tuples(table.read(), "report_date", "total_calls") == [
        (DEFAULT_DATE, 2)
    ]


def test_backfill_resumes_after_failure_between_write_and_checkpoint(
    spark, inputs, output_dir, full_scorecard
):
    initial_dates = scorecards.backfill_scorecard(
        *inputs, output_dir, stop_after=DEFAULT_DATE
    )
    initial_mtimes = get_data_file_mtimes(output_dir)
    with patch.object(StoredTable, "add_batch", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        scorecards.backfill_scorecard(*inputs, output_dir, dates_per_step=3)

    resumed_dates = scorecards.backfill_scorecard(*inputs, output_dir, dates_per_step=7)
    assert (max(initial_dates), min(resumed_dates)) == (DEFAULT_DATE, NEXT_DATE)
    assert_same_rows(
        scorecards.scorecard_table(spark, output_dir).read(), full_scorecard
    )
    final_mtimes = get_data_file_mtimes(output_dir)
    assert initial_mtimes.items() <= final_mtimes.items()
    assert scorecards.backfill_scorecard(*inputs, output_dir) == []
    assert get_data_file_mtimes(output_dir) == final_mtimes


def test_backfill_counts_attempt_that_processed_no_dates(spark, output_dir):
    inputs = (
        frame(spark, "calls", [{"call_date": NEXT_DATE}]),
        frame(spark, "brand_model", []),
    )
    assert (
        scorecards.backfill_scorecard(*inputs, output_dir, stop_after=DEFAULT_DATE)
        == []
    )
    assert scorecards.backfill_scorecard(*inputs, output_dir) == [NEXT_DATE]
    assert (NEXT_DATE, 2) in to_sorted_tuples(
        scorecards.backfill_checkpoint_table(spark, output_dir).read(),
        "report_date",
        "attempt",
    )


def test_refresh_matches_full_recompute_after_failure_or_rerun(
    inputs, output_dir, full_scorecard
):
    calls, lookup = inputs
    table = scorecards.publish_scorecard(
        calls.filter("recorded_at < '2024-02-06'"), lookup, output_dir
    )
    with stopping_while_swapping(table.path), pytest.raises(Stopped):
        scorecards.refresh_scorecard(calls, lookup, output_dir, datetime(2024, 2, 6))
    for _ in range(2):
        scorecards.refresh_scorecard(calls, lookup, output_dir, datetime(2024, 2, 6))
        assert_same_rows(table.read(), full_scorecard)


def test_refresh_does_not_rewrite_unaffected_partitions(spark, output_dir):
    initial_calls = [{}, {"call_date": NEXT_DATE}]
    lookup = frame(spark, "brand_model", [])
    table = scorecards.publish_scorecard(
        frame(spark, "calls", initial_calls), lookup, output_dir
    )
    mtimes_before = get_data_file_mtimes(f"{table.path}/report_date={NEXT_DATE}")
    calls = frame(
        spark, "calls", [*initial_calls, {"recorded_at": datetime(2024, 1, 20)}]
    )
    refreshed = scorecards.refresh_scorecard(
        calls, lookup, output_dir, datetime(2024, 1, 20)
    )
    assert to_sorted_tuples(refreshed, "client", "report_date") == [
        ("North", DEFAULT_DATE)
    ]
    assert (
        get_data_file_mtimes(f"{table.path}/report_date={NEXT_DATE}") == mtimes_before
    )


def test_exported_scorecards_parse_with_standard_csv_reader(
    inputs, output_dir, full_scorecard
):
    files = exports.export_call_scorecards(
        agent_daily_scorecard(*inputs, DEFAULT_DATE, DEFAULT_DATE), output_dir
    ).collect()
    assert len(get_data_file_mtimes(output_dir)) == len(files) > 1
    for client, report_date, name in files:
        rows = group_rows(full_scorecard.sort_by("position"), "client", "report_date")[
            client, report_date
        ]
        expected = [
            [
                "" if row[column] is None else str(row[column])
                for column in SCORECARD_LABELS
            ]
            for row in rows
        ]
        assert str(report_date) in name
        with Path(output_dir, f"report_date={report_date}", f"{name}.csv").open(
            newline="", encoding="utf-8"
        ) as csv_file:
            assert list(csv.reader(csv_file)) == [
                list(SCORECARD_LABELS.values()),
                *expected,
            ]


def test_export_report_supports_parquet(spark, output_dir):
    schema = "report_date date, export_name string, position int, `CRE Name` string"
    df = spark.createDataFrame(
        [(DEFAULT_DATE, "one", 2, "b"), (DEFAULT_DATE, "one", 1, "a")], schema
    )
    export_report(df, output_dir, "position", file_format="parquet")
    assert [tuple(row) for row in spark.read.parquet(output_dir).collect()] == [
        ("a", DEFAULT_DATE),
        ("b", DEFAULT_DATE),
    ]


def test_scraped_export_overwrites_only_its_previous_version(spark, output_dir):
    def export(*runs):
        empty_df = frame(spark, "scraped_rows", [])
        exports.export_scraped_scorecards(
            frame(spark, "scraped_reports", runs), empty_df, output_dir
        )

    export(
        {"report_id": 1, "headers": ["old"]},
        {"report_id": 2, "headers": ["other", "client"], "client": "South"},
    )
    export({"report_id": 3, "headers": ["new"]})
    assert to_sorted_tuples(read_exports(spark, output_dir), "fields") == [
        (["new"],),
        (["other", "client"],),
    ]


def test_overlapping_dump_loads_are_deduplicated(spark, awkward_dir, output_dir):
    lines = read_table(spark, awkward_dir, "call_dump")
    for predicate in ("line_id < 100", "line_id >= 50", "line_id >= 50"):
        dumps.ingest_call_dump(lines.filter(predicate), output_dir)
    parsed_sql = f"({catalog.specifications()['ingest_call_dump']})"
    valid_sql = f"SELECT * EXCLUDE status FROM {parsed_sql} WHERE status = 'ok'"
    rejected_sql = f"""SELECT call_dump.*, status FROM call_dump JOIN {parsed_sql} USING (line_id)
                 WHERE status IN ('field_count', 'bad_number', 'bad_date')"""
    assert_same_rows(
        dumps.dumped_calls_table(spark, output_dir).read(),
        run_sql(awkward_dir, valid_sql),
    )
    quarantined = dumps.rejected_lines_table(spark, output_dir).read()
    assert_same_rows(quarantined.drop("bucket"), run_sql(awkward_dir, rejected_sql))


def test_page_history_keeps_latest_valid_capture(spark, data_dir):
    pages = read_pages(data_dir)
    valid_pages = [
        page
        for page in pages
        if page.layout and not page.fault("Calls", page.layout.bookings_header)
    ]
    expected = [
        page.day()
        | {
            "report_id": page["report_id"],
            "headers": page.headers,
            "row_pos": row_pos,
            "cells": cells,
        }
        | {
            "agent": page.column("creName")[row_pos],
            "calls": page.numbers("Calls")[row_pos],
        }
        | {"fresh_bookings": page.numbers(page.layout.bookings_header)[row_pos]}
        for page in get_latest_pages(valid_pages)
        for row_pos, cells in enumerate(page.rows)
    ]
    assert_same_rows(page_history.run_ingest_report_pages(spark, data_dir), expected)


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_empty_capture_replaces_older_rows_in_any_load_order(spark, output_dir, order):
    valid = [["Ana", 1, 1]]
    empty = []
    invalid = [["Ana", "x", 1]]
    pages = [
        make_dashboard_page(rows, report_id=report_id)
        for report_id, rows in enumerate([valid, empty, invalid])
    ]
    for report_id in (*order, order[0]):
        page_history.ingest_report_pages(
            frame(spark, "report_pages", [pages[report_id]]), output_dir
        )
    assert to_sorted_tuples(
        page_history.capture_table(spark, output_dir).read(), "report_id"
    ) == [(1,)]
    assert page_history.read_scorecard_history(spark, output_dir).isEmpty()
    quarantined = page_history.rejected_pages_table(spark, output_dir).read()
    assert to_sorted_tuples(quarantined, "report_id", "reason") == [(2, "bad_metric")]


def test_merge_handles_out_of_order_changes_failures_and_replays(
    spark, awkward_dir, output_dir
):
    calls, changes = read_tables(spark, awkward_dir, "calls", "call_changes")
    table = merge.call_table(spark, output_dir)
    merge.store_calls(calls, output_dir)
    with stopping_while_swapping(table.path), pytest.raises(Stopped):
        merge.merge_call_changes(changes.filter("change_id >= 100"), output_dir)
    for predicate in ("change_id >= 100", "change_id < 150"):
        merge.merge_call_changes(changes.filter(predicate), output_dir)
    assert_same_rows(
        table.read(),
        run_sql(awkward_dir, catalog.specifications()["merge_call_changes"]),
    )
    rejected_sql = """SELECT DISTINCT change_id, if(call_id IS NULL, 'no_call_id', 'unknown_op') AS reason FROM call_changes
                  WHERE call_id IS NULL OR coalesce(lower(op), '') NOT IN ('insert', 'update', 'delete')"""
    quarantined = merge.rejected_changes_table(spark, output_dir).read()
    assert_same_rows(
        quarantined.select("change_id", "reason"), run_sql(awkward_dir, rejected_sql)
    )


def test_call_date_update_removes_call_from_old_partition(spark, output_dir):
    unaffected_date = date(2024, 1, 1)
    merge.store_calls(
        frame(
            spark,
            "calls",
            [{"call_id": 1}, {"call_id": 2, "call_date": unaffected_date}],
        ),
        output_dir,
    )
    table = merge.call_table(spark, output_dir)
    mtimes_before = get_data_file_mtimes(f"{table.path}/call_date={unaffected_date}")
    date_update = {"change_id": 1, "op": "update", "call_id": 1, "call_date": NEXT_DATE}
    merge.merge_call_changes(frame(spark, "call_changes", [date_update]), output_dir)
    assert to_sorted_tuples(table.read(), "call_id", "call_date", "origin") == [
        (1, NEXT_DATE, "change"),
        (2, unaffected_date, "base"),
    ]
    assert (
        get_data_file_mtimes(f"{table.path}/call_date={unaffected_date}")
        == mtimes_before
    )
