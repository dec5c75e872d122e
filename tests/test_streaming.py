"""Check that streaming tables reach the same final state regardless of arrival order or interruptions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ringtally.cli import LIVE_TABLES
from ringtally.sources.tables import read_tables
from ringtally.streaming.calls import StreamingCallLanding, StreamingCorrectedTotals
from ringtally.streaming.leads import StreamingRetryQueue
from ringtally.streaming.pages import run_stream_page_leaderboards
from tests.support.faults import Stopped
from tests.support.pages import get_latest_pages, read_pages
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    get_data_file_mtimes,
    frame,
    run_sql,
    to_sorted_tuples,
)


def write_to_inbox(stream, source_name, arrow_table) -> None:
    source_dir = Path(stream.folder, "inbox", f"{source_name}.parquet")
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
    )


def process_available_input(stream) -> None:
    stream.start(f"{stream.folder}/inbox").awaitTermination()


def ingest_with_batch_failure(stream, data_dir):
    """Ingest all rows in three random splits, failing the second batch once between its writes and its commit."""
    rng, original_apply = Random(7), stream.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise Stopped

    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet") for name in stream.sources
    }
    split_ids = {
        name: [rng.randrange(3) for _ in range(len(table))]
        for name, table in tables.items()
    }
    for current_split in range(3):
        for name, table in tables.items():
            write_to_inbox(
                stream,
                name,
                table.filter(
                    [split_id == current_split for split_id in split_ids[name]]
                ),
            )
        if current_split == 1:
            stream.apply = apply_then_fail
            with pytest.raises(StreamingQueryException, match="Stopped"):
                process_available_input(stream)
            stream.apply = original_apply
        process_available_input(stream)
    return stream


@pytest.fixture(scope="module")
def roughly_fed(spark, awkward_dir, tmp_path_factory):
    def run_stream(name):
        stream_cls, static_tables = LIVE_TABLES[name]
        return ingest_with_batch_failure(
            stream_cls(
                spark,
                str(base_dir / name),
                *read_tables(spark, awkward_dir, *static_tables),
            ),
            awkward_dir,
        )

    base_dir = tmp_path_factory.mktemp("live")
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_stream, name) for name in LIVE_TABLES}


def test_undated_calls_are_quarantined_once(roughly_fed, awkward_dir):
    quarantined_df = (
        roughly_fed["call-landing"].result().quarantine.read().drop("batch_id")
    )
    assert_same_rows(
        quarantined_df, run_sql(awkward_dir, "FROM calls WHERE call_date IS NULL")
    )


def is_usable(page) -> bool:
    return bool(
        page.layout and page.rows and not page.fault(page.layout.bookings_header)
    )


def expected_boards(data_dir) -> list[dict]:
    return [
        page.day()
        | {
            "report_id": page["report_id"],
            "board": board,
            "position": rank,
            "row_pos": pos,
        }
        | {
            "agent": page.column("creName")[pos],
            "fresh_bookings": page.numbers(page.layout.bookings_header)[pos],
        }
        for page in get_latest_pages(filter(is_usable, read_pages(data_dir)))
        for board in ("top", "bottom")
        for rank, pos in enumerate(page.board(board), 1)
    ]


def test_leaderboards_use_latest_usable_page_regardless_of_arrival_order(
    roughly_fed, awkward_dir
):
    stream = roughly_fed["leaderboards"].result()
    assert_same_rows(stream.result(), expected_boards(awkward_dir))
    unusable = sorted(
        (page["report_id"],)
        for page in read_pages(awkward_dir)
        if page.layout and not is_usable(page)
    )
    assert to_sorted_tuples(stream.quarantine.read(), "report_id") == unusable


def test_page_replay_runs_in_multiple_batches(spark, sample_dir, output_dir):
    assert_same_rows(
        run_stream_page_leaderboards(spark, sample_dir, output_dir),
        expected_boards(sample_dir),
    )
    assert len(list(Path(output_dir, "checkpoint", "commits").glob("[0-9]*"))) == 3


def test_small_batch_writes_only_changed_rows_after_many_batches(spark, output_dir):
    def write_calls(lead_ids, minute):
        calls = [
            {"interaction_id": lead_id, "call_time": f"9:{minute}:0"}
            for lead_id in lead_ids
        ]
        write_to_inbox(stream, "calls", make_arrow_table("calls", calls))

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    stream = StreamingRetryQueue(session, output_dir)
    stream.files_per_batch = 1
    for batch in range(20):
        write_calls(range(batch * 50, batch * 50 + 100), batch)
    process_available_input(stream)
    mtimes_before = get_data_file_mtimes(stream.table.path)
    write_calls([0, 500, 5000], 30)
    process_available_input(stream)
    written_files = dict(
        get_data_file_mtimes(stream.table.path).items() - mtimes_before.items()
    )
    assert (
        sum(
            pq.read_metadata(f"{stream.table.path}/{name}").num_rows
            for name in written_files
        )
        == 3
    )
    assert len(mtimes_before) <= 2 * 5
    assert to_sorted_tuples(
        stream.result().groupBy("misses").count(), "misses", "count"
    ) == [(1, 100), (2, 950), (3, 1)]


def test_landing_appends_unless_earlier_record_arrives_late(spark, output_dir):
    def ingest_calls(*records):
        rows = [
            {"call_id": call_id, "recorded_at": datetime(2024, 1, 15, hour)}
            for call_id, hour in records
        ]
        write_to_inbox(stream, "calls", make_arrow_table("calls", rows))
        process_available_input(stream)
        return [
            (call_id, ts.hour)
            for call_id, ts in to_sorted_tuples(
                stream.result(), "call_id", "first_recorded_at"
            )
        ]

    stream = StreamingCallLanding(spark, output_dir)
    assert ingest_calls((1, 10)) == [(1, 10)]
    mtimes_before = get_data_file_mtimes(stream.table.path)
    assert ingest_calls((1, 11), (2, 11)) == [(1, 10), (2, 11)]
    assert mtimes_before.items() < get_data_file_mtimes(stream.table.path).items()
    assert ingest_calls((1, 9)) == [(1, 9), (2, 11)]


def test_stale_update_does_not_restore_deleted_call(spark, output_dir):
    stream = StreamingCorrectedTotals(
        spark, output_dir, frame(spark, "calls", [{"call_id": 1, "agent": "Ana"}])
    )
    for change_id, op, expected_agents in [
        (1, "update", [("bo",)]),
        (3, "delete", []),
        (2, "update", []),
    ]:
        change = {"change_id": change_id, "op": op, "call_id": 1, "agent": "Bo"}
        write_to_inbox(
            stream, "call_changes", make_arrow_table("call_changes", [change])
        )
        process_available_input(stream)
        assert to_sorted_tuples(stream.result(), "agent_key") == expected_agents


def test_correction_reads_only_affected_date_partitions(spark, output_dir):
    calls_df = frame(
        spark,
        "calls",
        [{"call_id": day, "call_date": date(2024, 1, day)} for day in (1, 2, 3)],
    )
    stream = StreamingCorrectedTotals(spark, output_dir, calls_df)
    write_to_inbox(stream, "call_changes", make_arrow_table("call_changes", []))
    process_available_input(stream)
    # Corrupt this partition so that any batch that reads it fails.
    for path in Path(stream.by_date.path, "call_date=2024-01-02").glob("part-*"):
        path.write_text("spoilt")
    deletes = [
        {"change_id": call_id, "op": "delete", "call_id": call_id}
        for call_id in (1, 99)
    ]
    write_to_inbox(stream, "call_changes", make_arrow_table("call_changes", deletes))
    process_available_input(stream)
    assert [
        call_date.day for (call_date,) in to_sorted_tuples(stream.result(), "call_date")
    ] == [2, 3]
