"""Landing a batch writes its records only once."""

from pathlib import Path

import pyarrow.parquet as pq

from ringtally.streaming.calls import StreamingCallLanding
from tests.support.tables import make_arrow_table, to_sorted_tuples
from tests.test_streaming import process_available_input, write_to_inbox


def test_only_redelivered_records_are_staged(spark, output_dir):
    stream = StreamingCallLanding(spark, output_dir)
    for call_ids in (range(100), range(99, 200)):
        write_to_inbox(
            stream,
            "calls",
            make_arrow_table("calls", [{"call_id": call_id} for call_id in call_ids]),
        )
        process_available_input(stream)
    assert to_sorted_tuples(stream.result(), "call_id") == [
        (call_id,) for call_id in range(200)
    ]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in Path(stream.workspace).rglob("part-*")
        )
        == 2
    )
