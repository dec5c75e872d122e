"""Assignments are matched to calls without keeping streaming state per lead and day."""

from datetime import datetime
from pathlib import Path

from ringtally.streaming.leads import StreamingAssignmentResponse
from tests.support.tables import make_arrow_table, to_sorted_tuples
from tests.test_streaming import process_available_input, write_to_inbox


def test_matches_next_day_calls_in_any_arrival_order_without_state(spark, output_dir):
    def process_batch(lead_ids, calls):
        leads = [
            {"interaction_id": lead_id, "assigned_at": datetime(2024, 1, 14, 10)}
            for lead_id in lead_ids
        ]
        write_to_inbox(stream, "interactions", make_arrow_table("interactions", leads))
        write_to_inbox(
            stream,
            "calls",
            make_arrow_table(
                "calls",
                [
                    {"interaction_id": lead_id, "call_time": call_time}
                    for lead_id, call_time in calls
                ],
            ),
        )
        process_available_input(stream)
        return to_sorted_tuples(stream.result(), "interaction_id", "wait_seconds")

    stream = StreamingAssignmentResponse(spark, output_dir)
    assert process_batch([], [(1, "9:59:59"), (2, "10:0:0")]) == []
    assert process_batch([1, 2], []) == [(1, 86_399), (2, None)]
    assert process_batch([], [(2, "0:0:0")]) == [(1, 86_399), (2, 50_400)]
    assert process_batch([], []) == [(1, 86_399), (2, 50_400)]
    assert not Path(output_dir, "checkpoint", "state").exists()
